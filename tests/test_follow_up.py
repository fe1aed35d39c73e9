"""Follow-up visits, waiting times and pathways: hand-worked cases and brute force (all data is made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from oncaudit.operators.timeline import around
from oncaudit.plans.follow_up import care_pathways, daily_overdue_screens, severe_distress_follow_up, time_to_next_screen
from tests.builders import CFG, LOC_A, LOC_B, SVC_MED, SVC_RAD_TX, SVC_SUR_ENT, World, ts

START, END = CFG.start, CFG.end


def scored(w: World, when: str, *scores, **visit) -> int:
    v = w.visit(when, **visit)
    w.answer(w.document(v, when), "score", *scores)
    return v


def test_around_equals_brute_force(spark):
    rng = random.Random(3)
    times = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=6 * rng.randrange(60)) for _ in range(150)]
    events = {(f"p{rng.randrange(3)}", t): (rng.randint(1, 3), rng.choice([None, rng.randint(0, 9)])) for t in times}
    probes = [(f"p{rng.randrange(4)}", dt.datetime(2024, 1, 1) + dt.timedelta(hours=3 * rng.randrange(130))) for _ in range(80)]
    got = around(spark.createDataFrame(probes, "who string, at timestamp_ntz"),
                 spark.createDataFrame([(*k, *v) for k, v in events.items()], "who string, at timestamp_ntz, n int, value int"),
                 ["who"], "at", "n", "value").collect()
    assert len(got) == len(set(probes))
    for r in got:
        mine = {t: v for (who, t), v in events.items() if who == r.who}
        later = [(t, v[1]) for t, v in mine.items() if t > r.at and v[1] is not None]
        assert r.n_until == sum(n for t, (n, _) in mine.items() if t <= r.at)
        assert (tuple(r.next) if r.next else None) == (min(later) if later else None)


def test_follow_up_within_1080_hours(spark):
    w = World()
    first = scored(w, "2020-03-01 10:00", "9", "10", "11", "unclear", vn="V-1")
    at_limit = scored(w, "2020-04-15 10:00", "3", vn="V-2")
    scored(w, "2020-04-15 10:00", "7", "n/a", vn="V-3", loc=LOC_B)
    w.visit("2020-03-01 18:00", vn="V-4")
    scored(w, "2020-04-15 10:01", "8", vn="V-5")
    scored(w, "2020-03-02 10:00", "11", vn="V-6", mrn="M2")  # beyond the scale, so not severe
    scored(w, "2020-03-02 10:00", "9", vn="V-7", mrn=None)
    lonely = scored(w, "2020-03-02 10:00", " 9 ", vn="V-8", mrn="M3")
    w.values += w.values[:4]
    rows = severe_distress_follow_up(w.sources(spark), CFG, dt.date(2020, 1, 1), dt.date(2020, 12, 31)).collect()
    assert {r.visit_id: tuple(r)[1:] for r in rows} == {
        first: ("M1", ts("2020-03-01 10:00"), 10, 3, ts("2020-04-15 10:00"), 7),
        lonely: ("M3", ts("2020-03-02 10:00"), 9, 0, None, None)}
    assert at_limit


def invented_visits(seed: int, n: int):
    rng = random.Random(seed)
    return [(f"M{rng.randrange(12)}", dt.datetime(2020, 3, 1) + dt.timedelta(hours=12 * rng.randrange(60)),
             rng.choice([LOC_A, LOC_B]), rng.choice([SVC_MED, SVC_SUR_ENT, SVC_RAD_TX])) for _ in range(n)]


def test_waiting_times_equal_brute_force(spark):
    w, screens = World(), set()
    for i, (mrn, when, loc, _) in enumerate(invented_visits(5, 60)):
        if i % 4:
            scored(w, str(when), "4", vn=f"V-{i}", mrn=mrn, loc=loc)
            screens.add((mrn, "Clinic A" if loc == LOC_A else "Clinic B", when.date()))
        else:
            w.visit(str(when), vn=f"V-{i}", mrn=mrn, loc=loc)
    waits = defaultdict(list)
    for mrn, clinic, day in screens:
        later = [d for m, _, d in screens if m == mrn and d > day]
        waits[clinic].append(((min(later) if later else END + dt.timedelta(days=1)) - day, bool(later)))
    expected = {}
    for clinic, all_waits in waits.items():
        left = 1.0
        for length in sorted({d for d, ended in all_waits if ended}):
            at_risk, n = sum(d >= length for d, _ in all_waits), sum(d == length and ended for d, ended in all_waits)
            left *= 1 - n / at_risk
            expected[clinic, length.days] = (at_risk, n, pytest.approx(left))
    got = {(r.clinic, r.day): tuple(r)[2:] for r in time_to_next_screen(w.sources(spark), CFG, START, END).collect()}
    assert got == expected


def test_pathways_equal_brute_force(spark):
    w, visits = World(), defaultdict(set)
    names = {SVC_MED: "medicine", SVC_SUR_ENT: "surgery", SVC_RAD_TX: "radiation medicine"}
    for i, (mrn, when, _, svc) in enumerate(invented_visits(8, 60)):
        w.visit(str(when), vn=f"V-{i}", mrn=mrn, svc=svc)
        visits[mrn].add((when, names[svc]))
    expected = Counter()
    for mine in visits.values():
        paths = {(s,): t for t, s in sorted(mine, reverse=True)}
        followed = set(paths)
        while paths:  # grow every path by the next visit to each service
            longer = {}
            for path, end in paths.items():
                for t, s in mine:
                    if t > end and s != path[-1]:
                        longer[*path, s] = min(t, longer.get((*path, s), t))
            followed |= set(longer)
            paths = longer
        expected.update(followed)
    expected = {p: n for p, n in expected.items() if n * 100 >= 40 * len(visits)}
    got = {tuple(r.steps): r.n_patients for r in care_pathways(w.sources(spark), CFG, START, END, 40).collect()}
    assert got == expected and max(map(len, got)) > 2


def test_overdue_patients_equal_brute_force(spark):
    w, visits = World(), []
    rng = random.Random(11)
    answers = {"score": ["4", "unclear", None], "attestation": ["Yes", "2", "0", "unclear"], "declined": ["yes ", "no"]}
    for i in range(70):
        mrn, day = rng.choice(["M1", "M2", "M3", "M4", None]), dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(140))
        loc = rng.choice([LOC_A, LOC_B])
        v = w.visit(f"{day} 09:00", vn=f"V-{i}", mrn=mrn, loc=loc)
        given = {item: rng.sample(answers[item], rng.randint(1, 2)) for item in answers if rng.random() < 0.25}
        doc = w.document(v, f"{day} 10:00")
        for item, own in given.items():
            w.answer(doc, item, *own)
        attested = {"Yes", "2"} & set(given.get("attestation", [])) == {"Yes"}
        visits.append((mrn, "Clinic A" if loc == LOC_A else "Clinic B", day,
                       "4" in given.get("score", []) or attested or "yes " in given.get("declined", [])))
    w.visits += w.visits[:3]
    expected = {}
    for clinic in ("Clinic A", "Clinic B"):
        for day in (START + dt.timedelta(days=i) for i in range(31)):
            recent = [v for v in visits if v[0] and 0 <= (day - v[2]).days <= 45]
            here = {v[0] for v in recent if v[1] == clinic}
            expected[clinic, day] = (len(here), len(here - {v[0] for v in recent if v[3]}))
    got = daily_overdue_screens(w.sources(spark), CFG, dt.date(2020, 1, 1), dt.date(2020, 12, 31)).collect()
    assert {(r.clinic, r.day): tuple(r)[2:] for r in got} == expected and len(got) == 62
