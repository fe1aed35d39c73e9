"""Stored reports, month-end restatements, patient codes and the status history (all data is made up for the tests)."""

from __future__ import annotations

import datetime as dt

from oncaudit.plans.audit import REPORT_COLUMNS, Audit
from oncaudit.plans.delivery import deliver_reports, read_report
from oncaudit.plans.history import update_status_history
from oncaudit.plans.referrals import misspelt_patient_links
from oncaudit.plans.research import deidentified_screening_extract
from oncaudit.plans.restatement import late_documentation_restatement
from tests.builders import CFG, World, ts

MARCH, APRIL = (dt.date(2020, 3, 1), dt.date(2020, 3, 31)), (dt.date(2020, 4, 1), dt.date(2020, 4, 30))


def test_delivery_replaces_one_period(spark, tmp_path):
    w = World()
    w.visit("2020-03-05 10:00", vn="V-1")
    w.visit("2020-04-01 00:00", vn="V-2", mrn="M2", client=2)
    w.visit("2020-04-07 10:00", vn=None, mrn="M3", client=3)
    requests = [MARCH, APRIL, (None, MARCH[1]), (MARCH[0], None)]

    def log(periods):
        return {tuple(r)[:2]: tuple(r)[2:] for r in deliver_reports(w.sources(spark), periods, str(tmp_path), CFG).collect()}

    # The visit at midnight on the first belongs to both months.
    first = log(requests)
    assert first == {MARCH: (2, 2, 2), APRIL: (2, 1, 1), (None, MARCH[1]): (0, 0, 0), (MARCH[0], None): (0, 0, 0)}
    assert log(requests) == first
    doc = w.document(w.visits[0][0], "2020-03-05 11:00")
    w.answer(doc, "score", "5")
    assert log([MARCH]) == {MARCH: (2, 2, 1)}
    schema = Audit(w.sources(spark), CFG, shared=False).report.schema
    stored = [read_report(spark, str(tmp_path), *p, schema) for p in (MARCH, APRIL)]
    assert stored[0].columns == REPORT_COLUMNS
    assert [df.filter("StressLvl = '5'").count() for df in stored] == [1, 0]
    assert stored[1].count() == 2


def test_late_answers_change_the_status_of_a_closed_month(spark):
    w = World()

    def late(doc, item, answer, when):
        w.values.append((w.answer(doc, item), 1, answer, when and ts(when)))

    docs = {vn: w.document(w.visit(when, vn=vn, mrn=vn, client=1, chart=i), when) for i, (vn, when) in enumerate(
        {"late yes": "2020-03-05 10:00", "two": "2020-03-06 10:00", "in time": "2020-03-07 10:00", "no time": "2020-03-08 10:00",
         "odd": "2020-03-09 10:00", "turn": "2020-04-01 00:00"}.items())}
    late(docs["late yes"], "attestation", "Yes", "2020-04-02 09:00")
    late(docs["two"], "attestation", "Yes", "2020-03-06 11:00")
    late(docs["two"], "attestation", "2", "2020-04-01 00:00")
    late(docs["in time"], "declined", "YES ", "2020-03-31 23:59")
    late(docs["no time"], "declined", "1", None)
    late(docs["odd"], "attestation", "perhaps", "2020-04-05 10:00")
    late(docs["turn"], "declined", "yes", "2020-04-01 00:00")
    cfg = CFG.with_period(MARCH[0], APRIL[1])
    got = sorted(tuple(r) for r in late_documentation_restatement(w.sources(spark), cfg).collect())
    march, april = MARCH[0], APRIL[0]
    assert got == [(march, "late yes", 0, 1), (march, "no time", 0, 1), (march, "turn", 0, 1), (march, "two", 1, 0)]
    assert april not in {r[0] for r in got}

    # A late score counts for every visit of the patient in the month.
    w = World()
    doc = w.document(w.visit("2020-02-20 10:00", vn="before"), "2020-02-20 11:00")
    w.visit("2020-03-05 10:00", vn="V-1")
    late(doc, "score", "unreadable", "2020-04-03 10:00")
    got = [tuple(r) for r in late_documentation_restatement(w.sources(spark), cfg).collect()]
    assert got == [(march, "V-1", 0, 1)]


def test_patient_codes_survive_later_runs(spark, tmp_path):
    w = World()
    doc = w.document(w.visit("2020-03-05 10:00", vn="V-1", mrn="M1"), "2020-03-05 10:00")
    w.answer(doc, "score", "4", "x", "6")
    w.answer(doc, "practical", "Housing ", "other")
    w.answer(w.document(w.visit("2020-03-09 10:00", vn="V-2", mrn="M1"), "2020-03-09 10:00"), "family", "other")
    w.visit("2020-03-09 10:00", vn=None, mrn="M2", client=2)

    def extract():
        return sorted(tuple(r) for r in deidentified_screening_extract(w.sources(spark), f"{tmp_path}/codes", CFG).collect())

    first = extract()
    by_day = {(r[1], r[4]): r for r in first}
    assert by_day[0, 6][5] == ["Practical_Problem_housing"] and by_day[4, None][5] == [] and by_day[0, None][5] is None
    assert by_day[0, 6][0] == by_day[4, None][0] != by_day[0, None][0]
    w.visit("2020-03-20 10:00", vn="V-4", mrn="M0", client=3)
    second = extract()
    assert len(second) == 4 and set(map(str, first)) < set(map(str, second))


def test_status_history_is_split_by_late_answers(spark, tmp_path):
    w = World()
    v = w.visit("2020-03-05 10:00")
    doc = w.document(v, "2020-03-05 11:00")
    link = w.answer(doc, "score", "4")
    w.values.append((link, 1, "7", ts("2020-03-20 10:00")))
    w.values.append((link, 1, "unclear", ts("2020-03-21 10:00")))
    other = w.visit("2020-03-06 10:00", vn="V-2")
    w.answer(w.document(other, "2020-03-06 11:00"), "declined", "no")

    def history():
        return sorted(tuple(r) for r in update_status_history(w.sources(spark), str(tmp_path), CFG).collect())

    a, b, c, d = ts("2020-03-05 11:00"), ts("2020-03-10 08:00"), ts("2020-03-20 10:00"), ts("2020-03-06 11:00")
    unchanged = (other, d, None, None, None, 0)
    assert history() == [(v, a, c, 4, None, None), (v, c, None, 7, None, None), unchanged]
    w.values.append((link, 1, "5", b))  # arrives later, but was known before the last change
    w.values.append((link, 1, "6", None))
    w.values += w.values[:2]
    expected = [(v, a, b, 4, None, None), (v, b, c, 5, None, None), (v, c, None, 7, None, None), unchanged]
    assert history() == expected
    assert history() == expected


def one_typo(a: str, b: str) -> bool:
    edits = {a[:i] + a[i + 1:] for i in range(len(a))} | {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    same_gap = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) <= 1
    return a == b or same_gap or b in edits or a in {b[:i] + b[i + 1:] for i in range(len(b))}


def test_misspelt_names_equal_all_pairs(spark):
    names = ["Doe,  Jane", "doe, jane", "Deo, Jane", "Doe, Jan", "Roe, Jane", "Roe, Jan", "Ümit, Ş", "Ümt, Ş", "A", "B", "Ab", "Ba", "", None, "ab\tc"]
    w = World()
    for i, name in enumerate(names):
        w.visit("2020-03-05 10:00", vn=f"V-{i}", mrn=None if i == 1 else f"M{i}")
        w.visits[-1] = (*w.visits[-1][:5], name, *w.visits[-1][6:])
    entries = ["doe, jane", "ode, jane", "roe, jan", "ümit, ş", "a", "ba", "abc", "", None, "nobody"]
    got = {tuple(r) for r in misspelt_patient_links(spark.createDataFrame([(e,) for e in entries], "ref_name string"), w.sources(spark)).collect()}
    plain = {f"M{i}": " ".join(n.lower().split()) for i, n in enumerate(names) if n and i != 1}
    assert got == {(e, m, int(e != n)) for e in entries if e is not None for m, n in plain.items() if n and one_typo(e, n)}
