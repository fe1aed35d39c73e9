"""Hand-worked cases of the audit's semantics, on tiny invented tables."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from oncaudit.config import label_column
from oncaudit.plans.audit import Audit
from tests.builders import (
    CFG, LOC_B, LOC_M, LOC_UNLISTED, SVC_RAD_TX, SVC_SUR_ENT, SVC_SUR_TX, World, report_rows,
)

CHECK_COLS = [c for ch in CFG.checklists for c in ch.columns]
BANDS = ["Stresslvl_0_4", "Stresslvl_5_8", "Stresslvl_9_10"]


def bands(r):
    return [r[b] for b in BANDS]


def test_single_score(spark):
    w = World()
    v = w.visit("2020-03-10 10:00")
    w.answer(w.document(v, "2020-03-10 11:00"), "score", "3")
    [r] = report_rows(spark, w, materialize="checkpoint")
    assert (r["StressLvl"], r["FirstScreen"], r["StressLvlCNT"]) == ("3", "3", 1)
    assert (r["ScreenedInLast45DaysCalc"], r["ScreenMissed"], r["StressScreenCompleted"]) == (1, 0, 1)
    assert bands(r) == [1, 0, 0]
    assert r["MultipleScreens"] is None
    assert all(r[c] is None for c in CHECK_COLS)


def test_no_documents(spark):
    w = World()
    w.visit("2020-03-10 10:00")
    [r] = report_rows(spark, w)
    assert r["StressLvlCNT"] is None and r["ScreenedInLast45DaysCalc"] == 0
    assert r["ScreenMissed"] == 1 and r["DistressScreeningCommented"] == 0
    assert bands(r) == [None, None, None] and r["StressScreenCompleted"] == 0
    assert r["FirstScreenLocation"] == "Clinic A"


def test_period_bounds_include_the_next_midnight(spark):
    w = World()
    for i, when in enumerate(["2020-02-29 23:59:59", "2020-03-01 00:00:00",
                              "2020-04-01 00:00:00", "2020-04-01 00:00:01"]):
        w.visit(when, vn=f"V-{i}")
    got = sorted(r["VisitNumber"] for r in report_rows(spark, w))
    assert got == ["V-1", "V-2"]


def test_lookback_window_edges(spark):
    w = World()
    w.visit("2020-03-10 10:00", vn="V-3")
    for i, when in enumerate(["2020-01-24 23:59:59", "2020-01-25 00:00:00"]):
        h = w.visit(when, vn=f"H-{i}")
        w.answer(w.document(h, when), "score", "4")
    [r] = report_rows(spark, w)
    assert r["StressLvlCNT"] == 1 and r["ScreenedInLast45DaysCalc"] == 1
    assert r["FirstScreen"] is None and r["StressScreenCompleted"] == 0


def two_visit_world(clinic2=None, score1="2", score2="9"):
    w = World()
    v1 = w.visit("2020-03-05 09:00", vn="V-1")
    v2 = w.visit("2020-03-20 09:00", vn="V-2", **({"loc": clinic2} if clinic2 else {}))
    if score1 is not None:
        w.answer(w.document(v1, "2020-03-05 10:00"), "score", score1)
    w.answer(w.document(v2, "2020-03-20 10:00"), "score", score2)
    return w


def test_lookback_counts_pairs_and_first_screen_spreads(spark):
    rows = {r["VisitNumber"]: r for r in report_rows(spark, two_visit_world())}
    for r in rows.values():
        assert r["StressLvlCNT"] == 3 and r["FirstScreen"] == "2"
        assert r["MultipleScreens"] == 1 and bands(r) == [1, 0, 0]


def test_first_screen_only_at_its_clinic(spark):
    rows = {r["VisitNumber"]: r for r in report_rows(spark, two_visit_world(clinic2=LOC_B))}
    r = rows["V-2"]
    assert r["StressLvl"] == "9" and r["FirstScreen"] is None and r["MultipleScreens"] is None
    assert bands(r) == [None, None, None] and r["StressScreenCompleted"] == 0
    assert r["FirstScreenLocation"] == "Clinic B"


def test_later_screen_marks_earlier_visit(spark):
    rows = {r["VisitNumber"]: r for r in report_rows(spark, two_visit_world(score1=None, score2="6"))}
    r = rows["V-1"]
    assert r["StressLvl"] is None and r["StressLvlCNT"] == 1
    assert r["ScreenedInLast45DaysCalc"] == 1 and r["FirstScreen"] == "6"
    assert r["StressScreenCompleted"] == 1


def test_first_means_lowest_visit_number_as_text(spark):
    w = World()
    a = w.visit("2020-03-05 09:00", vn="X-9")
    b = w.visit("2020-03-20 09:00", vn="X-10")
    w.answer(w.document(a, "2020-03-05 10:00"), "score", "1")
    w.answer(w.document(b, "2020-03-20 10:00"), "score", "8")
    assert {r["FirstScreen"] for r in report_rows(spark, w)} == {"8"}


def test_row_multiplicity(spark):
    w = World()
    v = w.visit("2020-03-10 10:00")
    d1 = w.document(v, "2020-03-10 11:00")
    d2 = w.document(v, "2020-03-10 12:00")
    w.answer(d1, "score", "4")
    w.answer(d2, "score", "7")
    w.answer(d1, "declined", "Yes", "No")
    w.answer(d1, "comment", "a")
    w.answer(d2, "comment", "b")
    rows = report_rows(spark, w)
    assert len(rows) == 8
    assert {r["StressLvlCNT"] for r in rows} == {2}
    assert {r["MultipleScreens"] for r in rows} == {1}
    assert {r["FirstScreen"] for r in rows} == {"4"}


def test_same_score_twice_counts_twice(spark):
    w = World()
    v = w.visit("2020-03-10 10:00")
    w.answer(w.document(v, "2020-03-10 11:00"), "score", "5")
    w.answer(w.document(v, "2020-03-10 12:00"), "score", "5")
    [r] = report_rows(spark, w)
    assert r["StressLvlCNT"] == 2 and r["MultipleScreens"] == 1


def test_checklist_zero_versus_null(spark):
    w = World()
    a = w.visit("2020-03-10 10:00", vn="V-a")
    b = w.visit("2020-03-11 10:00", vn="V-b", mrn="M2", client=2, chart=12)
    w.answer(w.document(a, "2020-03-10 11:00"), "practical", "housing", "housing")
    w.answer(w.document(b, "2020-03-11 11:00"), "practical", "something else")
    rows = {r["VisitNumber"]: r for r in report_rows(spark, w)}
    pr = CFG.checklist("practical")
    ra, rb = rows["V-a"], rows["V-b"]
    assert ra["Practical_Problems"] == 1 and ra[label_column("Practical_Problem", "housing")] == 1
    assert all(ra[c] == 0 for _, c in pr.cells if "housing" not in c)
    assert all(rb[c] == 0 for c in pr.columns)
    assert all(ra[c] is None and rb[c] is None for c in CFG.checklist("family").columns)


def test_spiritual_outside_total_and_comment_flags(spark):
    w = World()
    v = w.visit("2020-03-10 10:00")
    d = w.document(v, "2020-03-10 11:00")
    w.answer(d, "emotional", "spiritual/religious concerns")
    w.answer(d, "comment", "talked it over")
    [r] = report_rows(spark, w)
    assert r["Emotional_Problems"] == 0 and r["Spiritual_Problems_spiritual_religious_concerns"] == 1
    assert r["DistressScreeningCommented"] == 1 and r["DistressCommentW_OProblem"] == 0


def test_comment_only(spark):
    w = World()
    v = w.visit("2020-03-10 10:00")
    w.answer(w.document(v, "2020-03-10 11:00"), "comment", "")
    [r] = report_rows(spark, w)
    assert r["DistressScreeningCommented"] == 1 and r["DistressCommentW_OProblem"] == 1
    assert r["ScreenMissed"] == 1


def test_chart_rule_with_archive_sentinel(spark):
    w = World()
    v = w.visit("2020-03-10 10:00", arc=99)
    d = w.document(v, "2020-03-10 11:00", name="Other Note", arc=0)
    w.answer(d, "physical", "pain")
    w.answer(d, "score", "5")
    [r] = report_rows(spark, w)
    assert r["Physical_Problem_pain"] == 1 and r["StressLvl"] is None and r["ScreenMissed"] == 1

    w = World()
    v = w.visit("2020-03-10 10:00", arc=99)
    d = w.document(v, "2020-03-10 11:00", arc=99)
    w.answer(d, "physical", "pain")
    w.answer(d, "score", "5")
    [r] = report_rows(spark, w)
    assert r["Physical_Problems"] is None and r["StressLvl"] == "5"


def test_specialty_rules(spark):
    w = World()
    w.visit("2020-03-10 10:00", vn="V-r", svc=SVC_RAD_TX)
    w.visit("2020-03-10 10:00", vn="V-e", loc=LOC_M, svc=SVC_SUR_ENT)
    w.visit("2020-03-10 10:00", vn="V-t", loc=LOC_M, svc=SVC_SUR_TX)
    rows = {r["VisitNumber"]: r for r in report_rows(spark, w)}
    assert rows["V-r"]["ServiceSubGroup"] is None and rows["V-r"]["Specailty"] == ""
    assert rows["V-e"]["CurrentLocation"] == "MCC MultiD Clinic - Otolaryngology"
    assert rows["V-t"]["CurrentLocation"] == "MCC MultiD Clinic - General Surgery"


@pytest.mark.parametrize("kw", [{"status": None}, {"status": "CAN"}, {"status": "can "},
                                {"type_code": "Inpatient"}, {"loc": LOC_UNLISTED},
                                {"svc": 99}])
def test_visits_that_drop_out(spark, kw):
    w = World()
    w.visit("2020-03-10 10:00", **kw)
    assert report_rows(spark, w) == []


def test_missing_display_row_drops_visit(spark):
    w = World(displays=[])
    w.visit("2020-03-10 10:00")
    assert report_rows(spark, w) == []


def test_null_visit_number(spark):
    w = World()
    v = w.visit("2020-03-10 10:00", vn=None)
    w.answer(w.document(v, "2020-03-10 11:00"), "score", "3")
    [r] = report_rows(spark, w)
    assert r["StressLvl"] is None and r["FirstScreen"] is None and r["StressLvlCNT"] is None
    assert r["DistressScreeningCommented"] is None
    assert (r["ScreenedInLast45DaysCalc"], r["ScreenMissed"], r["StressScreenCompleted"]) == (0, 1, 0)


@pytest.mark.parametrize("answers,attested,screened", [(("No", "Yes"), 1, 1), (("Yes", "2"), 2, 0)])
def test_attestation(spark, answers, attested, screened):
    w = World()
    v = w.visit("2020-03-10 10:00")
    w.answer(w.document(v, "2020-03-10 11:00"), "attestation", *answers)
    [r] = report_rows(spark, w)
    assert r["ScreenedInLast45Days"] == attested and r["ScreenedInLast45DaysCalc"] == screened


def test_declined_counts_as_screened_not_completed(spark):
    w = World()
    v = w.visit("2020-03-10 10:00")
    w.answer(w.document(v, "2020-03-10 11:00"), "declined", "YES ")
    [r] = report_rows(spark, w)
    assert r["ScreenedInLast45DaysCalc"] == 1 and r["StressScreenCompleted"] == 0


@pytest.mark.parametrize("score,expected", [("11", [0, 0, 0]), ("", [1, 0, 0]), (" 05", [0, 1, 0])])
def test_bands_of_odd_scores(spark, score, expected):
    w = World()
    v = w.visit("2020-03-10 10:00")
    w.answer(w.document(v, "2020-03-10 11:00"), "score", score)
    [r] = report_rows(spark, w)
    assert bands(r) == expected and r["StressScreenCompleted"] == 1


def test_non_integer_score_fails_the_run(spark):
    w = World()
    v = w.visit("2020-03-10 10:00")
    w.answer(w.document(v, "2020-03-10 11:00"), "score", "n/a")
    with pytest.raises(PySparkException):
        report_rows(spark, w)


def test_two_display_names_multiply_rows(spark):
    w = World(displays=[(CFG.locations[0], "Clinic A"), (CFG.locations[0], "Clinic A2")])
    w.visit("2020-03-10 10:00")
    rows = report_rows(spark, w)
    assert len(rows) == 4
    assert sorted(r["CurrentLocation"] for r in rows) == ["Clinic A", "Clinic A", "Clinic A2", "Clinic A2"]


def test_labels_fold_case_and_trailing_spaces(spark):
    w = World()
    v = w.visit("2020-03-10 10:00")
    w.answer(w.document(v, "2020-03-10 11:00"), "practical", "housing", "HOUSING ", " housing")
    [r] = report_rows(spark, w)
    assert r["Practical_Problem_housing"] == 1 and r["Practical_Problems"] == 1


def test_shared_and_separate_plans_agree(spark):
    w = two_visit_world(clinic2=LOC_B)
    src = w.sources(spark)
    a, b = Audit(src, CFG), Audit(src, CFG, shared=False, materialize="persist")
    for name in ("distress_scores", "first_screen", "lookback_screen_count", "comments"):
        assert sorted(getattr(a, name).collect()) == sorted(getattr(b, name).collect())
