"""Invariants of the report on the test tables."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import functions as F

from oncaudit.config import DEFAULT_CONFIG as CFG
from oncaudit.plans.audit import Audit
from oncaudit.sources import TABLES, load_sources
from tests.conftest import data_path


@pytest.fixture(scope="module")
def audit(spark):
    a = Audit(load_sources(spark, data_path("sf0.01")), materialize="persist")
    yield a
    a.release()


def test_missed_and_screened_are_complements(audit):
    r = audit.report
    assert r.filter(F.col("ScreenMissed") + F.col("ScreenedInLast45DaysCalc") != 1).count() == 0


def test_totals_are_sums_of_their_cells(audit):
    r = audit.report
    for ch in CFG.checklists:
        cells = [F.col(c) for _, c in ch.cells[: len(ch.labels)]]
        bad = r.filter(F.col(ch.total_column) != reduce(lambda a, b: a + b, cells))
        assert bad.count() == 0, ch.name


def test_at_most_one_band(audit):
    r = audit.report
    bands = reduce(lambda a, b: a + b, [F.coalesce(F.col(b[0]), F.lit(0)) for b in CFG.bands])
    assert r.filter(bands > 1).count() == 0


def test_every_cohort_row_is_reported(audit):
    r = audit.report
    cohort = audit.cohort
    assert r.select("VisitNumber").distinct().count() == cohort.select("visit_number").distinct().count()
    nulls = cohort.filter(F.col("visit_number").isNull()).count()
    assert r.filter(F.col("VisitNumber").isNull()).count() == nulls


def test_input_partitioning_does_not_change_the_report(spark, audit):
    src = load_sources(spark, data_path("sf0.01"))
    shuffled = src.replace(**{t: src[t].repartition(5) for t in TABLES})
    other = Audit(shuffled, materialize="persist")
    try:
        assert other.report.exceptAll(audit.report).count() == 0
        assert audit.report.exceptAll(other.report).count() == 0
    finally:
        other.release()
