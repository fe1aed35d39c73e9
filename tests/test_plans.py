"""Plan shape: the report stays on built-in operators with pushed-down scans."""

from __future__ import annotations

import pytest

from oncaudit.config import DEFAULT_CONFIG
from oncaudit.plans.audit import Audit
from oncaudit.sources import load_sources
from tests.conftest import data_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_python_or_cartesian_steps(spark):
    audit = Audit(load_sources(spark, data_path("sf0.001")), materialize="persist")
    try:
        plan = _plan(audit.report)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan, bad
    finally:
        audit.release()


def test_cohort_scan_pushes_filters_and_prunes_columns(spark):
    audit = Audit(load_sources(spark, data_path("sf0.001")), shared=False)
    plan = audit.cohort._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "visits.parquet" in line or "visits" in line and "FileScan" in line)
    assert "PushedFilters" in scan and "In(location_id" in scan and "admit_ts" in scan
    assert "ReadSchema" in scan and "chart_id" in scan


def test_screening_items_alone_read_no_comments(spark):
    audit = Audit(load_sources(spark, data_path("sf0.001")), materialize="persist", items=DEFAULT_CONFIG.screening_items)
    try:
        plan = _plan(audit.answers)
        assert "list_values.parquet" in plan and "observations.parquet" not in plan
        assert not {"Distress_Screening_Comment", "Practical_Problems"} & set(audit.report.columns)
    finally:
        audit.release()
