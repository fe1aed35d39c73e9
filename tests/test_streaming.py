"""Streaming jobs: after all files have arrived, in any order and over
several runs, the result equals the batch query, with nothing lost or
counted twice."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oncaudit.operators.eav import NAMED
from oncaudit.plans.audit import Audit
from oncaudit.sources import load_sources
from oncaudit.streaming import jobs as sj
from tests.conftest import data_path


def _split_arrivals(n_files: int = 6):
    """Write list_values as shuffled parts into two arrival folders' worth of files."""
    table = pq.read_table(os.path.join(data_path("sf0.001"), "list_values.parquet"))
    order = list(range(table.num_rows))
    order.reverse()  # latest rows first: every answer arrives out of order
    table = table.take(order)
    incoming = tempfile.mkdtemp(prefix="arrivals-")
    step = -(-table.num_rows // n_files)
    parts = [table.slice(i * step, step) for i in range(n_files)]
    return incoming, parts


def _run_in_two_waves(spark, fn, src):
    incoming, parts = _split_arrivals()
    job = tempfile.mkdtemp(prefix="stream-job-")
    half = len(parts) // 2
    for i, p in enumerate(parts[:half]):
        pq.write_table(p, os.path.join(incoming, f"part-{i:03d}.parquet"))
    fn(spark, src, incoming, job, max_files_per_trigger=1)
    for i, p in enumerate(parts[half:], start=half):
        pq.write_table(p, os.path.join(incoming, f"part-{i:03d}.parquet"))
    first = fn(spark, src, incoming, job, max_files_per_trigger=1)
    again = fn(spark, src, incoming, job, max_files_per_trigger=1)
    return first, again


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def src(spark):
    return load_sources(spark, data_path("sf0.001"))


def test_visit_scores_stream(spark, src):
    got, again = _run_in_two_waves(spark, sj.visit_scores_stream, src)
    expected = Audit(src, shared=False).distress_scores
    assert _bag(got) == _bag(expected) == _bag(again)


def test_lookback_count_stream(spark, src):
    got, again = _run_in_two_waves(spark, sj.lookback_count_stream, src)
    expected = Audit(src, shared=False).lookback_screen_count
    assert _bag(got) == _bag(expected) == _bag(again)


def test_clinic_daily_stream(spark, src):
    got, _ = _run_in_two_waves(spark, sj.clinic_daily_screens_stream, src)
    a = Audit(src, shared=False)
    rows = a.cohort_answers(a.cfg.score_item, NAMED).filter(F.col("value_created_ts").isNotNull())
    expected = rows.groupBy("clinic", F.to_date("value_created_ts").alias("day")) \
        .agg(F.count("answer").alias("n_scores"))
    assert _bag(got) == _bag(expected)


def test_answer_quarantine_stream(spark, src):
    got, _ = _run_in_two_waves(spark, lambda s, sr, i, j, **kw: sj.answer_quarantine_stream(s, sr, i, j, **kw), src)
    lv = src.list_values
    copies = lv.groupBy(*lv.columns).agg(F.count(F.lit(1)).alias("copies"))
    assert got.count() == copies.count()
    assert got.agg(F.sum("copies")).first()[0] == lv.count()
    statuses = {r["status"] for r in got.select("status").distinct().collect()}
    assert statuses <= {"ok", "null_answer", "orphan_link"}
    nulls = got.filter(F.col("answer").isNull() & (F.col("status") == "ok")).count()
    assert nulls == 0
