"""The status table after all arrival batches equals a full recomputation,
also when the job stops half-way and is started again."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from oncaudit.config import DEFAULT_CONFIG
from oncaudit.plans.audit import Audit
from oncaudit.sources import load_sources
from oncaudit.streaming import upsert
from tests import builders
from tests.conftest import data_path

CFG = DEFAULT_CONFIG.with_period(dt.date(2023, 1, 1), dt.date(2025, 12, 31))
BOUNDS = [dt.datetime(2023, 7, 1), dt.datetime(2024, 6, 1), dt.datetime(2025, 3, 1)]


def test_upsert_resumes_and_matches_full_run(spark, monkeypatch):
    src = load_sources(spark, data_path("sf0.001"))
    expected = sorted(map(tuple, upsert.visit_status(Audit(src, CFG)).collect()))
    job = tempfile.mkdtemp(prefix="upsert-")
    real = upsert.visit_status
    calls = {"n": 0}

    def failing(audit):
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("simulated stop")
        return real(audit)

    monkeypatch.setattr(upsert, "visit_status", failing)
    with pytest.raises(RuntimeError, match="simulated stop"):
        upsert.upsert_visit_status(spark, src, job, CFG, BOUNDS)
    monkeypatch.setattr(upsert, "visit_status", real)
    got = upsert.upsert_visit_status(spark, src, job, CFG, BOUNDS)
    assert sorted(map(tuple, got.collect())) == expected


def test_later_arrivals_are_taken_in(spark):
    """Rows of any time that appear between runs end up in the table, as do new visits."""
    src = load_sources(spark, data_path("sf0.001"))
    job = tempfile.mkdtemp(prefix="upsert-late-")
    early = src.replace(
        visits=src.visits.filter("visit_id % 11 <> 0"),
        clinical_documents=src.clinical_documents.filter("document_id % 5 <> 0 AND created_ts < '2025-01-01'"),
        list_values=src.list_values.filter("link_id % 7 <> 0 AND created_ts < '2025-01-01'"))
    for now in (early, src, src):
        expected = sorted(map(tuple, upsert.visit_status(Audit(now, CFG)).collect()))
        got = upsert.upsert_visit_status(spark, now, job, CFG)
        assert sorted(map(tuple, got.collect())) == expected


def test_batches_store_only_what_they_apply(spark):
    """Each arrived row is stored once, by its own batch, however many batches follow."""
    w = builders.World()  # made-up visits: two client records of one patient, and another patient
    visits = [w.visit("2020-03-02T09:00", "V-1", "M1", client=1), w.visit("2020-03-09T09:00", "V-2", "M1", client=2),
              w.visit("2020-03-10T09:00", "V-3", "M2", client=3)]
    for visit, created, score in zip(visits, ("2020-03-02T10:00", "2021-03-09T10:00", "2022-03-10T10:00"), "479"):
        w.answer(w.document(visit, created), "score", score)
    src, job = w.sources(spark), tempfile.mkdtemp(prefix="upsert-once-")
    got = upsert.upsert_visit_status(spark, src, job, builders.CFG)
    expected = sorted(map(tuple, upsert.visit_status(Audit(src, builders.CFG)).collect()))
    assert sorted(map(tuple, got.collect())) == expected
    stored = spark.read.parquet(f"{job}/applied").groupBy("v").count().collect()
    assert sorted(map(tuple, stored)) == [(0, 2), (1, 2), (2, 2)]
