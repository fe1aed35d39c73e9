"""Rules that are easy to get slightly wrong, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oncaudit.functions.text import elapsed_seconds, text_to_int
from oncaudit.operators.components import connected_components, link_components
from oncaudit.operators.episodes import episodes
from oncaudit.plans.audit import screening_audit_report
from oncaudit.plans.quality import source_integrity_check
from oncaudit.sources import load_sources
from oncaudit.sources.sinks import report_sink
from oncaudit.sources.workdir import exists, is_file
from tests.conftest import data_path


def test_integer_text_ends_at_the_line_break(spark):
    with pytest.raises(Exception, match="not integer text"):
        spark.createDataFrame([("5\n",)], "a string").select(text_to_int("a")).collect()


def test_elapsed_time_keeps_fractions_and_ignores_the_session_zone(spark):
    rows = [(dt.datetime(2024, 3, 10, 12), dt.datetime(2024, 3, 9, 12)),
            (dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 1, 0, 0, 0, 800000)),
            (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 1))]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(rows, "b timestamp_ntz, a timestamp_ntz")
        got = [float(r[0]) for r in df.select(elapsed_seconds("b", "a")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [86400.0, 86399.2, -3600.0]


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1, 700).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = link_components(chain).agg(F.count("node"), F.min("component"), F.max("component")).first()
    assert tuple(got) == (700, 1, 1)
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "n long")
    shared = spark.createDataFrame([(1, "x"), (3, "x")], "n long, attr string")
    assert sorted(map(tuple, connected_components(nodes, [shared], "n").collect())) == [(1, 1), (2, 2), (3, 1)]


def test_episodes_start_after_the_length(spark):
    days = [1, 1, 10, 46, 47, 92, 93]
    rows = [(7, dt.datetime(2024, 1, 1) + dt.timedelta(days=d - 1, hours=3)) for d in days] + [(None, dt.datetime(2024, 1, 1))]
    out = episodes(spark.createDataFrame(rows, "e long, ts timestamp_ntz"), "e", "ts", 45)
    assert [r["episode_no"] for r in out.orderBy("ts").collect()] == [1, 1, 1, 1, 2, 2, 3]
    assert out.filter("episode_no = 2").first()["episode_start"] == dt.date(2024, 2, 16)


def test_clean_sources_give_ten_zero_checks(spark, tmp_path):
    src = load_sources(spark, data_path("sf0.001"))
    none = src.replace(**{t: src[t].limit(0) for t in ("visits", "clinical_documents", "observation_links", "list_values")})
    got = source_integrity_check(none, f"{tmp_path}/none").collect()
    assert len(got) == 10 and {r["n"] for r in got} == {0}


def test_every_extra_copy_is_quarantined(spark, tmp_path):
    src = load_sources(spark, data_path("sf0.001"))
    row = src.list_values.filter("answer IS NOT NULL").limit(1)
    copies = src.replace(list_values=row.unionByName(row).unionByName(row))
    counts = {r["check_name"]: r["n"] for r in source_integrity_check(copies, f"{tmp_path}/copies").collect()}
    written = spark.read.parquet(f"{tmp_path}/copies").filter("check_name = 'value_repeated'")
    assert counts["value_repeated"] == written.count() == 2


def test_a_missing_date_gives_an_empty_report(spark, tmp_path):
    src = load_sources(spark, data_path("sf0.001"))
    report = report_sink(screening_audit_report(src, None, dt.date(2024, 12, 31)), f"{tmp_path}/report")
    assert report.count() == 0 and len(report.columns) == 71


def test_paths_without_a_scheme_are_looked_up_by_spark(spark, tmp_path):
    (tmp_path / "f").write_text("x")
    assert exists(spark, str(tmp_path)) and not exists(spark, f"{tmp_path}/none")
    assert is_file(spark, f"{tmp_path}/f") and not is_file(spark, str(tmp_path))
