"""Delivering audit reports: one stored report per period, replaced as a whole."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncaudit.config import DEFAULT_CONFIG, AuditConfig
from oncaudit.plans.audit import Audit
from oncaudit.sources.tables import Sources
from oncaudit.sources.versions import read_version, save_version

AT_A_TIME = 4  # periods whose reports are made at once

Period = tuple[dt.date | None, dt.date | None]


def report_path(path: str, start: dt.date, end: dt.date) -> str:
    return f"{path}/period_start={start}/period_end={end}"


def read_report(spark: SparkSession, path: str, start: dt.date, end: dt.date, schema) -> DataFrame:
    """The report last delivered for a period; no rows if there was none."""
    return read_version(spark, report_path(path, start, end), schema)


def months(year: int) -> list[Period]:
    """First and last day of each month."""
    first = [dt.date(year, m, 1) for m in range(1, 13)] + [dt.date(year + 1, 1, 1)]
    return [(a, b - dt.timedelta(days=1)) for a, b in zip(first, first[1:])]


def deliver_reports(src: Sources, periods: Sequence[Period], path: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store the report of each period under ``path`` and return the delivery log.

    A delivery replaces the period's earlier one and touches no other; a period
    with a missing date gets no report.  The answers of all periods together are
    read once.  The log counts, over the stored rows, all rows, the different
    visit numbers and those of missed screens.
    """
    spark = src.visits.sparkSession
    periods = list(dict.fromkeys(periods))
    dated = [(start, end) for start, end in periods if start is not None and end is not None]
    stored = None
    if dated:
        audit = Audit(src, cfg.with_period(min(s for s, _ in dated), max(e for _, e in dated)))
        _ = audit.cohort, audit.answers  # stored once, before the periods share them

        def deliver(period: Period) -> DataFrame:
            rows = save_version(audit.within(*period).report, report_path(path, *period))
            return rows.select(*[F.lit(d).alias(n) for d, n in zip(period, ("period_start", "period_end"))], "VisitNumber", "ScreenMissed")

        # Each report is a chain of small jobs, so a few at a time keep the cluster busy.
        with ThreadPoolExecutor(AT_A_TIME) as pool:
            stored = reduce(DataFrame.unionByName, pool.map(deliver, dated))
    requests = spark.createDataFrame(periods, "period_start date, period_end date")
    if stored is None:
        return requests.select("*", *[F.lit(0).cast("long").alias(c) for c in ("n_rows", "n_visits", "n_missed")])
    per_visit = stored.groupBy("period_start", "period_end", "VisitNumber").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("ScreenMissed").alias("_missed"))
    numbered = F.col("VisitNumber").isNotNull()
    counts = per_visit.groupBy("period_start", "period_end").agg(
        F.sum("_rows").alias("n_rows"), F.count(F.when(numbered, 1)).alias("n_visits"),
        F.count(F.when(numbered & (F.col("_missed") == 1), 1)).alias("n_missed"))
    return requests.join(counts, ["period_start", "period_end"], "left").fillna(0)
