"""Counting events inside day windows, and pairing rows whose times are close.

Both work per entity (a patient's visits, a user's events) on a time line.
Counting is done on per-day totals, so its cost follows the number of
(entity, day) pairs and never the square of one entity's rows; a very
active entity therefore needs no special care.  Pairing emits exactly the
pairs asked for, joined on (entity, day) so that one entity's rows
are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_window_sums(events: DataFrame, anchors: DataFrame, entity: str, ts: str, measures: Sequence[str],
                    before_days: int, after_days: int) -> DataFrame:
    """Per (entity, anchor date): sums of ``measures`` over events in its window.

    The window of anchor date ``D`` runs from midnight ``before_days`` before
    ``D`` to midnight ``after_days`` after ``D``, both ends included.
    ``anchors`` has the entity and ``anchor_date``.  Events are first totalled
    per (entity, day); anchors and totals of an entity then lie on one time line
    of at most two rows a day, over which a range window adds up the whole days,
    and the closing midnight by itself.  Output: entity, anchor_date and one sum
    per measure, for anchor dates with at least one event in the window.
    """
    if after_days < 1:
        raise ValueError("after_days must be at least 1")
    day = F.to_date(F.col(ts))
    at_midnight = F.col(ts) == day.cast("timestamp_ntz")
    measures = [*measures, "_events"]
    ev = events.filter(F.col(ts).isNotNull() & F.col(entity).isNotNull()).withColumn("_events", F.lit(1).cast("long"))
    per_day = ev.groupBy(F.col(entity), day.alias("anchor_date")).agg(
        F.lit(False).alias("_anchor"), *[F.sum(m).alias(m) for m in measures],
        *[F.sum(F.when(at_midnight, F.col(m))).alias(f"_mid_{m}") for m in measures])
    marks = anchors.select(entity, "anchor_date").dropna().distinct().select(
        "*", F.lit(True).alias("_anchor"), *[F.lit(None).alias(c) for c in per_day.columns[3:]])
    line = Window.partitionBy(entity).orderBy(F.unix_date("anchor_date"))
    whole, closing = line.rangeBetween(-before_days, after_days - 1), line.rangeBetween(after_days, after_days)
    sums = [(F.coalesce(F.sum(m).over(whole), F.lit(0)) + F.coalesce(F.sum(f"_mid_{m}").over(closing), F.lit(0))).alias(m)
            for m in measures]
    return per_day.unionByName(marks).select(entity, "anchor_date", "_anchor", *sums) \
        .filter(F.col("_anchor") & (F.col("_events") > 0)).drop("_anchor", "_events")


def day_window_least(events: DataFrame, anchors: DataFrame, entity: str, ts: str, value: str,
                     before_days: int, after_days: int) -> DataFrame:
    """Per (entity, anchor date): the least ``value`` of the events in its window.

    Windows and inputs are as in :func:`day_window_sums`.
    """
    day = F.to_date(F.col(ts))
    at_midnight = F.col(ts) == day.cast("timestamp_ntz")
    per_day = events.filter(F.col(ts).isNotNull() & F.col(entity).isNotNull()).groupBy(entity, day.alias("anchor_date")) \
        .agg(F.lit(False).alias("_anchor"), F.min(value).alias("_all"), F.min(F.when(at_midnight, F.col(value))).alias("_mid"))
    marks = anchors.select(entity, "anchor_date").dropna().distinct().select(
        "*", F.lit(True).alias("_anchor"), *[F.lit(None).alias(c) for c in ("_all", "_mid")])
    line = Window.partitionBy(entity).orderBy(F.unix_date("anchor_date"))
    least = F.least(F.min("_all").over(line.rangeBetween(-before_days, after_days - 1)),
                    F.min("_mid").over(line.rangeBetween(after_days, after_days)))
    return per_day.unionByName(marks).select(entity, "anchor_date", "_anchor", least.alias(value)) \
        .filter(F.col("_anchor") & F.col(value).isNotNull()).drop("_anchor")


def range_pairs(anchors: DataFrame, history: DataFrame, entity: str,
                anchor_date: str, history_ts: str,
                before_days: int, after_days: int) -> DataFrame:
    """Pairs (anchor row, history row) of one entity within the anchor's window.

    The window is as in :func:`day_window_sums`.  Rows are joined on the
    entity and the day; each anchor joins the days its window touches, so a very
    active entity is spread over all its days, then the exact bounds are applied.  Columns of both inputs are kept; names must not clash except
    for ``entity``.
    """
    h = history.filter(F.col(history_ts).isNotNull()).withColumn("_day", F.to_date(F.col(history_ts)))
    lo = F.date_add(F.col(anchor_date), -before_days)
    hi = F.date_add(F.col(anchor_date), after_days)
    a = anchors.filter(F.col(anchor_date).isNotNull()).withColumn("_day", F.explode(F.sequence(lo, hi)))
    a = a.withColumn("_lo", lo.cast("timestamp_ntz")).withColumn("_hi", hi.cast("timestamp_ntz"))
    joined = a.join(h, on=[entity, "_day"], how="inner")
    joined = joined.filter(F.col(history_ts).between(F.col("_lo"), F.col("_hi")))
    return joined.drop("_day", "_lo", "_hi")
