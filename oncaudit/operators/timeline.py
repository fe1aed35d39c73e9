"""Looking up events of one entity around given times.

A patient's visits lie on a time line. Questions such as "how many visits until
then" or "which is the next one" are answered within each day first and then
over one row a day, so no task holds more than one entity's single day or its
calendar, however active the entity is, and no pairs of events are made.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def around(probes: DataFrame, events: DataFrame, entity: Sequence[str], ts: str, count: str, value: str) -> DataFrame:
    """For every different (entity, time) of ``probes``, what lies before and after it.

    ``events`` has at most one row for an entity and time, with a number
    ``count`` and a ``value``.  Output: entity, time, ``n_until``, the sum of
    ``count`` up to and including that time, and ``next``, time and value of the
    first later event whose value is not NULL.
    """
    entity = list(entity)
    known = events.select(*entity, ts, F.lit(0).alias("_probe"), F.col(count).alias("_n"), F.col(value).alias("_value"))
    asked = probes.select(*entity, ts).distinct().select(
        *entity, ts, F.lit(1).alias("_probe"), F.lit(0).alias("_n"), F.lit(None).cast(known.schema["_value"].dataType).alias("_value"))
    event = F.when(F.col("_value").isNotNull(), F.struct(F.col(ts).alias("ts"), F.col("_value").alias("value")))
    line = known.unionByName(asked).withColumn("_day", F.to_date(ts)).withColumn("_event", event)

    # Probes come after events of the same time, so what follows them is later.
    day = Window.partitionBy(*entity, "_day").orderBy(ts, "_probe")
    here = line.select(
        *entity, "_day", ts, "_probe", F.sum("_n").over(day.rowsBetween(Window.unboundedPreceding, 0)).alias("_today"),
        F.first("_event", ignorenulls=True).over(day.rowsBetween(1, Window.unboundedFollowing)).alias("_later")).filter("_probe = 1")
    days = line.groupBy(*entity, "_day").agg(F.sum("_n").alias("_total"), F.min("_event").alias("_first"))
    calendar = Window.partitionBy(*entity).orderBy("_day")
    days = days.select(
        *entity, "_day", F.sum("_total").over(calendar.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.first("_first", ignorenulls=True).over(calendar.rowsBetween(1, Window.unboundedFollowing)).alias("_next"))
    return here.join(days, [*entity, "_day"]).select(
        *entity, ts, (F.col("_today") + F.coalesce("_before", F.lit(0))).alias("n_until"), F.coalesce("_later", "_next").alias("next"))
