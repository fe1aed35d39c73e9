"""Splitting each entity's time line into fixed-length episodes.

An episode starts at an entity's first day and covers ``length`` days after it;
the first day beyond it starts the next episode.  The rule only needs each
entity's distinct days, which the calendar span of the data bounds (a few
thousand even for decades), whatever the number of events.  They are gathered
per entity and folded into the days on which episodes start; the events are
then labelled by a join on the entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def episodes(events: DataFrame, entity: str, ts: str, length: int) -> DataFrame:
    """Add ``episode_no`` (from 1) and ``episode_start`` (date) to each event.

    Events with a NULL entity or time are dropped.
    """
    ev = events.filter(F.col(entity).isNotNull() & F.col(ts).isNotNull())
    days = ev.select(entity, F.to_date(ts).alias("_day")).distinct() \
        .groupBy(entity).agg(F.sort_array(F.collect_list("_day")).alias("_days"))
    starts = F.aggregate("_days", F.array().cast("array<date>"), lambda found, day: F.when(
        (F.size(found) == 0) | (F.datediff(day, F.try_element_at(found, F.lit(-1))) > length),
        F.concat(found, F.array(day))).otherwise(found))
    started = days.select(entity, starts.alias("_starts"))
    number = F.size(F.filter("_starts", lambda s: s <= F.to_date(F.col(ts)))).alias("episode_no")
    return ev.join(started, entity).select("*", number) \
        .withColumn("episode_start", F.element_at("_starts", F.col("episode_no"))).drop("_starts")
