"""Global positions in a sort order, computed across all partitions.

A window with ``orderBy`` and no ``partitionBy`` moves every row to a single
task.  Here the rows are range-partitioned and sorted in parallel; each
partition numbers its own rows, and per-partition offsets (one small row
per partition) turn local numbers into global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "pos",
                   checkpoint: bool = True) -> DataFrame:
    """Add a 1-based position column following ``order``.

    ``order`` should be a total order (append unique tie-breakers) so that a
    recomputed partition numbers its rows the same way.  The numbered rows
    are checkpointed before the offsets are computed, so both uses read the
    same numbering even if an executor is lost in between.
    """
    sorted_df = df.orderBy(*order)
    numbered = sorted_df.withColumn("_mid", F.monotonically_increasing_id())
    if checkpoint:
        numbered = numbered.checkpoint(eager=True)
    numbered = numbered.withColumn("_part", F.shiftright(F.col("_mid"), _LOW_BITS)) \
        .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOW_BITS) - 1))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: small enough for a single-task running sum.
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = numbered.join(F.broadcast(offsets), "_part")
    out = out.withColumn(name, (F.col("_off") + F.col("_local") + 1).cast("long"))
    return out.drop("_mid", "_part", "_local", "_off")
