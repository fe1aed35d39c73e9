"""Numbering rows within a key in order, without sending a key to one task.

``Window.partitionBy(key)`` puts every row of a key into one task, which
stalls when one key holds a large share of the data.  Here the rows are
range-partitioned on (key, order), so a large key is spread over several
partitions; each partition numbers its own segment of every key, and a
small table of per-segment counts and last values (one row per partition
and key) carries the numbering and the previous row across partition
boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL equals NULL; right keys are dropped."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond).drop(*[f"_r_{k}" for k in keys])


def sequence_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    order_names: Sequence[str], prev: Sequence[str] = (),
                    seq_name: str = "seq", checkpoint: bool = True) -> DataFrame:
    """Add ``seq`` (1-based order within ``keys``) and ``prev_<c>`` for each ``prev`` column.

    ``order`` must make rows unique within a key (include tie-breakers) so
    the numbering is the same if a partition is recomputed.  ``order_names``
    are the plain column names behind ``order`` (used to order segments).
    """
    keys = list(keys)
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    staged = df.repartitionByRange(*sort_cols).withColumn("_seg", F.spark_partition_id())
    if checkpoint:
        staged = staged.checkpoint(eager=True)
    w_local = Window.partitionBy("_seg", *keys).orderBy(*order)
    local = staged.withColumn("_local", F.row_number().over(w_local))
    for c in prev:
        local = local.withColumn(f"_lprev_{c}", F.lag(F.col(c)).over(w_local))
    last = [F.max_by(F.col(c), F.col("_local")).alias(f"_last_{c}") for c in prev]
    segs = local.groupBy("_seg", *keys).agg(F.count(F.lit(1)).alias("_n"), *last)
    # Per key, segments in partition order; a key spans at most as many rows here as partitions.
    w_seg = Window.partitionBy(*keys).orderBy("_seg")
    segs = segs.select(
        "_seg", *keys,
        F.coalesce(F.sum("_n").over(w_seg.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        *[F.lag(f"_last_{c}").over(w_seg).alias(f"_pprev_{c}") for c in prev])
    out = join_null_safe(local, segs, ["_seg", *keys])
    out = out.withColumn(seq_name, (F.col("_off") + F.col("_local")).cast("int"))
    for c in prev:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_local") == 1, F.col(f"_pprev_{c}"))
                             .otherwise(F.col(f"_lprev_{c}")))
    drop = ["_seg", "_local", "_off"] + [f"_lprev_{c}" for c in prev] + [f"_pprev_{c}" for c in prev]
    return out.drop(*drop)
