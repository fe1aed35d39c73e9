"""Conditional counts: one column per listed value in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_count(df: DataFrame, keys: Sequence[str], col: Column | str,
                values: Sequence[tuple[object, str]]) -> DataFrame:
    """Per key, how many rows have ``col`` equal to each value; empty cells are 0.

    ``values`` lists (value, output column) pairs.  Rows with unlisted values
    still produce their key's row.  Unlike ``pivot``, this needs one
    aggregation (one shuffle) and never leaves NULL cells.
    """
    c = F.col(col) if isinstance(col, str) else col
    aggs = [F.count(F.when(c == F.lit(v), F.lit(1))).alias(name) for v, name in values]
    return df.groupBy(*keys).agg(*aggs)


def pivot_any(df: DataFrame, keys: Sequence[str], col: Column | str,
              values: Sequence[tuple[object, str]]) -> DataFrame:
    """Per key, 1 if any row has ``col`` equal to the value, else 0 (int cells)."""
    c = F.col(col) if isinstance(col, str) else col
    aggs = [F.max(F.when(c == F.lit(v), F.lit(1)).otherwise(F.lit(0))).cast("int").alias(name)
            for v, name in values]
    return df.groupBy(*keys).agg(*aggs)
