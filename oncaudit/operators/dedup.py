"""Duplicate handling over whole rows (NULLs compare equal)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``cols`` (all columns by default); NULLs are equal."""
    return (df.select(*cols) if cols else df).distinct()


def row_copies(df: DataFrame, cols: Sequence[str] | None = None,
               min_copies: int = 1, name: str = "copies") -> DataFrame:
    """Each distinct row with its number of occurrences, kept when >= ``min_copies``."""
    cols = list(cols or df.columns)
    out = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
    return out.filter(F.col(name) >= min_copies) if min_copies > 1 else out


def group_count(df: DataFrame, keys: Sequence[str], col: str, name: str = "n") -> DataFrame:
    """Per key, the number of non-NULL values of ``col`` (0 for an all-NULL group)."""
    return df.groupBy(*keys).agg(F.count(F.col(col)).alias(name))
