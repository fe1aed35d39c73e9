"""Delivering results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def report_sink(df: DataFrame, path: str | None = None,
                mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Return ``df``; with ``path``, also write it there as Parquet first.

    The written copy is read back, so callers downstream read the stored rows
    rather than recomputing the plan.
    """
    if path is None:
        return df
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)
