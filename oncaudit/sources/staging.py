"""Named intermediate results shared by several readers.

``stage`` keeps a DataFrame under a session-wide name.  Staging again under
the same name replaces the earlier rows (and releases their cache); it never
appends.  Cached blocks lost with an executor are recomputed from lineage,
so a staged result survives executor loss.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def _is_cached(spark: SparkSession, name: str) -> bool:
    try:
        return spark.catalog.isCached(name)
    except Exception:
        return False


def stage(df: DataFrame, name: str,
          level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Register ``df`` as temp view ``name``, cached, replacing any earlier one."""
    spark = df.sparkSession
    if _is_cached(spark, name):
        spark.catalog.uncacheTable(name)
    df.createOrReplaceTempView(name)
    spark.catalog.cacheTable(name, level)
    return spark.table(name)


def release(spark: SparkSession, name: str) -> None:
    """Drop a staged result and free its cache."""
    if _is_cached(spark, name):
        spark.catalog.uncacheTable(name)
    spark.catalog.dropTempView(name)
