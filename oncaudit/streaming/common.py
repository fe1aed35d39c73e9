"""Shared pieces of the streaming jobs.

Every job reads ``list_values`` as a stream of Parquet files and joins it to
static tables derived from the other sources.  The static side is written
once per job folder (and reused on restart), so micro-batches read a
narrow, already-joined table instead of re-running its plan.  Output goes
either to Spark's exactly-once file sink, or through ``foreachBatch`` into
one folder per batch id, overwritten if the batch is replayed, which makes
the writes idempotent.  Everything lives under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncaudit.sources.schemas import SCHEMAS
from oncaudit.sources.tables import table_path
from oncaudit.sources.workdir import exists, is_file


def list_values_stream(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """``list_values`` as a stream, with its declared schema."""
    r = spark.readStream.schema(SCHEMAS["list_values"])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        # The file source lists folders or glob patterns; a pattern matching
        # only this file's name streams a single-file table.
        head, name = os.path.split(path)
        path = f"{head}/{name[:-1]}[{name[-1]}]"
    return r.parquet(path)


def stream_path(spark: SparkSession, source_dir: str, stream_dir: str | None) -> str:
    return stream_dir or table_path(spark, source_dir, "list_values")


def static_table(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Write ``build()`` to ``path`` once (a _SUCCESS marker shows it is complete); read it."""
    if not exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def batch_writer(path: str, partition: str = "batch"):
    """A ``foreachBatch`` function writing each batch to its own folder, replayably."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/{partition}={batch_id}")
    return write


def latest_per_key(spark: SparkSession, path: str, schema: str, keys: list[str],
                   values: list[str], partition: str = "batch") -> DataFrame:
    """The newest value of each key across per-batch folders (empty when none)."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(f"{schema}, {partition} long").parquet(path)
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(partition)).alias("_v")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
