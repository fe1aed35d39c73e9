"""Where jobs keep checkpoints, streaming state and written tables.

The folder comes from the session setting ``spark.checkpoint.dir``, which a
cluster points at shared storage.  Only a local-mode session without that
setting gets a private temporary folder, created for it here.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = 2_000  # texts that a task holds at once on their way to Python


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        base = conf
    else:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            base = current
        elif spark.sparkContext.master.startswith("local"):
            base = tempfile.mkdtemp(prefix="oncaudit-")
        else:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder, from which later plans read it."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def lean_steps(spark: SparkSession) -> Iterator[None]:
    """Here queries leave no shuffle files behind and hand rows to Python in small batches.

    For jobs of many steps over whole texts that keep each result as a checkpoint, so that nothing reads the
    shuffle files again. Otherwise these stay until memory is next cleaned up.
    """
    wanted = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
              "spark.sql.execution.arrow.maxRecordsPerBatch": str(BATCH_ROWS)}
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Version of the layout of job state (stream checkpoints, upsert versions).
# A new layout gets new folders, so a job never resumes from state it cannot read.
STATE_LAYOUT = 3


def job_dir(spark: SparkSession, job: str, *key: object) -> str:
    """A stable folder for ``job`` over the given inputs, so a rerun resumes."""
    digest = hashlib.sha1(repr((STATE_LAYOUT, *key)).encode()).hexdigest()[:16]
    base = work_dir(spark)
    return f"{base.rstrip('/')}/oncaudit/{job}/{digest}"


def _status(spark: SparkSession, path: str, test: str) -> bool:
    """Ask the file system that Spark resolves ``path`` to, also for paths without a scheme."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and (test == "exists" or fs.getFileStatus(hpath).isFile())


def exists(spark: SparkSession, path: str) -> bool:
    return _status(spark, path, "exists")


def is_file(spark: SparkSession, path: str) -> bool:
    return _status(spark, path, "file")
