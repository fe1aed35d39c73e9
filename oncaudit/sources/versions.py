"""Tables kept across runs.

Every write makes a new version of the table and leaves earlier ones as they are,
so readers never see half a table and a failed run changes nothing: a version
counts once it is complete. Superseded versions stay until the site's own
retention removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oncaudit.sources.workdir import exists


def _versions(spark: SparkSession, path: str) -> tuple[int | None, int]:
    """The last complete version and the first free number."""
    last, number = None, 0
    while exists(spark, f"{path}/v={number}"):
        if exists(spark, f"{path}/v={number}/_SUCCESS"):
            last = number
        number += 1
    return last, number


def save_version(df: DataFrame, path: str, format: str = "parquet", **options: str) -> DataFrame:
    """Write ``df`` as the table's next version and return the stored rows."""
    new = f"{path}/v={_versions(df.sparkSession, path)[1]}"
    df.write.format(format).options(**options).save(new)
    return df.sparkSession.read.format(format).options(**options).schema(df.schema).load(new)


def read_version(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table's last complete version; no rows if there is none."""
    last = _versions(spark, path)[0]
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/v={last}")
