"""Loading the source tables with their declared schemas.

``load_sources`` reads each table, checks that every declared column is
present with a compatible type, and projects it to the declared schema, so
later stages see exactly the columns they expect and Parquet gets a narrow
read schema.  Extra stored columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oncaudit.sources.workdir import exists
from oncaudit.sources.schemas import SCHEMAS, TABLES


class SourceSchemaError(ValueError):
    """A source table lacks a declared column or stores it as another type."""


# Stored types that read losslessly as the declared type.
_WIDENING: dict[type, tuple[type, ...]] = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.StringType: (T.StringType,),
    T.TimestampNTZType: (T.TimestampNTZType,),
}


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    return isinstance(stored, _WIDENING[type(declared)])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` to the declared schema of ``table`` or raise."""
    declared = SCHEMAS[table]
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif not _compatible(stored[f.name], f.dataType):
            problems.append(
                f"column {f.name} is {stored[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}")
    if problems:
        raise SourceSchemaError(f"table {table}: " + "; ".join(problems))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def table_path(spark: SparkSession, base: str, table: str) -> str:
    """Location of ``table`` under ``base``: ``<table>.parquet`` or ``<table>``."""
    cand = os.path.join(base, f"{table}.parquet")
    if exists(spark, cand):
        return cand
    return os.path.join(base, table)


def read_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(spark, base, table)), table)


class Sources:
    """The ten source DataFrames of one audit.

    Tables are read on first use, so a query touching two tables reads (and
    checks) only those two.  Each table is read once per ``Sources``.
    """

    def __init__(self, frames: Mapping[str, DataFrame] | None = None, loader=None) -> None:
        self._frames = dict(frames or {})
        self._loader = loader

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            loader = self.__dict__["_loader"]
            if loader is None:
                raise AttributeError(f"table {name} was not given")
            frames[name] = loader(name)
        return frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Sources":
        """A copy with some tables replaced (conformed to their schemas)."""
        out = Sources(self._frames, self._loader)
        out._frames.update({k: conform(v, k) for k, v in tables.items()})
        return out


def load_sources(spark: SparkSession, base: str,
                 tables: Mapping[str, str] | None = None) -> Sources:
    """Read the ten tables from folder ``base`` (each on first use).

    ``tables`` optionally maps a table name to a catalog table or a path of its
    own, for sites that keep some tables elsewhere.
    """
    tables = dict(tables or {})

    def load(t: str) -> DataFrame:
        loc = tables.get(t)
        if loc is None:
            return read_table(spark, base, t)
        if "/" in loc or loc.endswith(".parquet"):
            return conform(spark.read.parquet(loc), t)
        return conform(spark.table(loc), t)

    return Sources(loader=load)


def sources_from_frames(frames: Mapping[str, DataFrame]) -> Sources:
    """Build :class:`Sources` from DataFrames, conforming each one."""
    return Sources({t: conform(frames[t], t) for t in TABLES})


def scan_sources(spark: SparkSession, base: str,
                 tables: Iterable[str] = TABLES) -> DataFrame:
    """One row per source table: its name, row count and declared width.

    Each table is read and conformed first, so a missing or incompatible
    column fails the job.  Row counts include repeated rows; Spark answers
    them from Parquet footers without reading column data.
    """
    parts = []
    for t in tables:
        df = read_table(spark, base, t)
        parts.append(
            df.groupBy().agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(t).alias("table_name"), "n_rows",
                    F.lit(len(SCHEMAS[t].fields)).cast("int").alias("n_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
