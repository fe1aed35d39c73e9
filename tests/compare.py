"""Comparing query results as bags of rows, whatever the engine."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm_value(x):
    if x is None:
        return None
    if isinstance(x, float):
        if math.isnan(x):
            return None
        if x.is_integer():
            return int(x)
        return round(x, 9)
    if isinstance(x, pd.Timestamp):
        return x.to_pydatetime()
    if isinstance(x, (bool,)):
        return x
    if hasattr(x, "item") and not isinstance(x, (str, bytes)):
        return _norm_value(x.item())
    return x


def rows_of(df: pd.DataFrame, dates: set[str] = frozenset()) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    out = []
    for r in df.itertuples(index=False):
        row = []
        for name, x in zip(df.columns, r):
            x = _norm_value(x)
            if name in dates and isinstance(x, dt.datetime):
                x = x.date()
            row.append(x)
        out.append(tuple(row))
    return sorted(out, key=repr)


def assert_same_bag(spark_df, duck_df: pd.DataFrame) -> None:
    sp = spark_df.toPandas()
    assert list(sp.columns) == list(duck_df.columns)
    dates = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    a, b = rows_of(sp, dates), rows_of(duck_df, dates)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only in Spark: {list(sa - sb)[:3]}; "
            f"only in reference: {list(sb - sa)[:3]}")
