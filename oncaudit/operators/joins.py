"""Join helpers that keep a plan safe as the data grows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def split_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose keys are all non-NULL, and the rest.

    An equality join never matches a NULL key, but a shuffle sends all of
    them to one task.  Joining only the first part and adding the second
    back afterwards keeps that task from growing with the data.
    """
    cond: Column = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond), df.filter(~cond)


def with_null_columns(df: DataFrame, template: DataFrame, skip: Sequence[str] = ()) -> DataFrame:
    """Add every column of ``template`` (except ``skip``) to ``df`` as typed NULLs."""
    extra = [F.lit(None).cast(f.dataType).alias(f.name)
             for f in template.schema.fields if f.name not in skip and f.name not in df.columns]
    return df.select("*", *extra)


def left_join_chain(left: DataFrame, key: str, rights: Sequence[DataFrame]) -> DataFrame:
    """Left-join several tables on one key, keeping NULL-key rows out of the shuffles.

    Rows whose key is NULL match nothing; they are set aside once and come
    back with NULL right-hand columns.  Every right table is joined on the
    same key, so the left side is shuffled once and stays partitioned.
    """
    keyed, unkeyed = split_null_keys(left, [key])
    out = keyed
    for r in rights:
        out = out.join(r, on=key, how="left")
    nulls = [F.lit(None).cast(f.dataType).alias(f.name)
             for r in rights for f in r.schema.fields if f.name != key]
    return out.unionByName(unkeyed.select("*", *nulls))
