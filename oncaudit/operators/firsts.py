"""First row per group, without funnelling a large group through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_key(col: str, ascending: bool = True, nulls_first: bool = True):
    """A struct field list that sorts ``col`` as asked under struct ordering."""
    c = F.col(col)
    null_flag = c.isNotNull() if nulls_first else c.isNull()
    if not ascending:
        raise ValueError("descending order keys are not supported; negate numerics instead")
    return [null_flag, c]


def first_per_group(df: DataFrame, keys: Sequence[str],
                    order: Sequence[tuple[str, bool]],
                    values: Sequence[str], extra: dict | None = None) -> DataFrame:
    """One row per distinct key: ``values`` taken together from the first row.

    ``order`` lists (column, nulls_first) pairs, all ascending.  The first
    row is found with ``min`` over a struct of the order keys and values,
    an aggregate Spark combines partially on each mapper, so a group holding
    a third of all rows costs no more than a small one.  All values come
    from the same row.
    """
    fields = []
    for i, (col, nulls_first) in enumerate(order):
        flag, c = order_key(col, True, nulls_first)
        fields += [flag.alias(f"_o{i}n"), c.alias(f"_o{i}")]
    fields += [F.col(v).alias(f"_v_{v}") for v in values]
    best = F.min(F.struct(*fields)).alias("_best")
    extra = extra or {}
    out = df.groupBy(*keys).agg(best, *[c.alias(n) for n, c in extra.items()])
    return out.select(*keys, *[F.col(f"_best._v_{v}").alias(v) for v in values], *extra)
