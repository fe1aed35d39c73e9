"""Connected components of a graph held as a table of edges.

Two steps alternate: every node points its larger neighbours at its smallest
neighbour, then its smaller neighbours and itself.  Both are grouped
aggregations and a join, and they shorten paths quickly, so the number of
steps follows the logarithm of the longest chain and needs no limit.  Each
step's edges are checkpointed: the lineage stays short and a lost executor
costs one step at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_ROWS = 50_000
LEAST_TASKS = 8


def compact(df: DataFrame) -> DataFrame:
    """``df`` checkpointed, in no more partitions than its rows need.

    A shuffle writes files for every partition it reads; for a small table in
    very many partitions they would take more disk than the rows.
    """
    kept = df.checkpoint(eager=True)
    return kept.coalesce(max(LEAST_TASKS, kept.count() // TASK_ROWS))


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (or not larger) neighbours at its smallest neighbour."""
    around = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        around = around.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    else:
        around = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    smallest = around.groupBy("u").agg(F.min("v").alias("m")) \
        .select("u", F.least("u", "m").alias("m"))
    joined = around.join(smallest, "u")
    if larger:
        return joined.filter(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return joined.select(F.col("v").alias("a"), F.col("m").alias("b")) \
        .unionByName(smallest.select(F.col("u").alias("a"), F.col("m").alias("b")))


def _state(edges: DataFrame) -> tuple:
    """A digest of the whole edge set, equal for two steps only if nothing changed."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def link_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for all linked nodes.

    ``edges`` has two columns of one orderable type; direction, repeats and
    loops do not matter, and rows with a NULL end are ignored.  Nodes whose
    only edge is a loop are left out.
    """
    a, b = edges.columns
    now = compact(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b").distinct())
    before, state = None, _state(now)
    while state != before:
        for larger in (True, False):
            now = _star(now, larger).filter("a <> b").distinct() \
                .coalesce(max(LEAST_TASKS, state[0] // TASK_ROWS))
        now = compact(now)
        before, state = state, _state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def connected_components(nodes: DataFrame, edges: Sequence[DataFrame], node: str) -> DataFrame:
    """Smallest ``node`` value of each node's component.

    ``nodes`` has column ``node``; each edge table has ``node`` and one
    attribute column ``attr`` that its nodes share (no NULLs).  Output:
    ``node`` and ``component``.
    """
    links = None
    for e in edges:
        hub = e.groupBy("attr").agg(F.min(node).alias("_hub"))
        found = e.join(hub, "attr").filter(F.col(node) != F.col("_hub")).select(node, "_hub")
        links = found if links is None else links.unionByName(found)
    everyone = nodes.select(node).distinct()
    if links is None:
        return everyone.withColumn("component", F.col(node))
    labels = link_components(links).withColumnRenamed("node", node)
    return everyone.join(labels, node, "left") \
        .select(node, F.coalesce("component", node).alias("component"))
