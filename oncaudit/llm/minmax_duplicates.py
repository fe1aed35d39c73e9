"""Near-duplicate documents by min-max hashing.

A document is its set of distinct word shingles; two documents link when the
Jaccard similarity of their sets reaches a threshold.

* Each of 144 random orders of all shingles gives a set two values, its first
  and its last shingle. Two sets agree in either with a chance equal to their
  similarity, so the signature has 288 values for 144 hashes a shingle.
* Bands of six values go into an equality join. A pair at 80 % similarity shares
  none of the 48 bands in one case of two million; at 5 %, one pair in a million
  is compared in vain.
* Documents that share a band are first compared with one of them, the document
  that shares most bands. Bands whose documents are then still in several
  components are compared across these: small bands pair by pair, large ones in
  tiles of bounded size that hold the sets and return only the links that join
  components, fewer than they have documents.
* Every link is confirmed on the full sets.

Equal sets are one node from the start. Nulls, empty texts and texts without
words have no shingles and link with nothing; a text of fewer words than a
shingle is one shingle. Repeated rows and ids are rows of one node, and null ids
take part without naming a component, unless all its ids are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncaudit.llm.words import mix, shingle_sets, slices, word_hashes
from oncaudit.operators.components import compact, link_components
from oncaudit.sources.workdir import work_dir

WIDTH = 2
SIMILARITY_PERCENT = 80
ORDERS = 144
BAND_VALUES = 6
BANDS = 2 * ORDERS // BAND_VALUES
JOINED_MOST = 32  # documents of a band that a plain join compares; larger bands are compared in tiles
TILE_NODES = 2_000
TILE_SHINGLES = 4_000_000
BROADCAST_MOST = 1_000_000  # text hashes, 8 bytes each, that go to every task

_rng = np.random.default_rng(20240901)
_FLIP = _rng.integers(0, 1 << 32, ORDERS, dtype=np.uint32)
_SPREAD = _rng.integers(0, 1 << 31, ORDERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLACE = _rng.integers(0, 1 << 63, BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def set_nodes(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """An identity for each set of shingles: equal sets, and only they (but for chance), have equal ones."""
    return mix(mix(np.bitwise_xor.reduceat(flat, start)) + np.add.reduceat(flat, start) + size.astype(np.uint64)).view(np.int64)


def signatures(flat: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Least and greatest value of each set under every order; one column for each set."""
    short = (flat >> np.uint64(32)).astype(np.uint32)
    out = np.empty((2, ORDERS, len(start)), np.uint32)
    for i in range(ORDERS):
        placed = (short ^ _FLIP[i]) * _SPREAD[i]
        np.minimum.reduceat(placed, start, out=out[0, i])
        np.maximum.reduceat(placed, start, out=out[1, i])
    return out.reshape(2 * ORDERS, -1)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One row of keys for each set: sets that agree in all values of a band have an equal key."""
    values = signature.reshape(BANDS, BAND_VALUES, -1).astype(np.uint64)
    total = (values * _PLACE[None, :, None]).sum(axis=1, dtype=np.uint64)
    return mix(total + np.arange(BANDS, dtype=np.uint64)[:, None] * _PLACE[0]).T


def _sets(texts: pa.Array, width: int) -> Iterator[list[np.ndarray]]:
    for lo, hi in slices(texts):
        yield shingle_sets(*word_hashes(texts.slice(lo, hi - lo)), width)


def _flat(sets: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """All shingles, where each set that isn't empty starts and its size, and which sets these are."""
    size = np.array([len(s) for s in sets])
    filled = np.flatnonzero(size)
    return np.concatenate(sets), (np.cumsum(size) - size)[filled], size[filled], filled


def _describe(batches, width: int):
    for batch in batches:
        sizes, nodes, keys = [], [], []
        for sets in _sets(batch.column(2), width):
            flat, start, size, filled = _flat(sets)
            n, node, key = np.zeros(len(sets), np.int64), np.full(len(sets), None), np.full(len(sets), None)
            if len(filled):
                n[filled] = size
                node[filled] = set_nodes(flat, start, size)
                key[filled] = list(band_keys(signatures(flat, start)).view(np.int64))
            sizes += n.tolist()
            nodes += node.tolist()
            keys += key.tolist()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "text_hash", "n_shingles", "node", "keys"])


def _shingles(batches, width: int):
    for batch in batches:
        for sets in _sets(batch.column(0), width):
            flat, start, size, filled = _flat(sets)
            if len(filled):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_nodes(flat, start, size)), pa.array([sets[i].tobytes() for i in filled], pa.binary())], ["node", "shingles"])


def _similar(batches, percent: int):
    for batch in batches:
        keep = []
        for a, b in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b))
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def joining_links(node: np.ndarray, component: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between the sets that join their components, none that is implied by earlier ones."""
    size = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    owner = np.repeat(np.arange(len(sets)), size)[order]
    ordered = flat[order]
    group = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    many = np.diff(np.append(group, len(ordered)))
    code = np.empty(len(flat), np.int64)
    code[order] = np.repeat(np.arange(len(group)), many)
    ends = np.cumsum(size)
    own = np.unique(component, return_inverse=True)[1]
    out = []
    # Every link has an end outside the largest component.
    for i in np.flatnonzero(own != np.bincount(own).argmax()).tolist():
        other = own != own[i]
        if not other.any():
            break
        mine = code[ends[i] - size[i]:ends[i]]
        length = many[mine]
        at = np.arange(length.sum()) + np.repeat(group[mine] - np.cumsum(length) + length, length)
        shared = np.bincount(owner[at], minlength=len(sets))
        for j in np.flatnonzero(other & (100 * shared >= percent * (size + size[i] - shared))).tolist():
            if own[j] != own[i]:
                out.append((int(node[i]), int(node[j])))
                own[own == own[j]] = own[i]
    return out


def _tile(table: pa.Table, percent: int) -> pa.Table:
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")]
    links = joining_links(table.column("node").to_numpy(), table.column("component").to_numpy(), sets, percent)
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def minmax_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      width: int = WIDTH, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that links reach, the row's own
    included; ``kept`` tells whether it is the row's own id.
    """
    work_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    known = docs.mapInArrow(partial(_describe, width=width),
                            f"doc_id {id_type}, text_hash long, n_shingles long, node long, keys array<long>").checkpoint()
    nodes = known.filter("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("text_hash", "n_shingles", "keys")).alias("_one")) \
        .select("node", "first_id", "_one.*").checkpoint()
    entries = nodes.select("node", F.col("n_shingles").alias("n"), F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.min("node").alias("_lo"), F.max("node").alias("_hi"), F.count(F.lit(1)).alias("size")) \
        .filter("_lo <> _hi").select("key", "size")
    matches = compact(entries.join(shared, "key"))

    def sets_of(wanted: DataFrame) -> DataFrame:
        """The shingles of the wanted nodes, from one text of each."""
        hashes = compact(nodes.join(wanted, "node", "left_semi").select("text_hash").distinct())
        if hashes.count() <= BROADCAST_MOST:  # Otherwise Spark would shuffle all texts.
            hashes = F.broadcast(hashes)
        return docs.join(hashes, "text_hash", "left_semi").dropDuplicates(["text_hash"]).select("text") \
            .mapInArrow(partial(_shingles, width=width), "node long, shingles binary").dropDuplicates(["node"])

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs whose sets reach the threshold."""
        sets = compact(sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()))
        return compact(pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
                       .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
                       .select("a", "b", "left", "right").mapInArrow(partial(_similar, percent=percent), "a long, b long"))

    fits = f"100 * least(na, nb) >= {percent} * greatest(na, nb)"
    shares = matches.groupBy("node").agg(F.count(F.lit(1)).alias("_shares"))
    pivots = matches.join(shares, "node").groupBy("key").agg(F.max(F.struct("_shares", "node", "n")).alias("_top")) \
        .select("key", F.col("_top.node").alias("a"), F.col("_top.n").alias("na"))
    pairs = compact(matches.join(pivots, "key").filter("a <> node").withColumnRenamed("n", "nb").filter(fits)
                    .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct())
    links = linked(pairs)
    labels = link_components(links)

    # Bands that still hold several components.
    placed = matches.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("_lo"), F.max("component").alias("_hi"), F.sum("n").alias("_all")) \
        .filter("_lo <> _hi").select("key", "_all")
    left_open = compact(placed.join(mixed, "key"))
    small = left_open.filter(F.col("size") <= JOINED_MOST)
    sides = [small.select("key", F.col("node").alias(c), F.col("component").alias(f"c{c}"), F.col("n").alias(f"n{c}")) for c in "ab"]
    across = compact(sides[0].join(sides[1], "key").filter("a < b AND ca <> cb").filter(fits).select("a", "b").distinct()
                     .join(pairs, ["a", "b"], "left_anti"))
    more = linked(across)
    large = left_open.filter(F.col("size") > JOINED_MOST)
    tiles = F.ceil(F.greatest(F.col("size") / TILE_NODES, F.col("_all") / TILE_SHINGLES)).cast("int")
    dealt = large.withColumn("i", F.pmod(F.hash("node"), tiles)).withColumn("j", F.explode(F.sequence(F.lit(0), tiles - 1))) \
        .select("key", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"), "node", "component")
    if not large.isEmpty():
        sets = compact(sets_of(large.select("node").distinct()))
        more = more.unionByName(compact(dealt.join(sets, "node").groupBy("key", "i", "j")
                                        .applyInArrow(lambda t: _tile(t, percent), "a long, b long")))
    if not more.isEmpty():
        labels = link_components(links.unionByName(more))

    groups = nodes.select("node", "first_id").join(labels, "node", "left").withColumn("_group", F.coalesce("component", "node"))
    names = groups.groupBy("_group").agg(F.min("first_id").alias("component_id"))
    named = groups.join(names, "_group").select("node", "component_id")
    # Rows without shingles have a NULL node, which finds no partner here.
    return known.filter("node IS NOT NULL").join(named, "node").select("doc_id", "n_shingles", "component_id") \
        .unionByName(known.filter("node IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
