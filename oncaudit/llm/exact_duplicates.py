"""Exact duplicates across immutable snapshots, screened by binary-fuse filters.

Documents arrive in batches.  A batch's equal texts are grouped by digest among
themselves.  Then each earlier snapshot is asked whether it has a digest: a
static binary-fuse filter per bucket of digests (about nine bits a digest)
answers without reading the snapshot, and only digests that pass are looked up
in the snapshot's own buckets, where the bytes of the two texts are compared.
Groups that prove equal there are merged; what no filter lets through stays apart.
A batch becomes a snapshot itself and never changes afterwards.

Texts are equal if their UTF-8 bytes are; null counts as empty.  Of equal
texts the row with the largest id stays (one of them if that row repeats; a
null id only if there is no other).  Only digests, ids and counts are shuffled,
grouped before they move, so a text with any number of copies is one row a
task; whole texts move only for the byte check, one for each group and batch.
The few largest groups are broadcast to their rows, so their copies never meet in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oncaudit.llm.words import mix
from oncaudit.sources.workdir import work_dir

BUCKET_DIGESTS = 200_000  # digests of a snapshot per filter, about
ARITY = 3
LARGE_GROUPS = 1_000  # at most so many groups are broadcast


def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The slots of each key, in three neighbouring segments, and its one-byte fingerprint."""
    h = mix(keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
    first = ((h >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    inner = np.uint64(segment - 1)
    slots = np.stack([(first + np.uint64(i)) * np.uint64(segment) + ((h >> np.uint64(11 * i)) & inner)
                      for i in range(ARITY)])
    return slots.astype(np.int64), (mix(h) & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """A binary-fuse filter of distinct 64-bit keys: no false negatives, 0.4 % false positives."""
    n = len(keys)
    segment = 1 << max(2, min(11, int(np.log(max(n, 2)) / np.log(3.33) + 2.25)))
    size = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 3))) + 4 * segment
    segments = max(1, int(np.ceil(size / segment)) - ARITY + 1)
    table_size = (segments + ARITY - 1) * segment
    for seed in range(1, 1000):
        slots, prints = _places(keys, seed, segment, segments)
        # Peel: a slot that only one remaining key has settles that key.
        counts = np.bincount(slots.ravel(), minlength=table_size)
        owner = np.zeros(table_size, np.int64)
        for row in slots:
            np.bitwise_xor.at(owner, row, np.arange(n))
        left = np.ones(n, bool)
        rounds = []
        while True:
            alone = np.flatnonzero(counts == 1)
            ready, at = np.unique(owner[alone], return_index=True)
            if not len(ready):
                break
            rounds.append((ready, alone[at]))
            left[ready] = False
            for row in slots[:, ready]:
                np.subtract.at(counts, row, 1)
                np.bitwise_xor.at(owner, row, ready)
        if not left.any():
            table = np.zeros(table_size, np.uint8)
            for ready, slot in reversed(rounds):
                others = np.bitwise_xor.reduce(table[slots[:, ready]], axis=0) ^ table[slot]
                table[slot] = others ^ prints[ready]
            return np.array([seed, segment, segments], np.uint32).tobytes() + table.tobytes()
    raise ValueError("keys of a filter must be distinct")


def in_filter(data: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter."""
    seed, segment, segments = np.frombuffer(data[:12], np.uint32).tolist()
    table = np.frombuffer(data, np.uint8, offset=12)
    slots, prints = _places(keys, seed, segment, segments)
    return np.bitwise_xor.reduce(table[slots], axis=0) == prints


def _filter_keys(digests: pa.ChunkedArray) -> np.ndarray:
    """The first eight bytes of each digest."""
    flat = b"".join(d[:8] for d in digests.to_pylist())
    return np.frombuffer(flat, np.uint64)


def _build(table: pa.Table) -> pa.Table:
    keys = np.unique(_filter_keys(table.column("digest")))
    return pa.table({"bucket": table.column("bucket")[:1], "filter": pa.array([build_filter(keys)], pa.binary())})


def _screen(new: pa.Table, filters: pa.Table) -> pa.Table:
    if not len(new) or not len(filters):
        return new.select(["digest"])[:0]
    hits = np.zeros(len(new), bool)
    keys = _filter_keys(new.column("digest"))
    for f in filters.column("filter").to_pylist():
        hits |= in_filter(f, keys)
    return new.select(["digest"]).filter(pa.array(hits))


def _with_digest(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each row's id, text as bytes and SHA-256 digest."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("bytes")) \
        .withColumn("digest", F.unhex(F.sha2("bytes", 256)))


def _semi(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose id and digest are wanted; null ids are equal."""
    w = wanted.select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    return rows.join(w, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left_semi")


def snapshot_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """One filter per bucket of a snapshot's digests."""
    return groups.select(_bucket(buckets), "digest").groupBy("bucket").applyInArrow(_build, "bucket long, filter binary")


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")


def screen(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The digests of a new batch that a snapshot's filters let through."""
    return groups.select(_bucket(buckets), "digest").groupBy("bucket") \
        .cogroup(filters.groupBy("bucket")).applyInArrow(_screen, "digest binary")


def duplicate_groups(docs: DataFrame, batches: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``doc_id`` and ``digest`` with ``keep_id`` and ``group_size`` of its text.

    The rows are taken in as ``batches`` batches, dealt by their id; each is
    screened against the snapshots of those before it.
    """
    work_dir(docs.sparkSession)
    deal = F.pmod(F.hash("doc_id"), F.lit(batches))
    rows = _with_digest(docs, id_col, text_col).drop("bytes").withColumn("batch", deal).checkpoint(eager=True)
    grouped = rows.groupBy("batch", "digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")) \
        .checkpoint(eager=True)
    size = grouped.agg(F.count(F.lit(1)), F.coalesce(F.sum("group_size"), F.lit(0))).first()
    buckets = 1 + size[0] // (batches * BUCKET_DIGESTS)
    again = None
    for b in range(1, batches):
        new = grouped.filter(F.col("batch") == b)
        for old in range(b):
            snapshot = grouped.filter(F.col("batch") == old)
            passed = screen(new, snapshot_filters(snapshot, buckets), buckets)
            both = passed.join(snapshot, "digest").select("digest", F.lit(old).alias("home"), F.col("keep_id").alias("old_id")) \
                .join(new.select("digest", "batch", F.col("keep_id").alias("new_id")), "digest")
            again = both if again is None else again.unionByName(both)
    if again is not None:
        grouped = _merged(grouped, _same_bytes(docs, again.checkpoint(eager=True), id_col, text_col))

    # Groups above this share of all rows are few, whatever the number of rows.
    large = F.col("group_size") > size[1] // LARGE_GROUPS
    hot = F.broadcast(grouped.filter(large))
    return rows.join(hot, ["batch", "digest"]).unionByName(
        rows.join(hot, ["batch", "digest"], "left_anti").join(grouped.filter(~large), ["batch", "digest"])).drop("batch")


def _same_bytes(docs: DataFrame, pairs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The pairs of groups whose texts, one of each side, are equal byte for byte."""
    wanted = pairs.select("digest", F.explode(F.array("old_id", "new_id")).alias("doc_id")).distinct()
    texts = _semi(_with_digest(docs, id_col, text_col), wanted).select("doc_id", "digest", "bytes") \
        .dropDuplicates(["doc_id", "digest"])
    old, new = (texts.select("digest", F.col("doc_id").alias(i), F.col("bytes").alias(t))
                for i, t in (("old_id", "old"), ("new_id", "new")))
    compared = pairs.withColumnsRenamed({"old_id": "_o", "new_id": "_n"}).join(old, "digest").join(new, "digest") \
        .filter("old_id <=> _o AND new_id <=> _n") \
        .select("digest", "batch", "home", (F.col("old") == F.col("new")).alias("same")).checkpoint(eager=True)
    if not compared.filter("NOT same").isEmpty():
        raise ValueError("different texts share a SHA-256 digest")
    return compared.drop("same")


def _merged(grouped: DataFrame, pairs: DataFrame) -> DataFrame:
    """The groups of all batches, each with the id and size of the whole it belongs to.

    A group belongs to the first batch in which its text was found.
    """
    homes = pairs.groupBy("batch", "digest").agg(F.min("home").alias("home"))
    placed = grouped.join(homes, ["batch", "digest"], "left").withColumn("home", F.coalesce("home", "batch"))
    whole = placed.groupBy("home", "digest").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    return placed.select("batch", "digest", "home").join(whole, ["home", "digest"]).drop("home").checkpoint(eager=True)


def exact_duplicates(docs: DataFrame, batches: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    found = duplicate_groups(docs, batches, id_col, text_col)
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    # A row that repeats with its id: the first of them stays.
    first = F.row_number().over(Window.partitionBy("digest", "doc_id").orderBy("doc_id")) == 1
    out = found.filter(stays).withColumn("kept", first).unionByName(found.filter(~stays).withColumn("kept", F.lit(False)))
    return out.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def without_duplicates(docs: DataFrame, batches: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, all columns as they are."""
    stays = duplicate_groups(docs, batches, id_col, text_col).filter(F.col("doc_id").eqNullSafe(F.col("keep_id"))) \
        .groupBy("doc_id", "digest").count().checkpoint(eager=True)
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256))
    tagged = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), digest.alias("digest"))
    once, repeated = _semi(tagged, stays.filter("count = 1")), stays.filter("count > 1")
    if not repeated.isEmpty():
        once = once.unionByName(_semi(tagged, repeated).dropDuplicates(["doc_id", "digest"]))
    return once.select("row.*")
