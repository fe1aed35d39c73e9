"""Near-duplicate documents by a join of parity sketches.

A document is its set of distinct word shingles; two documents link when the
Jaccard similarity of their sets reaches a threshold.  The join is exact:

* Documents are dealt into size bands.  Within a band, the top bits of a
  shingle's hash choose one of the band's blocks and each block holds the XOR
  of its shingles' hashes.  One differing shingle changes one block, so the
  number of blocks in which two sketches differ (and the Hamming distance of
  any bits taken from them) never exceeds the sets' symmetric difference.
* The threshold bounds that difference by ``D``.  With more than ``D`` filled
  blocks one must agree, and one that agrees is among the first ``D + 1`` of
  both documents in any common order.  So that many blocks go into an equality
  join, however the rest of the documents look.
* Shingles that many documents share would fill that join with chance
  matches.  They are left out of the sketches.  A document that then has too
  few blocks for the guarantee also joins on its single shingles; as both
  partners of such a pair do, no link is lost.
* Documents that share a block are first compared with one pivot of the block,
  and only blocks that still hold several components are compared further,
  across components.  A family of copies so costs one comparison a member;
  members that differ too much from their pivot meet all others, which for the
  largest blocks happens in tiles of bounded size.  A tile holds the sets
  themselves and returns only the links that join its components.
* Any other comparison begins with the Hamming distance of two short parity sketches.
  Only if it allows the pair are the sets themselves fetched and intersected.

Equal sets are one node from the start.  Nulls, empty texts and texts without
words have no shingles and link with nothing; a text of fewer words than a
shingle is one shingle.  Repeated rows and ids are rows of one node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from oncaudit.llm.minmax_duplicates import BROADCAST_MOST, joining_links
from oncaudit.llm.words import mix, shingle_sets, slices, word_hashes
from oncaudit.operators.components import compact, link_components
from oncaudit.sources.workdir import checkpointed, lean_steps, work_dir

WIDTH = 5
SIMILARITY_PERCENT = 75
BAND_BITS = 2  # a band's largest size is four times its smallest
PART_ENTRIES = 1_000_000  # sketch blocks that one task compares at a time
FLUSH_ENTRIES = 400_000  # sketch blocks that a task holds before it sends them on
SAMPLE_DOCS = 8_000  # documents among which common shingles are looked for
SAMPLE_REPEATS = 4  # in so many of them a shingle counts as common
PARITY_LEAST = 256  # bits of the shortest parity sketch
JOINED_MOST = 64  # nodes of a block that a plain join compares; larger blocks are compared in tiles
TILE_NODES = 2_000
TILE_SHINGLES = 4_000_000
WANTED_BITS = 23  # a bitmap of so many address bits tells which sets are fetched
COMMON_MOST = 400_000  # so many of the commonest are kept; only speed depends on it

_ENTRY = np.dtype([("key", "<u8"), ("node", "<i8")])


def _node(shingles: np.ndarray) -> int:
    """The identity of a set: equal sets, and only they (but for chance), have equal ones."""
    parts = np.array([np.bitwise_xor.reduce(shingles), shingles.sum(dtype=np.uint64)])
    return int(mix(mix(parts[:1]) + parts[1:] + np.uint64(len(shingles))).view(np.int64)[0])


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    for lo, hi in slices(texts):
        yield lo, shingle_sets(*word_hashes(texts.slice(lo, hi - lo)), width)


def parity(shingles: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each of at least two places a shingle."""
    bits = max(PARITY_LEAST, 1 << (2 * len(shingles) - 1).bit_length())
    place = (shingles & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(place, minlength=bits) & 1).tobytes()


def folded(sketch: bytes, size: int) -> np.ndarray:
    """A parity sketch as one of ``size`` bytes, as if it had been made with fewer places."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, size // 8), axis=0)


def _describe(batches, width: int):
    for batch in batches:
        size, node, bits = [], [], []
        for _, sets in _sets(batch.column(1), width):
            size += [len(s) for s in sets]
            node += [_node(s) if len(s) else None for s in sets]
            bits += [parity(s) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(size, pa.int64()), pa.array(node, pa.int64()), pa.array(bits, pa.binary())],
            ["doc_id", "n_shingles", "node", "parity"])


def _all_shingles(batches, width: int):
    for batch in batches:
        for _, sets in _sets(batch.column(0), width):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], ["shingle"])


def sketch_keys(shingles: np.ndarray, common: np.ndarray, percent: int = SIMILARITY_PERCENT) -> np.ndarray:
    """The join keys of a set: of two sets that reach the threshold, at least one key is equal.

    ``shingles`` is sorted and distinct, ``common`` tells which are left out of the sketches.
    """
    n, out = len(shingles), []
    largest = n * 100 // percent
    band = (n.bit_length() - 1) // BAND_BITS
    rare = shingles[~common]
    for level in {band, (largest.bit_length() - 1) // BAND_BITS}:
        bits = BAND_BITS * (level + 1)
        # Of sets with n and m shingles: the symmetric difference at the threshold.
        partner = min(largest, (1 << bits) - 1)
        most = (n + partner) * (100 - percent) // (100 + percent)
        if len(rare):
            block = rare >> np.uint64(64 - bits)
            start = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
            keys = mix(np.bitwise_xor.reduceat(rare, start) + mix(block[start] + np.uint64(level << 56)))
        else:
            keys = rare
        if len(keys) > most + 1:
            keys = np.partition(keys, most)[:most + 1]
        elif len(keys) <= most:
            # The common ones last, so that they are joined only where nothing else is left.
            single = mix(shingles ^ np.uint64(0x5851F42D4C957F2D + level)) >> np.uint64(1) | common.astype(np.uint64) << np.uint64(63)
            out.append(np.partition(single, most)[:most + 1] if n > most + 1 else single)
        out.append(keys)
    return np.concatenate(out)


def half_node(node: np.ndarray) -> np.ndarray:
    """The upper half of each node, enough to find the node again among all of them."""
    return (node >> np.int64(32)).astype(np.int32)


def _packed(entries: np.ndarray, parts: int) -> pa.RecordBatch:
    """Blocks of entries by the part that compares them: half of each key and half of its node.

    So an entry has eight bytes, however many parts its document's keys go to.
    A key met more than once in these entries is known to match; its entries
    are spread over all parts, and one of them also goes where its key belongs.
    """
    entries = np.unique(entries)
    key = entries["key"]
    first = np.concatenate(([True], key[1:] != key[:-1]))
    again = ~first | np.concatenate((~first[1:], [False]))
    rows = []
    for known, own, at in ((False, entries[first], key[first]), (True, entries[again], entries["node"][again].view(np.uint64))):
        part = (at % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cut = np.searchsorted(part[order], np.arange(parts + 1))
        own = own[order]
        keys = own["key"] if known else (own["key"] >> np.uint64(32)).astype(np.uint32)
        halves = half_node(own["node"])
        rows += [(p, known, keys[a:b].tobytes(), halves[a:b].tobytes())
                 for p, (a, b) in enumerate(zip(cut[:-1], cut[1:])) if b > a]
    part, known, *data = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(known), *(pa.array(d, pa.binary()) for d in data)],
                                      ["part", "known", "keys", "halves"])


def _sketches(batches, width: int, percent: int, parts: int, common: np.ndarray):
    held, count = [], 0
    for batch in batches:
        for _, sets in _sets(batch.column(0), width):
            sizes = np.array([len(s) for s in sets])
            flat = np.concatenate(sets)
            at = np.searchsorted(common, flat)
            often = common[np.minimum(at, len(common) - 1)] == flat if len(common) else np.zeros(len(flat), bool)
            ends = np.cumsum(sizes)
            for s, end in zip(sets, ends):
                if len(s):
                    keys = sketch_keys(s, often[end - len(s):end], percent)
                    entry = np.empty(len(keys), _ENTRY)
                    entry["key"], entry["node"] = keys, _node(s)
                    held.append(entry)
                    count += len(keys)
            if count >= FLUSH_ENTRIES:
                yield _packed(np.concatenate(held), parts)
                held, count = [], 0
    if count:
        yield _packed(np.concatenate(held), parts)


def _shared(table: pa.Table, parts: int) -> pa.Table:
    """The entries of one part whose key occurs more than once.

    Within a part half a key is enough: the few that agree by chance are told apart later.
    """
    part = int(table.column("part")[0].as_py())
    keys, halves = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
    new_keys, new_halves = [np.zeros(0, np.uint32)], [np.zeros(0, np.int32)]
    for known, key, half in zip(*(table.column(c).to_pylist() for c in ("known", "keys", "halves"))):
        (halves if known else new_halves).append(np.frombuffer(half, np.int32))
        if known:
            full = np.frombuffer(key, np.uint64)
            keys.append(full % np.uint64(parts) << np.uint64(32) | full >> np.uint64(32))
        else:
            new_keys.append(np.frombuffer(key, np.uint32))
    key, half = np.concatenate(new_keys), np.concatenate(new_halves)
    order = np.argsort(key)
    key, half = key[order], half[order]
    same = key[1:] == key[:-1]
    keep = np.concatenate((same, [False])) | np.concatenate(([False], same)) if len(key) else np.zeros(0, bool)
    keys.append(key[keep].astype(np.uint64) | np.uint64(part << 32))
    halves.append(half[keep])
    return pa.table({"key": np.concatenate(keys).view(np.int64), "half": np.concatenate(halves)})


def _blocks(entries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each different set of nodes that share a key, as rows ``key`` and ``node``; ``shares`` counts its keys.

    Similar documents agree in most of their keys, and one of these tells as much as all.
    """
    own = checkpointed(entries.repartition("key").dropDuplicates(["key", "half"]))
    digest = F.xxhash64(*[F.bit_xor(F.xxhash64("half", F.lit(i))) for i in range(2)])
    return own.join(own.groupBy("key").agg(digest.alias("_block")), "key") \
        .groupBy(F.col("_block").alias("key"), "half").agg(F.count(F.lit(1)).alias("shares")) \
        .join(nodes.select("node", F.shiftright("node", 32).cast("int").alias("half")).distinct(), "half").drop("half")


def _wanted_sets(batches, width: int, wanted: np.ndarray):
    """Sets whose node is in the bitmap (and a few that only share a bit with one)."""
    for batch in batches:
        nodes, found = [], []
        for _, sets in _sets(batch.column(0), width):
            for s in sets:
                if len(s):
                    node = _node(s)
                    place = (node & ((1 << 64) - 1)) >> (64 - WANTED_BITS)
                    if int(wanted[place >> 6]) >> (place & 63) & 1:
                        nodes.append(node)
                        found.append(s.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(found, pa.binary())], ["node", "shingles"])


def _bitmap(nodes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size of the nodes, put together by Spark."""
    place = F.shiftrightunsigned("node", 64 - WANTED_BITS)
    rows = nodes.groupBy(F.shiftright(place, 6).alias("word")) \
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits")).toArrow()
    out = np.zeros(1 << (WANTED_BITS - 6), np.uint64)
    out[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return out


def _near(batches, percent: int):
    """Pairs whose parity sketches differ no more than sets at the threshold can."""
    for batch in batches:
        total = batch.column("na").to_numpy() + batch.column("nb").to_numpy()
        apart = np.zeros(len(batch), np.int64)
        for i, (a, b) in enumerate(zip(batch.column("pa").to_pylist(), batch.column("pb").to_pylist())):
            size = min(len(a), len(b))
            apart[i] = np.bitwise_count(folded(a, size) ^ folded(b, size)).sum()
        yield batch.select(["a", "b"]).filter(pa.array(apart * (100 + percent) <= total * (100 - percent)))


def _joining(table: pa.Table, percent: int) -> pa.Table:
    """The links that join the components of one tile, fewer than it has nodes."""
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")]
    links = joining_links(table.column("node").to_numpy(), table.column("component").to_numpy(), sets, percent)
    return pa.table({name: pa.array([link[i] for link in links], pa.int64()) for i, name in enumerate("ab")})


def _similar(batches, percent: int):
    for batch in batches:
        keep = []
        for a, b in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b))
            both = np.concatenate((x, y))
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= percent * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _common_shingles(texts: DataFrame, rows: int, width: int) -> np.ndarray:
    """Hashes of shingles that a large share of the documents has, from a sample."""
    share = min(1.0, SAMPLE_DOCS / max(rows, 1))
    sample = texts.filter(F.abs(F.xxhash64("text") % 1_000_000) < int(share * 1_000_000) + 1).distinct()
    often = sample.mapInArrow(partial(_all_shingles, width=width), "shingle long") \
        .groupBy("shingle").count().filter(F.col("count") >= SAMPLE_REPEATS) \
        .orderBy(F.desc("count"), "shingle").limit(COMMON_MOST).select("shingle").toArrow()
    return np.sort(often.column(0).to_numpy().view(np.uint64))


def _linked_nodes(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Every row's ``doc_id`` and set, and the components of the nodes that have links."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    known = compact(docs.mapInArrow(partial(_describe, width=width),
                                    f"doc_id {id_type}, n_shingles long, node long, parity binary"))
    rows, total = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    texts = docs.select("text")
    parts = 1 + total // (2 * PART_ENTRIES)
    found = texts.mapInArrow(
        partial(_sketches, width=width, percent=percent, parts=parts,
                common=_common_shingles(texts, rows, width)),
        "part long, known boolean, keys binary, halves binary") \
        .groupBy("part").applyInArrow(lambda t: _shared(t, parts), "key long, half int")
    matches = compact(_blocks(found, known.filter("node IS NOT NULL")))

    # Compare every node of a block with the node that shares most: of edited copies, the original.
    shares = matches.groupBy("node").agg(F.sum("shares").alias("_shares"))
    pivots = matches.join(shares, "node").groupBy("key").agg(F.max(F.struct("_shares", "node")).alias("_top")) \
        .select("key", F.col("_top.node").alias("a"))
    pairs = compact(matches.join(pivots, "key").filter("a <> node").select("a", F.col("node").alias("b")).distinct())
    sketches = compact(matches.select("node").distinct()
                       .join(known.select("node", F.col("n_shingles").alias("n"), "parity"), "node").dropDuplicates(["node"]))

    def sets_of(nodes: DataFrame) -> DataFrame:
        """The shingles of the nodes, from one more pass over the texts."""
        return compact(texts.mapInArrow(partial(_wanted_sets, width=width, wanted=_bitmap(nodes)), "node long, shingles binary")
                       .join(nodes, "node", "left_semi").dropDuplicates(["node"]))

    def linked(candidates: DataFrame) -> DataFrame:
        """The pairs whose sets reach the threshold."""
        sides = [sketches.select(F.col("node").alias(c), F.col("n").alias(f"n{c}"), F.col("parity").alias(f"p{c}")) for c in "ab"]
        near = compact(candidates.join(sides[0], "a").join(sides[1], "b")
                       .filter(f"100 * least(na, nb) >= {percent} * greatest(na, nb)")
                       .mapInArrow(partial(_near, percent=percent), "a long, b long"))
        sets = sets_of(near.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        return near.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a") \
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b") \
            .select("a", "b", "left", "right").mapInArrow(partial(_similar, percent=percent), "a long, b long")

    links = compact(linked(pairs))
    labels = link_components(links)

    def still_open(labels: DataFrame) -> DataFrame:
        """The entries of blocks that hold several components."""
        placed = matches.join(labels, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
        mixed = placed.groupBy("key").agg(F.min("component").alias("_lo"), F.max("component").alias("_hi"), F.count(F.lit(1)).alias("size")) \
            .filter("_lo <> _hi").select("key", "size")
        return compact(placed.join(mixed, "key").join(sketches.select("node", "n"), "node"))

    def in_tiles(large: DataFrame) -> DataFrame:
        """Links across the components of large blocks: each node goes into every tile of its row and column."""
        totals = large.groupBy("key").agg(F.sum("n").alias("_all"))
        tiles = F.ceil(F.greatest(F.col("size") / TILE_NODES, F.col("_all") / TILE_SHINGLES)).cast("int")
        dealt = large.join(totals, "key").withColumn("i", F.pmod(F.hash("node"), tiles)) \
            .withColumn("j", F.explode(F.sequence(F.lit(0), tiles - 1))) \
            .select("key", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"), "node", "component")
        return dealt.join(sets_of(large.select("node").distinct()), "node") \
            .groupBy("key", "i", "j").applyInArrow(lambda t: _joining(t, percent), "a long, b long")

    # What is not yet connected within a block is compared across its components.
    compared = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    open_ = still_open(labels)
    large = open_.filter(F.col("size") > JOINED_MOST)
    if not large.isEmpty():
        links = compact(links.unionByName(in_tiles(large)))
        labels = link_components(links)
        open_ = still_open(labels)
    small = open_.filter(F.col("size") <= JOINED_MOST)
    left = small.select("key", F.col("node").alias("a"), F.col("component").alias("ca"), F.col("n").alias("na"))
    right = small.select("key", F.col("node").alias("b"), F.col("component").alias("cb"), F.col("n").alias("nb"))
    joined = left.join(right, "key").filter("ca < cb") \
        .filter(f"100 * least(na, nb) >= {percent} * greatest(na, nb)") \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    across = compact(joined.distinct().join(compared, ["a", "b"], "left_anti"))
    more = None if across.isEmpty() else compact(linked(across))
    if more is not None and not more.isEmpty():
        labels = link_components(links.unionByName(more))
    return known, labels


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = WIDTH, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles``, ``component_id``, ``node`` and ``stays``.

    ``component_id`` is the smallest id that links reach, the row's own
    included; ``node`` identifies the row's shingle set (NULL without
    shingles).  Null ids take part, but never become a component's id unless
    all are null.  ``stays`` holds for one id and set of each component, and for
    rows without shingles.
    """
    work_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    with lean_steps(docs.sparkSession):
        known, labels = _linked_nodes(docs, width, percent)
    sizes = known.filter("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    groups = sizes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("group"), "first_id")
    # Ids can repeat on different texts, so what stays is told by the set as well.
    smallest = groups.groupBy("group").agg(
        F.min("first_id").alias("component_id"), F.min(F.struct(F.col("first_id").isNull(), "first_id", "node")).alias("_top"))
    named = groups.join(smallest, "group").select("node", "component_id", (F.col("node") == F.col("_top.node")).alias("_first"))
    return known.filter("node IS NOT NULL").join(named, "node") \
        .select("doc_id", "n_shingles", "component_id", "node",
                (F.col("_first") & F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("stays")) \
        .unionByName(known.filter("node IS NULL").select(
            "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "node", F.lit(True).alias("stays")))


def _with_node(batches, column: int, width: int, name: str):
    for batch in batches:
        nodes = [_node(s) if len(s) else None for _, sets in _sets(batch.column(column), width) for s in sets]
        yield batch.append_column(name, pa.array(nodes, pa.int64()))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component the smallest id stays.

    Rows without shingles stay.  If rows of the component repeat that id, one of
    them stays; different texts with equal or null ids don't affect each other.
    """
    marked = compact(near_duplicates(docs, id_col, text_col).filter("node IS NOT NULL")
                     .groupBy("doc_id", "node", "stays").count().filter("NOT stays OR count > 1"))
    free = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name, so it clashes with none
    rows = docs.mapInArrow(partial(_with_node, column=docs.columns.index(text_col), width=WIDTH, name=free),
                           StructType([*docs.schema.fields, StructField(free, LongType())]))

    def matching(wanted: DataFrame, how: str, rows: DataFrame = rows) -> DataFrame:
        # Sixteen bytes a row, whatever the ids are.
        w = wanted.select(F.xxhash64("doc_id").alias(f"{free}id"), F.col("node").alias(f"{free}of"))
        if w.count() <= BROADCAST_MOST:  # Otherwise Spark would shuffle all texts.
            w = F.broadcast(w)
        return rows.join(w, (F.xxhash64(id_col) == F.col(f"{free}id")) & (F.col(free) == F.col(f"{free}of")), how)

    kept, repeated = matching(marked.filter("NOT stays"), "left_anti"), marked.filter("stays")
    if repeated.isEmpty():
        return kept.drop(free)
    return matching(repeated, "left_anti", kept).unionByName(
        matching(repeated, "left_semi", kept).dropDuplicates([id_col, free])).drop(free)
