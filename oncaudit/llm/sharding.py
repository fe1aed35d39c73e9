"""Shards of near-equal size by histogram sort.

Rows are ordered by a hash of their text, then by id, so that equal texts are
neighbours.  The cuts between shards are found before anything moves: each
round counts the exact bytes between candidate boundaries over all partitions,
and splits further only those intervals in which a cut still lies too far from
its target.  A text with so many copies that its hash alone can't be cut is
split by id.  Then one range exchange puts every row into its place.

Only counts come to the driver, at most ``PROBES`` for a round and cut.  Null
texts have no bytes; an empty table gives no rows; rows that repeat in text and
id stay together unless a cut falls between them, which needs them to outweigh
the tolerance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncaudit.sources.workdir import work_dir

PROBE_BITS = 12
PROBES = 1 << PROBE_BITS
TOLERANCE = 0.001  # of a shard's size
ROW_BYTES = 16  # what a row takes besides its text


def _prefix(shift: int) -> Column:
    """The leading bits of the 128-bit key (hash, id), as text, down to ``shift`` bits from its end."""
    high = F.shiftrightunsigned(F.col("_hash"), max(0, shift - 64))
    if shift >= 64:
        return F.hex(high)
    return F.concat_ws(":", F.hex(high), F.hex(F.shiftrightunsigned(F.col("_id"), shift)))


def _splitters(keyed: DataFrame, shards: int) -> list[tuple[int, int]]:
    """The first key of every shard but the first, as unsigned (hash, id)."""
    total = keyed.agg(F.sum("size")).first()[0] or 0
    targets = [total * i / shards for i in range(1, shards)]
    tolerance = TOLERANCE * total / shards
    # An open cut: the interval that holds it starts at this key, after so many bytes.
    open_ = {i: (0, 0) for i in range(len(targets))}
    cuts: dict[int, int] = {}
    shift = 128
    while open_ and shift > 0:
        parents = {start >> shift for start, _ in open_.values()}
        within = keyed
        if shift < 128:
            names = [f"{p:X}" if shift >= 64 else f"{p >> (64 - shift):X}:{p & ((1 << (64 - shift)) - 1):X}" for p in parents]
            within = keyed.filter(_prefix(shift).isin(names))
        step = min(PROBE_BITS, shift - 64 if shift > 64 else shift)
        shift -= step
        counts = within.groupBy(_prefix(shift).alias("at")).agg(F.sum("size").alias("n")).collect()
        sizes = {}
        for r in counts:
            high, _, low = r["at"].partition(":")
            sizes[int(high, 16) if not low else (int(high, 16) << (64 - shift)) + int(low, 16)] = r["n"]
        still = {}
        ordered = sorted(sizes)
        for i, (start, below) in open_.items():
            parent = start >> (shift + step)
            for at in (a for a in ordered if a >> step == parent):
                after = below + sizes[at]
                if after >= targets[i]:
                    near, cut = min((abs(targets[i] - below), at), (abs(after - targets[i]), at + 1))
                    cuts[i] = cut << shift
                    if near > tolerance:
                        still[i] = (at << shift, below)
                    break
                below = after
        open_ = still
    return [divmod(min(cuts[i], (1 << 128) - 1), 1 << 64) for i in sorted(cuts)]


def _signed(x: int) -> int:
    """An unsigned 64-bit number in the order of signed ones."""
    return x - (1 << 63)


def shard_by_bytes(rows: DataFrame, shards: int, size: Column, group: Column, id_col: str = "doc_id") -> DataFrame:
    """All columns of ``rows`` with ``size``, ``shard`` and ``slot``.

    The sizes of the shards differ by a thousandth or by one row, as far as
    rows allow.  ``slot`` numbers a shard's rows from 0 without gaps.  Rows of
    equal ``group`` stay together where that leaves the sizes equal.
    """
    work_dir(rows.sparkSession)
    names: Sequence[str] = [c for c in rows.columns if c not in ("size", "shard", "slot")]
    keyed = rows.select(*names, size.cast("long").alias("size"), F.xxhash64(group).alias("_hash"),
                        F.coalesce(F.xxhash64(F.col(id_col)), F.lit(0)).alias("_id"))
    keyed = keyed.checkpoint(eager=True)
    flip = F.lit(-(1 << 63))
    high, low = F.col("_hash").bitwiseXOR(flip), F.col("_id").bitwiseXOR(flip)
    shard = F.lit(0)
    for h, i in _splitters(keyed.select("size", "_hash", "_id"), shards):
        shard = shard + F.when((high > _signed(h)) | ((high == _signed(h)) & (low >= _signed(i))), 1).otherwise(0)
    placed = keyed.withColumn("shard", shard.cast("int")) \
        .repartitionByRange("shard", high, low).sortWithinPartitions("shard", high, low) \
        .withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    # A partition's rows are numbered; what lies before it in a shard comes from one count per partition.
    part = F.shiftright("_row", 33).alias("_part")
    pieces = placed.groupBy(part, "shard").agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("first")).collect()
    before: dict[int, int] = {}
    offsets = []
    for p in sorted(pieces, key=lambda p: (p["_part"], p["shard"])):
        offsets.append((p["_part"], p["shard"], before.get(p["shard"], 0) - p["first"]))
        before[p["shard"]] = before.get(p["shard"], 0) + p["n"]
    table = rows.sparkSession.createDataFrame(offsets, "_part long, shard int, _offset long")
    return placed.withColumn("_part", F.shiftright("_row", 33)).join(F.broadcast(table), ["_part", "shard"]) \
        .select(*names, "size", "shard", (F.col("_row") + F.col("_offset")).alias("slot"))
