"""Byte-level BPE of whole texts, with long texts encoded in overlapping chunks.

A text up to ``CHUNK`` characters is split and encoded in one go.  A longer one
is cut into chunks that reach some way into the next one, and the chunks are
split into pre-tokens in parallel.  A chunk may begin in the middle of a
pre-token, but the split pattern only looks ahead: from the first boundary that
two neighbours have in common they agree for good.  There they are joined, so
the ids are those of the whole text.  If a pre-token is longer than the overlap
and there is no common boundary, the second chunk is split again from the last
boundary of the first.

Decoding concatenates the tokens' bytes, which gives the text's UTF-8 bytes
back.  Null and empty texts have no ids; repeated rows are encoded each.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 50_000
OVERLAP = 500
LOOK_AHEAD = 4  # the pattern's choice can depend on so many characters after a boundary
BATCH = 500


class ByteEncoder:
    """A tiktoken encoding and the pre-tokens' positions."""

    def __init__(self, ranks: bytes):
        import regex
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.split = regex.compile(PATTERN)

    def encode(self, text: str) -> bytes:
        """All ids of a text, little-endian."""
        return self.encoding.encode_to_numpy(text).astype("<u4", copy=False).tobytes() if text else b""

    def decode(self, ids: bytes) -> bytes:
        return self.encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())

    def pieces(self, text: str, last: bool) -> tuple[np.ndarray, np.ndarray, bytes]:
        """Where each pre-token begins (and the last ends), the ids before each, and the ids.

        Unless the text ends here, what its end may have changed is left out.
        """
        starts, before, ids = [0], [0], []
        total = 0
        for m in self.split.finditer(text):
            if not last and m.end() > len(text) - LOOK_AHEAD:
                break
            own = self.encoding._encode_single_piece(m[0])
            ids += own
            total += len(own)
            starts.append(m.end())
            before.append(total)
        return np.array(starts), np.array(before), np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> ByteEncoder:
    return ByteEncoder(ranks)


def stitch(encoder: ByteEncoder, chunks: Sequence[tuple[int, str, np.ndarray, np.ndarray, bytes]]) -> bytes:
    """The ids of a text from its chunks: (position, text, boundaries, ids before each, ids) in order."""
    out = []
    at, text, starts, before, ids = chunks[0]
    begin = 0  # index of the first boundary of the current chunk that counts
    for i, (next_at, next_text, next_starts, next_before, next_ids) in enumerate(chunks[1:], 1):
        common, mine, theirs = np.intersect1d(starts[begin:] + at, next_starts + next_at, assume_unique=True, return_indices=True)
        if len(common):
            end, start = begin + int(mine[0]), int(theirs[0])
        else:
            # Split again from the last sure boundary.
            end, start = len(starts) - 1, 0
            rest = text[int(starts[end]):]
            new_at = at + int(starts[end])
            next_text = rest + next_text[len(text) + at - next_at:]
            next_at = new_at
            next_starts, next_before, next_ids = encoder.pieces(next_text, i == len(chunks) - 1)
        out.append(ids[4 * int(before[begin]):4 * int(before[end])])
        at, text, starts, before, ids, begin = next_at, next_text, next_starts, next_before, next_ids, start
    out.append(ids[4 * int(before[begin]):])
    return b"".join(out)


def _encode(batches, ranks, checked: bool):
    encoder = _encoder(ranks.value)
    for batch in batches:
        for lo in range(0, len(batch), BATCH):
            part = batch.slice(lo, BATCH)
            texts = [t or "" for t in part.column("_text").to_pylist()]
            ids = [encoder.encode(t) for t in texts]
            out = part.drop_columns(["_text"]).append_column("token_ids", pa.array(ids, pa.binary()))
            if checked:
                same = [encoder.decode(i) == t.encode() for i, t in zip(ids, texts)]
                out = out.append_column("lossless", pa.array(same, pa.bool_()))
            yield out


def _pieces(batches, ranks):
    encoder = _encoder(ranks.value)
    for batch in batches:
        rows = [encoder.pieces(t, last) for t, last in zip(batch.column("_text").to_pylist(), batch.column("_last").to_pylist())]
        for i, name in enumerate(("starts", "before", "ids")):
            batch = batch.append_column(name, pa.array([r[i] if i == 2 else r[i].astype(np.int64).tobytes() for r in rows], pa.binary()))
        yield batch


def _joined(table: pa.Table, ranks, keep: Sequence[str], checked: bool) -> pa.Table:
    rows = table.select(["_at", "_text", "starts", "before", "ids"]).sort_by("_at").to_pylist()
    ids = stitch(_encoder(ranks.value), [
        (r["_at"], r["_text"], np.frombuffer(r["starts"], np.int64), np.frombuffer(r["before"], np.int64), r["ids"]) for r in rows])
    out = table.select(list(keep))[:1].append_column("token_ids", pa.array([ids], pa.binary()))
    if checked:
        ends = [r["_at"] for r in rows[1:]] + [None]
        text = "".join(r["_text"][:end and end - r["_at"]] for r, end in zip(rows, ends))
        out = out.append_column("lossless", pa.array([_encoder(ranks.value).decode(ids) == text.encode()], pa.bool_()))
    return out


def _decode(batches, ranks):
    encoder = _encoder(ranks.value)
    for batch in batches:
        for lo in range(0, len(batch), BATCH):
            part = batch.slice(lo, BATCH)
            yield part.append_column("decoded", pa.array([encoder.decode(t) for t in part.column("token_ids").to_pylist()], pa.binary()))


def _schema(rows: DataFrame, *more: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields), *more])


def encode(docs: DataFrame, ranks: bytes, keep: Sequence[str] = ("doc_id",), text_col: str = "text",
           checked: bool = False) -> DataFrame:
    """The columns ``keep`` and ``token_ids``, each text's ids as little-endian 32-bit integers.

    With ``checked``, the ids are decoded again at once and ``lossless`` tells
    whether that gives the text.  ``ranks`` is the content of a rank file: a token in base64 and its id on each line.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(*keep, F.col(text_col).alias("_text"))
    kept = rows.drop("_text")
    names = kept.columns
    made = ["token_ids binary", "lossless boolean"][:1 + checked]
    long_ = F.length("_text") > CHUNK
    short = rows.filter(~F.coalesce(long_, F.lit(False))).mapInArrow(lambda b: _encode(b, shared, checked), _schema(kept, *made))
    chunks = rows.filter(long_).withColumn("_row", F.monotonically_increasing_id()) \
        .withColumn("_at", F.explode(F.sequence(F.lit(0), F.length("_text") - 1, F.lit(CHUNK)))) \
        .withColumn("_last", F.col("_at") + CHUNK + OVERLAP >= F.length("_text")) \
        .withColumn("_text", F.substring("_text", F.col("_at") + 1, F.lit(CHUNK + OVERLAP))) \
        .repartition("_row", "_at")
    stitched = chunks.mapInArrow(lambda b: _pieces(b, shared), _schema(chunks, "starts binary", "before binary", "ids binary")) \
        .groupBy("_row").applyInArrow(lambda t: _joined(t, shared, names, checked), _schema(kept, *made))
    return short.unionByName(stitched)


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``tokens`` with the column ``decoded``: the bytes of its ``token_ids``."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)
    return tokens.mapInArrow(lambda b: _decode(b, shared), _schema(tokens, "decoded binary"))
