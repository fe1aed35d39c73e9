"""Token ids of a corpus as wavelet matrices, one compressed file per shard.

A shard's ids are kept as bit planes, most significant first.  Below each
plane the ids are reordered, those with bit 0 before those with bit 1, so that
counting ones in a prefix of a plane (``rank``) follows an id down the planes.
That gives a single token by position, the number of times an id occurs before
a position, and where its n-th occurrence stands, without unpacking the shard.

The files are Parquet with one row each: the planes, the counts of ones before
every 512 bits, and where each document ends.  Documents stand in ascending
order of their id (null ids first; rows that repeat an id next to each other),
each closed by an end id.  A document is never split, so one longer than a
shard has its own.  An empty corpus is an empty table.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_TOKENS = 1_000_000
BLOCK_BITS = 512
CACHE_WORDS = 600_000
SLICE_BYTES = 4_000_000


@dataclass
class WaveletMatrix:
    """Bit planes of an id sequence with rank and select."""

    length: int
    zeros: np.ndarray  # per plane, how many ids have bit 0
    planes: np.ndarray  # planes x bytes
    ones: np.ndarray  # planes x blocks, ones before each block

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        blocks = len(ids) // BLOCK_BITS + 1
        zeros, planes = [], np.zeros((bits, blocks * BLOCK_BITS // 8), np.uint8)
        for row, shift in enumerate(range(bits - 1, -1, -1)):
            one = (ids >> ids.dtype.type(shift)) & ids.dtype.type(1) != 0
            packed = np.packbits(one)
            planes[row, :len(packed)] = packed
            low = ids[~one]
            zeros.append(len(low))
            ids = np.concatenate((low, ids[one]))
        inside = np.bitwise_count(planes.view(np.uint64)).reshape(bits, blocks, -1).sum(axis=2)
        ones = np.cumsum(inside, axis=1) - inside
        return cls(len(ids), np.array(zeros, np.int64), planes, ones.astype(np.uint32))

    def _rank(self, row: int, at: int) -> int:
        """Ones of a plane before a position."""
        block = at // BLOCK_BITS
        whole = np.unpackbits(self.planes[row, block * BLOCK_BITS // 8:at // 8 + 1])
        return int(self.ones[row, block]) + int(whole[:at - block * BLOCK_BITS].sum())

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for row, zero in enumerate(self.zeros.tolist()):
            bit = int(self.planes[row, at // 8] >> (7 - at % 8)) & 1
            value = 2 * value + bit
            before = self._rank(row, at)
            at = zero + before if bit else at - before
        return value

    def count(self, token: int, end: int | None = None) -> int:
        """How often an id occurs before a position (by default, at all)."""
        lo, hi = self._interval(token, self.length if end is None else end)
        return hi - lo

    def _interval(self, token: int, end: int) -> tuple[int, int]:
        if token >> len(self.zeros):
            return 0, 0
        lo, hi = 0, end
        for row, zero in enumerate(self.zeros.tolist()):
            a, b = self._rank(row, lo), self._rank(row, hi)
            lo, hi = (zero + a, zero + b) if token >> (len(self.zeros) - 1 - row) & 1 else (lo - a, hi - b)
        return lo, hi

    def find(self, token: int, nth: int) -> int:
        """The position of an id's occurrence number ``nth``, from 0; -1 if there are fewer."""
        lo, hi = self._interval(token, self.length)
        if nth >= hi - lo:
            return -1
        at = lo + nth
        for row in range(len(self.zeros) - 1, -1, -1):
            bit = token >> (len(self.zeros) - 1 - row) & 1
            wanted = at - int(self.zeros[row]) if bit else at
            before = self.ones[row].astype(np.int64)
            if not bit:
                before = np.arange(len(before)) * BLOCK_BITS - before
            block = int(np.searchsorted(before, wanted, side="right")) - 1
            own = np.unpackbits(self.planes[row, block * BLOCK_BITS // 8:(block + 1) * BLOCK_BITS // 8]) == bit
            at = block * BLOCK_BITS + int(np.flatnonzero(own)[wanted - before[block]])
        return at

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        ids = np.zeros(self.length, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for shift, row in enumerate(range(len(self.zeros) - 1, -1, -1)):
            one = np.unpackbits(self.planes[row], count=self.length).view(bool)
            back = np.empty_like(ids)
            back[~one] = ids[:self.zeros[row]]
            back[one] = ids[self.zeros[row]:] | ids.dtype.type(1 << shift)
            ids = back
        return ids


# The characters that byte-level vocabularies use for bytes: printable ones
# stand for themselves, the others follow from 256 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in set(_SHOWN)]
_BYTE_CHARS = {**{b: chr(b) for b in _SHOWN}, **{b: chr(256 + i) for i, b in enumerate(_HIDDEN)}}
_LATIN_END = "ɐ"
_DOTTED_I = "\u0130"
_WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_WITH_MARKS = re.compile(r"([^\W\d_]+)([^\w\s']+)")


def _is_plain(word: str) -> bool:
    """Whether a word's letters and marks can be encoded apart.

    Not if accents are yet to be composed, with a dotted capital I (its lower case
    has a mark) or with characters that the library may know as letters and Python doesn't.
    """
    return word.isascii() or _DOTTED_I not in word and unicodedata.is_normalized("NFC", word) \
        and all(unicodedata.category(c) != "Cn" for c in word)


class WordEncoder(dict):
    """Ids of words without white space around them, as bytes; each new word is encoded once.

    Fits tokenizers that drop white space and fold case, so that a word's ids
    do not depend on its neighbours.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        latin = word.isascii() or max(word) < _LATIN_END and _DOTTED_I not in word
        if latin and word.isalpha():
            # Letters only: what the library's normaliser and splitter would hand to its model.
            lower = word.lower()
            if lower != word:
                out = self[lower]
            else:
                shown = word if word.isascii() else "".join(map(_BYTE_CHARS.__getitem__, word.encode()))
                out = array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()
        elif (m := _WITH_MARKS.fullmatch(word)) and (latin or _is_plain(word)):
            out = self[m[1]] + self[m[2]]
        else:
            out = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = out
        return out

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text; each distinct word of the texts is looked up once."""
        if len(self) > CACHE_WORDS:
            self.clear()
        words, places = _words(texts)
        distinct = words.dictionary_encode()
        bare = pc.ascii_trim_whitespace(distinct.dictionary).to_numpy(zero_copy_only=False)
        ids = pa.array(map(self.__getitem__, bare.tolist()), pa.large_binary()).take(distinct.indices)
        starts, stretch = _layout(ids)
        ends = starts[places].tolist()
        return [stretch[a:b].tobytes() for a, b in zip(ends, ends[1:])]


def _layout(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where the values of a large string or binary column start, its end included, and all their bytes."""
    _, starts, stretch = column.buffers()
    if not len(column) or stretch is None:
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    starts = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    return starts - starts[0], np.frombuffer(stretch, np.uint8)[starts[0]:starts[-1]]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, each with the white space that ends it, and how many stand before each text."""
    starts, stretch = _layout(texts.cast(pa.large_string()).fill_null(""))
    last = _WHITE[stretch]
    last[starts[1:][np.diff(starts) > 0] - 1] = True
    ends = np.concatenate(([0], np.flatnonzero(last) + 1))
    words = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(stretch))
    return words, np.searchsorted(ends, starts)


def _slices(batch: pa.RecordBatch):
    """A batch in stretches of rows with about ``SLICE_BYTES`` of text; a longer text stands alone."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(size // SLICE_BYTES)) + 1).tolist(), len(batch)]
    for lo, hi in zip(cuts, cuts[1:]):
        if lo < hi:
            yield batch.slice(lo, hi - lo)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _encode(batches, definition, end_id: int):
    encoder = _encoder(definition.value)
    end = np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for part in _slices(batch):
            ids = [own + end for own in encoder.encode(part.column(1))]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])


_SHARD = "part long, before long, length long, doc_ids array<{}>, ends binary, zeros binary, planes binary, ones binary"


def _write_shards(batches, id_type: pa.DataType):
    part, before = TaskContext.get().partitionId(), 0
    docs, ids, size = [], [], 0

    def shard() -> pa.RecordBatch:
        tokens = np.concatenate([np.frombuffer(i, "<u4") for i in ids])
        if not len(tokens) or tokens.max() < 1 << 16:
            tokens = tokens.astype(np.uint16)
        w = WaveletMatrix.build(tokens)
        ends = np.cumsum([len(i) // 4 for i in ids])
        return pa.RecordBatch.from_arrays(
            [pa.array([part]), pa.array([before]), pa.array([w.length]), pa.array([docs], pa.list_(id_type)),
             *(pa.array([a.tobytes()], pa.binary()) for a in (ends, w.zeros, w.planes, w.ones))],
            ["part", "before", "length", "doc_ids", "ends", "zeros", "planes", "ones"])

    for batch in batches:
        for doc, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if docs and size + len(own) // 4 > SHARD_TOKENS:
                yield shard()
                docs, ids, before, size = [], [], before + size, 0
            docs.append(doc)
            ids.append(own)
            size += len(own) // 4
    if docs:
        yield shard()


def _matrix(row: dict) -> WaveletMatrix:
    zeros = np.frombuffer(row["zeros"], np.int64)
    planes = np.frombuffer(row["planes"], np.uint8).reshape(len(zeros), -1)
    return WaveletMatrix(row["length"], zeros, planes, np.frombuffer(row["ones"], np.uint32).reshape(len(zeros), -1))


def _read_shards(batches, id_type: pa.DataType):
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            tokens = _matrix(row).tokens().astype("<u4").tobytes()
            ends = np.frombuffer(row["ends"], np.int64)
            starts = np.concatenate(([0], ends[:-1]))
            ids = [tokens[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
            for lo in range(0, len(ids), 500):
                own = ids[lo:lo + 500]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(own)), pa.array(row["doc_ids"][lo:lo + 500], id_type),
                     pa.array(starts[lo:lo + 500] + row["before"]), pa.array(own, pa.binary())],
                    ["part", "doc_id", "start", "ids"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text with a tokenizers definition (its JSON) and write the shards to ``path``."""
    from pyspark.sql.pandas.types import to_arrow_type

    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    id_type = docs.schema[id_col].dataType
    arrow_id = to_arrow_type(id_type)
    # Texts move, not ids: a range exchange reads its input twice, and encoding is the costly part.
    docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") \
        .mapInArrow(lambda b: _write_shards(_encode(b, definition, end_id), arrow_id), _SHARD.format(id_type.simpleString())) \
        .write.option("maxRecordsPerFile", 1).option("compression", "zstd").mode("overwrite").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ``doc_id``, ``start`` (ids before it in the corpus) and ``ids`` (little-endian)."""
    from pyspark.sql.pandas.types import to_arrow_type

    shards = spark.read.parquet(path)
    id_type = shards.schema["doc_ids"].dataType.elementType
    arrow_id = to_arrow_type(id_type)
    # One sum for each partition that wrote shards.
    before, offsets = 0, []
    for r in shards.groupBy("part").agg(F.sum("length").alias("n")).orderBy("part").collect():
        offsets.append((r["part"], before))
        before += r["n"]
    table = spark.createDataFrame(offsets, "part long, _offset long")
    return shards.mapInArrow(lambda b: _read_shards(b, arrow_id),
                             f"part long, doc_id {id_type.simpleString()}, start long, ids binary") \
        .join(F.broadcast(table), "part").select("doc_id", (F.col("start") + F.col("_offset")).alias("start"), "ids")
