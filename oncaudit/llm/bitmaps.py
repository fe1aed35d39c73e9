"""Bitmaps of fixed size that tell which 64-bit hashes a table may hold.

A bitmap never misses a hash that was put in, and lets some others through; its
size does not depend on the table, so that it can go to every task.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 25  # of a hash, that choose its place: 4 MB a bitmap


def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = hashes.view(np.uint64) >> np.uint64(64 - BITS)
    return (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63))


def _words(batches, hashed):
    for batch in batches:
        hashes = hashed(*(batch.column(i).to_numpy().view(np.uint64) for i in range(batch.num_columns - 1)))
        marks = batch.column(batch.num_columns - 1).to_numpy()
        for which in range(int(np.bitwise_or.reduce(marks)).bit_length()):
            at, bit = _places(hashes[marks >> which & 1 > 0])
            order = np.argsort(at)
            at, bit = at[order], bit[order]
            start = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1]))) if len(at) else at
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(start), which)), pa.array(at[start]),
                 pa.array(np.bitwise_or.reduceat(bit, start).view(np.int64) if len(at) else at)], ["which", "word", "bits"])


def bitmaps(keys: DataFrame, marks: str, how_many: int, hashed=lambda key: key) -> list[np.ndarray]:
    """``how_many`` bitmaps of the rows' hashes; bit i of column ``marks`` puts a row into bitmap i.

    ``hashed`` makes one hash of the other columns.
    """
    rows = keys.select(*[c for c in keys.columns if c != marks], F.col(marks).cast("long")).filter(F.col(marks) > 0)
    found = rows.mapInArrow(partial(_words, hashed=hashed), "which long, word long, bits long") \
        .groupBy("which", "word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros((how_many, 1 << (BITS - 6)), np.uint64)
    out[found.column("which").to_numpy(), found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return list(out)


def holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash, whether it may have been put in."""
    at, bit = _places(hashes)
    return bitmap[at] & bit != 0
