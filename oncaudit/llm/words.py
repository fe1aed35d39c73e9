"""Words and shingles of many texts at once, as 64-bit hashes in numpy arrays.

Operators that compare word sequences share this module.  A text is taken as
UTF-8 bytes; A-Z fold to a-z and every byte for which ``separators`` is true
ends a word.  Word hashes come from one running sum over the bytes, so the
cost does not depend on the number of words, and texts are taken in slices of
bounded size so that memory does not grow with an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 250_000

_rng = np.random.default_rng(20240229)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_POSITION = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]

# Space and the control characters from tab to carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True

# Every ASCII byte but letters and digits; bytes of other characters belong to words.
NOT_ALPHANUMERIC = np.ones(256, dtype=bool)
NOT_ALPHANUMERIC[48:58] = NOT_ALPHANUMERIC[65:91] = NOT_ALPHANUMERIC[97:123] = False
NOT_ALPHANUMERIC[128:] = False

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse, for positions below ``n``."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + SLICE_BYTES // 4)
        for i, base in enumerate((_ODD, _ODD_INVERSE)):
            p = np.full(size, base)
            p[0] = 1
            _powers[i] = np.multiply.accumulate(p)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most_bytes`` of text each (one row at least)."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(size + 1)
    lo = 0
    while lo < len(size):
        base = ends[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(ends, base + most_bytes, side="right")))
        yield lo, hi
        lo = hi


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, a space after each, and where each text starts (and the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    spaced = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()),
                                         pa.scalar(" ", pa.large_string()))
    _, offsets, data = spaced.buffers()
    at = np.frombuffer(offsets, np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def stretches(raw: np.ndarray, separators: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges that cover ``raw`` and end with a separator, so that memory does not grow with a text.

    They have at most ``SLICE_BYTES`` bytes, unless a single word is longer.
    """
    lo = 0
    while lo < len(raw):
        size = SLICE_BYTES
        while lo + size < len(raw) and not separators[raw[lo:lo + size]].any():
            size *= 2
        hi = lo + size
        if hi < len(raw):
            hi -= int(separators[raw[lo:hi]][::-1].argmax())
        yield lo, min(hi, len(raw))
        lo = hi


def word_edges(raw: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends."""
    edge = np.flatnonzero(np.diff(np.concatenate(([False], ~separators[raw], [False]))))
    return edge[::2], edge[1::2]


def range_hashes(raw: np.ndarray, start: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
    """For each array of ends, the hashes of the bytes from ``start`` to there; A-Z count as a-z."""
    power, inverse = _power_tables(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * power[:len(raw)], out=total[1:])
    return [mix((total[end] - total[start]) * inverse[start]) for end in ends]


def word_hashes(texts: pa.Array, separators: np.ndarray = WHITE_SPACE,
                stem: int | None = None) -> tuple[np.ndarray, ...]:
    """Hashes of all words in order, and the first word of each text (and the end).

    With ``stem``, a third array has the hashes of each word's first ``stem`` bytes.
    """
    raw, at = text_bytes(texts)
    found = [(np.zeros(0, np.int64), *[np.zeros(0, np.uint64)] * (1 if stem is None else 2))]
    for lo, hi in stretches(raw, separators):
        start, end = word_edges(raw[lo:hi], separators)
        ends = [end] if stem is None else [end, np.minimum(end, start + stem)]
        found.append((start + lo, *range_hashes(raw[lo:hi], start, *ends)))
    start, words, *stems = (np.concatenate(column) for column in zip(*found))
    return words, np.searchsorted(start, at), *stems


def shingle_sets(words: np.ndarray, first: np.ndarray, width: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    many = max(0, len(words) - width + 1)
    rolled = np.zeros(many, np.uint64)
    for i in range(width):
        rolled += words[i:i + many] * _POSITION[i]
    rolled = mix(rolled)
    out = []
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
        if hi - lo >= width:
            out.append(np.unique(rolled[lo:hi - width + 1]))
        elif hi > lo:
            whole = (words[lo:hi] * _POSITION[:hi - lo]).sum(dtype=np.uint64) + np.uint64(hi - lo)
            out.append(mix(whole[None]))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
