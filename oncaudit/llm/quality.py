"""Document quality by co-training of two views.

One classifier sees the words of a text, the other what is known about the page
without reading it: source, language, length and layout (lines, capitals,
symbols, word length, in coarse steps).  Few documents have labels.  In each
round both classifiers score a pool of unlabelled documents, and the ones that
one of them is surest about join the training set of the other with the label
it gave them.  In the end both are calibrated together on labelled documents
set aside, and their combined score covers every document.

Training takes at most ``LABELLED_DOCS`` and ``POOL_DOCS`` documents; scoring
reads whole texts.  Null and empty texts count as texts without words; nulls in
other columns are a value of their own.  Without labels of both kinds the score
is the share of good labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncaudit.llm.words import WHITE_SPACE, slices, text_bytes, word_hashes

LABELLED_DOCS = 5_000
POOL_DOCS = 3_000
ROUNDS = 4
PER_ROUND = 100  # pseudo-labels of each kind that a view gives in a round
BUCKET_BITS = 16
EPOCHS = 8
BATCH = 32
RATE = 0.5
GOOD = 0.5

Bags = tuple[np.ndarray, np.ndarray]  # buckets, and where each document's begin (and the end)

_AGAIN = 1
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[33:48] = _SYMBOL[58:65] = _SYMBOL[91:97] = _SYMBOL[123:127] = True


def content_view(texts: pa.Array) -> Bags:
    """The words of each text, each with its last characters or the mark of a word said again."""
    words, first = word_hashes(texts, WHITE_SPACE)
    raw, _ = text_bytes(texts)
    inside = ~WHITE_SPACE[raw]
    end = np.flatnonzero(inside & np.concatenate((~inside[1:], [True])))
    tails = raw[end].astype(np.int64) * 256 + raw[np.maximum(end - 1, 0)]
    tails = tails * 40503 % (1 << BUCKET_BITS)
    tails[1:][words[1:] == words[:-1]] = _AGAIN
    both = np.stack(((words >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), tails), axis=1).ravel()
    return both, 2 * first


def metadata_view(texts: pa.Array, fields: Sequence[pa.Array]) -> Bags:
    """The other columns' values and the layout, one bucket each."""
    raw, at = text_bytes(texts)

    def counted(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(mask[raw])))
        return total[at[1:]] - total[at[:-1]]

    size = np.maximum(np.diff(at) - 1, 0)
    _, first = word_hashes(texts, WHITE_SPACE)
    words = np.diff(first)
    lines = counted(np.arange(256) == 10) + 1
    share = [np.minimum(10, np.sqrt(counted(m) / np.maximum(size, 1)) * 12).astype(np.int64) for m in (_UPPER, _SYMBOL)]
    steps = [np.log2(size + 1).astype(np.int64), np.minimum(size // np.maximum(words, 1), 20),
             np.log2(words / lines + 1).astype(np.int64), *share]
    own = [np.array([hash_text(f"{i}:{v}") for v in f.to_pylist()], np.int64) for i, f in enumerate(fields)]
    own += [(i + 1) * 1000 + s for i, s in enumerate(steps)]
    return np.stack(own, axis=1).ravel(), np.arange(len(texts) + 1) * len(own)


def hash_text(value: str) -> int:
    return 10_000 + crc32(value.encode()) % ((1 << BUCKET_BITS) - 10_000)


@dataclass
class BagClassifier:
    """Logistic regression on the mean weight of a document's buckets."""

    weights: np.ndarray
    bias: float = 0.0

    def logits(self, bags: Bags) -> np.ndarray:
        ids, first = bags
        total = np.concatenate(([0.0], np.cumsum(self.weights[ids], dtype=np.float64)))
        return (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1) + self.bias

    @classmethod
    def fit(cls, bags: Bags, rows: np.ndarray, labels: np.ndarray, seed: int) -> BagClassifier:
        rng = np.random.default_rng(seed)
        m = cls(np.zeros(1 << BUCKET_BITS, np.float32))
        squares = np.full(len(m.weights), 1e-6)
        ids, first = bags
        for _ in range(EPOCHS):
            for part in np.array_split(rng.permutation(len(rows)), -(-len(rows) // BATCH)):
                own = [ids[first[r]:first[r + 1]] for r in rows[part]]
                size = np.array([len(o) for o in own])
                flat = np.concatenate(own)
                z = np.array([m.weights[o].mean() if len(o) else 0.0 for o in own]) + m.bias
                error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[part]
                used, inverse = np.unique(flat, return_inverse=True)
                gradient = np.bincount(inverse, np.repeat(error / np.maximum(size, 1), size), len(used)) / len(part)
                squares[used] += gradient ** 2
                m.weights[used] -= RATE * gradient / np.sqrt(squares[used])
                m.bias -= 0.1 * float(error.mean())
        return m


@dataclass
class QualityModel:
    content: BagClassifier
    metadata: BagClassifier
    weights: np.ndarray  # of the two views and the bias, calibrated together

    def scores(self, content: Bags, metadata: Bags) -> np.ndarray:
        z = np.stack((self.content.logits(content), self.metadata.logits(metadata), np.ones(len(content[1]) - 1)), axis=1)
        return 1 / (1 + np.exp(-np.clip(np.clip(z, -8, 8) @ self.weights, -30, 30)))


def co_train(content: Bags, metadata: Bags, labels: np.ndarray, seed: int = 3) -> QualityModel:
    """Fit both views; ``labels`` is 1, 0, or -1 for the documents of the pool."""
    rng = np.random.default_rng(seed)
    known = rng.permutation(np.flatnonzero(labels >= 0))
    share = float(labels[known].mean()) if len(known) else 1.0
    if not 0 < share < 1:
        empty = BagClassifier(np.zeros(1 << BUCKET_BITS, np.float32))
        edge = min(max(share, 1e-3), 1 - 1e-3)
        return QualityModel(empty, empty, np.array([0, 0, np.log(edge / (1 - edge))]))
    held, fit = known[:len(known) // 5], known[len(known) // 5:]
    views = (content, metadata)
    given = [dict(zip(fit.tolist(), labels[fit].tolist())) for _ in views]
    pool = np.flatnonzero(labels < 0)
    for turn in range(ROUNDS + 1):
        models = [BagClassifier.fit(v, np.array(list(g)), np.array(list(g.values())), seed + turn) for v, g in zip(views, given)]
        if turn == ROUNDS or not len(pool):
            break
        for i, (view, m) in enumerate(zip(views, models)):
            z = m.logits(view)[pool]
            order = np.argsort(z)
            sure = ((order[:PER_ROUND], 0, z < -1), (order[::-1][:PER_ROUND], 1, z > 1))
            for chosen, label, confident in sure:
                given[1 - i].update((int(pool[c]), label) for c in chosen if confident[c])
    z = np.clip(np.stack([m.logits(v)[held] for m, v in zip(models, views)] + [np.ones(len(held))], axis=1), -8, 8)
    w = np.array([0.5, 0.5, 0.0])
    for _ in range(50):  # Newton steps of a small logistic regression
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 0.1 * np.eye(3), z.T @ (p - labels[held]) + 0.1 * w)
    return QualityModel(*models, w)


def _views(texts: pa.Array, fields: Sequence[pa.Array]) -> tuple[Bags, Bags]:
    parts = [(content_view(texts.slice(lo, hi - lo)), metadata_view(texts.slice(lo, hi - lo), [f.slice(lo, hi - lo) for f in fields]))
             for lo, hi in slices(texts)]

    def joined(bags: list[Bags]) -> Bags:
        ends = np.cumsum([0, *(len(ids) for ids, _ in bags)])
        return (np.concatenate([np.zeros(0, np.int64), *(ids for ids, _ in bags)]),
                np.concatenate([*(first[:-1] + e for (_, first), e in zip(bags, ends)), ends[-1:]]))

    return joined([c for c, _ in parts]), joined([m for _, m in parts])


def fit(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ("source", "lang"), id_col: str = "doc_id",
        text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """A model from a bounded sample: labelled documents, and others for the pool."""
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")) \
        .filter("label IN (0, 1)").dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(LABELLED_DOCS)
    ids = docs.select(F.col(id_col).alias("_id")).join(labels.select(F.col(id_col).alias("_id")), "_id", "left_anti") \
        .distinct().orderBy(F.xxhash64("_id"), "_id").limit(POOL_DOCS).withColumn("label", F.lit(-1))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), *[F.col(m).cast("string").alias(m) for m in metadata]) \
        .join(F.broadcast(known.unionByName(ids)), "_id").dropDuplicates(["_id"]) \
        .orderBy(F.xxhash64("_id"), "_id").limit(LABELLED_DOCS + POOL_DOCS).toArrow()
    column = {n: pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for n, c in zip(rows.column_names, rows.columns)}
    content, about = _views(column["_text"], [column[m] for m in metadata])
    return co_train(content, about, column["label"].to_numpy().astype(np.int64))


def score_quality(docs: DataFrame, model: QualityModel, keep: Sequence[str | Column] = ("doc_id",),
                  metadata: Sequence[str] = ("source", "lang"), text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with ``score`` (how likely the document is good) and ``good``."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema.fields)
    shared, about = docs.sparkSession.sparkContext.broadcast(model), [f"_about_{m}" for m in metadata]

    def run(batches):
        for batch in batches:
            texts, others = batch.column("_text"), [batch.column(a) for a in about]
            scores = [np.zeros(0)]
            for lo, hi in slices(texts):
                scores.append(shared.value.scores(*_views(texts.slice(lo, hi - lo), [o.slice(lo, hi - lo) for o in others])))
            yield batch.drop_columns(["_text", *about]).append_column("score", pa.array(np.concatenate(scores), pa.float64()))

    return docs.select(*keep, F.col(text_col).alias("_text"), *[F.col(m).cast("string").alias(a) for m, a in zip(metadata, about)]) \
        .mapInArrow(run, f"{fields}, score double").withColumn("good", F.col("score") >= GOOD)
