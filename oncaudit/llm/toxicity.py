"""Toxic documents, found by a convolutional text classifier in numpy.

A word's vector is the sum of two hashed embeddings, one of the word and one of
its first letters, so that an inflected form is not new.  Filters of several
widths slide over the words; the strongest answer of each filter anywhere in
the text (max pooling) decides, so one insult in a long text is enough.  Only
those strongest places carry gradients back, which keeps training quick.

Languages differ in how much is labelled toxic, so the decision is calibrated
for each: a small table of word weights guesses the language from the text, and
per language the score is scaled so that ``THRESHOLD`` is the best cut on
labelled documents set aside for it.

Training reads every labelled document, dealt at random into parts.  In each
epoch every part improves the same weights on its own documents, and Spark
averages what they changed; word counts and calibration are summed by Spark as
well, so the session only ever holds tables of fixed size.  Whole texts are
read, for training and scoring.  Null and empty texts and texts without words
are scored by the bias alone.  Without labels of both kinds every score is the
share of toxic labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncaudit.llm.minmax_duplicates import BROADCAST_MOST
from oncaudit.llm.words import NOT_ALPHANUMERIC, slices, word_hashes
from oncaudit.sources.workdir import checkpointed

THRESHOLD = 0.3
PART_DOCS = 8_000  # labelled documents that one task learns from
LANGUAGES_MOST = 32  # calibrated one by one, but for the last, which all rarer ones share
BUCKET_BITS = 17
STEM_BYTES = 5
DIMENSIONS = 6
WIDTHS = (1, 2, 3)
FILTERS = 6  # of each width
EPOCHS = 6
BATCH = 50
RATE = 0.02
SLICE_BYTES = 500_000
CHANGE_UNIT = 1 << 24  # changes of weights are whole numbers of this fraction, so that their order doesn't matter
LOGIT_UNIT = 256

Tokens = tuple[np.ndarray, np.ndarray, np.ndarray]


def tokens(texts: pa.Array) -> Tokens:
    """Buckets of all words and of their stems, and the first word of each text (and the end)."""
    words, first, stems = word_hashes(texts, NOT_ALPHANUMERIC, STEM_BYTES)
    shift = np.uint64(64 - BUCKET_BITS)
    return (words >> shift).astype(np.int32), (stems >> shift).astype(np.int32), first


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


_SIZE = 1 << BUCKET_BITS
# Rows of the weights: word and stem embeddings, the filters of each width, output weights, the bias.
_ENDS = np.cumsum([_SIZE, _SIZE, *(width * DIMENSIONS for width in WIDTHS), len(WIDTHS)])


@dataclass
class ToxicityModel:
    """Embeddings, filters and output weights as one table, and the calibration of each language."""

    weights: np.ndarray
    languages: np.ndarray = field(default_factory=lambda: np.zeros((_SIZE, 1), np.float32))
    scale: np.ndarray = field(default_factory=lambda: np.array([[1.0, 0.0]]))

    def parts(self, table: np.ndarray | None = None) -> tuple:
        """Views of the weights (or of a table like them): words, stems, filters by width, output weights, bias."""
        word, stem, *filters, out, bias = np.split(self.weights if table is None else table, _ENDS)
        return word, stem, [w.reshape(-1, DIMENSIONS, FILTERS) for w in filters], out.reshape(-1), bias[0, :1]

    def pooled(self, x: np.ndarray, first: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of each filter in each text (0 without one) and, for training, where it begins."""
        texts, n = len(first) - 1, len(x)
        best = np.zeros((texts, FILTERS * len(WIDTHS)), np.float32)
        place = np.full(best.shape, -1)
        for k, (width, w) in enumerate(zip(WIDTHS, self.parts()[2])):
            has = np.flatnonzero(np.diff(first) >= width)
            if not len(has):
                continue
            answer = np.zeros((n, FILTERS), np.float32)
            for i in range(width):
                answer[:n - i] += x[i:] @ w[i]
            # Windows that would reach into the next text don't count.
            for i in range(1, width):
                answer[first[1:][first[1:] >= i] - i] = -np.inf
            top = np.maximum.reduceat(answer, first[has], axis=0)
            cols = slice(k * FILTERS, (k + 1) * FILTERS)
            best[has, cols] = np.maximum(top, 0)
            if places:
                lead = first[has[0]]
                hit = answer[lead:] == np.repeat(top, np.diff(np.append(first[has], n)), axis=0)
                for f in range(FILTERS):
                    at = np.flatnonzero(hit[:, f]) + lead
                    row = np.searchsorted(first, at, side="right") - 1
                    place[row[::-1], k * FILTERS + f] = at[::-1]
        return best, place

    def logits(self, t: Tokens) -> np.ndarray:
        word, stem, first = t
        words, stems, _, out, bias = self.parts()
        best, _ = self.pooled(words[word] + stems[stem], first)
        return best @ out + bias

    def language(self, t: Tokens) -> np.ndarray:
        """The row of ``scale`` for each text."""
        word, _, first = t
        total = np.zeros((len(word) + 1, self.languages.shape[1]))
        np.cumsum(self.languages[word], axis=0, out=total[1:])
        return (total[first[1:]] - total[first[:-1]]).argmax(axis=1)

    def scores(self, t: Tokens) -> np.ndarray:
        """How likely each text is toxic, from 0 to 1."""
        a, b = self.scale[self.language(t)].T
        return _sigmoid(a * self.logits(t) + b)

    def learn(self, t: Tokens, labels: np.ndarray, squares: np.ndarray, rate: float) -> None:
        """One step of gradient descent; ``squares`` sums the squared gradients of each weight."""
        word, stem, first = t
        words, stems, filters, out, bias = self.parts()
        word_squares, stem_squares, filter_squares, out_squares, _ = self.parts(squares)
        x = words[word] + stems[stem]
        best, place = self.pooled(x, first, places=True)
        error = ((_sigmoid(best @ out + bias) - labels) / BATCH).astype(np.float32)
        back = error[:, None] * out * (best > 0) * (place >= 0)
        bias -= error.sum() * 0.5

        def step(value: np.ndarray, total: np.ndarray, at, gradient: np.ndarray) -> None:
            total[at] += gradient ** 2
            value[at] -= rate * gradient / np.sqrt(total[at])

        places, grown = [], []
        for k, w in enumerate(filters):
            gradient = np.zeros_like(w)
            for f in range(FILTERS):
                row = np.flatnonzero(back[:, k * FILTERS + f])
                at, g = place[row, k * FILTERS + f], back[row, k * FILTERS + f]
                for i in range(len(w)):
                    gradient[i, :, f] += g @ x[at + i]
                    places.append(at + i)
                    grown.append(g[:, None] * w[i, :, f])
            step(w, filter_squares[k], slice(None), gradient)
        step(out, out_squares, slice(None), best.T @ error)
        used, change = np.concatenate(places), np.concatenate(grown)
        for table, total, buckets in ((words, word_squares, word), (stems, stem_squares, stem)):
            ids, inverse = np.unique(buckets[used], return_inverse=True)
            gradient = np.zeros((len(ids), DIMENSIONS), np.float32)
            np.add.at(gradient, inverse, change)
            step(table, total, ids, gradient)


def _log_odds(toxic: np.ndarray, clean: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each bucket, how much more often toxic texts have it; ``texts`` are the numbers of clean and toxic ones."""
    share = [(c + 0.5) / (n + 1) for c, n in ((toxic, texts[1]), (clean, texts[0]))]
    # A word seen once or twice says little.
    return np.log(share[0] / share[1]) * np.minimum(1, (toxic + clean) / 8)


def _picked(t: Tokens, rows: np.ndarray) -> Tokens:
    word, stem, first = t
    size = np.diff(first)[rows]
    at = np.arange(size.sum()) + np.repeat(first[rows] - np.concatenate(([0], np.cumsum(size)[:-1])), size)
    return word[at], stem[at], np.concatenate(([0], np.cumsum(size)))


def _labelled(batches):
    """Tokens, labels and language numbers of a few texts at a time."""
    for batch in batches:
        texts, label, language = (batch.column(c) for c in ("text", "label", "language"))
        for lo, hi in slices(texts, SLICE_BYTES):
            yield tokens(texts.slice(lo, hi - lo)), label.to_numpy()[lo:hi], language.to_numpy()[lo:hi]


def _counts(batches, languages: int):
    """How many clean and toxic texts have each word and each stem, and how often each language has each word."""
    total = np.zeros((4 + languages) * _SIZE, np.int64)
    for t, labels, language in _labelled(batches):
        owner = np.repeat(np.arange(len(labels)), np.diff(t[2]))
        for i, buckets in enumerate(t[:2]):
            pairs = np.unique(owner << BUCKET_BITS | buckets)
            np.add.at(total, (2 * i + labels[pairs >> BUCKET_BITS]) * _SIZE + (pairs & (_SIZE - 1)), 1)
        np.add.at(total, (4 + language[owner]) * _SIZE + t[0], 1)
    place = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(place >> BUCKET_BITS, pa.int32()), pa.array(place & (_SIZE - 1), pa.int32()), pa.array(total[place])],
                                     ["kind", "bucket", "n"])


def _changes(batches, weights: np.ndarray, epoch: int):
    """The rows of the weights that one pass over these texts changes, and by how much."""
    rng = np.random.default_rng(epoch)
    m = ToxicityModel(weights.copy())
    squares = np.full(weights.shape, 1e-2, np.float32)
    for t, labels, _ in _labelled(batches):
        order = rng.permutation(len(labels))
        for lo in range(0, len(order), BATCH):
            rows = order[lo:lo + BATCH]
            own = _picked(t, rows)
            if len(own[0]):
                m.learn(own, labels[rows], squares, RATE / np.sqrt(1 + epoch))
    at = np.flatnonzero((m.weights != weights).any(axis=1))
    change = np.rint((m.weights[at] - weights[at]).clip(-100, 100) * CHANGE_UNIT).astype(np.int32)
    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), *(pa.array(c) for c in change.T)],
                                     ["row", *(f"c{i}" for i in range(DIMENSIONS))])


def _graded(batches, model: ToxicityModel):
    """The guessed language, rounded logit and label of each text."""
    for t, labels, _ in _labelled(batches):
        grade = np.floor(model.logits(t).clip(-30, 30) * LOGIT_UNIT)
        yield pa.RecordBatch.from_arrays([pa.array(model.language(t), pa.int32()), pa.array(grade.astype(np.int32)), pa.array(labels)],
                                         ["language", "grade", "label"])


def _cut(grade: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> float:
    """The logit above which predictions have the best F1, in the middle of its gap."""
    grade, where = np.unique(-grade, return_inverse=True)
    right, taken = (np.cumsum(np.bincount(where, c)) for c in (toxic, n))
    i = int(np.argmax(2 * right / (taken + toxic.sum())))
    below = -grade[i + 1] + 1 if i + 1 < len(grade) else -grade[i] - LOGIT_UNIT
    return float(below - grade[i]) / 2 / LOGIT_UNIT


def _start(counts: np.ndarray, texts: np.ndarray, seed: int = 5) -> np.ndarray:
    """Random weights, but for what the counts tell about each word."""
    rng = np.random.default_rng(seed)
    m = ToxicityModel(rng.normal(0, 0.05, (_ENDS[-1] + 1, DIMENSIONS)).astype(np.float32))
    *tables, filters, out, bias = m.parts()
    for table, (clean, toxic) in zip(tables, (counts[:2], counts[2:4])):
        table[:, 0] += _log_odds(toxic, clean, texts) / 2
    for w in filters:
        w *= 6
        w[0, 0] = np.abs(w[0, 0]) + 0.5
    out[:] = 0.1
    bias[:] = np.log(texts[1] / texts[0])
    return m.weights


def _training_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, lang_col: str) -> DataFrame:
    """All labelled texts, in random order and parts that depend on nothing but the rows; ``rest`` marks a fifth."""
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")) \
        .filter("label IN (0, 1)").groupBy("_id").agg(F.max("label").alias("label"))
    many = known.count()
    if many <= BROADCAST_MOST:  # Otherwise Spark would shuffle all texts.
        known = F.broadcast(known)
    mixed = F.xxhash64("_id", "text")
    parts = 1 + many // PART_DOCS
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    return checkpointed(
        texts.filter("text IS NOT NULL").join(known, "_id")
        .withColumn("_mixed", mixed).repartitionById(parts, F.pmod("_mixed", F.lit(parts)).cast("int"))
        .sortWithinPartitions("_mixed", "lang")
        .select("text", "label", F.coalesce("lang", F.lit("")).alias("lang"), (F.pmod(F.xxhash64("_mixed"), F.lit(5)) == 0).alias("rest")))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", lang_col: str = "lang") -> ToxicityModel:
    """A model of all labelled documents: four fifths fit the weights, the rest calibrates each language."""
    context = docs.sparkSession.sparkContext
    rows = _training_texts(docs, labels, id_col, text_col, label_col, lang_col)
    texts = np.zeros(2, np.int64)
    for r in rows.groupBy("label").count().collect():
        texts[r["label"]] = r["count"]
    if not texts.all():
        share = texts[1] / max(1, texts.sum())
        m = ToxicityModel(np.zeros((_ENDS[-1] + 1, DIMENSIONS), np.float32))
        m.parts()[-1][:] = np.log(max(share, 1e-3) / max(1 - share, 1e-3))
        return m
    common = [r["lang"] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES_MOST).collect()]
    kinds = len(common)
    number = F.pmod(F.array_position(F.array(*map(F.lit, common)), F.col("lang")) - 1, F.lit(kinds)).cast("int")
    rows = rows.select("text", "label", number.alias("language"), "rest")
    fitted, rest = rows.filter("NOT rest"), rows.filter("rest")

    found = fitted.mapInArrow(lambda b: _counts(b, kinds), "kind int, bucket int, n long") \
        .groupBy("kind", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((4 + kinds, _SIZE), np.int64)
    counts[found.column("kind").to_numpy(), found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    weights = _start(counts[:4], texts)

    columns = [f"c{i}" for i in range(DIMENSIONS)]
    for epoch in range(EPOCHS):
        shared = context.broadcast(weights)
        change = fitted.mapInArrow(lambda b: _changes(b, shared.value, epoch), f"row int, {', '.join(f'{c} int' for c in columns)}") \
            .groupBy("row").agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in columns)).toArrow()
        # Of a rare word only the parts that met it have a say.
        total = np.stack([change.column(c).to_numpy() for c in columns], axis=1)
        weights[change.column("row").to_numpy()] += total / change.column("n").to_numpy()[:, None] / CHANGE_UNIT

    seen = counts[4:].T + 0.1
    m = ToxicityModel(weights, np.log(seen / seen.sum(axis=0)).astype(np.float32))
    model = context.broadcast(m)
    graded = rest.mapInArrow(lambda b: _graded(b, model.value), "language int, grade int, label int") \
        .groupBy("language", "grade").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n")).toArrow()
    own, *grades = (graded.column(c).to_numpy() for c in ("language", "grade", "toxic", "n"))
    at = np.log(THRESHOLD / (1 - THRESHOLD))
    everywhere = _cut(*grades) if grades[1].any() else 0.0
    m.scale = np.array([[1.0, at - (_cut(*(g[own == i] for g in grades)) if grades[1][own == i].sum() >= 10 else everywhere)]
                        for i in range(kinds)])
    return m


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: Sequence[str | Column] = ("doc_id",),
                   text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with ``score`` and ``predicted`` (1 from ``THRESHOLD`` on)."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema.fields)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            scores = [shared.value.scores(tokens(texts.slice(lo, hi - lo))) for lo, hi in slices(texts, SLICE_BYTES)]
            yield batch.drop_columns(["_text"]).append_column("score", pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64()))

    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(run, f"{fields}, score double") \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
