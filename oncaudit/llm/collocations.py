"""The phrases of each language whose words belong together, by best-first growth.

A phrase of two or three words scores ``a * a / (l * r)`` in millionths, where
``a`` counts the phrase and ``l`` and ``r`` the two parts of its weakest cut.
Counting every phrase of three words would cost far more than the best few
thousand need, so phrases grow from their beginnings, the most promising first:

* Words are counted, then pairs of words that are frequent enough themselves.
* A longer phrase is no more frequent than its first two words and its last two,
  which bounds its score by ``pair / first word`` and ``pair / last word``.
* The frontier is the score that a given number of pairs reaches. Only longer
  phrases whose bounds reach it are counted, and those around a pair that
  reaches it, because a longer phrase can displace the pair.
* What reaches the frontier is then known for good. Languages with too few such
  phrases go on with a lower frontier, until they have enough or nothing is left.

A-Z count as a-z. Pieces end at ``. , ; : ! ?`` and line breaks, words at spaces
and tabs; no phrase reaches across pieces. Null and empty texts have no words,
a null language is ``und``, repeated rows count again and ties are settled by
the phrase itself. An empty table and languages without a frequent phrase give no
rows. Words are told apart by 64-bit hashes, all counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oncaudit.llm.bitmaps import bitmaps, holds
from oncaudit.llm.words import mix, range_hashes, stretches, text_bytes, word_edges
from oncaudit.operators.components import compact
from oncaudit.sources.workdir import work_dir

TOP = 2000
LEAST = 10  # occurrences of a phrase
COVERED_PERCENT = 50  # a longer phrase with so large a share of a phrase's occurrences displaces it
WIDENING = 4  # how many times more pairs the next frontier takes in
HELD_WORDS = 4_000_000  # words whose phrases a task counts before it sends them on

PIECE_END = np.zeros(256, bool)
PIECE_END[list(b".,;:!?\n\v\f\r")] = True
WORD_END = PIECE_END.copy()
WORD_END[list(b" \t")] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def pair_hash(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """One hash of two words in order."""
    return mix(mix(x) + y)


def _words(batches) -> Iterator[tuple[np.ndarray, ...]]:
    """In stretches: words as hashes with their language in them, their pieces, languages, starts and ends, and the bytes."""
    for batch in batches:
        raw, at = text_bytes(batch.column(0))
        raw = raw.copy()
        raw[at[1:] - 1] = 10  # A text ends its last piece.
        language = batch.column(1).to_numpy()
        pieces = 0
        for lo, hi in stretches(raw, WORD_END):
            part = raw[lo:hi]
            start, end = word_edges(part, WORD_END)
            piece = np.cumsum(PIECE_END[part], dtype=np.int64)
            own = language[np.searchsorted(at, start + lo, side="right") - 1]
            words = mix(range_hashes(part, start, end)[0] ^ own.view(np.uint64))
            yield words, piece[start] + pieces, own, start, end, part
            pieces += int(piece[-1])
        yield np.zeros(0, np.uint64), np.zeros(0, np.int64), language[:0], at[:0], at[:0], raw[:0]


def _phrases(batches, width: int) -> Iterator[list[np.ndarray]]:
    """The phrases of ``width`` words, one array for each place in them."""
    words, piece = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for new, at, *_ in _words(batches):
        if len(new) == 0:  # The batch ends, and with it the last piece.
            words, piece = words[:0], piece[:0]
            continue
        words, piece = np.concatenate((words, new)), np.concatenate((piece, at))
        many = max(0, len(words) - width + 1)
        whole = piece[:many] == piece[width - 1:]
        yield [words[i:i + many][whole] for i in range(width)]
        words, piece = words[many:], piece[many:]


def _counts(rows: Iterator[list[np.ndarray]], names: str) -> Iterator[pa.RecordBatch]:
    """Equal rows counted, as far as they come close together."""
    def count(held):
        columns = [np.concatenate(c) for c in zip(*held)]
        key = pair_hash(*columns[:2])
        order = np.argsort(key if len(columns) < 3 else mix(key + columns[2]))
        columns = [c[order] for c in columns]
        new = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
        first = np.flatnonzero(np.concatenate(([True], new)))
        return pa.RecordBatch.from_arrays(
            [pa.array(c[first].view(np.int64)) for c in columns] + [pa.array(np.diff(np.append(first, len(order))))], [*names, "n"])

    held, size = [], 0
    for columns in rows:
        if len(columns[0]):
            held.append(columns)
            size += len(columns[0])
        if size >= HELD_WORDS:
            yield count(held)
            held, size = [], 0
    if size:
        yield count(held)


def _count_words(batches):
    yield from _counts(([words, own.view(np.uint64)] for words, _, own, *_ in _words(batches)), ["x", "lang"])


def _count_pairs(batches, frequent: np.ndarray):
    def kept():
        for x, y in _phrases(batches, 2):
            both = holds(frequent, x) & holds(frequent, y)
            yield [x[both], y[both]]
    yield from _counts(kept(), ["x", "y"])


def _count_triples(batches, begins: np.ndarray, ends: np.ndarray, inside: np.ndarray):
    def kept():
        for x, y, z in _phrases(batches, 3):
            first, last = pair_hash(x, y), pair_hash(y, z)
            grows = holds(begins, first) & holds(ends, last) | holds(inside, first) | holds(inside, last)
            yield [x[grows], y[grows], z[grows]]
    yield from _counts(kept(), ["x", "y", "z"])


def _spell(batches, wanted: np.ndarray):
    """The text of the wanted words, once a stretch."""
    for words, _, _, start, end, raw in _words(batches):
        at = np.flatnonzero(holds(wanted, words))
        found, first = np.unique(words[at], return_index=True)
        lower = LOWER[raw].tobytes()
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.array([lower[start[i]:end[i]].decode() for i in at[first]], pa.string())], ["x", "word"])


def _ratio(a: str, b: str, below: str) -> Column:
    """``a * b / below`` in whole millionths, exact beyond 64 bits."""
    return F.expr(f"cast(1000000 as decimal(7,0)) * ({a}) * ({b}) div ({below})")


def _score(left: str, right: str) -> Column:
    a, left, right = (f"cast({c} as decimal(15,0))" for c in ("a", left, right))
    return _ratio(a, a, f"{left} * {right}")


def _frontier(pairs: DataFrame, open_: DataFrame, many: int) -> DataFrame:
    """For each open language the score that ``many`` of its pairs reach, 0 if it has fewer."""
    scores = pairs.join(open_, "lang", "left_semi").groupBy("lang", "score").count()
    reached = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    return scores.withColumn("_reached", reached).groupBy("lang").agg(
        F.coalesce(F.max(F.when(F.col("_reached") >= many, F.col("score"))), F.lit(0)).alias("cut"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 top: int = TOP, least: int = LEAST, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The best ``top`` phrases of each language.

    Columns: ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the
    language's words) and ``score``, ordered by score and ``a``, both descending,
    then by the phrase's bytes.
    """
    work_dir(docs.sparkSession)
    language = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(F.col(text_col), F.xxhash64(language).alias("lang"))
    names = docs.select(F.xxhash64(language).alias("lang"), language.alias("name")).distinct()

    words = compact(texts.mapInArrow(_count_words, "x long, lang long, n long").groupBy("x", "lang").agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = compact(words.filter(F.col("n") >= least))
    known = bitmaps(frequent.select("x", F.lit(1).alias("marks")), "marks", 1)[0]
    pairs = texts.mapInArrow(partial(_count_pairs, frequent=known), "x long, y long, n long") \
        .groupBy("x", "y").agg(F.sum("n").alias("a")).filter(F.col("a") >= least)
    pairs = compact(pairs.join(frequent.withColumnRenamed("n", "nx"), "x")
                    .join(frequent.select(F.col("x").alias("y"), F.col("n").alias("ny")), "y")
                    .select("lang", "x", "y", "a", "nx", "ny", _score("nx", "ny").alias("score")))

    settled, open_, many = None, pairs.select("lang").distinct(), 2 * top
    while True:
        near = compact(pairs.join(_frontier(pairs, open_, many), "lang"))
        if near.isEmpty():
            break
        a = "cast(a as decimal(15,0))"
        marks = (_ratio(a, "1", "nx") >= F.col("cut")).cast("int") + 2 * (_ratio(a, "1", "ny") >= F.col("cut")).cast("int") \
            + 4 * (F.col("score") >= F.col("cut")).cast("int")
        begins, ends, inside = bitmaps(near.select("x", "y", marks.alias("marks")), "marks", 3, pair_hash)
        triples = texts.mapInArrow(partial(_count_triples, begins=begins, ends=ends, inside=inside),
                                   "x long, y long, z long, n long") \
            .groupBy("x", "y", "z").agg(F.sum("n").alias("a")).filter(F.col("a") >= least)
        first = near.select("lang", "cut", "x", "y", "nx", F.col("a").alias("nxy"))
        last = near.select(F.col("x").alias("y"), F.col("y").alias("z"), F.col("ny").alias("nz"), F.col("a").alias("nyz"))
        triples = compact(triples.join(first, ["x", "y"]).join(last, ["y", "z"])
                          .withColumn("_one", _score("nx", "nyz")).withColumn("_two", _score("nxy", "nz")))
        # A pair stays unless a longer phrase has too many of its occurrences.
        around = triples.select("x", "y", "a").unionByName(triples.select(F.col("y").alias("x"), F.col("z").alias("y"), "a")) \
            .groupBy("x", "y").agg(F.max("a").alias("_longer"))
        staying = near.filter("score >= cut").join(around, ["x", "y"], "left") \
            .filter(f"_longer IS NULL OR 100 * _longer < {covered_percent} * a")
        second = F.col("_two") < F.col("_one")
        reached = staying.select("lang", "cut", "x", "y", F.lit(None).cast("long").alias("z"), "a",
                                 F.col("nx").alias("l"), F.col("ny").alias("r"), "score").unionByName(
            triples.select("lang", "cut", "x", "y", "z", "a", F.when(second, F.col("nxy")).otherwise(F.col("nx")).alias("l"),
                           F.when(second, F.col("nz")).otherwise(F.col("nyz")).alias("r"), F.least("_one", "_two").alias("score"))
            .filter("score >= cut"))
        # Ties at the last place stay until the phrases can be read.
        place = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
        best = compact(reached.withColumn("_place", place).filter(F.col("_place") <= top))
        enough = near.select("lang", "cut").distinct().join(best.groupBy("lang").count(), "lang", "left") \
            .select("lang", ((F.col("cut") == 0) | (F.coalesce("count", F.lit(0)) >= top)).alias("_enough"))
        enough = compact(enough)
        done = best.join(enough.filter("_enough"), "lang", "left_semi")
        settled = done if settled is None else settled.unionByName(done)
        open_, many = enough.filter("NOT _enough").select("lang"), many * WIDENING

    if settled is None:
        settled = pairs.select("lang", "x", "y", F.col("x").alias("z"), "a", F.col("nx").alias("l"), F.col("ny").alias("r"), "score")
    used = settled.select(F.explode(F.array("x", "y", "z")).alias("x")).filter("x IS NOT NULL").distinct()
    wanted = bitmaps(used.withColumn("marks", F.lit(1)), "marks", 1)[0]
    spelt = compact(texts.mapInArrow(partial(_spell, wanted=wanted), "x long, word string")
                    .join(used, "x", "left_semi").dropDuplicates(["x"]))
    for c in "xyz":
        settled = settled.join(spelt.select(F.col("x").alias(c), F.col("word").alias(f"_{c}")), c, "left")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return settled.withColumn("phrase", F.concat_ws(" ", "_x", "_y", "_z")) \
        .withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top) \
        .join(totals, "lang").join(names, "lang") \
        .select(F.col("name").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")
