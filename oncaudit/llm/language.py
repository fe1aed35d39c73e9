"""Language of a text by cross-parsing against labelled text.

For each language a suffix automaton of some labelled text recognises every
substring of it.  A new text is cut from left to right into the longest
phrases that the automaton knows; the language that needs the fewest phrases,
each weighted by the logarithm of the labelled text's length, wins, which is the
cross-entropy estimate of Ziv and Merhav.  The automata are
kept as transition tables, and all texts of a slice walk through them in step,
in segments of fixed length, so whole texts are parsed at numpy's speed and a
very long text costs no more memory than many short ones.

Letters count in lower case; any run of other characters is one separator.  The
commonest letters are told apart one by one, rarer ones (most of Chinese, say) by
the language that they are typical of.  A
text that is null or has no letter gets ``und`` with score 0, as does every
text when there is nothing to learn from.  If languages tie, the first in
alphabetical order wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncaudit.llm.words import slices

UNKNOWN = "und"
TRAINING_CHARS = 16_000  # labelled text per language
TRAINING_DOCS = 80  # documents per language that it is taken from, about
PASSAGE_CHARS = 300  # most that one of them gives, unless the language has too few documents
TRAINING_TOTAL = 1_000_000  # characters of all languages; with very many languages each gives less
LANGUAGES_MOST = 8_000  # more than there are
ALPHABET_MOST = 200  # letters told apart one by one
LETTER_GROUPS = 50  # of the other letters, by the language that uses them most
SEGMENT = 512
SLICE_BYTES = 1_000_000


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: whether it is a letter, and its lower case."""
    chars = [chr(i) for i in range(0x110000)]
    lower = np.arange(0x110000, dtype=np.int32)
    for i, c in enumerate(chars):
        if c.isupper() and len(small := c.lower()) == 1:
            lower[i] = ord(small)
    return np.array([c.isalpha() for c in chars]), lower


def _symbols(letters: dict[str, int]) -> np.ndarray:
    """Code points as symbols: 0 for what is no letter, 1 for letters that ``letters`` lacks."""
    letter, lower = _letters()
    own = letter.astype(np.uint8)
    for c, symbol in letters.items():
        own[ord(c)] = symbol
    return np.where(letter, own[lower], 0).astype(np.uint8)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _parsed(text: str, symbols: np.ndarray) -> np.ndarray:
    """The text's symbols, each run of separators as one."""
    s = symbols[_code_points(text)]
    return s[(s != 0) | np.concatenate(([False], s[:-1] != 0))] if len(s) else s


def suffix_automaton(symbols: Sequence[int], width: int) -> np.ndarray:
    """Transitions of the automaton of all substrings, as ``2 * next + new phrase``.

    Where a phrase can't grow by a symbol, the next one starts with it; a
    symbol that the text lacks is a phrase of its own.
    """
    nexts: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(nexts)
        nexts.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in nexts[p]:
            nexts[p][c] = new
            p = link[p]
        if p >= 0:
            q = nexts[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(nexts)
                nexts.append(dict(nexts[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and nexts[p].get(c) == q:
                    nexts[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    fresh = np.ones(width, np.int32)
    for c, q in nexts[0].items():
        fresh[c] = 2 * q + 1
    table = np.tile(fresh, (len(nexts), 1))
    for state, out in enumerate(nexts):
        for c, q in out.items():
            table[state, c] = 2 * q
    table[0] = fresh
    return table


@dataclass
class LanguageModel:
    """Transition tables of all languages, one after the other.

    ``symbols`` has the symbol of every code point, and ``bits`` what a phrase costs
    in each language: a longer labelled text has more places for a phrase to be.
    """

    languages: list[str]
    symbols: np.ndarray
    width: int
    table: np.ndarray
    roots: np.ndarray
    bits: np.ndarray

    def phrases(self, parts: list[np.ndarray]) -> np.ndarray:
        """Phrases that each text needs (columns) in each language (rows)."""
        width = self.width
        pad = width - 1
        counts = [-(-len(p) // SEGMENT) for p in parts]
        owner = np.repeat(np.arange(len(parts)), counts)
        grid = np.full((len(owner), SEGMENT), pad, np.uint8)
        row = 0
        for p, n in zip(parts, counts):
            if n:
                grid[row:row + n].reshape(-1)[:len(p)] = p
            row += n
        filled = np.array([min(SEGMENT, len(p) - SEGMENT * i) for p, n in zip(parts, counts) for i in range(n)], np.int64)
        order = np.argsort(-filled, kind="stable")
        steps = np.ascontiguousarray(grid[order].T)
        alive = np.searchsorted(-filled[order], -np.arange(SEGMENT), side="left")
        found = np.zeros((len(self.roots), len(owner)), np.int64)
        for lang, root in enumerate(self.roots):
            state = np.full(len(owner), root * width, np.int64)
            new = np.zeros(len(owner), np.int64)
            for t in range(SEGMENT):
                n = alive[t]
                if not n:
                    break
                got = self.table[state[:n] + steps[t, :n]]
                new[:n] += got & 1
                state[:n] = (got >> 1) * width
            found[lang, order] = new
        out = np.zeros((len(self.roots), len(parts)), np.int64)
        for lang in range(len(self.roots)):
            out[lang] = np.bincount(owner, found[lang], len(parts))
        return out


def train(texts: dict[str, str]) -> LanguageModel:
    """Automata of one labelled text per language."""
    languages = sorted(texts)
    letter, lower = _letters()
    seen: Counter[str] = Counter()
    typical: dict[str, tuple[int, int]] = {}
    for group, lang in enumerate(languages):
        points = lower[_code_points(texts[lang])]
        own = Counter(map(chr, points[letter[points]].tolist()))
        seen.update(own)
        for c, n in own.items():
            typical[c] = max(typical.get(c, (0, 0)), (n, group))
    common = sorted(c for c, _ in seen.most_common(ALPHABET_MOST))
    letters = {c: 2 + ALPHABET_MOST + group % LETTER_GROUPS for c, (_, group) in typical.items()} \
        | {c: 2 + i for i, c in enumerate(common)}
    symbols = _symbols(letters)
    width, tables, roots, bits, size = 3 + max(letters.values(), default=1), [], [], [], 0
    for lang in languages:
        learned = _parsed(texts[lang], symbols)
        t = suffix_automaton(learned.tolist(), width)
        tables.append(t + 2 * size)
        bits.append(np.log2(len(learned) + 2))
        roots.append(size)
        size += len(t)
    table = np.concatenate(tables).reshape(-1) if tables else np.zeros(0, np.int32)
    return LanguageModel(languages, symbols, width, table, np.array(roots, np.int64), np.array(bits))


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model from a bounded sample of ``docs``: ``TRAINING_CHARS`` characters per language.

    Of each language the texts with the lowest hashes are taken, copies once.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")) \
        .filter("length(text) > 0 AND lang IS NOT NULL").withColumn("at", F.xxhash64("text"))
    counts = rows.groupBy("lang").agg(F.approx_count_distinct("at").alias("texts")) \
        .orderBy(F.desc("texts"), "lang").limit(LANGUAGES_MOST).collect()
    if not counts:
        return train({})
    most = min(TRAINING_CHARS, TRAINING_TOTAL // len(counts))
    # Twice as many as are used, as hashes and estimated counts vary.
    limits = [(r["lang"], int(2 * TRAINING_DOCS / r["texts"] * 2**64) - 2**63 if r["texts"] > 2 * TRAINING_DOCS else 2**63 - 1,
               max(PASSAGE_CHARS, 2 * most // max(1, r["texts"]))) for r in counts]
    limits = F.broadcast(docs.sparkSession.createDataFrame(limits, "lang string, highest long, chars int"))
    sample = rows.join(limits, "lang").filter("at <= highest") \
        .groupBy("lang", "at").agg(F.min(F.substring("text", F.lit(1), F.col("chars"))).alias("text"))
    texts: dict[str, str] = {}
    for r in sorted(sample.collect(), key=lambda r: (r["lang"], r["at"])):
        if len(texts.get(r["lang"], "")) < most:
            texts[r["lang"]] = (texts.get(r["lang"], "") + "\n" + r["text"])[:most]
    return train(texts)


def predict(model: LanguageModel, texts: pa.Array) -> tuple[list[str], list[float]]:
    """The language and the score of each text."""
    langs: list[str] = []
    scores: list[float] = []
    for lo, hi in slices(texts, SLICE_BYTES):
        parts = [_parsed(t or "", model.symbols) for t in texts.slice(lo, hi - lo).to_pylist()]
        if not model.languages:
            langs += [UNKNOWN] * len(parts)
            scores += [0.0] * len(parts)
            continue
        phrases = model.phrases(parts) * model.bits[:, None]
        best = phrases.argmin(axis=0)
        least = np.sort(phrases, axis=0)[:2]
        for i, p in enumerate(parts):
            known = bool(len(p) and p.any())
            langs.append(model.languages[best[i]] if known else UNKNOWN)
            scores.append(float(least[-1, i] / max(1, least[:, i].sum())) if known and len(least) > 1 else float(known))
    return langs, scores


def identify_language(docs: DataFrame, model: LanguageModel, keep: Sequence[str | Column] = ("doc_id",),
                      text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score`` of each text.

    The score is the runner-up's share of the phrases that the two best
    languages need: 0.5 if they tie, towards 1 the clearer the choice.
    """
    rows = docs.select(*keep)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            langs, scores = predict(shared.value, batch.column("_text"))
            yield batch.drop_columns(["_text"]).append_column("lang_pred", pa.array(langs, pa.string())) \
                .append_column("score", pa.array(scores, pa.float64()))

    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(run, f"{fields}, lang_pred string, score double")


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text has a language; where ``lang_col`` is NULL, it gets that language.

    Without labelled text to learn from, every text with a letter stays as it is.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def named(texts: pa.Array) -> pa.Array:
        if shared.value.languages:
            return pa.array(predict(shared.value, texts)[0], pa.string())
        return pa.array([None if any(map(str.isalpha, t.as_py() or "")) else UNKNOWN for t in texts], pa.string())

    # Only the language comes back from Python. Spark would otherwise ask twice, to filter and to fill in.
    language = F.arrow_udf(named, "string").asNondeterministic()
    found = docs.select(F.struct(*docs.columns).alias("_row"), language(F.col(text_col)).alias("_language")) \
        .filter(~F.col("_language").eqNullSafe(UNKNOWN))
    return found.select(*[
        (F.coalesce(f"_row.`{c}`", F.col("_language")) if c == lang_col else F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])
