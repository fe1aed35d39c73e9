"""Collocations, min-max near duplicates and vector clusters against brute force on small tables."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from oncaudit.llm import collocations as phrases
from oncaudit.llm.centroids import cluster_vectors
from oncaudit.llm.minmax_duplicates import band_keys, joining_links, minmax_duplicates, signatures
from oncaudit.llm.words import WHITE_SPACE, word_hashes


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


# -- collocations ---------------------------------------------------------------------------

def expected_collocations(rows, top, least=10):
    words, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower(text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang].update(found)
            for k in (1, 2, 3):
                counts[lang].update(tuple(found[i:i + k]) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            if any(len(q) == 3 and p in (q[:2], q[1:]) and 2 * b >= a for q, b in frequent.items()):
                continue
            cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), a, f[p[:k]], f[p[k:]]))
        for rank, (score, _, phrase, a, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), a, l, r, sum(words[lang].values()), -score))
    return sorted(out)


def invented_texts(n: int, seed: int = 4):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "ÉTÉ", "Big", "data\x00", "naïve", "x" * 300]
    rows = []
    for _ in range(n):
        out = []
        for _ in range(rng.randint(0, 120)):
            out.append(vocabulary[int(rng.random() ** 2 * len(vocabulary))] if rng.random() < 0.8 else "New York City")
            out.append(rng.choice([" ", " ", " ", "  ", "\t", ", ", ". ", "\n", " "]))
        rows.append((rng.choice(["en", "en", "de", None]), "".join(out)))
    return rows


@pytest.mark.parametrize("top", [5, 40, 2000])
def test_collocations_equal_brute_force(spark, top):
    rows = invented_texts(300) + [("en", None), ("en", ""), (None, " . ,"), ("fr", "seul")] + [("es", "Hola mundo cruel")] * 12
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "lang string, text string, phrase string").repartition(5)
    got = sorted(tuple(r) for r in phrases.collocations(docs, top=top).collect())
    assert got == expected_collocations(rows, top)
    assert {r[0] for r in got} == {"en", "de", "es", "und"}


def test_phrases_reach_across_stretches_of_a_long_text(spark, monkeypatch):
    monkeypatch.setattr("oncaudit.llm.words.SLICE_BYTES", 64)
    rows = invented_texts(20, seed=9)
    import pyarrow as pa
    batch = pa.RecordBatch.from_arrays([pa.array([t for _, t in rows]), pa.array([0] * len(rows), pa.int64())], ["text", "lang"])
    n = sum(len(c[0]) for c in phrases._phrases([batch, batch], 3))
    pieces = [re.findall(r"[^\x20\x09]+", p) for _, t in rows for p in re.split(r"[.,;:!?\x0a-\x0d]", t)]
    assert n == 2 * sum(max(0, len(p) - 2) for p in pieces)


def test_no_collocations_without_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_words_of_long_texts_are_hashed_in_stretches(monkeypatch):
    import pyarrow as pa
    texts = pa.array(["one two  three", None, "", "a" * 500 + " b", "four\nfive " * 40])
    whole = word_hashes(texts, WHITE_SPACE, 3)
    monkeypatch.setattr("oncaudit.llm.words.SLICE_BYTES", 32)
    for a, b in zip(whole, word_hashes(texts, WHITE_SPACE, 3)):
        assert (a == b).all()


# -- near duplicates --------------------------------------------------------------------------

def pairs_of(text, width=2):
    words = re.findall(r"[^\x20\x09-\x0d]+", lower(text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def expected_components(rows):
    sets = [pairs_of(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, j in itertools.combinations(range(len(rows)), 2):
        shared = len(sets[i] & sets[j])
        if sets[i] and sets[j] and 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
            root[find(i)] = find(j)
    groups = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        groups[find(i)].append(doc_id)
    smallest = {g: min((d for d in ids if d is not None), default=None) for g, ids in groups.items()}
    return Counter((d, len(sets[i]), smallest[find(i)], d == smallest[find(i)]) for i, (d, _) in enumerate(rows))


def copies_with_edits(seed, families, copies, edits, length=60):
    rng = random.Random(seed)
    texts = []
    for _ in range(families):
        base = [f"t{rng.randrange(3000)}" for _ in range(length)]
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randint(0, edits)):
                words[rng.randrange(length)] = f"t{rng.randrange(3000)}"
            texts.append(" ".join(words))
    return texts


def test_minmax_duplicates_equal_all_pairs(spark):
    texts = copies_with_edits(1, 40, 6, 6) + ["one", "One", "one two", "ONE\ttwo", "", None, " \n ", "one two three"]
    rows = list(enumerate(texts)) + [(None, texts[0]), (3, texts[90]), (7, "one two")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, node int, key int").repartition(4)
    got = Counter(tuple(r) for r in minmax_duplicates(docs).collect())
    assert got == expected_components(rows)


def test_large_loose_family_is_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr("oncaudit.llm.minmax_duplicates.JOINED_MOST", 4)
    monkeypatch.setattr("oncaudit.llm.minmax_duplicates.TILE_NODES", 30)
    rows = list(enumerate(copies_with_edits(2, 2, 150, 9)))
    got = Counter(tuple(r) for r in minmax_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == expected_components(rows)


def test_no_rows_no_components(spark):
    assert minmax_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signature_agreement_estimates_similarity():
    rng = np.random.default_rng(5)
    for shared in (100, 300, 500, 900):
        x = rng.integers(0, 1 << 63, 1000 + (1000 - shared), dtype=np.uint64) * np.uint64(2)
        both = np.concatenate((x[:1000], x[1000 - shared:]))
        s = signatures(both, np.array([0, 1000]))
        similarity = shared / (2000 - shared)
        assert abs((s[:, 0] == s[:, 1]).mean() - similarity) < 5 * math.sqrt(similarity * (1 - similarity) / len(s))
    assert band_keys(s).shape == (2, 48)


def test_links_that_join_components_are_fewer_than_documents():
    sets = [np.sort(np.array([*range(20), 100 + i], np.uint64)) for i in range(50)]
    links = joining_links(np.arange(50), np.arange(50), sets, 80)
    assert len(links) == 49


# -- clusters ------------------------------------------------------------------------------------

def expected_clusters(rows, clusters, rounds=5):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else old for k, old in enumerate(centroids)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    by_cluster = Counter()
    for _, k, d in found:
        by_cluster[k] += d
    return sorted((i, k, d, by_cluster[k], sum(by_cluster.values()),
                   hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, k, d in found)


@pytest.mark.parametrize("n, clusters", [(300, 12), (5, 12)])
def test_clusters_equal_brute_force(spark, monkeypatch, n, clusters):
    monkeypatch.setattr("oncaudit.llm.centroids.STRETCH", 70)
    rng = random.Random(n)
    rows = [(i, [rng.gauss(i % 7 / 3, 0.1) for _ in range(64)]) for i in range(n)]
    rows += [(n + i, rows[3][1]) for i in range(40)]
    odd = [(9001, None), (9002, [1.0]), (9003, [None] * 64), (9004, [float("nan")] * 64), (9005, [float("inf")] * 64)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(3)
    got = sorted(tuple(r) for r in cluster_vectors(vectors, clusters=clusters).collect())
    assert got == expected_clusters(rows, clusters)


def test_no_vectors_no_clusters(spark):
    assert cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
