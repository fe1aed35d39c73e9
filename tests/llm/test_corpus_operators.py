"""The corpus operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oncaudit.llm import byte_pairs, exact_duplicates, language, main_text, near_duplicates, quality, sharding, token_files, toxicity
from oncaudit.llm.queries import BYTE_RANKS, WORD_END_ID, WORD_TOKENIZER, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, score string"
ODD = [None, "", "   ", "\n", "one", "One  two", "!!! ???", "é ü ñ", "word " * 3000, "x" * 20000, "a\x1fb c", "same row here",
       "cafe\u0301 cafe\u0301s", "\u0130stanbul \u0130!"]


def corpus(seed: int = 1, copies: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = list(ODD)
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([6, 12, 40, 150]))]
        texts.append(" ".join(base))
        for _ in range(copies):
            edited = list(base)
            for _ in range(rng.randrange(0, 4)):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append(" ".join(edited).upper() if rng.random() < 0.3 else " ".join(edited))
    rows = [(i, t, None if i % 9 == 0 else "en", None, "extra") for i, t in enumerate(texts)]
    return [*rows, rows[11], rows[20], (None, "same row here", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_match_all_pairs(docs, empty):
    rows = corpus()
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= 75 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    expected = []
    for i, r in enumerate(rows):
        ids = [s[0] for s, g in zip(rows, group) if g == group[i] and s[0] is not None]
        expected.append((r[0], len(sets[i]), min(ids) if sets[i] else r[0]))
    got = near_duplicates.near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.collect() if r[0] is not None) == sorted(
        {e[2] if e[1] else e[0] for e in expected} - {None})
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_keep_different_texts_of_one_id(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcdef"]
    a, b, c, d, e, f = texts
    rows = [(None, a), (None, b), (None, b), (None, f"{c} end"), (1, c), (2, d), (2, e), (2, f"{e} end"), (3, f"{d} end"), (2, f), (2, f),
            (None, None), (None, "")]
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 8 and {(None, a), (None, b), (1, c), (2, d), (2, f), (None, None), (None, "")} < set(map(tuple, kept))
    assert len({(2, e), (2, f"{e} end")} & set(map(tuple, kept))) == 1


def test_near_duplicates_leave_no_shuffle_files(spark, docs):
    def shuffles():
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return set(re.findall(r"/shuffle_(\d+)_", disk.getAllFiles().mkString(" ")))

    before = shuffles()
    found = near_duplicates.near_duplicates(docs)
    until = time.time() + 10  # Spark removes them in the background; a cancelled stage may write one late.
    while len(shuffles() - before) > 4 and time.time() < until:
        time.sleep(0.2)
    assert len(shuffles() - before) <= 4
    assert found.count() == found.count() == len(corpus())


def test_similar_texts_are_dropped_without_moving_the_others(spark):
    text = " ".join(f"a{i}" for i in range(40))
    df = spark.createDataFrame([(1, text, 5, 6), (2, f"{text} end", 7, 8)], "doc_id long, text string, _node int, _id int")
    kept = near_duplicates.one_of_each(df)
    assert list(map(tuple, kept.collect())) == [(1, text, 5, 6)]
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("seed", range(4))
def test_similar_sets_share_a_join_key(seed):
    rng = np.random.default_rng(seed)
    for n in [2, 4, 7, 15, 16, 60, 64, 250, 700]:
        for _ in range(30):
            a = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2))
            b = a
            while True:
                edited = np.unique(np.concatenate((rng.permutation(b)[1:], rng.integers(0, 1 << 63, rng.integers(0, 3), dtype=np.uint64))))
                both = len(np.intersect1d(a, edited))
                if not len(edited) or 100 * both < 75 * (len(a) + len(edited) - both):
                    break
                b = edited
            common = [s % np.uint64(3) == 0 for s in (a, b)]
            keys = [near_duplicates.sketch_keys(s, c) for s, c in zip((a, b), common)]
            assert len(np.intersect1d(*keys)), (n, len(a), len(b))


def test_sketches_take_the_same_space_in_any_number_of_parts():
    rng = np.random.default_rng(3)
    entries = np.empty(20_000, near_duplicates._ENTRY)
    entries["key"], entries["node"] = rng.integers(0, 1 << 63, 20_000), np.repeat(rng.integers(-1 << 62, 1 << 62, 200), 100)
    size = [sum(len(v) for r in near_duplicates._packed(entries, parts).to_pylist() for v in r.values() if isinstance(v, bytes))
            for parts in (2, 500)]
    assert size[0] == size[1] <= 8 * len(entries)


def test_long_batches_are_sketched_in_little_memory():
    rng = random.Random(5)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(400)) for _ in range(4000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    tracemalloc.start()
    try:
        assert list(near_duplicates._sketches([batch], 5, 75, 4, np.zeros(0, np.uint64)))
        assert tracemalloc.get_traced_memory()[1] < 60_000_000
    finally:
        tracemalloc.stop()


def test_blocks_of_the_same_nodes_are_one(spark):
    nodes = [5 << 32, 5 << 32 | 1, -7 << 32 | 3]  # the upper halves of the first two are equal
    rows = [(key, half) for key in range(50) for half in (5, -7)] + [(99, 5), (99, 5)]
    got = near_duplicates._blocks(spark.createDataFrame(rows, "key long, half int"), spark.createDataFrame([(n,) for n in nodes], "node long"))
    found = {}
    for r in got.collect():
        found.setdefault((r["key"], r["shares"]), []).append(r["node"])
    assert sorted((shares, sorted(block)) for (_, shares), block in found.items()) == [(1, sorted(nodes[:2])), (50, sorted(nodes))]


@pytest.mark.parametrize("batches", [1, 2, 3])
def test_exact_duplicates(docs, empty, batches):
    rows = corpus()
    got = exact_duplicates.exact_duplicates(docs, batches).collect()
    assert len(got) == len(rows)
    for text in {r[1] or "" for r in rows}:
        ids = [r[0] for r in rows if (r[1] or "") == text]
        own = [g for g in got if g["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()]
        assert {(g["keep_id"], g["group_size"]) for g in own} == {(max(i for i in ids if i is not None), len(ids))}
        assert sum(g["kept"] for g in own) == 1
    kept = exact_duplicates.without_duplicates(docs, batches)
    assert kept.columns == docs.columns and kept.count() == len({r[1] or "" for r in rows})
    assert exact_duplicates.exact_duplicates(empty, batches).count() == 0


def test_filters_have_no_false_negatives():
    for n in (0, 1, 2, 50, 20_000):
        keys = np.unique(np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64))
        data = exact_duplicates.build_filter(keys)
        assert exact_duplicates.in_filter(data, keys).all()
        others = np.random.default_rng(n + 1).integers(0, 1 << 63, 20_000, dtype=np.uint64)
        assert exact_duplicates.in_filter(data, others).mean() < 0.01


def test_shards_are_even_and_slots_gapless(spark, empty):
    rows = [(i, "hot " * 20 if i % 3 == 0 else f"text {i} " * (1 + i % 7)) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.shard_by_bytes(df, 10, F.length("text") + 16, F.col("text")).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 10 and sizes.max() - sizes.min() <= 2 * got["size"].max() and len(got) == 3000
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    assert sharding.shard_by_bytes(empty, 10, F.lit(1), F.col("text")).count() == 0


def test_wavelet_matrix_answers_like_the_sequence():
    ids = np.random.default_rng(0).integers(0, 200, 3000).astype(np.uint16)
    w = token_files.WaveletMatrix.build(ids)
    assert (w.tokens() == ids).all() and [w.access(i) for i in range(0, 3000, 101)] == ids[::101].tolist()
    for token in (0, 77, 199, 500):
        places = np.flatnonzero(ids == token)
        assert w.count(token, 1234) == (ids[:1234] == token).sum()
        assert [w.find(token, k) for k in range(len(places) + 1)] == [*places.tolist(), -1]


def test_token_files_give_the_librarys_ids(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    definition = tokenizer_file(WORD_TOKENIZER).decode()
    tokenizer = Tokenizer.from_str(definition)
    token_files.write_token_files(docs, f"{tmp_path}/t", definition, WORD_END_ID)
    got = token_files.read_token_files(spark, f"{tmp_path}/t").orderBy("start").collect()
    start = 0
    for r in got:
        assert r["start"] == start
        start += len(r["ids"]) // 4
    ids = [np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, WORD_END_ID], "<u4").tobytes() for r in corpus()]
    assert sorted((str(r["doc_id"]), bytes(r["ids"])) for r in got) == sorted((str(r[0]), i) for r, i in zip(corpus(), ids))
    token_files.write_token_files(empty, f"{tmp_path}/e", definition, WORD_END_ID)
    assert token_files.read_token_files(spark, f"{tmp_path}/e").count() == 0


def test_words_looked_up_in_batches_have_the_librarys_ids(monkeypatch):
    """Random strings of letters, marks and all kinds of white space, in batches of a few texts and as one."""
    rng = random.Random(3)
    signs = "abcXYZ éÉßñÑ\u0130\u0301\u030cJjIiσΣς\u00a0\u0085\x1c\x1f\t\n\v '.,!*09٣中ªµŉſ\u212aﬁ🙂<|>\x00"
    texts = ["".join(rng.choices(signs, k=rng.randrange(14))) for _ in range(5000)] + [None, "", " ", "<|endoftext|>", "don't"]
    encoder = token_files.WordEncoder(tokenizer_file(WORD_TOKENIZER).decode())
    wanted = [np.array(encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    for size in (50, 10**9):
        monkeypatch.setattr(token_files, "SLICE_BYTES", size)
        assert [ids for part in token_files._slices(batch) for ids in encoder.encode(part.column(1))] == wanted
    assert encoder.encode(pa.array([], pa.string())) == [] and encoder.encode(pa.array([None, ""], pa.string())) == [b"", b""]


def test_byte_pairs_round_trip_and_stitching(docs, monkeypatch):
    ranks = tokenizer_file(BYTE_RANKS)
    encoder = byte_pairs.ByteEncoder(ranks)
    monkeypatch.setattr(byte_pairs, "CHUNK", 60)
    monkeypatch.setattr(byte_pairs, "OVERLAP", 15)
    got = byte_pairs.decode(byte_pairs.encode(docs, ranks, ["doc_id", "text"]), ranks).collect()
    assert len(got) == len(corpus())
    for r in got:
        assert bytes(r["token_ids"]) == encoder.encode(r["text"] or "")
        assert bytes(r["decoded"]) == (r["text"] or "").encode()


def test_languages_are_told_apart(spark, empty):
    rng = random.Random(2)
    sounds = {"aa": ["ba", "lo", "mi", "ru"], "bb": ["kst", "vri", "zho", "pe"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(40)), lang) for i in range(60) for lang in sounds]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(df.filter("doc_id < 30"))
    got = language.identify_language(df.filter("doc_id >= 30"), model, ["lang"]).collect()
    assert all(r["lang"] == r["lang_pred"] and 0.5 < r["score"] <= 1 for r in got)
    langs, scores = language.predict(model, pa.array([None, "", "12 !", "balo"]))
    assert langs == ["und", "und", "und", "aa"] and scores[:3] == [0, 0, 0]
    assert language.predict(language.fit(empty), pa.array(["text"])) == (["und"], [0.0])


def test_languages_of_copied_texts_are_learned(spark, monkeypatch):
    learned = {}
    monkeypatch.setattr(language, "train", learned.update)
    rows = [(f"l{n} text {i % 3} of {n}", f"l{n}") for n in range(20) for i in range(3000)]
    language.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert {lang: sorted(text.split("\n")[1:]) for lang, text in learned.items()} == {
        f"l{n}": [f"l{n} text {i} of {n}" for i in range(3)] for n in range(20)}


def test_unlabelled_texts_stay(spark):
    df = spark.createDataFrame([(t, None) for t in ("some words", "12 é", None, "", "12 !")], "text string, lang string")
    assert sorted(r["text"] for r in language.with_language(df, language.fit(df)).collect()) == ["12 é", "some words"]


def test_suffix_automaton_finds_the_longest_phrases():
    text, other = "abcabdabce", "abdabcexabq"
    model = language.train({"x": text})
    phrases, at = 0, 0
    while at < len(other):
        end = at + 1
        while end < len(other) and other[at:end + 1] in text:
            end += 1
        phrases, at = phrases + 1, end
    assert model.phrases([language._parsed(other, model.symbols)])[0, 0] == phrases


def test_main_text_leaves_out_what_surrounds_it():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>
      <div class="cookie-notice">We use cookies and more of them</div><article><h1>Big &amp; small</h1><p>First <b>bold</b>
      line.<p>Second&nbsp;line <script>var a = "</p>";</script>ends.</p><aside>Not this</aside><form>Nor <input> this</form>
      <p>Third.</p><section class="comments"><p>A reader says a lot of things here</p></section></article>
      <footer>Imprint and so on</footer></body></html>"""
    costs = main_text.tag_costs(main_text.tag_counts(page))
    assert main_text.main_text(page, costs) == "Big & small\nFirst bold line.\nSecond line ends.\nThird."
    assert [main_text.main_text(p, costs) for p in (None, "", "<p></p>", "plain words", "<p>cut sho")] == ["", "", "", "plain words", "cut sho"]


def labelled(spark, bad: str, column: str):
    rng = random.Random(6)
    words = [f"u{i}" for i in range(300)]
    docs, labels = [], []
    for i in range(900):
        text = rng.choices(words, k=60)
        if i % 4 == 0:
            text[rng.randrange(60)] = bad
            text[rng.randrange(60)] = bad
        docs.append((i, " ".join(text), "en", "s"))
        labels.append((i, int(i % 4 == 0)))
    return spark.createDataFrame(docs, "doc_id long, text string, lang string, source string"), spark.createDataFrame(labels, f"doc_id long, {column} int")


def test_toxicity_on_held_out_documents(spark, docs, empty):
    rows, labels = labelled(spark, "vileword", "toxic")
    model = toxicity.fit(rows.filter("doc_id < 600"), labels)
    got = toxicity.score_toxicity(rows.filter("doc_id >= 600"), model).join(labels, "doc_id").collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in got]) > 0.97
    assert toxicity.score_toxicity(docs, model).filter("score BETWEEN 0 AND 1").count() == len(corpus())
    assert toxicity.score_toxicity(docs, toxicity.fit(empty, labels)).count() == len(corpus())


def test_toxicity_learns_from_every_label(spark, monkeypatch):
    """Toxic texts are the last of many in the order of their ids' hashes, and are found in all parts."""
    monkeypatch.setattr(toxicity, "PART_DOCS", 2_000)
    rng = random.Random(8)
    words = [f"u{i}" for i in range(300)]
    ids = [r[0] for r in spark.range(7_000).orderBy(F.xxhash64("id")).collect()]
    rows = spark.createDataFrame([(i, " ".join([*rng.choices(words, k=9), "vileword" if n >= 6_500 else "u0"]), "en", int(n >= 6_500))
                                  for n, i in enumerate(ids)], "doc_id long, text string, lang string, toxic int")
    got = toxicity.score_toxicity(rows, toxicity.fit(rows, rows), ["toxic"]).groupBy("toxic", "predicted").count().collect()
    right = {r["toxic"]: r["count"] for r in got if r["toxic"] == r["predicted"]}
    assert right.get(1, 0) > 490 and right.get(0, 0) > 6_400


def test_quality_on_held_out_documents(spark, docs, empty):
    rows, labels = labelled(spark, " ".join(["SPAM!!"] * 20), "bad")
    labels = labels.select("doc_id", (1 - F.col("bad")).alias("quality"))
    model = quality.fit(rows.filter("doc_id < 600"), labels.filter("doc_id < 300"))
    got = quality.score_quality(rows.filter("doc_id >= 600"), model).join(labels, "doc_id").collect()
    assert np.mean([r["good"] == (r["quality"] == 1) for r in got]) > 0.97
    assert quality.score_quality(docs, model).filter("score BETWEEN 0 AND 1").count() == len(corpus())
    assert quality.score_quality(docs, quality.fit(empty, labels)).count() == len(corpus())


def test_tokenizer_folder_is_given():
    assert os.environ["TOKENIZER_DIR"] and tokenizer_file(BYTE_RANKS)


def test_a_loose_family_is_one_component(spark):
    """Edits of one text, too many for a plain join of their blocks; some are far from most others."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(150):
        words = list(base)
        for at in rng.sample(range(120), rng.randrange(1, 5)):
            words[at] = f"x{rng.randrange(10**9)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    smallest = list(range(len(texts)))
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(smallest))


def test_a_language_with_little_text_is_recognised():
    rng = random.Random(6)

    def prose(letters, n):
        return " ".join("".join(rng.choice(letters) for _ in range(3)) for _ in range(n))
    common, rare = ["ba", "ne", "ri", "so", "tu"], ["ba", "ne", "ri", "sa", "to"]
    model = language.train({"common": prose(common, 2300), "rare": prose(rare, 130)})
    for letters, name in ((common, "common"), (rare, "rare")):
        langs, _ = language.predict(model, pa.array([prose(letters, 25) for _ in range(100)]))
        assert langs.count(name) >= 95


def test_encoding_can_check_itself(docs, monkeypatch):
    monkeypatch.setattr(byte_pairs, "CHUNK", 50)
    got = byte_pairs.encode(docs, tokenizer_file(BYTE_RANKS), checked=True).collect()
    assert len(got) == len(corpus()) and all(r.lossless for r in got)


def test_missing_languages_are_filled_in(spark):
    rows = [("the house and the garden " * 3, "en")] * 3 + [("das haus und der garten " * 3, "de"), ("der garten und das haus", None), ("12", None)]
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "text string, lang string, _language int")
    got = {r[2]: r[1] for r in language.with_language(df, language.fit(df)).collect()}
    assert got == {0: "en", 1: "en", 2: "en", 3: "de", 4: "de"}


def test_groups_follow_the_filters(docs, monkeypatch):
    """A filter that lets nothing through leaves every batch's groups apart."""
    rows = corpus()
    whole = exact_duplicates.exact_duplicates(docs).filter("kept").count()
    monkeypatch.setattr(exact_duplicates, "screen", lambda groups, *_: groups.select("digest").limit(0))
    apart = exact_duplicates.exact_duplicates(docs)
    assert apart.count() == len(rows) and apart.filter("kept").count() > whole == len({r[1] or "" for r in rows})


def test_exact_duplicates_keep_columns_of_any_name(spark):
    df = spark.createDataFrame([(1, "a", 5, "x"), (2, "a", 6, "y"), (3, None, 7, "z")], "doc_id long, text string, digest int, _digest string")
    assert sorted(map(tuple, exact_duplicates.without_duplicates(df).collect())) == [(2, "a", 6, "y"), (3, None, 7, "z")]


def test_main_text_without_nested_comments_and_with_its_boxes():
    article = "<p>" + "some words of the article " * 40 + "</p>"
    page = f"""<body><div class="site-header">Top</div><article>{article}<div class="share-price">Up five</div><div
      class="notice-board">Meeting at noon</div></article><section class="comments">
      {'<article><p>a reader says ' + 'this and that ' * 40 + '</p></article>' * 3}</section><div class="ad-slot-2">Buy</div></body>"""
    text = main_text.main_text(page, {})
    assert text.endswith("Up five\nMeeting at noon") and "reader" not in text and "Top" not in text and "Buy" not in text
    left_open = f"<body><div><div class='ad'>Buy<article>{article}</article></div></body>"
    assert main_text.main_text(left_open, {}).startswith("some words")
    assert main_text.main_text('<p>one <a title="x>y" href=z>two</a> <b ">three</b> four <a hre', {"a": 0.1, "b": 0.1}) == "one two three four"


@pytest.mark.parametrize("part", ["<a ", "<a>", "</b>", "<a ='", '<p class="x', "<![CDATA[", "<!-", "<div><p>x</div>"])
def test_broken_pages_take_linear_time(part):
    start = time.process_time()
    main_text.main_text(part * (1_000_000 // len(part)), {})
    assert time.process_time() - start < 10


def test_languages_with_large_alphabets():
    rng = random.Random(10)
    alphabets = {"x": [chr(0x4E00 + i) for i in range(1500)], "y": [chr(0x6000 + i) for i in range(1500)]}
    model = language.train({k: "".join(rng.choices(v, k=16_000)) for k, v in alphabets.items()})
    for k, letters in alphabets.items():
        langs, _ = language.predict(model, pa.array(["".join(rng.choices(letters, k=12)) for _ in range(200)]))
        assert langs.count(k) >= 198
