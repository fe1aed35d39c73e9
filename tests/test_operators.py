"""Generic operators against brute-force Python versions, on small invented
rows that include NULLs, ties, midnight edges and one very frequent key."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from oncaudit.operators.components import connected_components
from oncaudit.operators.episodes import episodes
from oncaudit.operators.firsts import first_per_group
from oncaudit.operators.ranking import with_positions
from oncaudit.operators.sequence import sequence_within
from oncaudit.operators.windows import day_window_sums, range_pairs
from oncaudit.sources import SourceSchemaError, conform, stage, release

rng = random.Random(7)
BASE = dt.datetime(2024, 1, 1)


def _events(n=400):
    rows = []
    for i in range(n):
        entity = 1 if i % 3 == 0 else rng.randint(2, 8)  # entity 1 is hot
        day = rng.randint(0, 120)
        at_midnight = rng.random() < 0.25
        t = BASE + dt.timedelta(days=day) if at_midnight else \
            BASE + dt.timedelta(days=day, seconds=rng.randint(1, 86399))
        rows.append((i, entity, t, rng.randint(0, 3)))
    rows.append((n, None, BASE, 1))
    rows.append((n + 1, 2, None, 1))
    return rows


def _in_window(t, d, before=45, after=1):
    lo = dt.datetime.combine(d - dt.timedelta(days=before), dt.time())
    hi = dt.datetime.combine(d + dt.timedelta(days=after), dt.time())
    return t is not None and lo <= t <= hi


def test_day_window_sums_matches_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "id long, entity long, ts timestamp_ntz, m long")
    anchors = {(e, (BASE + dt.timedelta(days=k)).date()) for e in range(1, 9) for k in range(-5, 130)}
    dates = spark.createDataFrame([*anchors, (None, BASE.date()), (1, None)], "entity long, anchor_date date")
    got = {(r["entity"], r["anchor_date"]): r["m"]
           for r in day_window_sums(df, dates, "entity", "ts", ["m"], 45, 1).collect()}
    for e, d in anchors:
        exp = sum(m for _, ent, t, m in rows if ent == e and _in_window(t, d))
        hit = any(ent == e and _in_window(t, d) for _, ent, t, _ in rows)
        assert got.get((e, d), None if not hit else -1) == (exp if hit else None)


def test_range_pairs_matches_brute_force(spark):
    rows = _events(200)
    hist = spark.createDataFrame(rows, "hid long, entity long, hts timestamp_ntz, m long")
    anchors = [(i, e, (BASE + dt.timedelta(days=rng.randint(0, 130))).date()) for i, e in
               enumerate([1] * 20 + [2, 3, 4, 5, None])]
    a = spark.createDataFrame(anchors, "aid long, entity long, adate date")
    got = sorted((r["aid"], r["hid"]) for r in
                 range_pairs(a, hist, "entity", "adate", "hts", 45, 1).collect())
    exp = sorted((aid, hid) for aid, e, d in anchors for hid, he, t, _ in rows
                 if e is not None and he == e and _in_window(t, d))
    assert got == exp


def test_positions_are_a_total_order(spark):
    vals = [(rng.choice(["b", "a", None, "c"]), i) for i in range(300)]
    df = spark.createDataFrame(vals, "k string, i long").repartition(7)
    out = with_positions(df, [F.col("k").asc_nulls_first(), F.col("i").asc()])
    got = [(r["k"], r["i"]) for r in out.orderBy("pos").collect()]
    assert [r["pos"] for r in out.orderBy("pos").collect()] == list(range(1, 301))
    assert got == sorted(vals, key=lambda x: (x[0] is not None, x[0] or "", x[1]))


def test_sequence_within_splits_a_hot_key(spark):
    rows = [("hot" if i % 2 else rng.choice(["a", "b", None]), BASE + dt.timedelta(hours=rng.randint(0, 500)), i)
            for i in range(500)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, i long").repartition(5)
    out = sequence_within(df, ["k"], [F.col("t").asc(), F.col("i").asc()], ["t", "i"], prev=["t"])
    got = {r["i"]: (r["seq"], r["prev_t"]) for r in out.collect()}
    for k in {"hot", "a", "b", None}:
        mine = sorted((t, i) for kk, t, i in rows if kk == k)
        for n, (t, i) in enumerate(mine):
            assert got[i] == (n + 1, mine[n - 1][0] if n else None)


def test_first_per_group_takes_one_row(spark):
    rows = [(1, None, 5, "x"), (1, BASE, 9, "y"), (1, BASE, 3, "z"), (2, None, 4, "p"),
            (2, None, 2, "q"), (3, BASE, 1, None)]
    df = spark.createDataFrame(rows, "g long, t timestamp_ntz, id long, v string")
    out = {r["g"]: (r["id"], r["v"]) for r in
           first_per_group(df, ["g"], [("t", False), ("id", False)], ["id", "v"]).collect()}
    assert out == {1: (3, "z"), 2: (2, "q"), 3: (1, None)}


def test_connected_components_match_union_find(spark):
    links = [(c, f"m{rng.randint(0, 40)}", f"c{rng.randint(0, 60)}") for c in range(1, 120)]
    links += [(5, None, "c1"), (7, "m3", None)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for c, m, ch in links:
        for attr in (m, ch):
            if attr is not None:
                ra, rb = find(("n", c)), find(("a", attr))
                if ra != rb:
                    parent[ra] = rb
    groups = {}
    for c, _, _ in links:
        groups.setdefault(find(("n", c)), set()).add(c)
    expected = {c: min(g) for g in groups.values() for c in g}
    df = spark.createDataFrame(links, "client long, mrn string, chart string")
    e1 = df.filter("mrn is not null").select("client", F.col("mrn").alias("attr")).distinct()
    e2 = df.filter("chart is not null").select("client", F.col("chart").alias("attr")).distinct()
    got = {r["client"]: r["component"] for r in
           connected_components(df.select("client"), [e1, e2], "client").collect()}
    assert got == expected


def test_episodes_match_sequential_rule(spark):
    rows = [(rng.choice([1, 1, 1, 2, 3]), i, BASE + dt.timedelta(days=rng.randint(0, 400), hours=rng.randint(0, 23)))
            for i in range(300)]
    df = spark.createDataFrame(rows, "client long, vid long, ts timestamp_ntz")
    got = {r["vid"]: (r["episode_no"], r["episode_start"]) for r in
           episodes(df, "client", "ts", 45).collect()}
    for c in (1, 2, 3):
        start, no = None, 0
        for _, vid, t in sorted((r for r in rows if r[0] == c), key=lambda r: (r[2], r[1])):
            if start is None or (t.date() - start).days > 45:
                start, no = t.date(), no + 1
            assert got[vid] == (no, start)


def test_conform_rejects_missing_and_incompatible_columns(spark):
    ok = spark.createDataFrame([(1, 2, "x", None, "extra")],
                               "link_id int, client_id long, answer string, created_ts timestamp_ntz, more string")
    assert conform(ok, "list_values").dtypes == [("link_id", "bigint"), ("client_id", "bigint"),
                                                 ("answer", "string"), ("created_ts", "timestamp_ntz")]
    with pytest.raises(SourceSchemaError, match="missing column created_ts"):
        conform(ok.drop("created_ts"), "list_values")
    with pytest.raises(SourceSchemaError, match="answer is int"):
        conform(ok.withColumn("answer", F.lit(1)), "list_values")


def test_stage_replaces_rather_than_appends(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    stage(df, "staged_numbers")
    stage(df, "staged_numbers")
    assert sorted(r.x for r in spark.table("staged_numbers").collect()) == [1, 1, 2]
    stage(df.filter("x = 2"), "staged_numbers")
    assert [r.x for r in spark.table("staged_numbers").collect()] == [2]
    release(spark, "staged_numbers")
    assert not spark.catalog.tableExists("staged_numbers")
