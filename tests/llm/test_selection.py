import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wideclass.llm import chat, mixing, pivot_search, projection_forest, quality, vector_blocks

SCHEMA = "doc_id bigint, text string, lang string, score int"


def test_quality_is_learnt_from_rows_that_are_not_held_out(spark):
    chance = random.Random(2)
    words = [f"word{i}" for i in range(200)]
    rows, labels = [], []
    for i in range(600):
        good = i % 3 > 0  # made up: bad texts repeat themselves between marks
        own = chance.choices(words, k=60) if good else [chance.choice(words) + " !!"] * 40
        rows.append((i, " ".join(own), "en", 0))
        labels.append((i, int(good)))
    rows += [(None, None, None, 0), (5000, "", None, 0), rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([*labels, (1, None), (9999, 1)], "doc_id bigint, quality int")
    got = quality.score_quality(docs, labels)
    assert got.count() == len(rows) and got.where("score is null or score < 0 or score > 1").count() == 0
    held = got.where("held_out").join(labels.dropna(), "doc_id")
    assert held.where("predicted = quality").count() >= 0.95 * held.count() > 0
    alone = quality.score_quality(docs, labels.limit(0)).select("score").distinct().collect()
    assert [r.score for r in alone] == [0.5]
    assert quality.score_quality(docs.limit(0), labels).count() == 0


def test_budgets_go_to_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 100), ("a", "y", 1000), ("b", "x", 1000), ("b", "y", 1000)], "_d string, _s string, tokens bigint"
    )
    got = mixing.leaf_budgets(leaves, ["_d", "_s"], {"a": 3.0, "b": 1.0}, 1200.0, 1.0).collect()
    assert {(r["_d"], r["_s"]): r.budget for r in got} == pytest.approx(
        {("a", "x"): 100, ("a", "y"): 800, ("b", "x"): 150, ("b", "y"): 150}
    )


def test_mix_follows_the_weights(spark):
    chance = random.Random(5)
    rows = [(i, "w " * chance.randint(1, 20), "en" if i % 10 else "de", 0) for i in range(2000)]
    docs = spark.createDataFrame([*rows, (None, None, None, 0)], SCHEMA)
    drawn = mixing.mix_sources(docs, {"language": F.col("lang")}, {"en": 3.0, "de": 1.0, "": 0.0}, total=8000)
    sizes = drawn.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit("w"))).alias("n")).collect()
    sizes = {r.lang: r.n for r in sizes}
    assert 6000 <= sizes["en"] < 6020 and 2000 <= sizes["de"] < 2020
    again = mixing.mix_sources(docs, {"language": F.col("lang")}, {"en": 3.0, "de": 1.0, "": 0.0}, total=8000)
    assert sorted(drawn.select("doc_id", "epoch").collect()) == sorted(again.select("doc_id", "epoch").collect())
    assert mixing.mix_sources(docs.limit(0), {"language": F.col("lang")}).count() == 0


def test_what_weighs_nothing_leaves_its_budget_to_others(spark):
    leaves = [("web", "en", 100), ("web", "de", 900), ("books", "en", 2000)]
    leaves = spark.createDataFrame(leaves, "domain string, lang string, tokens bigint")
    budgets = mixing.leaf_budgets(leaves, ["domain", "lang"], {"web/de": 0.0}, total=1000, epochs=1).collect()
    assert {(r.domain, r.lang): r.budget for r in budgets} == {("web", "en"): 100, ("books", "en"): 900}


def cheapest(roles):
    """Least cost by trying every way to name the turns."""
    best = None
    for given in itertools.product(chat.ROLES, repeat=len(roles)):
        state, cost = chat.EMPTY, 0
        for role, name in zip(roles, given):
            if (state, name) not in chat.STEPS:
                break
            cost += chat.relabel_cost(role, name)
            state, more, _ = chat.STEPS[state, name]
            cost += more
        else:
            best = cost if best is None else min(best, cost)
    return best


def test_chats_are_repaired_at_the_least_cost(spark):
    # Made-up chats with roles that are missing, unknown or out of order.
    orders = ["u a u a", "a u a", "s s u", "u u a a", "u s a", "x a u", "a", "s a a u u"]
    names = {"u": "User ", "a": "assistant", "s": "system", "x": None}
    rows = [(c, t, names[r], f"t{t}") for c, o in enumerate(orders) for t, r in enumerate(o.split())]
    turns = spark.createDataFrame([*rows, rows[0], (None, None, None, None)], "conv_id int, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.format_chats(turns).collect() if r.part == 0}
    assert set(got) == {*range(len(orders)), None}
    for c, order in enumerate(orders):
        roles = [names[r].strip().lower() if names[r] else None for r in order.split()]
        assert got[c].cost == cheapest(roles)
    assert got[0].text.count("<|user|>") == 2 and got[6].text.startswith("<|user|>\n\n<|end|>")
    assert chat.format_chats(turns.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    chance = np.random.default_rng(8)
    rows = [(i, chance.normal(size=16).tolist(), i) for i in range(900)]
    rows[7] = (7, rows[20][1], 0)  # a tie
    rows += [(1000, None, 0), (1001, [], 0), (1002, [float("nan")] * 16, 0), (1003, [None] * 16, 0), (None, rows[0][1], 0)]
    rows += [(1004, [0.0] * 16, 0), rows[3]]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score int")


def nearest(vectors, scale=None):
    rows = {r.vec_id: np.array(r.embedding) for r in vectors.collect() if r.vec_id is not None and (r.vec_id < 1000 or scale and r.vec_id == 1004)}
    if scale:
        rows = {i: np.floor(v * scale) for i, v in rows.items()}
    for q in rows:
        if q % 20 == 0:
            yield q, sorted(((-(rows[q] @ v), i) for i, v in rows.items() if i != q))[:20]


@pytest.mark.parametrize("block", [1 << 14, 250])
def test_pivots_lose_nothing(vectors, monkeypatch, block):
    monkeypatch.setattr(vector_blocks, "BLOCK_VECTORS", block)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in pivot_search.exact_top_k(vectors, F.col("id") % 20 == 0).collect()}
    want = {(q, n): (i, -s) for q, found in nearest(vectors, 64) for n, (s, i) in enumerate(found, 1)}
    assert got == want


def test_vectors_of_two_lengths_are_not_compared(spark):
    rows = [(i, [1.0 + i, 2.0, 3.0][: 2 + (i > 3)]) for i in range(9)]
    mixed = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    for search in (pivot_search.exact_top_k, projection_forest.nearest_neighbours):
        found = search(mixed, F.col("id").isin(0, 8)).collect()
        assert {(r.query_id, r.vec_id) for r in found} == {(0, 1), (0, 2), (0, 3), (8, 4), (8, 5), (8, 6), (8, 7)}
        assert search(mixed.limit(0), F.col("id") == 0).count() == 0


def test_forest_search(vectors):
    found = projection_forest.nearest_neighbours(vectors, F.col("id") % 20 == 0, k=5).collect()
    got = {(r.query_id, r.vec_id) for r in found}
    want = {(q, i) for q, near in nearest(vectors) for _, i in near[:5]}
    assert len(found) == len(want) and len(got & want) >= 0.9 * len(want)


@pytest.mark.parametrize("count", [2000, 10000])
@pytest.mark.parametrize("spread", [0.2, 5.0])
def test_forest_finds_nine_in_ten_at_every_size(count, spread):
    chance = np.random.default_rng(count)
    points = chance.normal(size=(50, 64))[chance.integers(50, size=count)] + spread * chance.normal(size=(count, 64))
    points /= np.linalg.norm(points, axis=1)[:, None]
    ids = np.arange(count)
    queries = ids[::50]
    found = projection_forest.forest_index(points, ids, 20)(points[queries], queries)
    scores = points[queries] @ points.T
    scores[np.arange(len(queries)), queries] = -2
    want = np.argsort(-scores, axis=1)[:, :20]
    hits = sum(len(np.intersect1d(places, near)) for (places, _), near in zip(found, want))
    assert hits >= 0.9 * want.size


@pytest.mark.parametrize("partitions", ["8", "64", "211"])
def test_a_conversation_is_one_text(spark, partitions):
    # Made-up chats of eight turns each.
    turns = [(c, t, ("user", "assistant")[t % 2], f"turn {t}") for c in range(200) for t in range(8)]
    chats = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = chat.format_chats(chats).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = "".join(f"<|{('user', 'assistant')[t % 2]}|>\nturn {t}\n<|end|>\n" for t in range(8))
    assert sorted((r.conv_id, r.part, r.text) for r in rows) == [(c, 0, want) for c in range(200)]
