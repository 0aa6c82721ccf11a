"""Mixing weights meet their limits, and the rows meet the weights."""

import math
from collections import Counter

import pytest

from rowsmith.llm import mixing


def test_repetition_limit():
    tokens = {"a": 1000, "b": 100, "c": 10, None: 50, "empty": 0}
    exponent, weights = mixing.mixing_weights(tokens, max_repeats=2)
    assert 0 < exponent < 1 and math.isclose(sum(weights.values()), 1) and weights["empty"] == 0
    repeats = {k: weights[k] * mixing.one_pass(tokens, weights) / n for k, n in tokens.items() if n}
    assert math.isclose(max(repeats.values()), 2, rel_tol=1e-6) and math.isclose(min(repeats.values()), 1)


@pytest.mark.parametrize("target", [0.6, 0.9, 1.0])
def test_target_entropy(target):
    _, weights = mixing.mixing_weights({"a": 1000, "b": 100, "c": 10}, target_entropy=target)
    assert math.isclose(mixing.entropy(weights), target, rel_tol=1e-6)


@pytest.mark.parametrize("named", [True, False])
def test_rows_meet_the_budget(spark, monkeypatch, named):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 500)
    sources = ["a"] * 600 + ["b"] * 120 + ["c"] * 30 + [None] * 10
    rows = [(i, "w " * (1 + i % 9), s, 0) for i, s in enumerate(sources)] + [(9000, None, "a", 0), (9001, "", "d", 0)]
    size = {r[0]: len((r[1] or "").split()) for r in rows}
    df = spark.createDataFrame([r if named else (None, *r[1:]) for r in rows], "doc_id long, text string, source string, block int").drop("block").repartition(3)
    tokens = Counter()
    for r in rows:
        tokens[r[2]] += size[r[0]]
    for options in ({"max_repeats": 3}, {"budget": 2500.0, "max_repeats": 2}):
        _, weights = mixing.mixing_weights(tokens, **options)
        budget = options.get("budget") or mixing.one_pass(tokens, weights)
        mixed = mixing.mix_sources(df, **options)
        assert mixed.columns == [*df.columns, "pass", "block"]
        got = Counter()
        seen = set()
        for r in mixed.collect():
            got[r.source] += len((r.text or "").split())
            assert not named or (r.doc_id, r["pass"]) not in seen
            seen.add((r.doc_id, r["pass"]))
        for source, weight in weights.items():
            assert weight * budget - 1e-6 <= got[source] < weight * budget + 9 + 1e-6
    assert mixing.mix_sources(df).where("pass = 0").count() == len(rows)


def test_blocks_come_in_random_order(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 50)
    df = spark.createDataFrame([(i, "w w", "a" if i < 2000 else "b") for i in range(2500)], "doc_id long, text string, source string")
    rows = mixing.mix_sources(df, budget=3000.0 * 2, max_repeats=4).collect()
    blocks = {}
    for r in rows:
        blocks.setdefault((r.source, r["pass"], r.block), set()).add(r.doc_id)
    assert len({place for *_, place in blocks}) == len(blocks)
    orders = [[frozenset(blocks[k]) for k in sorted(blocks) if k[:2] == ("b", number)] for number in (0, 1)]
    # Every pass reads the same blocks, each time in another order.
    assert len(orders[0]) > 10 and set(orders[0]) == set(orders[1]) and orders[0] != orders[1]
    # The first half of the mixture has about the weights of the whole.
    half = sorted(rows, key=lambda r: r.block)[: len(rows) // 2]
    share = [sum(r.source == "b" for r in part) / len(part) for part in (half, rows)]
    assert abs(share[0] - share[1]) < 0.15


def test_own_columns_stay(spark):
    df = spark.createDataFrame([(1, "a b", "x", "north"), (2, "c", "x", "south")], "doc_id long, text string, source string, pass string")
    mixed = mixing.mix_sources(df)
    assert mixed.columns == [*df.columns, "block"]
    assert {(r.doc_id, r["pass"]) for r in mixed.collect()} == {(1, "north"), (2, "south")}


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
