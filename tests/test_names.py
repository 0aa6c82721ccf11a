"""Names linked to product ids, against a comparison of all pairs."""

from __future__ import annotations

import os
import random
import unicodedata
from fractions import Fraction

import pytest

from rowsmith.operators.similarity import similar_texts
from rowsmith.plans import names, revenue, sales
from rowsmith.sources import read_table
from tests.conftest import data_root


def parts(text):
    return {text[i : i + 3] for i in range(len(text) - 2)}


def share(one, other):
    return Fraction(len(one & other), len(one | other)) if one | other else Fraction(0)


def plain(text):
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode().lower()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_links_are_those_of_all_pairs(spark, folder):
    log, feed = (read_table(spark, os.path.join(data_root(), folder), t) for t in ("purchase_log", "revenue_log"))
    sold = {(r.product_id, plain(r["product"])) for r in sales.sales(log, sales.LINE_ONLY, ()).select("product_id", "product").distinct().collect()}
    sold = [(p, parts(text)) for p, text in sold]
    written = {r["product"] for r in revenue.revenue_lines(feed).select("product").distinct().collect()}
    expected = {}
    for name in written:
        mine = parts(plain(name))
        for product_id, theirs in sold:
            if (s := share(mine, theirs)) >= Fraction(6, 10):
                expected[name, product_id] = max(float(s), expected.get((name, product_id), 0))
    links = names.product_name_links(log, feed)
    got = links.collect()
    assert len(got) == len(expected) > 0
    assert {(r["product"], r["product_id"]): r["similarity"] for r in got} == expected
    unlinked = {r["product"] for r in names.names_without_link(feed, links).collect()}
    assert unlinked == written - {name for name, _ in expected}


@pytest.mark.parametrize("threshold", [0.2, 0.6, 1.0])
def test_odd_texts(spark, threshold):
    texts = [None, "", "ab", "abc", "abcabcabc", "abcd", "abcde", "abcdefg", "xabcde", "aaaa", "aaaaaaa", "green tea", "green teas", "geen tea", "green tea"]
    df = spark.createDataFrame([(t,) for t in texts], "name string")
    kinds = {t for t in texts if t}
    expected = {(a, b): float(share(parts(a), parts(b))) for a in kinds for b in kinds if share(parts(a), parts(b)) >= Fraction(str(threshold))}
    got = similar_texts(df, df, threshold).collect()
    assert {(r["left"], r["right"]): r["similarity"] for r in got} == expected and len(got) == len(expected)
    assert similar_texts(df.limit(0), df, threshold).count() == 0


def test_only_near_pairs_are_measured(spark):
    """Names of one make and kind share their rare parts, yet few of them are similar."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(12))
    one, other = ([f"kalmen {word()} lamp" for _ in range(300)] for _ in range(2))
    other += [name + "s" for name in one[:20]]
    left, right = (spark.createDataFrame([(t,) for t in side], "name string") for side in (one, other))
    links = similar_texts(left, right, 0.6)
    expected = {(a, b): float(share(parts(a), parts(b))) for a in one for b in other if share(parts(a), parts(b)) >= Fraction(6, 10)}
    assert {(r["left"], r["right"]): r["similarity"] for r in links.collect()} == expected and len(expected) >= 20
    # Texts are cut again only above the aggregation that leaves each pair once, never in the join.
    plan = links._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert joins and not any("array_intersect" in line for line in joins)
