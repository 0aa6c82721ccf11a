"""SimHash fingerprints and groups against a plain all-pairs version."""

import random
import re

import xxhash

from rowsmith.operators.components import connected_components
from rowsmith.llm.simhash import keep_one_of_each, near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]).encode(), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def made_up_rows():
    rng = random.Random(3)
    rows = [(0, None), (1, " \t"), (2, "One"), (3, "two\x0bwords"), (4, "ONE"), (5, "a b c"), (6, "a b é")]
    for start in range(7, 120, 8):
        base = [rng.choice("alpha beta gamma Delta épée ζ omega".split()) + str(rng.randrange(90)) for _ in range(400)]
        for i in range(start, start + 8):
            copy = list(base)
            for _ in range(i - start if i - start < 6 else 200):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((i, "  ".join(copy)))
    return rows


def test_matches_all_pairs(spark):
    rows = made_up_rows()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = plain_components(prints, linked)
    assert any(prints[a] != prints[b] for a, b in linked)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string").repartition(3)
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(df).collect()}
    assert got == {i: (prints[i], groups[i]) for i in prints}
    kept = keep_one_of_each(df.union(df.where("doc_id = 5")))
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_repeated_and_missing_ids_lose_no_text(spark):
    a, b, c, d = ("one two three four", "red green blue black", "north south east west", "spring summer autumn winter")
    for first, second in ((a, b), (b, a)):
        rows = [(5, first), (5, second), (3, second), (None, c), (None, c), (None, d), (None, a), (5, None)]
        kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert sorted(map(tuple, kept), key=repr) == sorted([(5, first), (3, second), (None, c), (None, d), (5, None)], key=repr)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(-5, 3), (3, 3), (None, 4)]
    edges = [e if rng.random() < 0.5 else e[::-1] for e in edges]
    rng.shuffle(edges)
    whole = [e for e in edges if None not in e]
    expected = plain_components({x for e in whole for x in e}, whole)
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.root for r in got} == {k: v for k, v in expected.items()}
