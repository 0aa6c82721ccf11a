"""Winnowed benchmark search against a plain scan of every window."""

import random
import re

from rowsmith.llm.decontaminate import benchmark_overlap, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_overlap(text, items):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        n = min(13, len(other))
        windows = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(item)
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def made_up_rows():
    rng = random.Random(5)
    vocabulary = ["ab", "Cd", "é", "x1", "naïve", "WORD", "of", "ß", "東京"]
    prose = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", ",", "!"]) for _ in range(n))
    items = [(i, prose(n)) for i, n in enumerate([40, 13, 12, 7, 1, 25, 14, 3])] + [(8, None), (9, "?!"), (5, prose(20)), (10, "zebra")]
    docs = []
    for i in range(60):
        item = words(rng.choice(items)[1])
        cut = rng.randrange(0, 5)
        docs.append((i, prose(rng.choice([0, 3, 30, 300])) + "\n" + " - ".join(item[cut:]).upper() + " " + prose(rng.choice([0, 5, 200])), "extra"))
    docs += [(60, None, "x"), (61, "", "x"), (62, "...", "x"), (63, "zebra " + "lone " * 30, "x"), docs[0]]
    return docs, items


def test_matches_a_plain_scan(spark):
    docs, items = made_up_rows()
    got = benchmark_overlap(
        spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(3), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    expected = sorted((d, *plain_overlap(t, items)) for d, t, _ in docs)
    assert sorted((r.doc_id, r.n_words, r.n_hit, sorted(r["items"]), r.contaminated) for r in got) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in benchmark_overlap(docs, nothing).collect()] == [(1, 2, 0, [], False)]
    assert benchmark_overlap(docs.limit(0), nothing).collect() == []


def test_only_contaminated_documents_go(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, item, "a"), (2, item + " filler" * 500, "b"), (3, None, "c")], "doc_id long, text string, source string")
    kept = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]


def test_benchmark_texts_without_an_id_count(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, item), (2, "other words")], "doc_id long, text string")
    got = benchmark_overlap(docs, spark.createDataFrame([(None, item)], "item_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, 20, 20, [], True), (2, 2, 0, [], False)]
