"""Common lines against a plain count, and the hash that indexes them."""

import random
from collections import Counter

import numpy as np

from rowsmith.llm import lines

BLANK = " \t\n\v\f\r"
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def plain(texts, least):
    keys = [[x.strip(BLANK).translate(LOWER) for x in (t or "").split("\n")] for t in texts]
    seen = Counter(k for own in keys for k in set(own))
    for t, own in zip(texts, keys, strict=True):
        gone = [bool(k) and seen[k] >= least for k in own]
        kept = "\n".join(x for x, g in zip((t or "").split("\n"), gone, strict=True) if not g)
        yield kept, len(own), sum(gone), max((seen[k] for k, g in zip(own, gone, strict=True) if g), default=None)


def test_matches_a_plain_count(spark):
    rng = random.Random(3)
    shared = ["Read more", " read MORE \r", "Ünder", "ünder", "a", "", " \t", "x y", "one-off {}", "long " * 500]
    texts = [None, "", "\n", "\n\n", "a", "a\n", "\na", " A", "no line break", "Read more\nRead more", "a\n\na\n"]
    texts += ["\n".join(rng.choice(shared).format(rng.random()) for _ in range(rng.randrange(9))) for _ in range(60)]
    rows = [(i, t, "x", 5) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, line string, n_lines int").repartition(3)
    expected = dict(enumerate(plain(texts, 10)))
    for held in (lines.HELD_LINES, 2):
        got = lines.drop_common_lines(df, held=held)
        assert got.columns == ["doc_id", "text", "line", "n_lines", "n_dropped", "most_shared"]
        assert {r.doc_id: (r.text, r.n_lines, r.n_dropped, r.most_shared) for r in got.collect()} == expected


def test_an_index_in_parts_gives_the_same(spark, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_LINES", 3)
    texts = ["\n".join(f"line {i % m}" for i in range(20)) for m in (3, 5, 7, 11, 20) for _ in range(3)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped, r.most_shared) for r in lines.drop_common_lines(df, 4, held=6).collect()}
    assert got == dict(enumerate(plain(texts, 4)))


def test_empty_table(spark):
    assert lines.drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_every_key_has_a_slot_of_its_own():
    keys = np.random.default_rng(1).integers(0, 1 << 62, 5000).astype(np.uint64)
    levels = lines.minimal_perfect_hash(keys)
    assert sorted(lines.slots(levels, keys)) == list(range(5000))
    assert sum(x.nbytes for x in levels) * 8 < 5 * 5000
    assert lines.slots(levels, keys + np.uint64(1)).max() < 5000


def test_lines_that_share_one_hash_are_told_apart(spark):
    rows = [(7, 1, 12), (7, 2, 13), (8, 3, 14)]
    (r,) = lines.index_lines(spark.createDataFrame(rows, "line long, print long, n long"), 1).collect()
    line, mark = np.array([7, 7, 8]), np.array([1, 2, 3])
    slot = lines.slots([np.frombuffer(x, np.uint64) for x in r.levels], lines.salted(line, mark, r.salt))
    assert np.frombuffer(r.prints, np.int64)[slot].tolist() == [1, 2, 3]
    assert np.frombuffer(r.counts, np.uint32)[slot].tolist() == [12, 13, 14]
