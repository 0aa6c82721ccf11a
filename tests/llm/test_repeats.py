"""Repeated passages against a plain count of all passages."""

import random
from collections import Counter

from rowsmith.llm.repeats import PASSAGE_BYTES, remove_repeats


def plain(texts):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + PASSAGE_BYTES] for t in texts for i in range(len(t) - PASSAGE_BYTES + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - PASSAGE_BYTES + 1):
            if seen[t[i : i + PASSAGE_BYTES]] > 1:
                gone[i : i + PASSAGE_BYTES] = b"\1" * PASSAGE_BYTES
        yield len(t), sum(gone), sum(part != b"" for part in bytes(gone).split(b"\0")), bytes(b for b, g in zip(t, gone) if not g)


def test_matches_a_plain_count(spark):
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [prose(n) for n in (300, 380, 420, 900, 2500)]
    texts = [None, "", "short", "a" * 399, "a" * 400, "b" * 401, "xy" * 700, prose(250) * 3, prose(199) * 4, prose(150) * 3, shared[4], shared[4], shared[4] + "!"]
    for _ in range(40):
        part = rng.choice(shared)
        cut = rng.randrange(0, 60)
        texts.append(prose(rng.randrange(300)) + part[cut : len(part) - rng.randrange(60)] + prose(rng.randrange(600)))
    for _ in range(6):
        edited = list(shared[4])
        for _ in range(3):
            edited[rng.randrange(len(edited))] = "#"
        texts.append("".join(edited))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(df).collect()}
    expected = dict(enumerate(plain(texts)))
    assert {i: got[i][:3] for i in got} == {i: expected[i][:3] for i in expected}
    assert got == expected


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
