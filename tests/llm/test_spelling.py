"""Spelling variants against a comparison of every word with every other."""

import random
from collections import Counter

from rowsmith.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(n):
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: b for w, b in best.items() if n[b] >= 2 * n[w]}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))


def made_up_words(rng):
    """Words of few syllables, so that many are near each other, and copies with one edit."""
    words = {"".join(rng.choice(["ba", "an", "na", "é", "ø", "st"]) for _ in range(rng.randrange(3, 7))) for _ in range(250)}
    for w in list(words)[:150]:
        i = rng.randrange(len(w))
        words |= {w[:i] + w[i + 1 :], w[:i] + "x" + w[i:], w[:i] + "y" + w[i + 1 :]}
    return sorted(w for w in words if len(w) >= spelling.LEAST_LENGTH) + ["a" * 5, "a" * 6, "a" * 300, "a" * 299 + "b"]


def test_matches_comparing_all_words(spark, monkeypatch):
    rng = random.Random(4)
    n = {w: rng.choice([1, 2, 3, 6, 12, 40, 500]) for w in made_up_words(rng)}
    df = spark.createDataFrame([(w, c, "x") for w, c in n.items()], "word string, n long, near string").repartition(3)
    expected = sorted(plain(n), key=str)
    for rare in (spelling.RARE, 3):
        monkeypatch.setattr(spelling, "RARE", rare)
        assert sorted((tuple(r) for r in spelling.group_spellings(df).collect()), key=str) == expected


def test_null_short_and_repeated_words(spark):
    df = spark.createDataFrame([(None, 5), ("hello", 2), ("hello", 3), ("hellos", 10), ("abc", 1), ("abd", 9)], "word string, n long")
    got = {tuple(r) for r in spelling.group_spellings(df).collect()}
    assert got == {("hello", "hellos", "hellos", 5, 1, 10), ("hellos", None, "hellos", 10, 1, None), ("abc", None, "abc", 1, 0, None), ("abd", None, "abd", 9, 0, None)}
    assert spelling.group_spellings(df.limit(0)).collect() == []


def test_words_of_texts(spark):
    texts = [None, "", "Don't STOP, Élan×2 naïve_ÿ", "stop Ωmega " + "long" * 500]
    expected = Counter(["don", "t", "stop", "stop", "Élan×", "naïve", "ÿ", "mega", "long" * 500])
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert {r.word: r.n for r in spelling.count_words(df).collect()} == expected
