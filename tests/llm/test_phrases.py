"""Phrases against a plain count, and the chunks they are counted in."""

import random
import re
from collections import Counter

from rowsmith.llm import phrases

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def plain(rows, most_words=3, least=10, covered=50, top=2000):
    seen, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            seen.update((lang, tuple(words[i : i + m])) for m in range(1, most_words + 1) for i in range(len(words) - m + 1))
    found = {k: a for k, a in seen.items() if len(k[1]) > 1 and a >= least}
    hidden = {(lang, p[i : i + m]) for (lang, p), a in found.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if 100 * a >= covered * found[lang, p[i : i + m]]}
    out = {}
    for (lang, p), a in found.items():
        cuts = [(1000000 * a * a // (seen[lang, p[:k]] * seen[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        if (lang, p) not in hidden:
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), seen[lang, p[:k]], seen[lang, p[k:]]))
    return {(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for lang, own in out.items() for i, (s, a, p, left, right) in enumerate(sorted(own)[:top])}


def made_up(rng, count):
    words = ["New", "york", "city", "the", "a", "of", "é", "É", "x-1", "Über", "in"]
    for _ in range(count):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ", ", "\n", " ! "]) for _ in range(rng.randrange(80)))
        yield rng.choice(["en", "fr", None, "und"]), text


def test_matches_a_plain_count(spark):
    rng = random.Random(6)
    rows = list(made_up(rng, 150))
    rows += [("en", t) for t in (None, "", " ", ".", "one", "new york", "a " * 300, " . ".join("b" * 50))]
    rows += 12 * [("de", rows[3][1] + " gleich gleich. " + rows[4][1])]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(3)
    for words, least, top in ((3, 10, 2000), (2, 3, 5), (4, 5, 100)):
        got = [tuple(r) for r in phrases.collocations(df, words, least, top=top).collect()]
        assert set(got) == plain(rows, words, least, top=top) and len(got) == len(set(got))


def test_copies_fall_into_the_same_chunks(spark):
    rng = random.Random(7)
    text = " ".join(str(rng.randrange(1000)) for _ in range(3000))
    df = spark.createDataFrame([("en", "before it " + text), ("en", text + " after")], "lang string, text string")
    chunks = phrases.parse_chunks(df, 2).collect()
    assert sum(c.n for c in chunks) > 100 and sum(c.n == 1 for c in chunks) <= 6


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
