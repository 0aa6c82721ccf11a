"""The language model against held-out texts, code-switched text and all paths of a small chain."""

import itertools
import os

import numpy as np

from rowsmith.llm import language
from rowsmith.sources import read_table


def test_forward_backward_sums_over_all_paths():
    rng = np.random.default_rng(1)
    rows, transitions = np.array([0, 4, 4, 5, 8]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(8, 3))
    found, pairs = language.forward_backward(scores, rows, transitions)
    expected, steps = np.zeros((8, 3)), np.zeros((3, 3))
    for a, b in zip(rows, rows[1:]):
        paths = list(itertools.product(range(3), repeat=b - a))
        weights = np.exp([sum(scores[a + i, y] for i, y in enumerate(p)) + sum(transitions[x, y] for x, y in zip(p, p[1:])) for p in paths])
        for p, w in zip(paths, weights / weights.sum()):
            for i, y in enumerate(p):
                expected[a + i, y] += w
            for x, y in zip(p, p[1:]):
                steps[x, y] += w
    assert np.allclose(found, expected) and np.allclose(pairs, steps)


def test_held_out_accuracy_and_switches(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    truth = {r.doc_id: r for r in docs.select("doc_id", "lang", "text").collect()}
    got = language.identify_languages_query(spark, sf001).collect()
    assert len(got) == len(truth)
    unseen = [r for r in got if r.held_out and truth[r.doc_id].lang]
    assert len(unseen) > 200
    assert sum(r.lang_pred == truth[r.doc_id].lang for r in unseen) / len(unseen) > 0.97
    model = language.train_language_model(docs.where(~language.held_out(docs.doc_id)))
    english, german = (next(r.text for i, r in sorted(truth.items()) if r.lang == x and len(r.text) > 1500).split()[:60] for x in ("en", "de"))
    # A made-up text that switches languages once, and odd rows.
    rows = [(1, " ".join(english + german)), (2, None), (3, ""), (4, "12 !? “”"), (5, "é"), (6, " ".join(english * 3000)), (6, " ".join(english * 3000))]
    found = {r.doc_id: r for r in language.label_languages(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, score int"), model).collect()}
    letters = sum(any(c.isalpha() for c in w) for w in english)
    assert found[1].runs[0].lang == "en" and found[1].runs[-1].lang == "de" and abs(found[1].runs[-1].word - letters) <= 4
    assert all((found[i].lang_pred, found[i].score, found[i].runs) == ("und", 0, []) for i in (2, 3, 4))
    assert found[5].lang_pred in model.languages and found[6].lang_pred == "en"


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language.identify_languages(df).collect()] == [(1, "und", 0.0, 0.0, [])]
    assert language.identify_languages(df.limit(0)).collect() == []
