"""Secret scan: held-out accuracy on made-up findings, and places that match the text."""

import hashlib
import random
import re

import pytest

from rowsmith.llm import secrets


def made_up_findings(n, seed):
    """Invented credentials and look-alikes in invented surroundings."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["the", "an", "er", "tion", "in"]) for _ in range(rng.randrange(1, 4)))
    rows = []
    for _ in range(n):
        digest = hashlib.sha256(str(rng.random()).encode()).hexdigest()
        left, right = (" ".join(word() for _ in range(5)) for _ in range(2))
        rows += [(f"{left} password=", digest[:20], f" {right}", True), (f'{left} token = "', digest[:40], f'" {right}', True)]
        rows += [(f"{left} commit ", digest[:40], f" {right}", False), (f"{left} ", (word() * 9)[:24], f" {right}", False)]
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = made_up_findings(300, 1) + [(None, "x", "y", True)]
    return secrets.train_secret_model(spark.createDataFrame(rows, "before string, candidate string, after string, secret boolean"))


def test_held_out_accuracy_and_places(spark, model):
    rows = made_up_findings(100, 2)
    docs = [(i, a + c + b + " – é " + a + c + b, "x") for i, (a, c, b, _) in enumerate(rows)] + [(-1, None, "x"), (-2, "", "x"), (-3, "no key here", "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, start string").repartition(3)
    got = secrets.find_secrets(df, model).collect()
    texts = {i: t or "" for i, t, _ in docs}
    expected = {(i, m.start(), m.end() - m.start()) for i, t in texts.items() for m in re.finditer(secrets.CANDIDATE, t)}
    assert {(r.doc_id, r.start, r.length) for r in got} == expected and len(got) == len(expected)
    assert all(r.digest == hashlib.sha256(texts[r.doc_id][r.start : r.start + r.length].encode()).hexdigest() for r in got)
    assert sum(r.secret == rows[r.doc_id][3] for r in got) / len(got) > 0.97


def test_nothing_to_learn_and_nothing_to_scan(spark, model):
    with pytest.raises(ValueError):
        secrets.train_secret_model(spark.createDataFrame([], "before string, candidate string, after string, secret boolean"))
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string"), model).collect() == []


def test_assigned_values_and_url_passwords_of_any_length(spark):
    # Invented credentials.
    texts = {
        "password=hunter2secret": ["hunter2secret"],
        "postgres://app:S3cr3t!pw@db/x redis://:p@ss@h": ["S3cr3t!pw", "p@ss"],
        '{"password": "a b\\"c", "token":"", "key":"x"}': ['a b\\"c', "x"],
        "?api_key=k1!&Token=t2#&u=3": ["k1!", "t2#"],
        "😀 pwd: p@ss;w0rd\nsecret = 'it is'": ["p@ss;w0rd", "it is"],
        "the monkey sat": [],
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(secrets.find_candidates(df).collect())
    assert [(r.doc_id, r.candidate) for r in found] == [(i, c) for i, found in enumerate(texts.values()) for c in found]
    assert all(list(texts)[r.doc_id][r.start :].startswith(r.candidate) for r in found)


def test_context_is_that_of_the_whole_text(spark):
    # Invented credentials.
    texts = ["aws_secret_access_key=wJalrXUtnFEMI/K7MDENG and more", "😀 GITHUB_ACCESS_TOKEN=ghp_0123456789abcdef", "key=a&" * 40 + "0123456789abcdef " * 9]
    found = secrets.find_candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == 2 + 2 + 40 + 9
    for r in found:
        text, end = texts[r.doc_id], r.start + len(r.candidate)
        assert (r.before, r.candidate, r.after) == (text[max(0, r.start - 60) : r.start], text[r.start : end], text[end : end + 60])
