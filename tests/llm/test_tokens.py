"""Token files: an exact round trip, with the ids the tokenizer gives for whole texts."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rowsmith.llm import tokens


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    rng = random.Random(4)
    parts = ["Word", "don't", "it's,", "a.b", "end.", "end...", "!?.", "É.", "é,", "ΟΔΟΣ", "İ", "12,5", "<|endoftext|>", "<|EndOfText|>", " ", "\t", "\n", "日本。", "ﬁ.", "😀", "x" * 300, '("Word")', "'s!", "$'word'", "'", "s", "...", "é"]
    return [(i, rng.choice([" ", "", "  ", "\n"]).join(rng.choices(parts, k=rng.randrange(1, 30)))) for i in range(5, 400)] + [(1, None), (2, ""), (3, " \n"), (0, "word " * 30_000)]


def test_round_trip(spark, tokenizer_file, monkeypatch):
    rows = made_up_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, start string").repartition(3)
    tokenizer, at = Tokenizer.from_file(tokenizer_file), 0
    got = {r.doc_id: r for r in tokens.token_index(df, tokenizer_file).collect()}
    assert len(got) == len(rows)
    for doc, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, tokens.END_ID]
        assert tuple(got[doc]) == (doc, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        at += len(ids)


@pytest.mark.parametrize("count", [0, 1, 7, 8, 65_536, 65_537, 200_000])
def test_planes(count):
    ids = np.random.default_rng(count).integers(0, 1 << 32, count, np.uint32)
    assert (tokens.unpack_ids(*tokens.pack_ids(ids), count) == ids).all()


def test_repeated_rows_and_empty_table(spark, tokenizer_file):
    df = spark.createDataFrame([(1, "b"), (1, "b"), (None, "a")], "doc_id long, text string")
    assert [(r.doc_id, r.start) for r in tokens.token_index(df, tokenizer_file).orderBy("start").collect()] == [(None, 0), (1, 2), (1, 4)]
    assert tokens.token_index(df.limit(0), tokenizer_file).collect() == []
