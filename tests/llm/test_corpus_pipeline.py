"""Each stage's decisions take effect and the whole pipeline ends in token files."""

import corpus_pipeline
from rowsmith.sources import read_table


def test_stages(spark, sf001):
    documents = docs = read_table(spark, sf001, "documents")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == documents.columns
        counts.append(docs.count())
    assert counts[0] >= counts[1] > counts[2] > counts[3] < counts[4]


def test_texts_in_several_languages_stay(spark):
    words = {"en": "the house and this water with", "de": "das Haus und nicht schön ich", "fr": "les maisons où très avec être", "es": "los niños pero señor muy están"}
    rows = [(i, lang, " ".join([text] * 5)) for i, (lang, text) in enumerate(words.items())]
    rows += [(10, "en", " ".join(" ".join([text] * 5) for text in words.values())), (11, "en", "123 ...")]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, lang string, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 10]


def test_odd_rows(spark, odd_dir):
    found = corpus_pipeline.run(spark, odd_dir)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert found.count() > 0


def test_texts_are_rejected_whatever_their_id(spark):
    words = {"en": "the house and this water with", "de": "das Haus und nicht schön ich"}
    rows = [(i, lang, " ".join([text] * 5)) for i, (lang, text) in enumerate(words.items())]
    # Made-up rows that share an id with a text without letters, or have none.
    rows += [(0, "en", "12 34"), (None, "en", "56"), (None, "en", rows[0][2] + " again"), (7, "en", None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, lang string, text string"), "")
    assert sorted(r.text for r in kept.collect()) == sorted(rows[i][2] for i in (0, 1, 4))


def test_benchmark_copies_go_whatever_their_id(spark, tmp_path):
    item = " ".join(f"word{i}" for i in range(20))
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, item + " more"), (1, "a clean text"), (None, item), (None, "another clean text"), (2, None)]
    kept = corpus_pipeline.drop_benchmark_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert {r.text for r in kept.collect()} == {"a clean text", "another clean text", None}
