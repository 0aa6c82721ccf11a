"""From raw documents to token files: language, near-duplicates, benchmark passages, mixture, tokens.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps; the last returns the
index of the token files. ``run`` writes what a stage returns to the shared checkpoint folder, so a
lost executor never reaches back beyond one stage."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm import decontaminate, language, mixing, simhash, tokens
from rowsmith.llm.stored import drop_texts, text_key
from rowsmith.session import checkpoint_root
from rowsmith.sources import read_table

#: Texts are rejected if the model gives the likeliest language of a word less than this on average.
LEAST_CERTAINTY = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents without a letter and those in no main language. A text may mix languages."""
    found = language.label_languages(docs.select(text_key().alias("doc_id"), "text"), language.train_language_model(docs))
    return drop_texts(docs, found.where((F.col("lang_pred") == language.UNDETERMINED) | (F.col("certainty") < LEAST_CERTAINTY)))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to the mixture's repetition limit."""
    return mixing.mix_sources(docs).select(*docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return their index."""
    return tokens.token_index(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark passages", drop_benchmark_copies),
    ("mixture", mix),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the index of the token files."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
