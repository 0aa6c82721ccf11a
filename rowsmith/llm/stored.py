"""Intermediate tables in the shared folder, and texts that a stage rejects."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written to the shared folder and read back. Cuts lineage as a checkpoint does, but takes
    less disk, as columns are compressed."""
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def text_key() -> Column:
    """Two hashes that stand for ``text``; all null texts share one pair."""
    return F.struct(F.xxhash64("text").alias("__a"), F.xxhash64(F.lit(1), "text").alias("__b"))


def drop_texts(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """``documents`` without the rows whose text is rejected, columns as given. ``rejected`` has the
    :func:`text_key` of each such text as ``doc_id``, so ids that are null or shared don't matter.

    The keys are written first. Spark then knows their size and sends them to the documents if they are
    few, instead of shuffling whole texts."""
    keys = stored(rejected.select("doc_id.*").distinct(), "rejected")
    key = text_key()
    return documents.join(keys, (key["__a"] == keys["__a"]) & (key["__b"] == keys["__b"]), "left_anti")
