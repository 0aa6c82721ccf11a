"""Sinks: sharded text, headed CSV, single-file output, JSON lines and one input fanned out to many."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def text_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-string-column frame as newline-terminated text, one file per partition."""
    if len(df.columns) != 1:
        raise ValueError(f"text_sink needs exactly one string column, got {df.columns}")
    df.write.mode(mode).text(path)


def csv_writer(df: DataFrame, header: bool = True, sep: str = ","):
    """A CSV writer that keeps values verbatim: no trimming, RFC 4180 quoting where needed."""
    return (
        df.write.option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def header_sink(
    df: DataFrame, path: str, labels: Sequence[str] | None = None, sep: str = ",", mode: str = "overwrite"
) -> None:
    """Write delimited text under a caller-supplied header (defaults to the column names)."""
    out = df.toDF(*labels) if labels else df
    csv_writer(out, True, sep).mode(mode).csv(path)


def single_file_sink(
    df: DataFrame, path: str, fmt: str = "csv", labels: Sequence[str] | None = None, mode: str = "overwrite"
) -> None:
    """Write the result as one file. Upstream work stays parallel; only the final write is one task."""
    one = df.repartition(1)
    if fmt == "csv":
        header_sink(one, path, labels, mode=mode)
    elif fmt == "text":
        text_sink(one, path, mode)
    elif fmt == "json":
        json_sink(one, path, mode)
    else:
        one.write.mode(mode).format(fmt).save(path)


def json_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per row and line."""
    df.write.mode(mode).json(path)


def multi_sink(df: DataFrame, branches: dict[str, Callable[[DataFrame], None]]) -> None:
    """Feed one intermediate result to several writers while computing it once.

    The frame is persisted (memory, spilling to disk) for the duration of the writes; a lost
    block is recomputed from lineage.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for write in branches.values():
            write(kept)
    finally:
        kept.unpersist()

