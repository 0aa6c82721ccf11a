"""File scans: raw text lines, headed CSV and delimited records, plus in-memory rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rowsmith.functions.parsing import field, split_fields


def text_scan(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line (column ``value``); blank lines are kept and CRLF endings are removed.

    ``path`` may be a local path, a glob or an object-store URI; Spark splits large files.
    """
    return spark.read.text(path)


def data_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Like :func:`text_scan`, without the first line of each file.

    Only the task that reads the start of a file sees its header. The lines of a file arrive there in
    order, so the first one can be told from an equal line further down."""

    def skip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            keep = []
            for place in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                keep.append(place == before or place[1] > 0)
                before = place
            yield batch.select([0]).filter(pa.array(keep))

    lines = text_scan(spark, path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    return lines.mapInArrow(skip, "value string")


def delimited_lines(lines: DataFrame, schema: StructType | str, sep: str = "\t") -> DataFrame:
    """Split whole lines (column ``value``) into the columns of ``schema``; nothing is dropped.

    Returns ``line``, ``fields`` (their number), ``reason`` and the columns. Every separator splits, and
    quotes and white space are part of the text. ``reason`` is ``field_count`` if the number doesn't fit
    the schema; all columns are then NULL. It is ``unreadable`` if a field isn't of its column's type; an
    empty field of a column other than text is NULL. All fields are counted and read, whatever
    columns a job goes on to use.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    split = lines.select(F.col("value").alias("line"), split_fields("value", sep).alias("_f"))
    counted = split.select("line", F.size("_f").alias("fields"), F.when(F.size("_f") == len(schema), F.col("_f")).alias("_f"))
    texts = [field(F.col("_f"), i) for i in range(len(schema))]
    typed = [text if column.dataType == StringType() else text.try_cast(column.dataType) for text, column in zip(texts, schema, strict=True)]
    bad = [value.isNull() & (text != "") for text, value in zip(texts, typed, strict=True)]
    reason = F.when(F.col("_f").isNull(), "field_count").when(reduce(or_, bad), "unreadable")
    return counted.select("line", "fields", reason.alias("reason"), *(value.alias(column.name) for value, column in zip(typed, schema, strict=True)))


def _good(records: DataFrame, schema: StructType | str, strict: bool) -> DataFrame:
    error = F.raise_error(F.concat(F.lit("Line with "), F.col("reason"), F.lit(": "), F.col("line")))
    fits = F.col("reason").isNull()
    names = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names
    return records.where(fits | error.cast("boolean") if strict else fits).select(*names)


def header_skip_scan(spark: SparkSession, path: str | list[str], schema: StructType | str, sep: str = ",", strict: bool = True) -> DataFrame:
    """Like :func:`delimited_scan`, for files that each start with a header line, which is dropped unread."""
    return _good(delimited_lines(data_lines(spark, path), schema, sep), schema, strict)


def delimited_scan(spark: SparkSession, path: str | list[str], schema: StructType | str, sep: str = "\t", strict: bool = True) -> DataFrame:
    """Header-less delimited records bound to ``schema`` by position; quotes are ordinary characters.

    A line that doesn't fit the schema, blank ones included, stops the job, or is left out if not
    ``strict``. To set such lines aside, use :func:`delimited_lines` on :func:`text_scan`.
    """
    return _good(delimited_lines(text_scan(spark, path), schema, sep), schema, strict)


def literal_table(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """In-memory rows as a table (small lookup lists and test inputs)."""
    return spark.createDataFrame(list(rows), schema)
