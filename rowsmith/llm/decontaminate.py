"""Find benchmark passages in training documents by winnowing.

Both sides keep, of every window of words, only its smallest word-gram hash as fingerprint. A
passage shared by both sides has the same fingerprint on both, so none as long as a window is
missed. Documents first ask a Bloom filter of the benchmark's fingerprints; the windows behind the
hits are then compared whole, in an ordinary join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.llm.arrays import byte_chunks, byte_codes, span_hashes, word_spans
from rowsmith.llm.bloom import bloom_filter, might_contain
from rowsmith.llm.stored import drop_texts, text_key
from rowsmith.sources import read_table

#: A window is this many words; a shorter benchmark text is one window.
WINDOW_WORDS = 13
GRAM_WORDS = 5
#: ASCII digits and letters, and every byte of a character outside ASCII.
_WORD_BYTES = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_CODES = byte_codes(3, fold_case=True)


def _spans(words: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and whole hash of every ``length`` consecutive words of a row."""
    inside = np.ones(max(0, len(words) - length + 1), bool)
    for k in range(1, length):
        border = rows[1:-1] - k
        inside[border[(border >= 0) & (border < len(inside))]] = False
    starts = np.flatnonzero(inside)
    whole = span_hashes(words, starts, starts + length, 0xD1342543DE82EF95)
    if length <= GRAM_WORDS or not len(starts):
        return starts, span_hashes(words, starts, starts + length), whole
    at = np.arange(len(words) - GRAM_WORDS + 1)
    grams = span_hashes(words, at, at + GRAM_WORDS)
    least = grams[: len(inside)].copy()
    for k in range(1, length - GRAM_WORDS + 1):
        np.minimum(least, grams[k : k + len(inside)], out=least)
    return starts, least[starts], whole


def _fingerprints(df: DataFrame, lengths: list[int], blocks=None) -> DataFrame:
    """For each text of ``df`` (row, id, text) one row without a window, and one for each window
    whose fingerprint may be in the filter. Without a filter all windows count, and a text
    shorter than a window is taken whole."""

    def scan(batches):
        for batch in batches:
            for first, last, data, rows in byte_chunks(batch.column(2)):
                starts, ends, rows = word_spans(data, rows, _WORD_BYTES)
                words = span_hashes(_CODES[data], starts, ends)
                counts = np.diff(rows)
                n = last - first
                out = [(np.arange(n), np.full((n, 2), -1), np.zeros((n, 2), np.uint64))]
                for length in lengths:
                    at, prints, spans = _spans(words, rows, length)
                    row = np.searchsorted(rows, at, "right") - 1
                    if blocks is not None:
                        keep = might_contain(blocks.value, prints)
                    else:
                        keep = (counts[row] == length) | (length == WINDOW_WORDS)
                    at, row = at[keep], row[keep]
                    place = np.stack([at - rows[row], np.full(len(at), length)], 1)
                    out.append((row, place, np.stack([prints[keep], spans[keep]], 1)))
                row, place, hashes = (np.concatenate(x) for x in zip(*out, strict=True))
                none = place[:, 0] < 0
                taken = pa.array(row + first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(taken),
                        batch.column(1).take(taken),
                        pa.array(counts[row].astype(np.int32)),
                        *(pa.array(place[:, i].astype(np.int32), mask=none) for i in (0, 1)),
                        *(pa.array(np.ascontiguousarray(hashes[:, i]).view(np.int64), mask=none) for i in (0, 1)),
                    ],
                    names=names,
                )

    schema = df.select("row", "id").schema
    for name, kind in (("n_words", "integer"), ("start", "integer"), ("length", "integer"), ("fingerprint", "long"), ("span", "long")):
        schema = schema.add(name, kind)
    names = schema.names
    return df.select("row", "id", "text").mapInArrow(scan, schema)


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every row of ``documents`` (doc_id, text): doc_id, n_words, n_hit (words inside any
    occurrence of a benchmark window), items (ids of the benchmark texts found, each once) and
    contaminated (at least one word in twenty is hit).

    Words are runs of ASCII letters and digits and of characters outside ASCII, compared without
    regard to ASCII case. A null or wordless text has no words and no hits; a wordless benchmark
    text is never found. One without an item_id counts as hit, but items can't name it. Repeated rows each get their own result row. Other columns are ignored.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.monotonically_increasing_id().alias("row"), F.col("item_id").alias("id"), "text")
    known = (
        _fingerprints(items, list(range(1, WINDOW_WORDS + 1)))
        .where("span is not null")
        .select("fingerprint", "span", "length", F.col("id").alias("item_id"), F.lit(True).alias("matched"))
        .distinct()
        .persist()
    )
    lengths = sorted(r[0] for r in known.select("length").distinct().collect())
    blocks = spark.sparkContext.broadcast(bloom_filter(known.select("fingerprint").distinct(), "fingerprint"))
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("id"), "text")
    # Rows without a window match nothing; their own number as key keeps them spread out.
    found = (
        _fingerprints(rows, lengths, blocks)
        .withColumn("fingerprint", F.coalesce("fingerprint", "row"))
        .join(known.drop("length"), ["fingerprint", "span"], "left")
        .where("start is null or matched")
    )
    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    reached = F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))
    return (
        found.withColumn("covered", F.coalesce(F.greatest(F.lit(0), end - reached), F.lit(0)))
        .groupBy("row", F.col("id").alias("doc_id"))
        .agg(F.max("n_words").cast("long").alias("n_words"), F.sum("covered").alias("n_hit"), F.collect_set("item_id").alias("items"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
        .drop("row")
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text isn't contaminated, columns as given."""
    found = benchmark_overlap(documents.select(text_key().alias("doc_id"), "text"), benchmark)
    return drop_texts(documents, found.where("contaminated"))


def benchmark_overlap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document, with a digest of the items found."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), "contaminated")
