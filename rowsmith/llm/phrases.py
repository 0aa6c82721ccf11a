"""Find phrases whose words occur together more often than chance.

Texts are cut by prefix-free parsing: wherever a few words in a row hash to a certain value, one chunk
ends and the next begins, and they share those words. Copied passages so fall into the same chunks, and
each distinct chunk is read once, weighted by how often it occurs. Phrases that start in the words that
two chunks share are counted in the later one only."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.llm.arrays import byte_chunks, byte_codes, lower_ascii, mix, prefix_sums, span_hashes, span_strings, summed_hashes, word_spans
from rowsmith.llm.bloom import bloom_filter, might_contain
from rowsmith.llm.stored import stored
from rowsmith.session import checkpoint_root
from rowsmith.sources import read_table

#: Words of a chunk, on average.
CHUNK_WORDS = 32
_CODES = byte_codes(53)
_BREAK = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\v\f\r"])
_WORD = ~_BREAK & ~np.isin(np.arange(256), [9, 32])


def parse_chunks(documents: DataFrame, overlap: int) -> DataFrame:
    """``(lang, chunk, shared, n)``: the distinct chunks of all texts (lang, text) and how often each occurs.

    A chunk holds lower-cased words with a space between, or a line break where a piece ends. Its last
    ``shared`` words, ``overlap`` or none, also begin the next chunk."""

    def parse(batches):
        for batch in batches:
            for top, end, data, rows in byte_chunks(batch.column(1)):
                starts, ends, first = word_spans(data, rows, _WORD)
                if not len(starts):
                    continue
                breaks = np.concatenate(([0], np.cumsum(_BREAK[data])))
                gap = np.where(breaks[ends] == breaks[np.concatenate((starts[1:], ends[-1:]))], 32, 10).astype(np.uint8)
                at = np.concatenate(([0], np.cumsum(ends - starts + 1)))
                padded = np.concatenate((lower_ascii(data), np.zeros(1, np.uint8)))
                text = padded[np.arange(at[-1]) + np.repeat(starts - at[:-1], ends - starts + 1)]
                text[at[1:] - 1] = gap
                row = np.repeat(np.arange(end - top), np.diff(first))
                # A chunk starts at the first word of a text and at every window of words that triggers.
                windows = np.arange(max(len(starts) - overlap + 1, 0))
                hashes = summed_hashes(prefix_sums(_CODES[text]), at[windows], at[windows + overlap] - 1)
                cut = np.zeros(len(starts) + 1, bool)
                cut[windows] = (hashes % np.uint64(CHUNK_WORDS) == 0) & (row[windows] == row[windows + overlap - 1])
                cut[first] = True
                begin = np.flatnonzero(cut)
                begin, until = begin[:-1], begin[1:]
                inner = row[begin] == row[np.minimum(until, len(row) - 1)]
                inner &= until < len(row)
                shared = np.where(inner, overlap, 0)
                chunks = span_strings(text, at[begin], at[until + shared] - 1)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row[begin] + top)), chunks.cast(pa.string()), pa.array(shared)], names=["lang", "chunk", "shared"])

    chunks = documents.select("lang", "text").mapInArrow(parse, "lang string, chunk string, shared long")
    return chunks.groupBy("lang", "chunk", "shared").agg(F.count("*").alias("n"))


def _words(batch: pa.RecordBatch):
    """For each run of chunks (code, lang, chunk, shared, n): row, text, start and end of each word, whether
    the next word follows in the same piece, and whether phrases that start there count here."""
    for top, end, text, rows in byte_chunks(batch.column(2)):
        starts, ends, first = word_spans(text, rows, _WORD)
        row = np.repeat(np.arange(top, end), np.diff(first))
        shared = batch.column(3).to_numpy()[row]
        own = np.arange(len(starts)) < first[1:][row - top] - shared
        goes_on = np.zeros(len(starts), bool)
        goes_on[:-1] = (row[1:] == row[:-1]) & (text[ends[:-1]] == 32) if len(starts) else []
        yield row, text, starts, ends, goes_on, own


def _pairs(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray, code: np.ndarray) -> np.ndarray:
    """A hash of the two words from each of ``at`` on, in their language."""
    return mix(span_hashes(_CODES[text], starts[at], ends[at + 1]) ^ code.view(np.uint64))


def count_phrases(chunks: DataFrame, most_words: int, least: int) -> DataFrame:
    """``(lang, words, phrase, n)``: every phrase of up to ``most_words`` words in ``chunks`` that occurs
    ``least`` times or more; and for each lang the empty phrase, with the number of all words.

    A longer phrase can only be frequent if all pairs of neighbours in it are, so those are sifted out
    first, by hashes that let none slip."""
    chunks = chunks.select(F.xxhash64("lang").alias("code"), "lang", "chunk", "shared", "n")

    def count_pairs(batches):
        for batch in batches:
            code, n = (batch.column(i).to_numpy() for i in (0, 4))
            for row, text, starts, ends, goes_on, own in _words(batch):
                at = np.flatnonzero(goes_on & own)
                found, inverse = np.unique(_pairs(text, starts, ends, at, code[row[at]]), return_inverse=True)
                total = np.bincount(inverse, n[row[at]], len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(total)], names=["pair", "n"])

    pairs = chunks.mapInArrow(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    blocks = chunks.sparkSession.sparkContext.broadcast(bloom_filter(pairs.select("pair").checkpoint(), "pair"))

    def count(batches):
        for batch in batches:
            code, n = (batch.column(i).to_numpy() for i in (0, 4))
            for row, text, starts, ends, goes_on, own in _words(batch):
                frequent = np.zeros(len(starts), bool)
                at = np.flatnonzero(goes_on)
                frequent[at] = might_contain(blocks.value, _pairs(text, starts, ends, at, code[row[at]]))
                at = np.flatnonzero(own)
                found = [(0, at, starts[at], starts[at])]
                for words in range(1, most_words + 1):
                    found.append((words, at, starts[at], ends[at + words - 1]))
                    at = at[frequent[at + words - 1]]
                for words, at, begin, until in found:
                    rows = pa.table({"lang": batch.column(1).take(pa.array(row[at])), "phrase": span_strings(text, begin, until).cast(pa.string()), "n": n[row[at]]})
                    rows = rows.group_by(["lang", "phrase"]).aggregate([("n", "sum")])
                    for part in rows.select(["lang", "phrase", "n_sum"]).to_batches():
                        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.full(len(part), words, np.int32)), part.column(1), part.column(2)], names=["lang", "words", "phrase", "n"])

    counts = chunks.mapInArrow(count, "lang string, words int, phrase string, n long").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= least) | (F.col("words") == 0))


def collocations(documents: DataFrame, most_words: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each ``lang`` of ``documents``
    (lang, text) by how much more often their words occur together than apart.

    Words are split at spaces and tabs, and phrases of 2 to ``most_words`` of them don't cross ``.,;:!?`` or
    line breaks; A-Z are lower-cased. Phrases that occur a >= ``least`` times are cut in two parts that occur
    l and r times by themselves; score is 1000000 * a * a / (l * r), rounded down, for the cut where it is
    lowest (ties: the first). A phrase is left out if a longer one around it occurs ``covered`` percent as
    often or more. n is the number of words in the lang. Ties go to the more frequent, then to the first in
    byte order. A null lang is ``und``; a null text has no words; repeated rows all count; other columns
    are ignored.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = count_phrases(stored(parse_chunks(texts, most_words - 1), "chunks"), most_words, least).checkpoint()
    phrases = counts.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cut = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    part = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    cut = cut.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    alone = counts.where("words > 0")
    scored = (
        cut.join(alone.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(alone.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .withColumn("score", F.expr("(1000000 * cast(a as decimal(15)) * cast(a as decimal(15))) div (cast(l as decimal(18)) * cast(r as decimal(18)))"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    starts = F.explode(F.expr("flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))"))
    around = phrases.where("size(words) > 2").select("lang", starts.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {covered} * a"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", place.cast("long")).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
