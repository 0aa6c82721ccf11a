"""Group the spelling variants of words: which words differ by one character, and which is the usual form.

Words are looked up through an index of grams of variable length. A gram that stands in many words is
extended by the characters after it until it is rare or has ``LONGEST_GRAM`` characters, so lists of
words stay short. One edit can touch only so many of a word's grams; of the rarest ones, one more than
that is enough for near words to meet. Every pair that meets is then compared in full."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.arrays import byte_chunks, lower_ascii, mix, span_strings, word_spans
from rowsmith.session import checkpoint_root

SHORTEST_GRAM, LONGEST_GRAM = 2, 4
#: A gram in this many places or fewer is rare. More, if needed to keep the dictionary of frequent
#: grams below MOST_GRAMS entries, as every task holds it.
RARE = 200
MOST_GRAMS = 1 << 20
LEAST_LENGTH = LONGEST_GRAM + 1
_START, _END = 1, 2


def letter_bytes(data: np.ndarray) -> np.ndarray:
    """Bytes of A-Z, a-z and U+00C0 to U+00FF, which are two bytes long and begin with C3."""
    wide = data == 0xC3
    return ((data | 32) >= 97) & ((data | 32) <= 122) | wide | np.concatenate(([False], wide[:-1]))


def count_words(documents: DataFrame) -> DataFrame:
    """``(word, n)``: every unbroken run of the letters A-Z, a-z and U+00C0 to U+00FF in ``text``, with
    A-Z lower-cased, and how often it occurs. Null texts have no words; other columns are ignored."""

    def count(batches):
        for batch in batches:
            for _, _, data, rows in byte_chunks(batch.column(0), 8_000_000):
                letters = letter_bytes(data)
                starts, ends, _ = word_spans(letters.view(np.uint8), rows, np.arange(256) == 1)
                found = span_strings(lower_ascii(data), starts, ends).value_counts()
                yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.string()), found.field(1)], names=["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _flat(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code points of all words in one array, each word between two marks; and where each begins and ends."""
    text = "".join(words.to_pylist()).encode("utf-32-le")
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.concatenate(([0], np.cumsum(lengths + 2)))
    points = np.empty(first[-1], np.uint64)
    inside = np.ones(len(points), bool)
    inside[first[:-1]] = inside[first[1:] - 1] = False
    points[inside] = np.frombuffer(text, np.uint32)
    points[first[:-1]], points[first[1:] - 1] = _START, _END
    return points, first[:-1], first[1:]


def _grams(points: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the ``size`` code points from every place on, and whether they are all of one word."""
    at = np.arange(len(points))
    hashes = np.full(len(points), size, np.uint64)
    for i in range(size):
        hashes = mix(hashes + points[np.minimum(at + i, len(points) - 1)])
    return hashes, at + size <= ends[np.searchsorted(ends, at, "right")]


def signatures(words: pa.Array, frequent: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(word, gram, place)`` of the grams by which each word is indexed. ``frequent`` are the sorted
    hashes of the dictionary's grams, ``counts`` how often they occur.

    A gram starts at every place of the word and is the shortest one that is not in the dictionary. An
    edit touches those that span it; the rarest grams are taken, one more than any single edit touches."""
    points, starts, ends = _flat(words)
    gram, size, rank = np.zeros(len(points), np.uint64), np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    opened = np.ones(len(points), bool)
    for n in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
        hashes, whole = _grams(points, ends, n)
        at = np.minimum(np.searchsorted(frequent, hashes), max(len(frequent) - 1, 0))
        known = np.where(frequent[at] == hashes, counts[at], 0) if len(frequent) else np.zeros(len(points), np.int64)
        use = opened & whole
        gram[use], size[use], rank[use] = hashes[use], n, known[use]
        opened &= whole & (known > 0)
    place = np.flatnonzero(size)
    word = np.searchsorted(starts, place, "right") - 1
    edges = np.zeros(len(points) + 1, np.int64)
    edges[place] += 1
    np.add.at(edges, place + size[place], -1)
    touched = np.maximum.reduceat(np.cumsum(edges[:-1]), starts) if len(starts) else starts
    order = np.lexsort((place, gram[place], rank[place], word))
    word, place = word[order], place[order]
    nth = np.arange(len(word)) - np.searchsorted(word, word)
    taken = nth <= touched[word]
    return word[taken], gram[place[taken]], (place - starts[word])[taken]


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for every two of ``words`` (word, n) that differ by exactly one
    inserted, deleted or replaced code point, in both directions.

    Words are distinct, not null and at least ``LEAST_LENGTH`` code points long; shorter ones take no part.
    """
    spark = words.sparkSession
    words = words.select("word", "n").where(F.length("word") >= LEAST_LENGTH)
    sizes = range(SHORTEST_GRAM, LONGEST_GRAM + 1)

    def count(batches):
        for batch in batches:
            points, _, ends = _flat(batch.column(0))
            grams = [hashes[whole] for hashes, whole in (_grams(points, ends, n) for n in sizes)]
            found, n = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["gram", "n"])

    places = words.agg(F.sum(F.length("word") + 2)).first()[0] or 0
    rare = max(RARE, places * len(sizes) // MOST_GRAMS)
    dictionary = words.select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") > rare).toPandas()
    hashes = dictionary["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    shared = spark.sparkContext.broadcast((hashes[order], dictionary["n"].to_numpy(np.int64)[order]))

    def index(batches):
        for batch in batches:
            length = pc.utf8_length(batch.column(0)).to_numpy(zero_copy_only=False).astype(np.int64)
            word, gram, place = signatures(batch.column(0), *shared.value)
            # A near word is as long, or one longer with the gram before or behind the inserted character.
            for longer, later in ((0, 0), (1, 0), (1, 1)):
                key = mix(gram ^ mix((length[word] + longer).astype(np.uint64) << np.uint64(32) | (place + later).astype(np.uint64)))
                for asks in (False, True) if not longer else (True,):
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *(c.take(pa.array(word)) for c in batch.columns), pa.array(np.full(len(key), asks))], names=["key", "word", "n", "asks"])

    entries = words.mapInArrow(index, "key long, word string, n long, asks boolean").checkpoint()
    asked = entries.where("asks").select("key", "word", "n")
    held = entries.where("not asks").select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = asked.join(held, "key").where("(length(word) < length(near) or word < near) and levenshtein(word, near, 1) = 1")
    pairs = met.select("word", "n", "near", "near_n").distinct()
    return pairs.select(F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("p")).select("p.*")


def group_spellings(words: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``words`` (word, n: its occurrences).

    n_near counts the other words one edit away. form is the most frequent of them (ties: the first in
    code-point order), if it is at least twice as frequent as the word, else null; form_n is how often it
    occurs. root is the last word reached from form to form, or the word itself. Null words are left out
    and rows that repeat a word are added up. Other columns are ignored.
    """
    checkpoint_root(words.sparkSession)
    words = words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    formed = words.join(near, "word", "left").withColumn("form", F.expr("if(-best.n >= 2 * n, best.word, null)"))
    formed = formed.select("word", "form", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.expr("if(form is null, null, -best.n)").alias("form_n")).checkpoint()
    # Each round doubles how far a word looks; frequencies at least double from form to form, so chains are short.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        moved = roots.where("moved").isEmpty()
        roots = roots.drop("moved")
        if moved:
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
