"""Remove every byte of a passage that also stands elsewhere, in the same text or another.

A passage is ``PASSAGE_BYTES`` bytes long and may start at any byte. To sort all starts would take a
row for each byte of text. Instead each passage is known by its anchor, the smallest hash of the
shorter grams in it: equal passages have equal anchors. Neighbouring starts with one anchor form a
stretch, about one for every hundred bytes. Stretches that are equal as a whole repeat as a whole;
only where stretches share an anchor but differ are single starts compared, once neighbours that share
no bytes with others are ruled out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.llm.arrays import byte_chunks, byte_codes, mix, span_hashes
from rowsmith.llm.bloom import bloom_filter, might_contain
from rowsmith.llm.stored import stored
from rowsmith.session import checkpoint_root
from rowsmith.sources import read_table

PASSAGE_BYTES = 400
GRAM_BYTES = 200
#: Starts that are ruled out together, by the bytes that all their passages share.
NEIGHBOURS = 32
_WIDTH = PASSAGE_BYTES - GRAM_BYTES + 1
_CODES = byte_codes(29)
_OTHER_BASE = 0xD1342543DE82EF95


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _stretches(codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last start, anchor and whole hash of each stretch, whether its anchor stands in it more
    than once, as it does if a passage in it repeats there, and all :class:`_Places` of anchors."""
    long = np.flatnonzero(np.diff(rows) >= PASSAGE_BYTES)
    if not len(long):
        return (*(np.zeros(0, np.int64),) * 2, *(np.zeros(0, np.uint64),) * 2, np.zeros(0, bool), None)
    at = np.arange(len(codes) - GRAM_BYTES + 1)
    grams = span_hashes(codes, at, at + GRAM_BYTES)
    anchors = sliding_minimum(grams, _WIDTH)
    edges = np.zeros(len(anchors) + 1, np.int64)
    edges[rows[long]] += 1
    edges[rows[long + 1] - PASSAGE_BYTES + 1] -= 1
    valid = np.cumsum(edges)[:-1] > 0
    change = np.concatenate(([True], anchors[1:] != anchors[:-1], [True]))
    inside = np.concatenate(([False], valid, [False]))
    first = np.flatnonzero(valid & (change[:-1] | ~inside[:-2]))
    last = np.flatnonzero(valid & (change[1:] | ~inside[2:]))
    places = _Places(grams, anchors[first])
    again = places.rank(anchors[first], last + _WIDTH) - places.rank(anchors[first], first) > 1
    return first, last, anchors[first], span_hashes(codes, first, last + PASSAGE_BYTES, _OTHER_BASE), again, places


class _Places:
    """Where each of some hashes stands among ``grams``."""

    def __init__(self, grams: np.ndarray, wanted: np.ndarray):
        self.kinds = np.unique(wanted)
        bits = np.uint64((1 << 20) - 1)
        maybe = np.zeros(1 << 20, bool)
        maybe[self.kinds & bits] = True
        at = np.flatnonzero(maybe[grams & bits])
        kind = np.minimum(np.searchsorted(self.kinds, grams[at]), len(self.kinds) - 1)
        same = self.kinds[kind] == grams[at]
        self.sorted = np.sort(kind[same] << 40 | at[same])

    def rank(self, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Number of the first place of each hash that isn't before ``at``."""
        return np.searchsorted(self.sorted, np.searchsorted(self.kinds, hashes) << 40 | at)

    def following(self, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The place itself."""
        return self.sorted[self.rank(hashes, at)] & ((1 << 40) - 1)


def _stretch_key(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    return (ids.view(np.uint64) * np.uint64(_OTHER_BASE) ^ first.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)


def _scan(texts: DataFrame, blocks=None, cores=None) -> DataFrame:
    """All stretches of ``texts`` (id, mark, text). With a filter of stretch keys, only the
    stretches that may be in it are looked into. Their passages then come by the bytes that up to
    ``NEIGHBOURS`` of them share, as ``whole``; and given a filter of those too, each for itself, with
    ``first`` and ``last`` both its start."""

    def scan(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            marks = batch.column(1).to_numpy(zero_copy_only=False)
            for top, end, data, rows in byte_chunks(batch.column(2)):
                codes = _CODES[data]
                first, last, anchors, whole, again, places = _stretches(codes, rows)
                row = np.searchsorted(rows, first, "right") - 1
                own = ids[top:end][row]
                keys = _stretch_key(own, first - rows[row])
                if blocks is not None:
                    keep = might_contain(blocks.value, keys)
                    size = (last - first + 1)[keep]
                    first = np.repeat(first[keep] - np.cumsum(size) + size, size) + np.arange(size.sum())
                    own, row, anchors, keys, again, last = (np.repeat(x[keep], size) for x in (own, row, anchors, keys, again, last))
                    if len(first):
                        # Equal passages have their anchor at the same distance, and so share these bytes.
                        anchor = places.following(anchors, first)
                        group = (anchor - first) // NEIGHBOURS
                        core = anchor - group * NEIGHBOURS
                        shared = span_hashes(codes, core, core + PASSAGE_BYTES - NEIGHBOURS + 1, _OTHER_BASE) ^ mix(group.astype(np.uint64))
                        if cores is None:
                            keep = np.concatenate(([True], (core[1:] != core[:-1]) | (shared[1:] != shared[:-1]) | (last[1:] != last[:-1])))
                        else:
                            keep = might_contain(cores.value, shared)
                        own, row, anchors, keys, again, first, shared = (x[keep] for x in (own, row, anchors, keys, again, first, shared))
                        whole = shared if cores is None else span_hashes(codes, first, first + PASSAGE_BYTES, _OTHER_BASE)
                    else:
                        whole = anchors
                    last = first
                for at in range(0, len(first), 100_000):
                    part = slice(at, at + 100_000)
                    values = [own, marks[top:end][row], first - rows[row], last - rows[row], anchors.view(np.int64), whole.view(np.int64), keys.view(np.int64), again]
                    yield pa.RecordBatch.from_arrays([pa.array(v[part]) for v in values], names=["id", "mark", "first", "last", "anchor", "whole", "key", "again"])

    return texts.mapInArrow(scan, "id long, mark long, first long, last long, anchor long, whole long, key long, again boolean")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``documents`` (doc_id, text):
    its length in UTF-8 bytes, how many of them stand in a repeated passage, in how many unbroken
    spans, and the remaining bytes joined.

    Passages may overlap and are judged on the texts as given, so of several copies none is left. A
    null text is empty; texts shorter than a passage are kept whole; repeated rows are copies of each
    other. Other columns are ignored.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    # A row is known by two hashes of its id and text; rows that agree in both are copies.
    texts = documents.select(F.xxhash64("doc_id", "text").alias("id"), F.xxhash64(F.lit(1), "text", "doc_id").alias("mark"), "text", "doc_id")
    stretches = stored(_scan(texts.select("id", "mark", "text")), "stretches")
    kinds = stretches.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min("key").alias("key"), F.max("again").alias("again"))
    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("again").alias("any_again"))
    kinds = kinds.join(anchors.where("kinds > 1 or any_again"), "anchor", "left").select("anchor", "whole", "n", "key", F.col("kinds").isNotNull().alias("mixed")).where("n > 1 or mixed").checkpoint()
    copied = stretches.join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"]).select("id", "mark", "first", "last")
    # One stretch of each kind stands for all of its copies.
    blocks = spark.sparkContext.broadcast(bloom_filter(kinds.where("mixed"), "key"))
    shared = _scan(texts.select("id", "mark", "text"), blocks).groupBy("anchor", "whole").agg(F.count("*").alias("n")).where("n > 1")
    cores = spark.sparkContext.broadcast(bloom_filter(stored(shared.select("whole"), "shared"), "whole"))
    single = _scan(texts.select("id", "mark", "text"), blocks, cores).select("id", "mark", "first", "anchor", "whole")
    equal = F.count("*").over(Window.partitionBy("anchor", "whole"))
    # Starts in a row become one span.
    nth = F.dense_rank().over(Window.partitionBy("id", "mark").orderBy("first"))
    alone = single.withColumn("n", equal).where("n > 1").select("id", "mark", "first", (F.col("first") - nth).alias("run"))
    alone = alone.groupBy("id", "mark", "run").agg(F.min("first").alias("first"), F.max("first").alias("last")).drop("run")
    spans = copied.union(alone).groupBy("id", "mark").agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    def cut(batches):
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1).cast(pa.large_binary()), batch.column(2), strict=True):
                data = np.frombuffer(text.as_py() or b"", np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    first, last = (spans.values.field(i).to_numpy() for i in (0, 1))
                    np.add.at(edges, first, 1)
                    np.add.at(edges, last + PASSAGE_BYTES, -1)
                gone = np.cumsum(edges)[:-1] > 0
                out.append((len(data), int(gone.sum()), int((gone & ~np.concatenate(([False], gone[:-1]))).sum()), data[~gone].tobytes()))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())], names=schema.names)

    schema = documents.select("doc_id").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    return texts.join(spans, ["id", "mark"], "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)


def remove_repeats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated passages, as a digest."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
