"""Write documents as token ids in compressed byte planes, and read them back.

Ids are stored in chunks of whole documents. A chunk's ids are cut into blocks of fixed size; the
32-bit ids of a block are transposed into four planes of one byte each, and every plane is compressed
by itself: the planes of high bytes are nearly constant and all but vanish. Each chunk row holds its
place, its documents' ids and lengths, and where each plane starts."""

from __future__ import annotations

import os
import re
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.session import checkpoint_root
from rowsmith.sources import read_table

BLOCK_IDS = 1 << 16
PLANES = 4
#: A chunk ends with the first document that brings it to this many ids.
CHUNK_IDS = 1 << 20
END_ID = 2
#: Words whose ids a worker remembers.
CACHED_WORDS = 500_000
#: A run of letters that every normal form leaves as they are, with or without marks around it. An
#: apostrophe before letters may belong to them.
_PLAIN_WORD = re.compile("([!-&(-/:-@[-`{-~]*)([a-zß-öø-ÿ]+)([!-/:-@[-`{-~]*)")


class WordEncoder:
    """Ids of whole texts under a tokenizer that lower-cases, drops white space and never merges
    across it or between letters and punctuation.

    Such a tokenizer gives a text the ids of its words in order, so each word is encoded once and
    remembered. A text that may hold a special token goes to the tokenizer whole."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)", re.IGNORECASE)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def ids(self, text: str) -> np.ndarray:
        # A capital sigma is the one letter whose lower case depends on its neighbours in Python.
        if "Σ" in text or "<" in text and self.special.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        words = text.lower().replace("\n", " ").split(" ")
        try:
            return np.frombuffer(b"".join([self.known[w] for w in words]), np.uint32)
        except KeyError:
            self.learn(set(words))
        return np.frombuffer(b"".join([self.known[w] for w in words]), np.uint32)

    def learn(self, words: set[str]) -> None:
        """Encode the words that aren't known yet. Runs of letters go in one text, whose ids are cut
        behind each token that ends a word; a word with marks around it has the ids of its parts."""
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        known, letters, others, marked = self.known, set(), set(), []
        for word in words:
            if word in known:
                continue
            parts = _PLAIN_WORD.fullmatch(word)
            if not parts:
                others.add(word)
                continue
            before, run, after = parts.groups()
            letters.add(run)
            if run is not word:
                others.update((before, after))
                marked.append((word, before, run, after))
        letters = [run for run in letters if run not in known]
        if letters:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, np.uint32)
            data, ends = ids.tobytes(), (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            known.update(zip(letters, [data[a:b] for a, b in zip([0, *ends], ends)], strict=True))
        for word in others:
            if word not in known:
                known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()
        for word, before, run, after in marked:
            known[word] = known[before] + known[run] + known[after]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return WordEncoder(path)


def pack_ids(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """Compressed byte planes of 32-bit ids, block after block, and the start of each plane."""
    press, planes, starts, at = zstandard.ZstdCompressor(level=1), [], [], 0
    for first in range(0, len(ids), BLOCK_IDS):
        for plane in ids[first : first + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, PLANES).T:
            planes.append(press.compress(plane.tobytes()))
            starts.append(at)
            at += len(planes[-1])
    return b"".join(planes), starts


def unpack_ids(data: bytes, starts: list[int], count: int) -> np.ndarray:
    """The ids that :func:`pack_ids` packed."""
    read, out = zstandard.ZstdDecompressor(), np.empty((count, PLANES), np.uint8)
    for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(data)])):
        first = k // PLANES * BLOCK_IDS
        out[first : first + BLOCK_IDS, k % PLANES] = np.frombuffer(read.decompress(data[a:b]), np.uint8)
    return out.reshape(-1).view("<u4")


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every text of ``documents`` (doc_id, text), add ``end_id``, and write the ids below
    ``path`` in ascending doc_id order: shards by range of doc_id, chunks in order within a shard.

    A null or empty text is the end id alone. Rows that repeat a doc_id follow each other, ordered by
    text; a null doc_id comes first. Other columns are ignored. ``path`` must not exist yet, and the
    tokenizer file must be at the same place on every machine.
    """
    shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def encode(batches):
        shard, place, chunk, size = TaskContext.get().partitionId(), 0, [], 0

        def row():
            nonlocal place, chunk, size
            ids = np.concatenate([x for _, x in chunk])
            data, starts = pack_ids(ids)
            values = [[shard], [place], [len(ids)], [[d for d, _ in chunk]], [[len(x) for _, x in chunk]], [starts], [data]]
            place, chunk, size = place + len(ids), [], 0
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, kinds, strict=True)], names=schema.names)

        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                chunk.append((doc, np.append(encoder.ids(text.as_py() or ""), np.uint32(end_id))))
                size += len(chunk[-1][1])
                if size >= CHUNK_IDS:
                    yield row()
        if chunk:
            yield row()

    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
    schema = documents.sparkSession.createDataFrame([], "shard int, first_id long, n_ids long, doc_ids array<long>, doc_sizes array<long>, plane_starts array<long>, planes binary").schema
    (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(shards, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, schema)
        .write.option("compression", "none")
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document that :func:`write_tokens` wrote: the number of ids
    before it, and its own as little-endian unsigned 32-bit integers."""
    chunks = spark.read.parquet(path)
    # One row per shard, so the running sum is over a list that doesn't grow with the documents.
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))

    def decode(batches):
        for batch in batches:
            for r in batch.to_pylist():
                ids, ends = unpack_ids(r["planes"], r["plane_starts"], r["n_ids"]), np.cumsum([0, *r["doc_sizes"]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(r["doc_ids"], pa.int64()),
                        pa.array(ends[:-1] + r["first_id"] + r["before"], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    return chunks.join(F.broadcast(shards), "shard").mapInArrow(decode, "doc_id long, start long, ids binary")


def token_index(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the documents' token files to a new folder in the shared checkpoint folder and return,
    read back from them, each document's place, number of ids and CRC-32."""
    spark = documents.sparkSession
    path = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(documents, path, tokenizer_file)
    return read_tokens(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token index of all documents, with the word tokenizer in the folder ``TOKENIZER_DIR`` names."""
    return token_index(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
