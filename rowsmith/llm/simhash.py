"""Near-duplicate documents by SimHash, with links found by meeting in the middle.

Two fingerprints that differ in at most 2r bits have a common neighbour within r bits of each. So
every distinct fingerprint is sent to all its neighbours, and those that meet are linked."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.operators.components import connected_components
from rowsmith.session import checkpoint_root
from rowsmith.sources import read_table

SHINGLE_WORDS = 3
#: Fingerprints are linked at this many differing bits or fewer; must be 2, twice the variants' radius.
MAX_BITS = 2


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    ends = np.append(gaps, len(joined))[min(shingle, len(words)) - 1 :].tolist()
    starts = [0, *(gaps + 1).tolist()]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, ends, strict=False)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    return int.from_bytes(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(bits)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row: the majority of each bit over the XXH64 hashes of all
    word shingles, repeats included. Words are split at ASCII white space and A-Z lower-cased; a
    text shorter than a shingle is one shingle, and one without words has fingerprint zero."""

    def scan(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            prints = [_fingerprint(t.as_py() or b"", shingle) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(scan, documents.select("doc_id").schema.add("fingerprint", "long"))


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """``(a, b)``: enough pairs of the distinct 64-bit values in ``fingerprint`` to connect all that
    differ in ``MAX_BITS`` bits or fewer.

    At most 65 fingerprints meet at a variant. All of them are within two bits of each other, so each
    is linked to the smallest and no pairs are spelled out."""
    variants = distinct.select("fingerprint", F.explode(F.expr("array_append(transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i)), fingerprint)")).alias("variant"))
    least = F.min("fingerprint").over(Window.partitionBy("variant"))
    return (
        variants.select(F.col("fingerprint").alias("a"), least.alias("b"))
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
        .distinct()
    )


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents`` (doc_id, text).

    component_id is the smallest doc_id reachable over links between fingerprints, the row's own
    included. Null and wordless texts share fingerprint zero and are linked like any other. Repeated
    rows each get a result row. Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    prints = fingerprints(documents, shingle).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(fingerprint_links(first.select("fingerprint")))
    first = first.join(roots, first.fingerprint == roots.node, "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = first.join(first.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each group of near-duplicates, that with the smallest doc_id, columns as given.
    Rows without a doc_id come last. Of rows that share a doc_id, the hash of the text decides, so
    repeated ids and nulls lose no text that stands alone."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    kept = near_duplicates(documents.select(key.alias("doc_id"), "text"), shingle).where("doc_id = component_id").select(F.col("doc_id").alias("__key")).distinct()
    place = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    return documents.withColumn("__key", key).join(kept, "__key", "left_semi").withColumn("__place", place).where("__place = 1").select(*documents.columns)


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint, as 16 hex digits, and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
