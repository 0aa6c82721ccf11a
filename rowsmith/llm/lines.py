"""Drop lines that many documents share.

The lines found in enough documents are indexed by minimal perfect hashes, one for each shard of the
hash space: a few bits a line lead to its slot in an array of fingerprints and one of counts. Spark
builds the shards, and documents look their own lines up in the arrays, so no line and no text is
shuffled or joined. Lines are known by 128 bits: 64 find the slot, the other 64 are the fingerprint."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.arrays import byte_chunks, byte_codes, mix, span_hashes
from rowsmith.session import checkpoint_root
from rowsmith.sources import read_table

MIN_DOCUMENTS = 10
#: Lines of a shard, about; one task builds it.
SHARD_LINES = 250_000
#: Lines whose arrays a task holds at once, at 13 bytes each. If more are common, documents are read once
#: for each such part of the index.
HELD_LINES = 4_000_000
_CODES = byte_codes(41, fold_case=True)
_SECOND_BASE = 0xD1342543DE82EF95
_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _places(keys: np.ndarray, level: int, bits: np.ndarray) -> np.ndarray:
    return mix(keys + np.uint64(level)) % np.uint64(64 * len(bits))


def minimal_perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Bits, packed into 64-bit words for each level, that give each of the distinct ``keys`` a slot of its
    own. A key that is alone in its place of a level stays there; the others go on to the next level."""
    levels = []
    while len(keys):
        words = np.zeros(len(keys) // 32 + 1, np.uint64)
        place = _places(keys, len(levels), words)
        alone = np.bincount(place.astype(np.int64), minlength=64 * len(words)) == 1
        levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
        keys = keys[~alone[place]]
    return levels


def slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each of ``keys``; any slot or -1 for one that the hash wasn't built from."""
    out, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for i, bits in enumerate(levels):
        place = _places(keys[left], i, bits)
        word, bit = (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63))
        rank = np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)))
        here = bits[word] & bit != 0
        out[left[here]] = before + rank[word[here]] + np.bitwise_count(bits[word[here]] & (bit[here] - np.uint64(1)))
        left, before = left[~here], before + rank[-1]
    return out


def _lines(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first byte, end, two hashes and blankness of each line of the rows' texts, in order. An empty
    text is one empty line. The hashes are those of the line's key."""
    breaks = np.flatnonzero(data == 10)
    row = np.concatenate((np.arange(len(rows) - 1), np.searchsorted(rows, breaks, "right") - 1))
    order = np.argsort(row, kind="stable")
    row, starts = row[order], np.concatenate((rows[:-1], breaks + 1))[order]
    last = np.concatenate((row[1:] != row[:-1], [True]))
    ends = np.where(last, rows[row + 1], np.concatenate((starts[1:], [0])) - 1)
    full = np.concatenate((np.flatnonzero(~_BLANK[data]), [len(data)]))
    first = np.minimum(full[np.searchsorted(full, starts)], ends)
    final = np.searchsorted(full, ends) - 1
    end = np.where(final >= 0, np.maximum(full[final] + 1, first), first)
    codes = _CODES[data]
    return row, starts, ends, span_hashes(codes, first, end), span_hashes(codes, first, end, _SECOND_BASE), first == end


def count_lines(documents: DataFrame) -> DataFrame:
    """``(line, print, n)``: the two hashes of every line of ``text`` that isn't blank, and how many rows
    hold it. Lines are equal if they are so without surrounding white space and with A-Z lower-cased."""

    def count(batches):
        for batch in batches:
            for _, _, data, rows in byte_chunks(batch.column(0)):
                row, _, _, line, mark, blank = _lines(data, rows)
                row, line, mark = (x[~blank] for x in (row, line, mark))
                order = np.lexsort((row, mark, line))
                row, line, mark = (x[order] for x in (row, line, mark))
                changed = lambda x: np.concatenate(([True], x[1:] != x[:-1]))[: len(x)]
                new = changed(line) | changed(mark)
                first = np.flatnonzero(new)
                n = np.add.reduceat((new | changed(row)).astype(np.int64), first) if len(first) else first
                yield pa.RecordBatch.from_arrays([pa.array(line[first].view(np.int64)), pa.array(mark[first].view(np.int64)), pa.array(n)], names=["line", "print", "n"])

    return documents.select("text").mapInArrow(count, "line long, print long, n long").groupBy("line", "print").agg(F.sum("n").alias("n"))


def index_lines(lines: DataFrame, shards: int) -> DataFrame:
    """``(shard, salt, levels, prints, counts)``: the arrays of each shard of ``lines`` (line, print, n).

    Should two lines of a shard agree by chance in ``line`` but not in ``print``, another salt tells them
    apart. Counts stop at 2^32 - 1."""

    def build(batches):
        table = pa.Table.from_batches(batches, pa.schema([(c, pa.int64()) for c in ("shard", "line", "print", "n")]))
        shard, line, mark, n = (table[c].to_numpy() for c in table.column_names)
        for own in np.unique(shard):
            held, salt = np.flatnonzero(shard == own), 0
            while len(np.unique(keys := salted(line[held], mark[held], salt))) < len(held):
                salt += 1
            levels = minimal_perfect_hash(keys)
            order = np.argsort(slots(levels, keys))
            prints, counts = mark[held][order], np.minimum(n[held][order], (1 << 32) - 1).astype(np.uint32)
            values = [own, salt, [x.tobytes() for x in levels], prints.tobytes(), counts.tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names=["shard", "salt", "levels", "prints", "counts"])

    dealt = lines.withColumn("shard", F.pmod("line", F.lit(shards))).repartition(shards, "shard")
    return dealt.select("shard", "line", "print", "n").mapInArrow(build, "shard long, salt long, levels array<binary>, prints binary, counts binary")


def salted(line: np.ndarray, mark: np.ndarray, salt: int) -> np.ndarray:
    """The keys by which a shard's hash knows lines."""
    return line.view(np.uint64) + mark.view(np.uint64) * np.uint64(salt)


def drop_common_lines(documents: DataFrame, least: int = MIN_DOCUMENTS, held: int = HELD_LINES) -> DataFrame:
    """``documents`` with their common lines dropped from ``text``, and columns n_lines (before),
    n_dropped and most_shared (rows that hold the most common line dropped; null if none).

    A line is common if ``least`` rows or more hold it, compared without surrounding white space and with
    A-Z lower-cased; all its copies go. The other lines stay as they are, joined by line breaks. Blank
    lines always stay. A null text is one empty line. Repeated rows count as rows of their own. Columns
    of ``documents`` that have the new ones' names are replaced.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    common = count_lines(documents).where(F.col("n") >= least).checkpoint()
    total = common.count()
    shards = max(1, -(-total // SHARD_LINES))
    index = index_lines(common, shards).checkpoint()
    added = ["n_lines", "n_dropped", "most_shared"]
    out = documents.drop(*added).withColumns({"n_lines": F.lit(None).cast("long"), "n_dropped": F.lit(0).cast("long"), "most_shared": F.lit(None).cast("long")})
    schema = out.schema
    for field in schema:
        field.nullable = True
    parts = max(1, -(-total // held))
    for part in range(parts):
        # At most about ``held`` lines of the index pass through here at a time.
        rows = index.where(F.col("shard") % parts == part).collect()
        arrays = {r.shard: (r.salt, [np.frombuffer(x, np.uint64) for x in r.levels], np.frombuffer(r.prints, np.int64), np.frombuffer(r.counts, np.uint32)) for r in rows}
        out = out.mapInArrow(_dropper(spark.sparkContext.broadcast(arrays), shards, least, schema.names), schema)
        if part + 1 < parts:
            out = out.checkpoint()
    return out


def _dropper(index, shards: int, least: int, names: list[str]):
    """The task that drops the lines that are in ``index``, a broadcast of some or all shards."""
    at = {c: names.index(c) for c in ("text", "n_lines", "n_dropped", "most_shared")}

    def drop(batches):
        for batch in batches:
            for top, end, data, rows in byte_chunks(batch.column(at["text"])):
                row, starts, ends, line, mark, blank = _lines(data, rows)
                n = np.zeros(len(row), np.int64)
                shard = np.mod(line.view(np.int64), shards)
                for own, (salt, levels, prints, counts) in index.value.items():
                    ask = np.flatnonzero((shard == own) & ~blank)
                    slot = slots(levels, salted(line[ask], mark[ask], salt))
                    found = (slot >= 0) & (prints[slot] == mark[ask].view(np.int64))
                    n[ask[found]] = counts[slot[found]]
                gone = n >= least
                lines, dropped = np.bincount(row, minlength=end - top), np.bincount(row[gone], minlength=end - top)
                most = np.zeros(end - top, np.int64)
                np.maximum.at(most, row[gone], n[gone])
                # A line break stays if its line does and another line follows that does.
                stays = np.flatnonzero(~gone)
                follows = np.zeros(len(row), bool)
                follows[stays[:-1]] = row[stays[1:]] == row[stays[:-1]]
                edges = np.zeros(len(data) + 2, np.int64)
                np.add.at(edges, starts[stays], 1)
                np.add.at(edges, ends[stays] + follows[stays], -1)
                kept = np.cumsum(edges)[: len(data)] > 0
                offsets = np.concatenate(([0], np.cumsum(kept)))[rows]
                text = pa.Array.from_buffers(pa.large_string(), end - top, [None, pa.py_buffer(offsets), pa.py_buffer(data[kept])])
                part = batch.slice(top, end - top)
                columns = list(part.columns)
                columns[at["text"]] = text.cast(columns[at["text"]].type)
                columns[at["n_lines"]] = pc.coalesce(columns[at["n_lines"]], pa.array(lines))
                columns[at["n_dropped"]] = pc.add(columns[at["n_dropped"]], pa.array(dropped))
                columns[at["most_shared"]] = pc.max_element_wise(columns[at["most_shared"]], pa.array(most, mask=most == 0))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return drop


def common_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share, as a digest."""
    kept = drop_common_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"), "most_shared")
