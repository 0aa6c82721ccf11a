"""Nearest vectors through an inverted multi-index.

Vectors are cut in two halves and each half is quantised by itself, so that a few centroids per half
span a fine grid of cells. A query visits cells in the order of summed centroid distance, kept in a
heap, until they hold a given share of all vectors; what is in them is ranked by exact distance.

Small cells are kept together in groups of bounded size, and a large cell is spread over several. A
query is sent once to each group that it visits, where it follows the group's vectors in one sorted
stream, so nothing is joined or broadcast but the centroids and the sizes of cells."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsmith.llm.arrays import mix
from rowsmith.session import checkpoint_root
from rowsmith.sources import read_table

#: Centroids of each half, learned from about SAMPLE vectors.
CENTROIDS = 32
SAMPLE = 20_000
#: Share of all vectors that a query's cells must hold. Vectors without clusters need this much for a
#: recall over 0.9; clustered ones do with far less.
VISITED = 0.55
#: Vectors of a group, about, held by the task that ranks them.
GROUP = 4096


def k_means(points: np.ndarray, k: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """``k`` centroids (fewer, if there are fewer distinct points)."""
    points = np.asarray(points, float)
    centres = np.unique(points[np.random.default_rng(seed).permutation(len(points))[: 4 * k]], axis=0)
    centres = centres[np.random.default_rng(seed).permutation(len(centres))[:k]]
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(1)
        for i in range(len(centres)):
            if (nearest == i).any():
                centres[i] = points[nearest == i].mean(0)
    return centres


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of every row of ``a`` to every row of ``b``, up to rounding."""
    return (a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1)[None]


def visited_cells(first: np.ndarray, second: np.ndarray, held: np.ndarray, wanted: int) -> list[int]:
    """Cells in the order of summed distance until they hold ``wanted`` vectors. ``first`` and
    ``second`` are the query's distances to each half's centroids, ``held`` each cell's size."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, cells, found = [(first[rows[0]] + second[columns[0]], 0, 0)], [], 0
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]) * len(columns) + int(columns[j])
        if held[cell]:
            cells.append(cell)
            found += held[cell]
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return cells


def _valid(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) whose vector is finite and not zero."""
    ok = "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("embedding is not null").where(ok)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def cell_groups(held: np.ndarray, size: int = GROUP) -> tuple[np.ndarray, np.ndarray]:
    """The first group of each cell and how many it is spread over, given the cells' sizes, so that no
    group holds many more than ``size`` vectors."""
    parts = np.maximum(-(-held // size), 1)
    first, group, room = np.zeros(len(held), np.int64), 0, size
    for cell, n in enumerate(held):
        if parts[cell] > 1 or n > room:
            group, room = group + (room < size), size
        first[cell] = group
        if parts[cell] > 1:
            group += int(parts[cell])
        else:
            room -= int(n)
    return first, parts


def _nearest(query: int, point: np.ndarray, ids: np.ndarray, points: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact distances of the ``k`` nearest, ties to the smaller id, given distances up to rounding."""
    rough = np.where(ids == query, np.inf, rough)
    most = np.partition(rough, k - 1)[k - 1] if len(rough) > k else np.inf
    near = np.flatnonzero(rough <= most + 1e-9 * (most + (point**2).sum()) if most < np.inf else rough < np.inf)
    score = np.sqrt(((points[near] - point) ** 2).sum(1))
    best = np.lexsort((ids[near], score))[:k]
    return ids[near[best]], score[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, visited: float = VISITED) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found for each row of ``queries``
    among ``vectors`` (both vec_id, embedding), nearest first, ties to the smaller vec_id.

    score is the Euclidean distance in double precision. A row with the query's own vec_id is no
    candidate. Vectors that are null, zero or hold a null or non-finite number take no part, nor do those
    that differ in length from most of ``vectors``. With fewer than ``k`` candidates all are returned.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = _valid(vectors)
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    answer = "query_id long, vec_id long, score double"
    if not common:
        return spark.createDataFrame([], answer).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    size, total = common["n"], common["count"]
    rows, asked = (df.where(F.size("embedding") == size) for df in (rows, _valid(queries)))
    draw = F.pmod(F.xxhash64("vec_id", F.lit(9)), F.lit(1 << 30)) / (1 << 30)
    sample = np.array([r.embedding for r in rows.where(draw <= max(SAMPLE, 1) / total).select("embedding").collect() or rows.limit(CENTROIDS).collect()], float)
    half = size // 2
    centres = [k_means(sample[:, :half], CENTROIDS), k_means(sample[:, half:], CENTROIDS)]
    shared = spark.sparkContext.broadcast(centres)

    def halves(points: np.ndarray) -> list[np.ndarray]:
        return [squared_distances(part, c) for part, c in zip((points[:, :half], points[:, half:]), shared.value, strict=True)]

    def assign(batches):
        for batch in batches:
            first, second = halves(_matrix(batch.column(1)))
            cell = first.argmin(1) * second.shape[1] + second.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int64())], names=["vec_id", "embedding", "cell"])

    index = rows.mapInArrow(assign, StructType([*rows.schema.fields]).add("cell", "long")).checkpoint()
    held = np.zeros(len(centres[0]) * len(centres[1]), np.int64)
    for r in index.groupBy("cell").count().collect():
        held[r["cell"]] = r["count"]
    first_group, parts = cell_groups(held)
    wanted = min(total, max(k + 1, int(np.ceil(visited * total))))

    def place(batches):
        for batch in batches:
            ids, cell = (batch.column(i).to_numpy() for i in (0, 2))
            part = (mix(ids.view(np.uint64)) % parts[cell].astype(np.uint64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(first_group[cell] + part), pa.array(np.zeros(len(ids), bool)), *batch.columns[:2]], names=names)

    def visit(batches):
        for batch in batches:
            groups = []
            for own in zip(*halves(_matrix(batch.column(1))), strict=True):
                cells = visited_cells(*own, held, wanted)
                groups.append(np.unique(np.concatenate([np.arange(first_group[c], first_group[c] + parts[c]) for c in cells])))
            owner, groups = np.repeat(np.arange(len(groups)), [len(g) for g in groups]), np.concatenate([[], *groups]).astype(np.int64)
            for at in range(0, len(owner), 10_000):
                part = batch.take(pa.array(owner[at : at + 10_000]))
                yield pa.RecordBatch.from_arrays([pa.array(groups[at : at + 10_000]), pa.array(np.ones(len(part), bool)), *part.columns], names=names)

    def rank(batches):
        group, waiting, ids, points = None, [], None, None
        for batch in batches:
            own, asks, vec_id = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            values = _matrix(batch.column(3))
            edges = np.flatnonzero((own[1:] != own[:-1]) | (asks[1:] != asks[:-1])) + 1
            out = []
            for begin, end in zip([0, *edges], [*edges, len(own)], strict=True):
                if own[begin] != group:
                    group, waiting, ids = own[begin], [], None
                if not asks[begin]:
                    waiting.append((vec_id[begin:end], values[begin:end]))
                elif waiting:
                    if ids is None:
                        ids, points = (np.concatenate(x) for x in zip(*waiting, strict=True))
                    for at in range(begin, end, 256):
                        rough = squared_distances(values[at : min(at + 256, end)], points)
                        for i, distances in enumerate(rough, at):
                            found, score = _nearest(vec_id[i], values[i], ids, points, distances, k)
                            out.append((np.full(len(found), vec_id[i]), found, score))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names=["query_id", "vec_id", "score"])

    names = ["group", "asks", "vec_id", "embedding"]
    schema = StructType().add("group", "long").add("asks", "boolean")
    stream = index.mapInArrow(place, StructType([*schema, *rows.schema])).union(asked.mapInArrow(visit, StructType([*schema, *asked.schema])))
    ranked = stream.repartition("group").sortWithinPartitions("group", "asks").mapInArrow(rank, answer)
    nth = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return ranked.withColumn("rank", nth).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
