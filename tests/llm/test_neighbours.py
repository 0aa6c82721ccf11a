"""Nearest vectors: recall and exact scores against brute force."""

import os

import numpy as np
import pytest

from rowsmith.llm import neighbours
from rowsmith.llm.neighbours import nearest_vectors, nearest_vectors_query, visited_cells
from rowsmith.sources import read_table


def plain(ids, points, query, k=10):
    score = np.sqrt(((points - points[ids == query][0]) ** 2).sum(1))
    order = [i for i in np.lexsort((ids, score)) if ids[i] != query][:k]
    return [(int(ids[i]), float(score[i])) for i in order]


@pytest.mark.parametrize("name, group", [("sf0.01", 4096), ("odd", 4096), ("sf0.1", 4096), ("sf0.1", 100)])
def test_recall_on_given_vectors(spark, sf001, monkeypatch, name, group):
    monkeypatch.setattr(neighbours.cell_groups, "__defaults__", (group,))
    folder = os.path.join(os.path.dirname(sf001), name)
    rows = [r for r in read_table(spark, folder, "embeddings").collect() if r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    ids, points = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    got = {}
    for r in sorted(nearest_vectors_query(spark, folder).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == {i for i in ids if i % 100 == 0}
    hits = 0
    for query, found in got.items():
        assert len(found) == 10 and found == sorted(found, key=lambda x: (x[1], x[0]))
        hits += len({i for i, _ in found} & {i for i, _ in plain(ids, points, query)})
        assert all(np.isclose(s, np.linalg.norm(points[ids == i][0] - points[ids == query][0]), rtol=1e-12) for i, s in found)
    assert hits / (10 * len(got)) >= 0.9


def test_all_cells_give_the_exact_answer_with_copies_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(900, 5)).round(2)
    points[300:700] = points[0]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 5), (2003, [None, 1.0, 1.0, 1.0, 1.0]), (2004, [float("nan")] + [1.0] * 4), (2005, [1.0]), (2006, [float("inf")] + [1.0] * 4)]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    df = spark.createDataFrame(rows + [(*r, "x") for r in odd], "vec_id long, embedding array<double>, rank string").repartition(3)
    got = {}
    for r in sorted(nearest_vectors(df, df.where("vec_id % 100 = 0"), visited=1.0).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == {q: plain(np.arange(900), points, q) for q in range(0, 900, 100)}
    # Queries mostly of another length than the vectors: the fitting ones are answered all the same.
    asked = df.where("vec_id in (100, 2005)").union(df.where("vec_id = 2005"))
    assert {r.query_id for r in nearest_vectors(df, asked).collect()} == {100}
    few = df.where("vec_id < 3 or vec_id >= 2000")
    assert nearest_vectors(few, few).count() == 6
    assert nearest_vectors(df.limit(0), df).collect() == []


def test_cells_come_in_order_of_summed_distance():
    rng = np.random.default_rng(2)
    first, second, held = rng.random(6), rng.random(7), rng.integers(0, 3, 42)
    cells = visited_cells(first, second, held, 30)
    sums = (first[:, None] + second[None]).ravel()
    order = [c for c in np.argsort(sums) if held[c]]
    assert cells == order[: len(cells)] and held[cells].sum() >= 30 > held[cells[:-1]].sum()


def test_cells_are_packed_into_groups_of_bounded_size():
    held = np.array([0, 3, 5, 4, 0, 35, 2, 10, 1])
    first, parts = neighbours.cell_groups(held, 10)
    assert parts.tolist() == [1, 1, 1, 1, 1, 4, 1, 1, 1]
    inside = {}
    for cell, n in enumerate(held):
        for i in range(parts[cell]):
            inside.setdefault(first[cell] + i, []).append(n / parts[cell])
    assert sorted(inside) == list(range(len(inside))) and max(map(sum, inside.values())) <= 10
