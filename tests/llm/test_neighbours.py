"""Neighbours found on curves against a comparison with all vectors."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import neighbours
from tillroll.llm.neighbours import hilbert_keys, nearest


def test_curve_visits_neighbouring_cells():
    side = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_keys(side, 3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(side[np.argsort(keys)], axis=0)).sum(1)
    assert set(steps) == {1}


def brute(ids, x, queries, k):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = {}
    for q in queries:
        score = np.round(unit @ unit[q], 12)
        order = [i for i in np.lexsort((ids, -score)) if i != q][:k]
        found[ids[q]] = [(int(ids[i]), float(score[i])) for i in order]
    return found


@pytest.mark.parametrize("count", [3_000, 50_000])
def test_recall_and_order(spark, monkeypatch, count):
    compared = spark.sparkContext.accumulator(0)
    near = neighbours._near

    def counted(queries, others, k):
        cells = np.sort(others["cell"])
        compared.add(int((np.searchsorted(cells, queries["last"], side="right") - np.searchsorted(cells, queries["first"])).sum()))
        return near(queries, others, k)

    monkeypatch.setattr(neighbours, "_near", counted)
    draw = np.random.default_rng(2)
    x = draw.normal(size=(count, 64))
    x[1000:2000] = x[1000]  # one very common vector
    frame = pa.table({"vec_id": pa.array(range(count)), "embedding": pa.array(list(x))})
    rows = nearest(spark.createDataFrame(frame).repartition(6), F.col("vec_id") % 50 == 0).toPandas().sort_values(["query_id", "rank"])
    queries = range(0, count, 50 if count < 5_000 else 500)
    want = brute(np.arange(count), x, queries, 5)
    hits = 0
    for query in queries:
        found = rows[rows.query_id == query]
        assert found["rank"].tolist() == [1, 2, 3, 4, 5]
        score = [x[query] @ x[i] / np.linalg.norm(x[query]) / np.linalg.norm(x[i]) for i in found.vec_id]
        assert np.allclose(found.score, score, atol=1e-12)
        hits += len({i for i, _ in want[query]} & set(found.vec_id))
    assert rows.query_id.nunique() == count // 50 and hits >= 0.9 * 5 * len(queries)
    assert 0 < compared.value < 0.7 * count * count / 50


def test_few_vectors_are_all_compared(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [-1e300, 0.0]), (9, []), (11, [1.0]), (None, [1.0, 0.0]), (None, [2.0, 0.0])]
    table = spark.createDataFrame([(a, b, "x") for a, b in rows], "id long, v array<double>, block string")
    got = nearest(table, F.col("id").isin(0, 3, 8), id_col="id", vector_col="v").orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(0, 1, 1), (0, 2, 2), (0, 3, 8), (8, 1, 0), (8, 2, 1), (8, 3, 2)]
    assert nearest(table.limit(0), F.lit(True), id_col="id", vector_col="v").count() == 0


def test_queries_among_equal_vectors_find_the_smallest_ids(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    x = np.random.default_rng(4).normal(size=(3000, 16))
    x[1000:2000] = x[1000] * np.arange(1, 1001)[:, None]  # one direction in many lengths
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(x)], "vec_id long, embedding array<double>").repartition(6)
    found = {}
    for r in nearest(table, F.col("vec_id").between(1000, 1999) & (F.col("vec_id") % 3 == 0)).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {q: [i for i in range(1000, 1006) if i != q][:5] for q in range(1002, 2000, 3)}
