"""Central products against the solution of the dense equations."""

import os
from collections import Counter
from itertools import permutations

import numpy as np

from conftest import data_root
from tillroll.operators.centrality import central_products
from tillroll.tables import BASKET_SCHEMA, Tables


def solved(rows):
    weights = Counter()
    for row in rows:
        products = {i["product_id"] for i in row["items"] or [] if i and i["product_id"] is not None}
        weights.update(permutations(products, 2))
    names = sorted({a for a, _ in weights})
    place, matrix = {name: n for n, name in enumerate(names)}, np.zeros((len(names), len(names)))
    for (a, b), n in weights.items():
        matrix[place[a], place[b]] = n
    ranks = np.linalg.solve(np.eye(len(names)) - 0.85 * matrix / matrix.sum(0), np.full(len(names), 0.15 / max(1, len(names))))
    return dict(zip(names, ranks))


def compare(baskets):
    got, want = {r.product_id: r.centrality for r in central_products(baskets).collect()}, solved(baskets.collect())
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-10 for k in want)
    return got


def test_equals_the_dense_solution(spark):
    got = compare(Tables(spark, os.path.join(data_root(), "odd")).baskets)
    assert abs(sum(got.values()) - 1) < 1e-9


def test_separate_groups_and_no_pairs(spark):
    sets = ["ab", "ab", "bc", "xy", "pqrst", "q", ""]
    rows = [(20220601, "c", "t", "o", [(1.0, p) for p in s]) for s in sets]
    assert len(compare(spark.createDataFrame(rows, BASKET_SCHEMA))) == 10
    assert central_products(spark.createDataFrame(rows[-2:], BASKET_SCHEMA)).count() == 0


def test_more_products_than_one_broadcast_takes(spark, monkeypatch):
    monkeypatch.setattr("tillroll.operators.centrality.BROADCAST_MAX_ROWS", 4)
    rows = [(20220601, "c", "t", "o", [(1.0, p) for p in s]) for s in ["abc", "bcd", "efgh", "ha"]]
    assert len(compare(spark.createDataFrame(rows, BASKET_SCHEMA))) == 8
