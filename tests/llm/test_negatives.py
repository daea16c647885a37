"""Hard negatives against a comparison of all anchors with all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import negatives
from tillroll.llm.negatives import BoundedScores, hard_negatives


def clusters(draw, count):
    centres = draw.normal(size=(30, 16)) * 100
    return np.floor(centres[draw.integers(0, 30, count)] + draw.normal(size=(count, 16)) * 3)


def all_scores(ids, labels, x):
    found = []
    for anchor in np.flatnonzero(ids % 50 == 0):
        score = x @ x[anchor]
        order = [i for i in np.lexsort((ids, -score)) if i != anchor]
        others = [i for i in order if labels[i] != labels[anchor]]
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            fits = [i for i in others if 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]][:3]
            found += [(ids[anchor], ids[positive], n, ids[i], score[positive], score[i]) for n, i in enumerate(fits, 1)]
    return sorted(tuple(map(int, row)) for row in found)


@pytest.mark.parametrize("anchor_rows,block_rows", [(2_000, 10_000), (13, 700)])
def test_equals_all_scores(spark, monkeypatch, anchor_rows, block_rows):
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", anchor_rows)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(3)
    x = clusters(draw, 3000)
    x[500:900] = x[500]  # one very common vector
    x[1500:] = np.floor(draw.normal(size=(1500, 16)) * 5)
    labels, ids = draw.integers(0, 4, 3000), draw.permutation(3000)
    rows = [(int(i), int(n), v.tolist(), 0) for i, n, v in zip(ids, labels, x)]
    odd = [(5000, None, rows[0][2], 0), (5050, 1, None, 0), (None, 1, rows[0][2], 0), (5100, 1, [float("nan")] * 16, 0), (5150, 1, [1.0], 0), (5200, 1, [], 0)]
    table = spark.createDataFrame(rows + odd + rows[:40], "vec_id long, label int, vector array<double>, rank int").repartition(4)
    got = sorted(tuple(r) for r in hard_negatives(table, F.col("vec_id") % 50 == 0).collect())
    assert got == all_scores(ids, labels, x.astype(int))


def test_bounds_spare_most_scores():
    draw = np.random.default_rng(8)
    rows = clusters(draw, 4000)
    scores, wanted = BoundedScores(rows[:200], rows), np.ones(4000, bool)
    for one in scores.order:
        whole = rows @ rows[one]
        low = np.partition(whole, -20)[-20]
        at, score = scores.within(one, low, np.inf, wanted)
        assert set(np.flatnonzero(whole >= low)) <= set(at) and (score == whole[at]).all()
    assert scores.scored < 0.3 * 200 * 4000


def test_no_rows(spark):
    table = spark.createDataFrame([(0, 1, [1.0, 2.0])], "vec_id long, label int, vector array<double>")
    assert hard_negatives(table, F.lit(True)).count() == 0
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
