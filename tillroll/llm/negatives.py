"""Hard negatives of vectors: rows of another label that score nearly as high as a positive.

Anchors are compared with all rows, a block of anchors with a block of rows at a time. The
anchors of a block are joined into the shortest spanning tree. Where a parent's score with a
row is known, or bounds of it, a child's score differs by no more than the length of the
tree's edge times that of the row. Only rows whose bounds overlap the wanted window are
scored anew.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored_table

#: Anchors and rows that meet in one task at a time, about.
ANCHOR_ROWS, BLOCK_ROWS = 2_000, 10_000
#: Bounds are widened by this share, for rounding.
SLACK = 1e-9
#: Integers up to here are exact as doubles.
EXACT = float(1 << 53)


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest tree over all points: an order with parents first, each one's parent and the distance to it.

    The first point in the order has no parent (-1) and an infinite distance.
    """
    count, squares = len(points), np.einsum("ij,ij->i", points, points)
    distance, parent = np.full(count, np.inf), np.full(count, -1)
    order, left = np.empty(count, np.int64), np.ones(count, bool)
    for place in range(count):
        new = int(np.argmin(np.where(left, distance, np.inf))) if place else 0
        order[place], left[new] = new, False
        away = np.sqrt(np.maximum(squares + squares[new] - 2 * (points @ points[new]), 0))
        closer = left & (away < distance)
        distance[closer], parent[closer] = away[closer], new
    exact = np.linalg.norm(points - points[parent], axis=1)
    return order, parent, np.where(parent < 0, np.inf, exact)


class BoundedScores:
    """Scores of a block of rows with one anchor after the other, along a spanning tree."""

    def __init__(self, anchors: np.ndarray, rows: np.ndarray):
        self.anchors, self.rows = anchors, rows
        self.norms = np.linalg.norm(rows, axis=1) * (1 + SLACK)
        self.order, self.parent, self.edge = spanning_tree(anchors)
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.children = np.bincount(self.parent[self.parent >= 0], minlength=len(anchors))
        self.scored = 0

    def within(self, anchor: int, low: float, high: float, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``wanted`` rows that may score from ``low`` to ``high``, and their scores.

        To be called once for each anchor, in ``order``.
        """
        parent = self.parent[anchor]
        if parent < 0:
            least, most = np.full(len(self.rows), -np.inf), np.full(len(self.rows), np.inf)
        else:
            reach = self.norms * self.edge[anchor] * (1 + SLACK) + SLACK
            least, most = self.known[parent][0] - reach, self.known[parent][1] + reach
            self.children[parent] -= 1
            if not self.children[parent]:
                del self.known[parent]
        found = np.flatnonzero(wanted & (least <= high) & (most >= low))
        # copying rows costs more than scoring some in vain
        scores = (self.rows @ self.anchors[anchor])[found] if 2 * len(found) > len(self.rows) else self.rows[found] @ self.anchors[anchor]
        self.scored += len(found)
        if self.children[anchor]:
            least[found] = most[found] = scores
            self.known[anchor] = least, most
        return found, scores


def _first(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller id."""
    if len(scores) > count:
        chosen = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return chosen[np.lexsort((ids[chosen], -scores[chosen]))[:count]]
    return np.lexsort((ids, -scores))


def _arrays(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return frame["vec_id"].to_numpy(), frame["label"].to_numpy(), np.array(frame["vector"].tolist(), np.float64)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "vector",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are whole numbers, and a score is the inner product with the anchor; higher ones
    come first, ties by smaller id. An anchor's positives are its first ``positives`` other rows
    of the same label. For each of them the first ``negatives`` rows of other labels are returned
    whose score is from ``percent[0]`` to ``percent[1]`` per cent of the positive's.

    Rows with a null or non-finite value take no part, nor do empty vectors and those whose
    length is not the most frequent one. Of rows with one id only the one with the smallest
    label and vector counts. Scores beyond 2^53 are an error, since doubles would round them.
    An anchor without positives, or a positive without negatives, gives no rows.
    """
    anchor = F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"), anchor)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(reduce(Column.__and__, [F.col(c).isNotNull() for c in ("vec_id", "label", "vector")]) & finite & (F.size("vector") > 0))
    lengths = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("square"))
    usual = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    if usual and usual["square"] >= EXACT:
        raise ValueError("vectors are too long for exact scores")
    single = rows.where(F.size("vector") == (usual["size"] if usual else 0)).groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
    rows = stored_table(single.select("vec_id", "row.*"))

    sizes = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    row_blocks, anchor_blocks = 1 + sizes[0] // BLOCK_ROWS, 1 + sizes[1] // ANCHOR_ROWS
    row_block = F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)).alias("row_block")
    anchor_block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(anchor_blocks)).alias("anchor_block")
    every_row_block, every_anchor_block = (
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias(name)
        for blocks, name in ((row_blocks, "row_block"), (anchor_blocks, "anchor_block"))
    )
    blocks = rows.select("vec_id", "label", "vector", row_block, every_anchor_block).groupBy("row_block", "anchor_block")
    anchors = rows.where("is_anchor").select("vec_id", "label", "vector", anchor_block)

    def first_positives(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(others):
            (ids, labels, points), (row_ids, row_labels, row_points) = _arrays(asked), _arrays(others)
            scores = BoundedScores(points, row_points)
            best: dict[int, np.ndarray] = {}  # the highest rows of each anchor
            for one in scores.order:
                # the parent's positives score with this anchor too, which gives a lower limit
                parent, same = scores.parent[one], (row_labels == labels[one]) & (row_ids != ids[one])
                low = -np.inf
                if parent >= 0 and labels[parent] == labels[one] and parent in best:
                    near = best[parent]
                    near = near[same[near]]
                    if len(near) >= positives:
                        low = np.partition(row_points[near] @ points[one], -positives)[-positives]
                at, score = scores.within(one, low, np.inf, same)
                chosen = _first(score, row_ids[at], positives)
                best[one] = at[_first(score, row_ids[at], positives + 1)]
                found += [(ids[one], row_ids[at[x]], score[x]) for x in chosen]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "score"])

    asked = anchors.select("*", every_row_block).groupBy("row_block", "anchor_block")
    nearest = asked.cogroup(blocks).applyInPandas(first_positives, "anchor_id long, positive_id long, score double")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    nearest = nearest.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    lists = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("positive_id").alias("positive"), F.collect_list("score").alias("score"))
    wanted = stored_table(anchors.join(lists, "vec_id"))

    def first_negatives(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(others):
            (ids, labels, points), (row_ids, row_labels, row_points) = _arrays(asked), _arrays(others)
            scores, windows = BoundedScores(points, row_points), asked["score"].tolist()
            for one in scores.order:
                limits = np.outer(windows[one], percent)
                at, score = scores.within(one, limits.min() / 100 - 1, limits.max() / 100 + 1, row_labels != labels[one])
                for positive, own, (low, high) in zip(asked["positive"].iat[one], windows[one], limits):
                    fits = np.flatnonzero((low <= 100 * score) & (100 * score <= high))
                    chosen = fits[_first(score[fits], row_ids[at[fits]], negatives)]
                    found += [(ids[one], positive, row_ids[at[x]], own, score[x]) for x in chosen]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    asked = wanted.select("*", every_row_block).groupBy("row_block", "anchor_block")
    kind = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    mined = asked.cogroup(blocks).applyInPandas(first_negatives, kind)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = mined.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
