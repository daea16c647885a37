"""Nearest neighbours of vectors along shifted space-filling curves."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

#: Vectors in a block of a curve, about.
BLOCK_ROWS = 20_000
#: Parts of equal size into which a curve is cut, and vectors sampled to find their bounds, about.
CELLS, SAMPLE = 1_000, 20_000
#: Up to so many vectors are all compared.
FEW = 1_000
#: Finds of a window that are scored again by the original vectors, for each one wanted.
SPARE = 4
#: Bits of a curve key for each projected dimension.
BITS = 7
#: Decimals of unit vectors by which directions are told apart.
DECIMALS = 13


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row's cell on the Hilbert curve through a grid of 2^bits cells a side."""
    x = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            turned = axis >> bit & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for before, axis in zip(x, x[1:]):
        axis ^= before
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


def curve_keys(unit: np.ndarray, curves: int, dimensions: int, seed: int) -> np.ndarray:
    """For each unit vector its key on each curve.

    A curve has its own random projection to ``dimensions`` axes and its own shift of the
    grid, so that neighbours split by one curve are close on others.
    """
    draw, width = np.random.default_rng(seed), unit.shape[1]
    keys = np.empty((len(unit), curves), np.int64)
    reach = 4 / np.sqrt(width)  # nearly all coordinates of unit vectors are smaller
    for curve in range(curves):
        axes = np.linalg.qr(draw.normal(size=(width, min(width, dimensions))))[0]
        place = (unit @ axes / reach + 1) / 2 + draw.uniform(0, 1, axes.shape[1])
        keys[:, curve] = hilbert_keys(np.clip(place / 2 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64), BITS)
    return keys


def coarse(unit: np.ndarray) -> np.ndarray:
    """Unit vectors as 16-bit integers, which tell apart scores that differ by 0.0001."""
    return np.round(unit * 32767).astype(np.int16)


def _near(queries: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each query direction the ``k`` best of the ``others`` in its window, by coarse vectors."""
    found = []
    if len(queries) and len(others):
        others = others.sort_values(["cell", "vec_id"], kind="stable")
        a, b = (np.frombuffer(b"".join(f["coarse"]), np.int16).reshape(len(f), -1).astype(np.float64) for f in (queries, others))
        cells, ids = others["cell"].to_numpy(), others["vec_id"].to_numpy()
        starts, ends = np.searchsorted(cells, queries["first"]), np.searchsorted(cells, queries["last"], side="right")
        for direction, vector, start, end in zip(queries["direction"], a, starts, ends):
            score = b[start:end] @ vector
            best = np.argpartition(-score, k)[:k] if len(score) > k else np.arange(len(score))
            found.append(pd.DataFrame({"direction": [direction] * len(best), "vec_id": ids[start + best], "rough": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"direction": [], "vec_id": np.zeros(0, np.int64), "rough": np.zeros(0)})


def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
    """The cosine of two vectors, in double precision."""
    if a.empty:
        return pd.Series([], dtype=float)
    x, y = (np.array(v.tolist(), np.float64) for v in (a, b))
    x, y = (v / np.abs(v).max(1, keepdims=True) for v in (x, y))  # no overflow of squares
    lengths = [np.sqrt(np.einsum("ij,ij->i", v, v)) for v in (x, y)]
    return pd.Series(np.einsum("ij,ij->i", x, y) / (lengths[0] * lengths[1]))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, curves: int = 48, share: float = 0.013, dimensions: int = 8,
    seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest found of all other vectors, for each vector that ``is_query`` marks.

    Returns ``query_id long, rank int, vec_id long, score double``; the score is the
    cosine of the original vectors. Equal scores rank by id. Rows without an id take no part,
    nor do vectors that are null or zero, hold a null or non-finite component, or have
    another length than most.

    Every vector lies on several Hilbert curves. On each, a query is compared with the window
    of neighbouring keys that holds ``share`` of all vectors; the best finds of all curves are
    merged and scored again. In 64 dimensions, where random vectors have no structure at all, 48
    windows of 1.3 % find over 0.9 of the true neighbours with 0.6 comparisons per vector.

    Vectors of one direction have the same neighbours. Only the ``k + 1`` with the smallest
    ids lie on the curves, since no others can be among the nearest of any vector, and all
    queries of the direction share one search.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & usable)
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("vector") == (lengths["size"] if lengths else 0))

    def units(vector: pd.Series) -> np.ndarray:
        x = np.array(vector.tolist(), np.float64)
        x /= np.abs(x).max(1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    @F.pandas_udf("binary")
    def direction_of(vector: pd.Series) -> pd.Series:
        if vector.empty:
            return pd.Series([], dtype=object)
        # adding 0 turns -0 into 0
        return pd.Series([blake2b(x.tobytes(), digest_size=16).digest() for x in np.round(units(vector), DECIMALS) + 0.0])

    @F.pandas_udf("array<long>")
    def keys_of(vector: pd.Series) -> pd.Series:
        return pd.Series([], dtype=object) if vector.empty else pd.Series(list(curve_keys(units(vector), curves, dimensions, seed)))

    directed = rows.withColumn("direction", direction_of("vector"))
    asked = directed.where("is_query").select("direction", F.col("vec_id").alias("query_id")).distinct()
    single = directed.groupBy("direction", "vec_id").agg(F.first("vector").alias("vector"))
    smallest = single.withColumn("n", F.row_number().over(Window.partitionBy("direction").orderBy("vec_id"))).where(F.col("n") <= k + 1)
    searched = asked.select("direction").distinct().withColumn("is_query", F.lit(True))
    # one vector of each direction asks for all
    smallest = stored(smallest.join(searched, "direction", "left").withColumn("is_query", F.col("is_query").isNotNull() & (F.col("n") == 1)))

    count = smallest.count()
    curves, half = (curves, int(CELLS * share / 2)) if count > FEW else (1, CELLS)
    blocks = min(CELLS, 1 + count // BLOCK_ROWS)
    keyed = smallest.withColumn("keys", keys_of("vector"))
    chosen = keyed.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) < min(1.0, SAMPLE / max(1, count)) * (1 << 40)).select("keys").toPandas()
    ordered = np.sort(np.array(chosen["keys"].tolist(), np.int64).reshape(-1, curves), axis=0)
    cuts = ordered[len(ordered) * np.arange(1, CELLS) // CELLS] if len(ordered) else np.zeros((0, curves), np.int64)

    @F.pandas_udf("array<array<int>>")
    def cells_of(keys: pd.Series, draw: pd.Series) -> pd.Series:
        """On each curve the own cell, and the first and last of the window around it."""
        own = np.array(keys.tolist(), np.int64).reshape(-1, curves)
        found = np.zeros((len(own), curves, 3), np.int32)
        for curve in range(curves):
            low, high = (np.searchsorted(cuts[:, curve], own[:, curve], side=side) for side in ("left", "right"))
            low = np.where(high - low > 1, low, high)  # a key that fills several cells is spread over them
            found[:, curve, 0] = low + draw.to_numpy() % (high - low + 1)
            found[:, curve, 1], found[:, curve, 2] = np.maximum(low - half, 0), np.minimum(high + half, CELLS - 1)
        return pd.Series(found.tolist(), dtype=object)

    @F.pandas_udf("binary")
    def coarse_of(vector: pd.Series) -> pd.Series:
        return pd.Series([], dtype=object) if vector.empty else pd.Series([x.tobytes() for x in coarse(units(vector))])

    draw = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 30))
    placed = keyed.select("vec_id", "direction", "is_query", coarse_of("vector").alias("coarse"), F.posexplode(cells_of("keys", draw)).alias("curve", "at"))
    block_of = lambda cell: F.floor(cell * blocks / CELLS).cast("int")
    asking = placed.where("is_query").select("direction", "coarse", "curve", F.col("at")[1].alias("first"), F.col("at")[2].alias("last"))
    visits = asking.withColumn("block", F.explode(F.sequence(block_of(F.col("first")), block_of(F.col("last")))))
    others = placed.select("vec_id", "coarse", "curve", F.col("at")[0].alias("cell"), block_of(F.col("at")[0]).alias("block"))
    spare = SPARE * (k + 1)
    rough = visits.groupBy("curve", "block").cogroup(others.groupBy("curve", "block"))
    rough = rough.applyInPandas(lambda queries, others: _near(queries, others, spare), "direction binary, vec_id long, rough double")
    rough = rough.groupBy("direction", "vec_id").agg(F.max("rough").alias("rough"))
    first = F.row_number().over(Window.partitionBy("direction").orderBy(F.desc("rough"), "vec_id"))
    rough = rough.withColumn("n", first).where(F.col("n") <= spare).select("direction", "vec_id")
    asked_vectors = smallest.where("is_query").select("direction", F.col("vector").alias("asked"))
    found = rough.join(smallest.select("vec_id", "vector"), "vec_id").join(asked_vectors, "direction")
    found = found.select("direction", "vec_id", F.pandas_udf(cosine, "double")("asked", "vector").alias("score"))
    merged = found.groupBy("direction", "vec_id").agg(F.max("score").alias("score"))
    # rounding makes equal vectors tie
    order = Window.partitionBy("direction").orderBy(F.desc(F.round("score", 12)), "vec_id")
    best = merged.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    lists = best.groupBy("direction").agg(F.array_sort(F.collect_list(F.struct("n", "vec_id", "score"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    ranked = asked.join(lists, "direction").select("query_id", F.posexplode(others).alias("place", "x"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "x.vec_id", "x.score")
