"""Whitening of vectors by principal components that do not depend on rounding or order.

Components are numerically delicate when eigenvalues lie close together or the vectors
lie far from zero. So all sums are whole numbers, and the decomposition starts from the
exact characteristic polynomial of the scatter matrix:

- its coefficients are computed modulo many primes, by reduction to Hessenberg form, and
  put together by the Chinese remainder theorem;
- all roots are real, so the signs of the coefficients, shifted to a point, tell exactly
  how many roots lie above it: bisection isolates each root to any precision;
- inverse iteration with 100 digits gives the vector of each root.

The vectors themselves are only read by tasks; the driver holds one matrix of the
vectors' dimension.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal, localcontext
from math import gcd, log2, prod

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import stored_table

#: Binary places of the eigenvalues, and decimal digits of the arithmetic for their vectors.
ROOT_BITS, DIGITS = 64, 100
#: Scaled components must be smaller to count as numbers.
LARGEST = float(1 << 62)


def whole_gram(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` without any rounding, as Python integers; ``x`` holds whole numbers."""
    rows = (1 << 53) // max(1, int(np.abs(x).max(initial=0))) ** 2
    if rows < 8:  # too large for exact doubles
        large = x.astype(np.int64).astype(object)
        return large.T @ large
    parts = (x[at : at + rows] for at in range(0, len(x), rows))
    return sum((part.T @ part).astype(np.int64).astype(object) for part in parts)


def _matrix(batch: pa.RecordBatch, column: int, size: int, scale: int) -> np.ndarray:
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return np.floor(values.reshape(-1, size) * scale)


def _moments(rows: DataFrame, size: int, scale: int) -> np.ndarray:
    """The exact Gram matrix of the scaled vectors with a last component of 1."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch, 0, size, scale)
                part = whole_gram(np.concatenate([x, np.ones((len(x), 1))], axis=1))
                total = part if total is None else total + part
        if total is not None:
            values = [Decimal(v) for v in total[np.triu_indices(size + 1)]]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values, pa.decimal128(38, 0))], ["place", "value"])

    sums = rows.select("vector").mapInArrow(each, "place int, value decimal(38,0)").groupBy("place").agg(F.sum("value").alias("value"))
    gram = np.zeros((size + 1, size + 1), object)
    values = {r["place"]: int(r["value"]) for r in sums.collect()}  # one number for each pair of dimensions
    for place, (i, j) in enumerate(zip(*np.triu_indices(size + 1))):
        gram[i, j] = gram[j, i] = values[place]
    return gram


def polynomials_modulo(matrices: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Characteristic polynomials, lowest coefficient first, of one matrix for each prime below 2^31."""
    h, count, size = matrices.copy(), len(primes), matrices.shape[1]
    p, each = primes[:, None], np.arange(len(primes))
    for j in range(size - 2):
        pivot = j + 1 + (h[:, j + 1 :, j] != 0).argmax(1)
        h[each, j + 1], h[each, pivot] = h[each, pivot], h[each, j + 1]
        h[each, :, j + 1], h[each, :, pivot] = h[each, :, pivot], h[each, :, j + 1]
        inverse = np.array([pow(int(a), -1, int(q)) if a else 0 for a, q in zip(h[:, j + 1, j], primes)])
        factors = h[:, j + 2 :, j] * inverse[:, None] % p
        h[:, j + 2 :] = (h[:, j + 2 :] - factors[:, :, None] * h[:, j + 1, None, :]) % p[:, :, None]
        h[:, :, j + 1] = (h[:, :, j + 1] + (h[:, :, j + 2 :] * factors[:, None, :] % p[:, :, None]).sum(2)) % p
    found = np.zeros((count, size + 1, size + 1), np.int64)
    found[:, 0, 0] = 1
    chain = np.ones((count, size), np.int64)  # products of the entries below the diagonal
    for m in range(1, size + 1):
        if m > 1:
            chain[:, : m - 1] = chain[:, : m - 1] * h[:, m - 1, m - 2, None] % p
        weights = h[:, : m - 1, m - 1] * chain[:, : m - 1] % p
        lower = (weights[:, :, None] * found[:, : m - 1] % p[:, :, None]).sum(1)
        own = h[:, m - 1, m - 1, None] * found[:, m - 1] % p
        found[:, m] = (np.roll(found[:, m - 1], 1, axis=1) - own - lower) % p
    return found[:, size]


def _primes(bits: float) -> list[int]:
    """The largest primes below 2^31 whose product has more than so many bits."""
    small = [n for n in range(3, 46342, 2) if all(n % k for k in range(3, int(n**0.5) + 1, 2))]
    product, found, n = prod(small), [], (1 << 31) - 1
    while sum(map(log2, found)) <= bits:
        if gcd(n, product) == 1:
            found.append(n)
        n -= 2
    return found


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact polynomial of a matrix of integers with no negative eigenvalue.

    Tasks work on some of the primes each.
    """
    size = len(matrix)
    mean = sum(matrix.diagonal()) // size + 2  # no coefficient exceeds its power, by the inequality of the means
    primes = _primes(size * log2(mean) + 2)

    def each(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for prime in frame["prime"].to_numpy():
                rest = (matrix % int(prime)).astype(np.int64)[None]
                yield pd.DataFrame({"prime": [prime], "rest": [polynomials_modulo(rest, np.array([prime]))[0]]})

    dealt = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(spark.sparkContext.defaultParallelism, "prime")
    rests = dealt.mapInPandas(each, "prime long, rest array<long>").collect()
    modulus = prod(primes)
    parts = [modulus // r["prime"] * pow(modulus // r["prime"], -1, r["prime"]) for r in rests]
    sums = [sum(part * r["rest"][k] for part, r in zip(parts, rests)) % modulus for k in range(size + 1)]
    return [x - modulus if 2 * x > modulus else x for x in sums]


def _roots_above(coefficients: list[int], at: int) -> int:
    """How many roots, all of them real, exceed ``at``: the changes of sign after a shift to it."""
    shifted = list(coefficients)
    for start in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, start - 1, -1):
            shifted[k] += at * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int) -> list[int]:
    """The largest positive roots of a polynomial with real roots, falling, repeated by multiplicity.

    As integers: the roots times 2^ROOT_BITS, rounded up.
    """
    size = len(coefficients) - 1
    scaled = [c << ROOT_BITS * (size - k) for k, c in enumerate(coefficients)]
    top, roots = 1 << (abs(scaled[-2]).bit_length() if size else 0), []  # no root exceeds their sum

    def sign(at: int) -> bool:
        value = 0
        for c in reversed(scaled):
            value = value * at + c
        return value > 0

    for place in range(min(count, _roots_above(scaled, 0))):
        low, high, above_low, above_high = 0, top, size + 1, 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low == place + 1 and above_high == place:  # alone in between
                above = place + (sign(middle) != sign(high))
            else:
                above = _roots_above(scaled, middle)
            if above > place:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        roots.append(high)
    return roots


def null_vectors(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """A unit vector for each eigenvalue, by inverse iteration; those of equal ones are orthogonal."""
    draw, found = np.random.default_rng(1), []
    with localcontext() as context:
        context.prec = DIGITS
        entries = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        for root in roots:
            shifted = entries - np.diag([Decimal(root) / (1 << ROOT_BITS)] * len(matrix))
            vector = np.array([Decimal(int(v)) for v in draw.integers(1, 1000, len(matrix))], object)
            for _ in range(2):
                vector = _solved(shifted, vector)
                for other in found:
                    vector = vector - (vector @ other) * other
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return np.array(found, np.float64).reshape(len(roots), len(matrix))


def _solved(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The solution of ``matrix @ x = right``, by elimination; a pivot of 0 counts as tiny."""
    a, size = np.column_stack([matrix, right]), len(right)
    for j in range(size):
        pivot = j + int(np.argmax(np.abs(a[j:, j])))
        a[[j, pivot]] = a[[pivot, j]]
        a[j, j] = a[j, j] or Decimal(10) ** -DIGITS
        a[j + 1 :, j:] = a[j + 1 :, j:] - np.outer(a[j + 1 :, j] / a[j, j], a[j, j:])
    x = np.zeros(size, object)
    for j in range(size - 1, -1, -1):
        x[j] = (a[j, size] - a[j, j + 1 : size] @ x[j + 1 :]) / a[j, j]
    return x


def _usable(vector: Column, scale: int) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < LARGEST)), F.lit(False)) & (F.size(vector) > 0)


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Vectors turned into uncorrelated components of variance 1, and how well that worked.

    Components of the vectors are first rounded down to multiples of ``1 / scale`` and counted
    in these, so that all sums are exact. Returns a row for each vector and principal component,
    numbered from 1 by falling variance: ``vec_id, component, n`` (number of vectors),
    ``deviation decimal(38,0)`` (sum of squares of n times the vector minus the sum of all,
    exact; null if it has more digits), ``whitened``, ``explained`` (the component's share of
    all variance) and ``identity_error`` (the largest difference between the covariance of
    ``whitened``, as measured, and the identity matrix).

    Vectors that are null or empty, or hold null, non-finite or astronomic components, take no
    part, nor do those whose length is not the most frequent one. Repeated rows and ids count
    as they are. There are fewer components if the vectors span fewer dimensions, and no rows if
    all are equal or the table is empty.
    """
    spark, vector = vectors.sparkSession, F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("vec_id"), vector.alias("vector")).where(_usable(F.col("vector"), scale))
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    kind = rows.schema["vec_id"].dataType.simpleString()
    if lengths is None:
        return spark.createDataFrame([], _columns(kind))
    size = lengths["size"]
    rows = rows.where(F.size("vector") == size)
    gram = _moments(rows, size, scale)
    n, sums = int(gram[size, size]), gram[size, :size]
    scatter = n * gram[:size, :size] - np.outer(sums, sums)
    trace = sum(scatter.diagonal())
    if not trace:
        return spark.createDataFrame([], _columns(kind))
    roots = largest_roots(characteristic_polynomial(spark, scatter), components)
    variances = np.array([root / (1 << ROOT_BITS) / n / n for root in roots])
    turned = (null_vectors(scatter, roots) / np.sqrt(variances)[:, None]).T
    middle = np.array([(2 * s + n) // (2 * n) for s in sums], object)
    rest = sums - n * middle  # what the rounded mean leaves of the sums
    shift = np.array([r / n for r in rest])

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, 1, size, scale) - middle.astype(np.float64)
            whole = x.astype(np.int64)
            if np.abs(x).max(initial=1) * max(np.abs(x).max(initial=1), n) * size >= LARGEST:
                whole = whole.astype(object)
            squares, cross = (whole * whole).sum(1).astype(object), (whole @ rest.astype(whole.dtype)).astype(object)
            exact = n * n * squares - 2 * n * cross + sum(rest * rest)
            deviation = pa.array([Decimal(v) if v < 10**38 else None for v in exact], pa.decimal128(38, 0))
            white = pa.array(list((x - shift) @ turned), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, white], ["vec_id", "deviation", "white"])

    white = stored_table(rows.mapInArrow(each, f"vec_id {kind}, deviation decimal(38,0), white array<double>"))
    pairs = [(i, j) for i in range(len(roots)) for j in range(i + 1)]
    errors = [F.abs(F.covar_pop(F.col("white")[i], F.col("white")[j]) - int(i == j)) for i, j in pairs]
    error = white.agg(F.array_max(F.array(*errors))).first()[0]
    explained = F.array(*[F.lit(root / (1 << ROOT_BITS) / trace) for root in roots])
    return white.select("vec_id", "deviation", F.posexplode("white").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def _columns(kind: str) -> str:
    return f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
