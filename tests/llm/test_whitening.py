"""Whitened vectors against a decomposition by numpy, and exact parts against Python integers."""

import numpy as np

from tillroll.llm.whitening import largest_roots, polynomials_modulo, whiten, whole_gram


def test_polynomial_modulo_primes():
    draw = np.random.default_rng(0)
    matrix = draw.integers(-9, 10, (6, 6))
    matrix[2:, 0] = 0  # no pivot in the first column
    primes = np.array([10007, 2147483647])
    found = polynomials_modulo(np.stack([matrix % p for p in primes]), primes)
    want = np.round(np.poly(matrix))[::-1].astype(np.int64)
    assert (found == np.stack([want % p for p in primes])).all()


def test_roots_with_repeats():
    coefficients = np.round(np.poly([0, 2, 5, 5, 9])).astype(int)[::-1].tolist()
    assert [r / 2**64 for r in largest_roots(coefficients, 8)] == [9, 5, 5, 2]


def test_gram_of_large_numbers_is_exact():
    x = np.array([[2.0**40 + 2**10, -3.0], [2.0**41, 7.0]])
    whole = [[int(v) for v in row] for row in x]
    assert whole_gram(x).tolist() == [[sum(r[i] * r[j] for r in whole) for j in range(2)] for i in range(2)]


def test_whitened_like_numpy(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(600, 12)) * np.linspace(3, 1, 12) + 50
    x[:, 11] = x[:, 10]  # one dimension too many
    x[100:300] = x[100]
    rows = [(n, v.tolist(), "made up") for n, v in enumerate(x)]
    odd = [None, [], [1.0] * 11, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1e300] * 12]
    table = spark.createDataFrame(rows + [(-1, v, "odd") for v in odd], "id long, v array<double>, component string").repartition(5)
    got = whiten(table, 12, 1024, "id", "v").toPandas().sort_values(["vec_id", "component"])
    whole = np.floor(x * 1024)
    centred = whole - whole.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 600)
    values, vectors = values[::-1][:11], vectors[:, ::-1][:, :11]
    assert got.vec_id.unique().tolist() == list(range(600)) and len(got) == 600 * 11 and set(got.n) == {600}
    white, want = got.whitened.to_numpy().reshape(600, 11), centred @ vectors / np.sqrt(values)
    assert np.allclose(white * np.sign((white * want).sum(0)), want, atol=1e-8)
    assert np.allclose(got.explained[:11], values / np.trace(centred.T @ centred / 600), rtol=1e-9)
    assert 0 <= got.identity_error.max() < 1e-9
    sums = [sum(int(v) for v in column) for column in whole.T]
    exact = [sum((600 * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in whole]
    assert [int(v) for v in got.deviation[::11]] == exact


def test_nothing_to_whiten(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id long, embedding array<float>")
    assert whiten(table).count() == 0
    assert whiten(table.limit(0)).count() == 0
