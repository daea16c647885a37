"""Order averages with fractions, large costs and averages equal to the baseline."""

import pytest
from pyspark.errors import PySparkException

from tillroll.operators import scoring
from tillroll.tables import BASKET_SCHEMA, PRODUCT_SCHEMA


def score(spark, costs, orders):
    products = spark.createDataFrame([(f"n{p}", p, cost) for p, cost in costs.items()], PRODUCT_SCHEMA)
    rows = [(20220601, "c", "t", f"o{n}", [(float(a), p) for a, p in items]) for n, items in enumerate(orders)]
    sums = scoring.order_sums(spark.createDataFrame(rows, BASKET_SCHEMA), products)
    baseline = scoring.distinct_mean_baseline(sums).first()[0]
    return baseline, {(r[1], r[2]) for r in scoring.score_orders(sums).collect()}


def test_fractions_of_units_count(spark):
    assert score(spark, {"a": "4", "b": "10"}, [[(0.5, "a"), (1, "b")]]) == (8.0, {(1.0, 0)})


def test_large_costs_count(spark):
    baseline, _ = score(spark, {"a": "2500000000", "b": "10"}, [[(1, "a"), (1, "b")]])
    assert baseline == 1250000005.0


def test_an_average_equal_to_the_baseline_is_not_above_it(spark):
    assert score(spark, {"a": "10", "b": "0"}, [[(1, "a"), (2, "b")]])[1] == {(1.0, 0)}


def test_what_cannot_be_held_exactly_is_an_error(spark):
    for cost, amount in (("1" + "0" * 12, 1), ("5", 0.0001220703125)):
        with pytest.raises(PySparkException, match="cannot be held exactly"):
            score(spark, {"a": cost}, [[(amount, "a")]])
