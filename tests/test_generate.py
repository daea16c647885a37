"""Synthetic data: repeatable, independent of partitioning, keys resolve, plausible
distributions."""

import contextlib
import io
import statistics

import pytest
from pyspark.sql import functions as F

from tillroll.operators import generate
from tillroll.plans import jobs


def test_customers_unique_and_repeatable(spark):
    a = generate.generate_customers(spark, 2000, seed=7)
    b = generate.generate_customers(spark, 2000, seed=7).repartition(13)
    assert a.select("name").distinct().count() == 2000
    assert a.exceptAll(b).count() == 0
    assert a.where(F.length("customer_id") != 24).count() == 0
    assert a.where(F.col("city").isNull()).count() == 0


def test_products_costs_follow_gamma(spark):
    p = generate.generate_products(spark, 20000, seed=3)
    costs = [r["cost"] for r in p.select("cost").collect()]
    assert abs(statistics.mean(costs) - 30.0) < 0.6
    assert abs(statistics.variance(costs) - 150.0) < 10.0
    assert min(costs) > 0
    forms = p.select(
        F.avg(F.when(F.col("product_name").rlike(r"^\S+ \S+-\S+ "), 1).otherwise(0)).alias("two_adj"),
        F.avg(F.when(F.col("product_name").rlike(r"^\S+-\S+ [a-z]{2}[0-9]{3}$"), 1).otherwise(0)).alias("hyphen"),
    ).collect()[0]
    assert abs(forms["two_adj"] - 0.20) < 0.02
    assert abs(forms["hyphen"] - 0.13) < 0.02


def test_baskets_resolve_and_respect_bounds(spark):
    sizes = jobs.DatasetSizes(customers=50, products=80, baskets=3000, date_min="2022-04-01", date_max="2022-07-01")
    customers, products, baskets = jobs.generate_dataset(spark, sizes, seed=11)
    assert baskets.count() == 3000
    assert baskets.select("order_number").distinct().count() == 3000
    stats = baskets.select(F.min(F.size("items")), F.max(F.size("items")), F.min("date"), F.max("date")).collect()[0]
    assert stats[0] >= 1 and stats[1] <= 10 and stats[2] >= 20220401 and stats[3] <= 20220701
    assert baskets.where(F.substring("datetime", 1, 8).cast("int") != F.col("date")).count() == 0
    assert baskets.join(customers, "customer_id", "left_anti").count() == 0
    purchases = generate.flat_purchases(baskets)
    assert purchases.join(products, "product_id", "left_anti").count() == 0
    amounts = purchases.agg(F.min("amount"), F.max("amount")).collect()[0]
    assert amounts[0] >= 1 and amounts[1] <= 10
    assert purchases.count() == baskets.select(F.sum(F.size("items"))).collect()[0][0]
    again = jobs.generate_dataset(spark, sizes, seed=11)[2]
    assert baskets.exceptAll(again.repartition(7)).count() == 0


def test_baskets_are_generated_without_shuffles_and_python(spark):
    sizes = jobs.DatasetSizes(customers=50, products=80, baskets=100)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.generate_dataset(spark, sizes)[2].explain("formatted")
    baskets, ids = out.getvalue().split("===== Subqueries =====")
    assert "Exchange" not in baskets and "EvalPython" not in baskets
    assert "EvalPython" in ids  # names are hashed once for each customer and product


def test_joined_ids_give_the_same_baskets(spark, monkeypatch):
    sizes = jobs.DatasetSizes(customers=50, products=80, baskets=500)
    listed = jobs.generate_dataset(spark, sizes, seed=5)[2].collect()
    monkeypatch.setattr(generate, "MAX_LISTED_IDS", 10)
    joined = jobs.generate_dataset(spark, sizes, seed=5)[2].collect()
    assert sorted(listed, key=lambda r: r.order_number) == sorted(joined, key=lambda r: r.order_number)


def test_more_baskets_than_order_numbers_are_refused(spark):
    with pytest.raises(ValueError, match="order numbers"):
        generate.generate_baskets(spark, 1, 1, 10**12 + 1)


def test_order_numbers_carry_a_valid_check_digit(spark):
    df = spark.range(1).select(generate.ean13(F.lit("400638133393")).alias("ean"))
    assert df.collect()[0]["ean"] == "4006381333931"
