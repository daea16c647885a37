"""Scoring on a small hand-computed example and variants of it.

Customers c1..c3, four catalogue rows, eight baskets around the 20220601 bound. The
order averages are 20, 20, 50, 5 and 25, so the baseline - the mean of the distinct
averages - is 25, not the plain mean 24.
"""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tillroll.operators import lines, pricing, scoring
from tillroll.tables import BASKET_SCHEMA, CUSTOMER_SCHEMA, PRODUCT_SCHEMA

CUSTOMERS = [("Ann", "c1", "Porto"), ("Bo", "c2", "Graz"), ("Cy", "c3", "Turku")]
PRODUCTS = [
    ("red mug", "p1", "10.0"),
    ("tall-lamp", "p2", "30.0"),
    ("big old-desk", "p3", "50.0"),
    ("flat tray", "p4", "30.5"),
]


def item(p, a):
    return (float(a), p)


BASKETS = [
    (20220531, "c1", "20220531000000", "o0", [item("p3", 9)]),
    (20220601, "c1", "20220601000000", "o1", [item("p1", 1), item("p2", 1)]),
    (20220602, "c1", "20220602000000", "o2", [item("p1", 2), item("p2", 2)]),
    (20220603, "c1", "20220603000000", "o3", [item("p3", 2)]),
    (20220603, "c2", "20220603000000", "o4", [item("p1", 1), item("p1", 1), item("p9", 2)]),
    (20220604, "c9", "20220604000000", "o5", [item("p1", 1), item("p2", 3)]),
    (20220605, "c2", "20220605000000", "o6", []),
    (20220605, "c2", "20220605000000", "o7", None),
]

EXPECTED = [("c1", 0.8, 0), ("c1", 2.0, 1), ("c2", 0.2, 0), ("c9", 1.0, 0)]


def frames(spark, baskets=BASKETS, customers=CUSTOMERS, products=PRODUCTS):
    return (
        spark.createDataFrame(baskets, BASKET_SCHEMA),
        spark.createDataFrame(customers, CUSTOMER_SCHEMA),
        spark.createDataFrame(products, PRODUCT_SCHEMA),
    )


def baseline_of(spark, b, p):
    return scoring.distinct_mean_baseline(scoring.order_sums(b, p)).collect()[0]["baseline"]


def test_counts_along_the_pipeline(spark):
    b, c, p = frames(spark)
    since = lines.filter_since(b)
    assert since.count() == 7
    flat = lines.flatten_baskets(since)
    assert flat.count() == 10
    assert scoring.order_totals(b, c, p).count() == 5


def test_baseline_is_mean_of_distinct_averages(spark):
    b, _, p = frames(spark)
    assert baseline_of(spark, b, p) == pytest.approx(25.0)


def test_scored_list(spark):
    b, _, p = frames(spark)
    assert_same_rows(scoring.score_customers(b, p).collect(), EXPECTED)


def test_order_totals_values(spark):
    b, c, p = frames(spark)
    got = scoring.order_totals(b, c, p).collect()
    want = [
        ("c1", "o1", 40.0, 2.0, 20.0),
        ("c1", "o2", 80.0, 4.0, 20.0),
        ("c1", "o3", 100.0, 2.0, 50.0),
        ("c2", "o4", 20.0, 4.0, 5.0),
        ("c9", "o5", 100.0, 4.0, 25.0),
    ]
    assert_same_rows(got, want)


def test_price_bands(spark):
    _, _, p = frames(spark)
    got = pricing.price_band_summary(pricing.flag_high_price(p, 30.0)).collect()
    assert_same_rows(got, [(0, 2, 40.0), (1, 2, 80.5)])


def test_duplicate_catalogue_id_multiplies_lines(spark):
    b, c, p = frames(spark, products=PRODUCTS + [("red mug", "p1", "20.0")])
    priced = lines.priced_lines(b, c, p, 20220601)
    assert priced.count() == 15
    totals = scoring.order_totals(b, c, p).collect()
    averages = sorted(r["order_average"] for r in totals)
    assert averages == pytest.approx([10.0, 20.0, 20.0, 24.0, 50.0])
    assert baseline_of(spark, b, p) == pytest.approx(26.0)


def test_unpriced_order_gets_null_score(spark):
    b, _, p = frames(spark, baskets=BASKETS + [(20220606, "c2", "20220606000000", "o8", [item("p9", 1)])])
    assert baseline_of(spark, b, p) == pytest.approx(25.0)
    assert_same_rows(scoring.score_customers(b, p).collect(), EXPECTED + [("c2", None, 0)])


def test_zero_quantity_order_gets_null_score(spark):
    extra = (20220606, "c2", "20220606000000", "o8", [item("p1", 1), item("p2", -1)])
    b, _, p = frames(spark, baskets=BASKETS + [extra])
    assert_same_rows(scoring.score_customers(b, p).collect(), EXPECTED + [("c2", None, 0)])


def test_null_customer_counts_in_baseline(spark):
    extra = (20220606, None, "20220606000000", "o8", [item("p2", 1)])
    b, _, p = frames(spark, baskets=BASKETS + [extra])
    assert baseline_of(spark, b, p) == pytest.approx(26.0)
    got = scoring.score_customers(b, p).collect()
    want = [("c1", 20 / 26, 0), ("c1", 50 / 26, 1), ("c2", 5 / 26, 0), ("c9", 25 / 26, 0), (None, None, 0)]
    assert_same_rows(got, want)


def test_null_order_number_counts_in_baseline(spark):
    extra = (20220606, "c2", "20220606000000", None, [item("p2", 1)])
    b, _, p = frames(spark, baskets=BASKETS + [extra])
    assert baseline_of(spark, b, p) == pytest.approx(26.0)
    rows = scoring.score_customers(b, p).collect()
    assert ("c2", None, 0) in [tuple(r) for r in rows]


def test_refiled_order_merges_across_dates(spark):
    extra = (20220607, "c1", "20220607000000", "o3", [item("p1", 2)])
    b, c, p = frames(spark, baskets=BASKETS + [extra])
    totals = {r["order_number"]: r["order_average"] for r in scoring.order_totals(b, c, p).collect()}
    assert totals["o3"] == pytest.approx(30.0)
    assert baseline_of(spark, b, p) == pytest.approx(20.0)


def test_cost_that_is_not_a_number(spark):
    b, c, p = frames(spark, products=PRODUCTS + [("odd thing", "p5", "abc")])
    flagged = {r["product_name"]: r["high_price"] for r in pricing.flag_high_price(p).collect()}
    assert flagged["odd thing"] == 0
    bands = {r["high_price"]: (r["product_count"], r["cost_sum"]) for r in pricing.price_band_summary(pricing.flag_high_price(p)).collect()}
    assert bands[0] == (3, pytest.approx(40.0))
    extra = (20220606, "c3", "20220606000000", "o9", [item("p5", 1)])
    b2, _, _ = frames(spark, baskets=BASKETS + [extra])
    priced = lines.priced_lines(b2, c, p, 20220601).where(F.col("product_id") == "p5").collect()
    assert priced[0]["total_cost"] is None


def test_bound_after_every_date_gives_no_rows(spark):
    b, _, p = frames(spark)
    out = scoring.score_customers(b, p, 20300101)
    assert out.count() == 0
    assert out.columns == ["customer_id", "client_specialness_score", "special_client"]


def test_averages_equal_in_exact_arithmetic_count_once(spark):
    # (0.1 + 0.2) / 2 is 0.15000000000000002 in doubles but exactly 0.15, the
    # average of an order of one 0.15 item; the two orders share one average.
    products = [("a", "pa", "0.1"), ("b", "pb", "0.2"), ("e", "pe", "0.15"), ("d", "pd", "0.9")]
    baskets = [
        (20220601, "x", "20220601000000", "o1", [item("pa", 1), item("pb", 1)]),
        (20220601, "x", "20220601000000", "o2", [item("pe", 1)]),
        (20220601, "y", "20220601000000", "o3", [item("pd", 1)]),
    ]
    b, _, p = frames(spark, baskets=baskets, products=products)
    assert baseline_of(spark, b, p) == pytest.approx((0.15 + 0.9) / 2)
    rows = scoring.score_customers(b, p).where(F.col("customer_id") == "x").collect()
    assert len(rows) == 1


def test_missing_columns_raise_before_running(spark):
    b, c, p = frames(spark)
    with pytest.raises(ValueError):
        lines.enrich_lines(lines.flatten_baskets(b).drop("customer_id"), c, p)
    with pytest.raises(ValueError):
        lines.with_line_cost(spark.createDataFrame([(1.0,)], "amount float"))
    with pytest.raises(ValueError):
        lines.with_line_cost(spark.createDataFrame([("1.0",)], "cost string"))
