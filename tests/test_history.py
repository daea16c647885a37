"""The history of scoring runs equals scoring anew for each day."""

from tillroll.operators.history import order_versions, scoring_history
from tillroll.operators.scoring import distinct_mean_baseline, order_sums, score_orders
from tillroll.tables import BASKET_SCHEMA, PRODUCT_SCHEMA


def one_by_one(baskets, products):
    days = sorted({r["date"] for r in baskets.select("date").collect() if r["date"] >= 20220601})
    before = set()
    for day in days:
        sums = order_sums(baskets.where(f"date <= {day}"), products).cache()
        rows = score_orders(sums).where("special_client = 1 and customer_id is not null").collect()
        special = {r["customer_id"] for r in rows}
        yield day, sums.count(), distinct_mean_baseline(sums).first()[0], len(special), len(special - before), len(before - special)
        before = special


def basket(date, customer, order, *items):
    return date, customer, "t", order, list(items) or None


def test_each_run_equals_scoring_that_day(spark, monkeypatch):
    monkeypatch.setattr("tillroll.operators.history.RUNS_PER_WORD", 2)
    products = spark.createDataFrame([("n", p, c) for p, c in (("a", "10"), ("b", "3"), ("b", "5"), ("d", "40"), ("e", "n/a"))], PRODUCT_SCHEMA)
    baskets = spark.createDataFrame(
        [
            basket(20220531, "x", "0", (1.0, "d")),
            basket(20220601, "x", "1"),
            basket(20220602, "x", "1", (1.0, "a")),
            basket(20220602, "y", "2", (2.0, "b"), (1.0, "a")),
            basket(20220603, "y", "2", (3.0, "d")),
            basket(20220603, "z", None, (3.0, "d")),
            basket(20220604, None, "4", (9.0, "d")),
            basket(20220605, "x", "5", (1.0, "e"), (1.0, None)),
            basket(20220606, "z", "6", (1.0, "d")),
            basket(20220606, "y", "2", (50.0, "b")),
            basket(20220607, "x", "1", (1.0, "d"), (-1.0, "a")),
        ],
        BASKET_SCHEMA,
    )
    found = scoring_history(baskets, order_versions(baskets, products).cache()).orderBy("run_date").collect()
    assert [tuple(r) for r in found] == list(one_by_one(baskets, products))


def test_without_baskets_there_is_no_run(spark):
    baskets, products = spark.createDataFrame([], BASKET_SCHEMA), spark.createDataFrame([], PRODUCT_SCHEMA)
    assert scoring_history(baskets, order_versions(baskets, products)).collect() == []
