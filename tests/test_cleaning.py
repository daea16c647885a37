"""Processed sales lines on small made-up tables, and against a plain count of given ones."""

import os

from conftest import data_root
from tillroll.operators.cleaning import processed_sales
from tillroll.tables import BASKET_SCHEMA, CUSTOMER_SCHEMA, PRODUCT_SCHEMA, Tables

BASKETS = [
    (20220601, "a", "20220601120000", "1", [(9.0, "p")]),
    (20220602, " A", "20220602120000", "1", [(2.0, "P "), None, (2.0, "P ")]),  # replaces the first
    (20220602, " A", "20220602120000", "1", [(2.0, "P "), None, (2.0, "P ")]),  # sent again
    (20220603, "B", None, None, [(1.0, "Q")]),
    (20220603, "B", None, None, [(1.0, "Q")]),
    (20220603, "Z ", None, "2", [(None, "p"), (1.0, None), (1.0, "X")]),
    (20220603, None, None, "3", None),
]
CUSTOMERS = [("n", "a", "x"), ("n", "a", "x"), ("m", "B", None), ("m", "b", None)]
PRODUCTS = [("p", "p", "4"), ("p", "p", "4.0"), ("p", "p", " 6 "), ("p", "p", "n/a"), ("q", "Q", None), ("q", "q", "3")]


def test_small_tables(spark):
    tables = [spark.createDataFrame(*t) for t in ((BASKETS, BASKET_SCHEMA), (CUSTOMERS, CUSTOMER_SCHEMA), (PRODUCTS, PRODUCT_SCHEMA))]
    want = [
        ("1", 20220602, "a", 1, "p", 2.0, 5.0, 10.0),
        ("1", 20220602, "a", 3, "p", 2.0, 5.0, 10.0),
        (None, 20220603, "B", 1, "Q", 1.0, None, None),
        ("2", 20220603, "Z ", 1, "p", None, 5.0, None),
        ("2", 20220603, "Z ", 2, None, 1.0, None, None),
        ("2", 20220603, "Z ", 3, "X", 1.0, None, None),
    ]
    for rows in (1_000_000, 0):  # broadcast and shuffle joins
        assert sorted(map(tuple, processed_sales(*tables, max_broadcast_rows=rows).collect()), key=str) == sorted(want, key=str)


def test_every_order_keeps_its_lines_once(spark):
    t = Tables(spark, os.path.join(data_root(), "odd"))
    got = processed_sales(t.baskets, t.customers, t.products)
    assert got.where("order_number is not null").groupBy("order_number", "line_number").count().where("count > 1").count() == 0


def test_baskets_meet_customers_before_they_become_lines(spark):
    baskets = spark.createDataFrame([(20220601, " C1", "t", "o", [(2.0, "P1"), (1.0, "p2")])], BASKET_SCHEMA)
    customers = spark.createDataFrame([("Ann", "c1", "Oslo")], CUSTOMER_SCHEMA)
    products = spark.createDataFrame([("Tea", "p1", "3")], PRODUCT_SCHEMA)
    sales = processed_sales(baskets, customers, products, max_broadcast_rows=0)
    assert {(r.customer_id, r.product_id, r.total_cost) for r in sales.collect()} == {("c1", "p1", 6.0), ("c1", "p2", None)}
    steps = sales._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert "posexplode" in next(step for step in steps if "posexplode" in step or "Join " in step and "plain_customer" in step)  # the last step comes first
