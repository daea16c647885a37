"""Bounded-error summaries and basket analysis, checked against brute force."""

import hashlib
import itertools
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_root
from tillroll.operators import approx, itemsets, pricing, scoring
from tillroll.operators.reports import product_revenue_ranking
from tillroll.tables import BASKET_SCHEMA, CUSTOMER_SCHEMA, PRODUCT_SCHEMA, Tables

FOLDERS = ["sf0.001", "odd"]


def baskets_of(folder):
    return pq.read_table(os.path.join(data_root(), folder, "baskets.parquet")).to_pylist()


def basket_sets(rows):
    return [sorted({i["product_id"] for i in (r["items"] or []) if i is not None and i["product_id"] is not None}) for r in rows]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_within_bound(spark, folder):
    exact = {}
    for r in baskets_of(folder):
        exact.setdefault(r["date"], set())
        if r["customer_id"] is not None:
            exact[r["date"]].add(r["customer_id"])
    got = approx.approx_distinct_customers_per_day(Tables(spark, os.path.join(data_root(), folder)).baskets).collect()
    assert {r["date"] for r in got} == set(exact)
    for r in got:
        n = len(exact[r["date"]])
        assert abs(r["customers_estimate"] - n) <= max(0.05 * n, 2)


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_average_quantiles_rank_bound(spark, folder):
    t = Tables(spark, os.path.join(data_root(), folder))
    sums = scoring.order_sums(t.baskets, t.products)
    values = sorted(r[0] for r in sums.select(F.col("average_exact").cast("double")).where("average_exact is not null").collect())
    n = len(values)
    got = approx.order_average_quantiles(sums).collect()
    assert [r["quantile"] for r in got] == [0.5, 0.9, 0.99]
    for r in got:
        v = r["value"]
        assert v in values
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        target = r["quantile"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_products_bounds(spark, folder):
    units = {}
    for r in baskets_of(folder):
        for i in r["items"] or []:
            if i is not None and i["product_id"] is not None and i["amount"] is not None:
                units[i["product_id"]] = units.get(i["product_id"], 0.0) + i["amount"]
    total = sum(units.values())
    got = {r["product_id"]: r["units_estimate"] for r in approx.top_products_by_units(Tables(spark, os.path.join(data_root(), folder)).baskets).collect()}
    for p, u in units.items():
        if u >= 0.01 * total:
            assert p in got
    for p, est in got.items():
        assert units[p] >= 0.005 * total
        assert abs(est - units[p]) <= 0.001 * total


def test_frequent_itemsets_match_brute_force(spark):
    folder = "sf0.001"
    sets = basket_sets(baskets_of(folder))
    m = max(2, math.ceil(len(sets) * 0.005))
    counts = {}
    frontier = [()]
    size = 0
    while frontier:
        size += 1
        candidates = set()
        for s in sets:
            for combo in itertools.combinations(s, size):
                if all(combo[:k] + combo[k + 1:] in counts or size == 1 for k in range(size)):
                    candidates.add(combo)
        level = {}
        for s in sets:
            ss = set(s)
            for c in candidates:
                if ss.issuperset(c):
                    level[c] = level.get(c, 0) + 1
        frontier = [c for c, n in level.items() if n >= m]
        for c in frontier:
            counts[c] = level[c]
    want = [(list(c), len(c), n) for c, n in counts.items()]
    got = itemsets.frequent_itemsets(Tables(spark, os.path.join(data_root(), folder)).baskets).collect()
    assert_same_rows(got, want)


def test_frequent_pairs_on_built_rows(spark):
    from tillroll.tables import BASKET_SCHEMA

    rows = [(20220601, "c", "t", "o", [(1.0, p) for p in ps]) for ps in
            [["a", "b", "c"], ["b", "a", "a"], ["a", "c", None], ["d"], [], ["b", "c"]]] + [(20220601, "c", "t", "o", None)]
    got = itemsets.frequent_pairs(spark.createDataFrame(rows, BASKET_SCHEMA)).collect()
    assert_same_rows(got, [("a", "b", 2), ("a", "c", 2), ("b", "c", 2)])


def test_name_key_is_keyed_blake2b(spark):
    # made-up catalogue names, one longer than 64 bytes
    names = ["red mug", "Red mug", "red mug ", "ünïcode lamp", "x" * 65, None]
    df = spark.createDataFrame([(n, "id") for n in names], "product_name string, product_id string")
    got = {r["product_name"]: r["name_key"] for r in pricing.with_name_key(df).collect()}
    for n in names:
        if n is None or len(n.encode()) > 64:
            assert got[n] is None
        else:
            assert got[n] == hashlib.blake2b(b"", key=n.encode(), digest_size=12).hexdigest()
    assert len({got[n] for n in names[:4]}) == 4


def test_revenue_needs_only_customers_with_several_rows(spark):
    baskets = spark.createDataFrame([(20220601, f"c{n}", "t", f"o{n}", [(2.0, "p1")]) for n in range(4)], BASKET_SCHEMA)
    customers = spark.createDataFrame([(f"n{n}", f"c{n % 4}", "Oslo") for n in range(5)], CUSTOMER_SCHEMA)
    products = spark.createDataFrame([("Tea", "p1", "3")], PRODUCT_SCHEMA)
    ranked = product_revenue_ranking(baskets, customers, products, max_broadcast_rows=1)
    assert [tuple(r) for r in ranked.collect()] == [(1, "p1", 30.0, 10.0)]
    grouped = [line for line in ranked._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert not any("product_id" in line and "customer_id" in line for line in grouped)
