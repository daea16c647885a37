"""Buying sequences against a search that follows every customer."""

import os
import re
from collections import defaultdict

import pytest

from conftest import data_root
from tillroll.operators import sequences
from tillroll.operators.sequences import buying_sequences
from tillroll.session import stored
from tillroll.tables import BASKET_SCHEMA, Tables


def followed(rows, share):
    visits = defaultdict(lambda: defaultdict(set))
    for row in rows:
        if row["customer_id"] is not None and re.fullmatch(r"[0-9]{14}", row["datetime"] or ""):
            visits[row["customer_id"]][row["datetime"]] |= {i["product_id"] for i in row["items"] or [] if i and i["product_id"] is not None}
    customers = [[day for _, day in sorted(days.items()) if day] for days in visits.values()]
    customers = [days for days in customers if days]
    least, found = max(2, -(-len(customers) * share // 100)), {}
    products = sorted({p for days in customers for day in days for p in day})

    def supports(days, sequence):
        at = 0
        for product in sequence:
            while at < len(days) and product not in days[at]:
                at += 1
            at += 1
        return at <= len(days)

    frequent = [(p,) for p in products if sum(supports(days, (p,)) for days in customers) >= least]
    level = frequent
    while level:
        longer = [(s + p, sum(supports(days, s + p) for days in customers)) for s in level for p in frequent]
        found.update({s: n for s, n in longer if n >= least})
        level = [s for s, n in longer if n >= least]
    return found


@pytest.mark.parametrize("folder,share", [("sf0.001", 10), ("odd", 12)])
def test_equals_a_search_by_customer(spark, folder, share):
    baskets = Tables(spark, os.path.join(data_root(), folder)).baskets
    got = {tuple(r.products): r.customers for r in buying_sequences(baskets, share / 100).collect()}
    assert got == followed(baskets.collect(), share) and got


def test_repeats_long_sequences_and_few_customers(spark):
    rows = [(20220601, c, f"2022060{n}000000", "o", [(1.0, p)]) for c in "ab" for n, p in enumerate("xyxz", 1)]
    rows += [(20220601, None, "20220601000000", "o", [(1.0, "x")]), (20220601, "d", "20220601000000", "o", [])] + rows[:3]
    got = {"".join(r.products): r.customers for r in buying_sequences(spark.createDataFrame(rows, BASKET_SCHEMA)).collect()}
    assert got == dict.fromkeys(["xy", "xx", "xz", "yx", "yz", "xyx", "xyz", "xxz", "yxz", "xyxz"], 2)
    assert buying_sequences(spark.createDataFrame([], BASKET_SCHEMA)).count() == 0


def test_rare_products_are_left_out_before_rows_are_gathered(spark, monkeypatch):
    rows = [(20220601, c, f"2022060{n}000000", "o", [(1.0, p), (1.0, f"rare {c}{n}")]) for c in "abc" for n, p in enumerate("xy", 1)]
    rows += [(20220601, "a", f"202206{n}000000", "o", [(1.0, "often"), None, (1.0, None)]) for n in range(10, 20)]  # by one customer
    gathered = []
    monkeypatch.setattr(sequences, "stored", lambda df: gathered.append(stored(df)) or gathered[-1])
    baskets = spark.createDataFrame(rows + rows[-2:], BASKET_SCHEMA)
    for most in (sequences.BROADCAST_MAX_FREQUENT, 0):
        monkeypatch.setattr(sequences, "BROADCAST_MAX_FREQUENT", most)
        gathered.clear()
        assert [(r.products, r.customers) for r in buying_sequences(baskets).collect()] == [(["x", "y"], 3)]
        products = {r["product"] for df in gathered if "times" in df.columns for r in df.collect()}
        assert products == {"x", "y", "often"} or most == 0
