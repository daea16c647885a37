"""Predictions rest on the past only and are about as good as they claim."""

import os
from collections import Counter, defaultdict
from itertools import permutations

import pandas as pd
from conftest import data_root

from tillroll.operators.predictions import recommend_products, return_probabilities
from tillroll.tables import BASKET_SCHEMA, Tables

CUTOFF = 20220601


def test_return_probabilities(spark):
    baskets = Tables(spark, os.path.join(data_root(), "sf0.01")).baskets
    found = return_probabilities(baskets, CUTOFF).toPandas().set_index("customer_id")
    assert found.index.is_unique and found["probability"].between(0, 1).all()
    assert abs(found["probability"].mean() - found["returned"].mean()) < 0.1
    counts = baskets.where(f"customer_id is not null and date < {CUTOFF}").groupBy("customer_id").count().toPandas()
    counts = counts.set_index("customer_id")["count"].reindex(found.index)
    assert counts.notna().all()

    def ranking(score: pd.Series) -> float:
        ranks, came = score.rank(), found["returned"] == 1
        return (ranks[came].sum() - came.sum() * (came.sum() + 1) / 2) / (came.sum() * (~came).sum())

    assert ranking(found["probability"]) > ranking(counts) - 0.02
    alone = return_probabilities(baskets.where(f"date < {CUTOFF}"), CUTOFF).toPandas().set_index("customer_id")
    assert (alone["probability"].reindex(found.index) - found["probability"]).abs().max() < 1e-9


def test_recommended_products(spark):
    baskets = Tables(spark, os.path.join(data_root(), "sf0.01")).baskets
    past, later, popular = defaultdict(set), defaultdict(set), Counter()
    for date, customer, _, _, items in baskets.collect():
        products = {i["product_id"] for i in items or [] if i and i["product_id"] is not None}
        if date < CUTOFF:
            popular.update(products)
        if customer is not None and products:
            (past if date < CUTOFF else later)[customer] |= products
    found = defaultdict(list)
    for customer, rank, product in recommend_products(baskets, CUTOFF).orderBy("customer_id", "rank").collect():
        found[customer].append(product)
        assert rank == len(found[customer])
    order = [p for p, _ in sorted(popular.items(), key=lambda x: (-x[1], x[0]))]
    hits = usual = 0
    assert found.keys() == {c for c, own in past.items() if len(own) < len(order)}
    for customer, products in found.items():
        assert len(set(products)) == min(5, len(order) - len(past[customer]))
        assert not past[customer] & set(products) and popular.keys() >= set(products)
        hits += bool(later[customer] & set(products))
        usual += bool(later[customer] & set([p for p in order if p not in past[customer]][:5]))
    assert hits >= 0.8 * usual


def test_without_baskets_nothing_is_predicted(spark):
    none = spark.createDataFrame([], BASKET_SCHEMA)
    assert return_probabilities(none).collect() == recommend_products(none).collect() == []


def test_recommendations_do_not_depend_on_the_join(spark, monkeypatch):
    baskets = Tables(spark, os.path.join(data_root(), "sf0.001")).baskets
    broadcast = sorted(recommend_products(baskets, CUTOFF).collect())
    monkeypatch.setattr("tillroll.operators.predictions.BROADCAST_MAX_ROWS", 0)
    assert broadcast and sorted(recommend_products(baskets, CUTOFF).collect()) == broadcast


def test_recommendations_have_the_best_scores_of_all_products(spark):
    baskets = Tables(spark, os.path.join(data_root(), "sf0.001")).baskets
    total, sold, together, own = 0, Counter(), defaultdict(Counter), defaultdict(set)
    for row in baskets.where(f"date < {CUTOFF}").collect():
        products = {i["product_id"] for i in row["items"] or [] if i and i["product_id"] is not None}
        total += 1
        sold.update(products)
        for a, b in permutations(products, 2):
            together[a][b] += 1
        if row["customer_id"] is not None and products:
            own[row["customer_id"]] |= products
    want = set()
    for customer, products in own.items():
        score = {p: n / total for p, n in sold.items()}
        for a in products:
            for b, n in together[a].items():
                score[b] = max(score[b], (n + 100 * sold[b] / total) / (sold[a] + 100))
        best = sorted(score.keys() - products, key=lambda p: (-score[p], p))[:5]
        want |= {(customer, rank, p) for rank, p in enumerate(best, 1)}
    assert set(map(tuple, recommend_products(baskets, CUTOFF).collect())) == want


def test_no_row_holds_all_partners_of_a_product(spark, monkeypatch):
    monkeypatch.setattr("tillroll.operators.predictions.BROADCAST_MAX_ROWS", 0)
    rows = [(20220501, f"c{n % 9}", "t", f"o{n}", [(1.0, "bread"), (1.0, f"p{n % 40}")]) for n in range(80)]
    found = recommend_products(spark.createDataFrame(rows, BASKET_SCHEMA), CUTOFF)
    assert "collect_list(struct" not in found._jdf.queryExecution().toString()
    assert found.count() == 45
