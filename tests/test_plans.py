"""Plan shape: pruning, pushdown, no Python in the scoring path, bounded broadcasts."""

import contextlib
import io
import os

import pytest

from conftest import data_root
from tillroll.plans import queries as q


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scoring_prunes_columns_and_pushes_the_date_filter(spark):
    df = q.score_customers(spark, os.path.join(data_root(), "sf0.001"))
    plan = plan_of(df)
    assert "GreaterThanOrEqual(date,20220601)" in plan
    basket_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "items" in line]
    assert basket_schema and all("datetime" not in line for line in basket_schema)
    assert "EvalPython" not in plan
    assert "customers.parquet" not in plan


def test_catalogue_join_is_broadcast(spark):
    df = q.line_cost(spark, os.path.join(data_root(), "sf0.001"))
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan


def test_reports_stay_in_the_jvm(spark):
    for name in ["daily_sales_summary", "customer_order_history", "city_revenue", "product_revenue_ranking"]:
        df = getattr(q, name)(spark, os.path.join(data_root(), "sf0.001"))
        assert "EvalPython" not in plan_of(df), name


def test_raw_baskets_prune_date_folders(spark, tmp_dir):
    from tillroll.operators import scoring
    from tillroll.sources import io as sources
    from tillroll.tables import BASKET_SCHEMA

    rows = [(d, "c", "t", "o", [(1.0, "p")]) for d in (20220530, 20220601, 20220602)]
    root = os.path.join(tmp_dir, "pos")
    sources.write_baskets_json(spark.createDataFrame(rows, BASKET_SCHEMA), root)
    products = spark.createDataFrame([("n", "p", "2")], "product_name string, product_id string, cost string")
    sums = scoring.order_sums(sources.read_baskets_json(spark, root), products, 20220601)
    plan = plan_of(sums)
    scan = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert any("20220601" in line for line in scan)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "items" in line]
    assert schemas and all("datetime" not in line for line in schemas)
    assert sums.count() == 1


def test_name_keys_are_the_only_python_step(spark):
    plan = plan_of(q.surrogate_key(spark, os.path.join(data_root(), "sf0.001")))
    assert plan.count("ArrowEvalPython") >= 1
    assert "BatchEvalPython" not in plan
