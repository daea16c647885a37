"""Estimated active customers against exact counts."""

import os
from datetime import datetime, timedelta

from conftest import data_root
from tillroll.operators.activity import active_customers, add_daily_customers, distinct_customers
from tillroll.tables import BASKET_SCHEMA, Tables


def files(root):
    return {os.path.join(folder, f): os.path.getmtime(os.path.join(folder, f)) for folder, _, names in os.walk(root) for f in names if "date=" in folder}


def near(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_every_range_is_near_the_exact_count(spark, tmp_dir):
    baskets = Tables(spark, os.path.join(data_root(), "odd")).baskets
    add_daily_customers(spark, baskets.where("date < 20220620"), tmp_dir + "/days")
    before = files(tmp_dir)
    new = add_daily_customers(spark, baskets, tmp_dir + "/days")
    assert min(new) >= 20220620 and before.items() <= files(tmp_dir).items()
    assert add_daily_customers(spark, baskets, tmp_dir + "/days") == []
    rows = baskets.select("date", "customer_id").where("customer_id is not null").collect()
    summaries = spark.read.parquet(tmp_dir + "/days")
    got = active_customers(summaries).collect()
    assert {r.date for r in got} == {d for (d,) in baskets.select("date").distinct().collect()}
    for r in got:
        for days, estimate in zip((1, 7, 30), r[1:]):
            first = int((datetime.strptime(str(r.date), "%Y%m%d") - timedelta(days - 1)).strftime("%Y%m%d"))
            assert near(estimate, len({c for d, c in rows if first <= d <= r.date}))
    assert near(distinct_customers(summaries, 20220505, 20220606).first()[0], len({c for d, c in rows if 20220505 <= d <= 20220606}))


def test_odd_dates_and_days_without_customers(spark, tmp_dir):
    rows = [(20220231, "a", "", "", None), (20220301, None, "", "", None), (20220303, "a", "", "", None)]
    assert add_daily_customers(spark, spark.createDataFrame(rows, BASKET_SCHEMA), tmp_dir + "/days") == [20220301, 20220303]
    got = sorted(tuple(r) for r in active_customers(spark.read.parquet(tmp_dir + "/days")).collect())
    assert got == [(20220301, 0, 0, 0), (20220303, 1, 1, 1)]
