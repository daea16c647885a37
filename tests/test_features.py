"""Stored weekly snapshots stay as they are; values are compared with SQL elsewhere."""

import datetime as dt
import os

from conftest import data_root
from tillroll.operators.features import add_customer_snapshots
from tillroll.tables import Tables


def rows(spark, root, where="true"):
    return sorted(map(str, spark.read.parquet(root).where(where).collect()))


def test_a_new_week_leaves_stored_ones_unchanged(spark, tmp_dir):
    baskets, root = Tables(spark, os.path.join(data_root(), "odd")).baskets, tmp_dir + "/weeks"
    add_customer_snapshots(spark, baskets.where("date <= 20220615"), root)
    before = rows(spark, root)
    new = add_customer_snapshots(spark, baskets, root)
    assert min(new) == dt.date(2022, 6, 20) and all(day.weekday() == 0 for day in new)
    assert rows(spark, root, "snapshot < '2022-06-20'") == before
    add_customer_snapshots(spark, baskets, tmp_dir + "/once")
    assert rows(spark, tmp_dir + "/once") == rows(spark, root)  # the past looks the same from later on
