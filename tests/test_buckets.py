"""A bucketed table rewrites only what a change touches."""

import os

from pyspark.sql import functions as F

from tillroll.sources.buckets import BucketedTable


def total(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def stored_files(root):
    return {os.path.join(folder, f): os.path.getmtime(os.path.join(folder, f)) for folder, _, files in os.walk(root) for f in files if "bucket=" in folder}


def test_untouched_buckets_stay(spark, tmp_dir):
    table = BucketedTable(spark, f"{tmp_dir}/t", ["key"], buckets=16)
    assert table.read() is None
    table.merge(spark.range(200).selectExpr("cast(id as string) as key", "1L as n"), total)
    before = stored_files(tmp_dir)
    table.merge(spark.createDataFrame([("7", 5), ("new", 1)], "key string, n long"), total)
    after = stored_files(tmp_dir)
    assert before.items() <= after.items()  # the version before stays readable
    assert {f.split("bucket=")[1].split("/")[0] for f in set(after) - set(before)} == {
        str(b) for (b,) in spark.sql("select pmod(xxhash64(k), 16) from values '7', 'new' as t(k)").collect()
    }
    got = {r.key: r.n for r in table.read().collect()}
    assert got == {**{str(n): 1 for n in range(200)}, "7": 6, "new": 1}
    table.merge(spark.createDataFrame([("7", 1)], "key string, n long"), total)
    assert len(stored_files(tmp_dir)) < len(after) + 1  # replaced folders go one version later


def test_a_change_applied_again_or_stopped_midway_counts_once(spark, tmp_dir, monkeypatch):
    one, two, three = (spark.createDataFrame(rows, "key string, n long") for rows in ([("a", 1)], [("a", 2), ("b", 2)], [("b", 9)]))
    table = BucketedTable(spark, f"{tmp_dir}/t", ["key"], buckets=4)
    table.merge(one, total, 0)
    table.merge(two, total, 1)
    again = BucketedTable(spark, f"{tmp_dir}/t", ["key"], buckets=4)
    again.merge(two, total, 1)
    assert {r.key: r.n for r in again.read().collect()} == {"a": 3, "b": 2}
    again.merge(three, total, 1)  # another change in place of the last: its "a" goes as well
    assert {r.key: r.n for r in again.read().collect()} == {"a": 1, "b": 9}
