"""Streaming jobs over basket files that arrive in two parts, with a restart between.

Each stream's final table must equal the batch result over all rows.
"""

import os

from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_root
from tillroll import streaming
from tillroll.operators import quality, scoring, upsert
from tillroll.sources import io
from tillroll.sources.buckets import BucketedTable
from tillroll.tables import BASKET_SCHEMA, Tables


def feed_in_two_parts(spark, baskets, base, start):
    middle = 20220601
    for part in (baskets.where(F.col("date") < middle), baskets.where(F.col("date") >= middle)):
        io.write_baskets_json(part, os.path.join(base, "pos"), mode="append")
        query = start(streaming.basket_stream(spark, os.path.join(base, "pos"), 16))
        query.awaitTermination()
        assert query.exception() is None


def test_scoring_stream_equals_batch(spark, tmp_dir):
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    feed_in_two_parts(spark, t.baskets, tmp_dir, lambda s: streaming.start_customer_scoring(
        s, t.products, os.path.join(tmp_dir, "table"), os.path.join(tmp_dir, "ckpt")))
    got = streaming.published(spark, os.path.join(tmp_dir, "table"), "list").collect()
    assert_same_rows(got, scoring.score_customers(t.baskets, t.products).collect())


def test_dedup_stream_passes_each_content_once(spark, tmp_dir):
    t = Tables(spark, os.path.join(data_root(), "odd"))
    feed_in_two_parts(spark, t.baskets, tmp_dir, lambda s: streaming.start_basket_dedup(
        s, os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")))
    got = spark.read.parquet(os.path.join(tmp_dir, "out"))
    assert_same_rows(got.collect(), quality.dedupe_baskets(t.baskets).collect())


def test_upsert_stream_equals_one_pass(spark, tmp_dir):
    t = Tables(spark, os.path.join(data_root(), "odd"))
    feed_in_two_parts(spark, t.baskets, tmp_dir, lambda s: streaming.start_order_upsert(
        s, os.path.join(tmp_dir, "table"), os.path.join(tmp_dir, "ckpt")))
    got = streaming.published(spark, os.path.join(tmp_dir, "table"), "orders")
    want = upsert.upsert_orders(t.baskets)
    assert got.count() == want.count()
    assert got.select("order_number", "versions").exceptAll(want.select("order_number", "versions")).count() == 0


def test_sales_stream_drops_late_rows_and_finalises_days(spark, tmp_dir):
    # Made-up rows: one on-time, one 3 days late (counts), one 4 days late (dropped).
    from tillroll.tables import BASKET_SCHEMA

    rows = [
        (20220601, "c", "20220601120000", "1", [(2.0, "p")]),
        (20220604, "c", "20220601090000", "2", [(1.0, "p")]),
        (20220605, "c", "20220601090000", "3", [(5.0, "p")]),
        (20220610, "c", "20220610090000", "4", [(1.0, "p")]),
    ]
    customers = spark.createDataFrame([("n", "c", "x")], "name string, customer_id string, city string")
    products = spark.createDataFrame([("p", "p", "2.5")], "product_name string, product_id string, cost string")
    for row in rows:  # one write per filing date, so files arrive in date order
        io.write_baskets_json(spark.createDataFrame([row], BASKET_SCHEMA), os.path.join(tmp_dir, "pos"), mode="append")
    q = streaming.start_daily_sales(
        streaming.basket_stream(spark, os.path.join(tmp_dir, "pos"), 1), os.path.join(tmp_dir, "pos"), customers, products,
        os.path.join(tmp_dir, "table"), os.path.join(tmp_dir, "ckpt"),
    )
    q.awaitTermination()
    days = streaming.daily_sales_days(spark, os.path.join(tmp_dir, "table")).collect()
    import datetime as dt
    assert_same_rows(days, [(dt.date(2022, 6, 1), 2, 3.0, 7.5), (dt.date(2022, 6, 10), 1, 1.0, 2.5)])
    final = spark.read.parquet(os.path.join(tmp_dir, "table", "final")).select("event_day").collect()
    assert [r["event_day"] for r in final] == [dt.date(2022, 6, 1)]


def test_final_days_are_complete_when_files_arrive_out_of_order(spark, tmp_dir):
    # Made-up rows, from four writers that each file every date.
    from tillroll.tables import BASKET_SCHEMA

    customers = spark.createDataFrame([("n", "c", "x")], "name string, customer_id string, city string")
    products = spark.createDataFrame([("p", "p", "2.5")], "product_name string, product_id string, cost string")
    pos, table = os.path.join(tmp_dir, "pos"), os.path.join(tmp_dir, "table")
    for writer in range(4):
        rows = [(20220600 + d, "c", f"202206{d:02d}120000", f"{writer}{d}", [(1.0, "p")]) for d in range(1, 9)]
        spark.createDataFrame(rows, BASKET_SCHEMA).coalesce(1).write.mode("append").partitionBy("date").json(pos)
    streaming.start_daily_sales(
        streaming.basket_stream(spark, pos, 5), pos, customers, products, table, os.path.join(tmp_dir, "ckpt")
    ).awaitTermination()
    final = spark.read.parquet(os.path.join(table, "final")).orderBy("event_day").collect()
    assert [(r["event_day"].day, r["baskets"]) for r in final] == [(d, 4) for d in range(1, 5)]


def test_the_order_stream_keeps_digests_of_old_records_only(spark, tmp_dir):
    for day, customer in ((20220601, "c"), (20220602, "d")):
        baskets = spark.createDataFrame([(day, customer, "t", "o1", [])], BASKET_SCHEMA)
        io.write_baskets_json(baskets, f"{tmp_dir}/pos", "append")
        stream = streaming.basket_stream(spark, f"{tmp_dir}/pos")
        streaming.start_order_upsert(stream, f"{tmp_dir}/table", f"{tmp_dir}/checkpoint").awaitTermination()
    assert [(r.customer_id, r.versions) for r in streaming.published(spark, f"{tmp_dir}/table", "orders").collect()] == [("d", 2)]
    assert BucketedTable(spark, f"{tmp_dir}/table/contents", ["order_number"]).read().columns == ["order_number", "digest"]
