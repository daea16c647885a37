"""Shopping sessions from the stream equal those of stored baskets, in whatever order baskets come."""

import os

from compare import assert_same_rows
from conftest import data_root
from tillroll import streaming
from tillroll.operators.sessions import basket_sessions
from tillroll.sources import io
from tillroll.tables import BASKET_SCHEMA, Tables


def basket(customer, moment, amount=1.0, date=20220601):
    return (date, customer, moment, f"{customer}{moment}", [(amount, "p")])


def test_gap_midnight_and_repeats(spark):
    rows = [
        basket("a", "20220601233000"), basket("a", "20220602013000", 2.0), basket("a", "20220602033001"),
        basket("a", "20220602013000", 2.0),  # a resend
        basket("a", "20220602013000", 4.0, date=20220603), basket("b", "20220601233000"),
        basket("b", "no time"), basket(None, "20220601233000"), (20220601, "c", "20220601000000", "1", None),
    ]
    got = basket_sessions(spark.createDataFrame(rows, BASKET_SCHEMA)).collect()
    assert_same_rows(got, [
        ("a", "20220601233000", "20220602013000", 3, 7.0), ("a", "20220602033001", "20220602033001", 1, 1.0),
        ("b", "20220601233000", "20220601233000", 1, 1.0), ("c", "20220601000000", "20220601000000", 1, 0.0),
    ])


def test_stream_gives_the_same_sessions_across_a_restart(spark, tmp_dir):
    baskets = Tables(spark, os.path.join(data_root(), "odd")).baskets
    for part in ("date % 2 = 1", "date % 2 = 0"):  # every second day comes late
        io.write_baskets_json(baskets.where(part), f"{tmp_dir}/pos", mode="append")
        stream = streaming.basket_stream(spark, f"{tmp_dir}/pos", 30)
        streaming.start_sessions(stream, f"{tmp_dir}/sessions", f"{tmp_dir}/checkpoint").awaitTermination()
    got = streaming.session_table(spark, f"{tmp_dir}/sessions").read().drop("bucket")
    assert_same_rows(got.select("customer_id", "session_start", "session_end", "baskets", "units").collect(), basket_sessions(baskets).collect())


def test_stream_remembers_only_baskets_that_count(spark, tmp_dir):
    rows = [
        basket("a", "20220601100000", 0.0), basket("a", "20220601100000", -0.0), basket("a", "20220601110000", -0.0),
        basket("a", "20220601110000", -0.0), basket("a", "no time"), basket("a", None), basket(None, "20220601100000"),
        (20220601, "b", "20220601100000", None, None), (20220601, "b", "20220601100000", None, []),
        (20220601, "b", "20220601100000", None, [None, (None, "p"), (2.5, None), (0.0, None)]),
    ]
    baskets = spark.createDataFrame(rows, BASKET_SCHEMA)
    io.write_baskets_json(baskets, f"{tmp_dir}/pos")
    query = streaming.start_sessions(streaming.basket_stream(spark, f"{tmp_dir}/pos"), f"{tmp_dir}/sessions", f"{tmp_dir}/checkpoint")
    query.awaitTermination()
    got = streaming.session_table(spark, f"{tmp_dir}/sessions").read().select("customer_id", "session_start", "session_end", "baskets", "units").collect()
    assert_same_rows(got, basket_sessions(baskets).collect())
    assert_same_rows(got, [("a", "20220601100000", "20220601110000", 2, 0.0), ("b", "20220601100000", "20220601100000", 3, 2.5)])
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 5
