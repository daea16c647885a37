"""Validation of the datetime and day text encodings."""

import datetime as dt

from tillroll.functions.times import iso_day, purchase_day, purchase_hour, valid_datetime

CASES = [
    ("20220601123456", True, dt.date(2022, 6, 1), 12),
    ("20240229000000", True, dt.date(2024, 2, 29), 0),
    ("20230229000000", False, None, None),
    ("20220601240000", False, None, None),
    ("20220601126000", False, None, None),
    ("20220601123460", False, None, None),
    ("2022060112345", False, None, None),
    ("202206011234567", False, None, None),
    (" 20220601123456", False, None, None),
    ("2022-06-01 12:34:56", False, None, None),
    ("", False, None, None),
    (None, False, None, None),
    ("00000101000000", False, None, None),
]


def test_datetime_validation(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    got = df.select("t", valid_datetime("t"), purchase_day("t"), purchase_hour("t")).collect()
    assert [tuple(r) for r in got] == [tuple(c) for c in CASES]


def test_iso_day(spark):
    rows = [("2022-06-01", dt.date(2022, 6, 1)), ("2022/06/01", None), ("2022-02-30", None),
            ("2022-6-1", None), (" 2022-06-01", None), (None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "t string")
    assert [tuple(r) for r in df.select("t", iso_day("t")).collect()] == rows
