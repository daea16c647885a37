"""Round trips through the raw file formats, stored tables and reader options."""

import os

import pytest
from pyspark.sql.utils import AnalysisException

from compare import assert_same_rows
from tillroll.plans import jobs
from tillroll.sources import io
from tillroll.tables import BASKET_SCHEMA, CUSTOMER_SCHEMA, PRODUCT_SCHEMA

# Made-up customer rows with awkward text for the CSV round trip.
ODD_CUSTOMERS = [
    ('Smith, "Jo"', "c1", " leading"),
    ("O'Neil", "c2", "trailing "),
    ("line\nbreak", "c3", ""),
    ("", None, None),
    ("Łukasz Żółć", "c4", "Kraków"),
    ("Łukasz Żółć", "c4", "Kraków"),
]


def test_customers_csv_round_trip(spark, tmp_dir):
    df = spark.createDataFrame(ODD_CUSTOMERS, CUSTOMER_SCHEMA)
    path = os.path.join(tmp_dir, "customers.csv")
    io.write_dimension_csv(df, path)
    back = io.read_customers_csv(spark, path)
    assert_same_rows(back.collect(), ODD_CUSTOMERS)
    header_only = io.read_dimension_csv(spark, path)
    assert header_only.columns == ["name", "customer_id", "city"]
    assert_same_rows(header_only.collect(), ODD_CUSTOMERS)


def test_products_csv_keeps_cost_text(spark, tmp_dir):
    rows = [("a", "p1", "26,05"), ("b", "p1", " 1.50 "), ("c", "p2", None), ("d", "p3", "")]
    path = os.path.join(tmp_dir, "products.csv")
    io.write_dimension_csv(spark.createDataFrame(rows, PRODUCT_SCHEMA), path)
    assert_same_rows(io.read_products_csv(spark, path).collect(), rows)


def test_baskets_json_round_trip_by_date_folder(spark, tmp_dir):
    rows = [
        (20220601, "c1", "20220601101010", "1234567890123", [(1.0, "p"), None, (None, "q"), (2.0, None)]),
        (20220601, "c1", "20220601101010", "1234567890123", [(1.0, "p"), None, (None, "q"), (2.0, None)]),
        (20220602, None, None, None, None),
        (20220602, " C2", "", "x", []),
        (20220603, "ü", "2022-06-03 10:00:00", "y", [(-1.0, "P")]),
    ]
    root = os.path.join(tmp_dir, "pos")
    io.write_baskets_json(spark.createDataFrame(rows, BASKET_SCHEMA), root)
    folders = sorted(f for f in os.listdir(root) if f.startswith("date="))
    assert folders == ["date=20220601", "date=20220602", "date=20220603"]
    one = [f for f in os.listdir(os.path.join(root, "date=20220601")) if f.endswith(".json")][0]
    assert '"date"' not in open(os.path.join(root, "date=20220601", one)).read()
    back = io.read_baskets_json(spark, root)
    assert back.schema == BASKET_SCHEMA
    assert_same_rows(back.collect(), rows)


def test_json_strict_mode_fails_on_bad_record(spark, tmp_dir):
    root = os.path.join(tmp_dir, "pos")
    io.write_baskets_json(spark.createDataFrame([(20220601, "c", "t", "o", [])], BASKET_SCHEMA), root)
    with open(os.path.join(root, "date=20220601", "bad.json"), "w") as fh:
        fh.write('{"customer_id": \n')  # made up: an unparseable record
    tolerant = io.read_baskets_json(spark, root).collect()
    assert len(tolerant) == 2
    assert any(r["customer_id"] is None and r["date"] == 20220601 for r in tolerant)
    with pytest.raises(Exception):
        io.read_baskets_json(spark, root, mode="FAILFAST").collect()


def test_store_once_refuses_second_write(spark, tmp_dir):
    df = spark.createDataFrame([(0, 2, 40.0), (1, 2, 80.5)], "high_price int, product_count bigint, cost_sum double")
    target = os.path.join(tmp_dir, "bands")
    assert jobs.store_once(df, target)
    other = spark.createDataFrame([(9, 9, 9.0)], df.schema)
    assert not jobs.store_once(other, target)
    with pytest.raises(AnalysisException):
        io.write_table(other, target)
    assert_same_rows(io.read_table(spark, "parquet", target).collect(), [(0, 2, 40.0), (1, 2, 80.5)])


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_read_any_format_with_schema_option(spark, tmp_dir, fmt):
    rows = [("a", "p1", "1.5"), ("b", "p2", None), ("b", "p2", None)]
    df = spark.createDataFrame(rows, PRODUCT_SCHEMA)
    path = os.path.join(tmp_dir, fmt)
    if fmt == "csv":
        io.write_dimension_csv(df, path)
        back = io.read_table(spark, "csv", path, schema=PRODUCT_SCHEMA, header="true", nullValue="\u0000")
    else:
        df.write.format(fmt).save(path)
        back = io.read_table(spark, fmt, path, schema="product_name string, product_id string, cost string")
    assert back.columns == ["product_name", "product_id", "cost"]
    assert_same_rows(back.collect(), rows)


def test_reader_takes_schema_and_options(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "prices.csv"), "w") as f:
        f.write("sku;price\nmug;3,5\nlamp;12\n")
    got = io.read_table(spark, "csv", tmp_dir, schema="sku string, price string", sep=";", header=True)
    assert_same_rows(got.collect(), [("mug", "3,5"), ("lamp", "12")])


def test_csv_columns_are_found_by_name(spark, tmp_dir):
    swapped = spark.createDataFrame([("p1", "mug", "3.5")], "product_id string, product_name string, cost string")
    io.write_dimension_csv(swapped, f"{tmp_dir}/swapped")
    assert_same_rows(io.read_products_csv(spark, f"{tmp_dir}/swapped").collect(), [("mug", "p1", "3.5")])
    io.write_dimension_csv(swapped.withColumnRenamed("product_id", "sku"), f"{tmp_dir}/missing")
    with pytest.raises(ValueError, match="product_id"):
        io.read_products_csv(spark, f"{tmp_dir}/missing")


def test_basket_files_follow_dates_not_tasks(spark, tmp_dir):
    rows = [(20220600 + n % 5, "c", "t", str(n), []) for n in range(200)]
    io.write_baskets_json(spark.createDataFrame(rows, BASKET_SCHEMA).repartition(16), f"{tmp_dir}/pos")
    files = [f for _, _, names in os.walk(f"{tmp_dir}/pos") for f in names if f.startswith("part-")]
    assert len(files) == 5 and io.read_baskets_json(spark, f"{tmp_dir}/pos").count() == 200


def test_scoring_config_layout():
    config = jobs.ScoringConfig("/raw/", "/processed")
    assert config.raw.baskets == "/raw/pos"
    assert config.raw.customers == "/raw/customers.csv"
    assert config.raw.products == "/raw/products.csv"
    assert config.scored_list == "/processed/list"
    assert config.start_date == 20220601 and config.table_format == "parquet"
    assert BASKET_SCHEMA.fieldNames() == ["date", "customer_id", "datetime", "order_number", "items"]


def test_read_selected_date_folders(spark, tmp_dir):
    rows = [(d, "c", "t", f"o{d}", [(1.0, "p")]) for d in (20220601, 20220602, 20220603)]
    root = os.path.join(tmp_dir, "pos")
    io.write_baskets_json(spark.createDataFrame(rows, BASKET_SCHEMA), root)
    got = io.read_baskets_json(spark, root, dates=[20220601, 20220603])
    assert got.schema == BASKET_SCHEMA
    assert_same_rows(got.collect(), [rows[0], rows[2]])


def test_catalogue_import_matches_columns_by_name_and_refuses_gaps(spark, tmp_dir):
    odd = 'a, "b"\nc'
    io.write_dimension_csv(spark.createDataFrame([("2.5", odd, "p1")], "cost string, product_name string, product_id string"), f"{tmp_dir}/a")
    io.write_dimension_csv(spark.createDataFrame([("p2", "x", "", None)], "product_id string, shelf string, product_name string, cost string"), f"{tmp_dir}/b")
    io.write_dimension_csv(spark.createDataFrame([("p3", "n")], "sku string, product_name string"), f"{tmp_dir}/c")
    refused = jobs.catalogue_import_job(spark, [f"{tmp_dir}/{x}" for x in "abc"], f"{tmp_dir}/stored")
    assert refused == {f"{tmp_dir}/c": ["product_id", "cost"]}
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_dir}/stored/products").collect()} == {(odd, "p1", "2.5"), ("", "p2", None)}
    assert spark.read.parquet(f"{tmp_dir}/stored/refused").count() == 1
