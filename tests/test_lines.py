"""Date filter, flattening and enrichment on small hand-built rows."""

from pyspark.sql import functions as F

from compare import assert_same_rows
from tillroll.operators import joins, lines
from tillroll.tables import BASKET_SCHEMA, CUSTOMER_SCHEMA, PRODUCT_SCHEMA


def test_filter_keeps_the_start_date_and_drops_undated_rows(spark):
    df = spark.createDataFrame([(20220531, "a"), (20220601, "b"), (None, "c"), (20230101, "d")], "date int, k string")
    assert [r.k for r in lines.filter_since(df, 20220601).orderBy("date").collect()] == ["b", "d"]


def test_flatten_null_element_and_empty(spark):
    rows = [
        (20220601, "c", "t", "o1", [None, (None, "p"), (3.0, None)]),
        (20220601, "c", "t", "o2", []),
        (20220601, "c", "t", "o3", None),
    ]
    out = lines.flatten_baskets(spark.createDataFrame(rows, BASKET_SCHEMA))
    assert_same_rows(out.collect(), [("c", "o1", 20220601, None, None), ("c", "o1", 20220601, None, "p"), ("c", "o1", 20220601, 3.0, None)])


def test_enrich_keeps_unmatched_and_multiplies_duplicates(spark):
    b = spark.createDataFrame(
        [(20220601, "c1", "t", "o1", [(1.0, "p1"), (2.0, "zz")]), (20220601, "C1", "t", "o2", [(1.0, "p1")])],
        BASKET_SCHEMA,
    )
    customers = spark.createDataFrame([("Ann", "c1", "X"), ("Ann", "c1", "X")], "name string, customer_id string, city string")
    products = spark.createDataFrame([("mug", "p1", "1.5"), ("mug", "p1", " 2 ")], "product_name string, product_id string, cost string")
    out = lines.with_line_cost(lines.enrich_lines(lines.flatten_baskets(b), customers, products))
    got = out.select("customer_id", "name", "product_id", "cost", "total_cost").collect()
    want = (
        [("c1", "Ann", "p1", "1.5", 1.5)] * 2
        + [("c1", "Ann", "p1", " 2 ", 2.0)] * 2
        + [("c1", "Ann", "zz", None, None)] * 2
        + [("C1", None, "p1", "1.5", 1.5), ("C1", None, "p1", " 2 ", 2.0)]
    )
    assert_same_rows(got, want)


def test_split_join_equals_plain_join(spark):
    # One key owns most rows; a null key and an unmatched key are included.
    fact = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [("a", 1), ("b", 2), (None, 3), ("zz", 4)],
        "k string, v int",
    )
    dim = spark.createDataFrame([("hot", "H1"), ("hot", "H2"), ("a", "A"), ("b", None)], "k string, d string")
    hot = spark.createDataFrame([("hot",)], "k string")
    for how in ("left", "inner"):
        split = joins.split_join(fact, dim, "k", how, hot).select("k", "v", "d")
        plain = fact.join(dim, "k", how).select("k", "v", "d")
        assert_same_rows(split.collect(), plain.collect())


def test_hot_keys_are_bounded_and_found(spark):
    fact = spark.createDataFrame([("hot",)] * 5000 + [(f"k{i}",) for i in range(5000)], "k string")
    found = [r["k"] for r in joins.hot_keys(fact, "k", share=0.1, fraction=0.5).collect()]
    assert found == ["hot"]


def test_report_is_sorted_by_customer_nulls_first(spark):
    b = spark.createDataFrame(
        [(20220601, c, "t", "o", [(1.0, "p")]) for c in ["b", None, "a", "B", "a"]], BASKET_SCHEMA
    )
    customers = spark.createDataFrame([], "name string, customer_id string, city string")
    products = spark.createDataFrame([("n", "p", "1")], "product_name string, product_id string, cost string")
    report = lines.lines_by_customer(lines.priced_lines(b, customers, products))
    assert [r["customer_id"] for r in report.collect()] == [None, "B", "a", "a", "b"]
    assert "cost" not in report.columns
    assert report.where(F.col("total_cost") == 1.0).count() == 5


def test_lines_meet_the_larger_customer_table_without_product_texts(spark):
    sold = spark.createDataFrame([("c1", "o", 20220601, 1.0, "p1")], "customer_id string, order_number string, date int, amount float, product_id string")
    customers = spark.createDataFrame([(f"n{n}", f"c{n}", "Oslo") for n in range(3)], CUSTOMER_SCHEMA)
    products = spark.createDataFrame([("Tea", "p1", "3")], PRODUCT_SCHEMA)
    enriched = lines.enrich_lines(sold, customers, products, max_broadcast_rows=2)
    assert [tuple(r) for r in enriched.collect()] == [("c1", "n1", "o", 20220601, 1.0, "p1", "3", "Tea")]
    steps = [line for line in enriched._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert "product_id" in steps[0]  # the last join comes first
