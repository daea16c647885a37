"""The command line runs the raw-dataset and scoring jobs end to end."""

import os

from tillroll.__main__ import run
from tillroll.operators import scoring
from tillroll.sources import io
from compare import assert_same_rows


def test_raw_dataset_then_score(spark, tmp_dir):
    raw = os.path.join(tmp_dir, "raw")
    processed = os.path.join(tmp_dir, "processed")
    run(["raw-dataset", raw, "--customers", "40", "--products", "60", "--baskets", "400", "--seed", "5"], spark)
    target = run(["score", raw, processed, "--start-date", "20220601"], spark)
    assert target == os.path.join(processed, "list")
    stored = io.read_table(spark, "parquet", target).collect()
    baskets = io.read_baskets_json(spark, os.path.join(raw, "pos"))
    products = io.read_products_csv(spark, os.path.join(raw, "products.csv"))
    assert_same_rows(stored, scoring.score_customers(baskets, products, 20220601).collect())
    bands = run(["price-bands", os.path.join(raw, "products.csv"), os.path.join(processed, "bands")], spark)
    assert io.read_table(spark, "parquet", bands).count() in (1, 2)
