"""Current-orders merge: latest version wins, versions count distinct contents,
and the result does not depend on batching, batch order or re-applied batches."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import normalize
from conftest import data_root
from tillroll.operators import upsert
from tillroll.plans import jobs
from tillroll.sources.io import OwnVersions
from tillroll.tables import BASKET_COLUMNS, BASKET_SCHEMA, Tables


def key(r):
    return (r["date"], r["datetime"] is not None, r["datetime"] or "")


def check_against_brute_force(rows, got):
    by_order = {}
    for r in rows:
        if r["order_number"] is None:
            continue
        content = tuple(normalize(r[c]) for c in BASKET_COLUMNS)
        by_order.setdefault(r["order_number"], {})[content] = r
    assert {g["order_number"] for g in got} == set(by_order)
    for g in got:
        contents = by_order[g["order_number"]]
        assert g["versions"] == len(contents)
        best = max(key(r) for r in contents.values())
        allowed = {c for c, r in contents.items() if key(r) == best}
        assert tuple(normalize(g[c]) for c in BASKET_COLUMNS) in allowed


def test_one_pass_matches_brute_force_on_odd_rows(spark):
    folder = os.path.join(data_root(), "odd")
    rows = pq.read_table(os.path.join(folder, "baskets.parquet")).to_pylist()
    got = upsert.upsert_orders(Tables(spark, folder).baskets).collect()
    check_against_brute_force(rows, got)


def test_batches_in_any_order_and_replays_give_same_table(spark, tmp_dir):
    folder = os.path.join(data_root(), "odd")
    baskets = Tables(spark, folder).baskets
    dates = [r["date"] for r in baskets.select("date").distinct().orderBy("date").collect()]
    third = len(dates) // 3
    groups = [dates[2 * third:], dates[:third], dates[third:2 * third], dates[:third]]
    path = jobs.order_upsert_job(spark, baskets, os.path.join(tmp_dir, "orders"), groups)
    batched = spark.read.parquet(path)
    whole = upsert.upsert_orders(baskets)
    assert batched.count() == whole.count()
    diff = batched.select("order_number", "versions").exceptAll(whole.select("order_number", "versions"))
    assert diff.count() == 0
    rows = pq.read_table(os.path.join(folder, "baskets.parquet")).to_pylist()
    check_against_brute_force(rows, batched.collect())
    assert batched.where(F.col("versions") > 1).count() > 0


def test_a_later_call_merges_into_the_stored_table(spark, tmp_dir):
    rows = [(20220601, "c", "t", "o1", []), (20220602, "c", "t", "o2", []), (20220603, "d", "t", "o1", [])]
    baskets = spark.createDataFrame(rows, BASKET_SCHEMA)
    for day in (20220601, 20220602, 20220603, 20220602):
        path = jobs.order_upsert_job(spark, baskets, f"{tmp_dir}/orders", [[day]])
    got = {r.order_number: (r.customer_id, r.versions) for r in spark.read.parquet(path).collect()}
    assert got == {"o1": ("d", 2), "o2": ("c", 1)}


def test_each_version_stores_its_orders_once(spark, tmp_dir):
    baskets = spark.createDataFrame([(20220601, "c", "t", "o1", []), (20220602, "d", "t", "o1", [])], BASKET_SCHEMA)
    path = jobs.order_upsert_job(spark, baskets, f"{tmp_dir}/orders", [[20220601], [20220602]])
    assert [(r.customer_id, r.versions) for r in spark.read.parquet(path).collect()] == [("d", 2)]
    assert os.listdir(f"{tmp_dir}/orders/state/v=1") == ["versions"]


def test_versions_that_cleaning_keeps_hold_digests_beside_their_orders(spark, tmp_dir):
    days = [20220401, 20220501, 20220601]
    baskets = spark.createDataFrame([(day, "c", "t", f"o{day % 2}", []) for day in days], BASKET_SCHEMA)
    own = OwnVersions(spark, 2)
    for day in days:
        jobs.order_upsert_job(spark, baskets, f"{tmp_dir}/orders", [[day]], own)
    folders = [folder for kept in own.kept.values() for folder in kept]
    assert len(folders) == 4 and not os.path.exists(f"{tmp_dir}/orders/v=0")
    for version in own.kept:
        stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_dir}/orders/state/v={version}")
        assert stored.columns == ["order_number", "digest"] and stored.count() == version + 1


def test_only_repeated_orders_are_grouped(spark, tmp_dir, monkeypatch):
    grouped, counted = [], upsert._counted
    monkeypatch.setattr(upsert, "_counted", lambda rows: grouped.append({r.order_number for r in rows.collect()}) or counted(rows))
    rows = [(20220601, "c", "t", "o1", []), (20220601, "c", "t", "o2", []), (20220602, "d", "t", "o1", []), (20220602, "d", "t", "o3", []), (20220602, "d", "t", None, [])]
    path = jobs.order_upsert_job(spark, spark.createDataFrame(rows, BASKET_SCHEMA), f"{tmp_dir}/orders", [[20220601], [20220602]])
    assert grouped == [set(), {"o1"}]
    assert {r.order_number: (r.customer_id, r.versions) for r in spark.read.parquet(path).collect()} == {"o1": ("d", 2), "o2": ("c", 1), "o3": ("d", 1)}


def test_too_many_repeated_orders_to_send_give_the_same_table(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(jobs, "fits_broadcast", lambda _: False)
    test_batches_in_any_order_and_replays_give_same_table(spark, tmp_dir)
