"""Erased customers are gone from every stored file, and nothing else is."""

import os
from collections import Counter

import pytest

from conftest import data_root
from tillroll.plans.erasure import customer_erasure_job, erase_customers
from tillroll.sources.parts import PartedTable
from tillroll.tables import Tables


def store(spark, root, folder):
    t, tables = Tables(spark, os.path.join(data_root(), folder)), {}
    for name in ("customers", "baskets", "purchases"):
        rows = getattr(t, name)
        rows = rows.where("date % 10 = 1") if name == "baskets" else rows
        tables[name] = PartedTable(spark, f"{root}/{name}", rows.schema, "date" if name == "baskets" else None)
        tables[name].replace([], rows)
    return tables


def contents(tables):
    return {name: Counter(map(repr, table.read().collect())) for name, table in tables.items()}


def expected(tables, ids):
    """What has to stay, row by row."""
    known = {r.customer_id for r in tables["customers"].read().collect()}
    left = {}
    for name, table in tables.items():
        left[name] = Counter()
        for row in table.read().collect():
            own = row.customer_id
            owner = own if own in known or own is None else own.strip(" ").lower()
            left[name][repr(row)] += not (owner in ids and owner in known)
    return {name: +rows for name, rows in left.items()}


def all_stored_ids(spark, root):
    """The customer ids in all Parquet files below a folder, whether or not they count."""
    files = [os.path.join(at, f) for at, _, names in os.walk(root) for f in names if f.endswith(".parquet") and "_log" not in at]
    return {r.customer_id for r in spark.read.schema("customer_id string").parquet(*files).collect()} if files else set()


def some_ids(spark, tables, ending):
    ids = {r.customer_id for r in tables["customers"].read().collect() if r.customer_id.endswith(ending)}
    return ids, spark.createDataFrame([(i,) for i in sorted(ids)] + [("no such customer",)], "customer_id string")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_only_erased_customers_go(spark, tmp_dir, folder):
    tables = store(spark, tmp_dir, folder)
    ids, wanted = some_ids(spark, tables, "7")
    want, before = expected(tables, ids), contents(tables)
    assert want != before
    counts = {(r.table_name, r.date): (r.rows_before, r.rows_after) for r in customer_erasure_job(tables, wanted).collect()}
    assert contents(tables) == want
    assert not {i.strip(" ").lower() for i in all_stored_ids(spark, tmp_dir) if i} & ids
    for name in tables:
        of_table = [n for (table, _), n in counts.items() if table == name]
        assert tuple(map(sum, zip(*of_table))) == (before[name].total(), want[name].total())
    live = {name: table.live() for name, table in tables.items()}
    assert not any(erase_customers(tables, wanted).values())
    assert live == {name: table.live() for name, table in tables.items()}


def test_dates_without_an_erased_customer_are_left_alone(spark, tmp_dir):
    baskets = [(1, "a"), (1, " A"), (2, "b"), (2, None), (3, "A "), (4, "c"), (4, "c")]
    tables = {
        "customers": PartedTable(spark, f"{tmp_dir}/customers", spark.createDataFrame([], "customer_id string").schema),
        "baskets": PartedTable(spark, f"{tmp_dir}/baskets", spark.createDataFrame([], "date int, customer_id string").schema, "date"),
    }
    tables["customers"].replace([], spark.createDataFrame([("a",), ("b",), ("A ",)], "customer_id string"))
    tables["baskets"].replace([], spark.createDataFrame(baskets, "date int, customer_id string"))
    before = tables["baskets"].live()
    counts = customer_erasure_job(tables, spark.createDataFrame([("a",), ("c",)], "customer_id string")).collect()
    assert sorted(map(tuple, counts)) == sorted(
        [("baskets", 1, 2, 0), ("baskets", 2, 2, 2), ("baskets", 3, 1, 1), ("baskets", 4, 2, 2), ("customers", None, 3, 2)], key=str
    )
    assert tables["baskets"].live() == before[1:]


@pytest.mark.parametrize("step", ["_record", "clean"])
def test_a_stop_midway_loses_nothing_and_can_be_made_good(spark, tmp_dir, monkeypatch, step):
    tables = store(spark, tmp_dir, "odd")
    ids, wanted = some_ids(spark, tables, "3")
    want, before = expected(tables, ids), contents(tables)
    whole, calls = getattr(PartedTable, step), []

    def stops(self, *args):
        calls.append(step)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return whole(self, *args)

    with monkeypatch.context() as patch:
        patch.setattr(PartedTable, step, stops)
        with pytest.raises(RuntimeError):
            erase_customers(tables, wanted)
    assert all(want[name] <= rows <= before[name] for name, rows in contents(tables).items())
    assert not any(erase_customers(tables, wanted).values())
    assert contents(tables) == want
    assert not {i.strip(" ").lower() for i in all_stored_ids(spark, tmp_dir) if i} & ids


def test_files_of_other_runs_are_named_and_not_removed(spark, tmp_dir):
    written = store(spark, tmp_dir, "odd")
    later = {name: PartedTable(spark, table.root, table.schema, table.by) for name, table in written.items()}
    ids, wanted = some_ids(spark, later, "7")
    want, old = expected(later, ids), {name: set(table.live()) for name, table in later.items()}
    outdated = erase_customers(later, wanted)
    assert contents(later) == want
    for name, folders in outdated.items():
        for folder in folders:  # a part of an old load, or all of it if none of its parts count any more
            parts = {part for part in old[name] if part == folder or part.startswith(f"{folder}/")}
            assert parts and not parts & set(later[name].live()) and os.path.isdir(f"{later[name].root}/{folder}")
    assert outdated["customers"] and outdated["baskets"]
