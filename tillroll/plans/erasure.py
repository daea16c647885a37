"""Erasing customers from all stored tables, for those who ask for it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_dimension
from tillroll.session import stored
from tillroll.sources.parts import PartedTable


def ids_of_erased(found: DataFrame, customers: DataFrame, erased: DataFrame) -> DataFrame:
    """Those ``customer_id`` values in ``found``, each there once, that stand for an erased customer.

    An id stands for the customer with exactly this id. If there is none, it is taken for a
    misspelling of the one that it equals in lower case and without surrounding spaces.
    """
    exact = found.join(erased, "customer_id", "left_semi")
    unknown = found.join(customers, "customer_id", "left_anti").withColumn("plain", F.lower(F.trim("customer_id")))
    return exact.union(unknown.join(erased.withColumnRenamed("customer_id", "plain"), "plain", "left_semi").select("customer_id"))


def _erase(table: PartedTable, customers: DataFrame, erased: DataFrame) -> None:
    """Rewrites the folders that hold rows of erased customers, and no others."""
    live = table.live()
    if not live:
        return
    places = table.read(live).select("customer_id", table.folder().alias("folder")).distinct()
    gone = ids_of_erased(places.select("customer_id").distinct(), customers, erased).persist()
    try:
        touched = sorted(folder for (folder,) in places.join(gone, "customer_id", "left_semi").select("folder").distinct().collect())
        if touched:
            marked = join_dimension(table.read(touched), gone.withColumn("gone", F.lit(True)), "customer_id")
            table.replace(touched, marked.where("gone is null"))
    finally:
        gone.unpersist()


def erase_customers(tables: dict[str, PartedTable], ids: DataFrame) -> dict[str, list[str]]:
    """Erase the customers whose ``customer_id`` is in ``ids`` from ``tables``.

    ``tables`` has the table ``customers`` and any others with a ``customer_id``. Misspelt ids
    count as ``ids_of_erased`` says. Every other row stays as it is and as often as before; ids
    that no customer has are passed over. Folders without an erased customer are not written.

    The customers' own table comes last, since it tells whom a misspelt id means. After a stop
    midway, the same call finishes the work. Returns for each table the outdated folders that
    other runs wrote: these can still hold erased rows, and their owner has to delete them.
    """
    known = tables["customers"].read().select("customer_id").distinct()
    erased = known.join(ids.select("customer_id"), "customer_id", "left_semi").persist()
    try:
        for name in sorted(tables, key=lambda name: name == "customers"):
            _erase(tables[name], known, erased)
    finally:
        erased.unpersist()
    return {name: table.clean() for name, table in tables.items()}


def row_counts(tables: dict[str, PartedTable]) -> DataFrame:
    """``table_name, date, rows``: the stored rows of each table, by date where it is stored by date."""
    counts = []
    for name, table in tables.items():
        date = F.col(table.by) if table.by else F.lit(None)
        counts.append(table.read().groupBy(date.cast("int").alias("date")).count().select(F.lit(name).alias("table_name"), "date", F.col("count").alias("rows")))
    return reduce(DataFrame.union, counts)


def customer_erasure_job(tables: dict[str, PartedTable], ids: DataFrame) -> DataFrame:
    """Erase customers and report ``table_name, date, rows_before, rows_after``.

    Both numbers are counted in storage; ``rows_after`` is 0 where nothing is left.
    """
    before = stored(row_counts(tables))
    left = erase_customers(tables, ids)
    if any(left.values()):
        raise RuntimeError(f"outdated folders of other runs may still hold erased customers; delete them: {left}")
    none = F.lit(0).cast("long")
    both = before.select("table_name", "date", F.col("rows").alias("before"), none.alias("after")).union(
        row_counts(tables).select("table_name", "date", none, "rows")
    )
    return both.groupBy("table_name", "date").agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"))
