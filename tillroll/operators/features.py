"""What was known about each customer at the start of every week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.times import filing_day
from tillroll.sources.io import read_if_stored
from tillroll.tables import BASKET_COLUMNS

RECENT_DAYS = 28


def basket_units(items="items"):
    """The sum of the amounts of a basket's items, 0 without any."""
    amounts = F.transform(F.coalesce(items, F.array()), lambda x: F.coalesce(x["amount"].cast("double"), F.lit(0.0)))
    return F.aggregate(amounts, F.lit(0.0), lambda a, x: a + x)


def _known_versions(baskets: DataFrame) -> DataFrame:
    """``customer_id, day, units, replaced``: distinct baskets, and when a later version of the order was filed."""
    day = filing_day("date").alias("day")
    rows = baskets.select(*BASKET_COLUMNS).distinct().select("order_number", day, "datetime", "customer_id", basket_units().alias("units")).where("day is not null")
    final = rows.where("order_number is null").select("customer_id", "day", "units", F.lit(None).cast("date").alias("replaced"))
    versions = rows.where("order_number is not null").groupBy("order_number", "day", "datetime").agg(F.collect_list(F.struct("customer_id", "units")).alias("rows"))
    following = F.lead("day").over(Window.partitionBy("order_number").orderBy("day", F.asc_nulls_first("datetime")))
    # a column of its own first: in one select, rows would be exploded before the window
    numbered = versions.withColumn("replaced", following).select("day", "replaced", F.explode("rows").alias("row"))
    return numbered.select("row.customer_id", "day", "row.units", "replaced").unionByName(final).where("customer_id is not null")


def customer_snapshots(baskets: DataFrame, mondays: list[dt.date]) -> DataFrame:
    """``snapshot, customer_id, orders, orders_28d, units_28d, days_since_last`` for each of the ``mondays``.

    A snapshot knows only baskets filed before it, and of each order the latest version among
    them. A version therefore counts from its filing until the next one's, and is dealt to the
    snapshots in between; counts are combined within each task before they are shuffled.
    """
    days = F.array(*[F.lit(day) for day in mondays]) if mondays else F.array().cast("array<date>")
    counts = lambda monday: (monday > F.col("day")) & (F.col("replaced").isNull() | (monday <= F.col("replaced")))
    rows = _known_versions(baskets).select("customer_id", "day", "units", F.explode(F.filter(days, counts)).alias("snapshot"))
    recent = F.datediff("snapshot", "day") <= RECENT_DAYS
    return rows.groupBy("snapshot", "customer_id").agg(
        F.count("*").alias("orders"),
        F.count_if(recent).alias("orders_28d"),
        F.sum(F.when(recent, F.col("units")).otherwise(0.0)).alias("units_28d"),
        F.min(F.datediff("snapshot", "day")).alias("days_since_last"),
    )


def add_customer_snapshots(spark: SparkSession, baskets: DataFrame, root: str) -> list[dt.date]:
    """Store the snapshots of all Mondays up to the newest filing date that are not stored yet.

    Stored ones stay as they are, whatever is filed later. Returns the new Mondays.
    """
    first, last = baskets.agg(F.min(filing_day("date")), F.max(filing_day("date"))).first()
    if first is None:
        return []
    stored = read_if_stored(spark, root)
    known = set() if stored is None else {day for (day,) in stored.select("snapshot").distinct().collect()}
    monday = first + dt.timedelta(7 - first.weekday())
    new = [day for n in range((last - monday).days // 7 + 1) if (day := monday + dt.timedelta(7 * n)) not in known]
    if new:
        customer_snapshots(baskets, new).write.mode("append").partitionBy("snapshot").parquet(root)
    return new
