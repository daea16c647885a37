"""Distinct customers over any range of days, from one small summary per day.

A summary is a HyperLogLog sketch of the day's customers. Sketches merge, so a customer who
is active on several days of a range counts once, and no basket has to be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import filing_day
from tillroll.sources.io import read_if_stored

#: Binary logarithm of a sketch's registers: a standard error below 1 % in 16 kB at most.
SKETCH_BITS = 14


def add_daily_customers(spark: SparkSession, baskets: DataFrame, root: str) -> list[int]:
    """Store a summary for each filing date that has none yet, and return these dates.

    Stored summaries stay as they are, so call it once a date's baskets are complete. Dates
    that are no calendar day are left out.
    """
    stored = read_if_stored(spark, root)
    known = set() if stored is None else {date for (date,) in stored.select("date").distinct().collect()}
    new = sorted({date for (date,) in baskets.where(filing_day("date").isNotNull()).select("date").distinct().collect()} - known)
    if new:
        customers = baskets.where(F.col("date").isin(new)).select("date", "customer_id")
        sketches = customers.groupBy("date").agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))
        sketches.write.mode("append").partitionBy("date").parquet(root)
    return new


def distinct_customers(summaries: DataFrame, first: int, last: int) -> DataFrame:
    """``customers``: how many distinct ones were active from date ``first`` to ``last``, about."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return summaries.where(F.col("date").between(first, last)).agg(F.coalesce(merged, F.lit(0)).alias("customers"))


def active_customers(summaries: DataFrame, days: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """``date`` and ``customers_<n>d`` for each n of ``days``: distinct customers of the n days that end with ``date``."""
    day = filing_day("date")
    dates = summaries.select("date", day.alias("day"))
    # each summary counts for its own day and those after it
    reach = summaries.select("customers", F.posexplode(F.sequence(day, F.date_add(day, max(days) - 1))).alias("age", "day"))
    merged = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("customers")))).alias(f"customers_{n}d") for n in days]
    return dates.join(reach, "day").groupBy("date").agg(*merged)
