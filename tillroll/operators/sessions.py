"""Shopping sessions: baskets of one customer that follow each other closely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.times import purchase_day
from tillroll.operators.features import basket_units
from tillroll.tables import BASKET_COLUMNS

SESSION_GAP_SECONDS = 2 * 60 * 60
SESSION_COLUMNS = ["customer_id", "session_start", "session_end", "baskets", "units"]


def _seconds(moment: Column) -> Column:
    """Seconds up to a valid 14-digit moment, as written and so without shifts of clock time."""
    hour, minute, second = (F.substring(moment, at, 2).cast("long") for at in (9, 11, 13))
    days = F.datediff(F.to_date(F.substring(moment, 1, 8), "yyyyMMdd"), F.lit("1970-01-01").cast("date"))
    return days.cast("long") * 86400 + hour * 3600 + minute * 60 + second


def join_sessions(sessions: DataFrame, gap: int = SESSION_GAP_SECONDS, within: list[str] | None = None) -> DataFrame:
    """Sessions of a customer joined wherever one begins at most ``gap`` seconds after the one before.

    The result does not depend on the order in which sessions are joined, so parts can be
    joined first: those of one day, or those of an earlier batch. ``within`` keeps apart
    sessions that differ in these columns.
    """
    keys = ["customer_id", *(within or [])]
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((_seconds(F.col("session_start")) - _seconds(before) > gap).cast("int"), F.lit(1))
    numbered = sessions.withColumn("begins", begins).withColumn("number", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("baskets").alias("baskets"), F.sum("units").alias("units"),
    ).drop("number")


def basket_visits(baskets: DataFrame, *more: Column) -> DataFrame:
    """``customer_id, datetime, units`` and ``more`` of the baskets that count: those with a customer and a valid moment."""
    counted = baskets.where(F.col("customer_id").isNotNull() & purchase_day("datetime").isNotNull())
    return counted.select("customer_id", "datetime", basket_units().alias("units"), *more)


def basket_sessions(baskets: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``customer_id, session_start, session_end, baskets, units`` of all sessions.

    A basket belongs to the session of the customer's one before it if it comes at most
    ``gap`` seconds later. Repeated rows count once; baskets without a customer or a valid
    moment don't count. Baskets of one hour are joined first, which leaves few rows even of a
    guest account that buys all day. Rows without ``items`` are taken for the
    :func:`basket_visits` of baskets that don't repeat.
    """
    visits = basket_visits(baskets.select(*BASKET_COLUMNS).distinct()) if "items" in baskets.columns else baskets
    moments = visits.groupBy("customer_id", F.col("datetime").alias("session_start")).agg(F.count("*").alias("baskets"), F.sum("units").alias("units"))
    single = moments.withColumns({"session_end": F.col("session_start"), "hour": F.substring("session_start", 1, 10)})
    return join_sessions(join_sessions(single, gap, ["hour"]), gap).select(*SESSION_COLUMNS)
