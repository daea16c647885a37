"""Matching the flat purchase log with baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.times import iso_day, purchase_day


def match_purchases(purchases: DataFrame, baskets: DataFrame) -> DataFrame:
    """Each purchase line with the customer's latest basket up to that day, if there is one.

    Adds ``order_number``, ``basket_datetime`` and ``days_since`` (days from the basket to the
    purchase). Of baskets at the same moment the one with the greatest order number counts.
    Baskets without a customer or a valid moment don't.

    An as-of join by days: only a customer's last basket of each day can match, and all of the
    customer's lines of a day get the same one. So both sides are reduced to a row per
    customer and day before they meet, and even a guest account with a third of all sales has
    no more of these than there are days.
    """
    counted = baskets.select("customer_id", purchase_day("datetime").alias("day"), F.struct("datetime", "order_number").alias("basket"))
    last = counted.where("customer_id is not null and day is not null").groupBy("customer_id", "day").agg(F.max("basket").alias("basket"))
    lines = purchases.withColumn("day", iso_day("purchase_datetime"))
    asked = lines.where("customer_id is not null and day is not null").select("customer_id", "day").distinct()
    days = last.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    days = days.groupBy("customer_id", "day").agg(F.max("basket").alias("basket"), F.max("asked").alias("asked"))
    so_far = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = days.withColumn("basket", F.last("basket", ignorenulls=True).over(so_far)).where("asked").drop("asked")
    return lines.join(matched, ["customer_id", "day"], "left").select(
        *purchases.columns,
        F.col("basket.order_number").alias("order_number"),
        F.col("basket.datetime").alias("basket_datetime"),
        F.datediff("day", purchase_day("basket.datetime")).alias("days_since"),
    )
