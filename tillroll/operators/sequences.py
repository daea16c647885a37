"""Products that many customers buy one after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import purchase_day
from tillroll.operators.joins import fits_broadcast
from tillroll.session import stored

SEQUENCE_MIN_SHARE = 0.1
# Most frequent products or sequences sent to every task. How many there are depends on the least
# share and on how much a customer buys, not on the number of customers.
BROADCAST_MAX_FREQUENT = 100_000


def _only(rows: DataFrame, frequent: DataFrame, key: str) -> DataFrame:
    """The ``rows`` with a frequent ``key``, left in place unless there are too many such keys for every task."""
    return rows.join(F.broadcast(frequent) if fits_broadcast(frequent, BROADCAST_MAX_FREQUENT) else frequent, key)


def buying_sequences(baskets: DataFrame, min_share: float = SEQUENCE_MIN_SHARE) -> DataFrame:
    """``products, customers``: sequences of two or more products with enough support.

    A customer supports a sequence by buying its products in this order on separate
    occasions, whatever lies between. Sequences count if at least ``min_share`` of all
    customers with a product do so, and two or more. Baskets of a customer at the same moment
    are one occasion; those without a customer or a valid moment don't count.

    Grows sequences by one product at a time. Of each sequence and customer only the earliest
    end is kept: whatever can follow any other way of buying it can follow this one. Only
    frequent sequences and products go on, since no part of a frequent one is rare.
    """
    valid = baskets.where(F.col("customer_id").isNotNull() & purchase_day("datetime").isNotNull())
    items = valid.select("customer_id", "datetime", F.explode("items").alias("item"))
    bought = items.select("customer_id", F.col("item.product_id").alias("product"), "datetime").where("product is not null")
    least = bought.agg(F.greatest(F.lit(2), F.ceil(F.count_distinct("customer_id") * F.lit(min_share)))).first()[0]

    # a product bought fewer times has fewer customers still, so its rows need not be moved
    often = stored(bought.groupBy("product").agg(F.count("*").alias("purchases")).where(F.col("purchases") >= least).select("product"))
    if fits_broadcast(often, BROADCAST_MAX_FREQUENT):
        bought = bought.join(F.broadcast(often), "product")
    times = stored(bought.groupBy("customer_id", "product").agg(F.array_sort(F.collect_set("datetime")).alias("times")))
    frequent = times.groupBy("product").agg(F.count("*").alias("customers")).where(F.col("customers") >= least).select("product")
    times = stored(_only(times, stored(frequent), "product"))

    ends = times.select("customer_id", F.array("product").alias("products"), F.col("times")[0].alias("end"))
    found = None
    while True:
        later = F.filter("times", lambda t: t > F.col("end"))[0]
        longer = ends.join(times, "customer_id").where(F.element_at("times", -1) > F.col("end")).select(
            "customer_id", F.array_append("products", F.col("product")).alias("products"), later.alias("end")
        )
        counts = stored(longer.groupBy("products").agg(F.count("*").alias("customers")).where(F.col("customers") >= least))
        found = counts if found is None else found.union(counts)
        if counts.isEmpty():
            return found
        ends = stored(_only(longer, counts.select("products"), "products"))
