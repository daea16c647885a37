"""Sales lines that reports can sum safely, from raw baskets and exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.costs import cost_value
from tillroll.operators.joins import BROADCAST_MAX_ROWS, join_dimension
from tillroll.operators.upsert import latest_orders
from tillroll.tables import BASKET_COLUMNS


def _plain(key: Column) -> Column:
    """An id without differences of case and surrounding spaces."""
    return F.lower(F.trim(key))


def _repaired(key: Column, known: Column) -> Column:
    """``key`` itself if it is among the ``known`` ids of its plain form, else that form if it is."""
    return F.when(~F.array_contains(known, key) & F.array_contains(known, _plain(key)), _plain(key)).otherwise(key)


def processed_sales(
    baskets: DataFrame, customers: DataFrame, products: DataFrame, *, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """One row per item sold: ``line_number`` is its place in the basket, from 1.

    An order counts in its latest version only; of baskets without an order number exact
    repeats go. Ids that differ from a known one by case or surrounding spaces are
    repaired. The unit cost is the mean of the product's distinct listed costs, so that
    repeated customer or catalogue rows never add or multiply a line. Each export is
    joined once, by the plain form of its ids.
    """
    unnumbered = baskets.where(F.col("order_number").isNull()).select(*BASKET_COLUMNS).distinct()
    buyers = customers.groupBy(_plain(F.col("customer_id")).alias("plain_customer")).agg(F.collect_set("customer_id").alias("buyers"))
    sizes = {"max_broadcast_rows": max_broadcast_rows}
    # whole baskets move for this join, not each of their lines
    filed = latest_orders(baskets).unionByName(unnumbered).withColumn("plain_customer", _plain(F.col("customer_id")))
    filed = join_dimension(filed, buyers, "plain_customer", size_source=customers, **sizes)
    buyer = F.when(F.col("buyers").isNull(), F.col("customer_id")).otherwise(_repaired(F.col("customer_id"), F.col("buyers")))
    lines = (
        filed.select("order_number", "date", buyer.alias("customer_id"), F.posexplode("items").alias("place", "item"))
        .where(F.col("item").isNotNull())
        .select(
            "order_number", "date", "customer_id", (F.col("place") + 1).alias("line_number"), "item.product_id", "item.amount",
            _plain(F.col("item.product_id")).alias("plain_product"),
        )
    )
    costs = products.select("product_id", cost_value("cost").alias("cost")).distinct().groupBy("product_id").agg(F.avg("cost").alias("cost"))
    listed = costs.groupBy(_plain(F.col("product_id")).alias("plain_product")).agg(
        F.map_from_entries(F.collect_list(F.struct("product_id", "cost"))).alias("listed")
    )
    known = join_dimension(lines, listed, "plain_product", size_source=products, **sizes)
    product = F.when(F.col("listed").isNull(), F.col("product_id")).otherwise(_repaired(F.col("product_id"), F.map_keys("listed")))
    repaired = known.withColumn("product_id", product)
    unit_cost = F.col("listed")[F.col("product_id")]
    return repaired.select(
        "order_number", "date", "customer_id", "line_number", "product_id", "amount",
        unit_cost.alias("unit_cost"), (unit_cost * F.col("amount").cast("double")).alias("total_cost"),
    )
