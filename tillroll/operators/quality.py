"""Data-quality operators over raw baskets and their dimensions.

Deduplication of resends, amended orders, late filings, orphan customer ids, lines
that cannot be priced, and validation with quarantine reasons. Grouping on a whole
basket record (array of item structs included) is a normal Spark aggregation key, so
exact-content comparisons stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.costs import spells_number
from tillroll.functions.keys import content_digest
from tillroll.functions.times import filing_day, purchase_day, valid_datetime
from tillroll.operators.joins import BROADCAST_MAX_ROWS, fits_broadcast, join_dimension
from tillroll.operators.lines import flatten_baskets
from tillroll.tables import BASKET_COLUMNS, require_columns


def distinct_keys(df: DataFrame, column: str = "customer_id") -> DataFrame:
    """The distinct values of one column, null included, as a table."""
    require_columns(df, [column])
    return df.select(column).distinct()


def dedupe_baskets(baskets: DataFrame) -> DataFrame:
    """Each distinct basket record once (all five columns, items in order)."""
    require_columns(baskets, BASKET_COLUMNS, "baskets")
    return baskets.select(*BASKET_COLUMNS).distinct()


def order_amendments(baskets: DataFrame) -> DataFrame:
    """Order numbers filed with more than one distinct record content.

    Three aggregation levels - per content, per (order, customer), per order - so a
    heavily refiled order number is combined map-side at every step. Contents are
    told apart by a SHA-256 digest of the whole record, so the first shuffle carries
    the digest and the three reported columns rather than the item arrays.
    """
    require_columns(baskets, BASKET_COLUMNS, "baskets")
    contents = (
        baskets.where(F.col("order_number").isNotNull())
        .select("order_number", "customer_id", "date", content_digest(*BASKET_COLUMNS).alias("digest"))
        .groupBy("order_number", "customer_id", "date", "digest")
        .agg(F.count(F.lit(1)).alias("filings"))
    )
    per_customer = contents.groupBy("order_number", "customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("filings").alias("filings"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return (
        per_customer.groupBy("order_number")
        .agg(
            F.sum("versions").alias("versions"),
            F.sum("filings").alias("filings"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.count("customer_id").alias("customers"),
        )
        .where(F.col("versions") > 1)
        .select(
            "order_number",
            F.col("versions").cast("long").alias("versions"),
            F.col("filings").cast("long").alias("filings"),
            "first_date",
            "last_date",
            F.col("customers").cast("long").alias("customers"),
        )
    )


def late_filings(baskets: DataFrame) -> DataFrame:
    """Baskets and distinct customers per filing lag in days (filing date minus the
    calendar day of the purchase); rows without a valid datetime are left out."""
    require_columns(baskets, ["date", "datetime", "customer_id"], "baskets")
    lagged = baskets.where(valid_datetime("datetime")).select(
        F.datediff(filing_day("date"), purchase_day("datetime")).alias("lag_days"),
        "customer_id",
    )
    per_customer = lagged.groupBy("lag_days", "customer_id").agg(F.count(F.lit(1)).alias("baskets"))
    return per_customer.groupBy("lag_days").agg(
        F.sum("baskets").cast("long").alias("baskets"),
        F.count("customer_id").alias("customers"),
    )


def basket_size_histogram(baskets: DataFrame) -> DataFrame:
    """Baskets per number of items (null items form their own null size)."""
    require_columns(baskets, ["items"], "baskets")
    size = F.when(F.col("items").isNotNull(), F.size("items"))
    return baskets.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("baskets"))


def orphan_customer_baskets(
    baskets: DataFrame, customers: DataFrame, *, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Customer ids of baskets with no customer row (exact text), with their basket
    count and date range. Baskets are aggregated per id before the anti-join, so the
    join sees one row per id on each side."""
    require_columns(baskets, ["customer_id", "date"], "baskets")
    require_columns(customers, ["customer_id"], "customers")
    per_id = (
        baskets.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("baskets"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    known = customers.select("customer_id").distinct()
    if fits_broadcast(customers, max_broadcast_rows):
        known = F.broadcast(known)
    return per_id.join(known, "customer_id", "left_anti")


def unpriced_lines(
    baskets: DataFrame, products: DataFrame, *, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Lines that cannot be priced, per product id, with the reason.

    ``no_product_id`` (null id), ``unknown_product`` (no catalogue row) or ``no_cost``
    (no catalogue row's cost spells a number).
    """
    require_columns(products, ["product_id", "cost"], "products")
    lines = flatten_baskets(baskets).select("product_id", "amount")
    catalogue = products.groupBy("product_id").agg(
        F.max(F.when(spells_number("cost"), F.lit(1)).otherwise(F.lit(0))).alias("priced")
    )
    joined = join_dimension(
        lines, catalogue, "product_id", size_source=products, max_broadcast_rows=max_broadcast_rows
    )
    reason = (
        F.when(F.col("product_id").isNull(), F.lit("no_product_id"))
        .when(F.col("priced").isNull(), F.lit("unknown_product"))
        .when(F.col("priced") == 0, F.lit("no_cost"))
    )
    return (
        joined.select("product_id", "amount", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("product_id", "reason")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("amount").cast("double")).alias("units"),
        )
    )


# Quarantine reasons, in the order they are checked.
QUARANTINE_REASONS = ["no_customer", "no_order_number", "bad_datetime", "no_items", "bad_item"]


def quarantine_reason(baskets: DataFrame) -> DataFrame:
    """Every basket row with ``reason``: the first failed check, or null when clean."""
    require_columns(baskets, BASKET_COLUMNS, "baskets")
    bad_item = F.exists(
        "items",
        lambda x: x.isNull() | x["product_id"].isNull() | x["amount"].isNull() | (x["amount"] <= F.lit(0.0)),
    )
    reason = (
        F.when(F.col("customer_id").isNull() | (F.col("customer_id") == F.lit("")), F.lit("no_customer"))
        .when(~F.coalesce(F.col("order_number").rlike(r"^[0-9]{13}\z"), F.lit(False)), F.lit("no_order_number"))
        .when(~valid_datetime("datetime"), F.lit("bad_datetime"))
        .when(F.col("items").isNull() | (F.size("items") == 0), F.lit("no_items"))
        .when(bad_item, F.lit("bad_item"))
    )
    return baskets.select(*BASKET_COLUMNS, reason.alias("reason"))
