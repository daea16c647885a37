"""Basket lines: date filter, flattening, dimension enrichment and line pricing.

A basket record holds an array of ``(amount, product_id)`` items. Flattening gives one
line per item; enrichment attaches the customer's name and the product's name and
cost text with left joins, so lines that match nothing stay and duplicate dimension
rows multiply a line; pricing adds ``total_cost = cost x amount``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.costs import cost_value
from tillroll.operators.joins import BROADCAST_MAX_ROWS, join_dimension
from tillroll.tables import require_columns

DEFAULT_START_DATE = 20220601

LINE_COLUMNS = ["customer_id", "order_number", "date", "amount", "product_id"]
ENRICHED_COLUMNS = [
    "customer_id",
    "name",
    "order_number",
    "date",
    "amount",
    "product_id",
    "cost",
    "product_name",
]
PRICED_COLUMNS = ENRICHED_COLUMNS + ["total_cost"]
REPORT_COLUMNS = [
    "customer_id",
    "name",
    "order_number",
    "date",
    "amount",
    "product_id",
    "product_name",
    "total_cost",
]


def filter_since(baskets: DataFrame, start_date: int = DEFAULT_START_DATE, date_col: str = "date") -> DataFrame:
    """Rows filed on or after ``start_date`` (inclusive); null dates drop out.

    On a date-partitioned source this becomes a partition filter, on Parquet a
    pushed-down row-group filter.
    """
    require_columns(baskets, [date_col], "baskets")
    return baskets.where(F.col(date_col) >= F.lit(int(start_date)))


def flatten_baskets(baskets: DataFrame) -> DataFrame:
    """One row per basket item, with ``amount`` and ``product_id`` lifted to the top.

    Null and empty item arrays give no rows; a null item gives a row of nulls;
    repeated items stay. Works for items stored as structs or as string maps.
    """
    require_columns(baskets, ["customer_id", "order_number", "date", "items"], "baskets")
    exploded = baskets.select("customer_id", "order_number", "date", F.explode("items").alias("__item"))
    return exploded.select(
        "customer_id",
        "order_number",
        "date",
        F.col("__item")["amount"].alias("amount"),
        F.col("__item")["product_id"].alias("product_id"),
    )


def enrich_lines(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    *,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Attach customer ``name`` and product ``cost`` and ``product_name`` to lines.

    Both joins are left equi-joins on exact text. A line matching ``m`` customer rows
    and ``k`` product rows appears ``m x k`` times. The catalogue is broadcast when its
    size is proven small; customers, which grow with the business, go through the
    hot-key split join so the guest account does not overload one task.
    """
    require_columns(lines, ["customer_id", "product_id"], "basket lines")
    require_columns(customers, ["customer_id", "name"], "customers")
    require_columns(products, ["product_id", "cost", "product_name"], "products")
    prod = products.select("product_id", "cost", "product_name")
    cust = customers.select("customer_id", "name")
    # customers first: where lines have to move for them, they do so without the products' texts
    with_customers = join_dimension(lines, cust, "customer_id", max_broadcast_rows=max_broadcast_rows)
    with_products = join_dimension(with_customers, prod, "product_id", max_broadcast_rows=max_broadcast_rows)
    return with_products.select(*ENRICHED_COLUMNS)


def with_line_cost(enriched: DataFrame) -> DataFrame:
    """Add or replace ``total_cost = cost value x amount``, unrounded.

    The cost value is the number the cost text spells; it is null for text such as
    ``n/a`` or a comma decimal, and then ``total_cost`` is null too.
    """
    require_columns(enriched, ["cost", "amount"], "enriched lines")
    cost_type = enriched.schema["cost"].dataType
    unit = cost_value("cost") if isinstance(cost_type, T.StringType) else F.col("cost").cast("double")
    return enriched.withColumn("total_cost", unit * F.col("amount").cast("double"))


def priced_lines(
    baskets: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    start_date: int | None = None,
    *,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Flatten, enrich and price baskets, optionally from ``start_date`` on."""
    if start_date is not None:
        baskets = filter_since(baskets, start_date)
    lines = flatten_baskets(baskets)
    return with_line_cost(
        enrich_lines(lines, customers, products, max_broadcast_rows=max_broadcast_rows)
    ).select(*PRICED_COLUMNS)


def lines_by_customer(priced: DataFrame) -> DataFrame:
    """The priced-lines report: enriched columns and ``total_cost`` (not ``cost``),
    ordered by ``customer_id`` in binary text order with nulls first.

    Rows of one customer may come in any order, so the sort carries further columns
    as tie-breakers; range partitioning can then split a very large customer over
    several tasks instead of sorting all of its lines in one.
    """
    require_columns(priced, REPORT_COLUMNS, "priced lines")
    return priced.select(*REPORT_COLUMNS).orderBy(
        F.col("customer_id").asc_nulls_first(),
        F.col("order_number").asc_nulls_first(),
        F.col("date").asc_nulls_first(),
        F.col("product_id").asc_nulls_first(),
        F.col("amount").asc_nulls_first(),
    )
