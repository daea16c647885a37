"""Catalogue operators: price flags and bands, cost validation, id conflicts, name keys.

The catalogue is bounded (it does not grow with sales), but every operator here is
still a plain aggregation with partial aggregation before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.costs import cost_value
from tillroll.functions.keys import name_key
from tillroll.tables import require_columns

DEFAULT_PRICE_THRESHOLD = 30.0


def flag_high_price(products: DataFrame, threshold: float = DEFAULT_PRICE_THRESHOLD) -> DataFrame:
    """``cost``, ``product_name`` and ``high_price``: 1 when the cost number is strictly
    above ``threshold``, else 0 (also for costs that spell no number)."""
    require_columns(products, ["cost", "product_name"], "products")
    return products.select(
        "cost",
        "product_name",
        F.when(cost_value("cost") > F.lit(float(threshold)), F.lit(1)).otherwise(F.lit(0)).alias("high_price"),
    )


def price_band_summary(flagged: DataFrame) -> DataFrame:
    """Row count and summed cost numbers per ``high_price`` value that occurs."""
    require_columns(flagged, ["high_price", "cost"], "flagged products")
    return flagged.groupBy("high_price").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum(cost_value("cost")).alias("cost_sum"),
    )


def validate_costs(products: DataFrame) -> DataFrame:
    """Every catalogue row with ``cost_value`` and ``valid`` (a positive number)."""
    require_columns(products, ["product_name", "product_id", "cost"], "products")
    value = cost_value("cost")
    return products.select(
        "product_name",
        "product_id",
        "cost",
        value.alias("cost_value"),
        F.coalesce(value > F.lit(0.0), F.lit(False)).alias("valid"),
    )


def product_id_conflicts(products: DataFrame) -> DataFrame:
    """Catalogue ids listed with more than one ``(product_name, cost)`` content.

    Two-level aggregation: first per distinct content, then per id, so no id's rows
    are ever gathered in one place.
    """
    require_columns(products, ["product_name", "product_id", "cost"], "products")
    contents = products.groupBy("product_id", "product_name", "cost").agg(F.count(F.lit(1)).alias("n"))
    per_cost = contents.groupBy("product_id", "cost").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("contents"))
    return (
        per_cost.groupBy("product_id")
        .agg(
            F.sum("n").alias("rows"),
            F.sum("contents").alias("contents"),
            F.count("cost").alias("distinct_costs"),
            F.min(cost_value("cost")).alias("min_cost"),
            F.max(cost_value("cost")).alias("max_cost"),
        )
        .where(F.col("contents") > 1)
        .select(
            "product_id",
            F.col("rows").cast("long").alias("rows"),
            F.col("distinct_costs").cast("long").alias("distinct_costs"),
            "min_cost",
            "max_cost",
        )
    )


def with_name_key(products: DataFrame, length: int = 12, name_col: str = "product_name") -> DataFrame:
    """Add ``name_key``, the catalogue-style id derived from the name column."""
    require_columns(products, [name_col], "catalogue")
    return products.withColumn("name_key", name_key(name_col, length))
