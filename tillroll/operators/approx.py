"""Bounded-error summaries: distinct customers, unit-price quantiles, heavy products.

Each one is a single aggregation whose partial state is small and mergeable
(HyperLogLog++ registers, quantile summaries, per-product sums), so the shuffle
carries sketches instead of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.costs import as_double
from tillroll.operators.lines import flatten_baskets
from tillroll.tables import require_columns

# Relative standard deviation of the HyperLogLog++ estimate.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
ORDER_AVERAGE_QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_customers_per_day(baskets: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null customer ids per filing date."""
    require_columns(baskets, ["date", "customer_id"], "baskets")
    return baskets.groupBy("date").agg(
        F.approx_count_distinct("customer_id", rsd=rsd).alias("customers_estimate")
    )


def approx_quantiles(
    values: DataFrame, column: str, quantiles=ORDER_AVERAGE_QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row per requested quantile with a value taken from ``column``.

    The rank of the value is within ``n / accuracy`` of ``q x n``; null when there are
    no values.
    """
    qs = [float(q) for q in quantiles]
    summary = values.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(F.col(column), qs, accuracy).alias("__values")
    )
    return summary.select(F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("__i", "quantile"), "__values").select(
        "quantile", F.element_at("__values", F.col("__i") + 1).alias("value")
    )


def order_average_quantiles(sums: DataFrame, quantiles=ORDER_AVERAGE_QUANTILES) -> DataFrame:
    """Quantiles of the order average unit price, one value per order."""
    averages = sums.select(as_double("average_exact").alias("order_average"))
    return approx_quantiles(averages, "order_average", quantiles)


def top_products_by_units(baskets: DataFrame, share: float = 0.01) -> DataFrame:
    """Products whose units reach ``share`` of all units sold, with their units.

    Per-product sums are combined map-side, so the shuffle carries at most one row
    per product and task; the total enters as a scalar subquery. The figures are
    exact, which is within every error bound.
    """
    lines = flatten_baskets(baskets).where(F.col("product_id").isNotNull() & F.col("amount").isNotNull())
    per_product = lines.groupBy("product_id").agg(F.sum(F.col("amount").cast("double")).alias("units_estimate"))
    total = lines.agg(F.sum(F.col("amount").cast("double"))).scalar()
    return per_product.where(F.col("units_estimate") >= total * F.lit(float(share)))
