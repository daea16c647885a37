"""Order totals, the global unit-price baseline and customer scores.

Semantics:

* An order is a ``(customer_id, order_number)`` pair; null is a value of its own and
  the filing date is not part of the key, so an order filed on several dates is one
  group.
* ``order_total_cost`` sums the line costs and ``order_total_items`` the quantities of
  the order's enriched lines (multiplied lines count each time);
  ``order_average`` is their quotient - the quantity-weighted unit price.
* The baseline is the mean of the **distinct** non-null order averages. Averages
  are compared exactly: each is the exact decimal quotient of exact decimal sums, so
  two orders whose averages differ only in the last bit of a double count once, and
  the baseline does not depend on summation order or partitioning.
* A score is ``order_average / baseline``; ``special_client`` is 1 when the average is
  strictly above the baseline. Orders with a null key or a null average get a null
  score and 0. The list holds each distinct ``(customer_id, score, flag)`` once.

Plan shape. Instead of joining every line to every duplicate catalogue and customer
row, the catalogue is first reduced to one row per product id (row count and summed
cost numbers) and the customer table to one row per id (copy count). A line matching
``k`` catalogue rows contributes ``amount x sum(costs)`` and ``k x amount``; every line
of an order shares one customer, so the customer copy count scales the order's sums
and cancels in its average. Scoring therefore never touches the customer table, and
the line-level join is a broadcast of a bounded catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.costs import (
    COST_EXACT,
    as_double,
    cost_exact,
    cost_value,
    exact_ratio,
    quantity_exact,
)
from tillroll.operators.joins import BROADCAST_MAX_ROWS, join_dimension
from tillroll.operators.lines import (
    DEFAULT_START_DATE,
    PRICED_COLUMNS,
    filter_since,
    flatten_baskets,
    priced_lines,
)
from tillroll.tables import require_columns

ORDER_KEY = ["customer_id", "order_number"]
_BASELINE_SUM = T.DecimalType(38, 18)


def product_prices(products: DataFrame) -> DataFrame:
    """One row per ``product_id`` of the catalogue.

    ``catalogue_rows`` counts its rows (each multiplies a basket line), ``cost_sum`` and
    ``cost_sum_exact`` add the numbers its cost texts spell (null when none does).
    """
    require_columns(products, ["product_id", "cost"], "products")
    return products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("catalogue_rows"),
        F.sum(cost_value("cost")).alias("cost_sum"),
        F.sum(cost_exact("cost")).cast(COST_EXACT).alias("cost_sum_exact"),
        F.count(cost_value("cost")).alias("costed_rows"),
    )


def customer_copies(customers: DataFrame) -> DataFrame:
    """Each ``customer_id`` that several customer rows carry, with their number.

    Nearly all ids have a single row, so what is left is small enough to send to every task."""
    require_columns(customers, ["customer_id"], "customers")
    return customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def priced_line_sums(
    lines: DataFrame,
    products: DataFrame,
    *,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Lines with what they add to order sums, duplicates of the catalogue included.

    Adds ``line_cost`` (double), ``line_units`` (double), and their exact decimal
    twins. One output row per input line.
    """
    prices = product_prices(products)
    joined = join_dimension(
        lines, prices, "product_id", size_source=products, max_broadcast_rows=max_broadcast_rows
    )
    rows = F.coalesce(F.col("catalogue_rows"), F.lit(1))
    amount = F.col("amount").cast("double")
    qty = quantity_exact(F.col("amount"))
    return joined.select(
        *lines.columns,
        (amount * F.col("cost_sum")).alias("line_cost"),
        (amount * rows).alias("line_units"),
        (qty * F.col("cost_sum_exact")).alias("line_cost_exact"),
        (qty * rows).alias("line_units_exact"),
        F.col("catalogue_rows"),
        F.col("costed_rows"),
    )


def order_sums(
    baskets: DataFrame,
    products: DataFrame,
    start_date: int | None = DEFAULT_START_DATE,
    *,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    exact: bool = True,
) -> DataFrame:
    """Per order: cost and unit sums, line count and, with ``exact``, exact decimal
    sums and the exact average (needed wherever averages are compared).

    Sums are before the customer copy count, which cancels in the average.
    Partial aggregation runs before the shuffle, so the exchange carries one row per
    order and task rather than one per line.
    """
    if start_date is not None:
        baskets = filter_since(baskets, start_date)
    lines = priced_line_sums(flatten_baskets(baskets), products, max_broadcast_rows=max_broadcast_rows)
    aggregates = [
        F.sum("line_cost").alias("cost"),
        F.sum("line_units").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    ]
    if not exact:
        return lines.groupBy(*ORDER_KEY).agg(*aggregates)
    sums = lines.groupBy(*ORDER_KEY).agg(
        *aggregates,
        F.sum("line_cost_exact").alias("cost_exact"),
        F.sum("line_units_exact").alias("units_exact"),
    )
    return sums.withColumn("average_exact", exact_ratio("cost_exact", "units_exact"))


def _average_double(sums: DataFrame) -> Column:
    plain = F.try_divide(F.col("cost"), F.col("units"))
    if "average_exact" not in sums.columns:
        return plain
    return F.coalesce(as_double("average_exact"), plain)


def order_totals_from_sums(
    sums: DataFrame,
    customers: DataFrame,
    *,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Scale order sums by the customer copy count and name the report columns."""
    copies = customer_copies(customers)
    # One row per order: a customer with many orders is a hot key here, so the
    # fallback join samples for heavy customers.
    joined = join_dimension(
        sums, copies, "customer_id", max_broadcast_rows=max_broadcast_rows
    )
    m = F.coalesce(F.col("copies"), F.lit(1)).cast("double")
    cost = F.coalesce(as_double("cost_exact"), F.col("cost")) if "cost_exact" in sums.columns else F.col("cost")
    return joined.select(
        "customer_id",
        "order_number",
        (cost * m).alias("order_total_cost"),
        (F.col("units") * m).alias("order_total_items"),
        _average_double(sums).alias("order_average"),
    )


def order_totals(
    baskets: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    start_date: int | None = DEFAULT_START_DATE,
    *,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Each order's total cost, total quantity and quantity-weighted unit price.

    The figures are reported as doubles, so the exact decimal sums are skipped.
    """
    sums = order_sums(baskets, products, start_date, max_broadcast_rows=max_broadcast_rows, exact=False)
    return order_totals_from_sums(sums, customers, max_broadcast_rows=max_broadcast_rows)


def baseline_exact(sums: DataFrame) -> DataFrame:
    """One row: ``baseline_exact``, the exact mean of the distinct non-null averages."""
    distinct_averages = sums.where(F.col("average_exact").isNotNull()).select("average_exact").distinct()
    return distinct_averages.agg(
        F.avg(F.col("average_exact").cast(_BASELINE_SUM)).alias("baseline_exact")
    )


def distinct_mean_baseline(sums: DataFrame) -> DataFrame:
    """One row, ``baseline`` double: the mean of the distinct order averages."""
    return baseline_exact(sums).select(as_double("baseline_exact").alias("baseline"))


def score_orders(sums: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, client_specialness_score, special_client)`` rows.

    The baseline enters as one scalar subquery, evaluated once before the tasks run;
    it is projected into a column first so the score and the flag share it.
    """
    baseline = baseline_exact(sums).select("baseline_exact").scalar()
    keyed = sums.select(
        "customer_id",
        F.when(
            F.col("customer_id").isNotNull() & F.col("order_number").isNotNull(),
            F.col("average_exact"),
        ).alias("scored_average"),
    ).distinct()
    with_baseline = keyed.select("customer_id", "scored_average", baseline.alias("__baseline"))
    return with_baseline.select(
        "customer_id",
        F.try_divide(as_double("scored_average"), as_double("__baseline")).alias("client_specialness_score"),
        F.when(F.col("scored_average") > F.col("__baseline"), F.lit(1)).otherwise(F.lit(0)).alias("special_client"),
    )


def score_customers(
    baskets: DataFrame,
    products: DataFrame,
    start_date: int | None = DEFAULT_START_DATE,
    *,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """The scored customer list for baskets filed from ``start_date`` on."""
    return score_orders(order_sums(baskets, products, start_date, max_broadcast_rows=max_broadcast_rows))


def attach_order_totals(priced: DataFrame, totals: DataFrame) -> DataFrame:
    """Every priced line with its order's totals; null-key lines get null totals.

    Order totals grow with the lines, so this is a shuffle join. Lines without a full key
    match nothing and are spread over its tasks by their content; adaptive execution
    splits an order that is too large for one task.
    """
    require_columns(priced, ORDER_KEY, "priced lines")
    figures = ["order_total_cost", "order_total_items", "order_average"]
    require_columns(totals, ORDER_KEY + figures, "order totals")
    keyed = F.col("customer_id").isNotNull() & F.col("order_number").isNotNull()
    spread = F.when(keyed, F.lit(0).cast("long")).otherwise(F.xxhash64(*priced.columns))
    joined = priced.withColumn("__spread", spread).join(
        totals.select(*ORDER_KEY, *figures, F.lit(0).cast("long").alias("__spread")), [*ORDER_KEY, "__spread"], "left"
    )
    return joined.select(*priced.columns, *figures)


def lines_with_order_totals(
    baskets: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    start_date: int | None = DEFAULT_START_DATE,
    *,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Priced lines from ``start_date`` on, each with its order's totals."""
    priced = priced_lines(baskets, customers, products, start_date, max_broadcast_rows=max_broadcast_rows)
    sums = order_sums(baskets, products, start_date, max_broadcast_rows=max_broadcast_rows, exact=False)
    totals = order_totals_from_sums(sums, customers, max_broadcast_rows=max_broadcast_rows)
    return attach_order_totals(priced.select(*PRICED_COLUMNS), totals)
