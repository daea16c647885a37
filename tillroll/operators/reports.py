"""Sales reports over baskets, customers, products and the flat purchase log.

Revenue figures are sums of ``total_cost`` over the priced, enriched lines, where a
line is repeated once per matching customer row and per matching catalogue row. To
keep that exact without the line-level joins, every report:

1. explodes baskets once, keeping one marker row for baskets without items;
2. joins the catalogue reduced to one row per product id (a broadcast of a bounded
   table) - a line's revenue is ``amount x sum of its catalogue cost numbers``;
3. aggregates to the report's grain plus ``customer_id`` (partial aggregation first);
4. only then joins the customer copy count, one row per customer, and scales revenue.

The customer join therefore sees aggregated rows, so the guest account or any other
heavy customer contributes one row per group instead of millions of lines. Reports
grouped by date, hour or product skip step 3 when the customer table passes the
broadcast check: the copy count is then attached to the lines map-side and the
lines aggregate straight to the report's grain in one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.costs import cost_value
from tillroll.functions.times import filing_day, iso_day, purchase_day, purchase_hour, valid_datetime
from tillroll.operators.joins import BROADCAST_MAX_ROWS, fits_broadcast, join_dimension, no_hot_keys
from tillroll.operators.scoring import customer_copies, product_prices
from tillroll.tables import BASKET_COLUMNS, require_columns


def basket_line_facts(
    baskets: DataFrame, products: DataFrame, *, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """One row per basket item, plus one marker row per basket without items.

    Columns: the basket columns except ``items``, then ``is_basket`` (1 on exactly one
    row per basket), ``is_line`` (1 per item, null items included), ``amount``,
    ``product_id``, ``revenue`` (before the customer copy count),
    ``enriched_units`` (amount x catalogue rows), ``priced_units`` (amount x catalogue
    rows with a cost) and ``enriched_lines`` (priced lines the item becomes, before the
    customer copy count).
    """
    require_columns(baskets, BASKET_COLUMNS, "baskets")
    exploded = baskets.select(
        "date",
        "customer_id",
        "datetime",
        "order_number",
        F.posexplode_outer("items").alias("pos", "item"),
    )
    facts = exploded.select(
        "date",
        "customer_id",
        "datetime",
        "order_number",
        F.when(F.col("pos").isNull() | (F.col("pos") == 0), F.lit(1)).otherwise(F.lit(0)).alias("is_basket"),
        F.when(F.col("pos").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("is_line"),
        F.col("item")["amount"].cast("double").alias("amount"),
        F.col("item")["product_id"].alias("product_id"),
    )
    prices = product_prices(products)
    joined = join_dimension(
        facts, prices, "product_id", size_source=products, max_broadcast_rows=max_broadcast_rows
    )
    return joined.select(
        *[c for c in facts.columns],
        (F.col("amount") * F.col("cost_sum")).alias("revenue"),
        (F.col("amount") * F.coalesce(F.col("catalogue_rows"), F.lit(1))).alias("enriched_units"),
        (F.col("amount") * F.col("costed_rows")).alias("priced_units"),
        (F.col("is_line") * F.coalesce(F.col("catalogue_rows"), F.lit(1))).alias("enriched_lines"),
    )


def _scale_by_copies(
    df: DataFrame, customers: DataFrame, max_broadcast_rows: int
) -> DataFrame:
    copies = customer_copies(customers)
    # ``df`` is already aggregated to one row per customer and group, so no key is hot.
    joined = join_dimension(
        df,
        copies,
        "customer_id",
        max_broadcast_rows=max_broadcast_rows,
        hot=no_hot_keys(df, "customer_id"),
    )
    return joined.withColumn("copies", F.coalesce(F.col("copies"), F.lit(1)).cast("double"))


def _copies_on_lines(facts: DataFrame, customers: DataFrame, max_broadcast_rows: int) -> DataFrame | None:
    """Facts with the customer copy count attached map-side by a broadcast join, or
    None when too many customers have several rows to broadcast them (then the caller
    aggregates per customer first and joins the counts to far fewer rows)."""
    copies = customer_copies(customers)
    if not fits_broadcast(copies, max_broadcast_rows):
        return None
    return facts.join(F.broadcast(copies), "customer_id", "left").withColumn(
        "copies", F.coalesce(F.col("copies"), F.lit(1)).cast("double")
    )


def daily_sales_summary(
    baskets: DataFrame, customers: DataFrame, products: DataFrame, *, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Per filing date: baskets, lines, units and revenue."""
    facts = basket_line_facts(baskets, products, max_broadcast_rows=max_broadcast_rows)
    lined = _copies_on_lines(facts, customers, max_broadcast_rows)
    if lined is not None:
        return lined.groupBy("date").agg(
            F.sum("is_basket").cast("long").alias("baskets"),
            F.sum("is_line").cast("long").alias("lines"),
            F.sum("amount").alias("units"),
            F.sum(F.col("revenue") * F.col("copies")).alias("revenue"),
        )
    per_customer = facts.groupBy("date", "customer_id").agg(
        F.sum("is_basket").alias("baskets"),
        F.sum("is_line").alias("lines"),
        F.sum("amount").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    scaled = _scale_by_copies(per_customer, customers, max_broadcast_rows)
    return scaled.groupBy("date").agg(
        F.sum("baskets").cast("long").alias("baskets"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("units").alias("units"),
        F.sum(F.col("revenue") * F.col("copies")).alias("revenue"),
    )


def customer_order_history(
    baskets: DataFrame, customers: DataFrame, products: DataFrame, *, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Per customer id: baskets, distinct orders, first and last date, units, spend."""
    return customer_totals(baskets, customers, products, max_broadcast_rows=max_broadcast_rows).drop("avg_unit_price")


def customer_totals(
    baskets: DataFrame, customers: DataFrame, products: DataFrame, *, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """The order history with ``avg_unit_price``, the mean cost of the units that have one.

    Repeated customer and catalogue rows multiply the spend, but cancel in that mean.
    """
    facts = basket_line_facts(baskets.where(F.col("customer_id").isNotNull()), products, max_broadcast_rows=max_broadcast_rows)
    per_order = facts.groupBy("customer_id", "order_number").agg(
        F.sum("is_basket").alias("baskets"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("amount").alias("units"),
        F.sum("priced_units").alias("priced_units"),
        F.sum("revenue").alias("spend"),
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.sum("baskets").cast("long").alias("baskets"),
        F.count("order_number").alias("orders"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("units").alias("units"),
        F.sum("priced_units").alias("priced_units"),
        F.sum("spend").alias("spend"),
    )
    scaled = _scale_by_copies(per_customer, customers, max_broadcast_rows)
    return scaled.select(
        "customer_id",
        "baskets",
        "orders",
        "first_date",
        "last_date",
        "units",
        (F.col("spend") * F.col("copies")).alias("spend"),
        F.try_divide("spend", "priced_units").alias("avg_unit_price"),
    )


def customer_monthly_spend(
    baskets: DataFrame, customers: DataFrame, products: DataFrame, *, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Per customer id and filing month ``yyyyMM``: distinct orders, baskets, spend."""
    facts = basket_line_facts(baskets, products, max_broadcast_rows=max_broadcast_rows).withColumn(
        "month", F.floor(F.col("date") / F.lit(100)).cast("int")
    )
    per_order = facts.groupBy("customer_id", "month", "order_number").agg(
        F.sum("is_basket").alias("baskets"), F.sum("revenue").alias("spend")
    )
    per_month = per_order.groupBy("customer_id", "month").agg(
        F.count("order_number").alias("orders"),
        F.sum("baskets").cast("long").alias("baskets"),
        F.sum("spend").alias("spend"),
    )
    scaled = _scale_by_copies(per_month, customers, max_broadcast_rows)
    return scaled.select(
        "customer_id", "month", "orders", "baskets", (F.col("spend") * F.col("copies")).alias("spend")
    )


def hourly_sales_profile(
    baskets: DataFrame, customers: DataFrame, products: DataFrame, *, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Per hour of the purchase time: baskets, units and revenue (valid times only)."""
    valid = baskets.where(valid_datetime("datetime"))
    facts = basket_line_facts(valid, products, max_broadcast_rows=max_broadcast_rows).withColumn(
        "hour", purchase_hour("datetime")
    )
    lined = _copies_on_lines(facts, customers, max_broadcast_rows)
    if lined is not None:
        return lined.groupBy("hour").agg(
            F.sum("is_basket").cast("long").alias("baskets"),
            F.sum("amount").alias("units"),
            F.sum(F.col("revenue") * F.col("copies")).alias("revenue"),
        )
    per_customer = facts.groupBy("hour", "customer_id").agg(
        F.sum("is_basket").alias("baskets"),
        F.sum("amount").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    scaled = _scale_by_copies(per_customer, customers, max_broadcast_rows)
    return scaled.groupBy("hour").agg(
        F.sum("baskets").cast("long").alias("baskets"),
        F.sum("units").alias("units"),
        F.sum(F.col("revenue") * F.col("copies")).alias("revenue"),
    )


def _top(df: DataFrame, n: int, value: str, key: str) -> DataFrame:
    """The ``n`` rows with the largest ``value``, ties by ``key`` ascending, ranked.

    ``orderBy().limit()`` plans as a per-task top-n and a final merge of n rows per
    task; the rank is numbered over those n rows only.
    """
    ordering = [F.col(value).desc(), F.col(key).asc()]
    top = df.orderBy(*ordering).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)))


def top_customers_by_spend(
    baskets: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    n: int = 10,
    *,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """The ``n`` customers with the highest spend (priced lines), ranked 1..n."""
    facts = basket_line_facts(baskets.where(F.col("customer_id").isNotNull()), products, max_broadcast_rows=max_broadcast_rows)
    per_customer = facts.groupBy("customer_id").agg(F.sum("revenue").alias("spend"))
    scaled = _scale_by_copies(per_customer, customers, max_broadcast_rows)
    spend = scaled.select("customer_id", (F.col("spend") * F.col("copies")).alias("spend")).where(
        F.col("spend").isNotNull()
    )
    return _top(spend, n, "spend", "customer_id").select("rank", "customer_id", "spend")


def product_revenue_ranking(
    baskets: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    n: int = 20,
    *,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """The ``n`` products with the largest revenue over all priced lines, ranked."""
    item = F.explode(F.col("items"))
    sold = baskets.select("customer_id", item.alias("item")).select("customer_id", "item.product_id", F.col("item.amount").cast("double").alias("amount"))
    sold = sold.where(F.col("product_id").isNotNull())
    lined = _copies_on_lines(sold, customers, max_broadcast_rows)
    if lined is None:
        per_pair = sold.groupBy("product_id", "customer_id").agg(F.sum("amount").alias("amount"))
        lined = _scale_by_copies(per_pair, customers, max_broadcast_rows)
    # units are summed before prices are attached, so that one row per product moves
    units = lined.groupBy("product_id").agg(F.sum(F.col("amount") * F.col("copies")).alias("amount"))
    priced = join_dimension(units, product_prices(products), "product_id", size_source=products, max_broadcast_rows=max_broadcast_rows)
    per_product = priced.select(
        "product_id",
        (F.col("amount") * F.col("cost_sum")).alias("revenue"),
        (F.col("amount") * F.coalesce(F.col("catalogue_rows"), F.lit(1))).alias("units"),
    )
    ranked = _top(per_product.where(F.col("revenue").isNotNull()), n, "revenue", "product_id")
    return ranked.select("rank", "product_id", "revenue", "units")


def _customer_cities(customers: DataFrame) -> DataFrame:
    """Customer rows as ``(customer_id, city, copies)`` with the city trimmed and
    lower-cased; copies counts the rows behind each pair."""
    return customers.groupBy("customer_id", F.lower(F.trim(F.col("city"))).alias("city")).agg(
        F.count(F.lit(1)).alias("copies")
    )


def city_revenue(
    baskets: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    start_date: int = 20220601,
    *,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Per customer city (trimmed, lower-cased): revenue, active customers and the
    number of priced lines, from ``start_date`` on. Lines without a customer row or
    with a null city fall under a null city."""
    since = baskets.where(F.col("date") >= F.lit(int(start_date)))
    facts = basket_line_facts(since, products, max_broadcast_rows=max_broadcast_rows)
    per_customer = facts.groupBy("customer_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("enriched_lines").alias("lines"),
    ).where(F.col("lines") > 0)
    cities = _customer_cities(customers)
    joined = join_dimension(
        per_customer,
        cities,
        "customer_id",
        size_source=customers,
        max_broadcast_rows=max_broadcast_rows,
        hot=no_hot_keys(per_customer, "customer_id"),
    )
    copies = F.coalesce(F.col("copies"), F.lit(1))
    per_city_customer = joined.groupBy("city", "customer_id").agg(
        F.sum(F.col("revenue") * copies).alias("revenue"),
        F.sum(F.col("lines") * copies).alias("lines"),
    )
    return per_city_customer.groupBy("city").agg(
        F.sum("revenue").alias("revenue"),
        F.count("customer_id").alias("customers"),
        F.sum("lines").cast("long").alias("lines"),
    )


def purchases_daily_spend(
    purchases: DataFrame, products: DataFrame, *, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Per customer id and purchase day: lines, units and spend from the flat log."""
    require_columns(purchases, ["customer_id", "product_id", "amount", "purchase_datetime"], "purchases")
    prices = product_prices(products).select("product_id", "cost_sum")
    joined = join_dimension(
        purchases, prices, "product_id", size_source=products, max_broadcast_rows=max_broadcast_rows
    )
    return joined.groupBy("customer_id", iso_day("purchase_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").alias("units"),
        F.sum(F.col("amount").cast("double") * F.col("cost_sum")).alias("spend"),
    )


def purchases_to_baskets(purchases: DataFrame) -> DataFrame:
    """Nest the flat purchase log into one basket per customer id and purchase day.

    Items are ordered by product id then amount, nulls first. The group is the unit
    of output here - each basket row holds all of its lines.
    """
    require_columns(purchases, ["customer_id", "product_id", "amount", "purchase_datetime"], "purchases")
    grouped = purchases.groupBy("customer_id", "purchase_datetime").agg(
        F.sort_array(F.collect_list(F.struct("product_id", "amount"))).alias("__sorted"),
        F.count(F.lit(1)).alias("lines"),
    )
    return grouped.select(
        "customer_id",
        "purchase_datetime",
        F.transform(
            "__sorted", lambda x: F.struct(x["amount"].alias("amount"), x["product_id"].alias("product_id"))
        ).alias("items"),
        "lines",
    )


# Lower bounds of the basket value bands, in currency units.
VALUE_BAND_BOUNDS = [0, 10, 25, 50, 100, 250, 500]


def basket_value_bands(
    baskets: DataFrame, customers: DataFrame, products: DataFrame, *, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Baskets and revenue per band of basket value, to size promotions by ticket.

    A basket record's value is the sum of ``total_cost`` over its priced lines (null
    when none is priced). ``band_from`` is the largest bound in ``VALUE_BAND_BOUNDS``
    not above the value; values below the first bound and null values form the null
    band. Each record is numbered in the scan, so its lines (exploded next to each
    other in one task) are summed map-side and the shuffle carries one row per basket.
    """
    require_columns(baskets, ["customer_id", "items"], "baskets")
    rows = baskets.select("customer_id", "items").withColumn("__row", F.monotonically_increasing_id())
    items = rows.select("__row", "customer_id", F.explode_outer("items").alias("item")).select(
        "__row",
        "customer_id",
        F.col("item")["amount"].cast("double").alias("amount"),
        F.col("item")["product_id"].alias("product_id"),
    )
    prices = product_prices(products).select("product_id", "cost_sum")
    priced = join_dimension(items, prices, "product_id", size_source=products, max_broadcast_rows=max_broadcast_rows)
    per_basket = priced.groupBy("__row", "customer_id").agg(F.sum(F.col("amount") * F.col("cost_sum")).alias("value"))
    scaled = join_dimension(
        per_basket,
        customer_copies(customers),
        "customer_id",
        max_broadcast_rows=max_broadcast_rows,
    ).withColumn("value", F.col("value") * F.coalesce(F.col("copies"), F.lit(1)))
    band = F.lit(None).cast("int")
    for bound in VALUE_BAND_BOUNDS:
        band = F.when(F.col("value") >= F.lit(float(bound)), F.lit(bound)).otherwise(band)
    return scaled.groupBy(band.alias("band_from")).agg(
        F.count(F.lit(1)).alias("baskets"),
        F.sum("value").alias("revenue"),
    )


def repeat_purchase_intervals(baskets: DataFrame) -> DataFrame:
    """Distribution of days between a customer's consecutive orders.

    An order is a non-null ``(customer_id, order_number)``; its day is the earliest
    filing date among its records, so amended filings do not count as new orders.
    For each gap length: ``occurrences`` (pairs of consecutive orders that far apart,
    0 for orders on the same day) and ``customers`` (distinct customers with such a
    gap). Orders are first counted per customer and day, so the per-customer window
    holds at most one row per active day however many orders a customer places.
    """
    require_columns(baskets, ["customer_id", "order_number", "date"], "baskets")
    orders = (
        baskets.where(F.col("customer_id").isNotNull() & F.col("order_number").isNotNull())
        .groupBy("customer_id", "order_number")
        .agg(F.min("date").alias("date"))
    )
    days = orders.groupBy("customer_id", "date").agg(F.count(F.lit(1)).alias("orders")).withColumn(
        "day", filing_day("date")
    )
    previous = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    with_prev = days.withColumn("previous", previous)
    between_days = with_prev.where(F.col("previous").isNotNull()).select(
        "customer_id", F.datediff("day", "previous").alias("gap_days"), F.lit(1).cast("long").alias("n")
    )
    same_day = days.where(F.col("orders") > 1).select(
        "customer_id", F.lit(0).alias("gap_days"), (F.col("orders") - 1).alias("n")
    )
    per_customer = between_days.unionByName(same_day).groupBy("gap_days", "customer_id").agg(
        F.sum("n").alias("n")
    )
    return per_customer.groupBy("gap_days").agg(
        F.sum("n").cast("long").alias("occurrences"),
        F.count(F.lit(1)).alias("customers"),
    )


def cohort_retention(baskets: DataFrame) -> DataFrame:
    """Customers per first-order month (cohort) still ordering in each later month.

    A customer's cohort is the filing month (``yyyyMM``) of their first basket with an
    order number; ``customers`` counts the cohort's customers with at least one such
    basket in ``month``, so the row with ``month = cohort_month`` is the cohort size.
    Baskets are reduced to one row per customer and month before the cohort is joined
    back, so a heavy customer contributes a handful of rows.
    """
    require_columns(baskets, ["customer_id", "order_number", "date"], "baskets")
    active = (
        baskets.where(F.col("customer_id").isNotNull() & F.col("order_number").isNotNull())
        .select("customer_id", F.floor(F.col("date") / F.lit(100)).cast("int").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    return (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


GUEST_NAME = "Store Guest Account"


def guest_share_by_day(
    baskets: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    guest_id: str | None = None,
    *,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Per filing date: baskets and revenue, and the store guest account's share of both.

    The guest is ``guest_id``, or else every customer id named ``Store Guest Account``.
    Revenue is what the items cost, each counted once per catalogue row and however often
    the customer is listed. A share of no revenue is null.
    """
    facts = basket_line_facts(baskets, products, max_broadcast_rows=max_broadcast_rows)
    if guest_id is None:
        guests = customers.where(F.col("name") == GUEST_NAME).select("customer_id", F.lit(True).alias("guest")).distinct()
        marked = join_dimension(facts, guests, "customer_id", max_broadcast_rows=max_broadcast_rows)
    else:
        marked = facts.withColumn("guest", F.col("customer_id") == guest_id)
    nothing = F.lit(0.0)
    days = marked.groupBy("date").agg(
        F.sum("is_basket").alias("baskets"),
        F.coalesce(F.sum(F.when(F.col("guest"), F.col("is_basket"))), F.lit(0)).alias("guest_baskets"),
        F.coalesce(F.sum("revenue"), nothing).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("guest"), F.col("revenue"))), nothing).alias("guest_revenue"),
    )
    return days.select(
        "date",
        "baskets",
        "guest_baskets",
        (F.col("guest_baskets") / F.col("baskets")).alias("basket_share"),
        "revenue",
        "guest_revenue",
        F.try_divide("guest_revenue", "revenue").alias("revenue_share"),
    )


def sales_log_reconciliation(baskets: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchase days and products whose units differ between baskets and the purchase log.

    Both sides are stacked and summed in one aggregation, so a popular product is reduced
    in every task before the shuffle. Entries without a valid day, product or amount are
    left out.
    """
    sold = baskets.select(purchase_day("datetime").alias("day"), F.explode("items").alias("item")).select(
        "day",
        F.col("item")["product_id"].alias("product_id"),
        F.col("item")["amount"].cast("double").alias("basket_units"),
        F.lit(None).cast("long").alias("log_units"),
    )
    logged = purchases.select(
        iso_day("purchase_datetime").alias("day"),
        "product_id",
        F.lit(None).cast("double").alias("basket_units"),
        F.col("amount").alias("log_units"),
    )
    entries = sold.unionByName(logged).where(
        F.col("day").isNotNull() & F.col("product_id").isNotNull() & F.coalesce("basket_units", "log_units").isNotNull()
    )
    return (
        entries.groupBy("day", "product_id")
        .agg(
            F.coalesce(F.sum("basket_units"), F.lit(0.0)).alias("basket_units"),
            F.coalesce(F.sum("log_units"), F.lit(0)).alias("log_units"),
        )
        .withColumn("difference", F.col("basket_units") - F.col("log_units"))
        .where(F.col("difference") != 0)
    )


def sales_cube(
    baskets: DataFrame, customers: DataFrame, products: DataFrame, *, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Priced lines, revenue and customers by month, city and product type, with all subtotals.

    A column that a row totals over is null; a value that is not known is ``(unknown)``.
    The product type is the last word but one of the product's name. Lines are reduced to
    one row per month, type and customer before the cube repeats them for its eight levels.
    """
    unknown = F.lit("(unknown)")
    words = F.filter(F.split(F.lower("product_name"), "[ -]"), lambda word: word != "")
    types = products.groupBy("product_id", F.when(F.size(words) >= 2, F.element_at(words, -2)).alias("product_type")).agg(
        F.count(F.lit(1)).alias("catalogue_rows"), F.sum(cost_value("cost")).alias("cost")
    )
    lines = baskets.select(F.floor(F.col("date") / 100).cast("int").alias("month"), "customer_id", F.explode("items").alias("item")).select(
        "month", "customer_id", F.col("item")["product_id"].alias("product_id"), F.col("item")["amount"].cast("double").alias("amount")
    )
    typed = join_dimension(lines, types, "product_id", size_source=products, max_broadcast_rows=max_broadcast_rows)
    per_customer = typed.groupBy("month", F.coalesce("product_type", unknown).alias("product_type"), "customer_id").agg(
        F.sum(F.coalesce("catalogue_rows", F.lit(1))).alias("lines"), F.sum(F.col("amount") * F.col("cost")).alias("revenue")
    )
    cities = customers.groupBy("customer_id", F.lower(F.trim("city")).alias("city")).agg(F.count(F.lit(1)).alias("copies"))
    placed = join_dimension(per_customer, cities, "customer_id", size_source=customers, max_broadcast_rows=max_broadcast_rows)
    copies = F.coalesce("copies", F.lit(1))
    return (
        placed.select(
            "month", F.coalesce("city", unknown).alias("city"), "product_type", "customer_id",
            (F.col("lines") * copies).alias("lines"), (F.col("revenue") * copies).alias("revenue"),
        )
        .cube("month", "city", "product_type")
        .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.count_distinct("customer_id").alias("customers"))
    )
