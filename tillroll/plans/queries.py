"""Named queries over a folder of stored tables.

Every function takes a session and the folder holding ``baskets``, ``customers``,
``products`` and ``purchases`` (one Parquet table each) and returns a lazy DataFrame
(queries that store tables write them first, under the session's checkpoint
folder, and return what they read back). Defaults follow the business rules:
scoring starts at filing date 20220601 and the price threshold is 30.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (
    activity,
    approx,
    centrality,
    cleaning,
    features,
    history,
    itemsets,
    lines,
    matching,
    predictions,
    pricing,
    quality,
    reports,
    scoring,
    sequences,
    sessions,
    upsert,
)
from tillroll.operators.joins import BROADCAST_MAX_ROWS, fits_broadcast
from tillroll.operators.lines import DEFAULT_START_DATE
from tillroll.plans import jobs
from tillroll.session import work_dir
from tillroll.sources import io
from tillroll.tables import BASKET_COLUMNS, PRODUCT_SCHEMA, Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# --- line pipeline -------------------------------------------------------------


def filter_since(spark: SparkSession, root: str, start_date: int = DEFAULT_START_DATE) -> DataFrame:
    """Baskets filed on or after the start date, unchanged."""
    return lines.filter_since(_t(spark, root).baskets, start_date)


def flatten_baskets(spark: SparkSession, root: str) -> DataFrame:
    """One row per basket item with amount and product id lifted out."""
    return lines.flatten_baskets(_t(spark, root).baskets)


def enrich_lines(spark: SparkSession, root: str) -> DataFrame:
    """All basket lines with customer name and product name and cost attached."""
    t = _t(spark, root)
    return lines.enrich_lines(lines.flatten_baskets(t.baskets), t.customers, t.products)


def line_cost(spark: SparkSession, root: str) -> DataFrame:
    """Enriched lines priced as cost x amount."""
    t = _t(spark, root)
    return lines.priced_lines(t.baskets, t.customers, t.products)


def priced_lines_report(spark: SparkSession, root: str, start_date: int = DEFAULT_START_DATE) -> DataFrame:
    """Priced lines since the start date, sorted by customer id."""
    t = _t(spark, root)
    return lines.lines_by_customer(lines.priced_lines(t.baskets, t.customers, t.products, start_date))


# --- scoring -------------------------------------------------------------------


def order_totals(spark: SparkSession, root: str, start_date: int = DEFAULT_START_DATE) -> DataFrame:
    """Each order's cost, quantity and quantity-weighted unit price."""
    t = _t(spark, root)
    return scoring.order_totals(t.baskets, t.customers, t.products, start_date)


def attach_order_totals(spark: SparkSession, root: str, start_date: int = DEFAULT_START_DATE) -> DataFrame:
    """Priced lines with their order's totals."""
    t = _t(spark, root)
    return scoring.lines_with_order_totals(t.baskets, t.customers, t.products, start_date)


def distinct_mean_baseline(spark: SparkSession, root: str, start_date: int = DEFAULT_START_DATE) -> DataFrame:
    """The mean of the distinct order average unit prices."""
    t = _t(spark, root)
    return scoring.distinct_mean_baseline(scoring.order_sums(t.baskets, t.products, start_date))


def score_customers(spark: SparkSession, root: str, start_date: int = DEFAULT_START_DATE) -> DataFrame:
    """Each customer's distinct order scores against the baseline, with flags."""
    t = _t(spark, root)
    return scoring.score_customers(t.baskets, t.products, start_date)


def scoring_history_job(spark: SparkSession, root: str, start_date: int = DEFAULT_START_DATE) -> DataFrame:
    """Orders, baseline and special customers, gained and lost, of each daily scoring run."""
    t, target = _t(spark, root), work_dir(spark, "order-versions")
    io.write_table(history.order_versions(t.baskets, t.products, start_date), target)
    return history.scoring_history(t.baskets, io.read_table(spark, io.DEFAULT_TABLE_FORMAT, target), start_date)


def special_clients_by_city(
    spark: SparkSession, root: str, start_date: int = DEFAULT_START_DATE, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Scored and flagged customers per (normalised) city of residence."""
    t = _t(spark, root)
    scored = scoring.score_customers(t.baskets, t.products, start_date).where(F.col("customer_id").isNotNull())
    per_customer = scored.groupBy("customer_id").agg(F.max("special_client").alias("special"))
    if fits_broadcast(t.customers, max_broadcast_rows):
        cities = t.customers.select("customer_id", F.lower(F.trim(F.col("city"))).alias("city")).distinct()
        joined = per_customer.join(F.broadcast(cities), "customer_id", "left")
    else:
        # Only customers that were scored need a city: semi-join before the distinct.
        relevant = t.customers.join(per_customer.select("customer_id"), "customer_id", "left_semi")
        cities = relevant.select("customer_id", F.lower(F.trim(F.col("city"))).alias("city")).distinct()
        joined = per_customer.join(cities, "customer_id", "left")
    per_city = joined.groupBy("city", "customer_id").agg(F.max("special").alias("special"))
    return per_city.groupBy("city").agg(
        F.count(F.lit(1)).alias("scored_customers"),
        F.count(F.when(F.col("special") == 1, F.lit(1))).alias("special_customers"),
    )


def special_client_contacts(
    spark: SparkSession, root: str, start_date: int = DEFAULT_START_DATE, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Flagged customers with their names and cities for follow-up."""
    t = _t(spark, root)
    scored = scoring.score_customers(t.baskets, t.products, start_date)
    flagged = (
        scored.where(F.col("customer_id").isNotNull() & (F.col("special_client") == 1))
        .groupBy("customer_id")
        .agg(
            F.max("client_specialness_score").alias("best_score"),
            F.count(F.lit(1)).alias("flagged_orders_scores"),
        )
    )
    if fits_broadcast(t.customers, max_broadcast_rows):
        contacts = F.broadcast(t.customers.select("customer_id", "name", "city").distinct())
    else:
        # Only flagged customers need contacts: semi-join before the distinct.
        relevant = t.customers.join(flagged.select("customer_id"), "customer_id", "left_semi")
        contacts = relevant.select("customer_id", "name", "city").distinct()
    return flagged.join(contacts, "customer_id", "left").select(
        "customer_id", "name", "city", "best_score", "flagged_orders_scores"
    )


# --- catalogue -----------------------------------------------------------------


def flag_high_price(spark: SparkSession, root: str, threshold: float = pricing.DEFAULT_PRICE_THRESHOLD) -> DataFrame:
    """Catalogue rows flagged when their cost is strictly above the threshold."""
    return pricing.flag_high_price(_t(spark, root).products, threshold)


def price_band_summary(spark: SparkSession, root: str, threshold: float = pricing.DEFAULT_PRICE_THRESHOLD) -> DataFrame:
    """Row count and summed cost per price band."""
    return pricing.price_band_summary(pricing.flag_high_price(_t(spark, root).products, threshold))


def product_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue ids listed with more than one name and cost content."""
    return pricing.product_id_conflicts(_t(spark, root).products)


def surrogate_key(spark: SparkSession, root: str, length: int = 12) -> DataFrame:
    """Catalogue rows with the name-derived hexadecimal key."""
    return pricing.with_name_key(_t(spark, root).products, length).select("product_name", "product_id", "name_key")


def products_cost_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogue row with its cost number and validity; invalid rows are
    stored in a quarantine table."""
    target = work_dir(spark, "cost-quarantine")
    return jobs.cost_validation_job(_t(spark, root).products, target)


# --- data quality ----------------------------------------------------------------


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer ids of the baskets, null included."""
    return quality.distinct_keys(_t(spark, root).baskets, "customer_id")


def dedupe_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct basket record exactly once."""
    return quality.dedupe_baskets(_t(spark, root).baskets)


def order_amendments_report(spark: SparkSession, root: str) -> DataFrame:
    """Order numbers filed with more than one distinct content."""
    return quality.order_amendments(_t(spark, root).baskets)


def late_baskets_report(spark: SparkSession, root: str) -> DataFrame:
    """Baskets and customers per filing lag in days."""
    return quality.late_filings(_t(spark, root).baskets)


def basket_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Baskets per number of items."""
    return quality.basket_size_histogram(_t(spark, root).baskets)


def orphan_customer_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Basket customer ids with no customer row."""
    t = _t(spark, root)
    return quality.orphan_customer_baskets(t.baskets, t.customers)


def unpriced_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines that cannot be priced, per product id, with the reason."""
    t = _t(spark, root)
    return quality.unpriced_lines(t.baskets, t.products)


def quarantine_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Every basket with its first failed check; clean and rejected rows are stored
    as separate tables."""
    base = work_dir(spark, "basket-quarantine")
    return jobs.quarantine_baskets_job(_t(spark, root).baskets, f"{base}/clean", f"{base}/quarantine")


# --- reports ----------------------------------------------------------------------


def daily_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Baskets, lines, units and revenue per filing date."""
    t = _t(spark, root)
    return reports.daily_sales_summary(t.baskets, t.customers, t.products)


def customer_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: baskets, orders, active dates, units and spend."""
    t = _t(spark, root)
    return reports.customer_order_history(t.baskets, t.customers, t.products)


def customer_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and filing month: orders, baskets and spend."""
    t = _t(spark, root)
    return reports.customer_monthly_spend(t.baskets, t.customers, t.products)


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Baskets, units and revenue per hour of the purchase time."""
    t = _t(spark, root)
    return reports.hourly_sales_profile(t.baskets, t.customers, t.products)


def top_customers_by_spend(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The customers with the highest spend, ranked."""
    t = _t(spark, root)
    return reports.top_customers_by_spend(t.baskets, t.customers, t.products, n)


def product_revenue_ranking(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The products with the largest revenue, ranked."""
    t = _t(spark, root)
    return reports.product_revenue_ranking(t.baskets, t.customers, t.products, n)


def city_revenue(spark: SparkSession, root: str, start_date: int = DEFAULT_START_DATE) -> DataFrame:
    """Revenue, active customers and lines per customer city since the start date."""
    t = _t(spark, root)
    return reports.city_revenue(t.baskets, t.customers, t.products, start_date)


def return_prediction_job(spark: SparkSession, root: str, cutoff: int = DEFAULT_START_DATE) -> DataFrame:
    """How likely each customer was to buy again after the cut-off date, and whether they did."""
    return predictions.return_probabilities(_t(spark, root).baskets, cutoff)


def product_recommendation_job(spark: SparkSession, root: str, cutoff: int = DEFAULT_START_DATE, k: int = 5) -> DataFrame:
    """Products that each customer has not bought yet but may buy next."""
    return predictions.recommend_products(_t(spark, root).baskets, cutoff, k)


def purchases_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Units and spend per customer and purchase day from the flat purchase log."""
    t = _t(spark, root)
    return reports.purchases_daily_spend(t.purchases, t.products)


def purchases_to_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Flat purchase lines nested into one basket per customer and day."""
    return reports.purchases_to_baskets(_t(spark, root).purchases)


# --- bounded-error summaries and basket analysis ----------------------------------


def approx_distinct_customers_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per filing date."""
    return approx.approx_distinct_customers_per_day(_t(spark, root).baskets)


def approx_order_average_quantiles(spark: SparkSession, root: str, start_date: int = DEFAULT_START_DATE) -> DataFrame:
    """Median and upper quantiles of the order average unit price."""
    t = _t(spark, root)
    return approx.order_average_quantiles(scoring.order_sums(t.baskets, t.products, start_date))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with at least 1% of all units sold."""
    return approx.top_products_by_units(_t(spark, root).baskets)


def frequent_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together in at least 0.05% of baskets (at least 2)."""
    return itemsets.frequent_pairs(_t(spark, root).baskets)


def product_pair_lift(spark: SparkSession, root: str) -> DataFrame:
    """Frequent product pairs with support, confidence both ways and lift."""
    return itemsets.pair_lift(_t(spark, root).baskets)


def repeat_purchase_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of days between customers' consecutive orders."""
    return reports.repeat_purchase_intervals(_t(spark, root).baskets)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each first-order month still ordering in later months."""
    return reports.cohort_retention(_t(spark, root).baskets)


def basket_value_bands(spark: SparkSession, root: str) -> DataFrame:
    """Baskets and revenue per band of basket value."""
    t = _t(spark, root)
    return reports.basket_value_bands(t.baskets, t.customers, t.products)


def guest_share_by_day(spark: SparkSession, root: str, guest_id: str | None = None) -> DataFrame:
    """The store guest account's share of baskets and revenue per filing date."""
    t = _t(spark, root)
    return reports.guest_share_by_day(t.baskets, t.customers, t.products, guest_id)


def sales_log_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Days and products whose units differ between baskets and the purchase log."""
    t = _t(spark, root)
    return reports.sales_log_reconciliation(t.baskets, t.purchases)


def sales_cube_job(spark: SparkSession, root: str) -> DataFrame:
    """Sales by month, city and product type with all subtotals, stored as a table."""
    t = _t(spark, root)
    target = work_dir(spark, "sales-cube")
    io.write_table(reports.sales_cube(t.baskets, t.customers, t.products), target)
    return io.read_table(spark, io.DEFAULT_TABLE_FORMAT, target)


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Product sets occurring together in at least 0.5% of baskets (at least 2)."""
    return itemsets.frequent_itemsets(_t(spark, root).baskets)


# --- storage round trips and stored results ----------------------------------------


def baskets_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Baskets written as date-filed JSON and read back with the fixed schema."""
    target = work_dir(spark, "baskets-json")
    io.write_baskets_json(_t(spark, root).baskets, target)
    return io.read_baskets_json(spark, target)


def customers_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Customers written as CSV with a header and read back as text."""
    target = work_dir(spark, "customers-csv")
    io.write_dimension_csv(_t(spark, root).customers, target)
    return io.read_customers_csv(spark, target)


def products_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue written as CSV with a header and read back as text."""
    target = work_dir(spark, "products-csv")
    io.write_dimension_csv(_t(spark, root).products, target)
    return io.read_products_csv(spark, target)


def store_table_once(spark: SparkSession, root: str, threshold: float = pricing.DEFAULT_PRICE_THRESHOLD) -> DataFrame:
    """The price band summary stored once; a second store to the same place is refused."""
    target = work_dir(spark, "price-bands")
    summary = pricing.price_band_summary(pricing.flag_high_price(_t(spark, root).products, threshold))
    if not jobs.store_once(summary, target):
        raise RuntimeError(f"fresh location {target} already held a table")
    if jobs.store_once(summary, target):
        raise RuntimeError("a second store replaced an existing table")
    return io.read_table(spark, io.DEFAULT_TABLE_FORMAT, target)


SCAN_FORMATS = ["parquet", "orc", "json", "csv"]


def scan_any_format(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue stored in four formats and read back with one schema each."""
    products = _t(spark, root).products
    base = work_dir(spark, "formats")
    out = None
    for fmt in SCAN_FORMATS:
        path = f"{base}/{fmt}"
        if fmt == "csv":
            io.write_dimension_csv(products, path)
            read = io.read_table(spark, "csv", path, schema=PRODUCT_SCHEMA, header="true", escape='"',
                                 multiLine="true", nullValue="\u0000", emptyValue="",
                                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        else:
            products.write.format(fmt).save(path)
            read = io.read_table(spark, fmt, path, schema=PRODUCT_SCHEMA)
        one = read.select(F.lit(fmt).alias("format"), "product_name", "product_id", "cost")
        out = one if out is None else out.unionByName(one)
    return out


def order_upsert_job(spark: SparkSession, root: str, batches: int = 3) -> DataFrame:
    """Current orders after merging the baskets in date batches; the last batch is
    applied twice to show that re-applying a batch changes nothing."""
    baskets = _t(spark, root).baskets
    dates = [r["date"] for r in baskets.select("date").distinct().orderBy("date").collect()]
    size = max(1, -(-len(dates) // max(1, batches)))
    groups = [dates[i : i + size] for i in range(0, len(dates), size)] or [[]]
    groups = groups + groups[-1:]
    published = jobs.order_upsert_job(spark, baskets, work_dir(spark, "orders"), groups)
    return io.read_table(spark, "parquet", published)


def order_state_cleanup_job(spark: SparkSession, root: str, keep: int = 2) -> DataFrame:
    """Orders and distinct contents of each kept version of the current-orders table.

    The baskets are merged in one batch per month, the last one into the table that is
    already cleaned of superseded versions.
    """
    baskets, own, target = _t(spark, root).baskets, io.OwnVersions(spark, keep), work_dir(spark, "orders")
    months: dict[int, list[int]] = {}
    for (date,) in baskets.select("date").distinct().orderBy("date").collect():
        months.setdefault(date // 100, []).append(date)
    groups = list(months.values()) or [[]]
    for part in filter(None, (groups[:-1], groups[-1:])):
        jobs.order_upsert_job(spark, baskets, target, part, own)
    kept = None
    for version, (orders, _) in own.kept.items():
        month = list(months)[version] if months else None
        counts = io.read_table(spark, "parquet", orders).groupBy(F.lit(month).cast("int").alias("month")).agg(
            F.count("*").alias("orders"), F.sum("versions").alias("contents")
        )
        kept = counts if kept is None else kept.unionByName(counts)
    return kept


def processed_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines cleaned of resends, replaced orders and misspelt ids, stored as a table."""
    t = _t(spark, root)
    target = work_dir(spark, "processed-sales")
    io.write_table(cleaning.processed_sales(t.baskets, t.customers, t.products), target)
    return io.read_table(spark, io.DEFAULT_TABLE_FORMAT, target)


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current orders of all baskets in one pass (latest version per order number)."""
    return upsert.upsert_orders(_t(spark, root).baskets.select(*BASKET_COLUMNS))


def purchase_basket_match(spark: SparkSession, root: str) -> DataFrame:
    """Each line of the purchase log with the customer's latest basket up to that day."""
    t = _t(spark, root)
    return matching.match_purchases(t.purchases, t.baskets)


def shopping_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Shopping sessions: baskets of a customer at most two hours apart."""
    return sessions.basket_sessions(_t(spark, root).baskets)


def active_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers active in the 1, 7 and 30 days up to each date, from stored daily summaries."""
    target = work_dir(spark, "daily-customers")
    if activity.add_daily_customers(spark, _t(spark, root).baskets, target):
        return activity.active_customers(io.read_table(spark, "parquet", target))
    return spark.createDataFrame([], "date int, customers_1d long, customers_7d long, customers_30d long")


def central_products(spark: SparkSession, root: str) -> DataFrame:
    """Products by how central they are in the network of products bought together."""
    return centrality.central_products(_t(spark, root).baskets)


def buying_sequences(spark: SparkSession, root: str, min_share: float = sequences.SEQUENCE_MIN_SHARE) -> DataFrame:
    """Products that at least a tenth of the customers buy one after the other."""
    return sequences.buying_sequences(_t(spark, root).baskets, min_share)


def customer_feature_history_job(spark: SparkSession, root: str) -> DataFrame:
    """What was known about each customer every Monday, stored week by week."""
    target, baskets = work_dir(spark, "customer-history"), _t(spark, root).baskets
    if not features.add_customer_snapshots(spark, baskets, target):
        return features.customer_snapshots(baskets, [])
    return io.read_table(spark, "parquet", target).select("snapshot", "customer_id", "orders", "orders_28d", "units_28d", "days_since_last")


# --- synthetic data at the scale of the given tables ---------------------------------


def _sizes_like(spark: SparkSession, root: str):
    """Sizes and date range matching the stored tables (a few small aggregates)."""
    import datetime as dt

    t = _t(spark, root)
    dates = t.baskets.agg(F.min("date").alias("lo"), F.max("date").alias("hi"), F.count(F.lit(1)).alias("n")).collect()[0]
    lo = dt.datetime.strptime(str(dates["lo"] or 20220401), "%Y%m%d").date()
    hi = dt.datetime.strptime(str(dates["hi"] or 20220701), "%Y%m%d").date()
    return jobs.DatasetSizes(
        customers=max(1, t.customers.count()),
        products=max(1, t.products.count()),
        baskets=max(1, int(dates["n"])),
        date_min=lo.isoformat(),
        date_max=hi.isoformat(),
    )


def generate_customers(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Synthetic customers, as many as the stored customer table has rows."""
    from tillroll.operators import generate

    return generate.generate_customers(spark, _t(spark, root).customers.count(), seed).select("name", "customer_id", "city")


def generate_products(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A synthetic catalogue the size of the stored one."""
    from tillroll.operators import generate

    return generate.generate_products(spark, _t(spark, root).products.count(), seed).select(
        "product_name", "product_id", "cost"
    )


def generate_baskets(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Synthetic baskets as many as the stored ones, filed under date folders and
    read back."""
    from tillroll.operators import generate

    _, _, baskets = jobs.generate_dataset(spark, _sizes_like(spark, root), seed)
    target = work_dir(spark, "generated-baskets")
    io.write_baskets_json(baskets, target)
    return io.read_baskets_json(spark, target)


def generate_purchases(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """The synthetic line draws of `generate_baskets` as a flat purchase log."""
    from tillroll.operators import generate

    _, _, baskets = jobs.generate_dataset(spark, _sizes_like(spark, root), seed)
    return generate.flat_purchases(baskets)


def raw_dataset_job(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A synthetic raw root at the scale of the stored tables, scored end to end:
    the generated files run through the customer scoring job."""
    base = work_dir(spark, "raw-dataset")
    jobs.raw_dataset_job(spark, f"{base}/raw", _sizes_like(spark, root), seed)
    target = jobs.customer_scoring_job(spark, f"{base}/raw", f"{base}/processed", start_date=20220601)
    return io.read_table(spark, "parquet", target)
