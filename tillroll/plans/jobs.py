"""End-to-end jobs: read raw files, run the operators, store results.

Raw root layout (what the jobs read and :func:`export_raw_root` writes)::

    <raw>/pos/date=YYYYMMDD/*.json   nested baskets, JSON Lines, date in the folder
    <raw>/customers.csv/             customer export, CSV with header
    <raw>/products.csv/              product catalogue, CSV with header

Results go under a processed root. Stored results are never replaced silently:
the default save mode refuses to write over an existing table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.costs import exact_ratio
from tillroll.operators.joins import fits_broadcast
from tillroll.operators.lines import DEFAULT_START_DATE
from tillroll.operators.pricing import DEFAULT_PRICE_THRESHOLD, flag_high_price, price_band_summary, validate_costs
from tillroll.operators.quality import quarantine_reason
from tillroll.operators.scoring import ORDER_KEY, order_sums, score_orders
from tillroll.operators.upsert import merge_orders, merge_repeated, merge_versions, repeated_orders
from tillroll.session import stored
from tillroll.sources.buckets import BucketedTable
from tillroll.sources.io import (
    DEFAULT_TABLE_FORMAT,
    OwnVersions,
    read_baskets_json,
    read_customers_csv,
    read_dimension_csv,
    read_if_stored,
    read_products_csv,
    read_table,
    write_baskets_json,
    write_dimension_csv,
    write_table,
)
from tillroll.tables import PRODUCT_SCHEMA, require_columns


@dataclass(frozen=True)
class RawLayout:
    """Paths of the raw inputs under one root."""

    root: str

    @property
    def baskets(self) -> str:
        return f"{self.root}/pos"

    @property
    def customers(self) -> str:
        return f"{self.root}/customers.csv"

    @property
    def products(self) -> str:
        return f"{self.root}/products.csv"


@dataclass(frozen=True)
class ScoringConfig:
    """Parameters of one scoring run: where the raw files are, where results go,
    the first filing date scored and the stored table format."""

    raw_root: str
    processed_root: str
    start_date: int = DEFAULT_START_DATE
    table_format: str = DEFAULT_TABLE_FORMAT

    @property
    def raw(self) -> RawLayout:
        return RawLayout(self.raw_root.rstrip("/"))

    @property
    def scored_list(self) -> str:
        return f"{self.processed_root.rstrip('/')}/list"


def export_raw_root(baskets: DataFrame, customers: DataFrame, products: DataFrame, raw_root: str) -> RawLayout:
    """Write tables in the raw layout: date-filed basket JSON and CSV exports."""
    layout = RawLayout(raw_root.rstrip("/"))
    write_baskets_json(baskets, layout.baskets)
    write_dimension_csv(customers, layout.customers)
    write_dimension_csv(products, layout.products)
    return layout


def read_raw(spark: SparkSession, raw_root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    layout = RawLayout(raw_root.rstrip("/"))
    return (
        read_baskets_json(spark, layout.baskets),
        read_customers_csv(spark, layout.customers),
        read_products_csv(spark, layout.products),
    )


def customer_scoring_job(
    spark: SparkSession,
    raw_root: str,
    processed_root: str,
    start_date: int = DEFAULT_START_DATE,
    table_format: str = DEFAULT_TABLE_FORMAT,
    mode: str = "errorifexists",
) -> str:
    """Score customers from the raw files and store the list as ``<processed>/list``.

    Checks the join keys exist before any data is read. The per-order sums are
    written once to a new working folder under the processed root and both the
    baseline and the scores read them from there, so the basket files are scanned
    and flattened a single time and the list's lineage starts at that table.
    Returns the list's path.
    """
    baskets, customers, products = read_raw(spark, raw_root)
    require_columns(baskets, ORDER_KEY + ["date", "items"], "baskets")
    require_columns(customers, ["customer_id"], "customers")
    require_columns(products, ["product_id", "cost"], "products")
    root = processed_root.rstrip("/")
    target = f"{root}/list"
    sums_path = f"{root}/_work/order_sums-{uuid.uuid4().hex[:12]}"
    order_sums(baskets, products, start_date).write.mode("errorifexists").parquet(sums_path)
    scored = score_orders(read_table(spark, "parquet", sums_path))
    write_table(scored, target, table_format, mode)
    return target


def run_scoring(spark: SparkSession, config: ScoringConfig, mode: str = "errorifexists") -> str:
    """:func:`customer_scoring_job` driven by a :class:`ScoringConfig`."""
    return customer_scoring_job(
        spark, config.raw_root, config.processed_root, config.start_date, config.table_format, mode
    )


def price_band_job(
    spark: SparkSession,
    products_csv: str,
    target: str,
    threshold: float = DEFAULT_PRICE_THRESHOLD,
    table_format: str = DEFAULT_TABLE_FORMAT,
    mode: str = "errorifexists",
) -> str:
    """Flag catalogue rows above ``threshold`` and store the per-band summary."""
    products = read_products_csv(spark, products_csv)
    write_table(price_band_summary(flag_high_price(products, threshold)), target, table_format, mode)
    return target


def store_once(df: DataFrame, target: str, table_format: str = DEFAULT_TABLE_FORMAT) -> bool:
    """Write ``df`` to ``target`` unless a table exists there; True when written."""
    try:
        write_table(df, target, table_format, "errorifexists")
        return True
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_ALREADY_EXISTS", "DELTA_PATH_EXISTS"):
            raise
        return False


def quarantine_baskets_job(baskets: DataFrame, clean_target: str, quarantine_target: str,
                           table_format: str = DEFAULT_TABLE_FORMAT) -> DataFrame:
    """Split baskets into a clean table and a quarantine table with reasons."""
    checked = quarantine_reason(baskets)
    write_table(checked.where(F.col("reason").isNull()).drop("reason"), clean_target, table_format)
    write_table(checked.where(F.col("reason").isNotNull()), quarantine_target, table_format)
    return checked


def cost_validation_job(products: DataFrame, quarantine_target: str,
                        table_format: str = DEFAULT_TABLE_FORMAT) -> DataFrame:
    """Validate catalogue costs and store the rows whose cost is unusable."""
    checked = validate_costs(products)
    write_table(checked.where(~F.col("valid")), quarantine_target, table_format)
    return checked


def catalogue_import_job(spark: SparkSession, exports: list[str], root: str) -> dict[str, list[str]]:
    """Load catalogue exports, whatever the order of their columns, into ``<root>/products``.

    The headers of all exports are checked before any row is loaded. An export that lacks
    a needed column is refused whole; the result names these exports and what they lack,
    and so does the table ``<root>/refused``.
    """
    headers = {path: read_dimension_csv(spark, path) for path in exports}
    lacking = {path: [name for name in PRODUCT_SCHEMA.names if name not in rows.columns] for path, rows in headers.items()}
    refused = {path: names for path, names in lacking.items() if names}
    products = spark.createDataFrame([], PRODUCT_SCHEMA)
    for path, rows in headers.items():
        if path not in refused:
            products = products.unionByName(rows.select(*PRODUCT_SCHEMA.names))
    write_table(spark.createDataFrame(list(refused.items()), "export string, missing array<string>"), f"{root}/refused")
    write_table(products, f"{root}/products")
    return refused


# --- incremental scoring -----------------------------------------------------

_PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.IntegerType(), False),
        T.StructField("batch", T.IntegerType(), False),
    ]
)


def raw_dates(spark: SparkSession, baskets_root: str) -> list[int]:
    """Filing dates present under a basket root, from its folder names; no files are listed."""
    path = spark._jvm.org.apache.hadoop.fs.Path(baskets_root)
    folders = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    names = [folder.getPath().getName() for folder in folders]
    return sorted(int(name[5:]) for name in names if name.startswith("date=") and name[5:].isdigit())


def done_dates(spark: SparkSession, processed_root: str) -> list[tuple[int, int]]:
    """``(date, batch)`` of every finished date, in the order of the batches."""
    return [(date, batch) for batch, date in _commits(spark, processed_root.rstrip("/"))]


def _commits(spark: SparkSession, root: str) -> list[tuple[int, int]]:
    """``(batch, date)`` of every finished date, in the order of the batches."""
    progress = read_if_stored(spark, f"{root}/progress", _PROGRESS_SCHEMA)
    return [] if progress is None else sorted((r["batch"], r["date"]) for r in progress.collect())


def merge_order_sums(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Add a batch's per-order sums to the stored ones (sums are additive)."""
    cols = ORDER_KEY + ["cost", "units", "cost_exact", "units_exact"]
    both = batch.select(*cols) if previous is None else previous.select(*cols).unionByName(batch.select(*cols))
    merged = both.groupBy(*ORDER_KEY).agg(
        F.sum("cost").alias("cost"),
        F.sum("units").alias("units"),
        F.sum("cost_exact").alias("cost_exact"),
        F.sum("units_exact").alias("units_exact"),
    )
    return merged.withColumn("average_exact", exact_ratio("cost_exact", "units_exact"))


def incremental_scoring_job(
    spark: SparkSession,
    raw_root: str,
    processed_root: str,
    start_date: int = DEFAULT_START_DATE,
    max_batches: int | None = None,
    dates_per_batch: int = 1,
) -> str | None:
    """Keep ``<processed>/list`` current as date folders arrive, in whatever order they do.

    Per batch: the date's baskets are reduced to per-order sums and added to the
    stored order sums, of which only the touched buckets are rewritten; the refreshed list
    is written beside them; only then is the date appended to the progress table. A restart
    skips dates in the progress table and redoes an unfinished one from the last finished
    state, so every basket row counts exactly once. The sums are read back from storage,
    which also cuts the lineage between batches.

    Of the lists that a call writes, the last two stay.

    ``dates_per_batch`` groups consecutive dates into one batch; ``max_batches`` stops
    after that many batches (to resume later). Returns the path of the current list,
    or None when nothing has been processed.
    """
    layout = RawLayout(raw_root.rstrip("/"))
    root = processed_root.rstrip("/")
    products = read_products_csv(spark, layout.products)
    finished = _commits(spark, root)
    done = {date for _, date in finished}
    last = finished[-1][0] if finished else 0
    pending = [d for d in raw_dates(spark, layout.baskets) if d >= start_date and d not in done]
    step = max(1, int(dates_per_batch))
    groups = [pending[i : i + step] for i in range(0, len(pending), step)]
    if max_batches is not None:
        groups = groups[:max_batches]
    own, sums = OwnVersions(spark), BucketedTable(spark, f"{root}/sums", ORDER_KEY)
    for batch_number, group in enumerate(groups, last + 1):
        day = read_baskets_json(spark, layout.baskets, dates=group)
        batch = merge_order_sums(None, order_sums(day, products, start_date=None))
        sums.merge(batch, lambda rows: merge_order_sums(None, rows), batch_number)
        stored = sums.read()
        score_orders(batch if stored is None else stored).write.mode("overwrite").parquet(f"{root}/lists/batch={batch_number}")
        spark.createDataFrame([(d, batch_number) for d in group], _PROGRESS_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(f"{root}/progress")
        own.add(batch_number, f"{root}/lists/batch={batch_number}")
    finished = _commits(spark, root)
    return f"{root}/lists/batch={finished[-1][0]}" if finished else None


# --- order upsert ------------------------------------------------------------


def order_upsert_job(
    spark: SparkSession,
    baskets: DataFrame,
    table_root: str,
    batch_dates: list[list[int]] | None = None,
    own: OwnVersions | None = None,
) -> str:
    """Merge baskets into the current-orders table under ``table_root``.

    Without ``batch_dates`` all rows form one batch; otherwise each inner list of
    filing dates is one batch. Every batch writes a new table version
    (``<root>/v=<n>``) from the previous one and records it last, so a failed batch
    never leaves a half-written current table. A later call goes on from the newest
    recorded version. Returns the path of the published table.

    Of the versions written, the last two stay. Pass the same ``own`` to several calls of
    one run to clean up across them, or to keep more.
    """
    own = own or OwnVersions(spark)
    root = table_root.rstrip("/")
    last = _last_version(spark, root)
    for n, dates in enumerate(batch_dates or [None], last + 1):
        rows = baskets if dates is None else baskets.where(F.col("date").isin([int(d) for d in dates]))
        orders = versions = None
        if n:
            orders, versions = (read_table(spark, "parquet", path) for path in (f"{root}/v={n - 1}", f"{root}/state/v={n - 1}/versions"))
        repeated = stored(repeated_orders(orders, rows))
        if fits_broadcast(repeated):
            digests, current = merge_repeated(orders, versions, rows, repeated)
        else:
            digests, current = merge_versions(versions, rows), partial(merge_orders, orders, baskets=rows)
        digests.write.mode("overwrite").parquet(f"{root}/state/v={n}/versions")
        current(read_table(spark, "parquet", f"{root}/state/v={n}/versions")).write.mode("overwrite").parquet(f"{root}/v={n}")
        spark.range(n, n + 1, 1, 1).select(F.col("id").alias("version")).write.mode("append").parquet(f"{root}/commits")
        own.add(n, f"{root}/v={n}", f"{root}/state/v={n}")
        last = n
    return f"{root}/v={last}"


def _last_version(spark: SparkSession, root: str) -> int:
    """The newest recorded version of a table, or -1 if there is none."""
    commits = read_if_stored(spark, f"{root}/commits", "version long")
    return -1 if commits is None else commits.agg(F.max("version")).first()[0]


# --- synthetic raw dataset ---------------------------------------------------


@dataclass(frozen=True)
class DatasetSizes:
    """Sizes and date range of a synthetic raw dataset."""

    customers: int = 300
    products: int = 1000
    baskets: int = 700
    date_min: str = "2022-04-01"
    date_max: str = "2022-07-01"
    lines_min: int = 1
    lines_max: int = 10
    amount_max: int = 10


def generate_dataset(spark: SparkSession, sizes: DatasetSizes, seed: int = 42):
    """``(customers, products, baskets)`` of a synthetic dataset."""
    import datetime as dt

    from tillroll.operators import generate

    customers = generate.generate_customers(spark, sizes.customers, seed)
    products = generate.generate_products(spark, sizes.products, seed)
    baskets = generate.generate_baskets(
        spark,
        sizes.customers,
        sizes.products,
        sizes.baskets,
        seed,
        sizes.lines_min,
        sizes.lines_max,
        sizes.amount_max,
        dt.date.fromisoformat(sizes.date_min),
        dt.date.fromisoformat(sizes.date_max),
    )
    return customers, products, baskets


def raw_dataset_job(
    spark: SparkSession, raw_root: str, sizes: DatasetSizes = DatasetSizes(), seed: int = 42, mode: str = "errorifexists"
) -> RawLayout:
    """Write a complete, repeatable raw root of synthetic data for the scoring job.

    Customers and products go out as CSV exports (cost as text), baskets as JSON per
    date folder. The same seed and sizes always give the same files' contents. An
    existing root is only replaced when ``mode`` says so.
    """
    from tillroll.operators import generate

    customers, products, baskets = generate_dataset(spark, sizes, seed)
    layout = RawLayout(raw_root.rstrip("/"))
    write_baskets_json(baskets, layout.baskets, mode)
    write_dimension_csv(customers.select("name", "customer_id", "city"), layout.customers, mode)
    write_dimension_csv(
        products.select("product_name", "product_id", F.col("cost").cast("string").alias("cost")),
        layout.products,
        mode,
    )
    return layout
