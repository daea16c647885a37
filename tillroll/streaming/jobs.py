"""Continuous versions of the basket jobs, on Structured Streaming.

All four read date-filed basket JSON as a file stream with the fixed schema; the
stream's checkpoint folder is the durable progress record, so a restarted query
resumes after the last committed micro-batch without losing or repeating input.

* :func:`start_basket_dedup` uses Spark's own streaming deduplication keyed by a
  content digest, writing to a file sink (exactly-once through the sink's log).
* The other streams keep their result in stored tables, updated per micro-batch inside
  ``foreachBatch``. Every micro-batch writes a version named after its batch id, derived
  only from older versions and the batch's rows, and then records it in a log. A
  re-delivered batch id recomputes the same version, so replays are harmless. State by
  order or customer is kept in buckets, of which a batch rewrites only those it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.keys import content_digest
from tillroll.functions.times import filing_day, purchase_day
from tillroll.operators.joins import join_dimension
from tillroll.operators.lines import DEFAULT_START_DATE
from tillroll.operators.reports import basket_line_facts
from tillroll.operators.scoring import ORDER_KEY, customer_copies, order_sums, score_orders
from tillroll.operators.sessions import SESSION_GAP_SECONDS, basket_sessions, basket_visits, join_sessions
from tillroll.operators.upsert import merge_orders, with_digest
from tillroll.plans.jobs import merge_order_sums
from tillroll.sources.buckets import BucketedTable
from tillroll.sources.io import OwnVersions, read_if_stored, read_table
from tillroll.tables import BASKET_COLUMNS, BASKET_SCHEMA

# Filing-date lateness accepted by the daily sales stream, in days.
SALES_LATENESS_DAYS = 3

_VERSIONS = T.StructType(
    [T.StructField("batch", T.LongType(), False), T.StructField("path", T.StringType(), False)]
)


def _start(writer, available_now: bool, interval: str | None) -> StreamingQuery:
    """Start a writer: drain what is there and stop, or run on a processing-time
    trigger (``interval`` such as ``"5 minutes"``), or as fast as batches arrive."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def basket_stream(spark: SparkSession, baskets_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Basket records arriving as JSON files under ``date=YYYYMMDD`` folders."""
    reader = spark.readStream.schema(BASKET_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(baskets_root).select(*BASKET_COLUMNS)


class VersionedTable:
    """A result table stored as one folder per committed micro-batch; a query keeps the last
    two of those that it wrote."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.own = OwnVersions(spark)

    def _log(self) -> list[tuple[int, str]]:
        rows = read_if_stored(self.spark, f"{self.root}/_versions", _VERSIONS)
        return [] if rows is None else sorted((r["batch"], r["path"]) for r in rows.collect())

    def latest_before(self, batch: int) -> str | None:
        """Path of the newest version committed by a batch older than ``batch``."""
        older = [p for b, p in self._log() if b < batch]
        return older[-1] if older else None

    def latest(self) -> str | None:
        log = self._log()
        return log[-1][1] if log else None

    def path_for(self, batch: int, part: str = "") -> str:
        return f"{self.root}/v={batch}{('/' + part) if part else ''}"

    def commit(self, batch: int) -> None:
        if batch in {b for b, _ in self._log()}:
            return
        self.spark.createDataFrame([(batch, self.path_for(batch))], _VERSIONS).coalesce(1).write.mode(
            "append"
        ).parquet(f"{self.root}/_versions")
        self.own.add(batch, self.path_for(batch))

    def read(self, path: str | None, part: str = "") -> DataFrame | None:
        if path is None:
            return None
        return read_table(self.spark, "parquet", f"{path}/{part}" if part else path)


def start_customer_scoring(
    stream: DataFrame,
    products: DataFrame,
    table_root: str,
    checkpoint: str,
    start_date: int = DEFAULT_START_DATE,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the scored customer list current as baskets arrive.

    Each micro-batch adds its per-order sums to the stored order sums (additive, so
    late rows count like any other) and republishes the full list, since every score
    changes with the baseline, under ``<table_root>/v=<batch>/list``.
    """
    spark = stream.sparkSession
    table = VersionedTable(spark, table_root)
    sums = BucketedTable(spark, f"{table.root}/sums", ORDER_KEY)

    def apply(batch: DataFrame, batch_id: int) -> None:
        sums.merge(merge_order_sums(None, order_sums(batch, products, start_date)), lambda rows: merge_order_sums(None, rows), batch_id)
        stored = sums.read()
        scored = score_orders(merge_order_sums(None, order_sums(batch, products, start_date)) if stored is None else stored)
        scored.write.mode("overwrite").parquet(table.path_for(batch_id, "list"))
        table.commit(batch_id)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, interval)


def _first_open_date(spark: SparkSession, baskets_root: str, read: DataFrame) -> Column:
    """The first filing date that may still bring rows: the newest one, or an older one
    with files that the stream has not read. ``read`` counts the files read per ``date``."""
    stored = spark.read.format("binaryFile").load(baskets_root).where("length > 0").groupBy("date").agg(F.count("*").alias("stored"))
    waiting = F.when(F.col("stored") > F.coalesce("files", F.lit(0)), F.col("date"))
    return stored.join(read, "date", "full").agg(F.least(F.min(waiting), F.max(F.when(F.col("files") > 0, F.col("date"))))).scalar()


def start_daily_sales(
    stream: DataFrame,
    baskets_root: str,
    customers: DataFrame,
    products: DataFrame,
    table_root: str,
    checkpoint: str,
    lateness_days: int = SALES_LATENESS_DAYS,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Sales per purchase day, counting rows filed at most ``lateness_days`` late.

    Day totals are additive, so each micro-batch adds its own totals to the stored
    ones. A date folder under ``baskets_root`` is complete once a later one has rows and
    all its files are read, in whatever order the stream reads them. A day is appended to
    ``<table_root>/final`` once, when every folder that can hold rows for it is complete.
    """
    spark = stream.sparkSession
    table = VersionedTable(spark, table_root)
    copies = customer_copies(customers)

    def apply(batch: DataFrame, batch_id: int) -> None:
        counted = batch.withColumn("event_day", purchase_day("datetime")).where(
            F.col("event_day").isNotNull()
            & (F.datediff(filing_day("date"), F.col("event_day")) <= F.lit(lateness_days))
        )
        facts = basket_line_facts(counted.select(*BASKET_COLUMNS), products).withColumn(
            "event_day", purchase_day("datetime")
        )
        per_customer = facts.groupBy("event_day", "customer_id").agg(
            F.sum("is_basket").alias("baskets"),
            F.sum("amount").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
        scaled = join_dimension(per_customer, copies, "customer_id").select(
            "event_day",
            "baskets",
            "units",
            (F.col("revenue") * F.coalesce(F.col("copies"), F.lit(1))).alias("revenue"),
        )
        seen = batch.groupBy("date").agg(F.count_distinct("__file").alias("files"))
        previous = table.read(table.latest_before(batch_id), "days")
        prev_seen = table.read(table.latest_before(batch_id), "seen")
        days = scaled if previous is None else previous.unionByName(scaled)
        merged = days.groupBy("event_day").agg(
            F.sum("baskets").cast("long").alias("baskets"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
        merged.write.mode("overwrite").parquet(table.path_for(batch_id, "days"))
        seen_all = seen if prev_seen is None else prev_seen.unionByName(seen)
        seen_all.groupBy("date").agg(F.sum("files").alias("files")).write.mode("overwrite").parquet(table.path_for(batch_id, "seen"))
        stored = table.read(table.path_for(batch_id), "days")
        first_open = _first_open_date(spark, baskets_root, table.read(table.path_for(batch_id), "seen"))
        ready = stored.where(F.col("event_day") < F.date_sub(filing_day(first_open), lateness_days))
        emitted = _emitted_days(spark, f"{table.root}/final", batch_id)
        if emitted is not None:
            ready = ready.join(emitted, "event_day", "left_anti")
        ready.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{table.root}/final/batch={batch_id}"
        )
        table.commit(batch_id)

    named = stream.select("*", F.col("_metadata.file_path").alias("__file"))
    writer = named.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, interval)


def _emitted_days(spark: SparkSession, root: str, before_batch: int) -> DataFrame | None:
    """Days already emitted as final by batches older than ``before_batch``."""
    done = read_if_stored(spark, root)
    return None if done is None else done.where(F.col("batch") < F.lit(before_batch)).select("event_day").distinct()


def start_basket_dedup(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Pass each distinct basket content on once, however late a resend arrives.

    The deduplication state holds one SHA-256 digest per distinct content (not the
    rows), kept in Spark's state store and checkpointed with the query.
    """
    keyed = stream.withColumn("__digest", content_digest(*BASKET_COLUMNS))
    distinct = keyed.dropDuplicates(["__digest"]).drop("__digest")
    writer = distinct.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, interval)


def start_order_upsert(
    stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Merge arriving baskets into the current-orders table, ``published`` as ``orders``.

    ``contents`` holds the digest of each distinct record of an order once, so that resends and
    batches that are applied again change nothing.
    """
    contents, orders = (BucketedTable(stream.sparkSession, f"{table_root}/{part}", ["order_number"]) for part in ("contents", "orders"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = contents.merge(with_digest(batch).select("order_number", "digest"), lambda rows: rows.distinct(), batch_id)
        if touched:
            orders.replace(merge_orders(orders.read(touched, before=batch_id), contents.read(touched), batch, orders.deal), touched, batch_id)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, interval)


def session_table(spark: SparkSession, table_root: str) -> BucketedTable:
    """The sessions that :func:`start_sessions` stores, by customer."""
    return BucketedTable(spark, table_root, ["customer_id"])


def start_sessions(
    stream: DataFrame, table_root: str, checkpoint: str, gap: int = SESSION_GAP_SECONDS, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Shopping sessions as baskets arrive, however late they are filed.

    Resends are dropped by content digest; beside it only the customer, moment and units of a
    basket are moved. Each micro-batch joins its own sessions to the stored ones of the same
    customers; a late basket can so lengthen a session or link two. Only the buckets with
    customers of the batch are rewritten.
    """
    table = session_table(stream.sparkSession, table_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(basket_sessions(batch, gap), lambda sessions: join_sessions(sessions, gap), batch_id)

    # -0.0 equals 0.0 but not in the text that the digest is made of; adding 0.0 to it gives 0.0
    zero = F.lit(0.0).cast("float")
    unsigned = F.transform("items", lambda item: item.withField("amount", item["amount"] + zero))
    items = F.when(F.array_contains("items.amount", zero), unsigned).otherwise(F.col("items")).alias("items")
    digest = content_digest(*(items if c == "items" else c for c in BASKET_COLUMNS))
    distinct = basket_visits(stream, digest.alias("__digest")).dropDuplicates(["__digest"]).drop("__digest")
    writer = distinct.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, interval)


def published(spark: SparkSession, table_root: str, part: str) -> DataFrame | None:
    """The newest committed version of a part of a stream's result: ``list``, ``days`` or ``orders``."""
    if part == "orders":
        return BucketedTable(spark, f"{table_root}/orders", ["order_number"]).read()
    table = VersionedTable(spark, table_root)
    return table.read(table.latest(), part)


def daily_sales_days(spark: SparkSession, table_root: str) -> DataFrame | None:
    """All day totals of the sales stream (final and still open)."""
    return published(spark, table_root, "days")


__all__ = [
    "SALES_LATENESS_DAYS",
    "VersionedTable",
    "basket_stream",
    "daily_sales_days",
    "published",
    "session_table",
    "start_basket_dedup",
    "start_customer_scoring",
    "start_daily_sales",
    "start_order_upsert",
    "start_sessions",
]
