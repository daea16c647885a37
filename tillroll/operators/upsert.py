"""Current-orders table: merge basket filings so the latest version of each order wins.

State is two tables, both keyed by order number:

* ``versions`` - one row per distinct record content seen for an order (its
  SHA-256 content digest), so exact resends count once however often they arrive;
* the orders themselves - the latest version of each order: greatest filing date, then
  greatest purchase datetime as text (null lowest), then greatest digest as a
  deterministic tie-break between different contents.

Merging a batch is a union followed by aggregation, which is commutative, associative
and idempotent: re-applying a batch, or applying batches in any order, yields the
same tables. Picking the latest version is a ``max`` over a struct, a partial
aggregate, so one heavily refiled order never gathers its rows in one place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.keys import content_digest
from tillroll.tables import BASKET_COLUMNS, BASKET_SCHEMA, require_columns

ORDER_COLUMNS = ["order_number", "date", "customer_id", "datetime", "items", "versions"]
_PAYLOAD = ["date", "customer_id", "datetime", "items"]


def with_digest(baskets: DataFrame) -> DataFrame:
    """Basket rows with a non-null order number and their content digest."""
    require_columns(baskets, BASKET_COLUMNS, "baskets")
    return baskets.where(F.col("order_number").isNotNull()).select(
        *BASKET_COLUMNS, content_digest(*BASKET_COLUMNS).alias("digest")
    )


def _counted(rows: DataFrame) -> DataFrame:
    """The latest version of each order, with the sum of ``versions`` over its rows."""
    latest = F.max(F.struct("date", "datetime", F.unhex("digest").alias("digest"), "customer_id", "items")).alias("latest")
    dealt = [c for c in rows.columns if c == "bucket"]
    orders = rows.groupBy(*dealt, "order_number").agg(latest, F.sum("versions").alias("versions"))
    return orders.select("order_number", *(f"latest.{c}" for c in _PAYLOAD), "versions", *dealt)


def latest_orders(baskets: DataFrame) -> DataFrame:
    """The latest version of each order, as basket rows."""
    return _counted(with_digest(baskets).withColumn("versions", F.lit(0))).select(*BASKET_COLUMNS)


def _order_hash() -> Column:
    return F.xxhash64("order_number").alias("order_hash")


def repeated_orders(orders: DataFrame | None, baskets: DataFrame) -> DataFrame:
    """Hashes of the order numbers with more than one row in the table and a batch of basket rows together."""
    hashes = baskets.where(F.col("order_number").isNotNull()).select(_order_hash())
    if orders is not None:
        hashes = hashes.union(orders.select(_order_hash()))
    return hashes.groupBy("order_hash").count().where("count > 1").select("order_hash")


def merge_repeated(
    orders: DataFrame | None, versions: DataFrame | None, baskets: DataFrame, repeated: DataFrame
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """The tables of :func:`merge_versions` and :func:`merge_orders`, moving only ``repeated`` orders.

    All others have a single row, which stays as it is. ``repeated`` comes from :func:`repeated_orders`
    and goes to every task. The second result is a function of the new versions, once they are stored.
    """
    def some(rows: DataFrame | None, how: str) -> DataFrame | None:
        return None if rows is None else rows.join(F.broadcast(repeated), F.xxhash64("order_number") == repeated["order_hash"], how)

    new = with_digest(some(baskets, "left_anti"))
    digests = merge_versions(some(versions, "left_semi"), some(baskets, "left_semi")).unionByName(new.select("order_number", "digest"))
    if versions is not None:
        digests = digests.unionByName(some(versions, "left_anti").select("order_number", "digest"))

    def current(stored: DataFrame) -> DataFrame:
        merged = merge_orders(some(orders, "left_semi"), some(stored, "left_semi"), some(baskets, "left_semi"))
        merged = merged.unionByName(new.select("order_number", *_PAYLOAD, F.lit(1).cast("long").alias("versions")))
        return merged if orders is None else merged.unionByName(some(orders, "left_anti"))

    return digests, current


def merge_versions(versions: DataFrame | None, baskets: DataFrame) -> DataFrame:
    """``order_number, digest`` of each distinct record, of stored ``versions`` and a batch of basket rows."""
    rows = with_digest(baskets).select("order_number", "digest")
    if versions is not None:
        rows = versions.select("order_number", "digest").unionByName(rows)
    distinct = rows.select("order_number", F.unhex("digest").alias("digest")).distinct()
    return distinct.select("order_number", F.lower(F.hex("digest")).alias("digest"))


def merge_orders(
    orders: DataFrame | None, versions: DataFrame, baskets: DataFrame, deal: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """The current-orders table after a batch of basket rows.

    ``orders`` is the table before it, and ``versions`` already holds the batch's records.
    Each order's row moves once: digests are taken anew, and versions are counted in the same step.
    For a table in buckets, ``deal`` deals the rows into them before that step.
    """
    rows = with_digest(baskets if orders is None else orders.select(*BASKET_COLUMNS).unionByName(baskets.select(*BASKET_COLUMNS)))
    nothing = [F.lit(None).cast(BASKET_SCHEMA[c].dataType).alias(c) for c in _PAYLOAD]
    counts = versions.select("order_number", *nothing, F.lit(None).cast("string").alias("digest"), F.lit(1).alias("versions"))
    both = rows.withColumn("versions", F.lit(0)).unionByName(counts)
    return _counted(deal(both) if deal else both)


def upsert_orders(baskets: DataFrame) -> DataFrame:
    """The current-orders table of a set of basket rows, in one pass."""
    return merge_orders(None, merge_versions(None, baskets), baskets)
