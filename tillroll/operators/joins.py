"""Dimension joins that stay balanced when a few keys carry most of the rows.

Basket facts are skewed: one store guest account can own a large share of all
baskets, and a handful of products dominate the lines. A plain sort-merge join sends
every row of one key to one task. The helpers here avoid that in two ways:

* **Checked broadcast.** A dimension whose row count, taken anew for each join, is
  within a bound is broadcast, so the fact side is never shuffled for the join.
* **Hot-key split.** Otherwise the heavy keys are found from a sample of the fact
  side. Their dimension rows - a set bounded by the number of hot keys - are
  broadcast and joined in place, without moving the hot fact rows to one task. The
  remaining rows go through an ordinary shuffle join, while the hot rows (and rows
  with a null key, which can never match) are scattered over the shuffle by a hash
  of their content so they cannot pile up in one partition either.

Both paths give exactly the rows of the equivalent left or inner join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task, in rows.
BROADCAST_MAX_ROWS = 1_000_000
# A key is hot when it holds at least this share of a sample of the fact rows;
# at most 1 / HOT_KEY_SHARE keys can qualify, which bounds the broadcast hot set.
HOT_KEY_SHARE = 0.002
# Fraction of fact rows sampled to find the hot keys.
HOT_KEY_SAMPLE = 0.02

_HOT = "__hot"
_SALT = "__salt"


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _all_not_null(keys):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows now; each task sends one count."""
    return df.count() <= max_rows


def hot_keys(
    fact: DataFrame,
    key,
    share: float = HOT_KEY_SHARE,
    fraction: float = HOT_KEY_SAMPLE,
    seed: int = 17,
) -> DataFrame:
    """Keys holding at least ``share`` of a sample of ``fact``; at most ``1/share`` rows."""
    keys = _keys(key)
    sample = (
        fact.select(*keys)
        .where(_all_not_null(keys))
        .sample(fraction=fraction, seed=seed)
    )
    total = sample.agg(F.count(F.lit(1))).scalar()
    return (
        sample.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") >= F.greatest(F.lit(1.0), total * F.lit(share)))
        .select(*keys)
    )


def no_hot_keys(fact: DataFrame, key) -> DataFrame:
    """An empty hot-key set, for facts already aggregated to one row per key and group."""
    return fact.select(*_keys(key)).limit(0)


def split_join(
    fact: DataFrame, dim: DataFrame, key, how: str = "left", hot: DataFrame | None = None
) -> DataFrame:
    """Left or inner equi-join of ``fact`` with ``dim`` that splits off hot keys.

    ``hot`` lists the heavy keys (found from a sample when not given). Output columns
    are the fact columns followed by the dimension's non-key columns.
    """
    if how not in ("left", "inner"):
        raise ValueError("split_join supports left and inner joins")
    keys = _keys(key)
    if hot is None:
        hot = hot_keys(fact, keys)
    dim_cols = [c for c in dim.columns if c not in keys]
    fact_cols = fact.columns

    hot_set = hot.distinct()
    hot_flags = F.broadcast(hot_set.withColumn(_HOT, F.lit(True)))
    dim_hot = dim.join(F.broadcast(hot_set), keys, "left_semi")
    hot_side = F.broadcast(
        dim_hot.select(*keys, *[F.col(c).alias(f"__h_{c}") for c in dim_cols]).withColumn("__hm", F.lit(True))
    )

    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    marked = fact.join(hot_flags, keys, "left").withColumn(
        _HOT, F.coalesce(F.col(_HOT), F.lit(False)) | any_null
    )
    # Hot rows get their dimension columns from the broadcast hot set.
    with_hot = marked.join(hot_side, keys, "left")
    # Hot and null-key rows are spread by a content hash and never match the shuffled side.
    content_salt = F.xxhash64(*[F.col(c) for c in fact_cols]).bitwiseOR(F.lit(1))
    salted = with_hot.withColumn(_SALT, F.when(F.col(_HOT), content_salt).otherwise(F.lit(0).cast("long")))
    cold_side = (
        dim.select(*keys, *[F.col(c).alias(f"__c_{c}") for c in dim_cols])
        .withColumn(_SALT, F.lit(0).cast("long"))
        .withColumn("__cm", F.lit(True))
    )
    joined = salted.join(cold_side, [*keys, _SALT], "left")
    pick = [F.when(F.col(_HOT), F.col(f"__h_{c}")).otherwise(F.col(f"__c_{c}")).alias(c) for c in dim_cols]
    matched = F.when(F.col(_HOT), F.col("__hm")).otherwise(F.col("__cm")).alias("__matched")
    out = joined.select(*fact_cols, *pick, matched)
    if how == "inner":
        out = out.where(F.col("__matched"))
    return out.drop("__matched")


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key,
    how: str = "left",
    *,
    size_source: DataFrame | None = None,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Attach a dimension to a fact table by equi-join on ``key``.

    Broadcasts ``dim`` when ``size_source`` (default ``dim`` itself; pass the raw
    table when ``dim`` is an aggregate of it) has at most ``max_broadcast_rows``
    rows, and otherwise uses :func:`split_join`.
    """
    keys = _keys(key)
    check = dim if size_source is None else size_source
    if fits_broadcast(check, max_broadcast_rows):
        return fact.join(F.broadcast(dim), keys, how)
    return split_join(fact, dim, keys, how, hot)
