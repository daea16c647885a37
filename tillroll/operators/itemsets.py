"""Market-basket analysis: frequent product pairs and frequent itemsets.

Each basket record contributes the set of distinct non-null product ids of its items.

* Pairs use Apriori pruning: only products that are frequent on their own can be in
  a frequent pair. The frequent products form a set bounded by
  ``total items / min support``; it is broadcast and filters each basket's pairs
  before they are counted with map-side combining.
* Itemsets of any size use Spark ML's distributed FP-Growth.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.tables import require_columns

PAIR_MIN_SHARE = 0.0005
ITEMSET_MIN_SHARE = 0.005


def basket_sets(baskets: DataFrame) -> DataFrame:
    """``items``: the sorted distinct non-null product ids of each basket record.

    Field extraction over the item array, ``array_except`` against a null (which
    drops nulls and repeats) and ``array_sort`` are all code-generated expressions.
    """
    require_columns(baskets, ["items"], "baskets")
    ids = F.coalesce(F.col("items")["product_id"], F.array().cast("array<string>"))
    no_null = F.array(F.lit(None).cast("string"))
    return baskets.select(F.array_sort(F.array_except(ids, no_null)).alias("items"))


def _min_support(baskets: DataFrame, share: float):
    n = baskets.agg(F.count(F.lit(1))).scalar()
    return F.greatest(F.lit(2), F.ceil(n * F.lit(share)))


def frequent_pairs(baskets: DataFrame, min_share: float = PAIR_MIN_SHARE) -> DataFrame:
    """Unordered product pairs bought together in at least ``max(2, ceil(share x n))``
    basket records, written with ``product_a < product_b``.

    Each item of a basket's sorted set is paired with those after it; pairs with a product that
    is not frequent on its own are dropped map-side by two broadcast semi-joins
    against the frequent products, so only candidate pairs reach the counting shuffle.
    """
    sets = basket_sets(baskets)
    m = _min_support(baskets, min_share)
    frequent = (
        sets.select(F.explode("items").alias("product_id"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= m)
        .select("product_id")
    )
    keep = F.broadcast(frequent)
    firsts = sets.where(F.size("items") >= 2).select(F.posexplode("items").alias("pos", "product_a"), "items")
    firsts = firsts.join(keep, firsts["product_a"] == keep["product_id"], "left_semi")
    later = F.slice("items", F.col("pos") + 2, F.size("items"))
    pairs = firsts.select("product_a", F.explode(later).alias("product_b"))
    candidates = pairs.join(keep, pairs["product_b"] == keep["product_id"], "left_semi")
    return (
        candidates.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") >= m)
        .select("product_a", "product_b", "baskets")
    )


def product_pairs(baskets: DataFrame) -> DataFrame:
    """All unordered product pairs bought together, as ``frequent_pairs`` gives the frequent ones."""
    firsts = basket_sets(baskets).select(F.posexplode("items").alias("pos", "product_a"), "items")
    pairs = firsts.select("product_a", F.explode(F.slice("items", F.col("pos") + 2, F.size("items"))).alias("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))


def frequent_itemsets(baskets: DataFrame, min_share: float = ITEMSET_MIN_SHARE, partitions: int | None = None) -> DataFrame:
    """Every non-empty product set contained in at least ``max(2, ceil(share x n))``
    basket records: ``items`` (sorted), ``size`` and ``baskets`` (support)."""
    sets = basket_sets(baskets)
    n = sets.count()
    if n == 0:
        return sets.select(
            F.col("items"), F.lit(0).alias("size"), F.lit(0).cast("long").alias("baskets")
        ).limit(0)
    min_count = max(2, math.ceil(n * min_share))
    # FP-Growth keeps sets with support >= ceil(minSupport x n); choose minSupport so
    # that bound equals min_count exactly.
    support = (min_count - 0.5) / n
    model_args = {"itemsCol": "items", "minSupport": support, "minConfidence": 1.0}
    if partitions:
        model_args["numPartitions"] = partitions
    model = FPGrowth(**model_args).fit(sets)
    found = model.freqItemsets
    return found.select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").cast("long").alias("baskets"),
    ).where(F.col("baskets") >= F.lit(min_count))


def pair_lift(baskets: DataFrame, min_share: float = PAIR_MIN_SHARE) -> DataFrame:
    """Frequent pairs with their association measures, for cross-selling.

    For each frequent pair ``(a, b)``: ``baskets`` (support of the pair), the single
    supports ``baskets_a`` and ``baskets_b``, ``confidence_ab = baskets / baskets_a``,
    ``confidence_ba = baskets / baskets_b`` and
    ``lift = baskets x n / (baskets_a x baskets_b)`` over the ``n`` basket records.
    Single supports come from one aggregation joined twice; the pair set is bounded
    by the frequent products.
    """
    sets = basket_sets(baskets)
    n = baskets.agg(F.count(F.lit(1))).scalar()
    singles = sets.select(F.explode("items").alias("product_id")).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("support")
    )
    pairs = frequent_pairs(baskets, min_share)
    a = singles.select(F.col("product_id").alias("product_a"), F.col("support").alias("baskets_a"))
    b = singles.select(F.col("product_id").alias("product_b"), F.col("support").alias("baskets_b"))
    joined = pairs.join(a, "product_a").join(b, "product_b")
    return joined.select(
        "product_a",
        "product_b",
        "baskets",
        "baskets_a",
        "baskets_b",
        (F.col("baskets") / F.col("baskets_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("baskets_b")).alias("confidence_ba"),
        (F.col("baskets").cast("double") * n / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"),
    )
