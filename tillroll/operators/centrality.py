"""How central products are in the network of products bought together."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.itemsets import basket_sets, product_pairs
from tillroll.operators.joins import BROADCAST_MAX_ROWS
from tillroll.session import stored, work_dir
from tillroll.sources.io import read_table

DAMPING = 0.85
#: All centralities together may be off by this much.
TOLERANCE = 1e-10


def central_products(baskets: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``product_id, centrality`` for each product bought together with another one.

    A random customer walks from product to product, along pairs as often as baskets hold
    both; with probability ``1 - damping`` each step starts anew at any product. Centrality is
    the share of time spent at a product, and all add up to 1.

    The links lie stored by the product they lead to, and each round sends out one number per
    product. Rounds end when what they still change bounds the distance from the solution by
    ``tolerance``.
    """
    spark = baskets.sparkSession
    names = stored(basket_sets(baskets).select(F.explode("items").alias("product_id")).distinct())
    # short keys for the links: the first seed that gives each product its own
    seed = next(n for n in count() if names.agg(F.count_distinct(_key("product_id", n)) == F.count("*")).first()[0])
    ends = [F.struct(_key(a, seed).alias("product"), _key(b, seed).alias("other")) for a, b in (("product_a", "product_b"), ("product_b", "product_a"))]
    both = product_pairs(baskets).select(F.explode(F.array(*ends)).alias("link"), F.col("baskets").alias("weight")).select("link.*", "weight")
    target = work_dir(spark, "links")
    both.repartition("product").sortWithinPartitions("product", "other").write.parquet(target)
    links = read_table(spark, "parquet", target)
    products = stored(links.groupBy("product").agg(F.sum("weight").alias("total")))
    size, whole = products.agg(F.count("*"), F.sum("total")).first()
    # where the walk would end without new starts, if all products are connected
    rank = products.select("product", "total", (F.col("total") / F.lit(whole or 1)).alias("centrality"))
    change = 1.0 if size else 0.0
    slices = size // BROADCAST_MAX_ROWS + 1
    while change * damping / (1 - damping) > tolerance:
        leaving = rank.select(F.col("product").alias("other"), (F.col("centrality") / F.col("total")).alias("share"))
        arriving = None
        for n in range(slices):
            part = F.pmod("other", F.lit(slices)) == n
            sent = links.where(part).join(F.broadcast(leaving.where(part)), "other").select("product", (F.col("weight") * F.col("share")).alias("sent"))
            arriving = sent if arriving is None else arriving.union(sent)
        following = arriving.groupBy("product").agg((F.sum("sent") * damping + (1 - damping) / size).alias("centrality"))
        following = stored(rank.withColumnRenamed("centrality", "before").join(following, "product"))
        change = following.agg(F.sum(F.abs(F.col("centrality") - F.col("before")))).first()[0]
        rank = following.drop("before")
    return names.withColumn("product", _key("product_id", seed)).join(rank, "product").select("product_id", "centrality")


def _key(product: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), product)
