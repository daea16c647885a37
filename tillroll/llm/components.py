"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each linked node can reach.

    ``links`` has two columns of one orderable type; direction and repeats do not
    matter, and rows with a null are ignored. Works by alternating two steps: every node
    hands its smallest neighbour to the larger neighbours, then to the smaller ones.
    Both keep the components and flatten them, until each is a star around its smallest
    node, which takes a number of steps that grows with the logarithm of the longest
    path. A node's neighbours are never gathered: minima are combined before the
    shuffle, and a very frequent node only makes a skewed join.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    edges, before = stored(edges.distinct()), None
    while True:
        # large: hang the larger neighbours of each node on the smallest of all
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # small: hang the node and its smaller neighbours on the smallest of them
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = edges.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = stored(edges.where("u != v").distinct())
        # stars have one link per node and centres that hang on nothing; sums tell a change
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = now
