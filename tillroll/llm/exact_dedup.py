"""Exact duplicates of documents, whatever their white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.operators.joins import split_join

#: The characters that do not count when texts are compared: space, tab, line feed,
#: vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: A group with this share of all documents is joined back in place, without a shuffle by its digest.
FREQUENT = 0.001


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 64
) -> DataFrame:
    """Which document of each group of equal texts stays.

    Texts are equal when their normalised contents are. Of equal texts the one with
    the most code points stays, then the one with the smallest id. Returns a row per
    input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Copies are combined in three steps, each of which groups by digest *and* whole
    content: within every map task, within a salt of the digest, and over the salts.
    A text that makes up a large share of the corpus so reaches any task as a few rows.
    Only groups of two or more are then joined back by digest, the largest ones in place. Two different contents
    under one digest would make that join ambiguous; the job then fails rather than
    merge them.

    Null and empty texts are equal to one another. A null id is the smallest. Rows that
    repeat an id count as documents of their own in ``group_size`` and share ``kept``.
    An empty table gives an empty result. ``salts`` should grow with the number of
    tasks that write the shuffle.
    """
    content = normalised(F.col(text_col))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        content.alias("content"),
        F.sha2(content, 256).alias("text_sha256"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("length"),
    )
    # min() over this struct prefers long texts, then null ids, then small ids
    rank = F.struct((-F.col("length")).alias("minus_length"), "doc_id")
    salted = (
        rows.withColumn("salt", F.pmod(F.xxhash64("doc_id", "length"), F.lit(salts)))
        .groupBy("text_sha256", "salt", "content")
        .agg(F.min(rank).alias("best"), F.count("*").alias("size"))
    )
    contents = salted.groupBy("text_sha256", "content").agg(
        F.min("best").alias("best"), F.sum("size").alias("size")
    )
    groups = (
        contents.groupBy("text_sha256")
        .agg(F.min("best").alias("best"), F.sum("size").alias("size"), F.count("*").alias("contents"))
        .where("size > 1")
        .select(
            "text_sha256",
            F.col("best.doc_id").alias("group_keep"),
            F.when(F.col("contents") == 1, F.col("size"))
            .otherwise(F.raise_error(F.lit("two different texts have one SHA-256 digest")).cast("bigint"))
            .alias("size"),
        )
    )
    groups = stored(groups)
    frequent = groups.where(F.col("size") > FREQUENT * docs.count()).select("text_sha256")  # at most 1 / FREQUENT of them
    grouped = F.col("size").isNotNull()
    keep = F.when(grouped, F.col("group_keep")).otherwise(F.col("doc_id"))
    return (
        split_join(rows.select("doc_id", "text_sha256"), groups, "text_sha256", hot=frequent)
        .select(
            "doc_id",
            keep.alias("keep_id"),
            F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
            F.col("doc_id").eqNullSafe(keep).alias("kept"),
            "text_sha256",
        )
    )
