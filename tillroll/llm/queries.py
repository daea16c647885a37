"""The corpus operators applied to a folder of tables, as ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.exact_dedup import exact_duplicates
from tillroll.llm.jaccard import similar_documents
from tillroll.llm.negatives import hard_negatives
from tillroll.llm.neighbours import nearest
from tillroll.llm.packing import pack_documents
from tillroll.llm.pieces import decode_pieces, encode_pieces
from tillroll.llm.secret_scan import find_secrets, train_on_rules
from tillroll.llm.sharding import assign_shards
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.substring_dedup import remove_repeats
from tillroll.llm.toxicity import score_toxicity, train_toxicity
from tillroll.llm.urls import judge_urls
from tillroll.llm.whitening import whiten

#: Words per shingle and largest number of differing bits of near duplicates.
SIMHASH = {"words": 4, "max_bits": 4}
#: Hosts and paths whose pages are allowed or blocked.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: Names of the shards that training reads.
SHARDS = [f"shard-{n:03d}" for n in range(256)]
#: File in the tokenizer folder that sequences for training are encoded with.
PACKING_TOKENIZER = "word_bpe_49k.json"
#: File with the SentencePiece model, and how often its merges are skipped.
PIECE_MODEL, MERGE_DROPOUT = "piece_bpe_32k.model", 0.1


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(table(spark, folder, "documents"), ["doc_id"], SHARDS)


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and the one of each that stays."""
    return exact_duplicates(table(spark, folder, "documents"))


def near_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash."""
    return near_duplicates(table(spark, folder, "documents"), **SIMHASH)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file(PACKING_TOKENIZER))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words per document and how many lie in passages of 20 words that occur earlier."""
    kept = remove_repeats(table(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages"), rules)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest other vectors of every vector whose id is divisible by 50."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with merge-dropout and decoded again.

    ``text_sha256`` is of the decoded text and so equals that of the document's own.
    """
    model = tokenizer_file(PIECE_MODEL)
    decoded = decode_pieces(encode_pieces(table(spark, folder, "documents"), model, MERGE_DROPOUT), model)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        F.sha2("text", 256).alias("text_sha256"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones.

    The other fifth, ``held_out``, serves to measure the scores.
    """
    docs, held_out = table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(docs, table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every possible secret in the documents, and which are no false alarms."""
    docs = table(spark, folder, "documents")
    return find_secrets(docs, train_on_rules(docs, path_col="source"), path_col="source")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors on their 8 main components, each with variance 1 and no correlation.

    ``deviation`` is null in the rare case that no 64-bit integer can hold it.
    """
    white = whiten(table(spark, folder, "embeddings"), components=8, scale=1024)
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their 5-word shingles."""
    return similar_documents(table(spark, folder, "documents"), words=5, percent=80)


def hard_negative_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that score nearly as high as an anchor's positives but have another label.

    A seventh of the rows gets a wrong label first, as in data labelled by hand. Vectors are
    compared by whole numbers, 256 to the unit.
    """
    vectors = table(spark, folder, "embeddings").select(
        "vec_id",
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"),
    )
    return hard_negatives(vectors, F.col("vec_id") % 50 == 0, positives=5, negatives=3, percent=(50, 95))
