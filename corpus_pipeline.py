"""From raw documents to packed training sequences.

Toxic documents go, then all but one of equal texts and of near duplicates; secrets are
masked in what is left, which is packed into sequences. Each stage is stored as Parquet
before the next one reads it, so a lost executor never costs more than its stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.exact_dedup import exact_duplicates
from tillroll.llm.packing import pack_documents
from tillroll.llm.queries import PACKING_TOKENIZER, SIMHASH, table, tokenizer_file
from tillroll.llm.secret_scan import mask_secrets, train_on_rules
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.storage import stored_table
from tillroll.llm.toxicity import score_toxicity, train_toxicity
from tillroll.session import work_dir


def _whole(docs: DataFrame) -> DataFrame:
    """``row, text``: each document as one value, so that columns added beside it clash with none of its own."""
    return docs.select(F.struct("*").alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on ``labels``, does not take for toxic."""
    model = train_toxicity(docs, table(spark, sf_dir, "labels"))
    return score_toxicity(_whole(docs), model).where("toxicity < 0.5").select("row.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents, stored with a number of its own for each row, since ids can repeat or be missing."""
    return stored_table(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_number")))


def _without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The numbered documents whose row is not in ``gone``, without the number."""
    return rows.join(gone.select("doc_id.row_number"), "row_number", "left_anti").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, whether or not ids repeat or are missing."""
    rows = _numbered(docs)
    keyed = rows.select(F.struct("row.doc_id", "row_number").alias("doc_id"), "row.text")
    return _without(rows, exact_duplicates(keyed).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; one without an id only if none has any."""
    rows = _numbered(docs)
    key = F.struct(F.col("row.doc_id").isNull().alias("no_id"), "row.doc_id", "row_number")
    keyed = rows.select(key.alias("doc_id"), "row.text")
    return _without(rows, near_duplicates(keyed, **SIMHASH).where("doc_id != component_id"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars``, if there, adjusted to the new text."""
    path = "source" if "source" in docs.columns else None
    masked = mask_secrets(docs, train_on_rules(docs, path_col=path), path_col=path)
    sizes = {f.name: F.char_length("text").cast(f.dataType) for f in docs.schema if f.name == "n_chars"}
    return masked.withColumns(sizes).select(docs.columns) if sizes else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where in which training sequence each piece of each document belongs."""
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns what the last one stored."""
    docs, root = table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
