"""Table schemas and loading of the stored input tables.

Stored tables live as one Parquet file or folder per table under a root folder,
``<root>/<name>.parquet``. The raw-file layout (basket JSON per date folder, CSV
dimensions) is handled by :mod:`tillroll.sources`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ITEM_TYPE = T.StructType(
    [
        T.StructField("amount", T.FloatType(), True),
        T.StructField("product_id", T.StringType(), True),
    ]
)

BASKET_SCHEMA = T.StructType(
    [
        T.StructField("date", T.IntegerType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("datetime", T.StringType(), True),
        T.StructField("order_number", T.StringType(), True),
        T.StructField("items", T.ArrayType(ITEM_TYPE, True), True),
    ]
)

BASKET_COLUMNS = [f.name for f in BASKET_SCHEMA.fields]

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_name", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("cost", T.StringType(), True),
    ]
)

PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("amount", T.LongType(), True),
        T.StructField("purchase_datetime", T.StringType(), True),
    ]
)


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Raise ``ValueError`` before any job runs when ``df`` lacks a column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def load_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the stored table ``name`` under ``root``.

    With a known ``schema`` Spark skips reading file footers to infer one.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load_table(self.spark, self.root, name)

    @property
    def baskets(self) -> DataFrame:
        return load_table(self.spark, self.root, "baskets", BASKET_SCHEMA)

    @property
    def customers(self) -> DataFrame:
        return load_table(self.spark, self.root, "customers", CUSTOMER_SCHEMA)

    @property
    def products(self) -> DataFrame:
        return load_table(self.spark, self.root, "products", PRODUCT_SCHEMA)

    @property
    def purchases(self) -> DataFrame:
        return load_table(self.spark, self.root, "purchases", PURCHASE_SCHEMA)
