"""Readers and writers for raw and stored tables.

* Any format Spark knows, with caller options (``schema`` sets the schema).
* Nested baskets as JSON Lines under ``date=YYYYMMDD`` folders; the date lives only
  in the folder name and comes back through partition discovery, so a date filter
  prunes whole folders.
* Customer and product exports as CSV with a header, every column text. Writing and
  reading agree on quoting so commas, quotes, line breaks, surrounding spaces, empty
  text and nulls all survive a round trip.
* Result tables are written once: an existing table is never replaced unless the
  caller asks for another save mode.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.tables import BASKET_COLUMNS, BASKET_SCHEMA, CUSTOMER_SCHEMA, PRODUCT_SCHEMA, require_columns

DEFAULT_TABLE_FORMAT = "parquet"

# A field that is exactly one NUL character reads as null; unquoted empty fields are
# written for nulls and read back through this marker, while empty text is written
# quoted and read back as empty text.
_CSV_NULL_MARKER = "\u0000"

_CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "nullValue": _CSV_NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_table(spark: SparkSession, data_format: str, path: str, schema: T.StructType | str | None = None, **options) -> DataFrame:
    """Read ``path`` in any format Spark knows (parquet, orc, json, csv, ...)."""
    return spark.read.load(path, format=data_format, schema=schema, **options)


def read_if_stored(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None while nothing is stored there."""
    try:
        return read_table(spark, "parquet", path, schema)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller wrote itself in the same run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """The size of all files in a folder, from the file system's listing."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


class OwnVersions:
    """The table versions that one run has written, of which it keeps the latest ``keep``.

    Versions of earlier runs are never touched. A superseded version is removed only after
    a newer one is recorded, so a stop at any moment leaves the current one readable.
    """

    def __init__(self, spark: SparkSession, keep: int = 2):
        if keep < 2:
            raise ValueError("keep at least 2 versions: the current one and the one that readers may still use")
        self.spark, self.keep = spark, keep
        self.kept: dict[int, list[str]] = {}

    def add(self, version: int, *folders: str) -> None:
        """Note the folders of a version that this run wrote and recorded; remove the oldest."""
        self.kept[version] = list(folders)
        for old in sorted(self.kept)[: -self.keep]:
            for folder in self.kept.pop(old):
                remove_folder(self.spark, folder)


def read_baskets_json(
    spark: SparkSession, root: str, mode: str = "PERMISSIVE", dates: list[int] | None = None
) -> DataFrame:
    """Read date-filed basket JSON under ``root`` with the fixed nested schema.

    ``mode`` is Spark's JSON parse mode: the default tolerates unparseable records
    (they read as rows of nulls with their folder's date), ``FAILFAST`` stops at the
    first one. With ``dates``, only those ``date=YYYYMMDD`` folders are listed and
    read; the date still comes from the folder name.
    """
    reader = spark.read.schema(BASKET_SCHEMA).option("mode", mode)
    if dates is None:
        return reader.json(root).select(*BASKET_COLUMNS)
    base = root.rstrip("/")
    paths = [f"{base}/date={int(d)}" for d in dates]
    return reader.option("basePath", base).json(paths).select(*BASKET_COLUMNS)


def write_baskets_json(baskets: DataFrame, root: str, mode: str = "errorifexists") -> None:
    """Write baskets as JSON Lines, one folder ``date=YYYYMMDD`` per filing date.

    Rows are gathered by date first, so that the number of files follows the amount of
    data and not tasks times dates; adaptive execution splits large dates.
    """
    (
        baskets.select(*BASKET_COLUMNS)
        .hint("rebalance", "date")
        .sortWithinPartitions("date")
        .write.mode(mode)
        .partitionBy("date")
        .json(root)
    )


def read_dimension_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV export with a header; every column is text.

    Columns are found by their names in the header, in whatever order they come. With a
    ``schema`` its columns are returned, and one that the header lacks is an error.
    """
    rows = spark.read.options(**_CSV_READ_OPTIONS).csv(path)
    if schema is None:
        return rows
    require_columns(rows, schema.names, path)
    return rows.select(*schema.names)


def write_dimension_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as CSV with a header row."""
    df.write.mode(mode).options(**_CSV_WRITE_OPTIONS).csv(path)


def read_customers_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_dimension_csv(spark, path, CUSTOMER_SCHEMA)


def read_products_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_dimension_csv(spark, path, PRODUCT_SCHEMA)


def write_table(df: DataFrame, path: str, data_format: str = DEFAULT_TABLE_FORMAT, mode: str = "errorifexists") -> None:
    """Store a result table. The default mode refuses to replace an existing table.

    ``data_format`` is passed to Spark unchanged (``delta`` works where the Delta Lake
    package is installed); there is no silent fallback to another format.
    """
    df.write.format(data_format).mode(mode).save(path)
