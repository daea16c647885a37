"""Date folders of basket files that stay readable while small files are merged.

Tills deliver many small files. Each delivery is a *load*: a folder
``date=YYYYMMDD/load=<name>`` below the root, which counts once the log ``_loads`` names it.
Merging writes a date's records to a new load, and one entry in the log puts it in place of
the loads it was made from. A stop at any moment therefore leaves either the small files or the
large ones, never both and never neither. Loads that no entry names are ignored.
"""

from __future__ import annotations

import os
import uuid
from codecs import BOM_UTF8
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice
from multiprocessing.pool import ThreadPool

import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.io import folder_bytes, read_if_stored, remove_folder
from tillroll.tables import BASKET_COLUMNS, BASKET_SCHEMA

RECORDS_PER_FILE = 300_000
DATES_AT_A_TIME = 10
SMALL_FILE_BYTES = 1 << 16
TASK_BYTES = 1 << 26  # of the files that one task may merge
_LOG = "date int, load string, replaces array<string>, records_per_file int"


def _mounted_folder(spark: SparkSession, root: str) -> str | None:
    """The path of ``root`` if it lies in a folder that every machine has mounted, as ``file:`` paths do."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.makeQualified(path).toUri().getPath() if files.getUri().getScheme() == "file" else None


def _file_writer(root: str, load: str, records_per_file: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes lines that come sorted by date to files in a mounted folder, and returns each date with its load.

    Hadoop starts a program for every new file there to set its permissions, which takes far
    longer than to write a few records. A repeated task writes a load of its own, and only
    the loads of tasks that succeeded are returned.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{load}-{TaskContext.get().taskAttemptId()}"
        lines = (line for batch in batches for line in zip(*(column.to_pylist() for column in batch.columns)))
        for date, records in groupby(lines, key=lambda line: line[0]):
            folder = f"{root}/date={date}/load={name}"
            os.makedirs(folder)
            for number, first in enumerate(records):
                with open(f"{folder}/part-{number:06d}.json", "w", encoding="utf-8") as file:
                    file.writelines(f"{value}\n" for _, value in chain([first], islice(records, records_per_file - 1)))
            yield pa.RecordBatch.from_pydict({"date": pa.array([date], pa.int32()), "load": [name]})

    return write


def _numbered_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of texts with their dates, numbered from 0 for each date in a task; blank ones are left out."""
    task, seen = TaskContext.get().partitionId(), Counter()
    for batch in batches:
        dates, numbers, values = [], [], []
        for date, content in zip(*(column.to_pylist() for column in batch.columns)):
            lines = [line for line in content.removeprefix(BOM_UTF8).splitlines() if line.strip(b" ")]
            dates += [date] * len(lines)
            numbers += range(seen[date], seen[date] + len(lines))
            values += lines
            seen[date] += len(lines)
        columns = [pa.array(dates, pa.int32()), pa.array([task] * len(dates), pa.int32()), pa.array(numbers, pa.int64()), pa.array(values, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["date", "task", "number", "value"])


class BasketFolders:
    """The basket files below ``root``, written and merged by any number of runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.own: set[tuple[int, str]] = set()

    def _live(self) -> dict[int, dict[str, int | None]]:
        """For each date the loads that count, with the file size that a merged one was made for."""
        log = read_if_stored(self.spark, f"{self.root}/_loads", _LOG)
        entries = [] if log is None else log.collect()
        replaced = {(e["date"], load) for e in entries for load in e["replaces"]}
        live: dict[int, dict[str, int | None]] = {}
        for e in entries:
            if (e["date"], e["load"]) not in replaced:
                live.setdefault(e["date"], {})[e["load"]] = e["records_per_file"]
        return live

    def _folder(self, date: int, load: str) -> str:
        return f"{self.root}/date={date}/load={load}"

    def _record(self, loads: list[tuple[int, str, list[str]]], records_per_file: int | None) -> None:
        """Puts loads, each with its date and those it replaces, in the log: a single file, so all or none."""
        entries = [(*entry, records_per_file) for entry in loads]
        if entries:
            self.spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/_loads")
            self.own |= {(date, load) for date, load, _ in loads}

    def add(self, baskets: DataFrame, records_per_file: int = RECORDS_PER_FILE) -> None:
        """File a delivery of baskets under their dates, with at most so many records in a file."""
        load = uuid.uuid4().hex[:12]
        mounted = _mounted_folder(self.spark, self.root)
        if mounted is None:
            rows = baskets.select(*BASKET_COLUMNS, F.lit(load).alias("load")).hint("rebalance", "date")
            rows.write.mode("append").partitionBy("date", "load").option("maxRecordsPerFile", records_per_file).json(self.root)
            self._record([(date, load, []) for (date,) in baskets.select("date").distinct().collect()], None)
            return
        lines = baskets.select("date", F.to_json(F.struct(*(c for c in BASKET_COLUMNS if c != "date"))).alias("value"))
        lines = lines.hint("rebalance", "date").sortWithinPartitions("date")
        written = lines.mapInArrow(_file_writer(mounted, load, records_per_file), "date int, load string").collect()
        self._record([(date, name, []) for date, name in written], None)

    def compact(self, records_per_file: int = RECORDS_PER_FILE) -> list[int]:
        """Merge the files of each date into as few as hold ``records_per_file`` records each.

        Records are moved as lines of text, so that even unparseable ones stay as they are.
        Dates that already are as they should be are neither read nor written. Returns the
        dates whose files were merged. Replaced loads are removed if this object wrote them;
        those of other runs stay on disk, where readers no longer see them.

        A few dates are merged at a time, so that the driver never lists the files of all. Dates
        too large for one task are merged apart from the others.
        """
        due = {date: list(loads) for date, loads in self._live().items() if list(loads.values()) != [records_per_file]}
        if not due:
            return []
        load = uuid.uuid4().hex[:12]
        dates = sorted(due)
        with ThreadPool(8) as pool:
            sizes = pool.map(lambda date: sum(folder_bytes(self.spark, self._folder(date, old)) for old in due[date]), dates)
        for large in (False, True):
            alike = [date for date, size in zip(dates, sizes) if (size > TASK_BYTES) == large]
            for first in range(0, len(alike), DATES_AT_A_TIME):
                some = alike[first : first + DATES_AT_A_TIME]
                self._merge([self._folder(date, old) for date in some for old in due[date]], load, records_per_file, large)
        self._record([(date, load, old) for date, old in due.items()], records_per_file)
        own = [(date, old) for date, loads in due.items() for old in loads if (date, old) in self.own]
        with ThreadPool(8) as pool:
            pool.map(lambda replaced: remove_folder(self.spark, self._folder(*replaced)), own, chunksize=1)
        self.own.difference_update(own)
        return dates

    def _merge(self, folders: list[str], load: str, records_per_file: int, large: bool) -> None:
        """Writes the records of these folders to the new ``load`` of their dates.

        One task writes a date's files one after the other. Only the records of ``large`` dates are
        counted first, to divide them among tasks; they are kept on disk meanwhile, since it takes
        longer to open all the small files again.
        """
        def files(kind: str) -> DataFrame:
            return self.spark.read.format(kind).option("basePath", self.root).load(folders)

        # small files are read whole: to open one as text takes Spark longer than to read it
        small = (F.col("_metadata.file_size") <= SMALL_FILE_BYTES) & F.col("_metadata.file_name").rlike("[.](json|txt)$")
        content = files("binaryFile").where(small).select("date", "content")
        content = content.union(files("text").where(~small).select("date", F.col("value").cast("binary")))
        # few small files fill a task that Spark reads, and too many tasks cost more than the files
        tasks = max(self.spark.sparkContext.defaultParallelism, content.rdd.getNumPartitions() // 8)
        lines = content.coalesce(tasks).mapInArrow(_numbered_lines, "date int, task int, number long, value binary")
        placed, part = lines, F.lit(0)
        if large:
            lines = lines.persist(StorageLevel.DISK_ONLY)
            # a record's place within its date: those of the tasks before its own, and those before it there
            before = Window.partitionBy("date").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
            sizes = lines.groupBy("date", "task").agg(F.count("*").alias("records"))
            sizes = sizes.select("date", "task", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("before"))
            part = F.floor((F.coalesce("before", F.lit(0)) + F.col("number")) / records_per_file)
            placed = lines.join(F.broadcast(sizes), ["date", "task"], "left")
        placed = placed.select("date", F.lit(load).alias("load"), part.alias("part"), F.col("value").cast("string")).repartition("date", "part")
        try:
            placed.write.mode("append").partitionBy("date", "load", "part").option("maxRecordsPerFile", records_per_file).text(self.root)
        finally:
            lines.unpersist()

    def read(self) -> DataFrame:
        """All baskets, each once, with the file it lies in as ``_metadata.file_path``."""
        paths = [self._folder(date, load) for date, loads in self._live().items() for load in loads]
        if not paths:
            return self.spark.createDataFrame([], BASKET_SCHEMA)
        return self.spark.read.schema(BASKET_SCHEMA).option("basePath", self.root).json(paths)


def folder_summary(folders: BasketFolders) -> DataFrame:
    """``date, baskets, lines, files`` of each date folder."""
    lines = F.coalesce(F.sum(F.when(F.col("items").isNotNull(), F.size("items"))), F.lit(0)).cast("long")
    rows = folders.read().select("date", "items", F.col("_metadata.file_path").alias("file"))
    per_file = rows.groupBy("date", "file").agg(F.count("*").alias("baskets"), lines.alias("lines"))
    return per_file.groupBy("date").agg(F.sum("baskets").alias("baskets"), F.sum("lines").alias("lines"), F.count("*").alias("files"))
