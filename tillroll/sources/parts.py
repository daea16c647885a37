"""A stored table whose folders are replaced one by one, and old contents removed for good."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.io import read_if_stored, remove_folder

_LOG = "folder string, live boolean"


class PartedTable:
    """Parquet rows below ``root``, with one folder for each value of the column ``by``, if given.

    Each write is a *load*: a folder ``load=<name>`` that counts once the log ``_log`` names
    what it holds. One entry puts new folders in place of old ones, so a stop at any moment
    leaves either the old rows or the new ones. One run at a time may write.

    Only what this object wrote is ever removed. ``clean`` names the outdated folders of
    other runs, for whoever owns them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, by: str | None = None):
        self.spark, self.root, self.schema, self.by = spark, root.rstrip("/"), schema, by
        self.own: set[str] = set()

    def _folders_in(self, folder: str) -> list[str]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{folder}")
        system = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = system.listStatus(path) if system.exists(path) else []
        names = [entry.getPath().getName() for entry in found if entry.isDirectory()]
        return sorted(f"{folder}/{name}".lstrip("/") for name in names if "=" in name)

    def live(self) -> list[str]:
        """The folders that count, relative to the root."""
        log = read_if_stored(self.spark, f"{self.root}/_log", _LOG)
        entries = [] if log is None else log.collect()
        return sorted({e["folder"] for e in entries} - {e["folder"] for e in entries if not e["live"]})

    def _record(self, new: list[str], old: list[str]) -> None:
        """Changes what counts, by a single file: all of it or nothing."""
        entries = [(folder, True) for folder in new] + [(folder, False) for folder in old]
        if entries:
            self.spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")

    def read(self, folders: list[str] | None = None) -> DataFrame:
        """All rows, or those of some folders."""
        folders = self.live() if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", self.root)
        return rows.parquet(*(f"{self.root}/{folder}" for folder in folders)).drop("load")

    def folder(self) -> Column:
        """For rows just read: the folder that each lies in."""
        depth = 2 if self.by else 1
        return F.array_join(F.slice(F.split("_metadata.file_path", "/"), -depth - 1, depth), "/")

    def replace(self, folders: list[str], rows: DataFrame) -> None:
        """Put ``rows`` in the place of ``folders``; of none, to add them."""
        load = f"load=n{uuid.uuid4().hex[:12]}"
        self.own.add(load)
        rows = rows.select(*self.schema.names)
        if self.by:
            rows.hint("rebalance", self.by).write.partitionBy(self.by).parquet(f"{self.root}/{load}")
        else:
            rows.write.parquet(f"{self.root}/{load}")
        self._record(self._folders_in(load) if self.by else [load], folders)

    def clean(self) -> list[str]:
        """Remove own folders that no longer count, unfinished ones too; return those of other runs."""
        live, others = set(self.live()), []
        for load in self._folders_in(""):
            parts = self._folders_in(load) if self.by else []
            unread = [part for part in parts if part not in live] if live & {load, *parts} else [load]
            if load in self.own:
                for folder in unread:
                    remove_folder(self.spark, f"{self.root}/{folder}")
            else:
                others += unread
        return others
