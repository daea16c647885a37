"""A stored table of which each change rewrites only the part that it touches."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.io import read_if_stored, remove_folder

_LOG = "folder string, buckets array<int>, bucket_count int, version long"


class BucketedTable:
    """Rows dealt into buckets by the hash of their keys, one folder for each bucket and change.

    A log names the buckets that each version wrote; a bucket's newest version counts. Versions
    are written before they are logged, so a change that stopped midway has no effect. A change
    under the number of an earlier one takes the place of that one and of all that it wrote. Of
    the folders that an object wrote itself, those that a newer version replaced are removed
    one version later.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], buckets: int = 64):
        self.spark, self.root, self.keys, self.buckets = spark, root.rstrip("/"), keys, buckets
        self.own: dict[int, dict[int, str]] = {}

    def _folders(self, before: int | None = None) -> dict[int, str]:
        """The newest folder of each bucket, or the newest older than version ``before``."""
        log = read_if_stored(self.spark, f"{self.root}/_log", _LOG)
        entries = [] if log is None else sorted((e for e in log.collect() if before is None or e["version"] < before), key=lambda e: e["version"])
        if any(e["bucket_count"] != self.buckets for e in entries):
            raise ValueError(f"{self.root} was written with another number of buckets")
        return {bucket: f"{e['folder']}/bucket={bucket}" for e in entries for bucket in e["buckets"]}

    def _read(self, folders: list[str]) -> DataFrame | None:
        return self.spark.read.parquet(*folders) if folders else None

    def read(self, buckets: list[int] | None = None, before: int | None = None) -> DataFrame | None:
        """All rows, or those of some buckets, now or before a version; None while nothing is stored there."""
        folders = self._folders(before)
        return self._read([folder for b, folder in sorted(folders.items()) if buckets is None or b in buckets])

    def last_version(self) -> int:
        log = read_if_stored(self.spark, f"{self.root}/_log", _LOG)
        return -1 if log is None else log.agg(F.max("version")).first()[0]

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame], version: int | None = None) -> list[int]:
        """Put ``combine(stored rows of the touched buckets and changes)`` in their place.

        ``changes`` has the table's columns. ``combine`` must keep the keys of its rows and
        work on each key alone. Without a ``version`` the next number is taken. Returns the
        touched buckets.
        """
        version = self.last_version() + 1 if version is None else version
        changes = changes.persist()  # read for its buckets first
        try:
            touched = sorted(b for (b,) in changes.select(self._bucket()).distinct().collect())
            older = self._folders(before=version)
            stored = self._read([older[b] for b in touched if b in older])
            self.replace(combine(changes if stored is None else stored.select(*changes.columns).unionByName(changes)), touched, version)
        finally:
            changes.unpersist()
        return touched

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def deal(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``bucket``, those of one bucket together."""
        return rows.withColumn("bucket", self._bucket()).repartition("bucket")

    def replace(self, rows: DataFrame, buckets: list[int], version: int) -> None:
        """Store ``rows`` as the whole content of ``buckets``, each of which must have some; rows that ``deal`` gave stay where they are."""
        folder = f"{self.root}/v={version}-{uuid.uuid4().hex[:8]}"
        dealt = rows if "bucket" in rows.columns else self.deal(rows)
        dealt.write.partitionBy("bucket").parquet(folder)
        entry = self.spark.createDataFrame([(folder, buckets, self.buckets)], _LOG.rsplit(",", 1)[0])
        entry.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_log/version={version}")
        self._forget(version, {b: f"{folder}/bucket={b}" for b in buckets})

    def _forget(self, version: int, folders: dict[int, str]) -> None:
        """Remove own folders that the version before the last already replaced."""
        previous = max((v for v in self.own if v < version), default=None)
        for old in [v for v in self.own if previous is not None and v < previous]:
            for bucket in set(self.own[old]) & set(self.own[previous]):
                remove_folder(self.spark, self.own[old].pop(bucket))
        self.own[version] = folders
