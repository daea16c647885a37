"""Storing intermediate tables where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.session import checkpoint_root, work_dir


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs a re-read and not a
    recomputation of everything before.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def stored_table(df: DataFrame) -> DataFrame:
    """Like ``stored``, for large tables: compressed Parquet in a folder of its own.

    The folder, ``tillroll-stored-*``, is left for the caller's own clean-up of the
    checkpoint folder, since the rows may still be read at any time.
    """
    path = work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
