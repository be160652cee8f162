"""Keeping a step's result where every executor finds it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfrank.session import scratch_path, work_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Later steps read it from there, also when executors are lost.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a new Parquet table in the session's shared folder.

    Spark knows the size of such a table, so it broadcasts the table in later joins only while it is small.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
