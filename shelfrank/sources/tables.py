"""Reading the shop tables, and writing result tables that others may be reading.

A written table is a folder of parts. Each write adds a new part and then publishes, in one small file, the list of
parts that make up the table from now on. Parts are never changed, so whoever reads an older version goes on
reading it, and jobs that write the same table at once both succeed; the last to publish wins.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

TABLES = ("categories", "reviews", "review_lines", "meta_lines", "title_vectors")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table, ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_part(path: str) -> str:
    """A fresh location for a part of the table at ``path``; later ones sort last."""
    return f"{path}/parts/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, path: str, parts: list[str]) -> None:
    """Let the table at ``path`` consist of these parts."""
    version = parts[-1].rpartition("/")[2]
    row = spark.createDataFrame([(version, parts)], "version string, parts array<string>")
    row.coalesce(1).write.parquet(f"{path}/published/{version}")


def published_parts(spark: SparkSession, path: str) -> list[str]:
    """The parts of the table's latest version; an error if nothing was published."""
    return spark.read.parquet(f"{path}/published/*").orderBy(F.desc("version")).first()["parts"]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the table's new content and return what was written, read back from storage.

    Reading back cuts the lineage, so later steps and recomputes see exactly what was written.
    """
    part = new_part(path)
    df.write.partitionBy(*partition_by or []).parquet(part)
    publish(df.sparkSession, path, [part])
    return df.sparkSession.read.parquet(part)


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Add rows to a written table and return the added rows, read back. Appends to one table must take turns."""
    part, before = new_part(path), published_parts(df.sparkSession, path)
    df.write.parquet(part)
    publish(df.sparkSession, path, [*before, part])
    return df.sparkSession.read.schema(df.schema).parquet(part)


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of a written table."""
    return spark.read.parquet(*published_parts(spark, path))
