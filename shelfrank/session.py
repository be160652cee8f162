"""Session helpers: building a session and finding the shared work folder.

Jobs cut lineage and keep intermediate tables in the folder the cluster names in
``spark.checkpoint.dir``. A folder of our own is only made when that setting is absent and the
session runs in local mode (tests, a laptop); on a cluster the setting must be present.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_OUTPUT_KEY = "spark.shelfrank.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "shelfrank",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the library's jobs are written for."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads the session's checkpoint folder; when none is set and the master is local, makes a
    fresh one under the system temporary folder and registers it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    own = tempfile.mkdtemp(prefix="shelfrank-")
    sc.setCheckpointDir(own)
    spark.conf.set(_CHECKPOINT_KEY, own)
    return sc.getCheckpointDir() or own


def output_path(spark: SparkSession, *parts: str) -> str:
    """A location for written results that later sessions find again.

    It lies in the folder that ``spark.shelfrank.output.dir`` names, by default in the SQL warehouse.
    """
    base = spark.conf.get(_OUTPUT_KEY, None) or spark.conf.get("spark.sql.warehouse.dir") + "/shelfrank"
    return "/".join([base.rstrip("/"), *parts])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location for an intermediate table of one run."""
    base = work_dir(spark)
    return "/".join([base.rstrip("/"), "scratch", f"{name}-{os.getpid()}-{uuid.uuid4().hex[:12]}"])


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder for intermediate tables that nobody reads once the block ends; then it is removed."""
    path = scratch_path(spark, name)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """The rows written once as an intermediate table and read back, which cuts the lineage as a checkpoint does.

    A Parquet table takes a fraction of the disk of a checkpoint, and its rows are computed once instead of twice.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.parquet(path)
