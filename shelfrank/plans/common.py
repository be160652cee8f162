"""Shared plumbing of the jobs: reading the shop tables and reusing materialised stages.

A stage that several jobs build on (the k-core, a split, a history table) is written once per session and
state of the input files to the work folder and read back by later jobs, instead of being recomputed by each.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfrank.session import output_path, scratch_path
from shelfrank.sources.tables import read_table

log = logging.getLogger(__name__)

_STAGES: dict[tuple, str] = {}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _files_state(spark: SparkSession, folder: str) -> int | None:
    """A number that changes when a Parquet file under the folder is added, removed or replaced."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(folder))
    return files.agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()[0]


def stage(spark: SparkSession, key: tuple, build: Callable[[], DataFrame]) -> DataFrame:
    """Build a stage once per session; later calls read the written table while the input files stay the same.

    ``key`` holds the stage's name, the input folder and the parameters.
    """
    full = (spark.sparkContext.applicationId, _files_state(spark, key[1]), *key)
    path = _STAGES.get(full)
    if path is None:
        path = scratch_path(spark, "-".join(str(k) for k in key[:1]))
        build().write.mode("overwrite").parquet(path)
        _STAGES[full] = path
    return spark.read.parquet(path)


def job_output(spark: SparkSession, folder: str, job: str, name: str) -> str:
    """Where a job writes its named output for an input folder (a new version on each run)."""
    source = folder.rstrip("/")
    digest = hashlib.sha256(source.encode()).hexdigest()[:12]
    return output_path(spark, f"{source.rpartition('/')[2]}-{digest}", job, name)
