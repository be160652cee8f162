"""Streaming jobs run over stored tables, as a backfill or a rehearsal does.

The tables are static, so these functions first land their rows as files in arrival order
(review lines by ``arrived_at``, reviews in stored row order), wave by wave, and stop and
restart the stream between waves. The library's streaming jobs then do all the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.ordering import global_index
from shelfrank.session import scratch_path
from shelfrank.sources.tables import read_table
from shelfrank.streaming.reviews import (read_review_store, read_user_history, read_weekly_item_counts,
                                         start_review_ingest, start_user_history, start_weekly_item_counts)

WAVES = 3


def _land_review_lines(spark: SparkSession, folder: str, waves: int) -> list:
    lines = read_table(spark, folder, "review_lines")
    files = lines.select("file", "arrived_at").distinct()
    ordered = global_index(files, [F.col("arrived_at"), F.col("file")], name="_order")
    n = ordered.count()
    per_wave = max(1, -(-n // waves))
    tagged = lines.join(ordered.select("file", (F.col("_order") / per_wave).cast("int").alias("_wave")), "file")
    return [(w, tagged.filter(F.col("_wave") == w).drop("_wave")) for w in range(waves)]


def streaming_review_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed reviews ingested from raw files as they arrive, with a stop and a restart after each wave."""
    landing, store, ckpt = (scratch_path(spark, x) for x in ("landing", "review-store", "ingest-ckpt"))
    for w, wave in _land_review_lines(spark, folder, WAVES):
        wave.repartition("file").write.mode("append").parquet(landing)
        q = start_review_ingest(spark, landing, store, ckpt)
        q.awaitTermination()
    return read_review_store(spark, store)


def _land_reviews(spark: SparkSession, folder: str, waves: int) -> tuple[list, object]:
    reviews = read_table(spark, folder, "reviews").withColumn("_arrival", F.monotonically_increasing_id())
    ordered = global_index(reviews, [F.col("_arrival")], name="_row")
    n = ordered.count()
    per_wave = max(1, -(-n // waves))
    tagged = ordered.withColumn("_wave", (F.col("_row") / per_wave).cast("int")).drop("_arrival", "_row")
    return [(w, tagged.filter(F.col("_wave") == w).drop("_wave")) for w in range(waves)], reviews.drop("_arrival").schema


def _run_over_reviews(spark: SparkSession, folder: str, start) -> None:
    landing, ckpt = scratch_path(spark, "reviews-landing"), scratch_path(spark, "reviews-ckpt")
    waves, schema = _land_reviews(spark, folder, WAVES)
    for w, wave in waves:
        wave.coalesce(2).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        start(stream, ckpt).awaitTermination()


def streaming_user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's latest positive reviews, kept up to date while reviews arrive."""
    sink = scratch_path(spark, "history-sink")
    _run_over_reviews(spark, folder, lambda s, c: start_user_history(s, sink, c))
    return read_user_history(spark, sink)


def streaming_weekly_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Positive reviews of each item and week, late rows included."""
    sink = scratch_path(spark, "weekly-sink")
    _run_over_reviews(spark, folder, lambda s, c: start_weekly_item_counts(s, sink, c))
    return read_weekly_item_counts(spark, sink)
