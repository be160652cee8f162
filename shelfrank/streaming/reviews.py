"""Structured Streaming jobs over arriving reviews.

* ``start_review_ingest``: raw review files → typed review store. Each micro-batch is written
  to a folder named by its batch id (overwritten if the batch is replayed), and the stream's
  checkpoint records which files were consumed, so a restart neither skips nor repeats a file.
* ``start_user_history``: each user's ``n`` latest positive reviews. Every micro-batch appends the
  ``n`` latest that it brought for a user, and the current list is the latest of all those, so late
  rows simply compete on their timestamp and a batch costs no more than its own rows.
* ``start_weekly_item_counts``: per (item, ISO week) review and positive counts. Every
  micro-batch appends its own partial counts (no unbounded state); the current totals are the
  sum of the partials, so late rows count in their own week whatever their arrival.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfrank.sources.reviews import REVIEW_COLUMNS, parse_review_lines

log = logging.getLogger(__name__)

REVIEW_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def start_review_ingest(spark: SparkSession, landing: str, store: str, checkpoint: str,
                        files_per_trigger: int = 8, available_now: bool = True) -> StreamingQuery:
    """Stream review-line files from ``landing`` into the typed store at ``store``."""
    lines = (spark.readStream.schema(REVIEW_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
             .parquet(landing))
    typed = parse_review_lines(lines, keep=["file"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (batch.select(*REVIEW_COLUMNS).write.mode("overwrite").partitionBy("category")
         .parquet(f"{store}/batch={batch_id}"))
        for r in batch.groupBy("file").agg(F.count(F.lit(1)).alias("rows")).collect():
            log.info("batch %d appended %d rows from %s", batch_id, r["rows"], r["file"])
        batch.unpersist()

    writer = typed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_review_store(spark: SparkSession, store: str) -> DataFrame:
    """The typed reviews ingested so far."""
    return spark.read.parquet(store).select(*REVIEW_COLUMNS)


def latest_reviews(reviews: DataFrame, n: int | F.Column) -> DataFrame:
    """Each user's ``n`` newest rows with their ``rank``, 1 the newest; equal times go by item, then rating."""
    newest = Window.partitionBy("user_id").orderBy(F.desc("timestamp"), "parent_asin", "rating")
    return reviews.withColumn("rank", F.row_number().over(newest)).filter(F.col("rank") <= n)


def positive_review_stream(reviews: DataFrame) -> DataFrame:
    """Streamed reviews that count as positive history entries (rating >= 3, keys present)."""
    return (reviews.filter(F.col("user_id").isNotNull() & F.col("parent_asin").isNotNull()
                           & F.col("timestamp").isNotNull() & (F.col("rating") >= 3))
            .select("user_id", "parent_asin", "rating", "timestamp"))


def start_user_history(reviews: DataFrame, sink: str, checkpoint: str, n: int = 50,
                       available_now: bool = True) -> StreamingQuery:
    """Keep each user's ``n`` newest positive reviews; every batch writes those among its own rows that may be."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest_reviews(batch, n).withColumn("kept", F.lit(n)).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = positive_review_stream(reviews).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_user_history(spark: SparkSession, sink: str) -> DataFrame:
    """Each user's newest reviews so far, among those that the batches wrote."""
    return latest_reviews(spark.read.parquet(sink), F.col("kept")).select(
        "user_id", "rank", "parent_asin", F.col("rating").cast("float").alias("rating"), F.col("timestamp").cast("long").alias("timestamp"))


def week_start_of_millis(ms: F.Column) -> F.Column:
    """Monday (UTC) of the ISO week holding a millisecond epoch time, as a date."""
    day = F.floor(ms / F.lit(86400000)).cast("int")
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def weekly_counts(reviews: DataFrame) -> DataFrame:
    """(parent_asin, week_start) → reviews and positive (rating > 2) counts of these rows."""
    return (reviews.filter(F.col("parent_asin").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("parent_asin", week_start_of_millis(F.col("timestamp")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count(F.when(F.col("rating") > 2, 1)).alias("positive")))


def start_weekly_item_counts(reviews: DataFrame, sink: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's partial weekly counts to ``sink``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        weekly_counts(batch).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = reviews.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_weekly_item_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Totals so far: the sum of every batch's partial counts."""
    return (spark.read.parquet(sink).groupBy("parent_asin", "week_start")
            .agg(F.sum("reviews").cast("long").alias("reviews"), F.sum("positive").cast("long").alias("positive")))
