"""Keep a stored interaction table up to date with newly arrived review lines, without changing known ids.

The store holds ``interactions`` (rows with their integer ids), ``ids`` (the id of every user and item key), and of the
latest refresh ``rejected`` (its broken lines) and ``report`` (how many rows were read, broken, repeated and added). Saved
models refer to users and items by id, so a key keeps its id for ever and new keys get the numbers that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfrank.operators.ids import INT_MAX, attach_ids, dense_id_maps
from shelfrank.operators.interactions import ALS_COLUMNS, DEFAULT_CATEGORIES
from shelfrank.plans.als_prep import interactions_union
from shelfrank.plans.common import job_output, table
from shelfrank.session import scratch_path
from shelfrank.sources.reviews import parse_review_lines
from shelfrank.sources.tables import append_table, stored_table, write_table

_INDEXED = [*ALS_COLUMNS, "user_idx", "item_idx"]


def start_store(rows: DataFrame, store: str) -> None:
    """Store interactions with ids of their own."""
    ids = write_table(dense_id_maps(rows), f"{store}/ids")
    write_table(attach_ids(rows.select(*ALS_COLUMNS), ids).select(*_INDEXED), f"{store}/interactions")


def new_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Ids for the users and items of ``rows`` that have none: in key order, from the highest known id on."""
    def unknown(kind: str, key: str) -> DataFrame:
        known = ids.filter(F.col("kind") == kind).select(F.col("key").alias(key))
        return rows.select(key).distinct().join(known, key, "left_anti")

    users, items = unknown("user", "user_id"), unknown("item", "parent_asin")
    fresh = dense_id_maps(users.unionByName(items, allowMissingColumns=True))
    highest = ids.groupBy("kind").agg(F.max("idx").cast("long").alias("highest"))
    idx = F.col("idx") + F.coalesce("highest", F.lit(-1)) + 1
    too_many = F.raise_error(F.lit("more than 2^31-1 keys of one kind")).cast("long")
    return fresh.join(highest, "kind", "left").select("kind", "key", F.when(idx > INT_MAX, too_many).otherwise(idx).cast("int").alias("idx"))


def refresh(lines: DataFrame, store: str, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Add the reviews of raw ``lines`` that the store lacks, and return the added rows.

    A line without user, item, rating or time is set aside. Ids are stored before the rows that use them, so a
    refresh that broke off can be repeated, and repeating one that succeeded adds nothing.
    """
    spark = lines.sparkSession
    broken = F.greatest(*(F.col(c).isNull() for c in ALS_COLUMNS))
    parsed = parse_review_lines(lines, keep=["line_id", "file", "value"]).filter(F.col("category").isin(*categories))
    path = scratch_path(spark, "arrived-reviews")
    (parsed.select(*ALS_COLUMNS, "file", "line_id", broken.alias("broken"), F.when(broken, F.col("value")).alias("value"))
     .write.parquet(path))
    arrived = spark.read.parquet(path)
    write_table(arrived.filter("broken").select("file", "line_id", "value"), f"{store}/rejected")

    stored = stored_table(spark, f"{store}/interactions")
    added = arrived.filter("not broken").select(*ALS_COLUMNS).distinct().join(stored, ALS_COLUMNS, "left_anti")
    path = scratch_path(spark, "added-reviews")
    added.write.parquet(path)
    added = spark.read.parquet(path)
    append_table(new_ids(added, stored_table(spark, f"{store}/ids")), f"{store}/ids")
    rows = append_table(attach_ids(added, stored_table(spark, f"{store}/ids")).select(*_INDEXED), f"{store}/interactions")

    n_added = rows.count()
    report = arrived.agg(F.count("*").alias("read"), F.count_if("broken").alias("broken"),
                         (F.count_if(~F.col("broken")) - n_added).alias("repeated"), F.lit(n_added).alias("added"))
    write_table(report.coalesce(1), f"{store}/report")
    return rows


def interactions_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews among the newly arrived lines that the interaction table lacks, with ids that saved models know."""
    store = job_output(spark, folder, "interactions_refresh", "store")
    start_store(interactions_union(spark, folder), store)
    return refresh(table(spark, folder, "review_lines"), store)
