"""Two-tower data jobs: positive filter, k-core, leave-one-out split, candidate and popularity
tables, user histories, evaluation samples and the full export.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.functions.columns import position_discount
from shelfrank.operators.history import history_entries
from shelfrank.operators.ids import attach_ids, dense_id_maps
from shelfrank.operators.interactions import (DEFAULT_CATEGORIES, TWO_TOWER_COLUMNS, category_interactions,
                                              full_kcore, kcore, positive)
from shelfrank.operators.metrics import popular_items
from shelfrank.operators.sampling import fixed_size_key_sample, one_row_per_key
from shelfrank.operators.splits import leave_latest_out
from shelfrank.plans.audits import split_metrics
from shelfrank.plans.common import job_output, stage, table
from shelfrank.sources.tables import write_table

log = logging.getLogger(__name__)

SPLIT_COLUMNS = TWO_TOWER_COLUMNS + ["split"]


def positive_interactions(spark: SparkSession, folder: str, categories=DEFAULT_CATEGORIES) -> DataFrame:
    reviews = table(spark, folder, "reviews")
    return positive(category_interactions(reviews, categories, TWO_TOWER_COLUMNS))


def kcore_rows(spark: SparkSession, folder: str, min_user: int = 4, min_item: int = 4, max_iters: int = 5,
               categories=DEFAULT_CATEGORIES) -> DataFrame:
    def build():
        rows, rounds = kcore(positive_interactions(spark, folder, categories), min_user, min_item, max_iters)
        return rows
    return stage(spark, ("kcore", folder, min_user, min_item, max_iters, tuple(categories)), build)


def interactions_kcore(spark: SparkSession, folder: str, min_user: int = 4, min_item: int = 4,
                       max_iters: int = 5) -> DataFrame:
    """Positive interactions pruned by the capped k-core rule; logs the rows left per round."""
    rows, rounds = kcore(positive_interactions(spark, folder), min_user, min_item, max_iters)
    for r in rounds:
        log.info("k-core round %d: %d rows", r.round, r.rows)
    return rows.select(*TWO_TOWER_COLUMNS)


def kcore_round_counts(spark: SparkSession, folder: str, min_user: int = 4, min_item: int = 4,
                       max_iters: int = 5) -> DataFrame:
    """Rows, users and items left after each round of the capped k-core."""
    _, rounds = kcore(positive_interactions(spark, folder), min_user, min_item, max_iters)
    schema = T.StructType([T.StructField("round", T.IntegerType()), T.StructField("rows", T.LongType()),
                           T.StructField("users", T.LongType()), T.StructField("items", T.LongType())])
    return spark.createDataFrame([(r.round, r.rows, r.users, r.items) for r in rounds], schema)


def kcore_full_core(spark: SparkSession, folder: str, min_user: int = 4, min_item: int = 4) -> DataFrame:
    """The full (uncapped) k-core of the positive interactions."""
    return full_kcore(positive_interactions(spark, folder), min_user, min_item).select(*TWO_TOWER_COLUMNS)


def loo_split(spark: SparkSession, folder: str) -> DataFrame:
    return stage(spark, ("loo_split", folder), lambda: leave_latest_out(kcore_rows(spark, folder)))


def train_rows(spark: SparkSession, folder: str) -> DataFrame:
    return loo_split(spark, folder).filter(F.col("split") == "train").drop("split")


def test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct test rows (the split already removed exact copies within each side)."""
    return loo_split(spark, folder).filter(F.col("split") == "test").drop("split")


def leave_one_out_split(spark: SparkSession, folder: str) -> DataFrame:
    """k-core rows split by each user's latest time: ties at the latest time all go to test."""
    return loo_split(spark, folder).select(*SPLIT_COLUMNS)


def split_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, users, items per side and catalogue overlap of the leave-one-out split."""
    return split_metrics(loo_split(spark, folder))


def candidates(spark: SparkSession, folder: str) -> DataFrame:
    return stage(spark, ("candidates", folder), lambda: (
        train_rows(spark, folder).groupBy("parent_asin").agg(F.count(F.lit(1)).alias("train_rows"))))


def candidate_items(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct train items with their train row counts: the retrieval catalogue."""
    return candidates(spark, folder)


def popular(spark: SparkSession, folder: str, n: int = 200000) -> DataFrame:
    return stage(spark, ("popular", folder, n), lambda: popular_items(train_rows(spark, folder), n))


def popular_items_job(spark: SparkSession, folder: str, n: int = 200000) -> DataFrame:
    """The most-trained items, rank 1 first, ties by item id."""
    return popular(spark, folder, n)


def popularity_baseline_eval(spark: SparkSession, folder: str, n: int = 200000) -> DataFrame:
    """Each distinct test row scored by its item's popularity rank: rank, NDCG@10, hit@10."""
    ranks = popular(spark, folder, n).select("parent_asin", "rank")
    scored = test_rows(spark, folder).join(ranks, "parent_asin", "left")
    return scored.select(
        "user_id", "parent_asin", "timestamp", F.col("rank").cast("int").alias("rank"),
        F.when(F.col("rank") <= 10, position_discount(F.col("rank"))).otherwise(F.lit(0.0)).alias("ndcg_at_10"),
        F.coalesce(F.col("rank") <= 10, F.lit(False)).alias("hit_at_10"))


def history(spark: SparkSession, folder: str) -> DataFrame:
    return stage(spark, ("history", folder), lambda: history_entries(
        positive(train_rows(spark, folder), 3.0, inclusive=True)))


def user_history_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per positively rated (>= 3) train row, numbered by time within its user."""
    return history(spark, folder).select(
        "user_id", F.col("position").cast("int").alias("position"), "parent_asin", "rating", "timestamp")


def one_test_row_per_user(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """One seeded random test row per user among that user's (possibly tied) test rows."""
    return one_row_per_key(test_rows(spark, folder), seed, "user_id",
                           ["parent_asin", "rating", "timestamp", "verified_purchase"]).select(*TWO_TOWER_COLUMNS)


def fixed_size_user_sample(spark: SparkSession, folder: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """Exactly min(n, #test users) test users, uniformly and repeatably chosen."""
    return fixed_size_key_sample(test_rows(spark, folder), n, seed, "user_id")


def two_tower_export(spark: SparkSession, folder: str) -> DataFrame:
    """The whole two-tower data export: k-core, ids, split, maps and item features, written."""
    from shelfrank.plans.features import item_features_for

    rows, rounds = kcore(positive_interactions(spark, folder), 4, 4, 5)
    for r in rounds:
        log.info("k-core round %d: %d rows", r.round, r.rows)
    maps = write_table(dense_id_maps(rows), job_output(spark, folder, "two_tower_export", "id_maps"))
    split = leave_latest_out(rows)
    indexed = attach_ids(split, maps).select(
        F.col("user_idx").cast("int"), F.col("item_idx").cast("int"), F.col("rating").cast("float"),
        "verified_purchase", F.col("timestamp").cast("bigint"), "split")
    written = write_table(indexed, job_output(spark, folder, "two_tower_export", "interactions"), partition_by=["split"])
    item_map = maps.filter(F.col("kind") == "item").select(F.col("key").alias("parent_asin"),
                                                            F.col("idx").alias("item_idx"))
    features = item_features_for(spark, folder, rows.select("parent_asin").distinct())
    write_table(features.join(item_map, "parent_asin"), job_output(spark, folder, "two_tower_export", "item_features"))
    return written.select("user_idx", "item_idx", "rating", "verified_purchase", "timestamp", "split")


# --- DuckDB statements of what the jobs above compute, used as test oracles -----------------

def _kcore_rounds_sql(min_user: int = 4, min_item: int = 4, max_iters: int = 5) -> str:
    parts = ["k0 AS (SELECT user_id, parent_asin, rating, \"timestamp\", verified_purchase FROM reviews "
             "WHERE category IN ('electronics', 'apparel') AND rating > 2 "
             "AND user_id IS NOT NULL AND parent_asin IS NOT NULL)"]
    for i in range(1, max_iters + 1):
        parts.append(f"k{i}a AS (SELECT * FROM k{i - 1} WHERE parent_asin IN "
                     f"(SELECT parent_asin FROM k{i - 1} GROUP BY parent_asin HAVING count(*) >= {min_item}))")
        parts.append(f"k{i} AS (SELECT * FROM k{i}a WHERE user_id IN "
                     f"(SELECT user_id FROM k{i}a GROUP BY user_id HAVING count(*) >= {min_user}))")
    counts = ", ".join(f"(SELECT count(*) FROM k{i}) AS n{i}" for i in range(1, max_iters + 1))
    parts.append(f"n AS (SELECT {counts})")
    cases = " ".join(f"WHEN n{i} = n{i - 1} THEN {i}" for i in range(2, max_iters))
    parts.append(f"stop AS (SELECT CASE {cases} ELSE {max_iters} END AS r FROM n)")
    picks = " UNION ALL ".join(f"SELECT * FROM k{i} WHERE (SELECT r FROM stop) = {i}" for i in range(1, max_iters + 1))
    parts.append(f"kcore AS ({picks})")
    return ",\n".join(parts)


_KCORE = _kcore_rounds_sql()
_LOO = """loo AS (SELECT DISTINCT k.user_id, k.parent_asin, k.rating, k."timestamp", k.verified_purchase,
  CASE WHEN k."timestamp" = m.mx THEN 'test' ELSE 'train' END AS split
  FROM kcore k JOIN (SELECT user_id, max("timestamp") AS mx FROM kcore GROUP BY user_id) m USING (user_id))"""
_TEST = "test AS (SELECT user_id, parent_asin, rating, \"timestamp\", verified_purchase FROM loo WHERE split = 'test')"
_POP = """pop AS (SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, parent_asin) AS INTEGER) AS rank, parent_asin,
  count(*) AS rows FROM loo WHERE split = 'train' GROUP BY parent_asin QUALIFY rank <= 200000)"""
_HIST = """hist AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", parent_asin,
  rating, verified_purchase NULLS FIRST) AS INTEGER) AS position, parent_asin, rating, "timestamp"
  FROM loo WHERE split = 'train' AND rating >= 3)"""

# Positive interactions of the default categories after the capped k-core (4, 4, 5 rounds).
KCORE_SQL = f"WITH {_KCORE} SELECT * FROM kcore"

# Rows, users and items after each k-core round actually run.
KCORE_ROUNDS_SQL = f"WITH {_KCORE} " + " UNION ALL ".join(
    f"SELECT {i} AS round, count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT parent_asin) AS items "
    f"FROM k{i} HAVING {i} <= (SELECT r FROM stop)" for i in range(1, 6))

# Leave-one-out split of the k-core rows.
LEAVE_ONE_OUT_SQL = f"WITH {_KCORE}, {_LOO} SELECT * FROM loo"

# Audit of the leave-one-out split.
SPLIT_AUDIT_SQL = f"""WITH {_KCORE}, {_LOO}
SELECT 'train_rows' AS metric, count(*) FILTER (WHERE split = 'train') AS value FROM loo
UNION ALL SELECT 'test_rows', count(*) FILTER (WHERE split = 'test') FROM loo
UNION ALL SELECT 'train_users', count(DISTINCT user_id) FILTER (WHERE split = 'train') FROM loo
UNION ALL SELECT 'test_users', count(DISTINCT user_id) FILTER (WHERE split = 'test') FROM loo
UNION ALL SELECT 'train_items', count(DISTINCT parent_asin) FILTER (WHERE split = 'train') FROM loo
UNION ALL SELECT 'test_items', count(DISTINCT parent_asin) FILTER (WHERE split = 'test') FROM loo
UNION ALL SELECT 'shared_items', count(*) FROM (SELECT parent_asin FROM loo WHERE split = 'train'
    INTERSECT SELECT parent_asin FROM loo WHERE split = 'test')
UNION ALL SELECT 'test_only_items', count(*) FROM (SELECT parent_asin FROM loo WHERE split = 'test'
    EXCEPT SELECT parent_asin FROM loo WHERE split = 'train')
UNION ALL SELECT 'test_users_without_train', count(*) FROM (SELECT user_id FROM loo WHERE split = 'test'
    EXCEPT SELECT user_id FROM loo WHERE split = 'train')"""

# Distinct train items and their train row counts.
CANDIDATE_ITEMS_SQL = (f"WITH {_KCORE}, {_LOO} SELECT parent_asin, count(*) AS train_rows FROM loo "
                       "WHERE split = 'train' GROUP BY parent_asin")

# Train items ranked by train rows, ties by item id.
POPULAR_ITEMS_SQL = f"WITH {_KCORE}, {_LOO}, {_POP} SELECT rank, parent_asin, rows FROM pop"

# Popularity rank, NDCG@10 and hit of every distinct test row.
POPULARITY_BASELINE_SQL = f"""WITH {_KCORE}, {_LOO}, {_POP}, {_TEST}
SELECT t.user_id, t.parent_asin, t."timestamp", p.rank,
  CASE WHEN p.rank <= 10 THEN 1.0 / log2(p.rank + 1) ELSE 0.0 END AS ndcg_at_10,
  coalesce(p.rank <= 10, false) AS hit_at_10
FROM test t LEFT JOIN pop p USING (parent_asin)"""

# Positive train rows numbered by time within each user.
USER_HISTORY_SQL = f"WITH {_KCORE}, {_LOO}, {_HIST} SELECT * FROM hist"

_ROW_HASH = ("('0x' || substr(md5(concat_ws(':', coalesce(user_id, '\\\\N'), coalesce(parent_asin, '\\\\N'), "
             "coalesce(CAST(rating AS VARCHAR), '\\\\N'), coalesce(CAST(\"timestamp\" AS VARCHAR), '\\\\N'), "
             "coalesce(CAST(verified_purchase AS VARCHAR), '\\\\N'), '42')), 1, 15))::BIGINT")
_USER_HASH = "('0x' || substr(md5(concat_ws(':', coalesce(user_id, '\\\\N'), '42')), 1, 15))::BIGINT"

# One seeded-hash-chosen test row per user.
ONE_TEST_ROW_SQL = f"""WITH {_KCORE}, {_LOO}, {_TEST}
SELECT user_id, parent_asin, rating, "timestamp", verified_purchase FROM test
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {_ROW_HASH}, parent_asin, rating, "timestamp",
  verified_purchase) = 1"""

