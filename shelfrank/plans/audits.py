"""Split audits: row, user and item counts per side and catalogue overlap.

Two partial aggregates (per user, per item) reduce the split to one row per key; one more
aggregate turns those into all the counts, so the audit costs two shuffles whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_long(df: DataFrame, metrics: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{m}', cast({m} as bigint)" for m in metrics)
    return df.selectExpr(f"stack({len(metrics)}, {pairs}) as (metric, value)")


def split_metrics(split: DataFrame, user: str = "user_id", item: str = "parent_asin") -> DataFrame:
    """metric/value rows: train/test rows, users and items, shared_items, test_only_items and
    test_users_without_train. Keys compare exactly; null keys are not counted as keys."""
    is_train = (F.col("split") == "train").cast("int")
    is_test = (F.col("split") == "test").cast("int")
    per_user = (split.groupBy(user).agg(F.sum(is_train).alias("tr"), F.sum(is_test).alias("te")))
    users = per_user.agg(
        F.sum("tr").alias("train_rows"), F.sum("te").alias("test_rows"),
        F.count(F.when(F.col(user).isNotNull() & (F.col("tr") > 0), 1)).alias("train_users"),
        F.count(F.when(F.col(user).isNotNull() & (F.col("te") > 0), 1)).alias("test_users"),
        F.count(F.when(F.col(user).isNotNull() & (F.col("te") > 0) & (F.col("tr") == 0), 1))
        .alias("test_users_without_train"))
    per_item = (split.filter(F.col(item).isNotNull())
                .groupBy(item).agg(F.max(is_train).alias("tr"), F.max(is_test).alias("te")))
    items = per_item.agg(
        F.count(F.when(F.col("tr") > 0, 1)).alias("train_items"),
        F.count(F.when(F.col("te") > 0, 1)).alias("test_items"),
        F.count(F.when((F.col("tr") > 0) & (F.col("te") > 0), 1)).alias("shared_items"),
        F.count(F.when((F.col("te") > 0) & (F.col("tr") == 0), 1)).alias("test_only_items"))
    return (_as_long(users, ["train_rows", "test_rows", "train_users", "test_users", "test_users_without_train"])
            .unionByName(_as_long(items, ["train_items", "test_items", "shared_items", "test_only_items"]))
            .withColumn("value", F.coalesce(F.col("value"), F.lit(0).cast("bigint"))))
