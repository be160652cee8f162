"""Time-ordered train/test splits.

Neither split sorts a whole user's rows in one task. Leave-last-k-out collapses exact copies
into counted distinct rows, counts rows per user with a partial aggregate, and takes each user's
first k distinct rows with a top-k window (Spark applies the limit before the shuffle), so a
very active user costs k rows in the shuffle. Leave-one-out compares each row with its user's
latest time, found by a partial aggregate and joined back (AQE splits a hot user's partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    return left.join(right, cond, how)


def leave_last_k_out(df: DataFrame, k: int = 2, min_interactions: int = 5,
                     user: str = "user_id", item: str = "parent_asin", rating: str = "rating",
                     time: str = "timestamp") -> DataFrame:
    """Hold out each active user's ``k`` newest rows as test; label every row ``split``.

    Users with at least ``min_interactions`` rows (copies count) send their newest ``k`` rows
    (null times last; ties broken by item then rating) to test and the rest to train; smaller
    users send all rows to train. Exact copies are then removed within each side, so copies may
    fill several test slots and leave one test row. Output: the four columns and ``split``.
    """
    cols = [user, item, rating, time]
    base = df.filter(F.col(user).isNotNull() & F.col(item).isNotNull()).select(*cols)
    distinct_rows = base.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    active = (distinct_rows.groupBy(user).agg(F.sum("_c").alias("_n"))
              .filter(F.col("_n") >= min_interactions).select(user))
    order = Window.partitionBy(user).orderBy(F.col(time).desc_nulls_last(), F.col(item).asc(),
                                             F.col(rating).asc_nulls_last())
    newest = (distinct_rows.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") <= k)
              .join(active, user, "left_semi"))
    before = Window.partitionBy(user).orderBy("_rn").rowsBetween(Window.unboundedPreceding, -1)
    newest = (newest.withColumn("_taken_before", F.coalesce(F.sum("_c").over(before), F.lit(0)))
              .withColumn("_test_copies", F.least(F.col("_c"), F.greatest(F.lit(k) - F.col("_taken_before"), F.lit(0))))
              .filter(F.col("_test_copies") > 0))
    test = newest.select(*cols, F.lit("test").alias("split"))
    fully_test = newest.filter(F.col("_test_copies") == F.col("_c")).select(*cols)
    train = _null_safe_join(distinct_rows, fully_test, cols, "left_anti").select(*cols, F.lit("train").alias("split"))
    return train.unionByName(test)


def leave_latest_out(df: DataFrame, user: str = "user_id", time: str = "timestamp") -> DataFrame:
    """Send every row at its user's latest time to test, the rest to train; dedupe each side.

    All ties at the latest time go to test, so a user whose rows all share one time has no train
    rows. Exact duplicates over all input columns are then removed within each side.
    """
    cols = df.columns
    latest = df.groupBy(user).agg(F.max(time).alias("_latest"))
    labelled = df.join(latest, user, "left").withColumn(
        "split", F.when(F.col(time) == F.col("_latest"), F.lit("test")).otherwise(F.lit("train")))
    return labelled.select(*cols, "split").distinct()
