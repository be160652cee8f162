"""Profiling jobs over the review table: per-category EDA, hot items, activity distributions and
approximate distinct counts.

Each profile is a small number of partial aggregates; quantiles use Spark's mergeable
approximate-percentile sketches with an accuracy that meets the stated rank error, or the exact
percentile where the values are counts with few distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.plans.common import table
from shelfrank.sources.reviews import REVIEW_COLUMNS

PROFILE_COLUMNS = [c for c in REVIEW_COLUMNS]


def _activity(reviews: DataFrame, key: str, prefix: str, accuracy: int) -> DataFrame:
    """Number of keys and their rows per category. A category without any key has 0 keys and null statistics."""
    per_key = reviews.groupBy("category", key).agg(F.count(key).alias("_n")).withColumn("_n", F.when(F.col("_n") > 0, F.col("_n")))
    q = F.percentile_approx("_n", [0.25, 0.5, 0.75], accuracy)
    stats = per_key.groupBy("category").agg(
        F.count("_n").cast("double").alias(f"{prefix}s"),
        F.min("_n").cast("double").alias(f"{prefix}_min"), q.alias("_q"),
        F.max("_n").cast("double").alias(f"{prefix}_max"), F.avg("_n").alias(f"{prefix}_mean"))
    stats = stats.select("category", f"{prefix}s", f"{prefix}_min",
                         F.col("_q")[0].cast("double").alias(f"{prefix}_p25"),
                         F.col("_q")[1].cast("double").alias(f"{prefix}_median"),
                         F.col("_q")[2].cast("double").alias(f"{prefix}_p75"),
                         f"{prefix}_max", f"{prefix}_mean")
    return _long(stats, [c for c in stats.columns if c != "category"])


def _long(df: DataFrame, metrics: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{m}', cast(`{m}` as double)" for m in metrics)
    return df.selectExpr("category", f"stack({len(metrics)}, {pairs}) as (metric, value)")


def category_profile(reviews: DataFrame, accuracy: int = 100000) -> DataFrame:
    """(category, metric, value) rows: rows, rating histogram, users, items, activity quantiles
    per user and item, and null counts of every column."""
    cols = [c for c in REVIEW_COLUMNS]
    by_rating = reviews.groupBy("category", "rating").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{c}") for c in cols])
    hist = by_rating.select(
        "category",
        F.when(F.col("rating").isNull(), F.lit("rating_null"))
        .otherwise(F.concat(F.lit("rating_"), F.col("rating").cast("string"))).alias("metric"),
        F.col("_rows").cast("double").alias("value"))
    totals = by_rating.groupBy("category").agg(
        F.sum("_rows").alias("rows"), *[F.sum(f"null_{c}").alias(f"null_{c}") for c in cols])
    totals_long = _long(totals, ["rows"] + [f"null_{c}" for c in cols])
    users = _activity(reviews, "user_id", "user", accuracy)
    items = _activity(reviews, "parent_asin", "item", accuracy)
    return (hist.unionByName(totals_long).unionByName(users).unionByName(items)
            .select("category", "metric", "value"))


def category_eda(spark: SparkSession, folder: str) -> DataFrame:
    """Per-category profile of the review table."""
    return category_profile(table(spark, folder, "reviews"))


def top_items_per_category(reviews: DataFrame, n: int = 20) -> DataFrame:
    """Each category's n most reviewed items with their share of the category's rows.

    The per-category top-n window is limited before its shuffle, so a category's partition
    carries at most n rows per map task.
    """
    totals = reviews.groupBy("category").agg(F.count(F.lit(1)).alias("_all"))
    counts = (reviews.filter(F.col("parent_asin").isNotNull())
              .groupBy("category", "parent_asin").agg(F.count(F.lit(1)).alias("reviews")))
    w = Window.partitionBy("category").orderBy(F.col("reviews").desc(), F.col("parent_asin").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return (top.join(F.broadcast(totals), "category")
            .select("category", F.col("rank").cast("int"), "parent_asin", "reviews",
                    (F.col("reviews") / F.col("_all")).alias("share")))


def item_activity_report(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Most reviewed items per category and their share of the category's rows."""
    return top_items_per_category(table(spark, folder, "reviews"), n)


def describe_counts(reviews: DataFrame, min_rating: float = 2.0) -> DataFrame:
    """count, mean, std, min, p25, p50, p75, max, median and bias-corrected skew of per-item
    review counts (rating above ``min_rating``). Quantiles are exact, linearly interpolated."""
    x = (reviews.filter(F.col("parent_asin").isNotNull() & (F.col("rating") > min_rating))
         .groupBy("parent_asin").agg(F.count(F.lit(1)).alias("x")))
    pct = F.percentile("x", [0.25, 0.5, 0.75])
    n = F.count(F.lit(1))
    stats = x.agg(n.cast("double").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
                  F.min("x").cast("double").alias("min"), pct.alias("_q"), F.max("x").cast("double").alias("max"),
                  F.skewness("x").alias("_skew"), n.alias("_n"))
    adj = F.col("_skew") * F.sqrt(F.col("_n") * (F.col("_n") - 1)) / (F.col("_n") - 2)
    stats = stats.select(
        "count", "mean", F.when(F.col("_n") >= 2, F.col("std")).alias("std"), "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max",
        F.col("_q")[1].alias("median"), F.when(F.col("_n") >= 3, adj).alias("skew"))
    names = ["count", "mean", "std", "min", "p25", "p50", "p75", "max", "median", "skew"]
    pairs = ", ".join(f"'{m}', cast(`{m}` as double)" for m in names)
    return stats.selectExpr(f"stack({len(names)}, {pairs}) as (statistic, value)")


def rating_count_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of per-item positive review counts."""
    return describe_counts(table(spark, folder, "reviews"))


QUANTILES = (0.5, 0.75, 0.9, 0.99, 0.999)


def activity_quantiles(reviews: DataFrame, ps=QUANTILES, accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles of rows per user and per item (rating > 2), rank error about 1/accuracy."""
    pos = reviews.filter(F.col("rating") > 2)
    out = None
    for kind, key in (("user", "user_id"), ("item", "parent_asin")):
        per_key = pos.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        agg = per_key.agg(F.percentile_approx("_n", list(ps), accuracy).alias("_q"),
                          F.count(F.lit(1)).alias("keys"))
        part = agg.select(F.lit(kind).alias("kind"),
                          F.posexplode(F.col("_q")).alias("_i", "value"), "keys")
        ps_arr = F.array(*[F.lit(float(p)) for p in ps])
        part = part.select("kind", F.element_at(ps_arr, F.col("_i") + 1).alias("p"),
                           F.col("value").cast("bigint"), F.col("keys").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def approx_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of reviews per user and per item for threshold tuning."""
    return activity_quantiles(table(spark, folder, "reviews"))


def month_of_millis(ms: F.Column) -> F.Column:
    """yyyy-MM of a millisecond epoch time in UTC, independent of the session time zone."""
    day = F.date_from_unix_date(F.floor(ms / F.lit(86400000)).cast("int"))
    return F.date_format(day, "yyyy-MM")


def distinct_per_month(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users and items per (category, month), exact row counts."""
    return (reviews.filter(F.col("timestamp").isNotNull())
            .withColumn("month", month_of_millis(F.col("timestamp")))
            .groupBy("category", "month")
            .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("user_id", rsd).alias("users"),
                 F.approx_count_distinct("parent_asin", rsd).alias("items")))


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reviewers and items per category and month, estimated with HyperLogLog++."""
    return distinct_per_month(table(spark, folder, "reviews"))
