"""User histories and fixed-length training examples.

No step gathers a user's whole history into one row or one task:

* history positions come from a range-partitioned global sort, so a very active user is spread
  over many partitions;
* an example needs only the last ``n`` history entries before some cut (its user's history
  length, or, for causal examples, the number of entries earlier than its own time). Entries are
  kept in rows of ``BUCKET`` consecutive positions, and each example joins just the two or three
  rows covering its window ``[cut - w, cut)``. When removing the positive item leaves fewer
  than ``n`` entries in the window, the window doubles for those examples only, until the
  history start is reached, so the result is exact while the work per example stays near ``n``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.columns import left_pad
from shelfrank.operators.ordering import global_index
from shelfrank.session import stored

BUCKET = 64


def history_entries(rows: DataFrame, user: str = "user_id", time: str = "timestamp",
                    tie_break: tuple[str, ...] = ("parent_asin", "rating", "verified_purchase")) -> DataFrame:
    """Number each user's rows 1, 2, … by time (ties broken by ``tie_break``): column ``position``."""
    ties = [c for c in tie_break if c in rows.columns]
    indexed = global_index(rows, [F.col(user), F.col(time)] + [F.col(c) for c in ties], name="_g")
    starts = indexed.groupBy(user).agg(F.min("_g").alias("_start"))
    return (indexed.join(starts, user)
            .withColumn("position", F.col("_g") - F.col("_start") + 1).drop("_g", "_start"))


def history_counts_before(examples: DataFrame, hist: DataFrame, user: str = "user_id",
                          time: str = "timestamp") -> DataFrame:
    """For each example row (with ``example_id``), ``_cut`` = its user's history entries with an
    earlier time. Computed as a weighted running count over one global sort of both tables."""
    ex = examples.select(user, time, F.lit(0).alias("_kind"), F.col("example_id").alias("_eid"))
    hi = hist.select(user, time, F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_eid"))
    both = ex.unionByName(hi)
    prefixed = global_index(both, [F.col(user), F.col(time), F.col("_kind"), F.col("_eid")],
                            name="_p", weight=F.col("_kind"))
    base = prefixed.groupBy(user).agg(F.min("_p").alias("_base"))
    cuts = (prefixed.filter(F.col("_kind") == 0).join(base, user)
            .select(F.col("_eid").alias("example_id"), (F.col("_p") - F.col("_base")).alias("_cut")))
    return examples.join(cuts, "example_id")


def history_buckets(hist: DataFrame, user: str = "user_id", item: str = "parent_asin") -> DataFrame:
    """Each user's entries in rows of ``BUCKET`` positions: ``_u``, ``_bucket`` and the array ``_entries``."""
    place = F.col("position") - 1
    entry = F.struct(place.alias("_pos0"), F.col(item).alias("item"), F.col("rating").alias("rating"))
    return (hist.groupBy(F.col(user).alias("_u"), F.floor(place / BUCKET).alias("_bucket"))
            .agg(F.collect_list(entry).alias("_entries")))


def _gather(pending: DataFrame, buckets: DataFrame, width: int, n: int, user: str, pos_item: str) -> DataFrame:
    lo = F.greatest(F.col("_cut") - F.lit(width), F.lit(0))
    windows = (pending.withColumn("_lo", lo)
               .withColumn("_bucket", F.explode(F.sequence(
                   (F.col("_lo") / BUCKET).cast("long"),
                   F.greatest((F.col("_cut") - 1) / BUCKET, F.col("_lo") / BUCKET).cast("long")))))
    joined = windows.join(buckets.withColumnRenamed("_u", user), [user, "_bucket"], "left")
    fits = F.filter("_entries", lambda e: (e["_pos0"] >= F.col("_lo")) & (e["_pos0"] < F.col("_cut"))
                    & (e["item"] != F.col(pos_item)))
    grouped = joined.groupBy(*pending.columns, "_lo").agg(F.flatten(F.collect_list(fits)).alias("_got"))
    return (grouped.withColumn("_got", F.array_sort("_got"))
            .withColumn("_done", (F.size("_got") >= n) | (F.col("_lo") == 0)))


def recent_history(examples: DataFrame, hist: DataFrame, n: int = 50, user: str = "user_id",
                   item: str = "parent_asin", pos_item: str = "pos_item",
                   first_width: int | None = None) -> DataFrame:
    """Attach ``_hist``: the last ``n`` history entries before ``_cut`` whose item is not the
    example's ``pos_item``, oldest first, as structs (``_pos0``, ``item``, ``rating``)."""
    width = first_width or 2 * n
    pending, buckets = examples, history_buckets(hist, user, item)
    done_parts = []
    while True:
        gathered = stored(_gather(pending, buckets, width, n, user, pos_item), "recent-history")
        done_parts.append(gathered.filter("_done"))
        pending = gathered.filter(~F.col("_done")).select(*examples.columns)
        if pending.limit(1).count() == 0:
            break
        width *= 2
    out = done_parts[0]
    for part in done_parts[1:]:
        out = out.unionByName(part)
    last = F.slice(F.col("_got"), F.greatest(F.size("_got") - F.lit(n - 1), F.lit(1)), n)
    return out.withColumn("_hist", F.when(F.size("_got") == 0, F.col("_got")).otherwise(last)).drop(
        "_got", "_done", "_lo")


def padded_arrays(hist_col: Column, n: int) -> list[Column]:
    """history_items (null padding), history_ratings (0.0 padding) and history_mask, left-padded."""
    items = F.transform(hist_col, lambda e: e["item"])
    ratings = F.transform(hist_col, lambda e: e["rating"].cast("float"))
    return [
        left_pad(items, n, F.lit(None).cast("string")).alias("history_items"),
        left_pad(ratings, n, F.lit(0.0).cast("float")).alias("history_ratings"),
        left_pad(F.array_repeat(F.lit(1.0).cast("float"), F.size(hist_col)), n,
                 F.lit(0.0).cast("float")).alias("history_mask"),
    ]


def training_examples(train: DataFrame, hist: DataFrame, n: int = 50, causal: bool = False,
                      user: str = "user_id", item: str = "parent_asin") -> DataFrame:
    """One example per train row: ``example_id``, user, ``pos_item``, timestamp and the padded
    history arrays.

    Non-causal: history is the user's whole history (users with more than one entry only).
    Causal: only entries earlier than the row; examples whose remaining history is empty drop.
    """
    rows = train.select(user, F.col(item).alias("pos_item"), "timestamp",
                        *[c for c in ("rating", "verified_purchase") if c in train.columns])
    order = [F.col(c) for c in rows.columns]
    rows = global_index(rows, order, name="example_id")
    if causal:
        rows = history_counts_before(rows, hist, user)
    else:
        sizes = hist.groupBy(user).agg(F.count(F.lit(1)).alias("_cut")).filter(F.col("_cut") > 1)
        rows = rows.join(sizes, user)
    got = recent_history(rows, hist, n, user, item, "pos_item")
    if causal:
        got = got.filter(F.size("_hist") > 0)
    return got.select("example_id", user, "pos_item", "timestamp", *padded_arrays(F.col("_hist"), n))
