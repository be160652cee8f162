"""Interaction tables: category union, positive filter and k-core pruning.

The k-core keeps rows whose item and user still have enough rows. Counting is a partial
(map-side) aggregate, so a hot item or user costs no more than any other key, and the pruning is
a left-semi join, which AQE splits when one key holds a large share of the rows. Every round is
checkpointed, which cuts the plan and gives the round's row count from stored data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.session import stored

log = logging.getLogger(__name__)

DEFAULT_CATEGORIES = ("electronics", "apparel")
ALS_COLUMNS = ["user_id", "parent_asin", "rating", "timestamp"]
TWO_TOWER_COLUMNS = ["user_id", "parent_asin", "rating", "timestamp", "verified_purchase"]


def category_interactions(reviews: DataFrame, categories=DEFAULT_CATEGORIES,
                          columns=ALS_COLUMNS) -> DataFrame:
    """Rows of the chosen categories (exact match), with the interaction columns unchanged."""
    return reviews.filter(F.col("category").isin(list(categories))).select(*columns)


def positive(df: DataFrame, threshold: float = 2.0, inclusive: bool = False) -> DataFrame:
    """Rows rated above ``threshold`` (or at least it when ``inclusive``); null ratings drop."""
    cond = F.col("rating") >= threshold if inclusive else F.col("rating") > threshold
    return df.filter(cond)


@dataclass
class RoundCount:
    round: int
    rows: int
    users: int
    items: int


def _prune_once(df: DataFrame, user: str, item: str, min_user: int, min_item: int) -> DataFrame:
    items = df.groupBy(item).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_item).select(item)
    df = df.join(items, item, "left_semi")
    users = df.groupBy(user).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_user).select(user)
    return df.join(users, user, "left_semi")


def _round_stats(df: DataFrame, r: int, user: str, item: str) -> RoundCount:
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(user).alias("users"),
                 F.countDistinct(item).alias("items")).first()
    return RoundCount(r, int(row["rows"]), int(row["users"]), int(row["items"]))


def kcore(df: DataFrame, min_user: int = 4, min_item: int = 4, max_iters: int | None = 5,
          user: str = "user_id", item: str = "parent_asin") -> tuple[DataFrame, list[RoundCount]]:
    """Prune rare items, then rare users, round by round.

    Each round keeps rows whose item has at least ``min_item`` rows in the current set, then,
    counting on that reduced set, rows whose user has at least ``min_user`` rows. Rows are
    counted with repeats. The loop stops after a round whose row count equals the previous
    round's, or after ``max_iters`` rounds (``None``: until it converges, which is the full
    k-core). Rows with a null user or item never survive. Returns the rows and per-round counts.
    """
    cols = df.columns
    cur = df.filter(F.col(user).isNotNull() & F.col(item).isNotNull())
    rounds: list[RoundCount] = []
    prev = None
    r = 0
    while max_iters is None or r < max_iters:
        r += 1
        cur = stored(_prune_once(cur, user, item, min_user, min_item).select(*cols), "core")
        stats = _round_stats(cur, r, user, item)
        rounds.append(stats)
        log.info("k-core round %d: rows=%d users=%d items=%d", r, stats.rows, stats.users, stats.items)
        if prev is not None and stats.rows == prev:
            break
        prev = stats.rows
    return cur, rounds


def full_kcore(df: DataFrame, min_user: int = 4, min_item: int = 4,
               user: str = "user_id", item: str = "parent_asin") -> DataFrame:
    """The largest subset where every item has ``min_item`` rows and every user ``min_user``.

    Pruning never removes a row of the true core, so iterating until nothing changes reaches it.
    """
    cols = df.columns
    cur = stored(df.filter(F.col(user).isNotNull() & F.col(item).isNotNull()), "core")
    prev = cur.count()
    while prev > 0:
        cur = stored(_prune_once(cur, user, item, min_user, min_item).select(*cols), "core")
        n = cur.count()
        if n == prev:
            break
        prev = n
    return cur
