"""Global positions in a total order without funnelling rows through one task.

``global_index`` is the DataFrame form of sort-then-zipWithIndex: the rows are range-partitioned
and sorted by the order (balanced by Spark's sampled range bounds, so a hot key spreads over
several partitions), each row gets its position inside its partition, and a small table of
per-partition totals (one row per partition, so its size is bounded by the partition count)
turns that into a global position. The sorted rows are written once so that the totals and
the rows come from the same materialisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.session import stored


def global_index(df: DataFrame, order: list[Column | str], name: str = "idx",
                 weight: Column | str | None = None) -> DataFrame:
    """Add ``name``: the exclusive running total of ``weight`` (1 per row by default) in ``order``.

    With the default weight this is the 0-based position of each row. ``order`` should be total
    (break ties explicitly); then the result is the same under any partitioning or recompute.
    """
    cols = df.columns
    w_col = F.lit(1).cast("long") if weight is None else (
        F.col(weight) if isinstance(weight, str) else weight).cast("long")
    tagged = (df.withColumn("_w", w_col).orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    if weight is None:
        tagged = tagged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    else:
        running = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
        tagged = tagged.withColumn("_local", F.coalesce(F.sum("_w").over(running), F.lit(0)).cast("long"))
    tagged = stored(tagged.drop("_mid"), "ordered")
    totals = tagged.groupBy("_pid").agg(F.sum("_w").cast("long").alias("_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_total").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).cast("long")).select("_pid", "_offset")
    return (tagged.join(F.broadcast(offsets), "_pid")
            .select(*[F.col(c) for c in cols], (F.col("_offset") + F.col("_local")).alias(name)))
