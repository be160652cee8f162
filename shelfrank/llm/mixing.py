"""Mix document sources to target weights with a low-discrepancy schedule.

The schedule is a row of equal slots of ``block`` words. Slot ``i`` goes to the source into whose share of
the unit interval the ``i``-th van der Corput point falls, so every stretch of the mix holds the sources
in nearly their target shares. The slots of a source are ranked, and slot ``r`` takes block ``r`` of the
source's shuffled documents, which start again from the front when they run out.

Documents without words (null or empty text) take no part and get 0 words. A null source is a source of
its own, last in order. Rows that repeat are mixed as documents of their own. The order within a source
follows a seeded hash, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shelfrank.llm.tables import saved
from shelfrank.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
_DOCS_PER_BUCKET = 50_000
_SLOTS_PER_CHUNK = 65_536
_POINT_BITS = 50


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   most: int = 2) -> DataFrame:
    """Target words per source, from rows of (source, size).

    Sources in code point order weigh ``weights`` in turn and share ``share`` times all words. A source
    gives at most ``most`` times its own words; what exceeds that is shared out again by weight. With the
    sources in order of cap per weight this needs one pass: all before the first that stays under its
    cap are full.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("fill", "source_no")
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    level = (F.lit(share) * F.sum("source_size").over(everything)
             - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(onward)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
            .withColumn("source_no", F.row_number().over(order) - 1)
            .withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
            .withColumn("fill", F.col("cap") / F.col("weight")).withColumn("level", level)
            .withColumn("full", F.col("level") >= F.col("fill"))
            .withColumn("level", F.min(F.when(~F.col("full"), F.struct("fill", "source_no", "level")))
                        .over(everything)["level"])
            .withColumn("target", F.when(F.col("full"), F.col("cap").cast("double"))
                        .otherwise(F.col("level") * F.col("weight")))
            .select("source", "source_no", "source_size", "n_docs", "target"))


def _van_der_corput(i: Column) -> Column:
    """The ``i``-th point of [0, 1): the binary digits of ``i`` mirrored at the point."""
    digits = F.reverse(F.lpad(F.bin(i), _POINT_BITS, "0"))
    return F.conv(digits, 2, 10).cast("double") / float(1 << _POINT_BITS)


def schedule(targets: DataFrame, block: int) -> DataFrame:
    """The slots of the mix: (slot, source_no, rank), as many for each source as its target needs.

    The points give each source its number of slots but for a few. Surplus slots are left out, missing
    ones follow at the end.
    """
    spark = targets.sparkSession
    total, n_sources = targets.agg(F.sum("target"), F.count("*")).first()
    cells = 1 << max(4, (n_sources - 1).bit_length())
    upto = F.sum("target").over(Window.orderBy("source_no")) / F.lit(total or 1.0)
    shares = (targets.withColumn("to", upto).withColumn("from", upto - F.col("target") / F.lit(total or 1.0))
              .filter("target > 0")
              .withColumn("to", F.when(F.row_number().over(Window.orderBy(F.desc("source_no"))) == 1, 2.0)
                          .otherwise(F.col("to")))
              .withColumn("from", F.lag("to", 1, 0.0).over(Window.orderBy("source_no")))
              .withColumn("cell", F.explode(F.sequence(
                  F.floor(F.col("from") * cells), F.least(F.floor(F.col("to") * cells), F.lit(cells - 1)))))
              .select("source_no", "from", "to", "cell"))
    points = (spark.range(int((total or 0) // block) + 1).withColumn("point", _van_der_corput(F.col("id")))
              .withColumn("cell", F.floor(F.col("point") * cells)))
    drawn = (points.join(shares, "cell").filter("point >= `from` and point < `to`")
             .select(F.col("id").alias("slot"), "source_no", F.expr(f"id div {_SLOTS_PER_CHUNK}").alias("chunk")))
    chunks = (drawn.groupBy("source_no", "chunk").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("source_no").orderBy("chunk")) - F.col("n")))
    ranked = (drawn.join(chunks, ["source_no", "chunk"])
              .withColumn("rank", F.col("before") - 1 + F.row_number().over(
                  Window.partitionBy("source_no", "chunk").orderBy("slot"))))
    needs = targets.select("source_no", F.ceil(F.round("target") / block).alias("needs"))
    given = chunks.groupBy("source_no").agg(F.sum("n").alias("given"))
    missing = (needs.join(given, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0)))
               .filter("given < needs")
               .select("source_no", F.explode(F.expr("sequence(given, needs - 1)")).alias("rank"))
               .withColumn("slot", F.lit(int((total or 0) // block)) + F.row_number().over(
                   Window.orderBy("rank", "source_no"))))
    return (ranked.join(needs, "source_no").filter("rank < needs").select("slot", "source_no", "rank")
            .unionByName(missing.select("slot", "source_no", "rank")))


def lay_out(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Put each source's documents in shuffled order: ``at`` is the number of words before a document.

    Sources are cut into buckets of bounded size by the hash, so a large source is ordered by many tasks.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
            .withColumn("key", key)
            .withColumn("bucket", F.expr(f"pmod(key, n_docs div {_DOCS_PER_BUCKET} + 1)")))
    buckets = (rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
               .withColumn("before", F.sum("words").over(Window.partitionBy("source_no").orderBy("bucket"))
                           - F.col("words")).drop("words"))
    within = Window.partitionBy("source_no", "bucket").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    return (rows.join(buckets, ["source_no", "bucket"])
            .withColumn("at", F.col("before") + F.sum("size").over(within) - F.col("size"))
            .drop("key", "bucket", "before", "n_docs"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2,
        block: int = 1024, seed: int = 7) -> DataFrame:
    """What the mix takes of each document, from columns doc_id, text and source.

    One row for each piece: ``slot`` of the mix, the document, the turn (0 for the first time through the
    source) and the words ``first`` up to ``last`` (exclusive). Documents of which nothing is taken have
    one row with a null slot.
    """
    sizes = saved(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = saved(source_targets(sizes, weights, share, most))
    laid = (lay_out(sizes, targets, seed)
            .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
            .withColumn("start", F.col("at") + F.col("turn") * F.col("source_size"))
            .withColumn("rank", F.explode_outer(F.expr(
                f"case when size > 0 then sequence(start div {block}, (start + size - 1) div {block}) end"))))
    edge = F.least((F.col("rank") + 1) * block, F.round("target").cast("long"), F.col("start") + F.col("size"))
    return (laid.join(schedule(targets, block), ["source_no", "rank"], "left")
            .withColumn("first", F.greatest(F.col("rank") * block - F.col("start"), F.lit(0)))
            .withColumn("last", F.greatest(edge - F.col("start"), F.col("first")))
            .select("slot", "doc_id", "source", "source_no", "at", "size", "source_size", "target", "turn",
                    "first", F.when(F.col("slot").isNotNull(), F.col("last")).otherwise(F.col("first")).alias("last")))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document comes as often as the mix goes through it, which counts when it takes half of it or more.
    """
    times = (mix(docs, **settings).groupBy("doc_id", "source_no", "at", "size", "turn")
             .agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
             .filter("size > 0 and 2 * taken >= size").groupBy(F.col("doc_id").alias("taken id"), "source_no", "at")
             .agg(F.count("*").alias("times")).groupBy("taken id").agg(F.max("times").alias("taken times")))
    return (docs.join(times, docs["doc_id"].eqNullSafe(times["taken id"]))
            .withColumn("taken times", F.explode(F.expr("sequence(1, `taken times`)"))).select(docs.columns))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the production mix takes of every document."""
    pieces = mix(read_table(spark, folder, "documents"))
    return (pieces.groupBy("doc_id", "source_no", "at", "size", "source_size", "target")
            .agg(F.coalesce(F.sum(F.col("last") - F.col("first")), F.lit(0)).alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))
