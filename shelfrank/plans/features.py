"""Item feature jobs: store labels, the item attribute table, dense feature vectors, metadata and
vector coverage, and title-vector assembly and normalisation.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.columns import l2_norm, unit_vector
from shelfrank.operators.ordering import global_index
from shelfrank.plans.common import stage, table
from shelfrank.sources.metadata import parse_metadata

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ["parent_asin", "title", "price", "average_rating", "rating_number", "main_category",
                   "store_encoded"]


def parsed_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return stage(spark, ("meta_parsed", folder), lambda: parse_metadata(table(spark, folder, "meta_lines")))


def store_labels(parsed: DataFrame) -> DataFrame:
    """store, rows, store_encoded: 0 for the most frequent store, ties by store text ascending;
    a null store counts as 'unknown'. Indexing is a range-partitioned sort, not one task."""
    counts = (parsed.select(F.coalesce(F.col("store"), F.lit("unknown")).alias("store"))
              .groupBy("store").agg(F.count(F.lit(1)).alias("rows")))
    ranked = global_index(counts, [F.col("rows").desc(), F.col("store").asc()], name="_g")
    return ranked.select("store", "rows", F.col("_g").cast("int").alias("store_encoded"))


def store_label_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Store names encoded as integer labels by descending frequency."""
    return store_labels(parsed_metadata(spark, folder))


def median_price(parsed: DataFrame, accuracy: int = 10000) -> float | None:
    """Approximate median of the non-null parsed prices (rank error about 1/accuracy)."""
    row = parsed.agg(F.percentile_approx("price", 0.5, accuracy).alias("m")).first()
    return None if row is None or row["m"] is None else float(row["m"])


def item_attributes(parsed: DataFrame, items: DataFrame) -> DataFrame:
    """Attribute rows of the modelled ``items``: electronics flag, median-imputed price, store
    label. Median and labels are fitted on all parsed rows, before keeping the modelled items."""
    m = median_price(parsed)
    labels = store_labels(parsed).select("store", "store_encoded")
    flag = F.when(F.lower(F.col("main_category")).contains("electronic"), 1).otherwise(0)
    rows = parsed.select(
        "parent_asin", "title",
        F.coalesce(F.col("price"), F.lit(m).cast("float")).alias("price"),
        "average_rating", "rating_number", flag.cast("int").alias("main_category"),
        F.coalesce(F.col("store"), F.lit("unknown")).alias("store"))
    kept = rows.join(items.select("parent_asin").distinct(), "parent_asin", "left_semi")
    return kept.join(labels, "store", "left").select(*FEATURE_COLUMNS)


def item_features_for(spark: SparkSession, folder: str, items: DataFrame) -> DataFrame:
    return item_attributes(parsed_metadata(spark, folder), items)


def _kcore_items(spark: SparkSession, folder: str) -> DataFrame:
    from shelfrank.plans.two_tower_prep import kcore_rows
    return kcore_rows(spark, folder).select("parent_asin").distinct()


def item_table(spark: SparkSession, folder: str) -> DataFrame:
    return stage(spark, ("item_features", folder),
                 lambda: item_features_for(spark, folder, _kcore_items(spark, folder)))


def item_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute table of the k-core items with imputed price and store labels."""
    return item_table(spark, folder)


def dense_features(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected): features = [ln(1+price), average_rating/5, ln(1+rating_number),
    main_category] as float; rows with a null, NaN or infinite value are rejected."""
    vec = F.array(F.log1p(F.col("price").cast("double")).cast("float"),
                  (F.col("average_rating").cast("double") / 5.0).cast("float"),
                  F.log1p(F.col("rating_number").cast("double")).cast("float"),
                  F.col("main_category").cast("float"))
    withf = items.select("parent_asin", vec.alias("features"))
    bad = F.exists("features", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return withf.filter(~bad), withf.filter(bad)


def dense_item_features(spark: SparkSession, folder: str) -> DataFrame:
    """Four-value numeric feature vectors of the item table; logs how many rows were rejected."""
    kept, rejected = dense_features(item_table(spark, folder))
    log.info("dense item features: %d rows rejected", rejected.count())
    return kept


def coverage(items: DataFrame, parsed: DataFrame, vectors: DataFrame) -> DataFrame:
    """metric/value: items, with/without metadata, multi_metadata, with/without vector and
    multi_vector_rows, for the distinct items of ``items``."""
    keys = items.select("parent_asin").filter(F.col("parent_asin").isNotNull()).distinct()
    meta = (parsed.filter(F.col("parent_asin").isNotNull())
            .groupBy("parent_asin").agg(F.count(F.lit(1)).alias("_m")))
    vecs = vectors.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("_v"))
    joined = keys.join(meta, "parent_asin", "left").join(vecs, "parent_asin", "left")
    agg = joined.agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("_m") > 0, 1)).alias("with_metadata"),
        F.count(F.when(F.col("_m").isNull(), 1)).alias("without_metadata"),
        F.count(F.when(F.col("_m") > 1, 1)).alias("multi_metadata"),
        F.count(F.when(F.col("_v") > 0, 1)).alias("with_vector"),
        F.count(F.when(F.col("_v").isNull(), 1)).alias("without_vector"),
        F.count(F.when(F.col("_v") > 1, 1)).alias("multi_vector_rows"))
    names = agg.columns
    pairs = ", ".join(f"'{m}', cast({m} as bigint)" for m in names)
    return agg.selectExpr(f"stack({len(names)}, {pairs}) as (metric, value)")


def item_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How many k-core items have metadata and title vectors, and how many have several."""
    return coverage(_kcore_items(spark, folder), parsed_metadata(spark, folder),
                    table(spark, folder, "title_vectors"))


def assemble_vectors(rows: DataFrame, dim: int = 32) -> DataFrame:
    """One vector per item from chunked rows: the smallest chunk's vector, and the copy count.

    Every row's vector is checked in the same pass (the job fails on a null vector or a length
    other than ``dim``).
    """
    checked = rows.withColumn("vec", F.when(
        F.col("vec").isNull() | (F.size("vec") != dim),
        F.raise_error(F.concat(F.lit("title vector of wrong length for "), F.coalesce(F.col("parent_asin"), F.lit("?")))))
        .otherwise(F.col("vec")))
    return checked.groupBy("parent_asin").agg(
        F.min_by("vec", "chunk").alias("vec"), F.count(F.lit(1)).cast("int").alias("copies"))


def chunk_report(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows per chunk, and the items found in more than one chunk."""
    per_chunk = rows.groupBy("chunk").agg(F.count(F.lit(1)).alias("rows"))
    multi = (rows.groupBy("parent_asin").agg(F.countDistinct("chunk").alias("chunks"))
             .filter(F.col("chunks") > 1))
    return per_chunk, multi


def title_vectors(spark: SparkSession, folder: str, dim: int = 32) -> DataFrame:
    return stage(spark, ("title_vectors", folder, dim),
                 lambda: assemble_vectors(table(spark, folder, "title_vectors"), dim))


def title_vector_assembly(spark: SparkSession, folder: str, dim: int = 32) -> DataFrame:
    """One checked title vector per item, with the number of stored copies."""
    per_chunk, multi = chunk_report(table(spark, folder, "title_vectors"))
    log.info("title vectors: %d chunks, %d items in several chunks", per_chunk.count(), multi.count())
    return assemble_vectors(table(spark, folder, "title_vectors"), dim)


def normalise_vectors(vectors: DataFrame) -> DataFrame:
    """parent_asin, norm (double) and unit (float; zeros for a zero vector)."""
    with_norm = vectors.select("parent_asin", "vec", l2_norm(F.col("vec")).alias("norm"))
    return with_norm.select("parent_asin", "norm", unit_vector(F.col("vec"), F.col("norm")).alias("unit"))


def unit_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return stage(spark, ("unit_vectors", folder), lambda: normalise_vectors(title_vectors(spark, folder)))


def title_vector_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-length title vectors for cosine scoring."""
    return unit_vectors(spark, folder)
