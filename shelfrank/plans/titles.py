"""Title vectors of items: encoding them from the title text, and checking the stored ones against their chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfrank.operators.title_encoder import encode_titles, read_encoder
from shelfrank.plans.common import job_output, table
from shelfrank.plans.features import parsed_metadata, title_vector_assembly
from shelfrank.sources.tables import stored_table, write_table


def one_title_per_item(metadata: DataFrame) -> DataFrame:
    """The first title of each item in sorted order, null only if it has no other."""
    return metadata.filter("parent_asin is not null").groupBy("parent_asin").agg(F.min("title").alias("title"))


def title_text_embedding(spark: SparkSession, folder: str) -> DataFrame:
    """A unit vector for the title of every item with metadata; zeros where the title holds no known word."""
    encoder = read_encoder(table(spark, folder, "title_encoder"))
    return encode_titles(one_title_per_item(parsed_metadata(spark, folder)), encoder)


def compare_vectors(chunks: DataFrame, assembled: DataFrame) -> DataFrame:
    """How the vectors of each item in two tables (parent_asin, vec) agree; a row for each item in either.

    ``matches`` tells whether an assembled vector equals one of the chunks'. ``largest_difference`` is that of any
    two of the item's vectors at one position. Vectors of one item are compared by their greatest and smallest
    value at each position, so an item with very many vectors is no burden.
    """
    both = (chunks.select("parent_asin", "vec", F.lit(1).alias("c"), F.lit(0).alias("a"))
            .unionAll(assembled.select("parent_asin", "vec", F.lit(0), F.lit(1))))
    # Equal vectors of an item are brought together first; what differs is left for the positions.
    distinct = both.groupBy("parent_asin", "vec").agg(F.sum("c").alias("c"), F.sum("a").alias("a"))
    rows = distinct.groupBy("parent_asin").agg(
        F.sum("c").alias("chunk_rows"), F.sum("a").alias("assembled_rows"),
        F.max((F.col("c") > 0) & (F.col("a") > 0)).alias("matches"))
    spread = (distinct.select("parent_asin", F.posexplode("vec").alias("position", "value"))
              .groupBy("parent_asin", "position")
              .agg((F.max("value").cast("double") - F.min("value").cast("double")).alias("difference"))
              .groupBy("parent_asin").agg(F.max("difference").alias("largest_difference")))
    return rows.join(spread, "parent_asin", "left").select(
        "parent_asin", "chunk_rows", "assembled_rows", "matches", F.coalesce("largest_difference", F.lit(0.0)).alias("largest_difference"))


def title_vector_check(spark: SparkSession, folder: str) -> DataFrame:
    """Store the assembled title vectors and compare what was stored with the chunks they came from."""
    path = job_output(spark, folder, "title_vector_check", "title_vectors")
    write_table(title_vector_assembly(spark, folder), path)
    return compare_vectors(table(spark, folder, "title_vectors"), stored_table(spark, path))
