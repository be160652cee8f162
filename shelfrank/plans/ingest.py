"""Ingest jobs: raw review and metadata lines into stored, typed tables with a row audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfrank.plans.common import job_output, table
from shelfrank.session import scratch_path
from shelfrank.sources.metadata import METADATA_COLUMNS, parse_metadata
from shelfrank.sources.tables import new_part, publish
from shelfrank.sources.reviews import (REVIEW_COLUMNS, by_key, category_of_file, is_blank, parse_review_lines,
                                       write_audited)


def ingest_review_lines(lines: DataFrame, out: str) -> DataFrame:
    """Parse raw review lines, write them partitioned by category, and publish them once their row counts are right."""
    keys = [r[0] for r in lines.select(category_of_file("file")).distinct().collect()]
    part = new_part(out)
    written = write_audited(parse_review_lines(lines), part, keys, "review ingest")
    publish(lines.sparkSession, out, [part])
    return written.select(*REVIEW_COLUMNS)


def review_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed review records from the raw review lines, stored per category."""
    lines = table(spark, folder, "review_lines")
    return ingest_review_lines(lines, job_output(spark, folder, "review_ingest", "reviews"))


def infer_review_schemas(lines: DataFrame, sampling_ratio: float = 1.0) -> DataFrame:
    """Per category, the fields and types JSON inference finds in its raw lines.

    The lines are first stored as text per category, the layout the inference reads; inference
    then runs as one distributed job per category. The result has one row per (category, field).
    """
    spark = lines.sparkSession
    staged = scratch_path(spark, "review-text")
    by_key(lines.filter(~is_blank("value")).select(category_of_file("file").alias("category"), "value")).write.partitionBy(
        "category").text(staged)
    categories = [r[0] for r in spark.read.text(staged).select("category").distinct().collect()]
    rows = []
    for cat in sorted(categories):
        schema = (spark.read.option("samplingRatio", sampling_ratio)
                  .json(f"{staged}/category={cat}").schema)
        for f in schema.fields:
            rows.append((cat, f.name, f.dataType.simpleString(), f.nullable))
    out_schema = T.StructType([T.StructField("category", T.StringType()), T.StructField("field", T.StringType()),
                               T.StructField("type", T.StringType()), T.StructField("nullable", T.BooleanType())])
    return spark.createDataFrame(rows, out_schema)


def review_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and types inferred from the raw review lines, per category."""
    return infer_review_schemas(table(spark, folder, "review_lines"))


def ingest_metadata_lines(lines: DataFrame, out: str) -> DataFrame:
    """Store metadata lines unchanged per category, and publish them once their row counts are right."""
    keys = [r[0] for r in lines.select("category").distinct().collect()]
    part = new_part(out)
    written = write_audited(lines.select("category", "value"), part, keys, "metadata ingest")
    publish(lines.sparkSession, out, [part])
    return written.select("category", "value")


def metadata_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Raw item metadata lines stored as text records per category."""
    return ingest_metadata_lines(table(spark, folder, "meta_lines"),
                                 job_output(spark, folder, "metadata_ingest", "meta_lines"))


def metadata_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed item attributes parsed from every metadata line."""
    return parse_metadata(table(spark, folder, "meta_lines")).select(*METADATA_COLUMNS)


def _json_field(value: str, name: str, kind: str) -> str:
    """DuckDB text for one typed field of a JSON object, null when the value does not fit."""
    path = f"'$.{name}'"
    t = f"json_type({value}, {path})"
    raw = f"json_extract_string({value}, {path})"
    if kind == "string":
        expr = f"CASE WHEN {t} = 'VARCHAR' THEN {raw} END"
    elif kind == "json":
        expr = f"CASE WHEN {t} <> 'NULL' THEN {raw} END"
    elif kind == "float":
        expr = f"CASE WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST({raw} AS FLOAT) END"
    elif kind == "int":
        expr = f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({raw} AS INTEGER) END"
    elif kind == "bigint":
        expr = f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({raw} AS BIGINT) END"
    else:
        expr = f"CASE WHEN {t} = 'BOOLEAN' THEN TRY_CAST({raw} AS BOOLEAN) END"
    return f"CASE WHEN json_type({value}) = 'OBJECT' THEN {expr} END AS {name}"


# What stands in for a value that is no JSON, on which DuckDB's JSON functions fail.
_VALID_VALUE = "CASE WHEN json_valid(value) THEN value ELSE 'null' END AS value"


_REVIEW_FIELDS = [("asin", "string"), ("helpful_vote", "int"), ("images", "json"), ("parent_asin", "string"),
                  ("rating", "float"), ("text", "string"), ("timestamp", "bigint"), ("title", "string"),
                  ("user_id", "string"), ("verified_purchase", "bool")]
_METADATA_FIELDS = [("parent_asin", "string"), ("title", "string"), ("price", "float"), ("average_rating", "float"),
                    ("rating_number", "int"), ("store", "string"), ("main_category", "string")]

# Typed review records parsed from the non-blank raw review lines (DuckDB).
REVIEW_LINES_PARSED_SQL = (
    "SELECT split_part(file, '/', 1) AS category, "
    + ", ".join(_json_field("value", n, k) for n, k in _REVIEW_FIELDS)
    + f" FROM (SELECT file, {_VALID_VALUE} FROM review_lines WHERE regexp_matches(value, '\\S'))")

# Metadata lines stored unchanged (DuckDB).
METADATA_LINES_SQL = "SELECT category, value FROM meta_lines"

# Typed item attributes parsed from every metadata line (DuckDB).
METADATA_PARSED_SQL = (
    "SELECT category, " + ", ".join(_json_field("value", n, k) for n, k in _METADATA_FIELDS)
    + f" FROM (SELECT category, {_VALID_VALUE} FROM meta_lines)")
