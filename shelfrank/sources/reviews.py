"""Raw review lines → typed review records.

Each raw line is one JSON object. It is parsed with a fixed schema: a line that is not a JSON
object gives a row of nulls, a field whose value does not fit its type is null while the rest of
the line is kept, unknown fields are ignored, and ``images`` keeps the JSON text of its value.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.functions.json_objects import with_json_fields

log = logging.getLogger(__name__)

# The fixed review record schema, in stored column order.
REVIEW_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("helpful_vote", T.IntegerType()),
    T.StructField("images", T.StringType()),
    T.StructField("parent_asin", T.StringType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("text", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("verified_purchase", T.BooleanType()),
])

REVIEW_COLUMNS = ["category"] + [f.name for f in REVIEW_SCHEMA.fields]


def is_blank(value) -> F.Column:
    """True for null, empty or white-space-only text."""
    return F.col(value).isNull() | ~F.col(value).rlike(r"\S") if isinstance(value, str) \
        else value.isNull() | ~value.rlike(r"\S")


def category_of_file(file_col: str = "file") -> F.Column:
    """The category folder name: the part of the file path before the first '/'."""
    return F.substring_index(F.col(file_col), "/", 1)


def parse_review_lines(lines: DataFrame, value_col: str = "value", file_col: str = "file",
                       keep: list[str] | None = None) -> DataFrame:
    """Typed review rows from raw lines; blank lines give no row.

    ``keep`` names extra input columns carried through (for audits by file).
    """
    keep = keep or []
    filled = lines.filter(~is_blank(value_col)).select(category_of_file(file_col).alias("category"), value_col, *keep)
    return with_json_fields(filled, value_col, REVIEW_SCHEMA, as_json=("images",)).select(*REVIEW_COLUMNS, *keep)


def by_key(rows: DataFrame, key: str = "category") -> DataFrame:
    """Bring the rows of each ``key`` together for writing, in tasks of about equal size.

    A large key is split over as many tasks as its size asks for, and small ones share a task, so files are bounded
    by ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` whatever the number of rows.
    """
    return rows.hint("rebalance", key)


def audit_counts(source: DataFrame, written: DataFrame, key: str = "category") -> DataFrame:
    """Rows read and rows written per key, with a flag where they differ."""
    read = source.groupBy(key).agg(F.count(F.lit(1)).alias("rows_read"))
    wrote = written.groupBy(key).agg(F.count(F.lit(1)).alias("rows_written"))
    return (read.join(wrote, key, "full")
            .select(key, F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
                    F.coalesce("rows_written", F.lit(0)).alias("rows_written"))
            .withColumn("ok", F.col("rows_read") == F.col("rows_written")))


def write_audited(rows: DataFrame, path: str, keys: list, what: str, key: str = "category") -> DataFrame:
    """Write ``rows`` in a folder for each of ``keys`` and return them read back; an error if any were lost or doubled.

    Rows are counted on their way to the files, so the source is read once. Tasks that run again after an executor
    was lost count theirs twice; if the counts differ, a second reading of the source settles it.
    """
    counted = Observation()
    counts = [F.count_if(F.col(key).eqNullSafe(F.lit(k))).alias(f"key_{i}") for i, k in enumerate(keys)]
    by_key(rows.observe(counted, F.count(F.lit(1)).alias("all"), *counts), key).write.partitionBy(key).parquet(path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    wrote = {r[0]: r[1] for r in written.groupBy(key).count().collect()}
    # Spark gives no counts for a plan that it found to be empty.
    read = counted.get if wrote else {"all": None}
    if sum(wrote.values()) != read["all"] or any(wrote.get(k, 0) != read[f"key_{i}"] for i, k in enumerate(keys)):
        check_audit(audit_counts(rows, written, key), what)
    log.info("%s: wrote %s", what, wrote)
    return written


def check_audit(audit: DataFrame, what: str) -> list:
    """Raise when any key's written count differs from its read count; return the audit rows."""
    rows = audit.orderBy(audit.columns[0]).collect()
    bad = [r for r in rows if not r["ok"]]
    for r in rows:
        log.info("%s %s: read %d, wrote %d", what, r[0], r["rows_read"], r["rows_written"])
    if bad:
        raise RuntimeError(f"{what}: row counts differ after writing for {[r[0] for r in bad]}")
    return rows
