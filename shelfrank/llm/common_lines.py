"""Drop lines that many documents share, such as menus, licences and notices.

A line is known by its key: the line without white space at its ends, A-Z in lower case. Keys of at least
``min_chars`` code points that stand in at least ``min_docs`` documents lose all their lines, except in the
document of the largest doc_id that holds them.

Lines travel as 128-bit hashes of their keys, never as text. A line that a third of all documents hold is
counted on each side of the shuffle first. The texts themselves only move if the list of lines to drop is too
long for a broadcast join.

Null and empty texts are one empty line. A text without dropped lines stays as it is, a text that loses all
lines becomes empty. Rows that repeat a doc_id count as one document when lines are counted, and each row
keeps its own text. Rows with a null doc_id count for no line and are left whole.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfrank.llm.tables import written
from shelfrank.sources.tables import read_table

_BLANK = " \t\n\x0b\f\r"
_NEW = ("n_lines", "n_dropped", "kept_text")


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z, and no other letters, in lower case."""
    line = F.btrim(line, F.lit(_BLANK))
    only_ascii = F.octet_length(line) == F.char_length(line)
    return F.when(only_ascii, F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, digest, position, a, b): hashes of the text and of the key of each line that is long enough."""
    key = F.col("key")
    return (docs.filter("doc_id is not null and text is not null")
            .select("doc_id", F.xxhash64("text").alias("digest"), F.posexplode(_lines(F.col("text"))).alias("position", "line"))
            .filter(F.char_length("line") >= min_chars)
            .select("doc_id", "digest", "position", line_key(F.col("line")).alias("key"))
            .filter(F.char_length("key") >= min_chars)
            .select("doc_id", "digest", "position", F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")))


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with n_lines (before dropping), n_dropped and ``kept_text``; columns of these names are replaced."""
    lines = long_lines(docs, min_chars)
    common = written(lines.groupBy("a", "b").agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
                     .filter(F.col("docs") >= min_docs).drop("docs"), "common-lines")
    drops = written(lines.join(common, ["a", "b"]).filter("doc_id != keeper")
                    .groupBy(F.col("doc_id").alias("dropped from"), F.col("digest").alias("dropped from text"))
                    .agg(F.array_sort(F.collect_set("position")).alias("dropped lines")), "dropped-lines")

    same = (docs["doc_id"] == drops["dropped from"]) & (F.xxhash64(docs["text"]) == drops["dropped from text"])
    keep = [c for c in docs.columns if c not in _NEW]
    split = docs.join(drops, same, "left").select(
        *(docs[c] for c in keep), docs["text"].alias("text to cut"), _lines(docs["text"]).alias("all lines"), "dropped lines")
    text, lines, gone = F.col("text to cut"), F.col("all lines"), F.col("dropped lines")
    begins = F.concat(F.array(F.lit(0)), F.transform(gone, lambda at: at + 1))
    stretches = F.zip_with(begins, F.concat(gone, F.array(F.size(lines))),
                           lambda begin, end: F.slice(lines, begin + 1, end - begin))
    return split.select(
        *keep, F.size(lines).cast("long").alias("n_lines"),
        F.when(gone.isNull(), 0).otherwise(F.size(gone)).cast("long").alias("n_dropped"),
        F.when(gone.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(F.flatten(stretches), "\n")).alias("kept_text"))


def common_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of lines of every document, and a digest of what is left without the lines that many share."""
    return drop_common_lines(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
