"""Turn raw documents into token ids for training: each stage works on what the one before it kept.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and read again as the
next one's docs. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfrank.llm import bpe, language, mixing, near_duplicates, personal_data
from shelfrank.llm.tables import written
from shelfrank.session import scratch_path
from shelfrank.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the languages learned, and name the language of those without one.

    The languages are those of ``lang``. A text goes if each of them codes it worse than plain bytes of 8 bits, or if
    it has no letter. Without any labelled text there is nothing to compare with, and every text with a letter stays.
    """
    trees = language.learn(docs)
    named = language.identify(docs, trees)
    if not trees.languages:
        return named.filter(F.col("text").rlike(r"\p{L}")).select(docs.columns)
    return (named.filter("bits_per_byte <= 8").withColumn("lang", F.coalesce("lang", "lang_pred"))
            .select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    extra = written(near_duplicates.near_duplicates(docs).filter("doc_id != component_id").select("doc_id"), "extra-documents")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind in place of personal data and of terms that disclose it."""
    found = personal_data.find_personal_data(docs).withColumn("text", personal_data.redact())
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of ids and decoded text."""
    tokenizer = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.encode(docs, tokenizer, keep=["doc_id", "lang", "source"])


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
