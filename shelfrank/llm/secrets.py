"""Find leaked secrets, with a random forest that removes false positives.

A finding is a run of 16 or more letters, digits and the signs ``+/_-`` with a digit in it. Many of these are no
secrets: card and phone numbers, paths, names made of words. The forest judges a finding by its length, how often
it changes between letters, digits and cases, which share of it are words that the corpus uses (its dictionary
coverage), whether it is part of a path or an address, and by the words next to it.

It is trained on findings with a ``label``. ``label_by_form`` makes labels where form or place leave no doubt, so
the forest learns to judge the rest. Null and empty texts have no findings. If the labelled findings are not of
both kinds, nothing can be learned, and every finding stays with a null probability. Everything runs as Spark
expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfrank.llm.spans import located
from shelfrank.llm.tables import saved
from shelfrank.sources.tables import read_table

FINDING = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"
_GAP = r"[\x20\x09-\x0D]+"
#: Words that are often written next to a secret.
NEIGHBOURS = ["token", "password", "passwd", "secret", "key", "auth", "credential"]
FEATURES = ["length", "digits", "to_digit", "to_letter", "case_changes", "hex", "coverage", "slashes", "in_address",
            "quoted", "assigned", *(f"near_{w}" for w in NEIGHBOURS)]
#: A word counts as known if the corpus has it so often.
_KNOWN = 5


def _share(hit: Column, pattern: str) -> Column:
    return F.regexp_count(hit, F.lit(pattern)) / F.length(hit)


def findings(docs: DataFrame) -> DataFrame:
    """Every finding with its place, the text before it and its features. Needs doc_id and text."""
    body = F.coalesce(F.col("text"), F.lit(""))
    found = (docs.select("doc_id", "text", F.explode(located(body, FINDING)).alias("s"))
             .select("doc_id", "s.*", F.lower(F.substring("text", F.greatest(F.col("s.start") - 29, F.lit(1)),
                                                        F.least(F.col("s.start"), F.lit(30)))).alias("before"),
                     F.substring("text", F.col("s.end") + 1, F.lit(1)).alias("after")))
    found = saved(found)
    parts = found.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("hit"), F.lit("[a-z]{3,}"), F.lit(0))))
                         .alias("word")).distinct()
    known = (docs.select(F.explode(F.split(F.lower("text"), _GAP)).alias("word")).groupBy("word").count()
             .filter(F.col("count") >= _KNOWN).select("word"))
    coverage = (found.select("hit").distinct()
                .select("hit", F.explode(F.regexp_extract_all(F.lower("hit"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
                .join(parts.join(known, "word"), "word")
                .groupBy("hit").agg((F.sum(F.length("word")) / F.max(F.length("hit"))).alias("coverage")))
    hit, before = F.col("hit"), F.col("before")
    return found.join(coverage, "hit", "left").select(
        "doc_id", "start", "end", "hit", "before", "after", F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.length(hit).cast("double").alias("length"), _share(hit, "[0-9]").alias("digits"),
        _share(hit, "[A-Za-z](?=[0-9])").alias("to_digit"), _share(hit, "[0-9](?=[A-Za-z])").alias("to_letter"),
        _share(hit, "[a-z](?=[A-Z])|[A-Z](?=[a-z])").alias("case_changes"),
        hit.rlike("^[0-9a-fA-F]+$").cast("double").alias("hex"), _share(hit, "/").alias("slashes"),
        before.rlike(r"(://|www\.)\S*$").cast("double").alias("in_address"),
        before.rlike("[\"']$").cast("double").alias("quoted"), before.rlike("[=:]\\s*[\"']?$").cast("double").alias("assigned"),
        *(before.contains(w).cast("double").alias(f"near_{w}") for w in NEIGHBOURS))


def label_by_form(found: DataFrame) -> DataFrame:
    """Findings with ``label``: 1 for access keys of a fixed form and for assigned passwords and tokens that mix letters
    and digits, 0 for plain numbers, names made of known words and parts of addresses, null for all others.

    Addresses can hold credentials too, as values or before the host. Their other parts get a label only if they
    consist of whole words and whole numbers; what looks random there may be either.
    """
    hit, before = F.col("hit"), F.col("before")
    key = hit.rlike("(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])")
    plain = hit.rlike("^[0-9+/_-]+$") | (F.col("coverage") > 0.6)
    login = before.rlike(r"://[^\s/@]*:$") & (F.col("after") == "@")
    assigned = (F.col("assigned") == 1) & (before.rlike("(password|token|secret|key)") | login) & (F.col("to_digit") > 0)
    part = (F.col("in_address") == 1) & ~hit.rlike("[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]")
    return found.withColumn("label", F.when(key, 1.0).when(plain, 0.0).when(assigned, 1.0).when(part, 0.0))


def train(labelled: DataFrame, most: int = 20_000, trees: int = 20, seed: int = 7) -> RandomForestClassificationModel | None:
    """Train the forest on at most ``most`` labelled findings, those with the smallest hash."""
    rows = (labelled.filter("label is not null").orderBy(F.xxhash64("hit", "doc_id", "start"), "hit").limit(most)
            .select("label", *FEATURES))
    rows = saved(rows)
    if rows.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed)
    return forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))


def judge(found: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """Findings with the probability of being a secret, and whether they are kept as one."""
    if forest is None:
        return found.withColumn("probability", F.lit(None).cast("double")).withColumn("is_secret", F.lit(True))
    judged = forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
    return (judged.withColumn("probability", vector_to_array("probability")[1])
            .withColumn("is_secret", F.col("probability") >= 0.5).drop("features", "rawPrediction", "prediction"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """All findings in the documents, judged by a forest that learned from those with a sure label."""
    found = saved(findings(read_table(spark, folder, "documents")))
    return (judge(found, train(label_by_form(found)))
            .select("doc_id", "start", "end", F.length("hit").alias("length"), "coverage", "probability", "is_secret"))
