"""Find personal data, and the terms that give it away.

Addresses and numbers are found by their form: e-mail addresses, IP addresses, card numbers (16 to 19 digits with
a right check digit) and phone numbers. A match that fails its test is dropped, and the search goes on behind it.

Other terms can reveal such an entity without having its form, as the name beside a phone number does. How
strongly is estimated from the corpus: a term discloses an entity if, of the texts that hold the term, a share
of ``SHARE`` or more has it within ``REACH`` words of that entity, in at least ``SUPPORT`` different surroundings
and with ``BITS`` bits of pointwise mutual information. Copies of a text count as one text everywhere. Such terms
are marked in every document that also holds the entity.

Null counts as empty text. All rows are judged, repeated ones too; terms are found through doc_id, so rows
without one get only matches by form. Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfrank.llm.spans import SPAN, located
from shelfrank.llm.tables import written
from shelfrank.sources.tables import read_table

# A match can begin where the last one ended or where no character of its first part stands before; that is
# where a search from left to right would find it, without trying every character of a long run.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTES = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
WORD = r"[^\x20\x09-\x0D]+"
_GAP = r"[\x20\x09-\x0D]+"
REACH, SUPPORT, SHARE, BITS = 3, 3, 0.5, 6.0
#: Characters on either side in which the neighbouring words are looked for first.
_SIDE = 80


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


_TESTS = {
    "email": lambda hit: F.lit(True),
    "ip": lambda hit: hit.rlike(_BYTES),
    "card": lambda hit: (F.length(_digits(hit)) <= 19) & F.call_function("luhn_check", _digits(hit)),
    "phone": lambda hit: F.length(_digits(hit)).between(8, 15),
}


def _passing(spans: Column, test: Callable[[Column], Column]) -> Column:
    return F.filter(spans, lambda s: test(s["hit"]))


def find_by_form(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one column for each kind: its spans in the text."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({kind: _passing(located(body, pattern), _TESTS[kind]) for kind, pattern in PATTERNS.items()})


def _beside(text: Column, at: Column, before: bool) -> Column:
    """The pieces of text next to a place, nearest first: what touches the place and ``REACH`` words.

    A short stretch mostly holds them. Where it doesn't, because words are very long, the whole side is cut up.
    """
    near = F.greatest(at - _SIDE, F.lit(0)) if before else F.least(at + _SIDE, F.length(text))
    short = F.split(F.substring(text, near + 1, at - near) if before else F.substring(text, at + 1, near - at), _GAP, -1)
    whole = F.split(F.substring(text, F.lit(1), at) if before else F.substring(text, at + 1, F.length(text)), _GAP, -1)
    # The outermost piece of a stretch that ends within the text may be part of a word.
    ends_inside = (near > 0) if before else (near < F.length(text))
    pieces = F.when(ends_inside & (F.size(short) <= REACH + 1), whole).otherwise(short)
    return F.slice(F.reverse(pieces) if before else pieces, 1, REACH + 1)


def revealing_terms(found: DataFrame) -> DataFrame:
    """(doc_id, terms): the terms to hide in each document, from rows with doc_id, text and the kinds' spans."""
    every = F.concat(*(F.col(kind) for kind in PATTERNS))
    around = F.concat(_beside(F.col("text"), F.col("s.start"), True), _beside(F.col("text"), F.col("s.end"), False))
    entities = written(found.filter("doc_id is not null").filter(F.size(every) > 0)
                       .select("doc_id", "text", F.xxhash64("text").alias("copy"), F.explode(F.array_distinct(every)).alias("s"))
                       .select("doc_id", "copy", F.lower("s.hit").alias("entity"), F.lower(F.array_join(around, " ")).alias("around")),
                       "entities")
    beside = (entities.select("copy", "entity", "around", F.explode(F.array_distinct(F.split("around", " "))).alias("term"))
              .filter(F.col("term").rlike(r"\p{L}{3}") & (F.col("term") != F.col("entity"))))
    # A common word stands beside many entities. That alone puts its share for each of them below the limit, so only
    # the other words are counted in all texts.
    beside_any = beside.groupBy("term").agg(F.count_distinct("copy").alias("beside_any"))
    pairs = written(beside.groupBy("term", "entity").agg(F.count_distinct("copy").alias("together"),
                                                         F.count_distinct(F.xxhash64("around")).alias("surroundings"))
                    .filter(F.col("surroundings") >= SUPPORT).join(beside_any, "term")
                    .filter(F.col("together") >= SHARE * F.col("beside_any")).drop("beside_any"), "terms")
    words = found.select(F.xxhash64("text").alias("copy"), F.explode(F.array_distinct(F.split(F.lower("text"), _GAP))).alias("term"))
    in_texts = (words.join(written(pairs.select("term").distinct(), "possible-terms"), "term", "left_semi").distinct()
                .groupBy("term").agg(F.count("*").alias("texts")))
    of_entity = entities.groupBy("entity").agg(F.count_distinct("copy").alias("with_entity"))
    share = F.col("together") / F.col("texts")
    n_texts = found.select(F.xxhash64("text").alias("copy")).distinct().count()
    disclosing = (pairs.join(in_texts, "term").join(of_entity, "entity")
                  .filter((share >= SHARE) & (F.log2(share * n_texts / F.col("with_entity")) >= BITS))
                  .select("term", "entity"))
    return written(entities.select("doc_id", "entity").distinct().join(disclosing, "entity")
                   .groupBy("doc_id").agg(F.collect_set("term").alias("terms")), "disclosing-terms")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the spans of each kind and, as ``term``, those of disclosing terms."""
    found = find_by_form(docs)
    terms = revealing_terms(found.select("doc_id", "text", *PATTERNS)).select(F.col("doc_id").alias("term doc"), F.col("terms").alias("terms to hide"))
    quoted = F.transform("terms to hide", lambda t: F.concat(F.lit(r"\Q"), F.replace(t, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    pattern = F.concat(F.lit(r"(?iu)(?<![^\x20\x09-\x0D])(?:"), F.array_join(quoted, "|"), F.lit(r")(?![^\x20\x09-\x0D])"))
    spans = F.when(F.col("terms to hide").isNotNull(), located(F.col("text"), pattern)).otherwise(F.array().cast(SPAN))
    return (found.join(terms, found["doc_id"] == terms["term doc"], "left").withColumn("term", spans)
            .drop("term doc", "terms to hide"))


def redact() -> Column:
    """For rows of find_personal_data: the text with each span replaced by its kind in angle brackets, overlapping ones by the first's."""
    def marked(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(f"<{kind}>").alias("mark")))

    marks = F.array_sort(F.concat(*map(marked, [*PATTERNS, "term"])))
    text = F.col("text")

    def step(done: Column, m: Column) -> Column:
        inside = m["start"] < done["at"]
        cut = F.substring(text, done["at"] + 1, m["start"] - done["at"])
        return F.struct(F.greatest(done["at"], m["end"]).alias("at"),
                        F.when(inside, done["out"]).otherwise(F.concat(done["out"], cut, m["mark"])).alias("out"))

    return F.when(F.size(marks) == 0, text).otherwise(F.aggregate(
        marks, F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), step,
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))))


def _listed(kinds: list[str]) -> Column:
    def listed(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(listed, kinds)), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in every document: counts by kind, a digest of the forms, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(_listed(list(PATTERNS)), 256).alias("base_sha256"), _listed([*PATTERNS, "term"]).alias("spans"))
