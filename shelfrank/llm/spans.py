"""Positions of pattern matches as Spark expressions. Positions count code points from 0, ends are exclusive."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SPAN = "array<struct<start:long,end:long,hit:string>>"


def located(text: Column, pattern: str | Column) -> Column:
    """Leftmost matches that don't overlap, as structs of start, end and hit; an empty array if there are none.

    What stands between the matches gives their positions, so the pattern must not match empty strings.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    none = F.array().cast(SPAN)

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(F.struct(
            start.alias("start"), end.alias("end"), pair["hit"].alias("hit")))).alias("found"))

    pairs = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(hits)).alias("gap"), hits.alias("hit"))
    found = F.aggregate(pairs, F.struct(F.lit(0).cast("long").alias("at"), none.alias("found")), step,
                        lambda done: done["found"])
    return F.when(text.rlike(pattern) if isinstance(pattern, str) else F.regexp_like(text, pattern), found).otherwise(none)
