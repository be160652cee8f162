"""Column expressions shared by the operators: seeded hashing, discounts, vector arithmetic.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seeded pseudo-random numbers come from md5 of the key text and the seed; 15 hex digits give a
# 60-bit integer, the same number DuckDB computes from the same text.
HASH_BITS = 60
HASH_SPAN = float(2 ** HASH_BITS)


def _text(c: Column | str) -> Column:
    return F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                      F.lit("\\N"))


def seeded_hash(*cols: Column | str, seed: int) -> Column:
    """A 60-bit integer hash of the key columns and a seed; identical under any partitioning."""
    text = F.concat_ws(":", *[_text(c) for c in cols], F.lit(str(seed)))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def seeded_uniform(*cols: Column | str, seed: int) -> Column:
    """A repeatable draw in [0, 1) from the key columns and a seed."""
    return seeded_hash(*cols, seed=seed).cast("double") / F.lit(HASH_SPAN)


def position_discount(pos: Column) -> Column:
    """1 / log2(pos + 1) for a 1-based position."""
    return F.lit(1.0) / F.log2(pos.cast("double") + F.lit(1.0))


def ideal_dcg(n_relevant: Column, k: int) -> Column:
    """Sum of 1 / log2(i + 1) for i = 1 .. min(n_relevant, k); 0 when nothing is relevant."""
    top = F.least(n_relevant.cast("int"), F.lit(k))
    return F.when(top <= 0, F.lit(0.0)).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.greatest(top, F.lit(1))), F.lit(0.0),
                    lambda acc, i: acc + F.lit(1.0) / F.log2(i.cast("double") + F.lit(1.0))))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two numeric arrays, summed in double."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def l2_norm(v: Column) -> Column:
    """Euclidean length of a numeric array, in double."""
    return F.sqrt(F.aggregate(v, F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def unit_vector(v: Column, norm: Column | None = None, out_type: str = "float") -> Column:
    """``v`` divided by its length; a zero vector stays all zeros."""
    n = l2_norm(v) if norm is None else norm
    return F.when(n > 0, F.transform(v, lambda x: (x.cast("double") / n).cast(out_type))) \
        .otherwise(F.transform(v, lambda x: F.lit(0.0).cast(out_type)))


def last_n(arr: Column, n: int) -> Column:
    """The last ``n`` elements of an array (all of it when shorter)."""
    return F.when(F.size(arr) <= n, arr).otherwise(
        F.slice(arr, F.size(arr) - F.lit(n - 1), n))


def left_pad(arr: Column, n: int, pad: Column) -> Column:
    """Pad an array on the left to length ``n`` with ``pad``."""
    missing = F.greatest(F.lit(n) - F.size(arr), F.lit(0))
    return F.concat(F.array_repeat(pad, missing), arr)
