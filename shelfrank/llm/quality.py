"""Quality rules kept as a ledger: measure every text once, then apply policies to stored bits.

``ledger`` stores each text's measurements and one bit per failed rule. Policies name the rules that
remove a document, so a new policy, or the question what a rule costs, needs no second pass over texts.

Letters and capitals are counted in every script. Long words are no fault where most letters belong to scripts that
put no spaces between words. Null and empty texts have no words and fail ``few_words``.
Repeated rows are judged one by one.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField

from shelfrank.llm.words import IS_SPACE, annotate, covered, hash_spans, mix, roll, texts_of
from shelfrank.sources.tables import read_table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_upper", "n_letters", "n_stutter", "n_unspaced"]

#: Each rule is true for a text that fails it. A rule's place is its bit, so new rules go to the end.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "word_length": "word_chars < 2 * n_words or (word_chars > 20 * n_words and 2 * n_unspaced <= n_letters)",
    "shouting": "100 * n_upper > 50 * n_letters",
    "stutter": "100 * n_stutter > 30 * n_words",
}

#: Versioned policies: the rules that remove a document.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "strict-1": list(RULES),
}

#: Scripts without spaces between words, first and last code point: Thai to Burmese, Khmer, kana, and Chinese characters.
UNSPACED = [(0x0E00, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF),
            (0x20000, 0x323AF)]

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


@cache
def _letter_kinds() -> np.ndarray:
    """For every code point: 3 for a letter of ``UNSPACED``, 2 for a capital, 1 for another letter, 0 for anything else."""
    names = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    kinds = np.fromiter((2 if k == "Lu" else k[0] == "L" for k in names), np.uint8, sys.maxunicode + 1)
    for first, last in UNSPACED:
        kinds[first:last + 1] *= 3
    return kinds


def _letters(data: np.ndarray, size: int) -> np.ndarray:
    """The letter kind at the first byte of each character in UTF-8, 0 at other bytes. ``data`` has spare bytes."""
    kinds = _letter_kinds()
    found = np.where(data[:size] < 128, kinds[data[:size]], 0)
    for first, after, more in ((0xC0, 0xE0, 1), (0xE0, 0xF0, 2), (0xF0, 0xF8, 3)):
        at = np.flatnonzero((data[:size] >= first) & (data[:size] < after))
        code = data[at].astype(np.int64) - first
        for k in range(1, more + 1):
            code = code << 6 | data[at + k] & 0x3F
        found[at] = kinds[np.minimum(code, sys.maxunicode)]
    return found


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal another of the same owner, and which equal an earlier one."""
    mixed = mix(keys + owner.astype(np.uint64))
    order = np.argsort(mixed, kind="stable")
    k, o = mixed[order], owner[order]
    same = (k[1:] == k[:-1]) & (o[1:] == o[:-1])
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return shared, later


def measure(column: pa.Array, window: int = 8) -> list[np.ndarray]:
    """The values of ``MEASURES`` for each text."""
    t = texts_of(column)
    body = t.data[:t.offsets[-1]]
    owner, hashes = t.owner, t.hashes()
    at = t.window_starts(window)
    shared, _ = _repeats(roll(hashes, window)[at], owner[at])
    repeated = covered(at[shared], window, len(owner))
    stutter = np.zeros(len(owner), bool)
    stutter[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])

    edge = np.zeros(len(body) + 1, bool)
    edge[t.offsets] = True
    edge[1:][body == 10] = True
    begins = np.flatnonzero(edge[:-1])
    ends = np.append(begins[1:], len(body))
    stops = ends - (body[ends - 1] == 10) if len(begins) else ends
    worded = np.searchsorted(t.starts, ends) > np.searchsorted(t.starts, begins)
    begins, stops = begins[worded], stops[worded]
    line_of = np.searchsorted(t.offsets, begins, "right") - 1
    _, later = _repeats(hash_spans(t.data, begins, stops), line_of)

    letters = _letters(t.data, len(body))
    return [
        t.n_words,
        _per_text(~IS_SPACE[body] & ((body & 0xC0) != 0x80), t.offsets),
        _per_text(_SYMBOLS[body], t.offsets),
        np.bincount(line_of[later], minlength=len(t)),
        _per_text(repeated, t.first),
        np.bincount(line_of, minlength=len(t)),
        _per_text(letters == 2, t.offsets),
        _per_text(letters > 0, t.offsets),
        _per_text(stutter, t.first),
        _per_text(letters == 3, t.offsets),
    ]


def mask(rules: list[str]) -> int:
    """The ledger bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def ledger(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every text's measurements and ``failed``, the bits of the rules that it fails."""
    measured = annotate(docs, text, [StructField(m, LongType()) for m in MEASURES], measure, keep)
    bits = sum((F.expr(rule).cast("long") * F.lit(1 << i) for i, rule in enumerate(RULES.values())),
               F.lit(0).cast("long"))
    return measured.withColumn("failed", bits)


def passes(policy: str) -> Column:
    """True for ledger rows that the policy keeps."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledger_rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only it removes.

    Rows are first counted by their failure bits, so at most one row for each combination of rules is
    shuffled from each task.
    """
    bits = F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])))
    combos = ledger_rows.groupBy(bits.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).cast("long").alias("bit"))
                                for r in POLICIES[policy]))).alias("r")
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    alone = F.col("bits") == F.col("r.bit")
    return (combos.select("bits", "n", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failing"),
                 F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("removed_by_it_alone")))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdicts for every document, under the base and the strict policy."""
    rows = ledger(read_table(spark, folder, "documents"), keep=["doc_id"])
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("strict-1").alias("kept"), "failed")
