"""Find stretches of words that repeat with a period, and cut them back to their first turn.

A run is a stretch of words in which words ``q`` apart are equal, ``q`` being its smallest period, that covers
at least four periods and six words and that no neighbouring word extends. Boilerplate stuck in a loop, such as
"buy now buy now buy now buy now", is one.

The search is internal pattern matching on blocks of 2, 4, 8, ... words:

* Doubling names every block of 2**k words by its place in sorted order, until no block recurs in its text. The
  last order is a suffix array, in which the places where a block occurs stand side by side.
* Each block asks for its next occurrence to the right: the smallest larger value in its stretch of the suffix
  array, which a wavelet tree answers in one step a bit.
* If a text has period q around a block of q words or more, the block's occurrences form a progression of
  difference q. So the distance to the next occurrence is the only candidate, and since every run of four
  periods holds a whole block followed by such an occurrence, no run is missed.
* Comparing names of blocks, longest first, extends a candidate to both sides.

Texts are searched whole, in slices of a few million bytes. Null and blank texts have no words and no run.
Rows are independent of each other, so repeated rows and repeated or null ids make no difference.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shelfrank.llm.words import annotate, texts_of

TURNS, SHORTEST = 4, 6
_RUN = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])
FIELDS = [StructField("n_words", LongType()), StructField("runs", ArrayType(_RUN)), StructField("collapsed_text", StringType())]


def _names(order: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Each place's name: where its group of equal blocks begins in sorted order."""
    begins = np.flatnonzero(new)
    names = np.empty(len(order), np.int64)
    names[order] = np.repeat(begins, np.diff(np.append(begins, len(order))))
    return names


class WaveletTree:
    """Values of a sequence by their bits, highest first, with counts of zeros before each place."""

    def __init__(self, values: np.ndarray):
        self.bits = max(int(values.max(initial=0)).bit_length(), 1)
        self.zeros = []
        for bit in reversed(range(self.bits)):
            low = (values >> bit & 1) == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(low)]))
            values = np.concatenate([values[low], values[~low]])

    def count_up_to(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in each range are at most ``limit``."""
        limit, total = limit + 1, np.zeros(len(left), np.int64)
        full = limit >> self.bits > 0
        size = right - left
        for level, zeros in enumerate(self.zeros):
            one = limit >> self.bits - 1 - level & 1 == 1
            a, b = zeros[left], zeros[right]
            total += np.where(one, b - a, 0)
            left, right = np.where(one, zeros[-1] + left - a, a), np.where(one, zeros[-1] + right - b, b)
        return np.where(full, size, total)

    def smallest(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value with ``rank`` smaller ones before it in each range."""
        value = np.zeros(len(left), np.int64)
        for zeros in self.zeros:
            a, b = zeros[left], zeros[right]
            one = rank >= b - a
            rank = np.where(one, rank - (b - a), rank)
            left, right = np.where(one, zeros[-1] + left - a, a), np.where(one, zeros[-1] + right - b, b)
            value = value << 1 | one
        return value

    def successor(self, left: np.ndarray, right: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The smallest value above ``value`` in each range, or -1."""
        rank = self.count_up_to(left, right, value)
        found = rank < right - left
        result = np.full(len(left), -1, np.int64)
        result[found] = self.smallest(left[found], right[found], rank[found])
        return result


def _first_names(owner: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Names of single words; the same word has different names in different texts."""
    order = np.lexsort((words, owner))
    new = np.ones(len(order), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    return _names(order, new)


def _doubled(names: np.ndarray, last: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Names and order of blocks twice ``size`` long; past the end of a text every block is smallest."""
    n = len(names)
    place = np.arange(n)
    inside = place + size < last
    after = np.zeros(n, np.int64)
    after[inside] = names[place[inside] + size] + 1
    key = names * (n + 1) + after
    order = np.argsort(key, kind="stable")
    new = np.ones(n, bool)
    new[1:] = key[order][1:] != key[order][:-1]
    return _names(order, new), order


def _extend(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many words at and after (step 1) or before (step -1) ``a`` and ``b`` are equal, at most ``room``."""
    total = np.zeros(len(a), np.int64)
    live = np.arange(len(a))
    while len(live):
        before = total[live]
        for k in reversed(range(len(levels))):
            size = 1 << k
            done = total[live]
            fits = live[done + size <= room[live]]
            done = total[fits] if step > 0 else -total[fits] - size
            same = levels[k][a[fits] + done] == levels[k][b[fits] + done]
            total[fits[same]] += size
        live = live[total[live] - before >= 1 << len(levels) - 1]
    return total


def find_runs(owner: np.ndarray, first: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Rows of text, start, length and period, in this order, for the words of several texts.

    Word ``i`` belongs to text ``owner[i]``; text ``t`` has the words from ``first[t]`` to ``first[t + 1]``.
    """
    none = np.zeros((0, 4), np.int64)
    if len(words) < SHORTEST:
        return none
    last = first[owner + 1]
    levels, asked, size = [_first_names(owner, words)], [], 1
    order = None
    while True:
        names, order = _doubled(levels[-1], last, size)
        size *= 2
        levels.append(names)
        times = np.bincount(names, minlength=len(names))
        if size >= 4:
            at = np.flatnonzero((times[names] > 1) & (np.arange(len(names)) + size <= last))
            at = at[(at - first[owner[at]]) % (size // 2) == 0]
            asked.append(np.stack([at, names[at], names[at] + times[names[at]], np.full(len(at), size)]))
        if times.max() == 1 or size > np.diff(first).max():
            break
    at, left, right, block = np.concatenate(asked, axis=1) if asked else np.zeros((4, 0), np.int64)
    if not len(at):
        return none
    period = WaveletTree(order).successor(left, right, at) - at
    near = (period > 0) & (period <= block)
    at, period = at[near], period[near]
    after = _extend(levels, at, at + period, last[at] - at - period, 1)
    before = _extend(levels, at, at + period, at - first[owner[at]], -1)
    length = before + after + period
    text = owner[at]
    runs = np.stack([text, at - before - first[text], length, period], axis=1)
    return np.unique(runs[length >= np.maximum(SHORTEST, TURNS * period)], axis=0)


def _with_recurring_blocks(owner: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
    """Texts in which some four words in a row occur twice; only these can hold a run."""
    if len(words) < SHORTEST:
        return np.zeros(n, bool)
    mixed = words * np.uint64(0x9E3779B97F4A7C15) + owner.astype(np.uint64)
    block = mixed[:-3].copy()
    for k in (1, 2, 3):
        block = (block ^ block >> np.uint64(29)) * np.uint64(0xD6E8FEB86659FD93) + mixed[k:len(mixed) - 3 + k]
    order = np.argsort(block)
    same = np.flatnonzero(block[order][1:] == block[order][:-1])
    found = np.zeros(n, bool)
    found[owner[order[same]]] = True
    return found


def _measure(column: pa.Array) -> list[pa.Array]:
    t = texts_of(column)
    owner, words = t.owner, t.hashes()
    some = _with_recurring_blocks(owner, words, len(t))
    kept = some[owner]
    n = np.where(some, t.n_words, 0)
    runs = find_runs(owner[kept], np.concatenate([[0], np.cumsum(n)]), words[kept])
    text, start, length, period = runs.T
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, t.first[text] + start + period, 1)
    np.add.at(change, t.first[text] + start + length, -1)
    stays = np.cumsum(change[:-1]) == 0

    # The kept words of all texts, each with a space behind it, as one buffer; the last space of a text is cut off.
    size = np.where(stays, t.ends - t.starts + 1, 0)
    ends = np.concatenate([[0], np.cumsum(size)])
    joined = t.data[np.repeat(t.starts - ends[:-1], size) + np.arange(ends[-1])]
    joined[ends[1:][stays] - 1] = 32
    data, cuts = joined.tobytes(), ends[t.first].tolist()
    collapsed = pa.array([data[a:max(a, b - 1)] for a, b in zip(cuts, cuts[1:])], pa.binary()).cast(pa.string())

    offsets = np.searchsorted(text, np.arange(len(t) + 1)).astype(np.int32)
    rows = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], names=["start", "length", "period"])
    return [pa.array(t.n_words), pa.ListArray.from_arrays(pa.array(offsets), rows), collapsed]


def collapse_runs(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with n_words, ``runs`` by start and period, and ``collapsed_text``.

    The collapsed text joins by one space the words that no run holds after its first period. Columns of ``docs``
    that have the name of a new column are replaced.
    """
    return annotate(docs, "text", FIELDS, _measure, keep)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then that of the smaller period. Documents without a run
    have nulls there. ``exponent_milli`` is the length in thousandths of the period.
    """
    runs = F.col("runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (collapse_runs(docs, keep=["doc_id"]).withColumn("longest", longest)
            .select("doc_id", F.size(runs).cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
                    (-F.col("longest.period")).alias("period"),
                    F.expr("(1000 * longest.length) div -longest.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256")))
