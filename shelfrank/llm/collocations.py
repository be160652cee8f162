"""Find phrases whose words stand together far more often than they would by chance, in each language.

Texts are cut into pieces at punctuation and line ends, and pieces into words; phrases lie within one piece.
Tasks index their texts in shards: an FM-index over word numbers, one for each reading direction. A phrase is an
interval in both. Extending it by a word to the right or left gives all longer phrases with their counts, and
counts of equal phrases are then summed across shards.

Phrases get longer level by level. A phrase of three words can only be frequent if both pairs in it are, so
shards look only at stretches in which every shorter phrase may be frequent. They ask a bit table of fixed
greatest size for that. Where it is crowded it lets more phrases through, but it never loses one.

Null and blank texts have no phrases. A null language counts as ``und``. Every row counts, repeated ones too.
Languages in which no phrase is frequent have no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shelfrank.llm.tables import written
from shelfrank.llm.words import hash_spans, mix, slices, texts_of
from shelfrank.sources.tables import read_table

SHARD_BYTES = 8 << 20
#: The bit table of frequent phrases has at most this many cells of 64 bits (32 MB).
MOST_CELLS = 1 << 22
CELLS_IN_PART = 1 << 15

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_BETWEEN = _ENDS_PIECE.copy()
_BETWEEN[[9, 32]] = True
_COUNTED = "lang string, size int, phrase string, count long"


class Side:
    """One direction of an index: places of a sequence in the order of what follows, and the word before each."""

    def __init__(self, sequence: np.ndarray, depth: int):
        rank = sequence
        for _ in range(depth - 1):
            key = sequence * (int(rank.max()) + 1) + np.append(rank[1:], 0)
            rank = np.unique(key, return_inverse=True)[1]
        self.before = sequence[np.argsort(rank, kind="stable") - 1]
        times = np.bincount(sequence)
        self.first = np.cumsum(times) - times
        by_word = np.argsort(self.before, kind="stable")
        self.earlier = np.empty(len(sequence), np.int64)
        self.earlier[by_word] = np.arange(len(sequence)) - np.repeat(self.first, times)

    def extend(self, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """All ways to put a word before the phrases with these intervals.

        For each: the phrase it extends, the word, its count, where its interval begins on this side, and how far
        into the old interval it begins on the other side.
        """
        begin = np.cumsum(size) - size
        rows = np.repeat(at - begin, size) + np.arange(size.sum())
        key = np.repeat(np.arange(len(at)), size) * len(self.first) + self.before[rows]
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        parent, word = np.divmod(key[new], len(self.first))
        count = np.diff(np.append(new, len(key)))
        real = word > 0
        return tuple(x[real] for x in (parent, word, count, self.first[word] + self.earlier[rows[order[new]]], new - begin[parent]))


class PhraseIndex:
    """An FM-index of a sequence of word numbers in both directions, for phrases of up to ``longest`` words.

    Number 0 stands between pieces. Places are ordered by the ``longest - 1`` words that follow, which is all that
    intervals of phrases to be extended need.
    """

    def __init__(self, sequence: np.ndarray, longest: int):
        self.sequence, self.longest = sequence, longest

    @cached_property
    def forward(self) -> Side:
        return Side(self.sequence, self.longest - 1)

    @cached_property
    def backward(self) -> Side:
        return Side(self.sequence[::-1], self.longest - 1)

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from one word on: the phrases, a row of word numbers each, and their counts."""
        times = np.bincount(self.sequence)
        first = np.cumsum(times) - times
        words = np.flatnonzero(times[1:]) + 1
        ahead, behind, count, found = first[words], first[words], times[words], words[:, None]
        yield found, count
        for length in range(2, self.longest + 1):
            if length % 2 == 0:
                parent, word, count, at, offset = self.backward.extend(behind, count)
                ahead, behind = ahead[parent] + offset, at
                found = np.column_stack([found[parent], word])
            else:
                parent, word, count, at, offset = self.forward.extend(ahead, count)
                ahead, behind = at, behind[parent] + offset
                found = np.column_stack([word, found[parent]])
            yield found, count


def _numbered(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of texts, the number of each word in order (from 1), and whether a piece begins there."""
    t = texts_of(column, lower=True, between=_BETWEEN)
    data = t.data[:t.offsets[-1]]
    offsets = np.concatenate([[0], np.cumsum(t.ends - t.starts)])
    words = pa.Array.from_buffers(pa.large_string(), len(t.starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~_BETWEEN[data]])])
    words = words.dictionary_encode()
    pieces = np.searchsorted(np.flatnonzero(_ENDS_PIECE[data]), t.starts)
    begins = np.ones(len(t.starts), bool)
    begins[1:] = pieces[1:] != pieces[:-1]
    begins[t.first[:-1][t.n_words > 0]] = True
    return words.dictionary, words.indices.to_numpy().astype(np.int64) + 1, begins


def _apart(numbers: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The numbers with 0 before, between and after pieces."""
    sequence = np.zeros(len(numbers) + int(begins.sum()) + 1, np.int64)
    sequence[np.arange(len(numbers)) + np.cumsum(begins)] = numbers
    return sequence


def _phrase_hash(words: np.ndarray, lang: str) -> np.ndarray:
    """A hash of each row of word hashes."""
    total = np.full(len(words), int.from_bytes(lang.encode()[:7], "little"), np.uint64)
    for column in words.T:
        total = mix(total + column)
    return total


def _word_hashes(words: pa.Array) -> np.ndarray:
    words = words.cast(pa.large_string())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.concatenate([np.frombuffer(words.buffers()[2] or b"", np.uint8)[:offsets[-1]], np.zeros(8, np.uint8)])
    return hash_spans(data, offsets[:-1], offsets[1:])


def _only_promising(words: pa.Array, numbers: np.ndarray, begins: np.ndarray, lang: str, size: int,
                    cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches in which every phrase of ``size`` words may be frequent, as new pieces."""
    piece = np.cumsum(begins)
    at = np.flatnonzero(piece[size - 1:] == piece[:len(piece) - size + 1]) if len(piece) >= size else np.zeros(0, np.int64)
    hashes = np.concatenate([np.zeros(1, np.uint64), _word_hashes(words)])
    place = _phrase_hash(np.column_stack([hashes[numbers[at + k]] for k in range(size)]), lang)
    place &= np.uint64(len(cells) * 64 - 1)
    at = at[cells[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1]
    if not len(at):
        return numbers[:0], begins[:0]
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (piece[at[1:]] != piece[at[:-1]])]))
    lengths = np.diff(np.append(starts, len(at)))
    starts, lengths = starts[lengths > 1], lengths[lengths > 1] + size - 1
    offsets = np.cumsum(lengths) - lengths
    new = np.zeros(lengths.sum(), bool)
    new[offsets] = True
    return numbers[np.repeat(at[starts] - offsets, lengths) + np.arange(len(new))], new


def _rows(lang: str, size: int, phrase: pa.Array, count: np.ndarray) -> pa.RecordBatch:
    n = len(count)
    return pa.RecordBatch.from_arrays([pa.array([lang]).take(pa.array(np.zeros(n, np.int8))), pa.array(np.full(n, size, np.int32)),
                                       phrase.cast(pa.string()), pa.array(count)], names=["lang", "size", "phrase", "count"])


def _count_in_shards(sizes: range, frequent=None):
    """Counts of the phrases of these sizes, one row a shard and phrase; for size 1 also of all words (size 0).

    ``frequent`` broadcasts the bit table of phrases one word shorter than the shortest size.
    """

    def count(lang: str, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        words, numbers, begins = _numbered(texts)
        if 1 in sizes:
            yield _rows(lang, 0, pa.array([""]), np.array([len(numbers)]))
        if frequent is not None:
            numbers, begins = _only_promising(words, numbers, begins, lang, sizes[0] - 1, frequent.value)
        if not len(numbers):
            return
        for size, (found, times) in enumerate(PhraseIndex(_apart(numbers, begins), sizes[-1]).phrases(), 1):
            if size in sizes:
                for a in range(0, len(found), 1 << 18):
                    parts = [words.take(pa.array(c - 1)) for c in found[a:a + (1 << 18)].T]
                    text = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if size > 1 else parts[0]
                    yield _rows(lang, size, text, times[a:a + (1 << 18)])

    def shard(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts)
        for lang in pc.unique(rows["lang"]).to_pylist():
            texts = rows.filter(pc.equal(rows["lang"], lang))["text"].cast(pa.large_string()).combine_chunks()
            yield from count(lang, texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                waiting.append(part)
                held += part.nbytes
                if held >= SHARD_BYTES:
                    yield from shard(waiting)
                    waiting, held = [], 0
        if waiting:
            yield from shard(waiting)

    return run


def _packed_bits(phrases: DataFrame, cells: int) -> DataFrame:
    """(part, bits): a table of ``cells`` cells with bits at the hashes of phrases, in parts of ``CELLS_IN_PART``."""
    in_part = min(cells, CELLS_IN_PART) * 64

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                t = texts_of(batch.filter(pc.equal(batch["lang"], lang))["phrase"])
                place = (_phrase_hash(t.hashes().reshape(len(t), -1), lang) & np.uint64(cells * 64 - 1)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int32)) for x in np.divmod(place, in_part)], names=["part", "at"])

    def fill(rows: pa.Table) -> pa.Table:
        taken = np.zeros(in_part, bool)
        taken[rows["at"].to_numpy()] = True
        return pa.table({"part": rows["part"][:1], "bits": pa.array([np.packbits(taken, bitorder="little").tobytes()], pa.binary())})

    return (phrases.select("lang", "phrase").mapInArrow(places, "part int, at int")
            .groupBy("part").applyInArrow(fill, "part int, bits binary"))


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """Bits at the hashes of phrases; 16 bits a phrase or more, up to ``MOST_CELLS``.

    Tasks fill and pack its parts, so what reaches the driver is no larger than the table.
    """
    n = max(phrases.count() // 4, 64)
    cells = min(1 << int(n - 1).bit_length(), MOST_CELLS)
    table = np.zeros(cells, np.uint64)
    for part, bits in _packed_bits(phrases, cells).collect():
        table[part * CELLS_IN_PART:(part + 1) * CELLS_IN_PART] = np.frombuffer(bits, "<u8")
    return table


def frequent_phrases(docs: DataFrame, longest: int = 3, min_count: int = 10) -> DataFrame:
    """(lang, size, phrase, count) of all phrases of up to ``longest`` words found ``min_count`` times or more.

    A row of size 0 for each language counts all its words.
    """
    texts = docs.filter("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")

    def count(sizes: range, frequent=None) -> DataFrame:
        found = texts.mapInArrow(_count_in_shards(sizes, frequent), _COUNTED)
        summed = found.groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count"))
        return written(summed.filter((F.col("count") >= min_count) | (F.col("size") == 0)), "phrases")

    levels = [count(range(1, min(longest, 2) + 1))]
    for size in range(3, longest + 1):
        shorter = levels[-1].filter(F.col("size") == size - 1)
        levels.append(count(range(size, size + 1), docs.sparkSession.sparkContext.broadcast(_bit_table(shorter))))
    result = levels[0]
    for level in levels[1:]:
        result = result.unionAll(level)
    return result


def _part(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``n`` all words of the language. Each cut of the phrase into two parts, found ``l`` and
    ``r`` times, gives floor(1000000 * a * a / (l * r)); the cut with the lowest score counts, the first if several
    have it. A phrase goes if a longer frequent one around it is found at least ``covered`` % as often.
    """
    found = frequent_phrases(docs, longest, min_count)
    phrases = found.filter("size >= 2").withColumn("words", F.split("phrase", " ", -1))
    parts = found.filter("size >= 1").select("lang", "phrase", "count")

    cuts = (phrases.select("lang", "phrase", F.col("count").alias("a"), "size", "words", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
            .select("lang", "phrase", "a", "k", _part(F.col("words"), 1, F.col("k")).alias("left"),
                    _part(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("right")))
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"]))
    score = F.expr("(1000000 * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))) div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = (phrases.filter("size > 2")
              .select("lang", "size", "words", "count", F.explode(F.expr("sequence(2, size - 1)")).alias("length"))
              .select("lang", "words", "count", "length", F.explode(F.expr("sequence(1, size - length + 1)")).alias("start"))
              .groupBy("lang", _part(F.col("words"), F.col("start"), F.col("length")).alias("phrase"))
              .agg(F.max("count").alias("around")))
    kept = scored.join(inside, ["lang", "phrase"], "left").filter(F.expr(f"around is null or 100 * around < {covered} * a"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    total = found.filter("size = 0").select("lang", F.col("count").alias("n"))
    return (kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).join(total, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return collocations(read_table(spark, folder, "documents").select("lang", "text"))
