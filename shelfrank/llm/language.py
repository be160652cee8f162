"""Language identification by partial matching.

Each language has byte contexts of up to ``order`` bytes with counts of the bytes that follow. A byte that a
context has not seen costs an escape to the next shorter context (of ``d`` distinct bytes seen ``n`` times in
all, the escape has probability ``d / (n + d)``); below the empty context all 256 bytes are equal. The code
length of a text under each language's frozen counts gives the language, and the share of the best language
among all, at equal odds beforehand, gives the score. The best language's code length per byte tells how well that
language fits: plain bytes take 8 bits, so a text that takes more is in none of the languages learned.

Contexts start anew with each word, so a word costs the same wherever it stands and is coded once for each
slice of texts. Texts that are null or hold no letter get ``und`` and score 0, as do all texts when there is
nothing to learn from; they have no code length. Rows that repeat are judged one by one. Of languages that code a text equally well, the first in code point order is named.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from shelfrank.llm.words import annotate, slices
from shelfrank.sources.tables import read_table

ORDER = 4


def distinct_words(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words in lower case (A to Z only), the word at each place, and the text of each place."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(column, "")))
    found = pc.list_flatten(split).dictionary_encode()
    return found.dictionary, found.indices.to_numpy(), pc.list_parent_indices(split).to_numpy()


def grams(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the words and a closing space, after the ``order`` bytes before it.

    The bytes are packed into one number, the last one lowest; bytes before a word's start are 0. Also
    returns the word that each belongs to.
    """
    ended = pc.binary_join_element_wise(words.cast(pa.large_binary()), pa.scalar(b" ", pa.large_binary()),
                                         pa.scalar(b"", pa.large_binary()))
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset:ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), np.diff(offsets))
    place = np.arange(len(data)) - (offsets[:-1] - offsets[0])[owner]
    packed = data.copy()
    for back in range(1, order + 1):
        packed[back:] |= np.where(place[back:] >= back, data[:-back] << np.uint64(8 * back), np.uint64(0))
    return packed, owner


@dataclass
class ContextTrees:
    """Frozen statistics of all languages: for each context length, sorted keys and natural logarithms.

    ``seen[k]`` holds (context and byte, log probability per language) and ``escape[k]`` (context, log
    probability of an escape per language). Not a number marks what a language has not seen.
    """

    languages: list[str]
    seen: list[tuple[np.ndarray, np.ndarray]]
    escape: list[tuple[np.ndarray, np.ndarray]]

    def word_costs(self, words: pa.Array) -> np.ndarray:
        """Log probability of each word under each language."""
        packed, owner = grams(words, len(self.seen) - 1)
        keys, at = np.unique(packed, return_inverse=True)
        cost = np.zeros((len(keys), len(self.languages)), np.float32)
        unsettled = np.ones(cost.shape, bool)
        for k in reversed(range(len(self.seen))):
            short = keys & np.uint64((1 << 8 * (k + 1)) - 1)
            found = _look_up(*self.seen[k], short)
            left = _look_up(*self.escape[k], short >> np.uint64(8))
            known = unsettled & ~np.isnan(found)
            cost[known] += found[known]
            unsettled &= ~known
            away = unsettled & ~np.isnan(left)
            cost[away] += left[away]
        cost[unsettled] -= np.float32(np.log(256))
        return np.stack([np.bincount(owner, c[at], len(words)) for c in cost.T], 1)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], np.float32(np.nan))


def count_grams(docs: DataFrame, order: int) -> DataFrame:
    """How often each gram of ``order`` bytes and the next occurs in each ``lang``, summed in each slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                for lang in pc.unique(part["lang"]).to_pylist():
                    words, place, _ = distinct_words(part.filter(pc.equal(part["lang"], lang))["text"])
                    packed, owner = grams(words, order)
                    keys, at = np.unique(packed, return_inverse=True)
                    times = np.bincount(place, minlength=len(words)) * (np.asarray(pc.binary_length(words)) > 0)
                    n = np.bincount(at, times[owner], len(keys)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)],
                        names=["lang", "gram", "n"])

    return (docs.select("lang", "text").mapInArrow(run, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def learn(docs: DataFrame, docs_per_language: int = 1000, order: int = ORDER) -> ContextTrees:
    """Learn the trees from columns doc_id, text and lang.

    The classifier is fitted on a bounded sample: ``docs_per_language`` documents of each language, those
    with the smallest hash of doc_id. The sample's counts are all that reaches the driver. Each language is drawn
    from in 16 parts first, so the task that draws the rest gets at most 16 samples, however many documents there are.
    """
    known = docs.filter("lang is not null and text is not null")
    drawn = known.select("doc_id", "lang", F.xxhash64("doc_id").alias("key"))
    for group in (["lang", F.pmod(F.hash("doc_id"), F.lit(16))], ["lang"]):
        draw = Window.partitionBy(*group).orderBy("key", "doc_id")
        drawn = drawn.withColumn("place", F.row_number().over(draw)).filter(F.col("place") <= docs_per_language)
    drawn = drawn.select("doc_id").distinct()
    counts = count_grams(known.join(F.broadcast(drawn), "doc_id", "left_semi"), order).toArrow()
    names = sorted(pc.unique(counts["lang"]).to_pylist(), key=lambda x: x.encode())
    lang = np.array([names.index(x) for x in names], np.int64)[
        pc.index_in(counts["lang"], pa.array(names, pa.string())).to_numpy()] if names else np.zeros(0, np.int64)
    gram, n = counts["gram"].to_numpy().view(np.uint64), counts["n"].to_numpy()
    seen, escape = [], []
    for k in range(order + 1):
        keys, at = np.unique(gram & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
        table = np.zeros((len(keys), len(names)))
        np.add.at(table, (at, lang), n)
        contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(names)))
        np.add.at(total, of, table)
        np.add.at(kinds, of, table > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            value = np.log(table / (total + kinds)[of])
            left = np.log(kinds / (total + kinds))
        value[table == 0] = np.nan
        seen.append((keys, value.astype(np.float32)))
        escape.append((contexts, left.astype(np.float32)))
    return ContextTrees(names, seen, escape)


def identify(docs: DataFrame, trees: ContextTrees, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``bits_per_byte``, from the text alone."""
    sent = docs.sparkSession.sparkContext.broadcast(trees)

    def measure(column: pa.Array) -> list:
        model = sent.value
        n = len(column)
        if not model.languages:
            return [pa.array(["und"] * n), np.zeros(n), np.zeros(n)]
        words, place, owner = distinct_words(column)
        costs = model.word_costs(words)
        length = np.asarray(pc.binary_length(words))
        costs[length == 0] = 0
        coded = np.bincount(owner, np.where(length > 0, length + 1, 0)[place], n)
        total = np.stack([np.bincount(owner, c[place], n) for c in costs.T], 1)
        best = total.argmax(1)
        score = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        return [pa.array(model.languages).take(pa.array(best)), score, -total.max(1) / np.log(2) / np.maximum(coded, 1)]

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    made = {"lang_pred": StringType(), "score": DoubleType(), "bits_per_byte": DoubleType()}
    named = annotate(docs, "text", [StructField(*field) for field in made.items()],
                     measure, None if keep is None else [*keep, "text"] if "text" not in keep else keep, limit=1 << 20)
    result = (named.withColumn("score", F.when(lettered, F.col("score")).otherwise(0.0))
              .withColumn("bits_per_byte", F.when(lettered & (F.col("lang_pred") != "und"), F.col("bits_per_byte")))
              .withColumn("lang_pred", F.when(lettered, F.col("lang_pred")).otherwise("und")))
    return result if keep is None else result.select(*keep, *made)


def held_out(fold: int):
    """True for documents whose doc_id falls into the given one of five folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four of five folds of the labelled ones."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out(0))
    trees = learn(docs.filter("not held_out"))
    return identify(docs, trees, keep=["doc_id", "held_out"])
