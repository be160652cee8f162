"""Near-duplicate documents by HyperMinHash.

A document's set holds its distinct shingles of ``shingle`` words in lower case (A to Z). Two documents are
linked when their sets' Jaccard similarity is at least ``threshold`` percent, and all that are linked, directly
or through others, form a component.

1. Documents with equal sets are one class, which goes on as a single row.
2. Every class gets 128 registers. A register holds the smallest hash that falls into its bucket, cut down
   to the number of its leading zeros and the ten bits after them. Buckets without a hash are filled
   from further rounds of hashing, so short texts compare as well as long ones.
3. Four registers form a band; classes that agree in a band share a bucket. A pair at the threshold of 80
   agrees in none of the 32 bands with a probability of 5e-8.
4. Each member of a bucket is first paired with the smallest and the largest member. That ties large groups
   together without pairing all of their members. Pairs whose estimated similarity comes near the threshold are
   confirmed on their full sets.
5. In buckets that still hold several components, members of different components are compared in blocks, first
   by their registers, then those that come near the threshold by their full sets. A block names only as many
   links as tie its components together.

A text with fewer words than a shingle has all of its words as one. Null, empty and blank texts have an
empty set, are linked with nothing and form components of their own. Rows with a null doc_id are
left as they are, with a null component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from shelfrank.llm.components import components
from shelfrank.llm.tables import saved, written
from shelfrank.llm.words import annotate, mix, roll, texts_of
from shelfrank.sources.tables import read_table

REGISTERS, BAND, MANTISSA = 128, 4, 10
#: Two different smallest hashes agree in zeros and mantissa about once in so many cases.
_COLLISION = 1 / (3 << MANTISSA)
#: How far an estimate from 128 registers may stay below the true similarity: over five standard deviations.
_MARGIN = 0.2
#: Most rows and, but for single longer texts, shingles of a block.
_BLOCK, _BLOCK_SHINGLES = 2000, 2_000_000
_ROUNDS = 4
#: Bytes of text whose shingles a task holds at once, but for single longer texts.
_SLICE = 1 << 20


def _seed(turn: int) -> np.uint64:
    """What is added to the hashes of a shingle for another round of hashing."""
    return np.uint64(0xA0761D6478BD642F * turn % 2**64)


def shingle_sets(column: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ordered by text and hash, and where each text's begin."""
    t = texts_of(column, lower=True)
    hashes, n = t.hashes(), t.n_words
    at = t.window_starts(shingle)
    found, owner = roll(hashes, shingle)[at], t.owner[at]
    for i in np.flatnonzero((n > 0) & (n < shingle)):
        own = np.append(hashes[t.first[i]:t.first[i + 1]], np.uint64(n[i]))
        found, owner = np.append(found, roll(own, len(own))[0]), np.append(owner, i)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[fresh], owner[fresh]
    return found, np.searchsorted(owner, np.arange(len(t) + 1))


def _compressed(smallest: np.ndarray) -> np.ndarray:
    """Leading zeros and the first bits after the leading one, as 16 bits."""
    top = np.frexp(smallest.astype(np.float64))[1].astype(np.int64)
    bits = np.where(top > MANTISSA, smallest >> np.maximum(top - 1 - MANTISSA, 0).astype(np.uint64), smallest)
    return (((64 - top) << MANTISSA) + (bits.astype(np.int64) & ((1 << MANTISSA) - 1))).astype(np.uint16)


def sketch(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The registers of each text; those of empty sets are 0."""
    n = len(first) - 1
    registers = np.zeros(n * REGISTERS, np.uint16)
    empty = np.ones(n * REGISTERS, bool)
    owner = np.repeat(np.arange(n), np.diff(first))
    for turn in range(_ROUNDS):
        h = mix(sets + _seed(turn + 1))
        cell = owner * REGISTERS + (h & np.uint64(REGISTERS - 1)).astype(np.int64)
        order = np.lexsort((h >> np.uint64(7), cell))
        cell, value = cell[order], (h >> np.uint64(7))[order]
        lead = np.ones(len(cell), bool)
        lead[1:] = cell[1:] != cell[:-1]
        cell, value = cell[lead], value[lead]
        new = empty[cell]
        registers[cell[new]] = _compressed(value[new])
        empty[cell[new]] = False
        left = empty.reshape(n, REGISTERS).any(1)[owner]
        sets, owner = sets[left], owner[left]
        if not len(sets):
            return registers.reshape(n, REGISTERS)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    texts = owner[starts]
    for bucket in range(REGISTERS):
        value = np.minimum.reduceat(mix(sets + _seed(1000 + bucket)) >> np.uint64(7), starts)
        cell = texts * REGISTERS + bucket
        new = empty[cell]
        registers[cell[new]] = _compressed(value[new])
    return registers.reshape(n, REGISTERS)


def _rows(column: pa.Array) -> np.ndarray:
    """A binary column of registers as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _estimate(agreeing: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of agreeing registers, less those that agree by collision."""
    return (agreeing / REGISTERS - _COLLISION) / (1 - _COLLISION)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, n_shingles, ``same`` (equal for equal sets) and the registers of every document."""

    def measure(column: pa.Array) -> list:
        sets, first = shingle_sets(column, shingle)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets + _seed(1)), dtype=np.uint64)])
        same = (total[first[1:]] - total[first[:-1]]) ^ mix(np.diff(first).astype(np.uint64))
        return [np.diff(first), same.view(np.int64), _binary(sketch(sets, first))]

    fields = [StructField("n_shingles", LongType()), StructField("same", LongType()),
              StructField("registers", BinaryType())]
    return annotate(docs, "text", fields, measure, ["doc_id"], _SLICE)


def _band_keys(bands: np.ndarray) -> np.ndarray:
    """One number for each band and its registers."""
    return mix(bands + _seed(1) * np.arange(1, bands.shape[1] + 1, dtype=np.uint64)).view(np.int64)


def _buckets(classes: DataFrame) -> DataFrame:
    """(band and its registers as one key, id, n_shingles) for each class and band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                key = _band_keys(np.ascontiguousarray(_rows(batch["registers"])).view(np.uint64))
                row = pa.array(np.repeat(np.arange(len(key)), key.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.ravel()), batch["id"].take(row), batch["n_shingles"].take(row)],
                    names=["key", "id", "n_shingles"])

    return classes.select("id", "n_shingles", "registers").mapInArrow(run, "key long, id long, n_shingles long")


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, set) with all shingle hashes of the wanted documents.

    Their ids are written first. Spark then knows how many there are, and while they are few it picks the texts out of
    the scan instead of moving all texts.
    """
    wanted = written(wanted, "wanted-documents")

    def full(column: pa.Array) -> list:
        sets, first = shingle_sets(column, shingle)
        return [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(sets.view(np.int64)))]

    return annotate(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), "text",
                    [StructField("set", ArrayType(LongType()))], full, ["doc_id"], _SLICE)


def _similar(pairs: DataFrame, classes: DataFrame, docs: DataFrame, shingle: int, threshold: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _estimate((_rows(batch["ra"]) == _rows(batch["rb"])).sum(1)) >= threshold / 100 - _MARGIN
                yield batch.select(["a", "b"]).filter(pa.array(near))

    ra = classes.select(F.col("id").alias("a"), F.col("registers").alias("ra"))
    rb = classes.select(F.col("id").alias("b"), F.col("registers").alias("rb"))
    pairs = saved(pairs.join(ra, "a").join(rb, "b").select("a", "b", "ra", "rb").mapInArrow(likely, "a long, b long"))
    sets = saved(_full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), shingle))
    both = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("set").alias("sa")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("set").alias("sb")), "b")
            .filter(100 * both >= threshold * (F.size("sa") + F.size("sb") - both)).select("a", "b"))


def _in_blocks(rows: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``work`` makes of the rows of each (key, i, j), which one task gets together."""
    place = ("key", "i", "j")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            where = np.stack([batch[c].to_numpy() for c in place])
            cuts = (np.flatnonzero((where[:, 1:] != where[:, :-1]).any(0)) + 1).tolist()
            for x, y in zip([0, *cuts], [*cuts, batch.num_rows]):
                if waiting and y > x and any(waiting[0][c][0] != batch[c][x] for c in place):
                    yield from work(pa.Table.from_batches(waiting).combine_chunks()).to_batches()
                    waiting = []
                if y > x:
                    waiting.append(batch.slice(x, y - x))
        if waiting:
            yield from work(pa.Table.from_batches(waiting).combine_chunks()).to_batches()

    return rows.repartition(*place).sortWithinPartitions(*place).mapInArrow(run, schema)


def _partners(group: pa.Table, labels: np.ndarray, threshold: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of a block, the later ones of other components that may be similar enough.

    A pair is looked at only in the first band in which it agrees. ``labels`` may change on the way.
    """
    regs, block = _rows(group["registers"]), group["block"].to_numpy()
    bands = np.ascontiguousarray(regs).view(np.uint64)
    band = int(np.argmax(_band_keys(bands[:1])[0] == group["key"][0].as_py()))
    two = group["i"][0] != group["j"][0]
    for x in range(len(regs) - 1):
        other = labels[x + 1:] != labels[x]
        if two:
            other &= block[x + 1:] != block[x]
        y = np.flatnonzero(other) + x + 1
        y = y[~(bands[y, :band] == bands[x, :band]).any(1)]
        yield x, y[_estimate((regs[y] == regs[x]).sum(1)) >= threshold / 100 - _MARGIN]


def _links_across(buckets: DataFrame, classes: DataFrame, found: DataFrame, docs: DataFrame, shingle: int,
                  threshold: int) -> DataFrame:
    """Links (a, b) that tie together components which share a bucket.

    Buckets are cut into blocks of bounded size and each pair of blocks is compared by itself, so a large bucket is
    the work of many tasks.
    """
    label = F.coalesce("component", "id").alias("component")
    rows = buckets.join(found, "id", "left").select("key", "id", "n_shingles", label)
    blocks = F.ceil(F.greatest(F.count("*") / _BLOCK, F.sum("n_shingles") / _BLOCK_SHINGLES))
    mixed = (rows.groupBy("key").agg(F.min("component").alias("c1"), F.max("component").alias("c2"), blocks.alias("blocks"))
             .filter("c1 != c2").select("key", "blocks"))
    rows = (rows.join(mixed, "key").withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block",
                    "id", "component").join(classes.select("id", "registers"), "id"))

    def with_partners(group: pa.Table) -> pa.Table:
        near = np.zeros(group.num_rows, bool)
        for x, y in _partners(group, group["component"].to_numpy(), threshold):
            near[y] = True
            near[x] |= len(y) > 0
        return group.filter(pa.array(near))

    def links(group: pa.Table) -> pa.Table:
        ids, labels = group["id"].to_numpy(), group["component"].to_numpy().copy()
        column = group["set"].combine_chunks()
        sets, first = column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(column))])
        a, b = [], []
        for x, y in _partners(group, labels, threshold):
            if not len(y):
                continue
            own, sizes = np.sort(sets[first[x]:first[x + 1]]), first[y + 1] - first[y]
            theirs = np.concatenate([sets[first[k]:first[k + 1]] for k in y])
            shared = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
            both = np.add.reduceat(shared, np.cumsum(sizes) - sizes, dtype=np.int64)
            y = y[100 * both >= threshold * (len(own) + sizes - both)]
            tied, one = np.unique(labels[y], return_index=True)
            a += [ids[x]] * len(one)
            b += ids[y[one]].tolist()
            labels[np.isin(labels, tied)] = labels[x]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    near = saved(_in_blocks(rows, with_partners, rows.schema))
    sets = _full_sets(docs, near.select(F.col("id").alias("doc_id")).distinct(), shingle)
    return _in_blocks(near.join(sets.withColumnRenamed("doc_id", "id"), "id"), links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 5, threshold: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id of the component) of every document."""
    docs = docs.select("doc_id", "text")
    prints = saved(fingerprints(docs, shingle))
    filled = F.col("n_shingles") > 0
    classes = saved(prints.filter(filled & F.col("doc_id").isNotNull()).groupBy("same")
                    .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"),
                         F.first("registers").alias("registers")))
    every = _buckets(classes)
    ends = every.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    buckets = saved(every.join(ends, "key"))
    stars = (buckets.select("id", F.explode(F.array("low", "high")).alias("end")).filter("id != end")
             .select(F.greatest("id", "end").alias("a"), F.least("id", "end").alias("b")).distinct())
    found = components(_similar(stars, classes, docs, shingle, threshold))
    more = saved(_links_across(buckets, classes, found, docs, shingle, threshold))
    if not more.isEmpty():
        found = components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))
    named = (classes.join(found, "id", "left")
             .select("same", F.coalesce("component", "id").alias("component_id")))
    return (prints.select("doc_id", "n_shingles", F.when(filled, F.col("same")).alias("same"))
            .join(named, "same", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents by shared pairs of words, and whether each document is its first."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
