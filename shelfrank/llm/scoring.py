"""Language-model scores by context-tree weighting.

A text is coded as its words in lower case (A to Z), each with a closing space, and an end sign. Each bit has a tree
of contexts: the bytes before it, none at the root and up to ``DEPTH`` at the leaves. They run across spaces into the
words before, so word order counts; before a text's start they are 0. Every context holds a Krichevsky-Trofimov
estimate from its own counts, and the coding probability mixes the estimates of all depths by how well each depth
predicted the training text. Where training has not seen a context, the longest one that it has seen takes over.

Training texts of each language have trees of their own, so that a text is judged by texts of its kind: its
probability is the mixture of all languages' trees, weighted by their shares of the training texts. The
``MOST_LANGUAGES`` largest languages count singly, all others and null together. The language of the text that is
scored isn't used.

The trees hold every context of the training texts, so they grow with the corpus and stay in a Spark table. One row of
it holds all that follows two bytes: a subtree that is weighed on its own. Only the part above, of contexts of one byte
and none, has a bounded size and is sent to every task.

Null and empty texts are one end sign. Rows that repeat are scored one by one. Without training text every
bit has probability 1/2.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from shelfrank.llm.language import distinct_words, held_out
from shelfrank.llm.tables import saved
from shelfrank.llm.words import IS_SPACE, hash_spans, slices, texts_of
from shelfrank.sources.tables import read_table

DEPTH = 6
MOST_LANGUAGES = 7
#: Words that make up at least one in so many training tokens are looked up without a shuffle.
FREQUENT = 1 << 20
#: So many grams, the most frequent ones, are looked up without a shuffle.
FREQUENT_GRAMS = 1 << 20
#: Subtrees are weighed together until they hold so many grams.
_TOGETHER = 1 << 16
_END = 10
_BITS = np.arange(8, dtype=np.uint64)
_LOW = np.array([(1 << 8 * k) - 1 for k in range(8)], np.uint64)


def _keys(words: pa.Array) -> np.ndarray:
    texts = texts_of(words)
    return hash_spans(texts.data, texts.offsets[:-1], texts.offsets[1:]).view(np.int64)


def vocabulary(docs: DataFrame) -> DataFrame:
    """The hash of every distinct word and its count in training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                words, place, owner = distinct_words(part["text"])
                n = np.bincount(place, part["train"].to_numpy(zero_copy_only=False)[owner], len(words)).astype(np.int64)
                real = np.asarray(pc.binary_length(words)) > 0
                yield pa.RecordBatch.from_arrays([pa.array(_keys(words)[real]), pa.array(n[real])], names=["key", "n"])

    return docs.select("text", "train").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def text_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every coded byte after the ``DEPTH`` bytes before it, packed into one number with the last byte lowest.

    Also returns where each text begins; every text has its end sign at least.
    """
    raw = pa.large_binary()
    ended = pc.binary_join_element_wise(pc.ascii_lower(pc.fill_null(column, "")).cast(raw), pa.scalar(b" \n", raw),
                                         pa.scalar(b"", raw))
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset:ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    last = offsets[1:] - offsets[0] - 1
    space = IS_SPACE[data]
    kept = ~space
    kept[1:] |= ~space[:-1]
    kept[last] = True
    data = np.where(space, np.uint8(32), data)
    data[last] = _END
    ends = np.cumsum(kept)[last]
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    data = data[kept].astype(np.uint64)
    packed = data.copy()
    for back in range(1, DEPTH + 1):
        packed[back:] |= data[:-back] << np.uint64(8 * back)
    for place in range(DEPTH):
        at = starts[starts + place < ends] + place
        packed[at] &= _LOW[place + 1]
    return packed, starts


def _pack(numbers: np.ndarray) -> bytes:
    """Eight-byte numbers, compressed with their first bytes together, then their second ones, and so on."""
    return zlib.compress(np.ascontiguousarray(numbers.reshape(-1).view(np.uint8).reshape(-1, 8).T), 1)


def _unpack(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    parts = (np.frombuffer(zlib.decompress(x), np.uint8).reshape(8, -1).T for x in column.to_pylist())
    return np.concatenate([np.zeros((0, 8), np.uint8), *parts]).reshape(-1).view(kind)


def subtrees(docs: DataFrame, n_groups: int) -> DataFrame:
    """For each two bytes (``near``) all grams that have them before the last one, and their counts in each group.

    Grams that only stand in texts without a group are listed with counts of 0.
    """

    def blocks(group: int, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        grams, at = np.unique(np.concatenate([x for x, _ in found]), return_inverse=True)
        n = np.bincount(at, np.concatenate([x for _, x in found]), len(grams)).astype(np.int64)
        near = (grams >> np.uint64(8)).astype(np.uint16)
        order = np.argsort(near, kind="stable")
        cuts = np.flatnonzero(np.diff(near[order])) + 1
        keys = near[order][np.concatenate([[0], cuts])].astype(np.int32)
        return pa.RecordBatch.from_arrays([
            pa.array(keys), pa.array(np.full(len(keys), group)),
            *(pa.array([_pack(x) for x in np.split(values[order], cuts)], pa.binary()) for values in (grams, n))],
            names=["near", "group", "grams", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                packed, starts = text_grams(part["text"])
                groups = pc.fill_null(part["group"], n_groups).to_numpy()
                group = np.repeat(groups, np.diff(starts, append=len(packed)))
                for g in np.unique(groups).tolist():
                    mine = found.setdefault(g, [])
                    mine.append(np.unique(packed[group == g], return_counts=True))
                    if sum(len(x) for x, _ in mine) > _TOGETHER << 3:
                        yield blocks(g, found.pop(g))
        for g, rest in found.items():
            yield blocks(g, rest)

    def merge(table: pa.Table) -> pa.Table:
        parts = [table.filter(pc.equal(table["group"], g)) for g in range(n_groups + 1)]
        grams = [_unpack(x["grams"], np.uint64) for x in parts]
        keys = np.unique(np.concatenate(grams))
        n = [np.bincount(np.searchsorted(keys, x), _unpack(part["n"], np.int64), len(keys)) for x, part in zip(grams, parts)]
        return pa.table({"near": table["near"][:1], "size": [len(keys)], "grams": [_pack(keys)],
                         "n": [_pack(np.stack(n[:-1]).astype(np.int64).T.copy())]})

    return (docs.select("text", "group").mapInArrow(count, "near int, group long, grams binary, n binary")
            .groupBy("near").applyInArrow(merge, "near int, size long, grams binary, n binary"))


def _together(batches: Iterator[pa.RecordBatch], n_groups: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grams and counts of whole subtrees, about ``_TOGETHER`` grams at a time."""
    for batch in batches:
        part = np.cumsum(batch["size"].to_numpy()) // _TOGETHER
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                rows = batch.slice(a, b - a)
                yield _unpack(rows["grams"], np.uint64), _unpack(rows["n"], np.int64).reshape(-1, n_groups)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0, by Stirling's series from 8 on."""
    shift = np.zeros_like(x)
    for _ in range(8):
        small = x < 8
        shift = np.where(small, shift - np.log(np.where(small, x, 1)), shift)
        x = np.where(small, x + 1, x)
    return shift + (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3)


_HALVES, _WHOLES = (_log_gamma(np.arange(4096) + x) for x in (0.5, 1.0))


def _from_table(table: np.ndarray, n: np.ndarray, more: float) -> np.ndarray:
    found = table[np.minimum(n, len(table) - 1).astype(np.int64)]
    large = n >= len(table)
    found[large] = _log_gamma(n[large] + more)
    return found


def _kt(ones: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Log probability of the whole sequence of bits."""
    return (_from_table(_HALVES, total - ones, 0.5) + _from_table(_HALVES, ones, 0.5) - _from_table(_WHOLES, total, 1.0)
            - np.log(np.pi))


def _add_up(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(at, v, size) for v in values])


def _weigh(ones: np.ndarray, total: np.ndarray, children: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the bits below a node, and the share that its own estimate has in it."""
    whole = _kt(ones, total)
    below = np.logaddexp(whole, children) - np.log(2)
    return below, np.exp(whole - np.log(2) - below)


def _descend(above: tuple, ones: np.ndarray, total: np.ndarray, weight: np.ndarray) -> tuple:
    """What is mixed so far, the share left for longer contexts, and the estimate of the longest seen context."""
    mixed, left, last = above
    seen, own = total > 0, (ones + 0.5) / (total + 1)
    return (np.where(seen, mixed + left * weight * own, mixed), np.where(seen, left * (1 - weight), left),
            np.where(seen, own, last))


def _weighed(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    """Weigh subtrees from the leaves up to contexts of two bytes.

    A node is a context with the bits that are known of the next byte. Returns the nodes of the shortest contexts, the
    log probability below them in each group and, from the longest contexts on, each level's place of what lies one
    below, ones, total and weight.
    """
    byte = (grams & np.uint64(255))[:, None]
    nodes = (grams >> np.uint64(8) << np.uint64(8))[:, None] | np.uint64(1) << _BITS | byte >> np.uint64(8) - _BITS
    up = (byte >> np.uint64(7) - _BITS & np.uint64(1)).astype(np.float64)
    ones, total = [(c[:, None] * up).ravel() for c in n.T], [np.repeat(c, 8) for c in n.T]
    nodes, below, levels = nodes.ravel(), None, []
    for depth in range(DEPTH, 1, -1):
        nodes, at = np.unique(nodes & _LOW[depth + 1], return_inverse=True)
        ones, total = _add_up(at, ones, len(nodes)), _add_up(at, total, len(nodes))
        if below is None:
            below, weight = _kt(ones, total), np.ones(ones.shape)
        else:
            below, weight = _weigh(ones, total, _add_up(at, below, len(nodes)))
        levels.append((at, ones, total, weight))
    return nodes, below, levels


def upper_part(trees: DataFrame, n_groups: int) -> tuple:
    """Mix the estimates of the contexts of no and of one byte, for every group and node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, n in _together(batches, n_groups):
            nodes, below, levels = _weighed(grams, n)
            nodes, at = np.unique(nodes & _LOW[2], return_inverse=True)
            sums = [_add_up(at, x, len(nodes)) for x in (levels[-1][1], levels[-1][2], below)]
            group, place = np.nonzero(sums[1])
            yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(nodes[place].astype(np.int64)),
                                              *(pa.array(x[group, place]) for x in sums)],
                                             names=["group", "node", "ones", "total", "below"])

    rows = (trees.mapInArrow(run, "group long, node long, ones double, total double, below double")
            .groupBy("group", "node").agg(*(F.sum(c).alias(c) for c in ("ones", "total", "below"))).toArrow())
    sums = np.zeros((3, n_groups, 1 << 16))
    for k, c in enumerate(("ones", "total", "below")):
        sums[k, rows["group"].to_numpy(), rows["node"].to_numpy()] = rows[c].to_numpy()
    ones, total, children = sums
    below, weight = _weigh(ones, total, children)
    root = [np.tile(x.reshape(n_groups, 256, 256).sum(1), 256) for x in (ones, total, below)]
    own, share = (root[0] + 0.5) / (root[1] + 1), _weigh(*root)[1]
    return _descend((share * own, 1 - share, own), ones, total, weight)


def gram_scores(trees: DataFrame, n_groups: int) -> DataFrame:
    """Grams, their counts in training and the log10 probability of their last byte in each group, in blocks."""
    upper = trees.sparkSession.sparkContext.broadcast(upper_part(trees, n_groups))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, n in _together(batches, n_groups):
            nodes, _, levels = _weighed(grams, n)
            above, mixed = (nodes & _LOW[2]).astype(np.int64), upper.value
            for below, *level in reversed(levels):
                mixed = _descend(tuple(x[:, above] for x in mixed), *level)
                above = below
            one = np.clip(mixed[0] + mixed[1] * mixed[2], 1e-12, 1 - 1e-12)
            up = (grams[:, None] >> np.uint64(7) - _BITS & np.uint64(1)).ravel() > 0
            scores = np.where(up, np.log10(one)[:, above], np.log10(1 - one)[:, above]).reshape(n_groups, -1, 8).sum(2)
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in (
                _pack(grams), _pack(n.sum(1)), scores.T.astype(np.float32).tobytes())], names=["grams", "n", "scores"])

    return trees.mapInArrow(run, "grams binary, n binary, scores binary")


def _split_by_count(blocks: DataFrame, n_groups: int) -> tuple[list[np.ndarray], DataFrame]:
    """The ``FREQUENT_GRAMS`` most frequent grams at most, sorted and with their scores, and a table of all others."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, times = np.unique(np.frexp(_unpack(batch["n"], np.int64))[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(size.astype(np.int64)), pa.array(times)], names=["size", "times"])

    least, room = 64, FREQUENT_GRAMS
    found = {r["size"]: r["times"] for r in blocks.select("n").mapInArrow(sizes, "size long, times long")
             .groupBy("size").agg(F.sum("times").alias("times")).collect()}
    while least and found.get(least - 1, 0) <= room:
        least -= 1
        room -= found.get(least, 0)

    def parts(batch: pa.RecordBatch, frequent: bool) -> tuple[np.ndarray, np.ndarray]:
        chosen = (np.frexp(_unpack(batch["n"], np.int64))[1] >= least) == frequent
        scores = np.frombuffer(b"".join(batch["scores"].to_pylist()), np.float32)
        return _unpack(batch["grams"], np.uint64)[chosen], scores.reshape(-1, n_groups)[chosen]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in parts(batch, True)],
                                             names=["grams", "scores"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, scores = parts(batch, False)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), *map(pa.array, scores.T.astype(float))],
                                             names=["key", *(f"word_lp{g}" for g in range(n_groups))])

    top = blocks.mapInArrow(pick, "grams binary, scores binary").toArrow()
    grams, scores = (np.frombuffer(b"".join(top[c].to_pylist()), kind) for c, kind in (("grams", np.uint64), ("scores", np.float32)))
    order = np.argsort(grams)
    rest = blocks.mapInArrow(others, ", ".join(["key long", *(f"word_lp{g} double" for g in range(n_groups))]))
    return [grams[order], *np.ascontiguousarray(scores.reshape(-1, n_groups)[order].T)], rest


def _grouped(docs: DataFrame) -> tuple[DataFrame, list[int]]:
    """Number the languages of training texts as ``group`` (null where ``train`` doesn't hold); texts of each."""
    sizes = (docs.filter("train").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES + 1)
             .collect())
    names = [r["lang"] for r in sizes if r["lang"] is not None][:MOST_LANGUAGES]
    group = F.coalesce(F.array_position(F.array(*map(F.lit, names)).cast("array<string>"), F.col("lang")), F.lit(0))
    docs = docs.withColumn("group", F.when(F.col("train"), group.cast("long")))
    found = {r["group"]: r["count"] for r in docs.filter("train").groupBy("group").count().collect()}
    return docs, [found.get(g, 0) for g in range(len(names) + 1)]


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row of (doc_id, text, lang, train), learning from those where ``train`` holds.

    Returns doc_id, train, n_tokens, n_known (tokens seen in training), train_tokens, base_score (each
    token by its share in training, smoothed by one half) and score (the trees), both as log10.

    Each task adds up the frequent words and grams of a text itself; only rare ones are joined to their tables.
    """
    spark = docs.sparkSession
    docs, n_texts = _grouped(docs.select("doc_id", "text", "lang", F.coalesce("train", F.lit(False)).alias("train")))
    groups, all_texts = range(len(n_texts)), sum(n_texts)
    scores = [f"lp{g}" for g in groups]
    words = saved(vocabulary(docs))
    n_words, n_kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    total, kinds = n_words + all_texts, n_kinds + (all_texts > 0)
    smooth = total + 0.5 * (kinds + 1)
    known_grams, rare_grams = _split_by_count(saved(gram_scores(saved(subtrees(docs, len(n_texts))), len(n_texts))), len(n_texts))
    sent = spark.sparkContext.broadcast(known_grams)
    top = words.filter((F.col("n") * FREQUENT >= total) & (F.col("n") > 0)).orderBy("key").toArrow()
    frequent = spark.sparkContext.broadcast([top[c].to_numpy() for c in top.column_names])
    end_base = float(np.log10((all_texts + 0.5) / smooth))
    own = StructType().add(docs.schema["doc_id"]).add("train", "boolean").add("n_tokens", "long").add(
        "n_known", "long").add("base", "double")
    for c in scores:
        own = own.add(c, "double")
    schema = StructType().add("row", "long").add("key", "long").add("times", "long").add("own", own)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, count = frequent.value
        known, *known_scores = sent.value
        base = np.log10((count + 0.5) / smooth)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                size = part.num_rows
                distinct, place, owner = distinct_words(part["text"])
                real = np.asarray(pc.binary_length(distinct))[place] > 0
                place, owner = place[real], owner[real]
                key = _keys(distinct)
                at = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
                hit = (keys[at] == key if len(keys) else np.zeros(len(key), bool))[place]
                own_words, row = owner[hit], at[place[hit]]
                packed, starts = text_grams(part["text"])
                grams, of = np.unique(packed, return_inverse=True)
                place_of = np.minimum(np.searchsorted(known, grams), max(len(known) - 1, 0))
                seen = known[place_of] == grams if len(known) else np.zeros(len(grams), bool)
                sums = [np.add.reduceat((np.where(seen, lp[place_of], 0) if len(known) else np.zeros(len(grams)))[of], starts,
                                        dtype=np.float64) for lp in known_scores]
                # The row with a text's sums matches no word: its key spreads it over the partitions.
                sums = pa.StructArray.from_arrays([
                    part["doc_id"], part["train"], pa.array(np.bincount(owner, minlength=size) + 1),
                    pa.array(np.bincount(own_words, minlength=size) + int(all_texts > 0)),
                    pa.array(np.bincount(own_words, base[row], size) + end_base), *map(pa.array, sums)], names=own.fieldNames())
                yield pa.RecordBatch.from_arrays([part["row"], part["row"], pa.array(np.zeros(size, np.int64)), sums],
                                                 names=schema.fieldNames())
                width = max(len(distinct), 1)
                pair, times = np.unique(owner[~hit] * width + place[~hit], return_counts=True)
                away = np.flatnonzero(~seen[of])
                # Rare grams in order, each once for a text: rows alike lie side by side and pack well.
                rare, n_rare = np.unique(of[away] * size + np.searchsorted(starts, away, "right") - 1, return_counts=True)
                rows = np.concatenate([pair // width, rare % size])
                yield pa.RecordBatch.from_arrays([
                    part["row"].take(pa.array(rows)), pa.array(np.concatenate([key[pair % width], grams[rare // size].view(np.int64)])),
                    pa.array(np.concatenate([times, n_rare])), pa.nulls(len(rows), sums.type)],
                    names=schema.fieldNames())

    found = (docs.select("doc_id", "text", "train", F.monotonically_increasing_id().alias("row"))
             .mapInArrow(look_up, schema))
    rare = words.withColumnRenamed("n", "word_n").unionByName(rare_grams, allowMissingColumns=True)
    times = F.col("times")

    def both(sums: str, word) -> Column:
        return F.max(sums) + F.coalesce(F.sum(F.when(times > 0, times * word)), F.lit(0))

    result = found.join(rare, "key", "left").select("row", "times", "own.*", *rare.columns[1:]).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("train").alias("train"), F.max("n_tokens").alias("n_tokens"),
        both("n_known", (F.col("word_n") > 0).cast("long")).alias("n_known"),
        both("base", F.log10((F.col("word_n") + 0.5) / smooth)).alias("base_score"),
        *(both(c, F.col(f"word_{c}")).alias(c) for c in scores))
    shares = [float(np.log10(max(n, 1e-9) / max(all_texts, 1))) if all_texts else -float(np.log10(len(n_texts)))
              for n in n_texts]
    mixed = F.array(*(F.col(c) + s for c, s in zip(scores, shares)))
    best = F.array_max(mixed)
    score = best + F.log10(F.aggregate(mixed, F.lit(0.0), lambda total, x: total + F.pow(F.lit(10.0), x - best)))
    return result.select("doc_id", "train", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         "base_score", score.alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model learned from four of five folds."""
    docs = read_table(spark, folder, "documents").withColumn("train", ~held_out(1))
    return (score_texts(docs).withColumn("held_out", ~F.col("train"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))
