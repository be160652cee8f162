"""Remove word sequences that an earlier document already holds.

A window is ``size`` consecutive words of a document. A word goes when a window over it also starts in a
document with a smaller doc_id.

Equal windows are found without a shuffled row for each window. A window is filed under its anchor: of its
phrases of ``PHRASE`` words the one with the smallest hash. Windows that follow each other mostly share their
anchor, and equal windows always do. Windows that occur earlier within the same slice of texts are settled
there, so a passage that many documents share sends a row for each slice, not for each document. The other
windows meet at their anchor's partition, where each but the one of the smallest doc_id is found.

Null and blank texts have no words. Rows with a null doc_id are left whole and are no source for others. The
same sequence twice in one document stays. Rows that repeat a doc_id count as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfrank.llm.words import mix, roll, slices, texts_of
from shelfrank.sources.tables import read_table

PHRASE = 4
#: Bytes of a window's hash that are compared among windows of one anchor.
_KEPT = 6
_ROWS = "anchor long, doc_id long, start int, n int, windows binary"


def _anchors(phrases: np.ndarray, at: np.ndarray, span: int) -> np.ndarray:
    """For windows that start at ``at``: the place of the smallest of their ``span`` phrases, the first if equal."""
    place, least = at.copy(), phrases[at]
    for step in range(1, span):
        other = phrases[at + step]
        lower = other < least
        least = np.where(lower, other, least)
        place[lower] = at[lower] + step
    return place


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new run of equal values begins."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _earlier(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which keys also occur with a smaller id."""
    order = np.lexsort((ids, keys))
    k, i = keys[order], ids[order]
    begins = _runs(k)
    least = np.repeat(i[begins], np.diff(np.append(begins, len(k))))
    result = np.zeros(len(keys), bool)
    result[order] = i > least
    return result


def _file_windows(size: int):
    """Rows of windows for their anchors, and of windows that are settled (windows is null)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                t = texts_of(part["text"])
                hashes = t.hashes()
                at = t.window_starts(size)
                if not len(at):
                    continue
                owner, ids = t.owner[at], part["doc_id"].to_numpy()
                window, phrases = roll(hashes, size)[at], roll(hashes, PHRASE)
                place = _anchors(phrases, at, size - PHRASE + 1)
                settled = _earlier(window, ids[owner])
                begins = _runs(np.where(settled, -1, place), owner)
                n = np.diff(np.append(begins, len(at)))
                known = settled[begins]
                anchor = np.where(known, mix(window[begins]), phrases[place[begins]])
                packed = window[~settled].view(np.uint8).reshape(-1, 8)[:, :_KEPT].tobytes()
                ends = np.concatenate([[0], np.cumsum(np.where(known, 0, n))]) * _KEPT
                binary = pa.Array.from_buffers(pa.binary(), len(n), [
                    pa.py_buffer(np.packbits(~known, bitorder="little").tobytes()),
                    pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(packed)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor.view(np.int64)), pa.array(ids[owner[begins]]),
                    pa.array((at[begins] - t.first[owner[begins]]).astype(np.int32)), pa.array(n.astype(np.int32)),
                    binary], names=["anchor", "doc_id", "start", "n", "windows"])

    return run


def _find_earlier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that occur in an earlier document. Rows come ordered by anchor and doc_id.

    Of the anchor at the end of a batch, the windows seen so far are carried into the next with their doc_id.
    """
    last, seen, seen_ids = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, ids, start, n = (batch[c].to_numpy() for c in ("anchor", "doc_id", "start", "n"))
        known = np.asarray(batch["windows"].is_null())
        yield pa.RecordBatch.from_arrays([pa.array(c[known]) for c in (ids, start, n)], names=["doc_id", "start", "n"])
        anchor, ids, start, n = anchor[~known], ids[~known], start[~known], n[~known]
        if not len(anchor):
            continue
        column = batch["windows"].filter(pa.array(~known))
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
        raw = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].reshape(-1, _KEPT)
        wide = np.zeros((len(raw), 8), np.uint8)
        wide[:, :_KEPT] = raw
        row = np.repeat(np.arange(len(n)), n)
        keys = wide.view(np.uint64).ravel()
        group = np.cumsum(np.concatenate([[anchor[0] != last], anchor[1:] != anchor[:-1]]))
        if group[0]:
            seen, seen_ids = seen[:0], seen_ids[:0]
        both = np.concatenate([seen, keys])
        all_ids = np.concatenate([seen_ids, ids[row]])
        in_group = np.concatenate([np.zeros(len(seen), np.int64), group[row]])
        found = _earlier(mix(both + mix(in_group.astype(np.uint64) + np.uint64(1))), all_ids)
        own = found[len(seen):]
        place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        begins = _runs(own, row)
        length = np.diff(np.append(begins, len(own)))
        hit = own[begins]
        yield pa.RecordBatch.from_arrays([
            pa.array(ids[row[begins]][hit]), pa.array(place[begins][hit].astype(np.int32)),
            pa.array(length[hit].astype(np.int32))], names=["doc_id", "start", "n"])
        last = anchor[-1]
        carry = (in_group == group[-1]) & ~found
        seen, first = np.unique(both[carry], return_index=True)
        seen_ids = all_ids[carry][first]


def repeated_windows(docs: DataFrame, size: int = 13) -> DataFrame:
    """(doc_id, start, n): the windows from word ``start`` on, ``n`` in a row, that an earlier document holds."""
    filed = (docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
             .mapInArrow(_file_windows(size), _ROWS))
    return (filed.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
            .mapInArrow(_find_earlier, "doc_id long, start int, n int"))


def remove_repeated(docs: DataFrame, size: int = 13, keep: list[str] | None = None, texts: bool = True) -> DataFrame:
    """``docs`` with n_words, n_removed, kept_sha256 and, if asked for, ``kept_text``.

    The kept words are joined by one space.
    """
    keep = [c for c in (docs.columns if keep is None else keep)
            if c not in ("n_words", "n_removed", "kept_sha256", "kept_text")]
    fields = [StructField("n_words", LongType()), StructField("n_removed", LongType()),
              StructField("kept_sha256", StringType())] + [StructField("kept_text", StringType())] * texts
    schema = StructType([docs.schema[c] for c in keep] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text to cut"):
                t = texts_of(part["text to cut"])
                spans = part["repeated spans"]
                flat = spans.flatten()
                owner = np.repeat(np.arange(len(t)), np.diff(spans.offsets.to_numpy()) * np.asarray(spans.is_valid()))
                begin = t.first[owner] + flat.field("start").to_numpy()
                change = np.zeros(len(t.starts) + 1, np.int64)
                np.add.at(change, begin, 1)
                np.add.at(change, np.minimum(begin + flat.field("n").to_numpy() + size - 1, t.first[owner + 1]), -1)
                stays = np.cumsum(change[:-1]) == 0
                data, starts, ends = t.data.tobytes(), t.starts.tolist(), t.ends.tolist()
                kept = []
                for a, b in zip(t.first, t.first[1:]):
                    kept.append(b" ".join([data[starts[w]:ends[w]] for w in (np.flatnonzero(stays[a:b]) + a).tolist()]))
                gone = np.concatenate([[0], np.cumsum(~stays)])
                made = [pa.array(t.n_words), pa.array(gone[t.first[1:]] - gone[t.first[:-1]]),
                        pa.array([hashlib.sha256(k).hexdigest() for k in kept])]
                if texts:
                    made.append(pa.array(kept, pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays([part[c] for c in keep] + made, names=schema.fieldNames())

    spans = (repeated_windows(docs, size).groupBy(F.col("doc_id").alias("repeated in"))
             .agg(F.collect_list(F.struct("start", "n")).alias("repeated spans")))
    return (docs.join(spans, docs["doc_id"] == spans["repeated in"], "left")
            .select(*(docs[c] for c in keep), docs["text"].alias("text to cut"), "repeated spans")
            .mapInArrow(run, schema))


def repeated_phrases_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 13-word sequences of earlier documents."""
    return remove_repeated(read_table(spark, folder, "documents"), keep=["doc_id"], texts=False)
