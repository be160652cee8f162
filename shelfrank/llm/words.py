"""Words of whole texts as NumPy arrays, and the helper that runs such code on Arrow batches.

A word is a run of bytes other than space and the control characters 9 to 13. A slice of texts is handled
as one byte buffer, so the work per word is a few vector operations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_MUL = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_LONG = 4096


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(29))) * _MUL
    return h ^ (h >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; ``data`` ends with eight spare bytes."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    left = ends - starts
    h = (eight[starts] & _MASKS[np.minimum(left, 8)]) * _MUL + left.astype(np.uint64)
    h ^= h >> np.uint64(31)
    live = np.flatnonzero((left > 8) & (left <= _LONG))
    at = 8
    while len(live):
        rest = left[live] - at
        x = (h[live] ^ (eight[starts[live] + at] & _MASKS[np.minimum(rest, 8)])) * _STEP
        h[live] = x ^ (x >> np.uint64(29))
        live = live[rest > 8]
        at += 8
    for i in np.flatnonzero(left > _LONG):
        digest = hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest()
        h[i] = int.from_bytes(digest, "little")
    return mix(h)


@dataclass
class Texts:
    """Texts as one buffer (``data``, text ``i`` at ``offsets[i]:offsets[i + 1]``) with their words.

    ``first[i]:first[i + 1]`` are the words of text ``i``; word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self)), self.n_words)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def window_starts(self, size: int) -> np.ndarray:
        """First words of all windows of ``size`` words that lie within one text."""
        n = len(self.starts)
        inside = np.arange(n) + size <= np.repeat(self.first[1:], self.n_words)
        return np.flatnonzero(inside)


def texts_of(column: pa.Array, lower: bool = False, between: np.ndarray = IS_SPACE) -> Texts:
    """Find the words of an Arrow string column; null counts as empty text.

    ``between`` tells for each byte whether it separates words.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + 8, np.uint8)
    if size:
        data[:size] = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = LOWER[data]
    solid = ~between[data[:size]]
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    before = edge[:-1].copy()
    before[1:] |= ~solid[:-1]
    after = edge[1:].copy()
    after[:-1] |= ~solid[1:]
    starts = np.flatnonzero(solid & before)
    ends = np.flatnonzero(solid & after) + 1
    return Texts(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def roll(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; the last ``size - 1`` values run past the end."""
    padded = np.concatenate([hashes, np.zeros(size - 1, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        total = total * _STEP + padded[k:k + len(hashes)]
    return mix(total)


def covered(at: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words that starts at one of ``at`` (ascending)."""
    last = np.full(n, -size, np.int64)
    last[at] = at
    return np.arange(n) - np.maximum.accumulate(last) < size


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, and one row at least."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64)
    part = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def annotate(df: DataFrame, text: str, fields: list[StructField],
             measure: Callable[[pa.Array], list], keep: list[str] | None = None,
             limit: int = 4 << 20) -> DataFrame:
    """``df`` with new columns that ``measure`` computes from slices of the text column.

    ``keep`` lists the columns to carry along (all of them by default). Columns of ``df`` that have the
    name of a new column are replaced.
    """
    new = {f.name for f in fields}
    keep = [c for c in (df.columns if keep is None else keep) if c not in new]
    column = "text to measure"
    schema = StructType([df.schema[c] for c in keep] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column, limit):
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in measure(part.column(column))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in keep] + made, names=schema.fieldNames())

    return df.select(*(df[c] for c in keep), df[text].alias(column)).mapInArrow(run, schema)
