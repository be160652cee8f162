"""Encode short texts such as item titles into unit vectors, from the vectors of word pieces.

A text is put in lower case without accents and cut into words, runs of letters and digits. Each word is cut into
known pieces from the left, always the longest that fits; pieces that continue a word are written with ``##`` in
front. A word that can't be cut up completely is left out. A text's vector is the mean of its pieces' vectors
scaled to length 1, or zeros if it has no known word, as for null and empty texts.

The pieces belong to the encoder, not to the data, so their number doesn't grow with the texts; more than
``MOST_PIECES`` are refused before they are sent to the tasks.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

MOST_PIECES = 500_000
_WORD = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    """Lower-case words without accents."""
    parts = unicodedata.normalize("NFD", (text or "").lower())
    return _WORD.findall("".join(c for c in parts if unicodedata.category(c) != "Mn"))


class TitleEncoder:
    """Word pieces with their vectors."""

    def __init__(self, pieces: list[str], vectors: np.ndarray):
        self.rows = {piece: i for i, piece in enumerate(pieces)}
        self.vectors = np.asarray(vectors, np.float64)
        self.longest = max((len(piece.removeprefix("##")) for piece in pieces), default=0)

    def cut(self, word: str) -> list[int]:
        """Rows of the word's pieces; empty if some part of it is unknown."""
        found, at = [], 0
        while at < len(word):
            mark = "##" if at else ""
            for end in range(min(len(word), at + self.longest), at, -1):
                row = self.rows.get(mark + word[at:end])
                if row is not None:
                    found.append(row)
                    at = end
                    break
            else:
                return []
        return found

    def encode(self, texts: list[str | None]) -> np.ndarray:
        """A row for each text. Each distinct word of the batch is cut up once."""
        words = [words_of(text) for text in texts]
        known = {word: self.cut(word) for word in {w for ws in words for w in ws}}
        pieces = [[row for word in ws for row in known[word]] for ws in words]
        sums = np.zeros((len(texts), self.vectors.shape[1]))
        owner = np.repeat(np.arange(len(texts)), [len(p) for p in pieces])
        np.add.at(sums, owner, self.vectors[[row for p in pieces for row in p]])
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        return np.divide(sums, length, out=np.zeros_like(sums), where=length > 0).astype(np.float32)


def read_encoder(pieces: DataFrame) -> TitleEncoder:
    """The encoder of a table of pieces (token, vec)."""
    rows = pieces.select("token", "vec").limit(MOST_PIECES + 1).toPandas()
    if not 0 < len(rows) <= MOST_PIECES:
        raise ValueError(f"an encoder needs 1 to {MOST_PIECES} word pieces")
    return TitleEncoder(rows["token"].tolist(), np.stack(rows["vec"]))


def encode_titles(titles: DataFrame, encoder: TitleEncoder, text: str = "title") -> DataFrame:
    """``titles`` with ``vec`` in place of the text, encoded in Arrow batches."""
    shared = titles.sparkSession.sparkContext.broadcast(encoder)
    keep = [c for c in titles.columns if c not in (text, "vec")]
    schema = StructType([*(titles.schema[c] for c in keep), StructField("vec", ArrayType(FloatType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[keep].assign(vec=list(shared.value.encode(batch[text].tolist())))

    return titles.select(*keep, text).mapInPandas(run, schema)
