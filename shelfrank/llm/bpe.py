"""Byte-pair encoding by walking a trie of distinct words.

In byte-pair encoding every prefix of a word has one last token: the token that ends there and stays whole
next to the last token of what stands before it. So the encoding of a prefix is the encoding of a shorter
prefix plus one token, and words that begin alike share those states. Distinct words are visited in sorted
order, which is the depth-first order of their trie; the path of states down to the common prefix is kept and
only the new letters of a word are worked out.

Texts are cut at white space, and each distinct piece is encoded once for each slice of texts. Null counts
as empty text; an empty text has no tokens and decodes to an empty text.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField
from tokenizers import Tokenizer

from shelfrank.llm.words import annotate
from shelfrank.sources.tables import read_table

_NEVER = 1 << 60
#: Words that a worker remembers from earlier slices before it starts anew.
_MOST_KNOWN = 200_000
#: In words of more letters, states are worked out from the front, so that none waits for many others.
_LONG = 200
#: A word of basic letters and the signs after it: splitting these needs no general rules.
_PLAIN = re.compile(r"([A-Za-z]*)([!-&(-/:;=>?@\[-`{-~]*)")


class WordEncoder:
    """Encodes words with the merges of a tokenizer file whose words end in a suffix."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        self.rank = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.parts = {a + b: (a, b, i) for (a, b), i in reversed(self.rank.items())}
        #: For the last three letters of a prefix, the length of the longest token that ends so.
        self.reach: dict[str, int] = {}
        self.end_reach: dict[str, int] = {}
        for token in sorted(self.vocab, key=len):
            letters = token.removesuffix(self.end)
            if len(letters) > 2:
                (self.reach if letters == token else self.end_reach)[letters[-3:]] = len(letters)
        self.whole: dict[tuple[str, str], bool] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The symbols at one edge of a token while it is built, each with the merge that ends it."""
        found, until = [], _NEVER
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found
            *halves, until = self.parts[token]
            token = halves[side]

    def stay_whole(self, left: str, right: str) -> bool:
        """Whether two tokens next to each other are left as they are by the merges."""
        known = self.whole.get((left, right))
        if known is None:
            ends, begins, rank = self._edge(left, 1), self._edge(right, 0), self.rank
            known = self.whole[left, right] = not any(
                (r := rank.get((a, b), _NEVER)) < until_a and r <= until_b and r < _NEVER
                for a, until_a in ends for b, until_b in begins)
        return known

    def _last_token(self, text: str, states: list[str | None], stop: int) -> str:
        """The last token of ``text[:stop]``; states holds those of shorter prefixes, as far as known."""
        token = states[stop]
        if token is None:
            known, whole = self.vocab, self.whole
            for start in range(max(0, stop - self.reach.get(text[max(0, stop - 3):stop], 2)), stop):
                token = text[start:stop]
                if token in known:
                    if not start:
                        break
                    pair = self._last_token(text, states, start), token
                    if whole[pair] if pair in whole else self.stay_whole(*pair):
                        break
            else:
                raise ValueError(f"no token of the vocabulary ends {text[:stop]!r}")
            states[stop] = token
        return token

    def encode(self, words: Iterable[str]) -> dict[str, str]:
        """The tokens of each distinct word, joined by spaces."""
        result: dict[str, str] = {}
        before, states, vocab = "", [None], self.vocab
        for word in sorted(words):
            size = len(word)
            shared, most = 0, min(size, len(before)) - 1
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del states[shared + 1:]
            states += [None] * (size - shared - 1)
            before = word
            if size > _LONG:
                for stop in range(1, size):
                    self._last_token(word, states, stop)
            for start in range(max(0, size - self.end_reach.get(word[-3:], 2)), size):
                last = word[start:] + self.end
                if last in vocab and (not start or self.stay_whole(self._last_token(word, states, start), last)):
                    break
            else:
                raise ValueError(f"no token of the vocabulary ends {word!r}")
            tokens = [last]
            while start:
                tokens.append(states[start])
                start -= len(states[start])
            result[word] = " ".join(tokens[::-1])
        return result


class TextEncoder:
    """Encodes pieces of text between white space, as the tokenizer file says."""

    def __init__(self, spec_text: str):
        spec = json.loads(spec_text)
        self.words = WordEncoder(spec)
        self.rules = Tokenizer.from_str(spec_text)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.numbers = self.words.vocab | self.special
        self.packed = {t: i.to_bytes(4, "little") for t, i in self.numbers.items()}
        self.known = {s: s for s in self.special}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def _split(self, piece: str) -> list[str]:
        """The words of a piece of ordinary text, in the letters of the vocabulary."""
        if plain := _PLAIN.fullmatch(piece):
            return [x.lower() for x in plain.groups() if x]
        normal = self.rules.normalizer.normalize_str(piece)
        return [w for w, _ in self.rules.pre_tokenizer.pre_tokenize_str(normal)]

    def _parts(self, piece: str) -> list[str]:
        if "<" in piece and self.special:
            return [w for s in self.cut.split(piece) if s for w in ([s] if s in self.special else self._split(s))]
        return self._split(piece)

    def encode(self, pieces: list[str]) -> list[str]:
        """The tokens of each piece, joined by spaces. Special tokens stand for themselves."""
        parts = [self._parts(p) for p in pieces]
        known = self.known
        new = {w for part in parts for w in part if w not in known}
        if len(known) > _MOST_KNOWN:
            known = self.known = {s: s for s in self.special}
            new = {w for part in parts for w in part if w not in known}
        known |= self.words.encode(new)
        return [known[part[0]] if len(part) == 1 else " ".join([known[w] for w in part]) for part in parts]

    def ids(self, tokens: str) -> list[int]:
        return [self.numbers[t] for t in tokens.split(" ") if t]


_ENCODERS: dict[str, TextEncoder] = {}


def _encoder(spec_text: str) -> TextEncoder:
    """One encoder for each Python worker, which keeps the token pairs that it has judged."""
    key = hashlib.sha256(spec_text.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(spec_text)
    return _ENCODERS[key]


def _pieces(column: pa.Array) -> tuple[list[str], list[int], list[int]]:
    """Distinct pieces between white space, the piece at each place, and where each text's places begin."""
    split = pc.ascii_split_whitespace(pc.fill_null(column, ""))
    found = split.flatten().dictionary_encode()
    starts = split.offsets.to_numpy() - split.offsets[0].as_py()
    return found.dictionary.to_pylist(), found.indices.to_numpy().tolist(), starts.tolist()


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file, to be sent along with the work."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def decode(ids: DataFrame, tokenizer: str, keep: list[str] | None = None) -> DataFrame:
    """Rows with ``ids`` turned into ``decoded`` text: tokens as the vocabulary writes them, joined by spaces."""
    sent = ids.sparkSession.sparkContext.broadcast(tokenizer)
    keep = [c for c in (ids.columns if keep is None else keep) if c != "decoded"]
    schema = ids.select(*keep).schema.add("decoded", StringType())

    def run(batches):
        encoder = _encoder(sent.value)
        names = {i: t for t, i in encoder.numbers.items()}
        for batch in batches:
            text = [" ".join([names[i] for i in row or ()]) for row in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [pa.array(text, pa.string())],
                                             names=schema.fieldNames())

    return ids.mapInArrow(run, schema)


def encode(docs: DataFrame, tokenizer: str, keep: list[str] | None = None, ids: bool = True) -> DataFrame:
    """``docs`` with n_tokens, SHA-256 of the ids (32-bit, low byte first) and of the decoded text, and ``ids``.

    ``tokenizer`` is the text of a tokenizer file. Ids and decoded text are made once for each distinct piece
    and joined to each text's. Without ``ids``, neither leaves the task.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def measure(column: pa.Array) -> list:
        encoder = _encoder(sent.value)
        pieces, places, starts = _pieces(column)
        tokens = encoder.encode(pieces)
        packed_id = encoder.packed
        packed_ids = [b"".join([packed_id[t] for t in piece.split(" ")]) if piece else b"" for piece in tokens]
        text = [(piece + " ").encode() if piece else b"" for piece in tokens]
        counts, id_hashes, text_hashes, packs = [], [], [], []
        for a, b in zip(starts, starts[1:]):
            packed = b"".join([packed_ids[p] for p in places[a:b]])
            counts.append(len(packed) // 4)
            if ids:
                packs.append(packed)
            id_hashes.append(hashlib.sha256(packed).hexdigest())
            text_hashes.append(hashlib.sha256(b"".join([text[p] for p in places[a:b]])[:-1]).hexdigest())
        made = [counts, id_hashes, text_hashes]
        if ids:
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            made.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packs), "<i4"))))
        return made

    fields = [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
              StructField("decoded_sha256", StringType())] + [StructField("ids", ArrayType(IntegerType()))] * ids
    return annotate(docs, "text", fields, measure, keep)


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the word-end vocabulary of ``tokenizer_dir``.

    The folder defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode(read_table(spark, folder, "documents"), read_tokenizer(path), keep=["doc_id"], ids=False)
