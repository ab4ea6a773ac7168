"""Encode whole texts with a byte-pair tokenizer file, and decode them again.

White space never reaches a token, so a text is its words' tokens in a row, and a worker encodes
each word it meets once. A run without white space can be as long as a document. Such a run is cut
into leaves that are encoded as one batch; a tree of joins then puts halves together by
re-encoding a window around each join, which grows until its tokens agree with those on both sides.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters of a run that are encoded in one piece, and of the first window around a join.
LEAF, WINDOW = 256, 32
#: Tokens that a window and its side must have in common, at the same places.
AGREE = 4
#: Entries in each half of what a worker remembers of words, and of the pieces that words are made of.
WORDS, PIECES = 200_000, 125_000

_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
_ASCII_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)
#: Texts that a worker holds as words and tokens at a time.
AT_ONCE = 256
_encoders: dict[str, WordEncoder] = {}


def _agreement(left: list, right: list) -> tuple[int, int] | None:
    """Where ``AGREE`` tokens in a row are the same in both lists: the place after half of them, in each."""
    places = {token: i for i, token in enumerate(left)}
    for j in range(1, len(right) - AGREE):
        i = places.get(right[j])
        if i and left[i : i + AGREE] == right[j : j + AGREE] and i + AGREE < len(left):
            return i + AGREE // 2, j + AGREE // 2
    return None


def encode_run(text: str, encode, leaf: int = LEAF, window: int = WINDOW) -> list[tuple[int, int, int]]:
    """Tokens (id, start, end) of ``text``; ``encode`` gives those of each string in a list."""

    def moved(tokens, by):
        return [(t, a + by, b + by) for t, a, b in tokens]

    def join(left, right, start, at, end):
        reach = window
        while at - reach > start or at + reach < end:
            low, high = max(start, at - reach), min(end, at + reach)
            middle = moved(encode([text[low:high]])[0], low)
            first = (0, 0) if low == start else _agreement(left, middle)
            last = (len(middle), len(right)) if high == end else _agreement(middle, right)
            if first and last and first[1] <= last[0]:
                return left[: first[0]] + middle[first[1] : last[0]] + right[last[1] :]
            reach *= 2
        return moved(encode([text[start:end]])[0], start)

    starts = range(0, len(text), leaf)
    parts = [
        (a, min(a + leaf, len(text)), moved(tokens, a))
        for a, tokens in zip(starts, encode([text[a : a + leaf] for a in starts]))
    ]
    while len(parts) > 1:
        pairs = zip(parts[::2], parts[1::2])
        joined = [(a, c, join(x, y, a, b, c)) for (a, b, x), (_, c, y) in pairs]
        parts = joined + parts[len(joined) * 2 :]
    return parts[0][2] if parts else []


def _packed(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


class Remembered(dict):
    """A bounded memory: once ``most`` entries are new, those not used since the last time are forgotten."""

    def __init__(self, most: int):
        super().__init__()
        self.most, self.older = most, {}

    def age(self) -> None:
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()

    def recall(self, keys) -> list:
        """Bring back what is still known of ``keys``, and return the others."""
        unknown = []
        for key in keys:
            if (value := self.older.get(key)) is None:
                unknown.append(key)
            else:
                self[key] = value
        return unknown


class WordEncoder:
    """Encodes texts word by word with the tokenizer described by ``definition`` (its JSON)."""

    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        self.whole.no_padding()
        self.whole.no_truncation()
        plain = json.loads(definition)
        plain |= {"normalizer": None, "added_tokens": [], "padding": None, "truncation": None}
        plain["pre_tokenizer"] = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        self.piece = Tokenizer.from_str(json.dumps(plain))
        tokens = [""] * self.whole.get_vocab_size()
        for token, i in self.whole.get_vocab().items():
            tokens[i] = token
        self.tokens = pa.array(tokens)
        self.words, self.pieces = Remembered(WORDS), Remembered(PIECES)

    def _spans(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        found = self.whole.encode_batch(texts, add_special_tokens=False)
        return [[(t, a, b) for t, (a, b) in zip(e.ids, e.offsets)] for e in found]

    def _learn(self, words: list[bytes]) -> None:
        """Encode words not met yet. Only plain Latin ones take the short way over their pieces."""
        short, pieces = [], set()
        for word in words:
            text = word.decode()
            if len(text) > LEAF:
                self.words[word] = _packed(t for t, _, _ in encode_run(text, self._spans))
                continue
            if text.isascii() and "<|" not in text:
                found = _ASCII_PIECE.findall(text.lower())
            elif max(text) < "ɐ" and "<|" not in text:
                found = _PIECE.findall(unicodedata.normalize("NFC", text).lower())
            else:
                self.words[word] = _packed(self.whole.encode(text, add_special_tokens=False).ids)
                continue
            short.append((word, found))
            pieces.update(found)
        new = self.pieces.recall([p for p in pieces if p not in self.pieces])
        for piece, encoded in zip(new, self.piece.encode_batch_fast(new, add_special_tokens=False)):
            self.pieces[piece] = _packed(encoded.ids)
        for word, found in short:
            self.words[word] = b"".join([self.pieces[p] for p in found])

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """The ids of each text."""
        ids = []
        for text in texts:
            self.words.age()
            self.pieces.age()
            words = text.split()
            known = list(map(self.words.get, words))
            if None in known:
                self._learn(self.words.recall({w for w, k in zip(words, known) if k is None}))
                known = [self.words[w] if k is None else k for w, k in zip(words, known)]
            ids.append(b"".join(known))
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each list with a space between."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ")


def _encoder(definition: str) -> WordEncoder:
    """This worker's encoder for a tokenizer, with what it has learnt so far."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core already has a task
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def bpe(text: Column, tokenizer: str) -> Column:
    """A struct of ``ids`` (the tokens of ``text``) and ``decoded`` (what the tokenizer makes of them).

    ``tokenizer`` is the path of a tokenizers file with word ends, read on the driver and sent along
    with the tasks. Special tokens are not added. NULL and empty texts give no ids and an empty text.
    """
    definition = Path(tokenizer).read_text()

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def encode(texts: pa.Array) -> pa.Array:
        return encoded(texts, _encoder(definition))

    return encode(text)


def encoded(texts: pa.Array, encoder: WordEncoder) -> pa.Array:
    """``ids`` and ``decoded`` of each text, worked out for ``AT_ONCE`` texts at a time."""
    parts = []
    for low in range(0, max(1, len(texts)), AT_ONCE):
        ids = encoder.encode(texts.slice(low, AT_ONCE).fill_null("").cast(pa.large_binary()).to_pylist())
        parts.append(pa.StructArray.from_arrays([ids, encoder.decode(ids)], ["ids", "decoded"]))
    return pa.concat_arrays(parts)


def encoded_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", bpe(F.col("text"), tokenizer).alias("bpe"))
    return docs.select(
        "doc_id",
        F.size("bpe.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("bpe.ids", " "), 256).alias("ids_sha256"),
        F.sha2("bpe.decoded", 256).alias("decoded_sha256"),
    )
