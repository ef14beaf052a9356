"""Encoding texts into BPE tokens and back.

The encoder finds all tokens inside a pretoken with one Aho-Corasick pass, then
walks from left to right, always trying the longest token that may follow the
one before it, and steps back where none fits. Exactly one sequence of
compatible tokens leads to any position, so a token tried once at a position is
never tried again there: the walk is linear and gives the tokens that merging
gives.

Decoding is one gather: a table holds where each token's bytes start in one long
byte string.

Defined results: a null text counts as empty and has no tokens. Special tokens
written out in a text become their own ids. Texts of any length are encoded
whole.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.llm.frames import map_rows, with_columns
from ledgerline.llm.vocabulary import PRETOKENS, load_vocabulary, spelled_out, tokenizer_text

#: Encoded pretokens remembered per Python process; the memory is emptied when full.
REMEMBERED = 150_000
#: Longer pretokens are encoded anew each time.
REMEMBERED_CHARS = 64


class _Remembered(dict):
    """Encoded pretokens; a missing one is encoded when it is asked for."""

    def __init__(self, encode: Callable[[bytes], list[int]]) -> None:
        self._encode = encode

    def __missing__(self, pretoken: str) -> bytes:
        ids = array("i", self._encode(pretoken.encode())).tobytes()
        if len(pretoken) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[pretoken] = ids
        return ids


class Codec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, tokenizer_json: str) -> None:
        self.vocabulary = load_vocabulary(tokenizer_json)
        self._automaton = ahocorasick.Automaton()
        for token, i in self.vocabulary.ids.items():
            self._automaton.add_word(token.decode("latin-1"), (len(token) - 1, i))
        self._automaton.make_automaton()
        self._split_any = regex.compile(PRETOKENS).findall
        self._split_bmp = re.compile(spelled_out(PRETOKENS)).findall
        special = sorted(self.vocabulary.special, key=len, reverse=True)
        self._special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._shorter = [self._next_shorter(token) for token in self.vocabulary.bytes]
        self._token_lengths = [len(token) for token in self.vocabulary.bytes]
        self._known = _Remembered(self.encode_pretoken)
        lengths = np.array(self._token_lengths)
        self._lengths, self._starts = lengths, np.cumsum(lengths) - lengths
        self.decimals = [str(i) for i in range(len(lengths))]
        self._all_bytes = np.frombuffer(b"".join(self.vocabulary.bytes), np.uint8)

    def _next_shorter(self, token: bytes) -> int:
        """The longest token that ``token`` starts with, other than itself; -1 if none."""
        return next((self.vocabulary.ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.vocabulary.ids), -1)

    def encode_pretoken(self, data: bytes) -> list[int]:
        """The tokens that merging makes of one pretoken's bytes."""
        compatible, shorter, lengths = self.vocabulary.compatible, self._shorter, self._token_lengths
        untried = [-1] * len(data)  # the longest token not yet tried at each place
        for end, (back, token) in self._automaton.iter(data.decode("latin-1")):
            untried[end - back] = token
        path = [-1]
        at = 0
        while at < len(data):
            token = untried[at]
            while token >= 0 and not compatible[path[-1], token]:
                token = shorter[token]
            if token >= 0:
                untried[at] = shorter[token]
                path.append(token)
                at += lengths[token]
            else:
                at -= lengths[path.pop()]
        return path[1:]

    def _encode_plain(self, text: str) -> bytes:
        in_bmp = len(text.encode("utf-16-le")) == 2 * len(text)
        return b"".join(map(self._known.__getitem__, (self._split_bmp if in_bmp else self._split_any)(text)))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        if self._special is None or not self._special.search(text):
            return np.frombuffer(self._encode_plain(text), np.int32)
        parts = enumerate(self._special.split(text))
        return np.frombuffer(b"".join(np.int32(self.vocabulary.special[part]).tobytes() if i % 2 else self._encode_plain(part) for i, part in parts), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        shift = np.repeat(self._starts[ids] - (ends - lengths), lengths)
        return self._all_bytes[shift + np.arange(len(shift))].tobytes()


@lru_cache(maxsize=2)
def load_codec(tokenizer_json: str) -> Codec:
    """The codec of a tokenizer file's text, built once per process."""
    return Codec(tokenizer_json)


def _encode(batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, keep: list[str], name: str) -> Iterator[pa.RecordBatch]:
    codec = load_codec(tokenizer.value)
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index("text"))
        for first in range(0, len(batch), 500):
            ids = [codec.encode(text.as_py() or "") for text in texts[first : first + 500]]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            yield with_columns(batch.slice(first, 500), keep, {name: tokens})


def encode(documents: DataFrame, tokenizer: str | None = None, name: str = "tokens", keep: list[str] | None = None) -> DataFrame:
    """Add the token ids of ``text``, an array of integers."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))
    keep = documents.columns if keep is None else keep
    return map_rows(documents, partial(_encode, tokenizer=shared, keep=keep, name=name), {name: T.ArrayType(T.IntegerType())}, keep)


def _decode(batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, keep: list[str], column: str, name: str) -> Iterator[pa.RecordBatch]:
    codec = load_codec(tokenizer.value)
    for batch in batches:
        tokens = batch.column(batch.schema.get_field_index(column))
        for first in range(0, len(batch), 500):
            texts = [codec.decode(ids.values.to_numpy()).decode("utf-8", "replace") if ids.is_valid else None for ids in tokens[first : first + 500]]
            yield with_columns(batch.slice(first, 500), keep, {name: pa.array(texts, pa.string())})


def decode(encoded: DataFrame, tokenizer: str | None = None, column: str = "tokens", name: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the text that an array of token ids stands for; bytes that are not UTF-8 become U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))
    keep = encoded.columns if keep is None else keep
    return map_rows(encoded, partial(_decode, tokenizer=shared, keep=keep, column=column, name=name), {name: T.StringType()}, keep)


def _digest(batches: Iterable[pa.RecordBatch], tokenizer: Broadcast) -> Iterator[pa.RecordBatch]:
    codec = load_codec(tokenizer.value)
    for batch in batches:
        rows = []
        for text in batch.column(1):
            ids = codec.encode(text.as_py() or "")
            decoded = codec.decode(ids).decode("utf-8", "replace").encode()
            rows.append((len(ids), hashlib.sha256(",".join(map(codec.decimals.__getitem__, ids.tolist())).encode()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        counts, id_digests, text_digests = zip(*rows) if rows else ((), (), ())
        yield with_columns(batch, ["doc_id"], {"n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(id_digests, pa.string()),
                                               "decoded_sha256": pa.array(text_digests, pa.string())})


def encoding_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its token count and digests of its token ids and of the text decoded from them."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    shared = spark.sparkContext.broadcast(tokenizer_text())
    added = {"n_tokens": T.LongType(), "ids_sha256": T.StringType(), "decoded_sha256": T.StringType()}
    return map_rows(documents, partial(_digest, tokenizer=shared), added, ["doc_id"])
