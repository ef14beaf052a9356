"""Byte-level BPE by recursive queries: texts to token ids and back.

Spark spreads the texts; in each task an in-process DuckDB does the merging as
a query over rows of ``(word, place, token)``. Every step joins neighbours with
the table of merges and contracts each word's leftmost pair of lowest rank,
until no word has a pair left. Only words not met before in that process go
through the query. Decoding joins token ids with the vocabulary and puts the
pieces together with an ordered aggregation.

A vocabulary is a file of ranks: one token per line, its bytes in base 64 and
its rank, which is also its id. There are no special tokens: their names are
ordinary text.

Defined results: a null text counts as empty and has no tokens; ids of null
decode to null. Texts of any length are encoded whole. A word of thousands of
letters without a break takes one step per different merge in it, each over
what is left of the word.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.llm.frames import map_rows, with_columns
from ledgerline.llm.vocabulary import PRETOKENS, spelled_out

#: Encoded words remembered per Python process; later ones are forgotten after each block.
REMEMBERED = 800_000
#: Characters of text encoded at once, and bytes of new words merged by one query.
BLOCK_CHARS, QUERY_BYTES = 2_000_000, 500_000
#: Tokens decoded by one query, and at most by one of its groups.
QUERY_TOKENS, GROUP_TOKENS = 1_000_000, 100_000
#: A longer word has all pairs of its lowest rank contracted in one step.
LONG_WORD = 100

_SPLIT_ANY = regex.compile(PRETOKENS).findall
#: No word crosses the border between a visible character and a space.
_BORDER = re.compile(r"(?<=\S)(?= )")

MERGE_WORDS_SQL = """
WITH RECURSIVE parts(word, place, token) USING KEY (word, place) AS (
  SELECT word, place, token FROM letters
  UNION ALL (
    WITH pairs AS MATERIALIZED (
      SELECT word, place, token, previous, merged
      FROM (SELECT word, place, token,
                   CASE WHEN lead(word) OVER places = word THEN lead(token) OVER places END AS next,
                   CASE WHEN lag(word) OVER places = word THEN lag(place) OVER places END AS previous
            FROM parts WHERE token IS NOT NULL
            WINDOW places AS (ORDER BY word::BIGINT << 32 | place))
      LEFT JOIN merges ON token = first AND next = second),
    lowest AS (
      SELECT word, min(merged::BIGINT << 32 | place) & 4294967295 AS chosen
      FROM pairs WHERE merged IS NOT NULL GROUP BY word)
    SELECT word, place, CASE WHEN previous = chosen THEN NULL WHEN place = chosen THEN merged ELSE token END
    FROM pairs JOIN lowest USING (word))
)
SELECT word, token FROM parts WHERE token IS NOT NULL ORDER BY word, place
"""

#: Contracts every other pair of a chain such as "aaaa", unless the new token could be part of a pair of lower rank.
MERGE_LONG_WORDS_SQL = """
WITH RECURSIVE parts(word, place, token) USING KEY (word, place) AS (
  SELECT word, place, token FROM letters
  UNION ALL
  SELECT word, place, CASE WHEN lag(chosen) OVER places THEN NULL WHEN chosen THEN merged ELSE token END
  FROM (
    SELECT *, merged IS NOT DISTINCT FROM lowest
              AND (nth - max(CASE WHEN merged IS DISTINCT FROM lowest THEN nth ELSE 0 END) OVER places) % 2 = 1
              AND (NOT alone OR place = leftmost) AS chosen
    FROM (
      SELECT word, place, token, merged, alone, row_number() OVER places AS nth,
             min(merged) OVER (PARTITION BY word) AS lowest,
             min(merged::BIGINT << 32 | place) OVER (PARTITION BY word) & 4294967295 AS leftmost
      FROM (SELECT *, lead(token) OVER (PARTITION BY word ORDER BY place) AS next FROM parts WHERE token IS NOT NULL)
      LEFT JOIN merges ON token = first AND next = second
      WINDOW places AS (PARTITION BY word ORDER BY place))
    WHERE lowest IS NOT NULL
    WINDOW places AS (PARTITION BY word ORDER BY place))
  WINDOW places AS (PARTITION BY word ORDER BY place)
)
SELECT word, token FROM parts WHERE token IS NOT NULL ORDER BY word, place
"""

DECODE_SQL = """
SELECT part, string_agg(letters, '' ORDER BY place) AS letters
FROM tokens JOIN vocabulary USING (token) GROUP BY part ORDER BY part
"""


def ranks_text(path: str | None = None) -> bytes:
    """The content of a file of ranks, read where the job starts.

    ``path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _chunks(items: list, size: Callable[[object], int], most: int) -> Iterator[list]:
    """Consecutive runs of items of bounded total size, at least one item each."""
    run, total = [], 0
    for item in items:
        if run and total + size(item) > most:
            yield run
            run, total = [], 0
        run.append(item)
        total += size(item)
    if run:
        yield run


class RankCodec:
    """Encoder and decoder of one file of ranks, with its own in-process database."""

    def __init__(self, ranks: bytes) -> None:
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        pairs = [(self.ids[token[:i]], self.ids[token[i:]], rank) for token, rank in self.ids.items()
                 for i in range(1, len(token)) if token[:i] in self.ids and token[i:] in self.ids]
        early = {part for first, second, merged in pairs for part in (first, second) if merged < part}
        self._database = duckdb.connect(config={"threads": 1})
        first, second, merged = (pa.array(column, pa.int32()) for column in zip(*pairs))
        alone = pa.array([pair[2] in early for pair in pairs])
        self._store("merges", {"first": first, "second": second, "merged": merged, "alone": alone})
        self._store("vocabulary", {"token": pa.array(self.ids.values(), pa.int32()), "letters": pa.array([token.decode("latin-1") for token in self.ids])})
        self._byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self._split_bmp = re.compile(spelled_out(PRETOKENS)).findall
        self._known: dict[str, bytes] = {}

    def _store(self, name: str, columns: dict[str, pa.Array]) -> None:
        self._database.register("incoming", pa.table(columns))
        self._database.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
        self._database.unregister("incoming")

    def _ask(self, sql: str, name: str, columns: dict[str, np.ndarray]) -> pa.Table:
        self._database.register(name, pa.table(columns))
        try:
            return self._database.sql(sql).to_arrow_table()
        finally:
            self._database.unregister(name)

    def _merge(self, words: list[bytes], sql: str) -> list[bytes]:
        """The token ids of each word, as the bytes of 32-bit numbers."""
        lengths = np.array([len(word) for word in words])
        word = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        letters = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        merged = self._ask(sql, "letters", {"word": word.astype(np.int32), "place": place.astype(np.int32), "token": letters})
        ends = np.cumsum(np.bincount(merged.column("word").to_numpy(), minlength=len(words))) * 4
        ids = merged.column("token").to_numpy().astype("<u4").tobytes()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def _learn(self, words: Iterable[str]) -> None:
        new: dict[bool, list[tuple[str, bytes]]] = {False: [], True: []}
        for word in words:
            data = word.encode()
            if data in self.ids:
                self._known[word] = self.ids[data].to_bytes(4, "little")
            else:
                new[len(data) > LONG_WORD].append((word, data))
        for is_long, sql in ((False, MERGE_WORDS_SQL), (True, MERGE_LONG_WORDS_SQL)):
            for some in _chunks(new[is_long], lambda item: len(item[1]), QUERY_BYTES):
                self._known.update(zip((word for word, _ in some), self._merge([data for _, data in some], sql)))

    def _encode_block(self, texts: list[str]) -> list[bytes]:
        split = [(self._split_bmp if len(text.encode("utf-16-le")) == 2 * len(text) else _SPLIT_ANY)(text) for text in texts]
        new = set().union(*split).difference(self._known)
        self._learn(new)
        ids = [b"".join(map(self._known.__getitem__, words)) for words in split]
        if len(self._known) > REMEMBERED:
            for word in new:
                del self._known[word]
        return ids

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text."""
        pieces = []
        for number, text in enumerate(texts):
            start = 0
            while text and start < len(text):
                border = _BORDER.search(text, start + BLOCK_CHARS)
                end = border.start() if border else len(text)
                pieces.append((number, text[start:end]))
                start = end
        found: list[list[bytes]] = [[] for _ in texts]
        for some in _chunks(pieces, lambda piece: len(piece[1]), BLOCK_CHARS):
            for (number, _), ids in zip(some, self._encode_block([text for _, text in some])):
                found[number].append(ids)
        return [np.frombuffer(b"".join(ids), "<u4") for ids in found]

    def decode(self, sequences: list[np.ndarray]) -> list[bytes]:
        """The bytes that each sequence of token ids stands for."""
        parts = [(number, ids[start : start + GROUP_TOKENS]) for number, ids in enumerate(sequences) for start in range(0, len(ids), GROUP_TOKENS)]
        found: list[list[bytes]] = [[] for _ in sequences]
        for some in _chunks(parts, lambda part: len(part[1]), QUERY_TOKENS):
            token = np.concatenate([ids for _, ids in some]).astype(np.int32)
            part = np.repeat(np.arange(len(some), dtype=np.int32), [len(ids) for _, ids in some])
            texts = self._ask(DECODE_SQL, "tokens", {"part": part, "place": np.arange(len(token), dtype=np.int32), "token": token})
            for at, letters in zip(texts.column("part").to_pylist(), texts.column("letters").to_pylist()):
                found[some[at][0]].append(letters.encode("latin-1"))
        return [b"".join(pieces) for pieces in found]


@lru_cache(maxsize=1)
def load_codec(ranks: bytes) -> RankCodec:
    """The codec of a file of ranks, built once per process."""
    return RankCodec(ranks)


#: Rows handled at once within an Arrow batch.
ROWS = 2_000


def _encode(batches: Iterable[pa.RecordBatch], ranks: Broadcast, keep: list[str], name: str) -> Iterator[pa.RecordBatch]:
    codec = load_codec(ranks.value)
    for batch in batches:
        for first in range(0, len(batch), ROWS):
            rows = batch.slice(first, ROWS)
            ids = codec.encode(rows.column(rows.schema.get_field_index("text")).to_pylist())
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))
            yield with_columns(rows, keep, {name: tokens})


def encode(documents: DataFrame, ranks: str | None = None, name: str = "tokens", keep: list[str] | None = None) -> DataFrame:
    """Add the token ids of ``text``, an array of integers; ``ranks`` is a path."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks_text(ranks))
    keep = documents.columns if keep is None else keep
    return map_rows(documents, partial(_encode, ranks=shared, keep=keep, name=name), {name: T.ArrayType(T.IntegerType())}, keep)


def _decode(batches: Iterable[pa.RecordBatch], ranks: Broadcast, keep: list[str], column: str, name: str) -> Iterator[pa.RecordBatch]:
    codec = load_codec(ranks.value)
    for batch in batches:
        for first in range(0, len(batch), ROWS):
            rows = batch.slice(first, ROWS)
            tokens = rows.column(rows.schema.get_field_index(column))
            decoded = codec.decode([ids.values.to_numpy() if ids.is_valid else np.empty(0, np.int32) for ids in tokens])
            texts = [data.decode("utf-8", "replace") if ids.is_valid else None for ids, data in zip(tokens, decoded)]
            yield with_columns(rows, keep, {name: pa.array(texts, pa.string())})


def decode(encoded: DataFrame, ranks: str | None = None, column: str = "tokens", name: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the text that an array of token ids stands for; bytes that are not UTF-8 become U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks_text(ranks))
    keep = encoded.columns if keep is None else keep
    return map_rows(encoded, partial(_decode, ranks=shared, keep=keep, column=column, name=name), {name: T.StringType()}, keep)


def _digest(batches: Iterable[pa.RecordBatch], ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    codec = load_codec(ranks.value)
    for batch in batches:
        for first in range(0, len(batch), ROWS):
            rows = batch.slice(first, ROWS)
            ids = codec.encode(rows.column(1).to_pylist())
            yield with_columns(rows, ["doc_id"], {
                "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in codec.decode(ids)], pa.string())})


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its token count and digests of its token ids and of the bytes decoded from them."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    shared = spark.sparkContext.broadcast(ranks_text())
    added = {"n_tokens": T.LongType(), "ids_sha256": T.StringType(), "decoded_sha256": T.StringType()}
    return map_rows(documents, partial(_digest, ranks=shared), added, ["doc_id"])
