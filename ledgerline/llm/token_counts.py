"""Counting BPE tokens with finite-state transducers.

Two machines share the work. The *splitter* reads characters and marks where
pretokens begin. It has eleven states, so what a chunk of text does to it is a
map with eleven entries: all chunks of a block are read side by side from every
state, the maps are composed by a parallel prefix scan, and each chunk is then
read once more from the state it is really entered in.

The *counter* reads the bytes of a pretoken. Its states are sets of places from
which a token may still grow, its transitions carry the change in the number of
tokens, and both are compiled from the vocabulary when first needed. It counts
each distinct pretoken of a block once.

Defined results: a null or empty text has no tokens. Special tokens written out
in a text count as one each. Texts of any length are counted whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.frames import map_rows, with_columns
from ledgerline.llm.vocabulary import Vocabulary, load_vocabulary, tokenizer_text
from ledgerline.llm.words import hash_spans, text_blocks

#: Characters of a chunk.
CHUNK = 512
#: Counts and transitions kept per Python process; emptied when full.
KEPT_COUNTS = 1_000_000
KEPT_MOVES = 1_000_000

# What the splitter tells apart. END stands behind every text, PAD fills the last chunk.
SPACE, OTHER_SPACE, DIGIT, OTHER, APOSTROPHE, LETTER, S_T_M_D, R_V, E, L, END, PAD = range(12)
# Its states: what the characters since the last certain beginning look like.
(AT_START, IN_LETTERS, IN_DIGITS, IN_OTHER, AFTER_APOSTROPHE, AFTER_R_V, AFTER_L,
 ONE_SPACE, ONE_OTHER_SPACE, SPACES, OTHER_SPACES) = range(11)
# What a step may say: a pretoken begins here, or began one character earlier.
HERE, EARLIER = 1, 2


def _build_splitter() -> tuple[np.ndarray, np.ndarray]:
    begins = {SPACE: ONE_SPACE, OTHER_SPACE: ONE_OTHER_SPACE, DIGIT: IN_DIGITS, OTHER: IN_OTHER, APOSTROPHE: AFTER_APOSTROPHE, END: AT_START}
    letters = (LETTER, S_T_M_D, R_V, E, L)
    begins |= dict.fromkeys(letters, IN_LETTERS)
    joined = begins | {APOSTROPHE: IN_OTHER}

    def step(state: int, char: int) -> tuple[int, int]:
        if char == PAD:
            return state, 0
        if state in (AFTER_R_V, AFTER_L):
            if char == (E if state == AFTER_R_V else L):
                return AT_START, 0  # 're, 've or 'll is complete
            return begins[char], EARLIER if char in letters else EARLIER | HERE
        if state in (ONE_SPACE, ONE_OTHER_SPACE, SPACES, OTHER_SPACES):
            if char in (SPACE, OTHER_SPACE):
                return SPACES if char == SPACE else OTHER_SPACES, 0
            if char == END:
                return AT_START, HERE
            # The last of several spaces stands apart, and a plain one joins what follows.
            last = EARLIER if state in (SPACES, OTHER_SPACES) else 0
            return (joined[char], last) if state in (ONE_SPACE, SPACES) else (begins[char], last | HERE)
        if state == AFTER_APOSTROPHE:
            if char in (OTHER, APOSTROPHE):
                return IN_OTHER, 0
            if char in (S_T_M_D, R_V, L):
                return {S_T_M_D: AT_START, R_V: AFTER_R_V, L: AFTER_L}[char], 0
        same = {IN_LETTERS: letters, IN_DIGITS: (DIGIT,), IN_OTHER: (OTHER, APOSTROPHE)}.get(state, ())
        return (state, 0) if char in same else (begins[char], HERE)

    table = np.array([[step(state, char) for char in range(12)] for state in range(11)], np.uint8)
    return table[..., 0].ravel().copy(), table[..., 1].ravel().copy()


NEXT_STATE, SAID = _build_splitter()


@lru_cache(maxsize=1)
def _char_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for name, kind in ((r"\p{L}", LETTER), (r"\p{N}", DIGIT), (r"\s", OTHER_SPACE)):
        kinds[np.frombuffer("".join(regex.findall(name + "+", text)).encode("utf-32-le"), np.uint32)] = kind
    for chars, kind in ((" ", SPACE), ("'", APOSTROPHE), ("stmd", S_T_M_D), ("rv", R_V), ("e", E), ("l", L)):
        kinds[[ord(c) for c in chars]] = kind
    return kinds


def entry_states(chunks: np.ndarray) -> np.ndarray:
    """The state in which each chunk is entered; ``chunks`` has one column per chunk."""
    maps = np.repeat(np.arange(11, dtype=np.uint8)[:, None], chunks.shape[1], axis=1)
    for row in chunks:
        maps = NEXT_STATE[maps * np.uint8(12) + row]
    reach = 1
    while reach < maps.shape[1]:  # each map takes in those of twice as many chunks before it
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach], axis=0)
        reach *= 2
    return np.concatenate([[np.uint8(AT_START)], maps[AT_START, :-1]])


def pretoken_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end byte and text number of every pretoken of a block."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    byte_of = np.flatnonzero((data & 0xC0) != 0x80)
    ends = np.searchsorted(byte_of, offsets[1:])
    kinds = np.insert(_char_kinds()[points], ends, END)
    byte_of = np.insert(byte_of, ends, offsets[1:])
    padded = np.full(-(-len(kinds) // CHUNK) * CHUNK, PAD, np.uint8)
    padded[: len(kinds)] = kinds
    chunks = np.ascontiguousarray(padded.reshape(-1, CHUNK).T)
    state, said = entry_states(chunks), np.empty_like(chunks)
    for row, out in zip(chunks, said):
        at = state * np.uint8(12) + row
        np.take(SAID, at, out=out)
        state = NEXT_STATE[at]
    said = said.T.ravel()[: len(kinds)]
    begins = (said & HERE) != 0
    begins[:-1] |= (said[1:] & EARLIER) != 0
    begins |= kinds == END
    edges = np.flatnonzero(begins)
    spans = np.flatnonzero(kinds[edges] != END)
    text_of = np.cumsum(kinds[edges] == END)
    return byte_of[edges[spans]], byte_of[edges[spans + 1]], text_of[spans]


class Counter:
    """The transducer from a pretoken's bytes to its number of tokens."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._growing = {token[:n] for token in vocabulary.ids for n in range(1, len(token))}
        self._forget()

    def _forget(self) -> None:
        # A state lists places from which a token may grow: the bytes since, the
        # token before, and how many tokens the place is behind.
        start = ((b"", -1, 0),)
        self._states, self._numbers, self._moves = [start], {start: 0}, {}

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        ids, compatible = self._vocabulary.ids, self._vocabulary.compatible
        grown = [(since + bytes((byte,)), before, behind) for since, before, behind in self._states[state]]
        # Exactly one place is followed by a token that ends here.
        token, gained = next((ids[since], 1 - behind) for since, before, behind in grown if since in ids and compatible[before, ids[since]])
        key = (*((since, before, behind + gained) for since, before, behind in grown if since in self._growing), (b"", token, 0))
        number = self._numbers.setdefault(key, len(self._states))
        if number == len(self._states):
            self._states.append(key)
        return number, gained

    def count(self, pretoken: bytes) -> int:
        """The number of tokens that merging makes of these bytes."""
        if len(self._moves) >= KEPT_MOVES:
            self._forget()
        state, total, moves = 0, 0, self._moves
        for byte in pretoken:
            key = state << 8 | byte
            move = moves.get(key)
            if move is None:
                move = moves[key] = self._compile(state, byte)
            state = move[0]
            total += move[1]
        return total


class BlockCounter:
    """Token counts of whole blocks of texts."""

    def __init__(self, tokenizer_json: str) -> None:
        vocabulary = load_vocabulary(tokenizer_json)
        self._counter = Counter(vocabulary)
        self._known: dict[int, int] = {}
        special = sorted((text.encode() for text in vocabulary.special), key=len, reverse=True)
        self._special = regex.compile(b"|".join(map(regex.escape, special))) if special else None

    def _cut_specials(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The block without written-out special tokens, its pieces, the text of each, and the specials per text."""
        owner, specials = np.arange(len(offsets) - 1), np.zeros(len(offsets) - 1, np.int64)
        whole = data.tobytes()
        if self._special is None or not self._special.search(whole):
            return data, offsets, owner, specials
        pieces = [self._special.split(whole[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        lengths = [len(piece) for text in pieces for piece in text]
        counts = np.array([len(text) for text in pieces])
        joined = b"".join(piece for text in pieces for piece in text)
        return np.frombuffer(joined, np.uint8), np.concatenate([[0], np.cumsum(lengths)]), np.repeat(owner, counts), counts - 1

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of tokens of each text of a block."""
        data, offsets, owner, total = self._cut_specials(data, offsets)
        if not len(data):
            return total
        start, end, text = pretoken_spans(data, offsets)
        hashes, first, which = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        if len(self._known) >= KEPT_COUNTS:
            self._known.clear()
        known, whole = self._known, data.tobytes()
        counts = np.empty(len(hashes), np.int64)
        for i, (key, a, b) in enumerate(zip(hashes.tolist(), start[first].tolist(), end[first].tolist())):
            n = known.get(key)
            if n is None:
                n = known[key] = self._counter.count(whole[a:b])
            counts[i] = n
        return total + np.bincount(owner[text], counts[which], len(total)).astype(np.int64)


@lru_cache(maxsize=2)
def load_counter(tokenizer_json: str) -> BlockCounter:
    """The counter of a tokenizer file's text, built once per process."""
    return BlockCounter(tokenizer_json)


def _count(batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, keep: list[str], name: str) -> Iterator[pa.RecordBatch]:
    counter = load_counter(tokenizer.value)
    for batch, data, offsets in text_blocks(batches):
        yield with_columns(batch, keep, {name: pa.array(counter.count(data, offsets))})


def count_tokens(documents: DataFrame, tokenizer: str | None = None, name: str = "n_tokens", keep: list[str] | None = None) -> DataFrame:
    """Add the number of tokens of each whole ``text``."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))
    keep = documents.columns if keep is None else keep
    return map_rows(documents, partial(_count, tokenizer=shared, keep=keep, name=name), {name: T.LongType()}, keep)


def document_token_counts(spark: SparkSession, base_dir: str, limit: int = 512) -> DataFrame:
    """Each document's bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(documents, keep=["doc_id", "n_bytes"]).withColumn("over_limit", F.col("n_tokens") > limit)
