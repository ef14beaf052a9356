"""Hashing the words of many texts at once.

Operators that look at every word of a corpus work on whole Arrow batches:
the bytes of all texts in a block form one array, word boundaries come from a
256-entry byte table, and every word gets a 64-bit hash out of one running
sum. No Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text forms a block of its own.
BLOCK_BYTES = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Byte tables: 0 separates words, other values are kinds of words.
SPACE_SEPARATED = np.ones(256, np.uint8)
SPACE_SEPARATED[[0x20, *range(0x09, 0x0E)]] = 0
LETTERS_AND_DIGITS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)], np.uint8)
WORDS_AND_PUNCTUATION = np.where(SPACE_SEPARATED == 0, 0, np.where(LETTERS_AND_DIGITS == 1, 1, 2)).astype(np.uint8)

_LOWER = np.arange(256)
_LOWER[65:91] += 32
_FOLDED_VALUES = _BYTE_VALUES[_LOWER]


class Words(NamedTuple):
    """Words of a block of texts, in order: hash, text number, first byte, end byte."""

    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _smaller(batches: Iterable[pa.RecordBatch], most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes``, since texts are copied a batch at a time."""
    for batch in batches:
        rows = max(1, len(batch) * most_bytes // max(1, batch.nbytes))
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)
    pa.default_memory_pool().release_unused()


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into row ranges of bounded text size.

    Yields the rows, the bytes of their texts and the byte offset at which each
    text starts (one more for the end). A null text counts as empty.
    """
    for batch in _smaller(batches, 4 * block_bytes):
        texts = batch.column(batch.schema.get_field_index(column))
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        if not len(texts):
            continue
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield (
                batch.slice(first, last - first),
                data[offsets[first] : offsets[last]],
                offsets[first : last + 1] - offsets[first],
            )
            first = last


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: np.uint64) -> np.ndarray:
        steps = np.full(size, base)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return run(_BASE), run(_BASE_INVERSE)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """The hash of each span of bytes; equal bytes give equal hashes."""
    power, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data] * power[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def hash_words(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray, fold_case: bool = True) -> Words:
    """Find and hash the words of a block; a word never spans two texts."""
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), none, none, none)
    kind = kinds[data]
    new = np.empty(len(data) + 1, bool)
    new[0] = new[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=new[1:-1])
    new[offsets] = True
    edges = np.flatnonzero(new)
    is_word = kind[edges[:-1]] != 0
    start, end = edges[:-1][is_word], edges[1:][is_word]
    hashes = hash_spans(data, start, end, fold_case)
    return Words(hashes, np.searchsorted(offsets, start, side="right") - 1, start, end)


def hash_runs(words: Words, length: int, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within a text, and the text of each.

    A text with fewer words, but at least one, gives one run of all its words.
    """
    counts = np.bincount(words.text, minlength=n_texts)
    runs = np.where(counts == 0, 0, np.maximum(counts - length + 1, 1))
    text = np.repeat(np.arange(n_texts), runs)
    first_word, first_run = np.cumsum(counts) - counts, np.cumsum(runs) - runs
    at = np.arange(len(text)) - first_run[text] + first_word[text]
    last = (first_word + counts)[text]
    padded = np.concatenate([words.hash, np.zeros(length, np.uint64)])
    total = np.zeros(len(text), np.uint64)
    for step in range(length):
        part = padded[at + step]
        if step:
            part = np.where(at + step < last, part, np.uint64(0))
        total = total * _BASE + part
    return mix(total), text


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
