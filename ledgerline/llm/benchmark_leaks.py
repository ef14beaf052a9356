"""Finding benchmark items that leaked into documents, whole or slightly edited.

Words are the symbols. A window of text walks through the CGK embedding: at each
step the current word is written down and a random bit, fixed for the step and
the word, says whether to move on to the next one. Walks of two texts that
differ by a few insertions, deletions or replacements soon meet again, so edit
distance turns into Hamming distance, and a few sampled places of the written
string agree with good probability. Several walks with several samples each
bring the search to its target recall.

Windows have about the size of an item. Documents are read in steps of half a
window, items at every place, so one window always lies inside a leaked passage.
Whatever agrees is verified: an exact word-level alignment of the whole item
must need at most a fifth of its words as edits.

Defined results: case and punctuation don't count. An item of fewer than six words
must stand in a document word for word. Items and documents without words match
nothing.
Repeated items and rows are reported each. Of several places in a document that
hold the same item, the best is reported.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.frames import map_rows
from ledgerline.llm.words import LETTERS_AND_DIGITS, hash_words, mix, text_blocks

#: Window sizes in words; an item uses the largest that is at most two thirds of it.
WINDOWS = (4, 8, 16, 32)
#: Most edits, as a share of an item's words.
MAX_EDITS = 0.2
#: Walks, samples from each walk, and places in a sample.
WALKS, SAMPLES, PLACES = 3, 5, 4
#: Items searched for in one pass over the documents, and their characters; more take more passes.
ITEMS_PER_PASS, CHARS_PER_PASS = 20_000, 8_000_000
#: Bits of the filter in front of the exact key table.
FILTER = 1 << 22


class Index(NamedTuple):
    """Sampled keys of all item windows, sorted, with the item and place each comes from."""

    window: int
    keys: np.ndarray
    item: np.ndarray
    place: np.ndarray
    seen: np.ndarray


class Items(NamedTuple):
    """Benchmark items as word hashes, and an index per window size."""

    ids: list[int]
    words: list[np.ndarray]
    indexes: list[Index]
    short: dict[int, dict[int, list[int]]]  # items too short for a window, by length and hash


def _sampled_places(window: int, walk: int) -> np.ndarray:
    """For each sample, one place from each quarter of the written string."""
    part = 2 * window // PLACES
    return np.random.default_rng([window, walk]).integers(0, part, (SAMPLES, PLACES)) + part * np.arange(PLACES)


def _window_keys(words: np.ndarray, starts: np.ndarray, window: int) -> Iterator[np.ndarray]:
    """The keys of all windows, one array per walk and sample."""
    padded, ends = np.concatenate([words, np.zeros(2 * window, np.uint64)]), starts + window
    for walk in range(WALKS):
        places = _sampled_places(window, walk)
        bits = mix(padded ^ np.uint64(walk * 2 + 1))
        keys = np.full((SAMPLES, len(starts)), walk + 1, np.uint64)
        at = starts.copy()
        for step in range(int(places.max()) + 1):
            for sample in np.flatnonzero((places == step).any(axis=1)):
                written = padded[at] * (at < ends)  # nothing is written past the window's end
                keys[sample] = keys[sample] * np.uint64(0x9E3779B97F4A7C15) + written
            at += ((bits[at] >> np.uint64(step)) & np.uint64(1)).view(np.int64)
        for sample in range(SAMPLES):
            yield mix(keys[sample] + np.uint64(sample))


def _run_keys(words: np.ndarray, length: int) -> np.ndarray:
    """One key for each run of so many words."""
    keys = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for step in range(length):
        keys = mix(keys + words[step : step + len(keys)])
    return keys


def _exact(words: np.ndarray, text: np.ndarray, short: dict[int, dict[int, list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Text, item and end of each short item that stands in a text word for word."""
    for length, items in short.items():
        keys = _run_keys(words, length)
        for at in np.flatnonzero(np.isin(keys, np.array(list(items), np.uint64))).tolist():
            if text[at] == text[at + length - 1]:
                for item in items[int(keys[at])]:
                    yield int(text[at]), item, at + length


def build_items(rows: list[tuple[int, str]]) -> Items:
    """Index the items of one pass."""
    ids, words = [], []
    for item_id, text in rows:
        data = np.frombuffer((text or "").encode(), np.uint8)
        found = hash_words(data, np.array([0, len(data)]), LETTERS_AND_DIGITS).hash
        if len(found):
            ids.append(item_id)
            words.append(found)
    indexes, short = [], {}
    for i, item in enumerate(words):
        if 2 * len(item) < WINDOWS[0] * 3:
            short.setdefault(len(item), {}).setdefault(int(_run_keys(item, len(item))[0]), []).append(i)
    for n, window in enumerate(WINDOWS):
        upper = WINDOWS[n + 1] * 3 if n + 1 < len(WINDOWS) else np.inf
        mine = [i for i, w in enumerate(words) if window * 3 <= 2 * len(w) < upper]
        if not mine:
            continue
        joined = np.concatenate([words[i] for i in mine])
        first = np.cumsum([0] + [len(words[i]) for i in mine])
        starts = np.concatenate([np.arange(a, b - window + 1) for a, b in zip(first[:-1], first[1:])])
        item = np.repeat(mine, [len(words[i]) - window + 1 for i in mine])
        place = starts - np.repeat(first[:-1], [len(words[i]) - window + 1 for i in mine])
        keys = np.concatenate(list(_window_keys(joined, starts, window)))
        order, times = np.argsort(keys), WALKS * SAMPLES
        seen = np.zeros(FILTER, bool)
        seen[(keys % np.uint64(FILTER)).astype(np.int64)] = True
        indexes.append(Index(window, keys[order], np.tile(item, times)[order], np.tile(place, times)[order], seen))
    return Items(ids, words, indexes, short)


def fewest_edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some stretch of ``text``, and where that ends."""
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        best = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(np.concatenate([[i], best]) - columns) + columns
    end = int(row.argmin())
    return int(row[end]), end


def _candidates(words: np.ndarray, first: np.ndarray, counts: np.ndarray, index: Index) -> Iterator[np.ndarray]:
    """Rows of text, item and the word at which the item would start."""
    window, stride = index.window, index.window // 2
    windows = np.maximum(0, (counts - window) // stride + 1)
    text = np.repeat(np.arange(len(counts)), windows)
    starts = first[text] + stride * (np.arange(len(text)) - (np.cumsum(windows) - windows)[text])
    for keys in _window_keys(words, starts, window):
        hit = np.flatnonzero(index.seen[(keys % np.uint64(FILTER)).astype(np.int64)])
        low, high = (np.searchsorted(index.keys, keys[hit], side) for side in ("left", "right"))
        times = high - low
        entry = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        hit = np.repeat(hit, times)
        yield np.stack([text[hit], index.item[entry], starts[hit] - index.place[entry]], axis=1)


def _best(batches: Iterable[pa.RecordBatch], items: Items) -> Iterator[tuple[pa.RecordBatch, dict[tuple[int, int], tuple[int, int]]]]:
    """Rows, and for each row and item found in it the fewest edits and where the passage ends."""
    for batch, data, offsets in text_blocks(batches):
        found = hash_words(data, offsets, LETTERS_AND_DIGITS)
        counts = np.bincount(found.text, minlength=len(batch))
        first = np.cumsum(counts) - counts
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for text, item, end in _exact(found.hash, found.text, items.short):
            best.setdefault((text, item), (0, int(end - first[text])))
        rows = [c for index in items.indexes for c in _candidates(found.hash, first, counts, index)]
        for text, item, start in np.unique(np.concatenate(rows), axis=0).tolist() if rows else ():
            words = items.words[item]
            most = int(MAX_EDITS * len(words))
            if best.get((text, item), (most + 1,))[0] == 0:
                continue
            low = max(first[text], start - most)
            stretch = found.hash[low : min(first[text] + counts[text], start + len(words) + most)]
            if np.count_nonzero((words[:, None] == stretch).any(axis=1)) < len(words) - most:
                continue  # every word that the stretch lacks takes an edit
            edits, end = fewest_edits(words, stretch)
            if edits <= most:
                best[text, item] = min(best.get((text, item), (most + 1, 0)), (edits, int(low + end - first[text])))
        yield batch, best


def _search(batches: Iterable[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    items: Items = shared.value
    for batch, best in _best(batches, items):
        texts = pa.array([text for text, _ in best], pa.int64())
        yield pa.RecordBatch.from_arrays([
            batch.column(0).take(texts), pa.array([items.ids[item] for _, item in best], pa.int64()),
            pa.array([edits for edits, _ in best.values()], pa.int32()), pa.array([len(items.words[item]) for _, item in best], pa.int32()),
            pa.array([end for _, end in best.values()], pa.int64())], names=["doc_id", "item_id", "edits", "item_words", "end_word"])


def _clean(batches: Iterable[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch, best in _best(batches, shared.value):
        stays = np.ones(len(batch), bool)
        stays[[text for text, _ in best]] = False
        yield batch.filter(pa.array(stays))


def _passes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The indexed items, so many at a time that an index stays small; one empty index if there are none."""
    context, rows, n_chars, passes = benchmark.sparkSession.sparkContext, [], 0, 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        rows.append(tuple(row))
        n_chars += len(row.text or "")
        if len(rows) == ITEMS_PER_PASS or n_chars >= CHARS_PER_PASS:
            yield context.broadcast(build_items(rows))
            rows, n_chars, passes = [], 0, passes + 1
    if rows or not passes:
        yield context.broadcast(build_items(rows))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document and benchmark item found in it.

    Returns ``doc_id``, ``item_id``, the number of ``edits`` and of ``item_words``,
    and ``end_word``, the number of words up to the passage's end.
    """
    texts = documents.select("doc_id", "text")
    added = {"item_id": T.LongType(), "edits": T.IntegerType(), "item_words": T.IntegerType(), "end_word": T.LongType()}
    found = [map_rows(texts, partial(_search, shared=items), added, ["doc_id"]) for items in _passes(benchmark)]
    return reduce(DataFrame.union, found)


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows whose text holds a benchmark item; all columns stay as they are.

    Each row is judged by its own text, whatever its ``doc_id``.
    """
    for items in _passes(benchmark):
        documents = map_rows(documents, partial(_clean, shared=items), {})
    return documents


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """All benchmark items found in documents."""
    return find_leaks(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
