"""Stretches of text that repeat themselves, such as looped sentences or tables of filler.

A run is a stretch of consecutive words that stays the same when shifted by its
period, as long as two periods at least, and that no neighbouring word extends.
All runs of a text are found in nearly linear time, with string synchronising
sets:

1. Short periods are found by comparing the text with itself at each shift.
2. At each scale, twice the one before, a position is selected when the hash of
   the words behind it is the smallest around. Whether it is depends only on the
   words close by, so a run's selected positions repeat with its period, and two
   of them with equal words behind them propose their distance as a period.
3. Where the text repeats at a much shorter period than the scale, nothing is
   selected, or too much would be. Those stretches are known from smaller scales;
   two that touch out of step propose the periods that bring them in step.
4. Each proposal is extended both ways as far as the words agree. What is long
   enough is a run, and of equal stretches the shortest period counts.

Equal words are told by exact names of all stretches of 1, 2, 4, ... words.

Defined results: words are what stands between spaces, tabs and line breaks, and
capitals count. A null text has no words, no runs and a null collapsed text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.frames import map_rows, with_columns
from ledgerline.llm.words import SPACE_SEPARATED, hash_words, mix, text_blocks

#: Words that a run has at least.
SHORTEST_RUN = 12
#: The smallest scale; periods below three times it are tried one by one.
FIRST_SCALE = 4

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])

_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def _names(words: np.ndarray) -> list[np.ndarray]:
    """Names of the stretches of 1, 2, 4, ... words from each position on.

    Equal stretches have equal names. One that is found nowhere else has a
    negative name, and the last list has no others.
    """
    own = -1 - np.arange(len(words))
    found, name, times = np.unique(words, return_inverse=True, return_counts=True)
    names = [np.where(times[name] > 1, name, own)]
    while (names[-1] >= 0).any():
        before, step = names[-1], 1 << (len(names) - 1)
        longer = own.copy()
        at = np.flatnonzero((before[:-step] >= 0) & (before[step:] >= 0)) if step < len(words) else np.empty(0, np.int64)
        if len(at):
            found, name, times = np.unique(before[at] * len(words) + before[at + step], return_inverse=True, return_counts=True)
            again = times[name] > 1
            longer[at[again]] = name[again]
        names.append(longer)
    return names


def _extended(names: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The stretch around each position that keeps the period: start, end and period."""
    size = len(names[0])
    end = at + period
    start = at.copy()
    for level in range(len(names) - 1, -1, -1):
        step = 1 << level
        fits = end + step <= size
        fits[fits] = names[level][end[fits] - period[fits]] == names[level][end[fits]]
        end = np.where(fits, end + step, end)
        fits = start >= step
        fits[fits] = names[level][start[fits] - step] == names[level][start[fits] - step + period[fits]]
        start = np.where(fits, start - step, start)
    return np.stack([start, end, period], axis=1)


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Runs that are long enough, each stretch once with its smallest period."""
    length = runs[:, 1] - runs[:, 0]
    runs = runs[length >= np.maximum(SHORTEST_RUN, 2 * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def _short_periods(words: np.ndarray) -> np.ndarray:
    """Stretches with periods below the first scale's, by comparing the words with themselves."""
    found = [np.empty((0, 3), np.int64)]
    for period in range(1, min(3 * FIRST_SCALE, len(words))):
        same = np.flatnonzero(words[:-period] == words[period:])
        if len(same):
            new = np.flatnonzero(np.concatenate([[True], np.diff(same) > 1]))
            start, last = same[new], same[np.concatenate([new[1:], [len(same)]]) - 1]
            found.append(np.stack([start, last + period + 1, np.full(len(start), period)], axis=1))
    return np.concatenate(found)


def _selected(names: list[np.ndarray], scale: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising set of a scale, as far as its positions have equals."""
    level = scale.bit_length() - 1
    size = len(names[0])
    rank = mix(names[level].astype(np.uint64))
    covered = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= scale)]
    if len(covered):
        depth = np.zeros(size + 1, np.int64)
        np.add.at(depth, covered[:, 0], 1)
        np.add.at(depth, covered[:, 1] - scale + 1, -1)
        rank[np.cumsum(depth[:-1]) > 0] = _NEVER
    lowest = rank.copy()  # of as many positions as the scale
    for step in (1 << i for i in range(level)):
        lowest[:-step] = np.minimum(lowest[:-step], lowest[step:])
    at = np.flatnonzero(names[level + 1] >= 0)
    least = np.minimum(lowest[at], rank[at + scale])
    return at[(least != _NEVER) & ((rank[at] == least) | (rank[at + scale] == least))]


def _equal_pairs(names: list[np.ndarray], scale: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a set, and distances of three to six scales at which the same words follow."""
    behind = names[scale.bit_length()][at]
    order = np.lexsort((at, behind))
    at, behind = at[order], behind[order]
    starts, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for apart in range(1, len(at)):
        distance = at[apart:] - at[:-apart]
        near = (behind[apart:] == behind[:-apart]) & (distance < 6 * scale)
        if not near.any():
            break
        near &= distance >= 3 * scale
        starts.append(at[:-apart][near])
        periods.append(distance[near])
    return np.concatenate(starts), np.concatenate(periods)


def _out_of_step(names: list[np.ndarray], scale: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Periods that bring two touching stretches of one much shorter period in step."""
    starts, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    regions = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= 3 * scale)]
    regions = regions[np.lexsort((regions[:, 0], regions[:, 2]))]
    touching = np.flatnonzero((regions[1:, 2] == regions[:-1, 2]) & (regions[1:, 0] <= regions[:-1, 1]))
    same_words = names[scale.bit_length() - 1]
    for (_, end, period), (next_start, next_end, _) in zip(regions[touching], regions[touching + 1]):
        at = end - scale - period
        first = next_start + np.flatnonzero(same_words[next_start : next_start + period] == same_words[at])
        if len(first):
            distance = np.arange(first[0], next_end - scale + 1, period) - at
            distance = distance[(distance >= 3 * scale) & (distance < 6 * scale)]
            starts.append(np.full(len(distance), at))
            periods.append(distance)
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs of a sequence of numbers: start, end and smallest period, by start and period."""
    runs = _smallest_periods(_short_periods(words))
    names = _names(words)
    scale = FIRST_SCALE
    while scale.bit_length() < len(names) - 1:
        proposed = [_equal_pairs(names, scale, _selected(names, scale, runs)), _out_of_step(names, scale, runs)]
        at, period = (np.concatenate(part) for part in zip(*proposed))
        if len(at):
            runs = _smallest_periods(np.concatenate([runs, _extended(names, at, period)]))
        scale *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _without_repeats(data: np.ndarray, start: np.ndarray, end: np.ndarray, text: np.ndarray, kept: np.ndarray, n_texts: int) -> pa.StringArray:
    """The kept words of each text, joined by single spaces."""
    start, end, text = start[kept], end[kept], text[kept]
    followed = np.zeros(len(text), bool)
    followed[:-1] = text[1:] == text[:-1]
    data = np.concatenate([data, [np.uint8(0x20)]])
    data[end[followed]] = 0x20
    edges = np.zeros(len(data) + 1, np.int8)
    edges[start] += 1
    np.subtract.at(edges, end + followed, 1)
    lengths = np.bincount(text, end - start + followed, n_texts)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.StringArray.from_buffers(n_texts, pa.py_buffer(offsets), pa.py_buffer(data[np.cumsum(edges[:-1]) > 0]))


def _find(batches: Iterable[pa.RecordBatch], keep: list[str], runs_name: str, text_name: str) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_blocks(batches):
        n_texts = len(offsets) - 1
        words = hash_words(data, offsets, SPACE_SEPARATED, fold_case=False)
        # Words of different texts differ, so that no run crosses a border.
        runs = find_runs(mix(words.hash + mix(words.text.astype(np.uint64))))
        repeated = np.zeros(len(words.text) + 1, np.int64)
        np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
        np.add.at(repeated, runs[:, 1], -1)
        collapsed = _without_repeats(data, words.start, words.end, words.text, np.cumsum(repeated[:-1]) == 0, n_texts)

        text = words.text[runs[:, 0]]
        first_word = np.searchsorted(words.text, text)
        fields = [runs[:, 0] - first_word, runs[:, 1] - runs[:, 0], runs[:, 2]]
        structs = pa.StructArray.from_arrays([pa.array(field) for field in fields], RUN.names)
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_texts))]).astype(np.int32), structs)
        is_null = batch.column(batch.schema.get_field_index("text")).is_null()
        yield with_columns(batch, keep, {runs_name: lists, text_name: pa.compute.if_else(is_null, None, collapsed)})


def with_runs(documents: DataFrame, runs: str = "runs", collapsed: str = "collapsed", keep: list[str] | None = None) -> DataFrame:
    """Add the runs of ``text`` (start, length and period in words) and the text without the repeats.

    The collapsed text has single spaces, and of each run only its first period.
    """
    keep = documents.columns if keep is None else keep
    added = {runs: T.ArrayType(RUN), collapsed: T.StringType()}
    return map_rows(documents, partial(_find, keep=keep, runs_name=runs, text_name=collapsed), added, keep)


def run_summary(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest one, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is how often the longest run's period fits into it, in thousandths.
    """
    found = with_runs(documents.select("doc_id", "text"), keep=["doc_id"])
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    period = -F.col("longest.period")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        period.alias("period"), F.floor(F.col("longest.length") * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256"))
