"""Runs of repeated words against brute force."""

import hashlib
import random
import re

import numpy as np

from ledgerline.llm.periodic_runs import find_runs, run_summary, with_runs


def _brute(words):
    """Every maximal stretch by trying each period; the smallest period of a stretch counts."""
    smallest = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(12, 2 * period):
                smallest.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, period, end) for (start, end), period in smallest.items())


def _found(words):
    return [(start, period, end) for start, end, period in find_runs(np.array(words, np.uint64)).tolist()]


def _sequences(seed):
    rng = random.Random(seed)
    yield []
    yield [1]
    for letters in (1, 2, 3, 30):
        for n in (11, 12, 40, 150, 400):
            yield [rng.randrange(letters) for _ in range(n)]
    a, b = [0], [0, 1]  # Fibonacci words are full of runs
    while len(b) < 500:
        a, b = b, b + a
    yield b
    for _ in range(150):
        parts = []
        while len(parts) < 300:
            root = [rng.randrange(rng.choice([2, 4, 100])) for _ in range(rng.randrange(1, 12))]
            unit = (root * rng.randrange(1, 14))[: rng.randrange(1, 90)] + [rng.randrange(3)] * rng.randrange(3)
            parts += (unit * rng.randrange(1, 4))[: rng.randrange(1, 200)]
        yield parts


def test_runs_equal_brute_force():
    for words in _sequences(3):
        assert _found(words) == _brute(words), words


def test_two_halves_that_are_periodic_themselves():
    """Both halves repeat at a short period, but out of step with each other."""
    for root, repeats, rest in [([1, 2], 30, [1]), ([1], 40, [2]), ([1, 2, 3], 25, [1, 2]), ([1, 2, 1, 3], 40, [1]), ([1], 13, [])]:
        half = root * repeats + rest
        for words in (half * 2, half * 3, half + half[: len(half) // 2], half * 2 + [9] + half * 2):
            assert _found(words) == _brute(words)


def test_a_very_long_repetition_is_quick():
    assert _found([7] * 300_000) == [(0, 1, 300_000)]
    loop = list(range(1000))
    assert _found(loop * 200) == [(0, 1000, 200_000)]


def _summary(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = _brute(words)
    dropped = {i for start, period, end in runs for i in range(start + period, end)}
    longest = min(((start - end, start, period) for start, period, end in runs), default=None)
    lines = "".join(f"{start},{end - start},{period}\n" for start, period, end in runs)
    kept = " ".join(word for i, word in enumerate(words) if i not in dropped)
    length = -longest[0] if longest else None
    return (doc_id, len(runs), longest and longest[1], length, longest and longest[2], length and 1000 * length // longest[2],
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())


def test_summary_of_texts_with_odd_rows(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "one", "Buy now! " * 40, "x " * 5000, "é ü ß\n" * 9, "a b " * 20 + "c  d\t" * 15]
    texts += [" ".join(rng.choice(["yes", "no", "Yes", "maybe"]) for _ in range(200)) for _ in range(30)]
    rows = [(i if i != 5 else None, text, "own") for i, text in enumerate(texts)] + [(4, texts[4], "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs_sha256 string")
    assert sorted(map(str, map(tuple, run_summary(docs).collect()))) == sorted(str(_summary(i, text)) for i, text, _ in rows)
    assert run_summary(docs.where("false")).count() == 0
    collapsed = {r.doc_id: r.collapsed for r in with_runs(docs).where("doc_id < 5").collect()}
    assert collapsed == {0: None, 1: "", 2: "", 3: "one", 4: "Buy now!"}
