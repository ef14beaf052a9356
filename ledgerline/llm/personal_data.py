"""Finding and masking personal data.

Patterns find what has a fixed form: e-mail and IP addresses, card numbers and
international phone numbers. A linear-chain conditional random field adds what
has none, such as national phone numbers and identity numbers: its features are
the shapes of a word and its neighbours, its weights come from the small labelled
table below, and Viterbi decodes many word runs at once. What it adds never
replaces or overlaps a pattern's find.

Digit groups with the separators between them are words of their own, also in text
without spaces. The field looks at runs of such words; all others are outside of
any number by definition, and most texts have none.

Defined results: a null or empty text has no finds. Positions count code points,
the end is exclusive. Texts of any length are searched whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.frames import map_rows, with_columns

KINDS = ("email", "ip", "card", "phone", "identity")

#: Made-up examples; a span is written [kind text].
LABELLED = """
call me at [phone 555-201-7788] after six
my number is [phone (212) 555-0143] thanks
phone: [phone 020 7946 0958] or write
tel. [phone 555.867.5309] ext 12
reach the office on [phone 0171 555 0123] today
fax [phone 030-5550-1234] attached
mobile [phone 07700 900123] evenings only
ring [phone (030) 555 01 99] please
her social security number [identity 078-05-1120] was used
ssn [identity 219-09-9999] on file
identity no. [identity 457-55-5462] confirmed
tax id [identity 123-45-6789] applies
the 2 teams met on 2024-05-17 at noon
version 2.0 of the licence from 2004
order 12345678 shipped in 3 boxes
a total of 1,250.00 paid on 12/04/2023
between 1914-1918 about 9 million men
page 12 of 340 in chapter 7
room 101 seats 25 people
born in 1987 and 35 years old
part no. 7781-22 costs 19.99
see section 3.2.1 and figure 4
it took 10-12 minutes at 180 degrees
4 5 6 7 8 9
key = "44a0f5b6efd1d1e3" expires in 30 days
the score was 3-2 and then 4-1
from 9:30 to 17:45 on 3 May 2021
build 20240517-1203 passed 4412 tests
isbn 978-3-16-148410-0 second edition
1st 2nd and 3rd place
9597024294303453 is a serial number
item 4111-22-33 weighs 2kg
{"id":20417,"phone":"[phone 555-201-7788]","size":12}
{"name":"x","ssn":"[identity 078-05-1120]","since":"2019-04-30"}
17,smith,[phone (212)555-0143],2021-03-09,4.50
8812,jones,[identity 219-09-9999],1999-12-31,12
请致电[phone 030-5550-1234]联系我们
電話は[phone 020-7946-0958]です
{"at":"2024-05-17T10:22:31","took":1250,"build":20240517}
550e8400-e29b-41d4-a716-446655440000 is a key
于2024-05-17发布第12版共340页
"""

#: An address from its "@" on, and what may stand before that.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: A long number is looked at once, from its first digit.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
#: A number, perhaps with its first group in parentheses, or what stands between numbers and spaces.
_WORD = re.compile(r"\([0-9]++\)(?:[-./]?[0-9]++)*+|[0-9]++(?:[-./:][0-9]++)*+|[^\s0-9(]++|\(")
_LAST_NAME = re.compile(r"[^\W\d_]+(?=[\W\d_]*\Z)")

#: Buckets of the hashed features.
FEATURES = 4096
TAGS = ("outside", *(f"{part} {kind}" for kind in ("phone", "identity") for part in ("begin", "inside")))


class Span(NamedTuple):
    """A find: its first character, its place in KINDS, and its end."""

    start: int
    kind: int
    end: int


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses; a name reaches left from its "@", but not into the address before."""
    free = 0
    for domain in DOMAIN.finditer(text):
        start = domain.start()
        while start > free and text[start - 1] in NAME_CHARS:
            start -= 1
        if start < domain.start():
            free = domain.end()
            yield Span(start, 0, free)


def fixed_forms(text: str) -> list[Span]:
    """What the patterns find, in order."""
    found = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        found += [Span(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(part.lstrip("0")[:4] or 0) <= 255 for part in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append(Span(m.start(), 2, m.end()))
        if "+" in text:
            found += [Span(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def _shape(word: str) -> str:
    return "".join("d" if c in "0123456789" else "x" if c.isalpha() else c for c in word[:24].strip(".,;:!?\"'*%&$#|"))


def _features(words: list[str], at: int) -> list[int]:
    """Hashed shapes of a word and its neighbours, and the word before."""
    shape = [_shape(words[i]) if 0 <= i < len(words) else "" for i in (at - 1, at, at + 1)]
    before = words[at - 1].lower() if at else ""
    if name := _LAST_NAME.search(before):
        before = name[0]
    named = (f"is {shape[1]}", f"before {before if not _DIGIT.search(before) else shape[0]}", f"next {shape[2] if 'd' in shape[2] else ''}",
             f"pair {shape[0] if 'd' in shape[0] else ''} {shape[1]}")
    return [crc32(name.encode()) % FEATURES for name in named]


class WordRun(NamedTuple):
    """Neighbouring words with digits: where each begins and ends, and its features."""

    spans: list[tuple[int, int]]
    features: list[list[int]]


def word_runs(text: str) -> list[WordRun]:
    """The runs of words that hold a digit."""
    if not _DIGIT.search(text):
        return []
    places = [m.span() for m in _WORD.finditer(text)]
    numeric = [i for i, (a, b) in enumerate(places) if _DIGIT.search(text, a, b)]
    runs: list[WordRun] = []
    for n, i in enumerate(numeric):
        if not n or numeric[n - 1] != i - 1:
            runs.append(WordRun([], []))
        # Of the word before, the end is what stands next to the number.
        words = [text[max(a, b - 40) : b] if at < i else text[a : min(b, a + 40)] for at, (a, b) in enumerate(places[max(0, i - 1) : i + 2], max(0, i - 1))]
        runs[-1].spans.append(places[i])
        runs[-1].features.append(_features(words, min(i, 1)))
    return runs


class ConditionalRandomField:
    """Weights of a linear chain over TAGS."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray) -> None:
        self.weights, self.moves = weights, moves

    @staticmethod
    def _pad(runs: list[list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
        longest = max(map(len, runs))
        inside = np.arange(longest) < np.array([len(run) for run in runs])[:, None]
        features = np.zeros((len(runs), longest, len(runs[0][0])), np.int64)
        features[inside] = np.concatenate([np.array(run) for run in runs])
        return features, inside

    @classmethod
    def train(cls, runs: list[list[list[int]]], tags: list[list[int]], steps: int = 300, rate: float = 0.3, decay: float = 0.002) -> ConditionalRandomField:
        """Maximise the regularised likelihood by gradient ascent."""
        features, inside = cls._pad(runs)
        n, length, _ = features.shape
        k = len(TAGS)
        gold = np.zeros((n, length, k))
        gold[inside, np.concatenate([np.array(t) for t in tags])] = 1
        both = (inside[:, 1:] & inside[:, :-1])[..., None, None]
        gold_moves = (gold[:, :-1, :, None] * gold[:, 1:, None, :] * both).sum((0, 1))
        weights, moves = np.zeros((FEATURES, k)), np.zeros((k, k))
        for _ in range(steps):
            scores = weights[features].sum(axis=2)
            forward, backward = np.zeros_like(scores), np.zeros_like(scores)
            forward[:, 0] = scores[:, 0]
            for t in range(1, length):
                step = np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1) + scores[:, t]
                forward[:, t] = np.where(inside[:, t, None], step, forward[:, t - 1])
            for t in range(length - 2, -1, -1):
                step = np.logaddexp.reduce(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
                backward[:, t] = np.where(inside[:, t + 1, None], step, 0.0)
            total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
            expected = np.exp(forward + backward - total) * inside[..., None]
            pairs = np.exp(forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None, :] - total[..., None]) * both
            slope = np.zeros_like(weights)
            np.add.at(slope, features, np.broadcast_to((gold - expected)[:, :, None, :], (*features.shape, k)))
            weights += rate * (slope - decay * weights)
            moves += rate * (gold_moves - pairs.sum((0, 1)) - decay * moves) / 4
        return cls(weights, moves)

    def decode(self, runs: list[list[list[int]]]) -> list[np.ndarray]:
        """The best tags of each run, by Viterbi over runs of similar length at once."""
        best: list[np.ndarray] = [np.empty(0, np.int64)] * len(runs)
        classes: dict[int, list[int]] = {}
        for i, run in enumerate(runs):
            classes.setdefault(len(run).bit_length(), []).append(i)
        for members in classes.values():
            features, inside = self._pad([runs[i] for i in members])
            scores = self.weights[features].sum(axis=2)
            value, back = scores[:, 0], []
            for t in range(1, scores.shape[1]):
                options = value[:, :, None] + self.moves
                back.append(np.where(inside[:, t, None], options.argmax(axis=1), np.arange(len(TAGS))))
                value = np.where(inside[:, t, None], options.max(axis=1) + scores[:, t], value)
            tag = value.argmax(axis=1)
            path = [tag]
            for pointers in reversed(back):
                tag = pointers[np.arange(len(tag)), tag]
                path.append(tag)
            tags = np.stack(path[::-1], axis=1)
            for i, row in zip(members, tags):
                best[i] = row[: len(runs[i])]
        return best


@lru_cache(maxsize=1)
def trained_field() -> ConditionalRandomField:
    """The field trained on the labelled table."""
    runs, tags = [], []
    for line in LABELLED.strip().splitlines():
        text, marked = "", []
        for part in re.split(r"(\[\w+ [^\]]+\])", line):
            if part.startswith("["):
                kind, part = part[1:-1].split(" ", 1)
                marked.append((len(text), len(text) + len(part), kind))
            text += part
        for run in word_runs(text):
            runs.append(run.features)
            tags.append([next((TAGS.index(f"{'begin' if a == start else 'inside'} {kind}") for start, end, kind in marked if start <= a < end), 0) for a, _ in run.spans])
    return ConditionalRandomField.train(runs, tags)


def _spans_of(text: str, run: WordRun, tags: np.ndarray) -> Iterator[Span]:
    """The spans that a run's tags describe, without punctuation around them."""
    for i, tag in enumerate(tags):
        if tag == 0 or (TAGS[tag].startswith("inside") and i and tags[i - 1]):
            continue
        last = i
        while last + 1 < len(tags) and TAGS[tags[last + 1]].startswith("inside"):
            last += 1
        start, end = run.spans[i][0], run.spans[last][1]
        digits = [m.start() for m in _DIGIT.finditer(text, start, end)]
        start, end = digits[0] - (text[digits[0] - 1 : digits[0]] == "(" and digits[0] > start), digits[-1] + 1
        if 7 <= len(digits) <= 15:
            yield Span(start, KINDS.index(TAGS[tag].split()[1]), end)


def find_all(texts: list[str], field: ConditionalRandomField) -> list[tuple[list[Span], list[Span]]]:
    """For each text, what the patterns find and that together with what the field adds."""
    runs = [(i, run) for i, text in enumerate(texts) for run in word_runs(text)]
    added: dict[int, list[Span]] = {}
    for (i, run), tags in zip(runs, field.decode([run.features for _, run in runs]) if runs else ()):
        if tags.any():
            added.setdefault(i, []).extend(_spans_of(texts[i], run, tags))
    result = []
    for i, text in enumerate(texts):
        base = fixed_forms(text)
        more = [span for span in added.get(i, ()) if all(span.end <= b.start or b.end <= span.start for b in base)]
        result.append((base, sorted(base + more)))
    return result


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    for batch in batches:
        for first in range(0, len(batch), 1000):
            rows = batch.slice(first, 1000)
            yield rows, rows.column(rows.schema.get_field_index("text")).to_pylist()


def _report(batches: Iterable[pa.RecordBatch], field: ConditionalRandomField, keep: list[str]) -> Iterator[pa.RecordBatch]:
    for rows, texts in _texts(batches):
        found = find_all([text or "" for text in texts], field)
        counts = {f"n_{name}": pa.array([sum(span.kind == kind for span in base) for base, _ in found], pa.int64()) for kind, name in enumerate(KINDS[:4])}
        yield with_columns(rows, keep, counts | {
            "base_sha256": pa.array([hashlib.sha256(_written(base).encode()).hexdigest() for base, _ in found], pa.string()),
            "spans": pa.array([_written(spans) for _, spans in found], pa.string())})


def _mask(batches: Iterable[pa.RecordBatch], field: ConditionalRandomField, keep: list[str]) -> Iterator[pa.RecordBatch]:
    for rows, texts in _texts(batches):
        for i, (_, spans) in enumerate(find_all([text or "" for text in texts], field)):
            text, at, parts = texts[i], 0, []
            for start, kind, end in spans:
                if end > at:  # a find inside an earlier one is masked with it
                    parts += [text[at:start], f"<{KINDS[kind]}>"]
                    at = end
            if parts:
                texts[i] = "".join([*parts, text[at:]])
        where = rows.schema.get_field_index("text")
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if i == where else column for i, column in enumerate(rows.columns)], names=keep)


def find_personal_data(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep``, counts of the fixed forms, a digest of them, and all finds."""
    added = {f"n_{name}": T.LongType() for name in KINDS[:4]} | {"base_sha256": T.StringType(), "spans": T.StringType()}
    return map_rows(documents, partial(_report, field=trained_field(), keep=keep), added, keep)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Replace every find by its kind, as in ``<email>``; ``n_chars``, if there, follows the text."""
    masked = map_rows(documents, partial(_mask, field=trained_field(), keep=documents.columns), {})
    if "n_chars" not in documents.columns:
        return masked
    kind = documents.schema["n_chars"].dataType
    return masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast(kind), F.col("n_chars")))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"), ["doc_id"])
