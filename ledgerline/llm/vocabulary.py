"""A byte-level BPE vocabulary and the rule for which tokens may stand side by side.

BPE merges the pair of lowest rank first. A sequence of tokens is what BPE makes
of their joined bytes exactly when each pair of neighbours is *compatible*: no
merge across the border fires before the merges inside the two tokens have used
up its parts. Both the encoder and the token counter rest on that rule.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import regex

#: The split into pretokens that byte-level BPE applies before merging.
PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pairs of tokens remembered per Python process.
REMEMBERED_PAIRS = 300_000


def spelled_out(pattern: str) -> str:
    """The pattern with its Unicode classes written as ranges below U+10000.

    The standard library's engine has no such classes but is several times
    faster than one that has; texts with higher code points need the latter.
    """
    plane = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        runs = regex.findall(name + "+", plane)
        ranges = "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in runs)
        # Inside a class the ranges stand alone, elsewhere they need brackets.
        pattern = regex.sub(r"(?<=\[\^[^\]]*)" + regex.escape(name), lambda _: ranges, pattern)
        pattern = pattern.replace(name, f"[{ranges}]")
    return pattern.replace(r"\S", f"[^{ranges}]")


def _printable_bytes() -> dict[str, int]:
    """Vocabulary files write each byte as a visible character; this maps it back."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merge ranks and special tokens of a tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        to_byte = _printable_bytes()
        file = json.loads(tokenizer_json)
        model = file["model"]
        self.special = {token["content"]: token["id"] for token in file["added_tokens"]}
        self.ids = {bytes(to_byte[c] for c in text): i for text, i in model["vocab"].items() if text not in self.special}
        self.bytes = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in self.ids.items():
            self.bytes[i] = token
        for text, i in self.special.items():
            self.bytes[i] = text.encode()
        self._rank: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (bytes(to_byte[c] for c in part) for part in (pair.split(" ") if isinstance(pair, str) else pair))
            ids = self.ids[left], self.ids[right]
            self._rank[ids] = rank
            self._parts.setdefault(self.ids[left + right], (*ids, rank))
        self._border = lru_cache(maxsize=None)(self._border_parts)  # two entries per token at most
        self.compatible = _PairTable(self.is_compatible)

    def _border_parts(self, token: int, side: int) -> list[tuple[int, int, float]]:
        """The parts that stand at a token's border while it is merged: id, made at, used up at."""
        parts, used = [], float("inf")
        while token in self._parts:
            left, right, rank = self._parts[token]
            parts.append((token, rank, used))
            token, used = (left, right)[side], rank
        return [*parts, (token, -1, used)]

    def is_compatible(self, first: int, second: int) -> bool:
        """Whether BPE leaves ``first`` followed by ``second`` as these two tokens."""
        return not any(
            # Of merges of equal rank the leftmost comes first.
            made_a < rank < used_a and made_b < rank <= used_b
            for a, made_a, used_a in self._border(first, 1)
            for b, made_b, used_b in self._border(second, 0)
            if (rank := self._rank.get((a, b))) is not None
        )


class _PairTable(dict):
    """Compatible pairs of tokens, worked out when first asked for; -1 stands for a pretoken's start."""

    def __init__(self, is_compatible: Callable[[int, int], bool]) -> None:
        self._is_compatible = is_compatible

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        known = self[pair] = pair[0] < 0 or self._is_compatible(*pair)
        return known


@lru_cache(maxsize=2)
def load_vocabulary(tokenizer_json: str) -> Vocabulary:
    """The vocabulary of a tokenizer file's text, built once per process."""
    return Vocabulary(tokenizer_json)


def tokenizer_text(path: str | None = None) -> str:
    """The text of a tokenizer file, read where the job starts.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
