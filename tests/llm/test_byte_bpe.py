"""Encoding by ranks against the tiktoken library, and back."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from ledgerline.llm import byte_bpe
from ledgerline.llm.vocabulary import PRETOKENS

PARTS = [" ", "  ", "\n", "\t", "\x1c", "\x85", "a", "the", "The", "'s", "'re", "'l", "'", "é", "ß", "中", "12", "½", "!", "--", " ", "　", "😀",
         "<|endoftext|>", "hyper", "tokeniz", "aaaa", "\0"]


def _library(ranks: bytes):
    ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=PRETOKENS, mergeable_ranks=ids, special_tokens={})


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    mixed = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(15))) for _ in range(3000)]
    letters = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(900))
    return [None, "", "a" * 4001, " " * 700 + "x", "-" * 2500, "ab" * 1500, letters, "word " * 5000, *mixed]


@pytest.mark.parametrize("file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_encoding_equals_the_library_and_decodes_back(spark, texts, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    library = _library(byte_bpe.ranks_text(path))
    docs = spark.createDataFrame([(i, text, "kept") for i, text in enumerate(texts)], "doc_id int, text string, tokens_ string")
    rows = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(docs, path).drop("text"), path).collect()}
    assert [rows[i].tokens for i in range(len(texts))] == [library.encode_ordinary(text or "") for text in texts]
    assert [rows[i].text for i in range(len(texts))] == [text or "" for text in texts]
    assert byte_bpe.encode(docs.where("false"), path).count() == 0


def test_a_token_may_outrank_its_own_parts():
    """Made-up ranks in which contracting one pair gives rise to a pair of lower rank."""
    tokens = [*(bytes([b]) for b in range(256)), b"xab", b"ab", b"xa", b"abab", b"bx"]
    ranks = b"\n".join(base64.b64encode(token) + b" %d" % i for i, token in enumerate(tokens))
    rng = random.Random(4)
    texts = ["".join(rng.choice("abx") for _ in range(n)) for n in [*range(1, 60), 150, 301, 700]]
    assert [ids.tolist() for ids in byte_bpe.RankCodec(ranks).encode(texts)] == [_library(ranks).encode_ordinary(text) for text in texts]


def test_long_texts_and_forgotten_words_change_nothing(monkeypatch):
    rng = random.Random(9)
    texts = [" ".join(rng.choice(["stone", "Wäs", "qwv", "1", "?!"]) + " " * rng.randrange(3) for _ in range(400)) for _ in range(5)]
    codec = byte_bpe.RankCodec(byte_bpe.ranks_text())
    whole = codec.encode(texts)
    for name, value in {"REMEMBERED": 3, "BLOCK_CHARS": 50, "QUERY_BYTES": 10, "GROUP_TOKENS": 7, "QUERY_TOKENS": 20}.items():
        monkeypatch.setattr(byte_bpe, name, value)
    again = byte_bpe.RankCodec(byte_bpe.ranks_text())
    assert all(np.array_equal(a, b) for a, b in zip(whole, again.encode(texts), strict=True))
    assert again.decode(whole) == [text.encode() for text in texts]


def test_digests_of_stored_documents(spark, tmp_path):
    texts = ["", None, "Some words, some 123 numbers", "naïve 中文"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    library = _library(byte_bpe.ranks_text())
    for row in byte_bpe.token_digests(spark, str(tmp_path)).collect():
        ids = library.encode_ordinary(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
