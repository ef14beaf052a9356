"""Encoding, decoding and counting against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from ledgerline.llm.bpe import decode, encode
from ledgerline.llm.token_counts import count_tokens

PARTS = [" ", "  ", "\n", "\t", "a", "the", "The", "'s", "'re", "'l", "'", "é", "ß", "中", "12", "½", "!", "--", " ", "　", "😀",
         "<|endoftext|>", "hyper", "tokeniz", "aaaa"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    mixed = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(15))) for _ in range(3000)]
    return [None, "", "a" * 4000, " " * 700 + "x", "-" * 2500, "ab" * 3000, "word " * 5000, *mixed]


@pytest.fixture(scope="module")
def expected(texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [library.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_encoding_equals_the_library_and_decodes_back(spark, texts, expected):
    docs = spark.createDataFrame([(i, text, "kept") for i, text in enumerate(texts)], "doc_id int, text string, tokens_ string")
    encoded = encode(docs)
    rows = {r.doc_id: r for r in decode(encoded.drop("text")).collect()}
    assert [rows[i].tokens for i in range(len(texts))] == expected
    assert [rows[i].text for i in range(len(texts))] == [text or "" for text in texts]


def test_counts_equal_the_library(spark, texts, expected):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs).collect()} == {i: len(ids) for i, ids in enumerate(expected)}
    assert count_tokens(docs.where("false")).count() == 0
