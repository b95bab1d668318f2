"""Ids and decoded texts equal those of the tokenizers library."""

from __future__ import annotations

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from hopgraph.llm import bpe

# Made up for the test: letters with marks, special tokens, odd spaces, long runs.
PARTS = [*"abcdethzAZÉéÎσΣς'ßİ0١½ \n\t\r\x0b\x1c\x85\xa0 é.,!?#<|>"] + [
    "'s", "'ll", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "the", "日本", "😀", "aaa", "è",
]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    made = ["".join(draw.choices(PARTS, k=draw.randint(0, 40))) for _ in range(2000)]
    return [*made, "", None, "   ", "a" * 5000, "the cat " * 20000]


def test_ids_and_text_equal_the_library(spark, texts):
    library = Tokenizer.from_file(bpe.default_tokenizer())
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    coded = bpe.decode(bpe.encode(df, bpe.default_tokenizer()), bpe.default_tokenizer())
    got = {r.doc_id: r for r in coded.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_digests(spark):
    df = spark.createDataFrame([(1, "Hello there"), (None, None), (1, "Hello there")], "doc_id long, text string")
    rows = bpe.encoding_digests(df, bpe.default_tokenizer()).collect()
    library = Tokenizer.from_file(bpe.default_tokenizer())
    ids = library.encode("Hello there", add_special_tokens=False).ids
    expected = hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert sorted(r.n_tokens for r in rows) == [0, len(ids), len(ids)]
    assert [r.ids_sha256 for r in rows if r.doc_id] == [expected] * 2
    assert [r.decoded_sha256 for r in rows if r.doc_id is None] == [hashlib.sha256(b"").hexdigest()]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encoding_digests(df, bpe.default_tokenizer()).count() == 0
