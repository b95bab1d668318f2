"""Codes of vectors equal a comparison of every part with every entry."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from hopgraph.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    cut = vectors.reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distances = ((cut[:, :, None] - books[None]) ** 2).sum(3)
        nearest = distances.argmin(2)
        if step == rounds:
            return nearest, distances.min(2).sum(1), books
        for p in range(parts):
            for e in range(books.shape[1]):
                own = cut[nearest[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(0) // len(own)


def test_codes_errors_and_codebooks(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "LEAVES_PER_SUBTREE", 5)
    monkeypatch.setattr(vector_codes, "VECTORS_PER_TRIE", 100)
    draw = np.random.default_rng(3)
    vectors = np.round(draw.normal(0, 0.03, (400, 12)), 2).astype(np.float32)  # many parts repeat
    vectors[50:90] = vectors[7]
    labels = [None if i % 5 == 0 else i % 3 for i in range(400)]
    rows = [(i, vectors[i].tolist(), labels[i], "x") for i in range(400)]
    odd = [(-3, None, 1, "x"), (-2, [0.5] * 11 + [None], 1, "x"), (-1, [float("nan")] * 12, 1, "x"),
           (-4, [float("-inf")] * 12, None, "x"), (-5, [], 1, "x")]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    got = {r.vec_id: r for r in vector_codes.compress_vectors(df, parts=4, entries=10, rounds=2).collect()}
    whole = np.floor(vectors.astype(float) * 256).astype(np.int64)
    nearest, error, books = plain_codes(whole, 4, 10, 2)
    assert sorted(got) == list(range(400))
    assert [got[i].code for i in range(400)] == ["".join(f"{e:02x}" for e in row) for row in nearest]
    assert [got[i].error for i in range(400)] == error.tolist()
    for label in (None, 0, 1, 2):
        own = [i for i in range(400) if labels[i] == label]
        assert {got[i].label_error for i in own} == {int(error[own].sum())}
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in got.values()} == {digest}


def test_decoding_gives_the_entries_named(spark):
    books = np.arange(24).reshape(2, 4, 3)
    codes = spark.createDataFrame([("0203",), ("0000",)], "code string")
    assert [r.vector for r in vector_codes.decode(codes, books).collect()] == [[6, 7, 8, 21, 22, 23], [0, 1, 2, 12, 13, 14]]


def test_few_repeated_and_no_vectors(spark):
    row = (None, [1.0] * 16, None, "x")
    got = vector_codes.compress_vectors(spark.createDataFrame([row, row], SCHEMA)).collect()
    assert [(r.code, r.error, r.label_error) for r in got] == [("00" * 16, 0, 0)] * 2
    assert vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vectors_of_other_lengths_are_refused(spark):
    df = spark.createDataFrame([(1, [1.0] * 16, 0, ""), (2, [1.0] * 32, 0, "")], SCHEMA)
    with pytest.raises(Exception, match="all vectors must have 16 components"):
        vector_codes.compress_vectors(df).collect()
