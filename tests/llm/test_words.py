"""Coded words equal those of a regular expression, also in slices of larger arrays."""

from __future__ import annotations

import re

import pyarrow as pa

from hopgraph.llm.words import coded_words, slices


def test_words_of_slices():
    texts = ["École  Über\tA", None, "", " \x0b\x0c ", "a\x1cb\xa0c D", "ÇA VA à", "x" * 50, "É"] * 9
    array = pa.array(texts)
    for lower in (True, False):
        got = []
        for a, b in slices(array, 40):
            words = coded_words(array.slice(a, b - a), lower)
            names = words.vocabulary.to_pylist()
            got += [[names[c] for c in words.codes[i:j]] for i, j in zip(words.offsets, words.offsets[1:])]
        folded = ["".join(c.lower() if lower and c.isascii() else c for c in t or "") for t in texts]
        assert got == [re.findall(r"[^\x20\x09-\x0d]+", t) for t in folded]
