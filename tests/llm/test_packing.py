"""Pieces rebuild every document, and sequences are full and gapless."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from hopgraph.llm import bpe, packing


def test_pieces_rebuild_documents_and_fill_sequences(spark):
    words = "the cat sat on a mat and then it ran".split()
    texts = [" ".join(words[i % 7 : i % 10 + 1] * (i % 40)) for i in range(300)] + [None, "", "the " * 3000]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(5)
    library = Tokenizer.from_file(bpe.default_tokenizer())
    pieces = packing.pack(df, bpe.default_tokenizer(), length=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) > 0
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        own = sorted(by_doc[i], key=lambda p: p.start)
        assert [x for p in own for x in p.ids] == expected
        assert {p.doc_tokens for p in own} == {len(expected)}
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for k, own in by_sequence.items():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:j]) for j in range(len(own))]
        total = sum(p.length for p in own)
        assert total == 64 or k == len(by_sequence) - 1


def test_empty_table_and_repeated_keys(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(empty, bpe.default_tokenizer()).count() == 0
    twice = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    rows = packing.pack(twice, bpe.default_tokenizer()).collect()
    assert sorted((r.offset, r.length) for r in rows) == [(0, 3), (3, 3)]
