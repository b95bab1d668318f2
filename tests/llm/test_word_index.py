"""Phrases found through the word index equal those found by reading every document."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from hopgraph.llm import word_index

LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[str]:
    return LETTERS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_hits(text: str | None, items: list[tuple], length: int) -> tuple:
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        sought = plain_words(item_text)
        for k in range(max(1, len(sought) - length + 1) if sought else 0):
            phrase = sought[k : k + length]
            for at in range(len(words) - len(phrase) + 1):
                if words[at : at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit)


@pytest.mark.parametrize("blocks", [1, 3])
def test_contamination_of_random_texts(spark, monkeypatch, blocks):
    """Made-up words in few spellings, so that phrases repeat, overlap and nearly match."""
    monkeypatch.setattr(word_index, "BYTES_PER_SEGMENT", 400)
    monkeypatch.setattr(word_index, "STARTS_AT_ONCE", 30)
    draw = random.Random(11)

    def text(n: int) -> str:
        return "".join(draw.choice(["an", "An", "tré", "x9", "The"]) + draw.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    items = [(i, text(draw.randrange(1, 9))) for i in range(25)] + [(30, None), (31, " ..."), (32, "an"), (32, "tré tré an x9")]
    monkeypatch.setattr(word_index, "PHRASES_PER_BLOCK", 200 // blocks)
    texts = [text(draw.randrange(60)) for _ in range(80)] + [None, "", "?!", items[3][1], "ÀN an"]
    docs = [(i % 83, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(docs, "doc_id long, text string, words string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(tuple(r) for r in word_index.contamination(df, benchmark, length=4).collect())
    assert got == sorted((i, *plain_hits(t, items, 4)) for i, t, _ in docs)
    assert any(r[-1] for r in got) and not all(r[-1] for r in got)


def test_places_of_phrases(spark):
    docs = spark.createDataFrame([(1, "a b c d a b c"), (2, "b c"), (3, "d a")], "doc_id long, text string").coalesce(1)
    index = word_index.index_words(docs)
    phrases = spark.createDataFrame([(5, ["a", "b"]), (5, ["b", "c"]), (6, ["c", "b"]), (7, [])], "item_id long, words array<string>")
    got = sorted((r.row, r.item_id, r.start, r.length) for r in word_index.find_phrases(index, phrases).collect())
    assert got == [(0, 5, 0, 3), (0, 5, 4, 3), (1, 5, 0, 2)]


def test_words_near_each_other_in_any_order(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choice("abcdef") for _ in range(draw.randrange(25))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    sought = [(1, ["a", "b", "c"]), (2, ["f", "f"]), (3, ["e", "z"])]
    index = word_index.index_words(docs)
    found = word_index.find_phrases(index, spark.createDataFrame(sought, "item_id long, words array<string>"), word_index.near_places(5))
    covered = {}
    for r in found.collect():
        covered.setdefault((r.row, r.item_id), set()).update(range(r.start, r.start + r.length))
    want = {}
    for row, text in enumerate(texts):
        words = text.split()
        for item, phrase in sought:
            for a in range(len(words)):
                for b in range(a + 1, min(a + 5, len(words)) + 1):
                    inside = set(words[a:b])
                    if set(phrase) <= inside and not set(phrase) <= set(words[a + 1 : b]) and not set(phrase) <= set(words[a : b - 1]):
                        want.setdefault((row, item), set()).update(range(a, b))
    assert covered == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert word_index.contamination(docs.limit(0), items).count() == 0
    assert [r.contaminated for r in word_index.contamination(docs, items.limit(0)).collect()] == [False]
