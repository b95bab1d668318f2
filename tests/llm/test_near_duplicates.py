"""Groups of near duplicates equal those of comparing all pairs."""

from __future__ import annotations

import random
import re

import pytest

from hopgraph.llm import near_duplicates


def all_pairs(docs: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in docs.items():
        own = re.findall(r"[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        windows = {tuple(own[k : k + words]) for k in range(max(1, len(own) - words + 1))}
        sets[i] = windows if own else set()
    group = {i: i for i in docs}

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(docs)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {i: (len(sets[i]), top(i)) for i in docs}


def made_documents() -> dict[int, str | None]:
    """Made up for the test: families of near copies, shared passages, exact copies and odd texts."""
    draw = random.Random(7)
    pool = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(3000)]
    passage = draw.choices(pool, k=60)
    texts: list[str | None] = [None, "", " \n", "One", "one", "two words", "Two  words", "a b c d", "a b c"]
    for _ in range(12):
        base = draw.choices(pool, k=draw.randint(20, 160))
        for _ in range(draw.randint(1, 30)):
            copy = list(base)
            for _ in range(draw.randint(0, 5)):
                copy[draw.randrange(len(copy))] = draw.choice(pool)
            texts.append(" ".join(copy))
    texts += [" ".join(draw.choices(pool, k=draw.randint(10, 90)) + passage) for _ in range(80)]
    texts += [texts[20]] * 40
    order = list(range(len(texts)))
    draw.shuffle(order)
    return {5 * i + 1: texts[k] for i, k in enumerate(order)}


@pytest.mark.parametrize(("words", "percent", "block"), [(4, 85, 1_500_000), (5, 80, 1_500_000), (4, 85, 700)])
def test_same_groups_as_all_pairs(spark, words, percent, block):
    docs = made_documents()
    df = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, digest string")
    got = near_duplicates.near_duplicate_groups(df, words, percent, block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == all_pairs(docs, words, percent)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (7, "A b c"), (7, "A b c"), (None, None), (None, "alone")]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [
        (0, 0, 0), (0, 1, 0), (0, 1, 7), (7, 1, 7), (7, 1, 7)
    ]


@pytest.mark.parametrize("filter_bits", [2**9, 2**27])
def test_only_the_texts_asked_for_are_read(spark, filter_bits):
    """However full the bitmap is, the rows are those of an exact join."""
    rows = [(i, f"text {i}") for i in range(3000)] + [(7, "again"), (None, "no id")]
    ids = [(i,) for i in range(0, 4000, 7)] + [(7,), (None,)]
    docs, asked = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(ids, "doc_id long")
    found = near_duplicates.texts_of(docs, asked, filter_bits).collect()
    assert sorted(map(tuple, found)) == sorted(r for r in rows if r[0] is not None and r[0] % 7 == 0)


def test_a_token_in_every_set_over_many_batches(spark):
    """Made-up probes: token 1 is in all sets, token 2 in copies of one set, and the others in two sets each."""
    count = 500
    rows = [(i, 100, i, 0, [1, 1000 + i // 2], []) for i in range(count)]
    rows += [(count + i, 100, -5, 0, [2], [1]) for i in range(count)]
    schema = "doc_id long, n_shingles long, digest long, credit long, asked array<long>, told array<long>"
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        found = near_duplicates.promising(spark.createDataFrame(rows, schema), 98).collect()
    finally:
        spark.conf.set(size, before)
    # At 98 percent a set of 100 needs 8 credits; with 12 tokens, one is enough.
    assert found == []
    few = [(i, 12, d, c, a, t) for i, _, d, c, a, t in rows]
    spark.conf.set(size, "7")
    try:
        found = near_duplicates.promising(spark.createDataFrame(few, schema), 98).collect()
    finally:
        spark.conf.set(size, before)
    assert {r.digest for r in found} == set(range(count))
