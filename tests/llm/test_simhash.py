"""Fingerprint search against brute force, and comparing the texts of a row."""

from __future__ import annotations

import random

from hopgraph.llm import simhash


def test_search_finds_all_pairs_in_the_radius(spark):
    draw = random.Random(2)
    bases = [draw.getrandbits(64) for _ in range(40)]
    values = {b ^ sum(1 << i for i in draw.sample(range(64), draw.randint(0, 4))) for b in bases for _ in range(12)}
    hexes = [f"{v:016x}" for v in sorted(values)]
    df = spark.createDataFrame([(h,) for h in [*hexes, *hexes[:9], None]], "fingerprint string")
    for radius in (1, 3):
        expected = {
            (a, b, (int(a, 16) ^ int(b, 16)).bit_count())
            for a in hexes for b in hexes if a < b and (int(a, 16) ^ int(b, 16)).bit_count() <= radius
        }
        assert {tuple(r) for r in simhash.near_fingerprints(df, radius, 64).collect()} == expected


def test_search_takes_the_fingerprints_of_documents(spark):
    words = [f"word{i}" for i in range(4000)]
    texts = [" ".join(words), " ".join([*words[:-1], "other"]), " ".join(reversed(words)), " ".join(words)]
    prints = simhash.fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: r.fingerprint for r in prints.collect()}

    def distance(a: int, b: int) -> int:
        return (int(found[a], 16) ^ int(found[b], 16)).bit_count()

    assert found[0] == found[3] and 0 < distance(0, 1) < 40 < distance(0, 2)
    near = {frozenset((r.a, r.b)): r.distance for r in simhash.near_fingerprints(prints, distance(0, 1)).collect()}
    assert near == {frozenset((found[0], found[1])): distance(0, 1)}


def test_default_search_finds_lightly_edited_texts(spark):
    draw = random.Random(5)
    pool = ["".join(draw.choices("abcdefghi", k=draw.randint(2, 9))) for _ in range(3000)]
    texts = []
    for _ in range(100):
        words = draw.choices(pool, k=300)
        edited = list(words)
        edited[draw.randrange(300)] = "replaced"
        texts += [" ".join(words), " ".join(edited)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for bits in (64, 256):
        prints = simhash.fingerprints(df, bits).cache()
        of = {r.doc_id: r.fingerprint for r in prints.collect()}
        near = {frozenset((r.a, r.b)) for r in simhash.near_fingerprints(prints, bits=bits).collect()}
        found = [of[i] == of[i + 1] or frozenset((of[i], of[i + 1])) in near for i in range(0, 200, 2)]
        assert sum(found) >= 97
        assert len(near) <= 100


def test_comparing_texts_of_one_row(spark):
    rows = [(1, "a b c d e f", "a b c d e g", None), (2, None, "", "x y"), (None, "x y", "x y", "X  y")]
    got = simhash.compare_texts(spark.createDataFrame(rows, "k long, text string, other string, third string"), ["other", "third"]).collect()
    assert [r.k for r in got] == [1, 2, None]
    assert got[0].near_other < 1 and got[1].near_other == 1 and got[2].near_other == got[2].near_third == 1
    assert got[1].third_fingerprint == got[2].fingerprint and set(got[0].third_fingerprint) == {"0"}
