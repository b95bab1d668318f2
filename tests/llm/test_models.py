"""Learned models: held-out accuracy, exact base figures, and odd tables."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from hopgraph.llm import language, language_model, quality, rules
from hopgraph.llm.storage import held_out
from hopgraph.llm.words import coded_words

SCHEMA = "doc_id long, text string, lang string, score double"


@pytest.fixture(scope="module")
def tables(spark):
    """Made up for the test: two languages of random syllables, a name in each text, and junk in every fifth."""
    draw = random.Random(11)
    syllables = {"aa": ["ka", "lo", "mi", "ru", "te"], "bb": ["sch", "ein", "ung", "ber", "zu"]}
    rows, labels = [], []
    for i in range(600):
        lang = draw.choice(["aa", "bb"])
        words = ["".join(draw.choices(syllables[lang], k=draw.randint(1, 3))) for _ in range(draw.randint(60, 120))]
        words.append("".join(draw.choices(syllables[lang], k=7)))
        if i % 5 == 0:
            words = [w + "###" for w in words]
        rows.append((i, " ".join(words), lang, 0.0))
        labels.append((i, int(i % 5 != 0)))
    odd = [(None, None, None, None), (700, "", "aa", 1.0), (701, None, "bb", 1.0), (702, "123 !!", None, 1.0)]
    odd += [(703, "KALO", "aa", 1.0)] * 2 + [(704, "ein " * 40_000, "bb", 1.0)]
    documents = spark.createDataFrame(rows + odd, SCHEMA).repartition(4).cache()
    return documents, spark.createDataFrame(labels + [(5, None), (None, 1), (3, 1)], "doc_id long, quality int")


def test_languages(spark, tables):
    documents, _ = tables
    got = language.predict_languages(documents).join(documents.select("doc_id", "lang"), "doc_id").collect()
    known = [r for r in got if r.doc_id < 600]
    assert sum(r.lang == r.lang_pred for r in known) > 0.99 * len(known)
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {700, 701, 702}
    assert all(0 <= r.score <= 1 for r in got)
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language.predict_languages(unlabelled).collect()} == {"und"}


def test_quality_scores(spark, tables):
    documents, labels = tables
    scored = quality.score_documents(documents, labels, held_out(F.col("doc_id"), 3, 1))
    assert scored.count() == documents.count()
    rows = [r for r in scored.collect() if r.held_out and r.doc_id < 600]
    assert sum(r.predicted == int(r.doc_id % 5 != 0) for r in rows) > 0.97 * len(rows)
    none = quality.score_documents(documents, labels.limit(0), held_out(F.col("doc_id"), 3, 1))
    assert {r.score for r in none.collect()} == {0.5}


def test_rules(spark, tables):
    documents, labels = tables
    got = {r.doc_id: r for r in rules.judge_documents(documents, labels).collect()}
    assert all(got[i].kept == (i % 5 != 0) for i in range(600) if not got[i].base_failed)
    assert got[704].base_failed and got[700].base_failed and got[701].n_words == 0
    assert all(r.kept for r in rules.judge_documents(documents, labels.limit(0)).collect() if not r.base_failed)


def test_text_statistics(spark):
    text = "a b c a b c\nx\n \nx\n#one | two\x0bthree a b c"
    row = rules.text_statistics(spark.createDataFrame([(1, text)], "doc_id long, text string"), ["doc_id"]).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (15, 24, 2, 1, 9)


def test_language_model_scores(spark, tables):
    documents, _ = tables
    got = language_model.score_texts(documents, held_out(F.col("doc_id"), 5, 1)).collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0d]+", (t or "").lower()), "\n"] for i, t in texts.items()}
    counts = Counter()
    for r in documents.collect():
        if r.doc_id is None or zlib.crc32(str(r.doc_id).encode()) % 5 != 1:
            counts.update(tokens[r.doc_id])
    total = sum(counts.values())
    assert len(got) == len(documents.collect())
    for r in got:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
    away = [r for r in got if r.held_out]
    assert sum(r.score for r in away) > sum(r.base_score for r in away)


def test_language_model_reads_words_in_context(spark):
    """Made up for the test: words that follow each other in a fixed order, and two texts of them held out."""
    ring = [f"w{i}" for i in range(50)]
    draw = random.Random(3)
    rows = []
    for i in range(200):
        start = draw.randrange(50)
        rows.append((i, " ".join(ring[(start + k) % 50] for k in range(40))))
    shuffled = rows[0][1].split()
    draw.shuffle(shuffled)
    rows += [(1000, rows[0][1]), (1001, " ".join(shuffled))]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in language_model.score_texts(df, F.col("doc_id") >= 1000).collect()}
    assert math.isclose(got[1000].base_score, got[1001].base_score)
    assert got[1000].score > got[1001].score + 20


def test_character_contexts_share_no_counts(spark):
    """Each three-byte context has its own estimate, however many there are."""
    draw = random.Random(9)
    words = sorted({"".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=5)) for _ in range(20_000)})
    parts = [(k, words[k::4], [1] * len(words[k::4]), [0] * len(words[k::4])) for k in range(4)]
    chunks = spark.createDataFrame(parts, "chunk long, words array<string>, seen array<long>, deleted array<long>")
    grams = language_model.gram_estimates(language_model.chunk_grams(chunks))
    after, context = Counter(), Counter()
    for word in words:
        marked = [256] * 3 + list(word.encode()) + [256]
        for k in range(3, len(marked)):
            after[tuple(marked[k - 3 : k + 1])] += 1
            context[tuple(marked[k - 3 : k])] += 1
    assert len(context) > 16_384
    got = {tuple(r.gram >> s & 511 for s in (27, 18, 9, 0)): r.seen_e0 for r in grams.collect()}
    assert got.keys() == after.keys()
    assert all(math.isclose(got[g], n / context[g[:3]]) for g, n in after.items())


def test_weights_do_not_depend_on_partitions(spark):
    draw = random.Random(1)
    rows = [(i % 2, draw.randint(1, 9), draw.random() * (1 + i // 500), draw.random()) for i in range(1000)]
    events = spark.createDataFrame(rows, "bucket int, times long, e0 double, e1 double")
    one, many = (language_model.settled_weights(events.repartitionByRange(n, "e0"), 2, 2) for n in (1, 7))
    assert abs(one - many).max() < 1e-9


def test_empty_tables(spark, tables):
    documents, labels = tables
    empty = documents.limit(0)
    apart = held_out(F.col("doc_id"), 3, 1)
    assert language.predict_languages(empty).count() == 0
    assert quality.score_documents(empty, labels, apart).count() == 0
    assert rules.judge_documents(empty, labels).count() == 0
    assert language_model.score_texts(empty, apart).count() == 0


def test_word_pairs_of_a_large_chunk_are_counted_in_little_memory():
    rng = np.random.default_rng(1)
    n_words, n_texts, size = 2_000, 500, 2_000
    codes = rng.integers(0, n_words - 1, n_texts * size)  # made-up texts of random words
    ids, seen, ones = rng.permutation(n_words), np.full(n_words, 9), np.ones(n_words, np.int64)
    texts = np.concatenate((np.full(n_texts, size), codes)).astype(np.int32)
    columns = {
        "held_out": pa.array([[i % 5 == 1 for i in range(n_texts)]]),
        "away": pa.array([[False] * n_texts]),
        "texts": pa.array([zstandard.compress(texts)]),
        "values": pa.array([language_model.packed(ids, seen, seen, ones, ones, ones)]),
    }
    chunk = language_model.CodedChunk(pa.RecordBatch.from_pydict(columns), 0)
    found = np.zeros(len(chunk.word), np.int64)
    tracemalloc.start()
    for pairs in language_model.ChunkPairs.shares(chunk, 16):
        found[pairs.token] += pairs.seen[pairs.place]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    key = chunk.context.astype(np.int64) * n_words + chunk.word
    learned = chunk.learned[chunk.row]
    assert (found == np.bincount(key, learned, n_words**2)[key]).all()
    assert peak < 40 * len(chunk.word)


def words_and_peak(code, texts):
    """Coded words as lists, and the most memory that Arrow held for them."""
    usual = pa.default_memory_pool()
    pool = pa.proxy_memory_pool(usual)
    pa.set_memory_pool(pool)
    try:
        words = code(texts)
        found = words.offsets.tolist(), words.codes.tolist(), words.vocabulary.to_pylist()
        del words  # its arrays must go before the pool
    finally:
        pa.set_memory_pool(usual)
    return found, pool.max_memory()


def test_large_texts_are_coded_in_little_memory():
    draw = random.Random(3)
    some = [f"Wort{i}" for i in range(5_000)]
    texts = [" ".join(draw.choices(some, k=10_000)) for _ in range(80)]  # made-up texts of random words
    texts = pa.array([None, "", " a  A\n", *texts])
    whole, most = words_and_peak(coded_words, texts)
    pieces, peak = words_and_peak(language_model.coded_in_pieces, texts)
    assert pieces == whole
    assert peak < most / 3
