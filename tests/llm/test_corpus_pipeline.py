"""Stages of the corpus pipeline on small tables with repeated rows, missing ids and clashing names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

#: Names that operators use for columns of their own.
CLASHING = ["n_words", "kept", "base_failed", "_text", "whole_text", "score", "_features", "_keys", "_order", "n_lines",
            "carried", "key", "own", "times", "component_id", "a.b"]
FILTERS = dict(corpus_pipeline.STAGES[:4])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Made-up texts: varied ones are labelled good, those of few words repeated are labelled bad."""
    draw = random.Random(4)
    words = ["".join(draw.choice("abcdefghij") for _ in range(draw.randrange(2, 9))) for _ in range(900)]
    good = [" ".join(draw.choice(words) for _ in range(120)) + "." for _ in range(60)]
    bad = [" ".join(["buy", "now", "!!!", draw.choice(words)][draw.randrange(4)] for _ in range(120)) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(good + bad)]
    rows += [rows[3], (None, good[4]), (None, good[5] + " x"), (None, good[5] + " x"), (500, good[6]), (7, None), (None, ""), (None, None)]
    rows += [(200, "fresh text " + good[7]), (8, "another text under a known id " + " ".join(words[:100]))]
    folder = str(tmp_path_factory.mktemp("corpus"))
    wide = [(i, t, *[f"{i}-{c}" for c in CLASHING], len(t or "")) for i, t in rows]
    schema = "doc_id long, text string, " + ", ".join(f"`{c}` string" for c in CLASHING) + ", n_chars int"
    spark.createDataFrame(wide, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("name", FILTERS)
def test_stage_keeps_columns_and_their_values(spark, tables, name):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    got = FILTERS[name](spark, docs, tables)
    assert got.columns == docs.columns
    rows = got.collect()
    assert rows
    for r in rows:
        assert [r[c] for c in CLASHING] == [f"{r.doc_id}-{c}" for c in CLASHING]
        assert (r.n_chars or 0) == len(r.text or "")


@pytest.mark.parametrize("name", FILTERS)
def test_stage_passes_an_empty_table(spark, tables, name):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    got = FILTERS[name](spark, docs, tables)
    assert got.columns == docs.columns and got.count() == 0


def test_quality_stages_keep_the_good_texts(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ruled = corpus_pipeline.pass_quality_rules(spark, docs, tables)
    ids = {r.doc_id for r in corpus_pipeline.pass_quality_classifier(spark, ruled, tables).collect()}
    assert ids >= set(range(60)) and not ids & set(range(60, 120))


def test_one_row_stays_of_each_group(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id is null or doc_id < 60 or doc_id >= 200")
    rows = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, tables).select("doc_id", "text").collect()
    texts = [r.text or "" for r in rows]
    assert len(texts) == len(set(texts))
    # 500 copies 6, 200 copies 7; two different texts have the id 8; one text without words stays.
    assert sorted(r.doc_id for r in rows if (r.text or "").strip()) == sorted([*range(60), 8])
    assert sum(not t.strip() for t in texts) == 1


def test_copies_emptied_by_line_dedup_leave_one_document(spark):
    """Made up for the test: one text in many copies, other texts, and blank ones."""
    line = "the same long line stands in every copy"
    rows = [(i, line) for i in range(40)] + [(50, "a text of its own"), (51, " \n"), (52, " \n"), (53, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, kept, "")
    assert got.columns == docs.columns
    texts = [r.text or "" for r in got.collect()]
    assert sorted(t for t in texts if t.strip()) == ["a text of its own", line]
    assert len(texts) == len(set(texts))
    assert {r.doc_id for r in got.collect()} >= {0, 50, 51}


def test_all_stages_end_in_packed_sequences(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert {p.doc_id for p in pieces} >= set(range(60))
    assert sum(p.length for p in pieces) == sum(len(p.ids) for p in pieces)
    ends = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    assert all(a[1] + a[2] == 4096 or (a[0], a[1] + a[2]) == b[:2] for a, b in zip(ends, ends[1:]))
