"""Dropped lines equal those of a plain pass over the documents in order."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from hopgraph.llm import line_dedup

SPACE = " \t\n\v\f\r"


def expected_texts(docs: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    def key(line: str) -> str:
        return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))

    holders = defaultdict(set)
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        out[i] = len(lines), len(lines) - len(stay), "\n".join(stay)
    return out


def test_same_as_a_plain_pass(spark):
    draw = random.Random(1)
    pool = ["short", "", "  A Line to repeat ", "a line to repeat", "ÉCOLE et école", "éCOLE ET ÉCOLE", "ééééééééé", "x" * 9, "y" * 10]
    pool += [f"line number {k}" for k in range(60)]
    docs = {3 * i + 1: "\n".join(draw.choices(pool, k=draw.randint(0, 12))) for i in range(300)}
    docs |= {2: None, 5: "", 8: "a line to repeat\r\n" * 5000}
    rows = [(i, t, "kept", 1) for i, t in docs.items()]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines long")
    for batches in (1, 4, 7):
        got = line_dedup.drop_repeated_lines(df, batches=batches).collect()
        assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in got} == expected_texts(docs)
        assert {r.source for r in got} == {"kept"}


def test_digests_and_odd_rows(spark):
    rows = [(None, "a repeated line"), (4, "a repeated line"), (4, "a repeated line"), (9, "A repeated LINE \nb")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup.kept_line_digests(df).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got == {(None, 1, 1, digest("")), (4, 1, 0, digest("a repeated line")), (9, 2, 1, digest("b"))}
    assert line_dedup.kept_line_digests(df.limit(0)).count() == 0


def test_stored_runs_are_joined_where_they_lie(spark):
    """Joining a batch with the runs shuffles the batch's own rows only."""
    runs = line_dedup.LineRuns(spark)
    rows = [(i, f"{i % 700}".encode()) for i in range(1000)]
    for k in range(3):
        repeats = runs.add(spark.createDataFrame([(i + 1000 * k, key) for i, key in rows], "doc_id long, key binary"))
        assert repeats.count() == (300 if k == 0 else 1000)
    assert [len(level) for level in runs.levels] == [1, 1]
    new = spark.createDataFrame(rows, "doc_id long, key binary").groupBy("key").count()
    joined = new.hint("merge")
    for run in (run for level in runs.levels for run in level):
        joined = joined.join(run.select("key").hint("merge"), "key", "left_anti")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and plan.count("Exchange") == 1
