"""Parser, text round trip, seeded walks, resumable rounds, and plan shape."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hopgraph.operators.sequences import forward_links, keep_last
from hopgraph.plans import flow, pagerank, walks
from hopgraph.plans.graph import build_graph
from hopgraph.queries import graph_jobs, histories, walk_jobs
from hopgraph.queries.common import placement_graph
from hopgraph.sources.text_formats import read_pairs, write_pairs

# Export lines made up for the test, valid and malformed.
LINES = [
    (1, "['A', 'B']", True, ["A", "B"]),
    (2, "[\"O'Neil\", 'Globex, Inc.']", True, ["O'Neil", "Globex, Inc."]),
    (3, "['R&amp;D']", True, ["R&amp;D"]),
    (4, "['']", True, [""]),
    (5, "[]", True, []),
    (6, "", False, None),
    (7, "['A','B']", False, None),
    (8, "['Acme]", False, None),
    (9, "['A', 'B']\r", False, None),
    (10, "['A', 'B'] ", False, None),
    (11, "['a\\', 'b']", True, ["a\\", "b"]),
    (12, "['青嶺 Co-op', \"it's\"]", True, ["青嶺 Co-op", "it's"]),
]


def test_pair_lines_round_trip_names_and_scores(spark):
    # Names made up for the test: commas, brackets, quotes, spaces and non-Latin text.
    rows = [("Globex, Inc.", 1 / 3), ("(Paren) Co", 1e-300), ("O'Neil, \"Labs\"", 319.70655801915376),
            (" padded  ", 0.0), ("青嶺", 2.5e17), ("a,b,c)", -0.1)]
    df = spark.createDataFrame(rows, "item string, score double")
    out = os.path.join(tempfile.mkdtemp(prefix="hopgraph-pairs-"), "pairs")
    write_pairs(df, out, "item", "score", [F.col("score").desc(), F.col("item").asc()])
    back = {r["item"]: r["score"] for r in read_pairs(spark, out).collect()}
    assert back == dict(rows)


def test_sample_starts_exact_count_and_bound(spark, sf001):
    starts = placement_graph(spark, sf001).starts
    sample = walks.sample_starts(spark, starts, 10_000, 42)
    rows = sample.collect()
    assert sorted(r["walk_id"] for r in rows) == list(range(10_000))
    n = starts.count()
    share = Counter(r["item"] for r in starts.collect())
    drawn = Counter(r["item"] for r in rows)
    for item, c in share.items():
        q = c / n
        assert abs(drawn[item] / 10_000 - q) <= 4 * math.sqrt(q * (1 - q) / 10_000) + 0.002
    again = walks.sample_starts(spark, starts, 10_000, 42).orderBy("walk_id").collect()
    assert [r["item"] for r in again] == [r["item"] for r in sorted(rows, key=lambda r: r["walk_id"])]


def test_random_walks_follow_moves_and_match_exact_distribution(spark, sf001):
    g = placement_graph(spark, sf001)
    w = walks.random_walks(spark, g.starts, g.transitions).collect()
    moves = {(r["src"], r["dst"]) for r in g.transitions.collect()}
    by_walk = {}
    for r in w:
        by_walk.setdefault(r["walk_id"], {})[r["step"]] = r["item"]
    assert len(by_walk) == 10_000
    for steps in by_walk.values():
        assert sorted(steps) == list(range(len(steps)))
        for s in range(1, len(steps)):
            assert (steps[s - 1], steps[s]) in moves
    occupancy = Counter((r["step"], r["item"]) for r in w)
    exact = {(r["step"], r["item"]): r["p"] for r in walks.step_distribution(g.starts, g.transitions).collect()}
    for key, p in exact.items():
        assert abs(occupancy[key] / 10_000 - p) <= 4 * math.sqrt(p * (1 - p) / 10_000) + 0.002


def test_weighted_pagerank_resumes_after_a_stop(spark, sf0001):
    g = placement_graph(spark, sf0001)
    state = tempfile.mkdtemp(prefix="hopgraph-rounds-")
    pagerank.weighted_pagerank(spark, g.vertices, g.edges, rounds=4, state_dir=state).count()
    resumed = {r["item"]: r["score"] for r in pagerank.weighted_pagerank(spark, g.vertices, g.edges, state_dir=state).collect()}
    fresh = {r["item"]: r["score"] for r in pagerank.weighted_pagerank(spark, g.vertices, g.edges).collect()}
    assert resumed.keys() == fresh.keys()
    for k in fresh:
        assert resumed[k] == pytest.approx(fresh[k], abs=1e-12)


def test_employer_adjacency_matches_brute_force(spark, sf0001):
    got = {r["src"]: {k: [tuple(x) for x in v] for k, v in r["out"].items()}
           for r in graph_jobs.employer_adjacency(spark, sf0001).collect()}
    expected = {}
    for r in histories.forward_links(spark, sf0001).collect():
        expected.setdefault(r["src"], {}).setdefault(r["dst"], []).append((r["src_pos"], r["dst_pos"], r["weight"]))
    for src in expected:
        for dst in expected[src]:
            expected[src][dst].sort()
    assert got == expected


def test_take_vertices_returns_true_statistics(spark, sf0001):
    taken = {r["item"]: (r["visits"], list(r["pos_counts"])) for r in graph_jobs.take_vertices(spark, sf0001).collect()}
    full = {r["item"]: (r["visits"], list(r["pos_counts"]))
            for r in graph_jobs.build_employer_graph(spark, sf0001).collect()}
    assert len(taken) == min(100, len(full))
    assert all(full[k] == v for k, v in taken.items())


def test_expected_step_report_has_six_lines(spark, sf0001):
    lines = [r["line"] for r in walk_jobs.expected_step_report(spark, sf0001).orderBy("step").collect()]
    assert len(lines) == 6 and all(line.startswith(f"Term {i + 1}: ") for i, line in enumerate(lines))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "c", "d"]), max_size=9), min_size=1, max_size=6))
def test_link_count_and_flow_sum_laws(spark, seqs):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(seqs)], "seq_id long, items array<string>")
    g = build_graph(keep_last(df), "seq_id")
    kept = [s[-6:] for s in seqs]
    assert forward_links(g.sequences, "seq_id").count() == sum(len(s) * (len(s) - 1) // 2 for s in kept)
    scores = flow.flow_scores(g.vertices, g.edges).collect()
    with_out = {r["src"] for r in g.edges.collect()}
    visits = Counter(x for s in kept for x in s)
    assert sum(r["score"] for r in scores) == pytest.approx(sum(c for v, c in visits.items() if v in with_out))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [graph_jobs.flow_rank, graph_jobs.ranked_flow_scores, histories.forward_links])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_truncation_is_a_map_side_top_k(spark, sf0001):
    plan = _plan(histories.truncated_histories(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_pair_lines_keep_carriage_returns_and_refuse_line_feeds(spark, tmp_path):
    """Made-up names with every character that could end or split a line."""
    names = ["a\rb", "\r", "x,1)\r(", "(y", " ", "Ünï, Inc. ", ""]
    df = spark.createDataFrame([(n, i / 3) for i, n in enumerate(names)], "item string, score double")
    write_pairs(df, str(tmp_path / "pairs"), "item", "score")
    assert sorted(map(tuple, read_pairs(spark, str(tmp_path / "pairs")).collect())) == sorted((n, i / 3) for i, n in enumerate(names))
    with pytest.raises(Exception, match="line feed"):
        write_pairs(df.selectExpr("'a\\nb' as item", "score"), str(tmp_path / "refused"), "item", "score")
