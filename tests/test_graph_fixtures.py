"""Small hand-built graphs with known answers.

The three chains -- histories of 2, 3 and 4 items -- have exactly known
flow ranks and converged PageRank values.  The second graph covers a self-loop, a cycle, parallel
links, dead ends, an isolated vertex, truncation and an empty history.
"""

from __future__ import annotations

from fractions import Fraction as Fr

import pytest
from pyspark.sql import functions as F

from hopgraph.operators import graph_tables as gt
from hopgraph.operators.sequences import keep_last
from hopgraph.plans import components as cc
from hopgraph.plans import flow, pagerank, triangles, walks
from hopgraph.plans.graph import build_graph

CHAINS = [["A", "B"], ["C", "D", "E"], ["F", "G", "H", "I"]]

EDGE_CASES = [
    ["A", "B", "C"],
    ["A", "A", "B"],
    ["C", "A"],
    ["B", "D"],
    ["E"],
    ["F", "G"],
    ["X", "Y", "A", "B", "C", "A", "B", "D"],
    [],
]


def graph_of(spark, seqs):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(seqs)], "seq_id long, items array<string>")
    return build_graph(keep_last(df), "seq_id")


def as_dict(df, key="item", value="score"):
    return {r[key]: r[value] for r in df.collect()}


def test_chain_flow_rank_matches_known_scores(spark):
    got = as_dict(flow.flow_rank(graph_of(spark, CHAINS)))
    expected = {"A": 0, "B": 1, "C": 0, "D": 1 / 3, "E": 5 / 3, "F": 0, "G": 1 / 6, "H": 2 / 3, "I": 13 / 6}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-12)


def test_chain_converged_pagerank_matches_known_ranks(spark):
    g = graph_of(spark, CHAINS)
    nodes = g.items.select(F.col("item").alias("node"))
    ranks = pagerank.converged_pagerank(spark, nodes, g.edges.select("src", "dst", "n_links"))
    got = as_dict(ranks, "node", "rank")
    expected = {
        "A": 0.15, "B": 0.2775, "C": 0.15, "D": 0.21375, "E": 0.3954375,
        "F": 0.15, "G": 0.1925, "H": 0.2743125, "I": 0.507478125,
    }
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-12)


def test_edge_cases_truncate_and_collapse(spark):
    g = graph_of(spark, EDGE_CASES)
    items = {r["item"] for r in g.items.collect()}
    assert items == set("ABCDEFG")
    assert g.links.count() == 24
    edges = {(r["src"], r["dst"]): (r["weight"], r["n_links"]) for r in g.edges.collect()}
    assert len(edges) == 12
    assert edges[("A", "B")] == (10, 6) and edges[("A", "D")] == (7, 2) and edges[("B", "B")] == (3, 1)
    v = {r["item"]: (r["visits"], list(r["pos_counts"])) for r in g.vertices.collect()}
    assert v["A"] == (6, [3, 2, 0, 1, 0, 0]) and v["D"] == (2, [0, 1, 0, 0, 0, 1])
    ow = {r["item"]: r["out_weight"] for r in gt.out_weights(g.vertices, g.edges).collect()}
    assert ow == {"A": 25, "B": 13, "C": 7, "D": 0, "E": 0, "F": 1, "G": 0}


def test_edge_case_scores(spark):
    g = graph_of(spark, EDGE_CASES)
    fr = as_dict(flow.flow_rank(g))
    expected = {"A": Fr(5884, 2275), "B": Fr(2007, 455), "C": Fr(562, 325), "D": Fr(11997, 2275),
                "E": 0, "F": 0, "G": 1}
    for k, v in expected.items():
        assert fr[k] == pytest.approx(float(v), abs=1e-12)
    dr = as_dict(flow.damped_rank(g))
    for k, v in {"A": 0.659626374, "B": 0.929010989, "C": 0.416769231, "D": 1.144593407, "G": 1.0}.items():
        assert dr[k] == pytest.approx(v, abs=1e-9)
    wp = as_dict(pagerank.weighted_pagerank(spark, g.vertices, g.edges))
    for k, v in {"A": 0.300694061, "B": 0.387609274, "C": 0.241839205, "D": 0.462555387, "G": 0.2775}.items():
        assert wp[k] == pytest.approx(v, abs=1e-9)
    # A run to tolerance 1e-4 ends just below the fixed point.
    nodes = g.items.select(F.col("item").alias("node"))
    cr = as_dict(pagerank.converged_pagerank(spark, nodes, g.edges.select("src", "dst", "n_links")), "node", "rank")
    for k, v in {"A": 0.390151308, "B": 0.434643300, "C": 0.310827665, "D": 0.429656659}.items():
        assert v - 2e-3 < cr[k] <= v + 1e-12
    assert cr["G"] == pytest.approx(0.2775, abs=1e-12)


def test_edge_case_components_and_triangles(spark):
    g = graph_of(spark, EDGE_CASES)
    comps = {r["item"]: r["representative"] for r in cc.java_components(spark, g.sequences, g.items).collect()}
    assert comps == {"A": "A", "B": "A", "C": "A", "D": "A", "E": "E", "F": "F", "G": "F"}
    tri = as_dict(triangles.triangle_counts(g.items, g.simple_edges), "item", "triangles")
    assert tri == {"A": 3, "B": 3, "C": 3, "D": 3, "E": 0, "F": 0, "G": 0}


def test_edge_case_transitions_and_exact_steps(spark):
    g = graph_of(spark, EDGE_CASES)
    counts = {(r["src"], r["dst"]): r["n"] for r in g.transitions.collect()}
    assert counts == {("A", "A"): 1, ("A", "B"): 4, ("B", "C"): 2, ("B", "D"): 2, ("C", "A"): 2, ("F", "G"): 1}
    dist = {(r["step"], r["item"]): r["p"] for r in walks.step_distribution(g.starts, g.transitions).collect()}
    expected = {
        (0, "A"): Fr(3, 7), (0, "E"): Fr(1, 7), (1, "B"): Fr(12, 35), (1, "G"): Fr(1, 7),
        (2, "A"): Fr(41, 350), (3, "B"): Fr(82, 875), (4, "C"): Fr(41, 875), (5, "A"): Fr(3191, 43750),
        (5, "D"): Fr(341, 4375),
    }
    for k, v in expected.items():
        assert dist[k] == pytest.approx(float(v), abs=1e-12)
    assert (1, "E") not in dist and (2, "G") not in dist


def test_seeded_draw_matches_known_value(spark):
    from hopgraph.functions.draws import hashed_draw

    v = spark.range(1).select(hashed_draw(42, F.lit(7), F.lit(1)).alias("v")).first()["v"]
    assert v == 218822903864025063


def test_java_ids(spark):
    from hopgraph.functions.java_hash import java_string_hash

    df = spark.createDataFrame([("HP",), ("Lenovo",), ("Aa",), ("BB",), ("",)], "item string")
    got = as_dict(df.select("item", java_string_hash("item").alias("id")), "item", "id")
    assert got == {"HP": 2312, "Lenovo": -2022488749, "Aa": 2112, "BB": 2112, "": 0}
