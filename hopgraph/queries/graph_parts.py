"""Jobs on how the employer graph holds together: cut vertices, communities, core numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopgraph.operators.sequences import pair_counts
from hopgraph.plans import bridges, communities, cores
from hopgraph.plans.graph import materialize
from hopgraph.plans.iterate import RoundStore
from hopgraph.plans.undirected import NumberedGraph, numbered
from hopgraph.queries.common import placement_graph


def _employer_links(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[NumberedGraph, RoundStore]:
    """Employers that share a history, linked by how many pairs of placements they share."""
    store = RoundStore(spark, purpose=purpose)
    g = materialize(placement_graph(spark, tables_dir), store)
    return numbered(store, g.items, pair_counts(g.sequences, g.key)), store


def component_bridges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employers whose removal splits their component, and into how many pieces."""
    graph, store = _employer_links(spark, tables_dir, "bridges")
    return graph.named(bridges.cut_vertices(spark, graph, store))


def employer_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employer's community: employers that share more students than chance would have it."""
    graph, store = _employer_links(spark, tables_dir, "communities")
    return graph.named(communities.communities(spark, graph, store))


def employer_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep every employer sits in the densely linked core of the graph."""
    graph, store = _employer_links(spark, tables_dir, "cores")
    return graph.named(cores.core_numbers(graph, store))
