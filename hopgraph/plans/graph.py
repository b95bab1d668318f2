"""The sequence graph: vertices with visit counts, links with gap weights.

``SequenceGraph`` wraps one truncated-sequence table and derives the other
tables from it on demand.  Nothing is computed until a result is written
or collected, so a job that only needs the edges never builds the
position histograms.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.operators import graph_tables as gt
from hopgraph.operators import sequences as sq


@dataclass(frozen=True)
class SequenceGraph:
    """A graph built from ``sequences(key, items)``, items oldest first."""

    sequences: DataFrame
    key: str

    @cached_property
    def visits(self) -> DataFrame:
        return sq.visits(self.sequences, self.key)

    @cached_property
    def links(self) -> DataFrame:
        return sq.forward_links(self.sequences, self.key)

    @cached_property
    def vertices(self) -> DataFrame:
        return gt.vertex_table(self.visits)

    @cached_property
    def edges(self) -> DataFrame:
        return gt.weighted_edges(self.links)

    @cached_property
    def moves(self) -> DataFrame:
        return sq.adjacent_pairs(self.sequences, self.key)

    @cached_property
    def starts(self) -> DataFrame:
        return sq.start_items(self.sequences, self.key)

    @cached_property
    def transitions(self) -> DataFrame:
        return gt.transition_table(self.moves)

    @cached_property
    def simple_edges(self) -> DataFrame:
        """Distinct unordered pairs of different items that share a sequence."""
        return sq.co_occurring_pairs(self.sequences, self.key)

    @cached_property
    def items(self) -> DataFrame:
        """The vertex set ``(item)`` without statistics."""
        return self.visits.select("item").distinct()


def build_graph(sequences: DataFrame, key: str) -> SequenceGraph:
    """A graph over already truncated sequences."""
    return SequenceGraph(sequences, key)


def materialize(graph: SequenceGraph, store) -> SequenceGraph:
    """The same graph over sequences written once to ``store``.

    Iterative jobs derive several loop inputs (edge shares, the vertex set)
    from one graph; reading them from written sequences runs the history
    pipeline once instead of once per input.
    """
    return SequenceGraph(store.table("sequences", lambda: graph.sequences), graph.key)


def take_vertices(graph: SequenceGraph, n: int = 100) -> DataFrame:
    """Any ``n`` vertices with their statistics, a quick look at the graph."""
    return graph.vertices.limit(n)


def lookup_vertices(graph: SequenceGraph, names: DataFrame, name_col: str = "name") -> DataFrame:
    """Vertices whose item equals a value of ``names[name_col]`` exactly.

    Returns the rows of ``names`` that matched, with ``visits`` and
    ``pos_counts`` attached; unknown names give no row.
    """
    v = graph.vertices
    return names.join(v, names[name_col] == v["item"], "inner").drop("item")


def vertex_count_check(graph: SequenceGraph) -> DataFrame:
    """Rows where a vertex's position histogram does not sum to its visits (should be empty)."""
    v = graph.vertices
    total = F.aggregate("pos_counts", F.lit(0).cast("long"), lambda a, b: a + b)
    return v.where(total != F.col("visits"))
