"""Weakly connected components by alternating large-star and small-star rounds.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is two ``groupBy(min)`` + join passes over the edge list and the
number of rounds grows with the logarithm of the graph size, not with its
diameter as plain label propagation does.  Vertices are ordered by a key;
when the edge list has become a set of stars (every leaf has one centre and
no centre is a leaf), each star's centre is the smallest key of its
component.

Sequences seed the edge list as stars already: every item of a sequence is
linked to the sequence's first item, which connects the sequence with
``L - 1`` edges instead of ``L(L-1)/2``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.functions.java_hash import java_string_hash
from hopgraph.plans.iterate import RoundStore


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    m = both.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(m, "u").select(
        F.col("v").alias("a"), F.col("m").alias("b")
    )
    return out.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    directed = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    m = directed.groupBy("u").agg(F.min("v").alias("m"))
    linked = directed.join(m, "u").where(F.col("v") != F.col("m")).select(
        F.col("v").alias("a"), F.col("m").alias("b")
    )
    return linked.unionByName(m.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct()


def component_labels(
    spark: SparkSession,
    nodes: DataFrame,
    edges: DataFrame,
    state_dir: str | None = None,
    max_rounds: int = 200,
) -> DataFrame:
    """``(node, label)``: the smallest node of each node's component.

    ``nodes`` has an orderable column ``node``; ``edges`` has ``(a, b)``
    over the same values.  Self-links and repeated edges are allowed.
    """
    store = RoundStore(spark, state_dir, "components")
    # A round that leaves the count and the checksum of the links as they were changed nothing.
    measures = {"links": F.count(F.lit(1)), "checksum": F.bit_xor(F.xxhash64("a", "b"))}
    last = store.last_round()
    if last is None:
        e = edges.where(F.col("a") != F.col("b")).select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        ).distinct()
        current, state = store.save_observed(0, e, **measures)
        last = 0
    else:
        current = store.load(last)
        state = current.agg(*(c.alias(n) for n, c in measures.items())).first().asDict()
    while state["links"]:
        if last >= max_rounds:
            raise RuntimeError(f"components did not converge within {max_rounds} rounds")
        last += 1
        before = state
        current, state = store.save_observed(last, _small_star(_large_star(current)), **measures)
        if state == before:
            break
    leaf_labels = current.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label")
    )
    labelled = nodes.select("node").distinct().join(leaf_labels, "node", "left")
    return labelled.select("node", F.coalesce("label", "node").alias("label"))


def sequence_star_edges(sequences: DataFrame) -> DataFrame:
    """``(a, b)`` item pairs linking every item of a sequence to its first item."""
    multi = sequences.where(F.size("items") > 1)
    return multi.select(F.get("items", 0).alias("b"), F.explode("items").alias("a")).where(
        F.col("a") != F.col("b")
    ).distinct()


def java_key(item) -> object:
    """Node key ordering items by Java id, then by item."""
    return F.struct(java_string_hash(item).alias("id"), item.alias("item"))


def java_components(spark: SparkSession, sequences: DataFrame, items: DataFrame, state_dir: str | None = None) -> DataFrame:
    """``(item, component, representative)`` for every item.

    ``component`` is the smallest Java id in the component and
    ``representative`` the member holding it (the smallest such item if
    several share the id).  Each distinct item is hashed once; the seed
    edges get their keys by joining the keyed vertex table.
    """
    keyed = items.select("item", java_key(F.col("item")).alias("node"))
    pairs = sequence_star_edges(sequences)
    ka = keyed.select(F.col("item").alias("a"), F.col("node").alias("ka"))
    kb = keyed.select(F.col("item").alias("b"), F.col("node").alias("kb"))
    edges = pairs.join(ka, "a").join(kb, "b").select(F.col("ka").alias("a"), F.col("kb").alias("b"))
    labels = component_labels(spark, keyed.select("node"), edges, state_dir)
    return labels.select(
        F.col("node.item").alias("item"),
        F.col("label.id").alias("component"),
        F.col("label.item").alias("representative"),
    )


def component_members(components: DataFrame) -> DataFrame:
    """``(representative, members)``: every component's members, sorted.

    One row holds a whole component, as the listing requires; the
    ``(item, representative)`` rows are the scalable form.
    """
    return components.groupBy("representative").agg(
        F.array_sort(F.collect_list("item")).alias("members")
    )


def size_histogram(components: DataFrame, label: str = "representative") -> DataFrame:
    """``(size, components)``: how many components have each size."""
    sizes = components.groupBy(label).agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("components"))
