"""Flow rank: where do sequences move towards?

``score(v) = sum_u c(u) * w(u, v) / W(u)``: every source spreads its visit
count over its out-edges in proportion to the summed gap weights.  It is
one hop with no damping, so it is one plan with no loop: collapse links to
edges, sum each source's out-weight and join it back, join the source's visits, and sum by target.
Vertices nothing flows into keep a score of 0.

Also here: the damped one-hop variant, popularity-normalised scores and
per-vertex net flow.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.plans.graph import SequenceGraph

DAMPING = 0.85


def edge_shares(edges: DataFrame) -> DataFrame:
    """``(src, dst, share)`` with ``share = w(u, v) / W(u)``."""
    return source_shares(edges, "weight")


def source_shares(edges: DataFrame, measure: str) -> DataFrame:
    """``(src, dst, share)``: each edge's part of its source's total ``measure``.

    Totals are summed before they are shuffled, and the join back can be split,
    so a hub's edges needn't meet in one task.
    """
    totals = edges.groupBy("src").agg(F.sum(measure).alias("_total"))
    return edges.join(totals, "src").select("src", "dst", (F.col(measure) / F.col("_total")).alias("share"))


def _inflow(shares: DataFrame, mass: DataFrame) -> DataFrame:
    """``(item, inflow)``: ``sum_u mass(u) * share(u, v)`` per target."""
    contrib = shares.join(mass, shares["src"] == mass["item"]).select(
        F.col("dst"), (F.col("mass") * F.col("share")).alias("c")
    )
    return contrib.groupBy("dst").agg(F.sum("c").alias("inflow")).withColumnRenamed("dst", "item")


def flow_scores(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(item, visits, score)`` for every vertex."""
    mass = vertices.select("item", F.col("visits").cast("double").alias("mass"))
    inflow = _inflow(edge_shares(edges), mass)
    return vertices.join(inflow, "item", "left").select(
        "item", "visits", F.coalesce("inflow", F.lit(0.0)).alias("score")
    )


def flow_rank(graph: SequenceGraph) -> DataFrame:
    """``(item, score)``: one-hop visit-weighted inflow."""
    return flow_scores(graph.vertices, graph.edges).select("item", "score")


def normalise(scores: DataFrame, score: str = "score", visits: str = "visits") -> DataFrame:
    """Add popularity-adjusted scores: per visit, per square-root visit and per
    log visit (natural log of ``visits + e``)."""
    c = F.col(visits).cast("double")
    return scores.select(
        "*",
        (F.col(score) / c).alias("per_visit"),
        (F.col(score) / F.sqrt(c)).alias("per_sqrt_visit"),
        (F.col(score) / F.log(c + F.lit(math.e))).alias("per_log_visit"),
    )


def flow_rank_normalized(graph: SequenceGraph) -> DataFrame:
    """``(item, visits, score, per_visit, per_sqrt_visit, per_log_visit)``."""
    return normalise(flow_scores(graph.vertices, graph.edges))


def damped_scores(vertices: DataFrame, edges: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``(item, visits, score)`` with ``score = (1-d) + d * sum_u w(u,v)/W(u)``:
    every source carries mass 1, one hop."""
    mass = vertices.select("item", F.lit(1.0).alias("mass"))
    inflow = _inflow(edge_shares(edges), mass)
    return vertices.join(inflow, "item", "left").select(
        "item",
        "visits",
        (F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score"),
    )


def damped_rank(graph: SequenceGraph, damping: float = DAMPING) -> DataFrame:
    """``(item, score)``: the one-hop damped weighted rank."""
    return damped_scores(graph.vertices, graph.edges, damping).select("item", "score")


def net_flow(graph: SequenceGraph) -> DataFrame:
    """``(item, in_weight, out_weight, net)``: gap-weighted flow, self-links excluded."""
    e = graph.edges.where(F.col("src") != F.col("dst"))
    both = e.select(F.col("dst").alias("item"), F.col("weight").alias("w_in"), F.lit(0).cast("long").alias("w_out")).unionByName(
        e.select(F.col("src").alias("item"), F.lit(0).cast("long").alias("w_in"), F.col("weight").alias("w_out"))
    )
    sums = both.groupBy("item").agg(F.sum("w_in").alias("in_weight"), F.sum("w_out").alias("out_weight"))
    out = graph.vertices.select("item").join(sums, "item", "left")
    i = F.coalesce("in_weight", F.lit(0)).cast("long")
    o = F.coalesce("out_weight", F.lit(0)).cast("long")
    return out.select("item", i.alias("in_weight"), o.alias("out_weight"), (i - o).alias("net"))


def segmented_flow_rank(visits: DataFrame, links: DataFrame, segment: str) -> DataFrame:
    """``(segment, item, score)``: a separate flow rank inside every segment.

    ``visits`` and ``links`` carry the segment column; a null segment is a
    segment of its own, so every join on it is null-safe.
    """
    vertices = visits.groupBy(segment, "item").agg(F.count(F.lit(1)).cast("double").alias("mass"))
    edges = links.groupBy(segment, "src", "dst").agg(F.sum("weight").alias("weight"))
    totals = edges.groupBy(F.col(segment).alias("_segment"), F.col("src").alias("_src")).agg(F.sum("weight").alias("_total"))
    with_total = edges.join(totals, F.col(segment).eqNullSafe(F.col("_segment")) & (F.col("src") == F.col("_src")))
    shares = with_total.select(segment, "src", "dst", (F.col("weight") / F.col("_total")).alias("share"))
    s, m = shares.alias("s"), vertices.alias("m")
    contrib = s.join(
        m, F.col(f"s.{segment}").eqNullSafe(F.col(f"m.{segment}")) & (F.col("s.src") == F.col("m.item"))
    ).select(F.col(f"s.{segment}").alias(segment), F.col("s.dst").alias("item"), (F.col("m.mass") * F.col("s.share")).alias("c"))
    inflow = contrib.groupBy(segment, "item").agg(F.sum("c").alias("inflow")).alias("i")
    v = vertices.alias("v")
    joined = v.join(
        inflow,
        F.col(f"v.{segment}").eqNullSafe(F.col(f"i.{segment}")) & (F.col("v.item") == F.col("i.item")),
        "left",
    )
    return joined.select(
        F.col(f"v.{segment}").alias(segment),
        F.col("v.item").alias("item"),
        F.coalesce(F.col("i.inflow"), F.lit(0.0)).alias("score"),
    )
