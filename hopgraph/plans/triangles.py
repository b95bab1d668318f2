"""Triangle counting on the simple undirected co-occurrence graph.

Vertices are ranked by ``(degree, item)`` and edges point from the lower to
the higher rank, so every vertex has out-degree at most ``sqrt(2E)`` and
hubs have short neighbour lists (Suri and Vassilvitskii, "Counting Triangles
and the Curse of the Last Reducer", WWW 2011).  A triangle is found once, at
the edge ``u -> v`` between its two lowest vertices: its third vertex is in
the neighbour lists of both.  The candidates of an edge travel as one array
of ranks, not as a row for each pair of neighbours, which would take many
times the disk.  AQE splits any join partition that still comes out skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.operators.ordering import with_position


def degrees(simple_edges: DataFrame) -> DataFrame:
    """``(item, degree)`` for vertices with at least one neighbour."""
    ends = simple_edges.select(F.col("a").alias("item")).unionByName(
        simple_edges.select(F.col("b").alias("item"))
    )
    return ends.groupBy("item").agg(F.count(F.lit(1)).alias("degree"))


def vertex_ranks(simple_edges: DataFrame) -> DataFrame:
    """``(item, rank)`` for vertices with a neighbour, by ``(degree, item)``; written once."""
    ranked = with_position(degrees(simple_edges), [F.col("degree"), F.col("item")], "rank")
    return ranked.select("item", F.col("rank").cast("int").alias("rank"))


def out_neighbours(simple_edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(u, out)``: the ranks of the neighbours above each vertex, ascending."""
    ra = ranks.select(F.col("item").alias("a"), F.col("rank").alias("ra"))
    rb = ranks.select(F.col("item").alias("b"), F.col("rank").alias("rb"))
    e = simple_edges.join(ra, "a").join(rb, "b")
    oriented = e.select(F.least("ra", "rb").alias("u"), F.greatest("ra", "rb").alias("v"))
    return oriented.groupBy("u").agg(F.sort_array(F.collect_list("v")).alias("out"))


def triangles(simple_edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(u, v, w)``: the ranks of every triangle's vertices once, ascending."""
    out = out_neighbours(simple_edges, ranks)
    edges = out.select("u", "out", F.posexplode("out").alias("i", "v")).where(F.col("i") < F.size("out") - 1)
    above = edges.select("u", "v", F.slice("out", F.col("i") + 2, F.size("out")).alias("above_v"))
    closing = out.select(F.col("u").alias("v"), "out")
    return above.join(closing, "v").select("u", "v", F.explode(F.array_intersect("above_v", "out")).alias("w"))


def triangle_counts(items: DataFrame, simple_edges: DataFrame) -> DataFrame:
    """``(item, triangles)`` for every vertex in ``items``, zeros included."""
    ranks = vertex_ranks(simple_edges)
    t = triangles(simple_edges, ranks)
    per_vertex = t.select(F.explode(F.array("u", "v", "w")).alias("rank")).groupBy("rank").agg(
        F.count(F.lit(1)).alias("triangles")
    )
    return items.join(ranks.join(per_vertex, "rank"), "item", "left").select(
        "item", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")
    )


def local_clustering(items: DataFrame, simple_edges: DataFrame) -> DataFrame:
    """``(item, degree, triangles, clustering)``; clustering is null below degree 2."""
    counts = triangle_counts(items, simple_edges)
    deg = degrees(simple_edges)
    joined = counts.join(deg, "item", "left")
    d = F.coalesce("degree", F.lit(0)).cast("long")
    clustering = F.when(
        d >= 2, F.lit(2.0) * F.col("triangles") / (d * (d - F.lit(1))).cast("double")
    )
    return joined.select("item", d.alias("degree"), "triangles", clustering.alias("clustering"))
