"""Cut vertices: items whose removal splits their connected component.

A breadth-first forest, rooted at the best linked item of each component,
gives every item its path from the root.  Every link outside the forest closes
a cycle with the two paths to its ends, and all forest links on a cycle hold
together whatever single item is removed.  Joining the forest links of all
cycles therefore gives the blocks of the graph, and removing an item splits its
component into as many pieces as there are blocks that meet in it.

A forest link is named by its lower end.  One round reaches one further layer
of items, and paths are as long as there are layers: few in a graph where well
known items link most others, one for every item in a long chain.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.plans.components import component_labels
from hopgraph.plans.iterate import RoundStore
from hopgraph.plans.undirected import NumberedGraph


def forest_paths(spark: SparkSession, graph: NumberedGraph, store: RoundStore) -> DataFrame:
    """``(node, path)``: a shortest way from the root of the node's component, both ends included."""
    once = graph.links.where("a < b").select("a", "b")
    labels = component_labels(spark, graph.nodes, once, f"{store.folder}/components")
    degrees = graph.links.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    best = F.max_by("node", F.struct("degree", "node"))
    roots = labels.join(degrees, "node", "left").groupBy("label").agg(best.alias("node"))
    layer, seen = store.save_observed(0, roots.select("node", F.array("node").alias("path")), n=F.count(F.lit(1)))
    layers = [layer]
    while seen["n"]:
        reached = reduce(DataFrame.unionByName, [x.select("node") for x in layers])
        near = graph.links.join(layers[-1], graph.links["a"] == layers[-1]["node"]).groupBy(F.col("b").alias("node"))
        new = near.agg(F.min("path").alias("above")).join(reached, "node", "left_anti")
        path = F.array_append("above", F.col("node")).alias("path")
        layer, seen = store.save_observed(len(layers), new.select("node", path), n=F.count(F.lit(1)))
        layers.append(layer)
    return reduce(DataFrame.unionByName, layers)


def _held_together(graph: NumberedGraph, paths: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of forest links that follow each other on the cycle of some link."""
    first = paths.select(F.col("node").alias("a"), F.col("path").alias("pa"))
    second = paths.select(F.col("node").alias("b"), F.col("path").alias("pb"))
    ends = graph.links.where("a < b").join(first, "a").join(second, "b")
    shared = F.size(F.array_intersect("pa", "pb"))
    cycle = ends.select(
        F.concat(
            F.reverse(F.slice("pa", shared + 1, F.size("pa"))), F.slice("pb", shared + 1, F.size("pb"))
        ).alias("around")
    ).where(F.size("around") > 1)
    steps = F.arrays_zip(
        F.slice("around", F.lit(1), F.size("around") - 1).alias("a"), F.slice("around", F.lit(2), F.size("around")).alias("b")
    )
    return cycle.select(F.explode(steps).alias("s")).select(F.least("s.a", "s.b").alias("a"), F.greatest("s.a", "s.b").alias("b")).distinct()


def cut_vertices(spark: SparkSession, graph: NumberedGraph, store: RoundStore) -> DataFrame:
    """``(node, pieces)`` for every node whose removal leaves two or more pieces."""
    paths = forest_paths(spark, graph, store)
    below = paths.where(F.size("path") > 1)
    blocks = component_labels(spark, below.select("node"), _held_together(graph, paths), f"{store.folder}/blocks")
    upper = below.select("node", F.element_at("path", -2).alias("upper"))
    meets = blocks.join(upper, "node").select(F.explode(F.array("node", "upper")).alias("node"), "label").distinct()
    return meets.groupBy("node").agg(F.count(F.lit(1)).alias("pieces")).where("pieces > 1")
