"""Core numbers: how deep each node sits in the densely linked part of a graph.

Every node starts with its number of neighbours and again and again takes the
largest ``k`` for which ``k`` of its neighbours have at least ``k`` (Lu et al.,
"The H-index of a network node", 2016).  The values only fall, and where they
stop they are the core numbers.  Each round is one aggregate over the links:
neighbours are counted by value first, so a hub's many neighbours never meet in
one task, only its distinct values do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopgraph.plans.iterate import RoundStore
from hopgraph.plans.undirected import NumberedGraph

#: Rounds planned together before their result is written; rounds after the last change do nothing.
ROUNDS_PER_STEP = 2


def _lowered(cores: DataFrame, links: DataFrame) -> DataFrame:
    theirs = cores.select(F.col("node").alias("b"), F.col("core").alias("value"))
    own = cores.select(F.col("node").alias("a"), "core")
    counts = links.join(theirs, "b").join(own, "a").groupBy("a", F.least("value", "core").alias("value"))
    at_least = Window.partitionBy("a").orderBy(F.col("value").desc())
    reached = counts.agg(F.count(F.lit(1)).alias("n")).withColumn("n", F.sum("n").over(at_least))
    return reached.groupBy(F.col("a").alias("node")).agg(F.max(F.least("value", "n")).alias("core"))


def core_numbers(graph: NumberedGraph, store: RoundStore) -> DataFrame:
    """``(node, core)`` for every node; a node without links has core number 0."""
    total = F.sum("core")
    start = graph.links.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("core"))
    cores, seen = store.save_observed(0, start, total=total)
    step, before = 0, None
    while seen["total"] != before:
        step, before, lowered = step + 1, seen["total"], cores
        for _ in range(ROUNDS_PER_STEP):
            lowered = _lowered(lowered, graph.links)
        cores, seen = store.save_observed(step, lowered, total=total)
    return graph.nodes.join(cores, "node", "left").select("node", F.coalesce("core", F.lit(0)).alias("core"))
