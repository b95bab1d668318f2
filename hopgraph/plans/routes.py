"""The likeliest chains of moves from every item to a few targets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.plans.iterate import RoundStore


def likeliest_routes(transitions: DataFrame, targets: DataFrame, store: RoundStore, moves: int = 5) -> DataFrame:
    """``(item, target, p, route)``: the best chain of at most ``moves`` moves.

    ``transitions`` is ``(src, dst, p)`` and ``targets`` has one column ``target``
    with few rows: each round carries every item's best route to every target one
    move further back, so its rows grow with items times targets.  Routes never
    pass through their target, as stopping there is at least as likely.
    """
    ends = targets.select("target", F.col("target").alias("at"), F.lit(1.0).alias("p"), F.array("target").alias("route"))
    steps = transitions.select("src", F.col("dst").alias("at"), F.col("p").alias("move"))
    layers = []
    for k in range(1, moves + 1):
        before = steps.join(ends, "at").where(F.col("src") != F.col("target"))
        p = F.col("move") * F.col("p")
        best = before.groupBy("src", "target").agg(F.max(F.struct(p.alias("p"), F.col("route"))).alias("best"))
        route = F.array_prepend("best.route", F.col("src"))
        layers.append(store.save(k, best.select("target", F.col("src").alias("at"), "best.p", route.alias("route"))))
        ends = layers[-1]
    best = reduce(DataFrame.unionByName, layers).groupBy("at", "target").agg(F.max(F.struct("p", "route")).alias("best"))
    return best.select(F.col("at").alias("item"), "target", "best.p", "best.route")
