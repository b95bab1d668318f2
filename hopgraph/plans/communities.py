"""Communities by modularity: parallel moves, contraction, and a split of loose ones.

As in the Louvain method (Blondel et al. 2008), each node moves to the
neighbouring community that gains most, then communities become the nodes of a
smaller graph and the moves start again.  Here all nodes of a round move at
once.  Two neighbours that swap places forever, or many that crowd into one
community together, are avoided by letting a random half of the nodes move in
each round.  A community can lose the member that held it together; at the end
each connected part becomes a community of its own, which never lowers
modularity (Traag et al. 2019).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.plans.components import component_labels
from hopgraph.plans.iterate import RoundStore
from hopgraph.plans.undirected import NumberedGraph

#: Rounds of moves before each contraction, at most, and the share of nodes that move in each.
ROUNDS = 12
TURNS = 2
#: Moves stop early once so small a share of the nodes moves.
SETTLED = 0.01


def _moved(state: DataFrame, links: DataFrame, doubled: int, turn: int) -> DataFrame:
    """``state(node, degree, community, moved)`` after the nodes whose turn it is have moved.

    ``doubled`` is twice the weight of all links of the original graph.
    """
    totals = state.groupBy("community").agg(F.sum("degree").alias("total"))
    at = state.select(F.col("node").alias("b"), "community")
    near = links.join(at, "b").groupBy(F.col("a").alias("node"), "community").agg(F.sum("w").alias("w"))
    own = state.join(totals, "community").select("node", "degree", F.col("community").alias("own"), F.col("total").alias("own_total"))
    choices = near.join(totals, "community").join(own, "node")
    home = F.col("community") == F.col("own")
    gain = F.col("w") - F.col("degree") * F.col("total") / F.lit(float(doubled))
    best = choices.groupBy("node").agg(
        F.max(F.when(~home, F.struct(gain.alias("gain"), (-F.col("community")).alias("c")))).alias("best"),
        F.coalesce(F.max(F.when(home, F.col("w"))), F.lit(0)).alias("at_home"),
    )
    stay = F.col("at_home") - F.col("degree") * (F.col("own_total") - F.col("degree")) / F.lit(float(doubled))
    its_turn = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(TURNS)) == 0
    moves = F.coalesce(its_turn & (F.col("best.gain") > stay + 1e-9), F.lit(False))
    return own.join(best, "node", "left").select(
        "node", "degree", F.when(moves, -F.col("best.c")).otherwise(F.col("own")).alias("community"), moves.alias("moved")
    )


def _contracted(links: DataFrame, state: DataFrame) -> DataFrame:
    """Links between communities; links inside one only count towards its degree."""
    first = state.select(F.col("node").alias("a"), F.col("community").alias("ca"))
    second = state.select(F.col("node").alias("b"), F.col("community").alias("cb"))
    between = links.join(first, "a").join(second, "b").where("ca <> cb")
    return between.groupBy(F.col("ca").alias("a"), F.col("cb").alias("b")).agg(F.sum("w").alias("w"))


def communities(spark: SparkSession, graph: NumberedGraph, store: RoundStore) -> DataFrame:
    """``(node, community)``: every community is connected through its own members.

    A node without links is alone; no nodes give no rows.
    """
    links, count = graph.links, F.count(F.lit(1))
    doubled = links.agg(F.sum("w")).first()[0] or 0
    degrees = links.groupBy(F.col("a").alias("node")).agg(F.sum("w").alias("degree"))
    start = graph.nodes.join(degrees, "node", "left").select("node", F.coalesce("degree", F.lit(0)).alias("degree"))
    member, step = graph.nodes.withColumn("community", F.col("node")), 0
    while doubled:
        fresh = start.select("node", "degree", F.col("node").alias("community"), F.lit(False).alias("moved"))
        state, seen = store.save_observed(step, fresh, nodes=count)
        nodes, quiet = seen["nodes"], 0
        for turn in range(ROUNDS):
            step += 1
            state, seen = store.save_observed(step, _moved(state, links, doubled, turn), moves=F.count_if("moved"))
            quiet = quiet + 1 if (seen["moves"] or 0) <= SETTLED * nodes else 0
            if quiet == TURNS:
                break
        step += 1
        names = state.select(F.col("node").alias("community"), F.col("community").alias("_to"))
        member = store.save(step, member.join(names, "community").select("node", F.col("_to").alias("community")))
        start = state.groupBy(F.col("community").alias("node")).agg(F.sum("degree").alias("degree"))
        step += 1
        if start.count() == nodes:
            break
        links = store.save(step, _contracted(links, state))
        step += 1
    first = member.select(F.col("node").alias("a"), F.col("community").alias("ca"))
    second = member.select(F.col("node").alias("b"), F.col("community").alias("cb"))
    inside = graph.links.where("a < b").join(first, "a").join(second, "b").where("ca = cb").select("a", "b")
    parts = component_labels(spark, graph.nodes, inside, f"{store.folder}/parts")
    return parts.withColumnRenamed("label", "community")
