"""Ordered item sequences that many histories share.

Paths grow by one item at a time, and only from paths that are common
themselves: a path can't be more common than its parts.  Each history keeps one
place per path, right after the earliest way the path fits, so it counts once
however many ways there are; histories with equal remainders are one row.

At most ``share`` times the number of ways to pick ``k`` places of a history can
be common, whatever the number of histories, so the common paths are broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.operators.sequences import KEEP_LAST
from hopgraph.plans.iterate import RoundStore


def shared_paths(sequences: DataFrame, store: RoundStore, share: int = 500, longest: int = KEEP_LAST) -> DataFrame:
    """``(path, students)`` for paths of two or more items held by one history in ``share``, or more.

    ``sequences`` has ``items`` of at most ``longest`` entries, one row per
    history; empty and null ones don't count.
    """
    held = sequences.where(F.size("items") > 0).groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    histories = held.agg(F.sum("n")).first()[0] or 0
    places = held.select(F.array().cast("array<string>").alias("path"), F.col("items").alias("rest"), "n")
    common: list[DataFrame] = []
    for k in range(1, longest + 1):
        grown = places.select("path", F.explode(F.array_distinct("rest")).alias("item"), "rest", "n")
        if common:
            tail = F.array_append(F.slice("path", 2, longest), F.col("item"))
            grown = grown.join(F.broadcast(common[-1].select("path").toDF("_tail")), tail == F.col("_tail"), "left_semi")
        after = F.slice("rest", F.array_position("rest", F.col("item")).cast("int") + 1, longest)
        grown = grown.select(F.array_append("path", F.col("item")).alias("path"), after.alias("rest"), "n")
        grown = store.save(k, grown.groupBy("path", "rest").agg(F.sum("n").alias("n")))
        counts = grown.groupBy("path").agg(F.sum("n").alias("students"))
        common.append(store.table(f"common-{k}", lambda: counts.where(F.col("students") * share >= histories)))
        places = grown.join(F.broadcast(common[-1].select("path")), "path", "left_semi")
    return reduce(DataFrame.unionByName, common[1:])
