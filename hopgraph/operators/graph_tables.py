"""Graph tables derived from visits, links and moves.

Every aggregate here is a ``groupBy`` whose partial step runs before the
shuffle, so a very popular item (one employer can hold a tenth of all
rows) is pre-aggregated on every map task instead of piling up in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.operators.sequences import KEEP_LAST


def vertex_table(visits: DataFrame, n: int = KEEP_LAST) -> DataFrame:
    """``(item, visits, pos_counts)``: occurrences and a zero-filled position histogram."""
    return visits.groupBy("item").agg(
        F.count(F.lit(1)).alias("visits"),
        F.array(*[F.count_if(F.col("pos") == p) for p in range(n)]).alias("pos_counts"),
    )


def weighted_edges(links: DataFrame) -> DataFrame:
    """``(src, dst, weight, n_links)``: parallel links collapsed per ordered pair."""
    return links.groupBy("src", "dst").agg(
        F.sum("weight").cast("long").alias("weight"),
        F.count(F.lit(1)).alias("n_links"),
    )


def out_weights(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(item, out_weight, out_links)`` for every vertex, zeros for dead ends."""
    out = edges.groupBy("src").agg(
        F.sum("weight").alias("out_weight"), F.sum("n_links").alias("out_links")
    )
    joined = vertices.select("item").join(out, vertices["item"] == out["src"], "left")
    return joined.select(
        "item",
        F.coalesce("out_weight", F.lit(0)).cast("long").alias("out_weight"),
        F.coalesce("out_links", F.lit(0)).cast("long").alias("out_links"),
    )


def adjacency(links: DataFrame) -> DataFrame:
    """``(src, out)``: for each source, a map from target to the list of its links.

    Grouping is in two levels, so the only collected lists are the links of
    one (source, target) pair and the targets of one source.
    """
    per_pair = links.groupBy("src", "dst").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("src_pos").cast("int").alias("src_pos"),
                    F.col("dst_pos").cast("int").alias("dst_pos"),
                    F.col("weight").cast("int").alias("weight"),
                )
            )
        ).alias("links")
    )
    return per_pair.groupBy("src").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("dst", "links")))).alias("out")
    )


def transition_table(moves: DataFrame) -> DataFrame:
    """``(src, dst, n, total, p)``: the first-order chain of observed moves.

    Totals are summed before they are shuffled, and the join back can be
    split, so a hub's distinct targets needn't meet in one task.
    """
    counts = moves.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("src").agg(F.sum("n").alias("total"))
    return counts.join(totals, "src").select("src", "dst", "n", "total", (F.col("n") / F.col("total")).alias("p"))
