"""Undirected item graphs on numeric ids, written once for iterative jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.plans.iterate import RoundStore


@dataclass(frozen=True)
class NumberedGraph:
    """``ids(item, node)`` and ``links(a, b, w)`` with every link in both directions."""

    ids: DataFrame
    links: DataFrame

    @property
    def nodes(self) -> DataFrame:
        return self.ids.select("node")

    def named(self, per_node: DataFrame) -> DataFrame:
        """Rows about nodes with the node's ``item`` in place of its number."""
        rest = [c for c in per_node.columns if c != "node"]
        return self.ids.join(per_node, "node").select("item", *rest)


def numbered(store: RoundStore, items: DataFrame, pairs: DataFrame) -> NumberedGraph:
    """Number the items and write both tables to ``store``.

    ``pairs`` is ``(a, b)`` or ``(a, b, w)``: each pair of different items once.
    Without a weight every link weighs 1.
    """
    ids = store.table("ids", lambda: items.select("item").distinct().withColumn("node", F.monotonically_increasing_id()))

    def links() -> DataFrame:
        weight = F.col("w") if "w" in pairs.columns else F.lit(1)
        first = ids.select(F.col("item").alias("a"), F.col("node").alias("_a"))
        second = ids.select(F.col("item").alias("b"), F.col("node").alias("_b"))
        named = pairs.select("a", "b", weight.cast("long").alias("w")).join(first, "a").join(second, "b")
        ends = F.explode(F.array(F.struct(F.col("_a").alias("a"), F.col("_b").alias("b")),
                                 F.struct(F.col("_b").alias("a"), F.col("_a").alias("b"))))
        return named.select(ends.alias("e"), "w").select("e.a", "e.b", "w")

    return NumberedGraph(ids, store.table("links", links))
