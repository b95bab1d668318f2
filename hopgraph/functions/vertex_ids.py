"""Numeric vertex ids for id-based graph tables.

``xxhash64`` gives 64-bit ids, where a collision among a few million names
is vanishingly unlikely; ``java`` gives the 32-bit Java string hash that
id-based programs written against ``String.hashCode`` use, where collisions
become likely near a hundred thousand names.  Either way ``vertex_ids``
checks and raises when two distinct items share an id, because an id graph
would silently merge them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.functions.java_hash import java_string_hash

SCHEMES = ("xxhash64", "java")


def id_column(item: str, scheme: str = "xxhash64"):
    if scheme == "xxhash64":
        return F.xxhash64(item)
    if scheme == "java":
        return java_string_hash(item)
    raise ValueError(f"unknown id scheme {scheme!r}; use one of {SCHEMES}")


def id_collisions(ids: DataFrame) -> DataFrame:
    """``(id, items)`` for every id shared by two or more distinct items."""
    grouped = ids.groupBy("id").agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("item")).alias("items")
    )
    return grouped.where(F.col("_n") > 1).select("id", "items")


def vertex_ids(items: DataFrame, scheme: str = "xxhash64", check: bool = True) -> DataFrame:
    """``(id, item)`` for the distinct items of ``items``; raises on a collision when ``check``."""
    ids = items.select("item").distinct().select(id_column("item", scheme).alias("id"), "item")
    if check:
        clash = id_collisions(ids).limit(1).collect()
        if clash:
            raise ValueError(f"vertex id {clash[0]['id']} is shared by {list(clash[0]['items'])}")
    return ids
