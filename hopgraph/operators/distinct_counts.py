"""Approximate distinct counts that can be stored and combined later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketches have two to this power registers: a standard error of 1.6 percent, and small counts are exact.
SKETCH_SIZE = 12


def distinct_sketches(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``(keys..., sketch)``: what is needed to count different values over any union of keys."""
    return rows.groupBy(*keys).agg(F.hll_sketch_agg(value, SKETCH_SIZE).alias("sketch"))


def combined_counts(sketches: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``(keys..., name)``: different values over all sketches of each key."""
    return sketches.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("long").alias(name))
