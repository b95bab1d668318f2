"""Reproducible pseudo-random draws as column expressions.

``rand(seed)`` depends on how rows are partitioned, so a rerun on another
cluster would walk differently.  A draw here is a pure function of
``(seed, walk, step)``: the first 15 hex digits (60 bits) of an MD5 digest,
taken modulo the number of choices.  The same seed gives the same rows on
any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashed_draw(seed: int, *parts: Column) -> Column:
    """A non-negative 60-bit integer determined by ``seed`` and ``parts``."""
    text = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def draw_below(total: Column, seed: int, *parts: Column) -> Column:
    """A draw in ``[0, total)``."""
    return F.pmod(hashed_draw(seed, *parts), total)
