"""Orderings: global positions and per-group top-k.

``row_number`` over an unpartitioned window moves every row into one task.
``with_position`` instead range-partitions on the sort key, numbers rows
inside each range partition, and adds the row counts of the earlier
partitions -- the same idea as a prefix sum over partition sizes.  Only one
small row per partition reaches the offset computation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopgraph.session import scratch_folder

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``name`` column giving each row's place in ``order_by``.

    ``order_by`` must be a total order (end it with a unique column) so the
    numbering is reproducible.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    local = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    folder = scratch_folder(spark, "positions")
    ranged.withColumns({"_part": F.spark_partition_id(), "_local": local}).write.parquet(folder)
    ids = spark.read.parquet(folder)
    sizes = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # At most ``n`` rows: one per range partition.
    offsets = sizes.select(
        "_part",
        F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"),
    )
    out = ids.join(F.broadcast(offsets), "_part")
    return out.withColumn(
        name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1).cast("long")
    ).drop("_part", "_local", "_offset")


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Rows ranked ``1..k`` within each group.

    ``row_number`` filtered to ``<= k`` becomes a ``WindowGroupLimit``: each
    map task keeps only its top ``k`` per group before the shuffle.
    """
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def rank_in_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Full ranking ``1..`` within each group; a group may be larger than a task.

    All rows are numbered in the order of group and ``order_by``, and each
    group's first number is taken off.  Rows with a null in ``group_by`` go.
    """
    placed = with_position(df, [*map(F.col, group_by), *order_by], name)
    first = placed.groupBy(*group_by).agg(F.min(name).alias("_first"))
    return placed.join(first, list(group_by)).withColumn(name, F.col(name) - F.col("_first") + 1).drop("_first")


def score_order(score: str, item: str = "item", digits: int = 9) -> list[Column]:
    """Highest score first, the score rounded to ``digits``; ties by item."""
    return [F.round(F.col(score), digits).desc(), F.col(item).asc()]


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order_by`` with a 1-based ``name`` column.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged on one
    task, so only ``k`` rows per partition move; the numbering then runs
    over those ``k`` rows alone.
    """
    top = df.orderBy(*order_by).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order_by)).cast("int").alias(name), "*")
