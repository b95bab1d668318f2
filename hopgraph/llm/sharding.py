"""Shards of near equal size by a k-d tree over the documents' metadata.

The root cell holds all rows.  A cell that must give ``k`` shards is cut along
its widest metadata dimension, at the weighted quantile that leaves
``k // 2 / k`` of its bytes on the lower side, until every cell is one shard.
All cells of a level are cut together: a histogram of bytes per cell finds the
bin that holds each quantile, and the next histogram looks inside that bin.

A row's place along a dimension is a 62-bit number: its value within the
dimension's range, then a hash of the row, so that equal values can be cut too.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopgraph.llm.storage import written

SHARDS = 40
#: Bits of a place that its value takes, and that the row's hash takes.
VALUE_BITS, TIE_BITS = 31, 31
#: Bins of one histogram; a cut is searched in ever narrower ones.
BINS_LOG2 = 10


@dataclass
class Cell:
    """A box of places, cut at ``at`` along ``axis`` unless it is one shard."""

    shards: int
    first_shard: int
    low: list[int]
    high: list[int]
    axis: int = 0
    at: int = 0
    sides: list[Cell] = field(default_factory=list)


def _places(df: DataFrame, dimensions: list[Column], row: Column) -> list[Column]:
    """Each dimension scaled to its range; null counts as the lowest value."""
    values = [d.cast("double") for d in dimensions]
    ends = df.agg(*(f(v) for v in values for f in (F.min, F.max))).first()
    places = []
    for i, v in enumerate(values):
        low, high = ends[2 * i] or 0.0, ends[2 * i + 1] or 0.0
        share = (v - F.lit(low)) / F.lit((high - low) or 1.0)
        scaled = F.floor(F.coalesce(share, F.lit(0.0)) * (2**VALUE_BITS - 1)).cast("long")
        tie = F.shiftrightunsigned(F.xxhash64(row, F.lit(i)), 64 - TIE_BITS)
        places.append(F.shiftleft(scaled, TIE_BITS).bitwiseOR(tie))
    return places


def _where(cell: Cell, leaf) -> Column:
    """``leaf(cell)`` of the cell that a row falls into."""
    if not cell.sides:
        return leaf(cell)
    lower, upper = (_where(side, leaf) for side in cell.sides)
    return F.when(F.col(f"_place{cell.axis}") < cell.at, lower).otherwise(upper)


def _cut_level(rows: DataFrame, root: Cell, cells: list[Cell], size: str) -> None:
    """Find where each of these cells is cut and give it two sides."""
    for c in cells:
        c.axis = max(range(len(c.low)), key=lambda i: c.high[i] - c.low[i])
    open_bins = {id(c): (c.low[c.axis], c.high[c.axis], 0, None) for c in cells}
    number = {id(c): i for i, c in enumerate(cells)}
    while open_bins:

        def bin_of(cell: Cell) -> Column:
            if id(cell) not in open_bins:
                return F.lit(None).cast("struct<cell:int,bin:long>")
            low, high, _, _ = open_bins[id(cell)]
            place = F.col(f"_place{cell.axis}")
            width = max(1, -(-(high - low) // 2**BINS_LOG2))
            inside = F.struct(
                F.lit(number[id(cell)]).alias("cell"),
                F.expr(f"(_place{cell.axis} - {low}L) div {width}L").alias("bin"),
            )
            return F.when((place >= low) & (place < high), inside)

        found = (
            rows.select(_where(root, bin_of).alias("at"), size)
            .where("at is not null")
            .groupBy("at.cell", "at.bin")
            .agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows"))
            .collect()  # cells of a level x bins
        )
        for cell in cells:
            if id(cell) not in open_bins:
                continue
            low, high, before, total = open_bins[id(cell)]
            bins = sorted((r for r in found if r["cell"] == number[id(cell)]), key=lambda r: r["bin"])
            total = total if total is not None else sum(r["bytes"] for r in bins)
            goal = total * (cell.shards // 2) / cell.shards
            width = max(1, -(-(high - low) // 2**BINS_LOG2))
            for r in bins:
                if before + r["bytes"] >= goal:
                    break
                before += r["bytes"]
            else:
                del open_bins[id(cell)]
                cell.at = high
                continue
            start = low + r["bin"] * width
            if r["rows"] > 1 and width > 1:
                open_bins[id(cell)] = (start, min(start + width, high), before, total)
            else:  # the row at the quantile goes to the side that it fits better
                del open_bins[id(cell)]
                cell.at = start if before + r["bytes"] - goal > goal - before else start + width
    for c in cells:
        upper_low, lower_high = c.low.copy(), c.high.copy()
        upper_low[c.axis] = lower_high[c.axis] = c.at
        half = c.shards // 2
        c.sides = [
            Cell(half, c.first_shard, c.low, lower_high),
            Cell(c.shards - half, c.first_shard + half, upper_low, c.high),
        ]


def numbered(df: DataFrame, group: str, part: str, row: str, name: str) -> DataFrame:
    """Adds a number from 0 without gaps within each ``group``.

    Rows are numbered within each ``(group, part)`` first and then moved up by
    the counts of the parts before, so that no task holds a whole group.
    """
    inside = Window.partitionBy(group, part).orderBy(row)
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(group, part).agg(F.count(F.lit(1)).alias("_n"))
    bases = counts.select(group, part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    local = df.withColumn(name, F.row_number().over(inside) - 1)
    return local.join(bases, [group, part]).withColumn(name, F.col(name) + F.col("_base")).drop("_base")


def kd_shards(
    df: DataFrame, size: Column, dimensions: list[Column], keep: dict[str, Column], shards: int = SHARDS
) -> DataFrame:
    """The ``keep`` columns of every row with ``size``, ``shard`` and ``slot``.

    ``dimensions`` are numeric columns of metadata; ``size`` is a row's weight
    in bytes.  Shards differ by about the size of a document.  Slots number a
    shard's rows from 0 without gaps.  Null metadata counts as the lowest
    value, repeated rows are placed one by one, and an empty table gives no
    rows.
    """
    names = [f"_dimension{i}" for i in range(len(dimensions))]
    table = written(
        df.select(
            *(c.alias(n) for n, c in keep.items()),
            size.cast("long").alias("size"),
            *(c.cast("double").alias(n) for n, c in zip(names, dimensions)),
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "metadata",
    )
    places = _places(table, [F.col(n) for n in names], F.col("_row"))
    rows = reduce(lambda t, i: t.withColumn(f"_place{i}", places[i]), range(len(places)), table)
    full = 2 ** (VALUE_BITS + TIE_BITS)
    root = Cell(shards, 0, [0] * len(places), [full] * len(places))
    level = [root]
    while level := [c for c in level if c.shards > 1]:
        _cut_level(rows, root, level, "size")
        level = [side for c in level for side in c.sides]
    placed = rows.select(
        *keep, "size", "_part", "_row", _where(root, lambda c: F.lit(c.first_shard)).alias("shard")
    )
    return numbered(placed, "shard", "_part", "_row", "slot").select(*keep, "size", "shard", "slot")


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Documents in shards of near equal bytes, by id, size, language and source.

    A document's size is its text's UTF-8 bytes plus 16; a null text has none.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = F.octet_length(text) + 16
    placed = kd_shards(
        documents,
        size,
        [F.col("doc_id"), size, F.crc32(F.col("lang").cast("binary")), F.crc32(F.col("source").cast("binary"))],
        {"doc_id": F.col("doc_id"), "text_crc32": F.crc32(text)},
        shards,
    )
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int"),
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
