"""Sequence operators: ordered histories in, rows of visits, links and moves out.

A history is kept as rows until it is truncated: the last ``n`` entries of a
key are a top-k per key (``row_number`` over a descending order, filtered to
``<= n``), which Spark plans as a ``WindowGroupLimit`` that cuts every key to
``n`` rows on the map side.  No key is ever held whole, however long its
history, and the kept rows are few enough to collect into a short array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP_LAST = 6


def _desc_nulls_last(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.desc_nulls_last()


def _columns(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def last_n_visits(
    rows: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[str],
    item: str | Column,
    n: int = KEEP_LAST,
    distinct_rows: bool = False,
) -> DataFrame:
    """Visits ``(key, pos, item)`` of the last ``n`` entries of every key (one column or several).

    ``order_by`` orders a history ascending with nulls first; the oldest kept
    entry gets ``pos = 0``.  Rows with a null item are dropped first.

    With ``distinct_rows`` exact repeated rows (over key, order columns and
    item) count once.  Entries are then ranked with ``dense_rank``, under
    which exact copies share a rank, so the map-side top-k may run before
    the copies are removed: each map task keeps at most ``n`` distinct
    entries per key (and their copies), one shuffle by key follows, and the
    dedupe runs on data already partitioned by key.  A key or a group of
    copies holding a large share of all rows is cut down before it moves.
    """
    item_col = F.col(item) if isinstance(item, str) else item
    keys = _columns(key)
    base = rows.select(*keys, *[F.col(c) for c in order_by], item_col.alias("item"))
    base = base.where(F.col("item").isNotNull())
    per_key = Window.partitionBy(*keys)
    if distinct_rows:
        newest = per_key.orderBy(
            *[_desc_nulls_last(c) for c in order_by], _desc_nulls_last("item")
        )
        kept = base.withColumn("_rn", F.dense_rank().over(newest)).where(F.col("_rn") <= n).dropDuplicates()
    else:
        newest = per_key.orderBy(*[_desc_nulls_last(c) for c in order_by])
        kept = base.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= n)
    return kept.select(
        *keys,
        (F.count(F.lit(1)).over(per_key) - F.col("_rn")).cast("int").alias("pos"),
        F.col("item"),
    )


def sequences_from_visits(visits: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """``(key, items)`` with items in position order.

    ``visits`` must hold few rows per key (it comes from ``last_n_visits``);
    the grouping reuses the window's partitioning, so it adds no shuffle.
    """
    return visits.groupBy(*_columns(key)).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("pos"), F.col("item")))),
            lambda e: e["item"],
        ).alias("items")
    )


def keep_last(sequences: DataFrame, n: int = KEEP_LAST, items: str = "items") -> DataFrame:
    """Keep the last ``n`` items of an array column (positions restart at 0)."""
    size = F.size(items)
    return sequences.withColumn(
        items, F.slice(items, F.greatest(size - F.lit(n) + F.lit(1), F.lit(1)), n)
    )


def visits(
    sequences: DataFrame, key: str, items: str = "items", carry: Sequence[str] = ()
) -> DataFrame:
    """One row per item occurrence: ``(key, pos, item)`` plus ``carry`` columns."""
    return sequences.select(F.col(key), *carry, F.posexplode(items).alias("pos", "item")).select(
        key, F.col("pos").cast("int").alias("pos"), "item", *carry
    )


def forward_links(
    sequences: DataFrame, key: str, items: str = "items", carry: Sequence[str] = ()
) -> DataFrame:
    """Every pair of positions ``i < j`` in a sequence, weighted ``j - i``.

    Self-pairs and repeated pairs are kept.  The pairs are generated inside
    each row by two nested explodes (the second over the suffix after ``i``),
    so no join is needed and a sequence of length ``L`` yields exactly
    ``L(L-1)/2`` rows.
    """
    firsts = sequences.select(
        F.col(key), *carry, F.col(items), F.posexplode(items).alias("src_pos", "src")
    )
    pairs = firsts.select(
        F.col(key),
        *carry,
        F.col("src"),
        F.col("src_pos"),
        F.posexplode(F.slice(F.col(items), F.col("src_pos") + 2, F.size(items))).alias("off", "dst"),
    )
    return pairs.select(
        F.col(key),
        F.col("src"),
        F.col("src_pos").cast("int").alias("src_pos"),
        F.col("dst"),
        (F.col("src_pos") + F.col("off") + 1).cast("int").alias("dst_pos"),
        (F.col("off") + 1).cast("int").alias("weight"),
        *carry,
    )


def adjacent_pairs(sequences: DataFrame, key: str, items: str = "items") -> DataFrame:
    """Consecutive moves ``(key, pos, src, dst)``: the item at ``pos`` and the next one."""
    exploded = sequences.select(F.col(key), F.col(items), F.posexplode(items).alias("pos", "src"))
    return exploded.where(F.col("pos") < F.size(items) - 1).select(
        F.col(key),
        F.col("pos").cast("int").alias("pos"),
        F.col("src"),
        F.get(F.col(items), F.col("pos") + 1).alias("dst"),
    )


def start_items(sequences: DataFrame, key: str, items: str = "items") -> DataFrame:
    """The first item of every non-empty sequence; equal items stay separate rows."""
    return sequences.where(F.size(items) > 0).select(F.col(key), F.get(F.col(items), 0).alias("item"))


def co_occurring_pairs(sequences: DataFrame, key: str, items: str = "items") -> DataFrame:
    """Distinct unordered pairs ``(a < b)`` of different items sharing a sequence.

    This is the simple undirected graph behind components and triangles.
    The distinct is a hash aggregate with a partial step, so repeated pairs
    collapse before the shuffle.
    """
    links = forward_links(sequences, key, items)
    return (
        links.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )


def pair_counts(sequences: DataFrame, key: str, items: str = "items") -> DataFrame:
    """``(a, b, w)``: how many pairs of positions hold two different items ``a < b``."""
    links = forward_links(sequences, key, items).where(F.col("src") != F.col("dst"))
    return links.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.count(F.lit(1)).alias("w")
    )


def sequences_from_rows(
    rows: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[str],
    item: str | Column,
    n: int = KEEP_LAST,
    distinct_rows: bool = False,
) -> DataFrame:
    """``(key, items)`` from any table of ordered rows: the last ``n`` items per key."""
    return sequences_from_visits(last_n_visits(rows, key, order_by, item, n, distinct_rows), key)
