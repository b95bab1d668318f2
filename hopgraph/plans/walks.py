"""Random walks over observed moves, simulated and exact.

A walk starts at a uniform draw from the start multiset and moves to a
uniform draw from the current item's successor multiset, stopping at an
item without moves or after ``steps - 1`` moves.

``step_distribution`` computes the exact probabilities the walks estimate:
``p_0(v) = starts at v / N`` and ``p_{t+1}(v) = sum_u p_t(u) P(u, v)``, one
join and one aggregation per step.

``random_walks`` samples with draws that are pure functions of ``(seed,
walk, step)`` (see ``hopgraph.functions.draws``), so the same seed gives
the same walks on any cluster.  A draw picks a position in a cumulative
count range; finding the range is a range lookup that Spark has no join
for, so ranges are cut into blocks and joined on ``(key, block)`` with a
range filter.  The block width is each key's average range length, which
keeps the expected number of candidate rows per walker at two or fewer --
a hub with thousands of targets does not multiply its walkers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopgraph.functions.draws import draw_below
from hopgraph.operators.ordering import rank_in_group, score_order, top_k_per_group
from hopgraph.plans.iterate import RoundStore

STEPS = 6
WALKS = 10_000
SEED = 42
TOP_K = 10
START_BUCKETS = 64
TARGET_BUCKETS = 64


def start_distribution(starts: DataFrame) -> DataFrame:
    """``(step=0, item, p)``: the share of starts at each item."""
    n = starts.count()
    counts = starts.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.lit(0).alias("step"), "item", (F.col("n") / F.lit(float(n))).alias("p"))


def step_distribution(
    starts: DataFrame, transitions: DataFrame, steps: int = STEPS, state_dir: str | None = None
) -> DataFrame:
    """``(step, item, p)`` for steps ``0 .. steps-1`` and every item with ``p > 0``.

    Each step is written once (``RoundStore``), so every step's plan is one
    join and one aggregation, and a stopped job resumes at its last step.
    A step's table has one row per reachable item.
    """
    spark = starts.sparkSession
    store = RoundStore(spark, state_dir, "step-distribution")
    chain = store.table("chain", lambda: transitions.select("src", "dst", F.col("p").alias("pt")))
    last = store.last_round()
    if last is None:
        current = store.save(0, start_distribution(starts).select("item", "p"))
        last = 0
    else:
        current = store.load(last)
    for t in range(last + 1, steps):
        moved = current.join(chain, current["item"] == chain["src"]).select(
            F.col("dst").alias("item"), (F.col("p") * F.col("pt")).alias("p")
        )
        current = store.save(t, moved.groupBy("item").agg(F.sum("p").alias("p")))
    out = None
    for t in range(steps):
        part = store.load(t).select(F.lit(t).alias("step"), "item", "p")
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("p") > 0).select(F.col("step").cast("int").alias("step"), "item", "p")


def ranked_steps(dist: DataFrame) -> DataFrame:
    """``(step, rank, item, p)``: full ranking within each step, by p (9 decimals), then item."""
    ranked = rank_in_group(dist, ["step"], score_order("p"))
    return ranked.select("step", F.col("rank").cast("int").alias("rank"), "item", "p")


def top_steps(dist: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(step, rank, item, p)``: the ``k`` most likely items of every step."""
    top = top_k_per_group(dist, ["step"], score_order("p"), k)
    return top.select("step", F.col("rank").cast("int").alias("rank"), "item", "p")


def step_report(spark: SparkSession, top: DataFrame, steps: int = STEPS) -> DataFrame:
    """``(step, line)``: ``Term k: a, b, c`` for ``k = 1..steps``, names in rank order.

    A step without items still gets its line, ``Term k: ``.
    """
    names = top.groupBy("step").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "item"))), lambda e: e["item"]),
            ", ",
        ).alias("names")
    )
    all_steps = spark.range(steps).select(F.col("id").cast("int").alias("step"))
    joined = all_steps.join(names, "step", "left")
    return joined.select(
        (F.col("step") + 1).cast("int").alias("step"),
        F.concat(
            F.lit("Term "), (F.col("step") + 1).cast("string"), F.lit(": "),
            F.coalesce("names", F.lit("")),
        ).alias("line"),
    )


def _blocked_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Replicate each ``[lo, hi)`` range into the blocks it overlaps.

    The block width of a key is the ceiling of its average range length.
    """
    width = F.greatest(F.ceil(F.col("_total") / F.col("_count")), F.lit(1)).cast("long")
    stats = ranges.withColumn("_width", width)
    return stats.withColumn(
        "_block",
        F.explode(
            F.sequence(
                F.floor(F.col("lo") / F.col("_width")), F.floor((F.col("hi") - 1) / F.col("_width"))
            )
        ),
    )


def _key_table(blocked: DataFrame, keys: list[str]) -> DataFrame:
    """``(keys, _total, _width)``: one row for each key of the ranges."""
    return blocked.select(*keys, "_total", "_width").distinct()


def _range_lookup(points: DataFrame, blocked: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Attach to every point ``(keys, _width, r)`` the ``value`` of the range holding ``r``."""
    p = points.withColumn("_block", F.floor(F.col("r") / F.col("_width")).cast("long")).drop("_width")
    joined = p.join(blocked.select(*keys, "_block", "lo", "hi", F.col(value).alias("_value")), [*keys, "_block"])
    return joined.where((F.col("r") >= F.col("lo")) & (F.col("r") < F.col("hi"))).drop("_block", "lo", "hi")


def start_ranges(starts: DataFrame, buckets: int = START_BUCKETS) -> DataFrame:
    """``(_k, item, lo, hi, _total, _count)``: each start item's slice of ``[0, N)``.

    A two-level prefix sum: items are hashed into ``buckets``; bucket
    totals (one row per bucket) give each bucket's offset and a window per
    bucket gives each item's offset inside it, so no window spans all items.
    """
    counts = starts.groupBy("item").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "_bucket", F.pmod(F.xxhash64("item"), F.lit(buckets))
    )
    inner = Window.partitionBy("_bucket").orderBy("item").rowsBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn("_local", F.coalesce(F.sum("n").over(inner), F.lit(0)))
    per_bucket = counts.groupBy("_bucket").agg(F.sum("n").alias("_bn"), F.count(F.lit(1)).alias("_bc"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_bucket",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_offset"),
        F.sum("_bn").over(Window.partitionBy(F.lit(0))).alias("_total"),
        F.sum("_bc").over(Window.partitionBy(F.lit(0))).alias("_count"),
    )
    ranged = local.join(F.broadcast(offsets), "_bucket")
    lo = F.col("_offset") + F.col("_local")
    return ranged.select(
        F.lit(0).alias("_k"), "item", lo.alias("lo"), (lo + F.col("n")).alias("hi"), "_total", "_count"
    )


def successor_ranges(transitions: DataFrame, buckets: int = TARGET_BUCKETS) -> DataFrame:
    """``(src, dst, lo, hi, _total, _count)``: each move's slice of ``[0, total(src))``.

    A two-level prefix sum like that of ``start_ranges``: a source's targets are
    hashed into ``buckets``, so a hub's targets are spread over many tasks.
    """
    bucket = F.pmod(F.xxhash64("dst"), F.lit(buckets)).alias("_bucket")
    moves = transitions.select("src", "dst", "n", F.col("total").alias("_total"), bucket)
    inner = Window.partitionBy("src", "_bucket").orderBy("dst").rowsBetween(Window.unboundedPreceding, -1)
    local = moves.withColumn("_local", F.coalesce(F.sum("n").over(inner), F.lit(0)))
    per_bucket = moves.groupBy("src", "_bucket").agg(F.sum("n").alias("_bn"), F.count(F.lit(1)).alias("_bc"))
    before = Window.partitionBy("src").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "src",
        "_bucket",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_offset"),
        F.sum("_bc").over(Window.partitionBy("src")).alias("_count"),
    )
    lo = F.col("_offset") + F.col("_local")
    return local.join(offsets, ["src", "_bucket"]).select(
        "src", "dst", lo.alias("lo"), (lo + F.col("n")).alias("hi"), "_total", "_count"
    )


def sample_starts(
    spark: SparkSession, starts: DataFrame, n: int = WALKS, seed: int = SEED
) -> DataFrame:
    """``(walk_id, item)``: exactly ``n`` draws with replacement from ``starts``."""
    total = starts.count()
    if total == 0:
        return spark.createDataFrame([], "walk_id long, item string")
    blocked = _blocked_ranges(start_ranges(starts), ["_k"])
    walkers = spark.range(n).select(
        F.col("id").alias("walk_id"),
        F.lit(0).alias("_k"),
        draw_below(F.lit(total), seed, F.col("id"), F.lit(0)).alias("r"),
    )
    width = _key_table(blocked, ["_k"]).select("_k", "_width")  # one row
    picked = _range_lookup(walkers.join(width, "_k"), blocked, ["_k"], "item")
    return picked.select("walk_id", F.col("_value").alias("item"))


def random_walks(
    spark: SparkSession,
    starts: DataFrame,
    transitions: DataFrame,
    n: int = WALKS,
    steps: int = STEPS,
    seed: int = SEED,
    state_dir: str | None = None,
) -> DataFrame:
    """``(walk_id, step, item)``: ``n`` seeded walks of at most ``steps`` positions.

    The blocked successor ranges and one row per source with its total are
    written once, and every step's walkers are written too, so each step is a
    flat plan.
    """
    store = RoundStore(spark, state_dir, "random-walks")
    blocked = store.table("successor_blocks", lambda: _blocked_ranges(successor_ranges(transitions), ["src"]))
    last = store.last_round()
    if last is None:
        current = store.save(0, sample_starts(spark, starts, n, seed))
        last = 0
    else:
        current = store.load(last)
    totals = store.table("sources", lambda: _key_table(blocked, ["src"]))
    for s in range(last + 1, steps):
        here = current.join(totals, current["item"] == totals["src"]).select(
            "walk_id", "src", "_width", draw_below(F.col("_total"), seed, F.col("walk_id"), F.lit(s)).alias("r")
        )
        moved = _range_lookup(here, blocked, ["src"], "dst")
        current = store.save(s, moved.select("walk_id", F.col("_value").alias("item")))
    out = None
    for s in range(steps):
        part = store.load(s).select("walk_id", F.lit(s).alias("step"), "item")
        out = part if out is None else out.unionByName(part)
    return out.select("walk_id", F.col("step").cast("int").alias("step"), "item")


def step_occupancy(walks: DataFrame) -> DataFrame:
    """``(step, item, n)``: walkers per step and item."""
    return walks.groupBy("step", "item").agg(F.count(F.lit(1)).alias("n"))
