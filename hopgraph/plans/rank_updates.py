"""PageRank kept current: after a change of the graph, stored ranks are corrected, not computed afresh.

The rank solves ``rank(v) = (1-d) + d * sum_u rank(u) * share(u, v)``.  Next to
each rank its residual is stored: how much the right side exceeds the rank.  A
push adds an item's residual to its rank and sends ``d`` times it along the
item's links; pushing ends when no residual exceeds the tolerance.

When links change, only the residuals of their targets do: by the source's rank
times the change of its share.  Residuals can then be negative.  Pushing starts
from these few items, so the work follows the change and not the graph.

With all residuals within ``tol``, every rank is within ``tol / (1-d)`` of its
exact value, relative to that value, because the exact ranks are what residuals
of ``1-d`` everywhere add up to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.plans.flow import DAMPING, source_shares
from hopgraph.plans.iterate import RoundStore
from hopgraph.sources.published import PublishedTables

#: Ranks are then within 0.07 percent of the exact ones.
TOLERANCE = 1e-4
PUSHES_PER_STEP = 4


def _push(state: DataFrame, shares: DataFrame, damping: float, tol: float) -> DataFrame:
    """One push of all items whose residual exceeds ``tol``; ``sent`` counts each item's pushes."""
    due = F.abs("residual") > tol
    mass = state.where(due).select(F.col("item").alias("src"), "residual")
    received = shares.join(mass, "src").groupBy(F.col("dst").alias("item")).agg(F.sum(F.col("residual") * F.col("share")).alias("got"))
    kept = F.when(due, 0.0).otherwise(F.col("residual"))
    return state.join(received, "item", "left").select(
        "item",
        F.when(due, F.col("rank") + F.col("residual")).otherwise(F.col("rank")).alias("rank"),
        (kept + damping * F.coalesce("got", F.lit(0.0))).alias("residual"),
        (F.col("sent") + due.cast("long")).alias("sent"),
    )


def settled(state: DataFrame, shares: DataFrame, store: RoundStore, damping: float, tol: float, max_steps: int = 1000) -> DataFrame:
    """``state (item, rank, residual, sent)`` pushed until no residual exceeds ``tol``."""
    largest = F.max(F.abs("residual"))
    state, seen = store.save_observed(0, state, residual=largest)
    step = 0
    while (seen["residual"] or 0.0) > tol:
        if step == max_steps:
            raise RuntimeError(f"ranks did not settle within {max_steps} steps")
        step += 1
        for _ in range(PUSHES_PER_STEP):
            state = _push(state, shares, damping, tol)
        state, seen = store.save_observed(step, state, residual=largest)
    return state


def changed_residuals(ranks: DataFrame, before: DataFrame, after: DataFrame, damping: float) -> DataFrame:
    """``(item, change)``: what new link shares add to the residuals of their targets."""
    old = before.withColumnRenamed("share", "old")
    both = old.join(after, ["src", "dst"], "full_outer")
    change = F.coalesce("share", F.lit(0.0)) - F.coalesce("old", F.lit(0.0))
    moved = both.select("src", "dst", change.alias("change")).where("change != 0")
    by_rank = moved.join(ranks.select(F.col("item").alias("src"), "rank"), "src")
    return by_rank.groupBy(F.col("dst").alias("item")).agg((damping * F.sum(F.col("rank") * F.col("change"))).alias("change"))


def update_ranks(
    spark: SparkSession,
    items: DataFrame,
    edges: DataFrame,
    out: PublishedTables,
    damping: float = DAMPING,
    tol: float = TOLERANCE,
) -> DataFrame:
    """Publish and return ``ranks (item, rank, residual, sent)`` of the graph as it is now.

    ``items`` has every ``item`` once and ``edges`` is ``(src, dst, n_links)``.  The
    version published last is the start; without one, all ranks start at 0.  Its
    ``shares`` show what changed since, so ``out`` must be used for one graph and
    damping only.  ``sent`` counts the pushes that an item took part in this time.
    """
    store = RoundStore(spark, purpose="rank-updates")
    shares = store.table("shares", lambda: source_shares(edges, "n_links"))
    zero, start = F.lit(0.0), F.lit(1.0 - damping)
    if out.version():
        ranks = out.read("ranks")
        known = ranks.select("item", "rank", "residual")
        joined = items.select("item").join(known, "item", "left").join(
            changed_residuals(known, out.read("shares"), shares, damping), "item", "left"
        )
        residual = F.coalesce("residual", start) + F.coalesce("change", zero)
        state = joined.select("item", F.coalesce("rank", zero).alias("rank"), residual.alias("residual"), F.lit(0).cast("long").alias("sent"))
    else:
        state = items.select("item", zero.alias("rank"), start.alias("residual"), F.lit(0).cast("long").alias("sent"))
    version = out.publish(ranks=settled(state, shares, store, damping, tol), shares=shares)
    return out.read("ranks", version)
