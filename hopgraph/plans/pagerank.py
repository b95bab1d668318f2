"""PageRank variants over the sequence graph.

* ``weighted_pagerank``: a fixed number of damped rounds with gap-weighted
  edge shares, ``r'(v) = (1-d) + d * sum_u r(u) w(u,v) / W(u)``, starting
  from ``r = 1``.  Dead-end mass is lost; nothing is rescaled.
* ``converged_pagerank``: the delta formulation run to a tolerance.  Every
  vertex starts with ``rank = delta = 1-d``; each round the vertices whose
  delta exceeds ``tol`` send ``delta * m(u,v)/M(u)`` along their out-links
  (shares count parallel links, weights are ignored), a vertex's new delta
  is ``d`` times what it received, and it is added to its rank.  The run
  stops when no delta exceeds ``tol``.

Rounds are persisted through ``RoundStore`` and work on numeric vertex ids, which
are given once per run; Spark picks each join's way from the tables' sizes.
The converged variant runs several rounds per persisted step and takes the
largest delta while the step is written: once no delta exceeds ``tol`` nobody
sends, every later delta is 0 and the ranks stop changing, so finishing a
step past convergence gives the same result with fewer jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.plans.flow import DAMPING, source_shares
from hopgraph.plans.iterate import RoundStore

TOLERANCE = 1e-4
ROUNDS = 10
ROUNDS_PER_STEP = 4


def _numbered(store: RoundStore, vertices: DataFrame, name: str, edges: DataFrame, measure: str):
    """Vertices with a numeric ``id``, and edge shares between ids; both written once per run."""
    ids = store.table("ids", lambda: vertices.select(name, F.monotonically_increasing_id().alias("id")))

    def shares() -> DataFrame:
        source = ids.select(F.col(name).alias("src"), F.col("id").alias("_src"))
        target = ids.select(F.col(name).alias("dst"), F.col("id").alias("_dst"))
        named = source_shares(edges, measure).join(source, "src").join(target, "dst")
        return named.select(F.col("_src").alias("src"), F.col("_dst").alias("dst"), "share").repartition("src")

    return ids, store.table("shares", shares)


def _received(shares: DataFrame, mass: DataFrame) -> DataFrame:
    """``(id, received)`` when every source ``id`` sends its ``mass`` along its edges."""
    sent = shares.join(mass, shares["src"] == mass["id"]).select("dst", (F.col("mass") * F.col("share")).alias("m"))
    return sent.groupBy(F.col("dst").alias("id")).agg(F.sum("m").alias("received"))


def weighted_pagerank(
    spark: SparkSession,
    vertices: DataFrame,
    edges: DataFrame,
    rounds: int = ROUNDS,
    damping: float = DAMPING,
    state_dir: str | None = None,
) -> DataFrame:
    """``(item, score)`` after ``rounds`` damped rounds from ``r = 1``.

    A ``state_dir`` must hold the state of the same graph and damping or none;
    with fewer rounds than it holds, the result is that of the round asked for.
    """
    store = RoundStore(spark, state_dir, "weighted-pagerank")
    ids, shares = _numbered(store, vertices, "item", edges, "weight")
    last = store.last_round()
    if last is None:
        last = 0
        store.save(0, ids.select("id", F.lit(1.0).alias("mass")))
    last = min(last, rounds)
    ranks = store.load(last)
    for k in range(last + 1, rounds + 1):
        score = F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("received", F.lit(0.0))
        ranks = store.save(k, ids.join(_received(shares, ranks), "id", "left").select("id", score.alias("mass")))
    return ids.join(ranks, "id").select("item", F.col("mass").alias("score"))


def _delta_round(state: DataFrame, shares: DataFrame, damping: float, tol: float) -> DataFrame:
    active = state.where(F.col("delta") > tol).select("id", F.col("delta").alias("mass"))
    new_delta = F.lit(damping) * F.coalesce(F.col("received"), F.lit(0.0))
    joined = state.join(_received(shares, active), "id", "left")
    return joined.select("id", (F.col("rank") + new_delta).alias("rank"), new_delta.alias("delta"))


def converged_pagerank(
    spark: SparkSession,
    nodes: DataFrame,
    link_counts: DataFrame,
    tol: float = TOLERANCE,
    damping: float = DAMPING,
    state_dir: str | None = None,
    rounds_per_step: int = ROUNDS_PER_STEP,
    max_rounds: int = 10_000,
) -> DataFrame:
    """``(node, rank)`` by the delta recurrence, run until no delta exceeds ``tol``.

    ``nodes`` has one column ``node``; ``link_counts`` is ``(src, dst,
    n_links)`` over the same node values.  A ``state_dir`` must hold the state
    of the same graph and parameters or none.
    """
    store = RoundStore(spark, state_dir, "converged-pagerank")
    ids, shares = _numbered(store, nodes, "node", link_counts, "n_links")
    largest = F.max("delta")
    last = store.last_round()
    if last is None:
        last = 0
        start = F.lit(1.0 - damping)
        state, seen = store.save_observed(0, ids.select("id", start.alias("rank"), start.alias("delta")), delta=largest)
    else:
        state = store.load(last)
        seen = {"delta": state.agg(largest).first()[0]}
    while (seen["delta"] or 0.0) > tol:
        if last >= max_rounds:
            raise RuntimeError(f"PageRank did not converge within {max_rounds} rounds")
        step = state
        for _ in range(rounds_per_step):
            step = _delta_round(step, shares, damping, tol)
        last += rounds_per_step
        state, seen = store.save_observed(last, step, delta=largest)
    return ids.join(state, "id").select("node", "rank")
