"""Jobs over the employer graph of the placement feed: graph tables and flow rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopgraph.operators import graph_tables as gt
from hopgraph.operators.ordering import score_order, top_k, with_position
from hopgraph.operators.sequences import forward_links, last_n_visits, sequences_from_visits, visits
from hopgraph.plans import flow
from hopgraph.plans.confidence import ranking_confidence
from hopgraph.plans.graph import build_graph, lookup_vertices, take_vertices as take_any
from hopgraph.plans.iterate import RoundStore
from hopgraph.queries.common import placement_graph, placements
from hopgraph.session import scratch_folder
from hopgraph.sources import placements as pl
from hopgraph.sources.tables import read_table

TOP_K = 10

# Calendar years per era of ``flow_rank_by_era``.
ERA_YEARS = 5


def build_employer_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the vertex table and the link table of the placement graph.

    Returns the vertex table as written: ``(item, visits, pos_counts)``.
    """
    g = placement_graph(spark, tables_dir)
    target = out_dir or scratch_folder(spark, "employer-graph")
    g.vertices.write.mode("overwrite").parquet(f"{target}/vertices")
    g.links.select("student_id", "src", "src_pos", "dst", "dst_pos", "weight").write.mode(
        "overwrite"
    ).parquet(f"{target}/links")
    return spark.read.parquet(f"{target}/vertices")


def weighted_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weighted edge per ordered employer pair."""
    return placement_graph(spark, tables_dir).edges


def out_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total outgoing weight and link count of every employer."""
    g = placement_graph(spark, tables_dir)
    return gt.out_weights(g.vertices, g.edges)


def employer_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employer's outgoing links, grouped by target."""
    return gt.adjacency(placement_graph(spark, tables_dir).links)


def take_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any 100 employer vertices with their statistics."""
    return take_any(placement_graph(spark, tables_dir), 100)


def directory_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graph statistics of the directory's employers, by exact canonical name."""
    employers = read_table(spark, tables_dir, "employers").select("employer_id", "name")
    found = lookup_vertices(placement_graph(spark, tables_dir), employers, "name")
    return found.select("employer_id", "name", "visits", "pos_counts")


def flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hop visit-weighted inflow per employer."""
    return flow.flow_rank(placement_graph(spark, tables_dir))


def flow_rank_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow scores with per-visit, per-square-root-visit and per-log-visit adjustments."""
    return flow.flow_rank_normalized(placement_graph(spark, tables_dir))


def ranked_flow_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole flow-score listing with its 1-based position, highest first.

    The scores are written once (one row per employer) before ranking: the
    range partitioning samples its input in a job of its own, and sampling
    the written table spares that job a second pass over the histories.
    """
    target = out_dir or scratch_folder(spark, "flow-scores")
    flow.flow_rank(placement_graph(spark, tables_dir)).write.mode("overwrite").parquet(target)
    ranked = with_position(spark.read.parquet(target), score_order("score"))
    return ranked.select("position", "item", "score")


def top_flow_rank(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` employers with the highest flow score."""
    g = placement_graph(spark, tables_dir)
    scores = flow.flow_scores(g.vertices, g.edges)
    return top_k(scores, score_order("score"), k).select("position", "item", "score", "visits")


def damped_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hop damped weighted rank (every source carries mass 1)."""
    return flow.damped_rank(placement_graph(spark, tables_dir))


def employer_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-weighted inflow against outflow per employer."""
    return flow.net_flow(placement_graph(spark, tables_dir))


def flow_rank_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow scores on the corrected placement table."""
    merged = pl.merge_placement_changes(
        placements(spark, tables_dir), read_table(spark, tables_dir, "placement_changes")
    )
    seqs = pl.truncated_histories(merged)
    return flow.flow_rank(build_graph(seqs, "student_id"))


def flow_rank_by_program(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow scores inside each study program (null program is its own segment)."""
    seqs = placement_graph(spark, tables_dir).sequences
    students = read_table(spark, tables_dir, "students").select("student_id", "program")
    with_program = seqs.join(students, "student_id", "inner")
    v = visits(with_program, "student_id", carry=["program"])
    links = forward_links(with_program, "student_id", carry=["program"])
    return flow.segmented_flow_rank(v, links, "program")


def flow_rank_by_era(spark: SparkSession, tables_dir: str, years: int = ERA_YEARS) -> DataFrame:
    """Flow scores inside each block of ``years`` calendar years: ``(era_start, item, score)``.

    A student's placements are split by the era their term starts in, and
    each (student, era) history keeps its own last six placements, so a move
    counts in an era only when both of its placements started in it.  Eras
    start at multiples of ``years``; placements without a term start form an
    era of their own (null ``era_start``).  The history key is the pair, so
    one student's eras are separate short histories and the era column is
    never a partitioning key on its own.
    """
    era = (F.floor(F.year("term_start") / years) * years).cast("int").alias("era_start")
    keyed = placements(spark, tables_dir).withColumn("student_era", F.struct("student_id", era))
    v = last_n_visits(keyed, "student_era", pl.HISTORY_ORDER, "employer_name", distinct_rows=True)
    seqs = sequences_from_visits(v, "student_era").select(
        "student_era", F.col("student_era.era_start").alias("era_start"), "items"
    )
    occ = visits(seqs, "student_era", carry=["era_start"])
    links = forward_links(seqs, "student_era", carry=["era_start"])
    return flow.segmented_flow_rank(occ, links, "era_start")


def alias_resolved_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow scores after folding variant spellings into directory employers.

    The feed spells about one in seven directory employers differently
    (case, spacing, ``&amp;``), which splits one employer into several
    vertices; resolving names by directory id, then by exact name or alias,
    scores each employer once.
    """
    resolved = pl.resolve_employer_names(placements(spark, tables_dir), read_table(spark, tables_dir, "employers"))
    g = build_graph(pl.truncated_histories(resolved), "student_id")
    return flow.flow_scores(g.vertices, g.edges).select("item", "visits", "score")


def industry_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between industries: ``(src_industry, dst_industry, n, p)``.

    Histories use resolved employer names; an employer outside the
    directory, or without an industry, counts as ``unknown``.  ``p`` is the
    share of moves out of ``src_industry`` that go to ``dst_industry``.
    """
    employers = read_table(spark, tables_dir, "employers")
    resolved = pl.resolve_employer_names(placements(spark, tables_dir), employers)
    moves = build_graph(pl.truncated_histories(resolved), "student_id").moves
    pairs = moves.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    sector = employers.groupBy("name").agg(F.min("industry").alias("industry"))  # names may repeat
    s = sector.select(F.col("name").alias("src"), F.col("industry").alias("src_industry"))
    d = sector.select(F.col("name").alias("dst"), F.col("industry").alias("dst_industry"))
    tagged = pairs.join(s, "src", "left").join(d, "dst", "left").select(
        F.coalesce("src_industry", F.lit("unknown")).alias("src_industry"),
        F.coalesce("dst_industry", F.lit("unknown")).alias("dst_industry"),
        "n",
    )
    counts = tagged.groupBy("src_industry", "dst_industry").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy("src_industry"))
    return counts.select("src_industry", "dst_industry", "n", (F.col("n") / total).alias("p"))


def ranking_confidence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A range for every flow score, and the chance of a top-ten place, from resampled students."""
    return ranking_confidence(placement_graph(spark, tables_dir), RoundStore(spark, purpose="ranking-confidence"))
