"""Batch jobs over the raw history export (one bracketed list of names per line).

Every job quarantines the malformed lines with their line numbers, builds
the graph from the valid ones (last six names kept) and publishes its
result in the export's text formats.  Output folders are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.operators.ordering import score_order, top_k, top_k_per_group
from hopgraph.plans import flow, walks as wk
from hopgraph.plans import components as cc
from hopgraph.plans import triangles as tri
from hopgraph.plans.graph import materialize
from hopgraph.plans.iterate import RoundStore
from hopgraph.queries.common import export_graph
from hopgraph.queries.structure import converged_item_pagerank, graph_components
from hopgraph.session import scratch_folder
from hopgraph.sources import history_lines as hl
from hopgraph.sources.tables import read_table
from hopgraph.sources.text_formats import write_groups, write_pairs, write_report

TOP_K = 10


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "coop_lines")


def _quarantine(spark: SparkSession, tables_dir: str, out: str) -> None:
    hl.quarantine_history_lines(_lines(spark, tables_dir)).write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )


def parse_history_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ordered employer list per valid export line."""
    return hl.parse_history_lines(_lines(spark, tables_dir))


def quarantine_history_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export lines that break the line format, verbatim."""
    return hl.quarantine_history_lines(_lines(spark, tables_dir))


def build_history_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vertex and link tables of the export; returns the vertex table as written."""
    out = out_dir or scratch_folder(spark, "history-graph")
    _quarantine(spark, tables_dir, out)
    g = export_graph(spark, tables_dir)
    g.vertices.write.mode("overwrite").parquet(f"{out}/vertices")
    g.links.select("line_no", "src", "src_pos", "dst", "dst_pos", "weight").write.mode(
        "overwrite"
    ).parquet(f"{out}/links")
    return spark.read.parquet(f"{out}/vertices")


def history_flow_rank_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flow scores of the export's employers, published as four sorted listings:
    the score and its per-visit, per-square-root-visit and per-log-visit forms."""
    out = out_dir or scratch_folder(spark, "history-flow-rank")
    _quarantine(spark, tables_dir, out)
    g = export_graph(spark, tables_dir)
    scores = flow.normalise(flow.flow_scores(g.vertices, g.edges))
    scores = scores.select(
        "item",
        "visits",
        "score",
        F.col("per_visit").alias("score_per_visit"),
        F.col("per_sqrt_visit").alias("score_per_sqrt_visit"),
        F.col("per_log_visit").alias("score_per_log_visit"),
    )
    table = f"{out}/scores"
    scores.write.mode("overwrite").parquet(table)
    written = spark.read.parquet(table)
    for col in ("score", "score_per_visit", "score_per_sqrt_visit", "score_per_log_visit"):
        write_pairs(written, f"{out}/{col}", "item", col, [F.col(col).desc(), F.col("item").asc()])
    return written


def history_pagerank_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Converged PageRank of the export's employers, written as sorted pair lines."""
    out = out_dir or scratch_folder(spark, "history-pagerank")
    _quarantine(spark, tables_dir, out)
    ranks = converged_item_pagerank(spark, export_graph(spark, tables_dir))
    write_pairs(ranks, f"{out}/ranks", "item", "rank", [F.col("rank").desc(), F.col("item").asc()])
    return ranks


def history_components_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Components of the export's link graph: label lines and member-list JSON lines."""
    out = out_dir or scratch_folder(spark, "history-components")
    _quarantine(spark, tables_dir, out)
    comps = graph_components(spark, export_graph(spark, tables_dir))
    table = f"{out}/labels"
    comps.write.mode("overwrite").parquet(table)
    labels = spark.read.parquet(table)
    write_pairs(labels, f"{out}/components", "item", "component")
    write_groups(cc.component_members(labels), f"{out}/groups")
    return labels


def history_triangles_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Triangles through every employer of the export's simple graph."""
    out = out_dir or scratch_folder(spark, "history-triangles")
    _quarantine(spark, tables_dir, out)
    g = export_graph(spark, tables_dir)
    return tri.triangle_counts(g.items, g.simple_edges)


def history_damped_rank_top10(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Top ten of the one-hop damped rank: by rank, per square-root visit and per visit."""
    store = RoundStore(spark, None, "history-damped-rank")
    g = materialize(export_graph(spark, tables_dir), store)
    ranks = store.table("scores", lambda: flow.damped_scores(g.vertices, g.edges))
    c = F.col("visits").cast("double")
    listings = {
        "rank": F.col("score"),
        "per_sqrt_visit": F.col("score") / F.sqrt(c),
        "per_visit": F.col("score") / c,
    }
    parts = []
    for name, value in listings.items():
        vals = ranks.select("item", value.alias("value"))
        top = top_k(vals, score_order("value"), k)
        parts.append(top.select(F.lit(name).alias("listing"), "position", "item", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def history_step_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact per-term occupancy probabilities of a walk over the export's moves."""
    g = export_graph(spark, tables_dir)
    return wk.step_distribution(g.starts, g.transitions)


def history_walk_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """10,000 seeded walks over the export's moves; the ten most visited
    employers per term, written as ``Term k: ...`` lines to one file."""
    out = out_dir or scratch_folder(spark, "history-walk-report")
    _quarantine(spark, tables_dir, out)
    g = export_graph(spark, tables_dir)
    walks = wk.random_walks(spark, g.starts, g.transitions)
    occupancy = wk.step_occupancy(walks)
    top = top_k_per_group(occupancy, ["step"], [F.col("n").desc(), F.col("item").asc()], TOP_K)
    report = wk.step_report(spark, top)
    write_report(report, f"{out}/report")
    return report
