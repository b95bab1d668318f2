"""The same graph jobs over order line items and click streams, plus the
score round trip through the pair-line text format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.operators.ordering import top_k
from hopgraph.plans import flow
from hopgraph.plans import triangles as tri
from hopgraph.plans import walks as wk
from hopgraph.plans.components import java_components
from hopgraph.plans.graph import build_graph
from hopgraph.queries.common import placement_graph
from hopgraph.queries.structure import converged_item_pagerank
from hopgraph.session import scratch_folder
from hopgraph.sources.orders import event_sequences, lineitem_sequences
from hopgraph.sources.tables import read_table
from hopgraph.sources.text_formats import read_pairs, write_pairs

TOP_K = 10

# Orders whose key is a multiple of this form the sparse order sample.
SPARSE_ORDER_STRIDE = 50


def _lineitem_graph(spark: SparkSession, tables_dir: str, column: str, orders_filter=None):
    rows = read_table(spark, tables_dir, "lineitem")
    if orders_filter is not None:
        rows = rows.where(orders_filter)
    return build_graph(lineitem_sequences(rows, column), "l_orderkey")


def supplier_flow_rank_top10(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The ten suppliers orders move towards, with popularity adjustments."""
    g = _lineitem_graph(spark, tables_dir, "l_suppkey")
    scores = flow.normalise(flow.flow_scores(g.vertices, g.edges))
    order = [F.round("score", 6).desc(), F.col("item").asc()]
    return top_k(scores, order, k).select(
        "position",
        "item",
        "score",
        "per_visit",
        "per_sqrt_visit",
        "per_log_visit",
    )


def supplier_pagerank_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converged PageRank of suppliers over visit-ordered links within orders."""
    return converged_item_pagerank(spark, _lineitem_graph(spark, tables_dir, "l_suppkey"))


def order_part_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles through each part in the graph of parts bought together."""
    g = _lineitem_graph(spark, tables_dir, "l_partkey")
    return tri.triangle_counts(g.items, g.simple_edges)


def sparse_order_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of parts over the sparse order sample, labelled by smallest Java id."""
    g = _lineitem_graph(
        spark, tables_dir, "l_partkey", F.pmod(F.col("l_orderkey"), F.lit(SPARSE_ORDER_STRIDE)) == 0
    )
    return java_components(spark, g.sequences, g.items).select("item", "component")


def click_step_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most likely event types at each of six walk steps over users' event sequences."""
    g = build_graph(event_sequences(read_table(spark, tables_dir, "events")), "user_id")
    dist = wk.step_distribution(g.starts, g.transitions)
    return wk.step_report(spark, wk.top_steps(dist))


def score_pairs_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write flow scores as ``(item,score)`` lines to a fresh folder and read them back."""
    scores = flow.flow_rank(placement_graph(spark, tables_dir))
    out = out_dir or scratch_folder(spark, "score-pairs")
    write_pairs(scores, out, "item", "score")
    return read_pairs(spark, out, "item", "score")
