"""Jobs over the employer graph: PageRank, Java ids, components, triangles, profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.functions.java_hash import java_string_hash
from hopgraph.functions.vertex_ids import id_collisions
from hopgraph.plans import components as cc
from hopgraph.plans import pagerank as pr
from hopgraph.plans import triangles as tri
from hopgraph.plans.graph import SequenceGraph, build_graph, materialize
from hopgraph.plans.iterate import RoundStore, finish, resumable_folder
from hopgraph.plans.rank_updates import update_ranks
from hopgraph.queries.common import placement_graph
from hopgraph.session import scratch_folder
from hopgraph.sources.placements import merge_placement_changes, truncated_histories
from hopgraph.sources.published import PublishedTables
from hopgraph.sources.tables import read_table


def _state(spark: SparkSession, g: SequenceGraph, state_dir: str | None, purpose: str):
    """A round store for the job and the graph over sequences written into it."""
    store = RoundStore(spark, state_dir, purpose)
    return store, materialize(g, store)


def weighted_pagerank(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ten damped rounds with gap-weighted shares.

    A stopped run over the same files goes on after its last completed round.
    """
    folder = resumable_folder(
        spark, "weighted-pagerank", tables_dir, ["placements"], state_dir, rounds=pr.ROUNDS, damping=pr.DAMPING
    )
    store, g = _state(spark, placement_graph(spark, tables_dir), folder, "weighted-pagerank")
    ranks = pr.weighted_pagerank(spark, g.vertices, g.edges, state_dir=store.folder)
    finish(spark, folder)
    return ranks


def converged_item_pagerank(spark: SparkSession, g: SequenceGraph, state_dir: str | None = None) -> DataFrame:
    """``(item, rank)``: the delta PageRank over visit-ordered links."""
    store, g = _state(spark, g, state_dir, "converged-pagerank")
    nodes = g.items.select(F.col("item").alias("node"))
    ranks = pr.converged_pagerank(spark, nodes, g.edges.select("src", "dst", "n_links"), state_dir=store.folder)
    return ranks.select(F.col("node").alias("item"), "rank")


def pagerank_converged(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """PageRank to a tolerance over visit-ordered links counted by multiplicity.

    A stopped run over the same files goes on after its last completed step.
    """
    folder = resumable_folder(
        spark, "converged-pagerank", tables_dir, ["placements"], state_dir, tolerance=pr.TOLERANCE, damping=pr.DAMPING
    )
    ranks = converged_item_pagerank(spark, placement_graph(spark, tables_dir), folder)
    finish(spark, folder)
    return ranks


def pagerank_after_changes(spark: SparkSession, tables_dir: str, ranks_dir: str | None = None) -> DataFrame:
    """PageRanks of the corrected placements, brought up to date from those before the corrections.

    ``ranks_dir`` keeps every version of the ranks and is the start of the next
    update.  Where it has none, the uncorrected placements are ranked first.
    """
    out = PublishedTables(spark, ranks_dir or scratch_folder(spark, "published-ranks"))
    corrected = merge_placement_changes(read_table(spark, tables_dir, "placements"), read_table(spark, tables_dir, "placement_changes"))
    graphs = [build_graph(truncated_histories(corrected), "student_id")]
    if not out.version():
        graphs.insert(0, placement_graph(spark, tables_dir))
    for graph in graphs:
        g = materialize(graph, RoundStore(spark, purpose="ranked-graph"))
        ranks = update_ranks(spark, g.items, g.edges, out)
    return ranks.select("item", "rank")


def java_ids(g: SequenceGraph) -> DataFrame:
    """``(item, id)``: the Java string hash of every vertex."""
    return g.items.select("item", java_string_hash("item").alias("id"))


def java_vertex_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employer vertex with its 32-bit Java string-hash id."""
    return java_ids(placement_graph(spark, tables_dir))


def java_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids shared by two or more distinct employer names."""
    return id_collisions(java_ids(placement_graph(spark, tables_dir)))


def canonical_link_table(g: SequenceGraph) -> DataFrame:
    """Links with both ends replaced by Java ids, smaller id first.

    Names are hashed inside each history, before links are made from it.
    """
    hashed = g.sequences.withColumn("items", F.transform("items", java_string_hash))
    links = SequenceGraph(hashed, g.key).links
    return links.select(
        g.key,
        "src_pos",
        "dst_pos",
        F.least("src", "dst").alias("src_id"),
        F.greatest("src", "dst").alias("dst_id"),
        "weight",
    )


def canonical_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link oriented from the smaller Java id to the larger."""
    return canonical_link_table(placement_graph(spark, tables_dir))


def pagerank_canonical(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Converged PageRank on the id graph with links oriented by Java id."""
    store, g = _state(spark, placement_graph(spark, tables_dir), state_dir, "canonical-pagerank")
    state_dir = store.folder
    source, target = java_string_hash("src"), java_string_hash("dst")
    counts = (
        g.edges.select(F.least(source, target).alias("src"), F.greatest(source, target).alias("dst"), "n_links")
        .groupBy("src", "dst")
        .agg(F.sum("n_links").alias("n_links"))
    )
    ids = java_ids(g)
    nodes = ids.select(F.col("id").alias("node")).distinct()
    ranks = pr.converged_pagerank(spark, nodes, counts, state_dir=state_dir)
    return ids.join(ranks, ids["id"] == ranks["node"]).select("item", "rank")


def graph_components(spark: SparkSession, g: SequenceGraph, state_dir: str | None = None) -> DataFrame:
    """``(item, component, representative)`` by smallest Java id."""
    store, g = _state(spark, g, state_dir, "components")
    return cc.java_components(spark, g.sequences, g.items, store.folder)


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employer with its component's smallest Java id."""
    comps = graph_components(spark, placement_graph(spark, tables_dir))
    return comps.select("item", "component")


def component_representatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employer with its component's representative member."""
    comps = graph_components(spark, placement_graph(spark, tables_dir))
    return comps.select("item", "representative")


def component_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every component's sorted member list under its representative."""
    return cc.component_members(graph_components(spark, placement_graph(spark, tables_dir)))


def component_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of components of each size."""
    return cc.size_histogram(graph_components(spark, placement_graph(spark, tables_dir)))


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles through each employer in the simple undirected graph."""
    g = placement_graph(spark, tables_dir)
    return tri.triangle_counts(g.items, g.simple_edges)


def local_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree, triangles and local clustering coefficient per employer."""
    g = placement_graph(spark, tables_dir)
    return tri.local_clustering(g.items, g.simple_edges)


PROFILE_SCHEMA = (
    "sequences bigint, vertices bigint, links bigint, edges bigint, self_loop_edges bigint, "
    "dead_ends bigint, components bigint, isolated bigint, triangles bigint"
)


def profile(spark: SparkSession, g: SequenceGraph) -> DataFrame:
    """One-row profile: size, self-loops, dead ends, fragmentation, triangles.

    Each figure is a distributed aggregate; only the nine numbers reach the
    driver, where they form the single result row.
    """
    def scalar(df: DataFrame) -> int:
        return int(df.agg(F.count(F.lit(1))).first()[0])

    edge_stats = g.edges.agg(
        F.count(F.lit(1)), F.count_if(F.col("src") == F.col("dst"))
    ).first()
    with_out = g.edges.select(F.col("src").alias("item")).distinct()
    linked = g.simple_edges.select(F.col("a").alias("item")).unionByName(
        g.simple_edges.select(F.col("b").alias("item"))
    ).distinct()
    row = (
        scalar(g.sequences.where(F.size("items") > 0)),
        scalar(g.items),
        scalar(g.links),
        int(edge_stats[0]),
        int(edge_stats[1]),
        scalar(g.items.join(with_out, "item", "left_anti")),
        scalar(cc.java_components(spark, g.sequences, g.items).select("representative").distinct()),
        scalar(g.items.join(linked, "item", "left_anti")),
        scalar(tri.triangles(g.simple_edges, tri.vertex_ranks(g.simple_edges))),
    )
    return spark.createDataFrame([row], PROFILE_SCHEMA)


def graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the employer graph."""
    _, g = _state(spark, placement_graph(spark, tables_dir), None, "graph-profile")
    return profile(spark, g)
