"""Every job against its reference SQL (DuckDB) on the sf0.01 sample tables."""

from __future__ import annotations

import os

import pytest

from hopgraph.queries import (
    export_jobs,
    export_jobs_sql,
    graph_jobs,
    graph_jobs_sql,
    histories,
    histories_sql,
    order_jobs,
    order_jobs_sql,
    placement_jobs,
    placement_jobs_sql,
    structure,
    structure_sql,
    walk_jobs,
    walk_jobs_sql,
)
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (histories.placement_histories, histories_sql.PLACEMENT_HISTORIES_SQL),
    (histories.truncated_histories, histories_sql.TRUNCATED_HISTORIES_SQL),
    (histories.history_visits, histories_sql.HISTORY_VISITS_SQL),
    (histories.forward_links, histories_sql.FORWARD_LINKS_SQL),
    (histories.adjacent_pairs, histories_sql.ADJACENT_PAIRS_SQL),
    (histories.walk_starts, histories_sql.WALK_STARTS_SQL),
    (histories.history_length_distribution, histories_sql.HISTORY_LENGTH_DISTRIBUTION_SQL),
    (histories.dedupe_placements, histories_sql.DEDUPE_PLACEMENTS_SQL),
    (histories.quarantine_placements, histories_sql.QUARANTINE_PLACEMENTS_SQL),
    (histories.merge_placement_changes, histories_sql.MERGE_PLACEMENT_CHANGES_SQL),
    (histories.placements_as_of, histories_sql.PLACEMENTS_AS_OF_SQL),
    (histories.unmatched_employer_names, histories_sql.UNMATCHED_EMPLOYER_NAMES_SQL),
    (histories.case_variant_groups, histories_sql.CASE_VARIANT_GROUPS_SQL),
    (graph_jobs.build_employer_graph, graph_jobs_sql.EMPLOYER_VERTICES_SQL),
    (graph_jobs.weighted_edges, graph_jobs_sql.WEIGHTED_EDGES_SQL),
    (graph_jobs.out_weights, graph_jobs_sql.OUT_WEIGHTS_SQL),
    (graph_jobs.directory_vertices, graph_jobs_sql.DIRECTORY_VERTICES_SQL),
    (graph_jobs.flow_rank, graph_jobs_sql.FLOW_RANK_SQL),
    (graph_jobs.flow_rank_normalized, graph_jobs_sql.FLOW_RANK_NORMALIZED_SQL),
    (graph_jobs.ranked_flow_scores, graph_jobs_sql.RANKED_FLOW_SCORES_SQL),
    (graph_jobs.top_flow_rank, graph_jobs_sql.TOP_FLOW_RANK_SQL),
    (graph_jobs.damped_rank, graph_jobs_sql.DAMPED_RANK_SQL),
    (graph_jobs.employer_net_flow, graph_jobs_sql.EMPLOYER_NET_FLOW_SQL),
    (graph_jobs.flow_rank_after_changes, graph_jobs_sql.FLOW_RANK_AFTER_CHANGES_SQL),
    (graph_jobs.flow_rank_by_program, graph_jobs_sql.FLOW_RANK_BY_PROGRAM_SQL),
    (graph_jobs.flow_rank_by_era, graph_jobs_sql.FLOW_RANK_BY_ERA_SQL),
    (graph_jobs.alias_resolved_flow_rank, graph_jobs_sql.ALIAS_RESOLVED_FLOW_RANK_SQL),
    (graph_jobs.industry_transitions, graph_jobs_sql.INDUSTRY_TRANSITIONS_SQL),
    (structure.weighted_pagerank, structure_sql.WEIGHTED_PAGERANK_SQL),
    (structure.pagerank_converged, structure_sql.PAGERANK_CONVERGED_SQL),
    (structure.pagerank_canonical, structure_sql.PAGERANK_CANONICAL_SQL),
    (structure.java_vertex_ids, structure_sql.JAVA_VERTEX_IDS_SQL),
    (structure.java_id_collisions, structure_sql.JAVA_ID_COLLISIONS_SQL),
    (structure.canonical_links, structure_sql.CANONICAL_LINKS_SQL),
    (structure.connected_components, structure_sql.CONNECTED_COMPONENTS_SQL),
    (structure.component_representatives, structure_sql.COMPONENT_REPRESENTATIVES_SQL),
    (structure.component_members, structure_sql.COMPONENT_MEMBERS_SQL),
    (structure.component_size_histogram, structure_sql.COMPONENT_SIZE_HISTOGRAM_SQL),
    (structure.triangle_counts, structure_sql.TRIANGLE_COUNTS_SQL),
    (structure.local_clustering, structure_sql.LOCAL_CLUSTERING_SQL),
    (structure.graph_profile, structure_sql.GRAPH_PROFILE_SQL),
    (walk_jobs.transition_table, walk_jobs_sql.TRANSITION_TABLE_SQL),
    (walk_jobs.step_distribution, walk_jobs_sql.STEP_DISTRIBUTION_SQL),
    (walk_jobs.expected_step_ranking, walk_jobs_sql.EXPECTED_STEP_RANKING_SQL),
    (walk_jobs.expected_step_top10, walk_jobs_sql.EXPECTED_STEP_TOP10_SQL),
    (walk_jobs.expected_step_report, walk_jobs_sql.EXPECTED_STEP_REPORT_SQL),
    (walk_jobs.next_employer_prediction, walk_jobs_sql.NEXT_EMPLOYER_PREDICTION_SQL),
    (walk_jobs.next_employer_holdout_accuracy, walk_jobs_sql.NEXT_EMPLOYER_HOLDOUT_ACCURACY_SQL),
    (walk_jobs.top_next_employers, walk_jobs_sql.TOP_NEXT_EMPLOYERS_SQL),
    (walk_jobs.employer_return_rate, walk_jobs_sql.EMPLOYER_RETURN_RATE_SQL),
    (walk_jobs.term_top_employers, walk_jobs_sql.TERM_TOP_EMPLOYERS_SQL),
    (export_jobs.parse_history_lines, export_jobs_sql.PARSE_HISTORY_LINES_SQL),
    (export_jobs.quarantine_history_lines, export_jobs_sql.QUARANTINE_HISTORY_LINES_SQL),
    (export_jobs.build_history_graph, export_jobs_sql.BUILD_HISTORY_GRAPH_SQL),
    (export_jobs.history_flow_rank_job, export_jobs_sql.HISTORY_FLOW_RANK_JOB_SQL),
    (export_jobs.history_pagerank_job, export_jobs_sql.HISTORY_PAGERANK_JOB_SQL),
    (export_jobs.history_components_job, export_jobs_sql.HISTORY_COMPONENTS_JOB_SQL),
    (export_jobs.history_triangles_job, export_jobs_sql.HISTORY_TRIANGLES_JOB_SQL),
    (export_jobs.history_damped_rank_top10, export_jobs_sql.HISTORY_DAMPED_RANK_TOP10_SQL),
    (export_jobs.history_step_distribution, export_jobs_sql.HISTORY_STEP_DISTRIBUTION_SQL),
    (order_jobs.supplier_flow_rank_top10, order_jobs_sql.SUPPLIER_FLOW_RANK_TOP10_SQL),
    (order_jobs.supplier_pagerank_converged, order_jobs_sql.SUPPLIER_PAGERANK_CONVERGED_SQL),
    (order_jobs.order_part_triangles, order_jobs_sql.ORDER_PART_TRIANGLES_SQL),
    (order_jobs.sparse_order_components, order_jobs_sql.SPARSE_ORDER_COMPONENTS_SQL),
    (order_jobs.click_step_report, order_jobs_sql.CLICK_STEP_REPORT_SQL),
    (order_jobs.score_pairs_round_trip, order_jobs_sql.SCORE_PAIRS_ROUND_TRIP_SQL),
    (placement_jobs.placement_versions, placement_jobs_sql.PLACEMENT_VERSIONS_SQL),
    (placement_jobs.publish_placements_job, placement_jobs_sql.PUBLISHED_PLACEMENTS_SQL),
    (placement_jobs.shared_career_paths, placement_jobs_sql.SHARED_CAREER_PATHS_SQL),
]

# PageRank stops at a tolerance of 1e-4, so the two engines' summation orders
# may differ in the last bits only; scores elsewhere are exact sums.
TOLERANCE = {"pagerank_converged": 1e-9, "pagerank_canonical": 1e-9}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    actual = job(spark, sf001).toPandas()
    expected = duck(sf001).execute(sql).df()
    expected.columns = list(actual.columns) if len(expected.columns) == len(actual.columns) else expected.columns
    assert_same_rows(actual, expected, rel=TOLERANCE.get(job.__name__, 1e-9))


# Tables with nulls, repeated rows and repeated keys.
ODD_NAMES = {
    "placement_histories", "truncated_histories", "history_visits", "forward_links",
    "adjacent_pairs", "walk_starts", "history_length_distribution", "dedupe_placements",
    "quarantine_placements", "merge_placement_changes", "placements_as_of",
    "unmatched_employer_names", "case_variant_groups", "flow_rank", "flow_rank_by_era",
    "alias_resolved_flow_rank", "industry_transitions", "connected_components",
    "triangle_counts", "transition_table", "parse_history_lines", "quarantine_history_lines", "placement_versions",
    "publish_placements_job", "shared_career_paths",
}
ODD_CASES = [c for c in CASES if c[0].__name__ in ODD_NAMES]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, job, sql):
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables next to the samples")
    actual = job(spark, folder).toPandas()
    expected = duck(folder).execute(sql).df()
    assert_same_rows(actual, expected)
