"""Reference SQL (DuckDB) for the order, click-stream and round-trip jobs in ``order_jobs``."""

from hopgraph.queries.sql_common import (
    EVENT_VISITS,
    PLACEMENT_VISITS,
    converged_pagerank,
    graph,
    java_components,
    lineitem_visits,
    step_distribution,
    triangles,
)

_SUPPLIERS = f"WITH RECURSIVE {lineitem_visits('l_suppkey')},{graph('l_orderkey')}"

SUPPLIER_FLOW_RANK_TOP10_SQL = f"""{_SUPPLIERS}
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, item) AS INTEGER) AS position, item, score,
       score / visits AS per_visit, score / sqrt(visits) AS per_sqrt_visit,
       score / ln(visits + exp(1)) AS per_log_visit
FROM flow ORDER BY round(score, 6) DESC, item LIMIT 10"""

SUPPLIER_PAGERANK_CONVERGED_SQL = f"""{_SUPPLIERS},{converged_pagerank(
    "SELECT item AS node FROM nodes", "SELECT src, dst, link_share AS share FROM shares")}
SELECT node AS item, rank FROM pr_final"""

ORDER_PART_TRIANGLES_SQL = f"""WITH {lineitem_visits('l_partkey')},{graph('l_orderkey')},{triangles()}
SELECT item, triangles FROM tri_counts"""

SPARSE_ORDER_COMPONENTS_SQL = f"""WITH RECURSIVE {lineitem_visits('l_partkey', 'l_orderkey % 50 = 0')},{graph(
    'l_orderkey')},{java_components()}
SELECT item, component FROM comp"""

CLICK_STEP_REPORT_SQL = f"""WITH {EVENT_VISITS},{graph('user_id')},{step_distribution()},
top AS (
  SELECT * FROM (
    SELECT step, row_number() OVER (PARTITION BY step ORDER BY round(p, 9) DESC, item) AS rank, item
    FROM dist) WHERE rank <= 10),
names AS (SELECT step, string_agg(item, ', ' ORDER BY rank) AS names FROM top GROUP BY step)
SELECT CAST(s.step + 1 AS INTEGER) AS step, 'Term ' || (s.step + 1) || ': ' || coalesce(n.names, '') AS line
FROM range(6) s(step) LEFT JOIN names n ON n.step = s.step"""

SCORE_PAIRS_ROUND_TRIP_SQL = f"WITH {PLACEMENT_VISITS},{graph('student_id')}\nSELECT item, score FROM flow"
