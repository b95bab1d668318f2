"""Reference SQL (DuckDB) for the raw-export jobs in ``export_jobs``."""

from hopgraph.queries.sql_common import (
    EXPORT_PARSED,
    EXPORT_VISITS,
    VALID_LINE_RE,
    converged_pagerank,
    graph,
    java_components,
    step_distribution,
    triangles,
)

_G = f"WITH RECURSIVE {EXPORT_VISITS},{graph('line_no')}"

PARSE_HISTORY_LINES_SQL = f"WITH {EXPORT_PARSED}\nSELECT line_no, items FROM parsed"

QUARANTINE_HISTORY_LINES_SQL = f"""SELECT line_no, batch, line FROM coop_lines
WHERE NOT coalesce(regexp_full_match(line, $${VALID_LINE_RE}$$), FALSE)"""

_POS_COUNTS = "[" + ", ".join(f"count(*) FILTER (WHERE pos = {p})" for p in range(6)) + "]::BIGINT[]"

BUILD_HISTORY_GRAPH_SQL = f"""{_G}
SELECT item, count(*) AS visits, {_POS_COUNTS} AS pos_counts FROM visits GROUP BY item"""

HISTORY_FLOW_RANK_JOB_SQL = f"""{_G}
SELECT item, visits, score, score / visits AS score_per_visit, score / sqrt(visits) AS score_per_sqrt_visit,
       score / ln(visits + exp(1)) AS score_per_log_visit
FROM flow"""

HISTORY_PAGERANK_JOB_SQL = f"""{_G},{converged_pagerank(
    "SELECT item AS node FROM nodes", "SELECT src, dst, link_share AS share FROM shares")}
SELECT node AS item, rank FROM pr_final"""

HISTORY_COMPONENTS_JOB_SQL = f"{_G},{java_components()}\nSELECT item, component, representative FROM comp"

HISTORY_TRIANGLES_JOB_SQL = f"{_G},{triangles()}\nSELECT item, triangles FROM tri_counts"

HISTORY_DAMPED_RANK_TOP10_SQL = f"""{_G},
listings AS (
  SELECT 'rank' AS listing, item, damped AS value FROM flow
  UNION ALL SELECT 'per_sqrt_visit', item, damped / sqrt(visits) FROM flow
  UNION ALL SELECT 'per_visit', item, damped / visits FROM flow)
SELECT * FROM (
  SELECT listing,
         CAST(row_number() OVER (PARTITION BY listing ORDER BY round(value, 9) DESC, item) AS INTEGER)
           AS position,
         item, value
  FROM listings) WHERE position <= 10"""

HISTORY_STEP_DISTRIBUTION_SQL = f"{_G},{step_distribution()}\nSELECT step, item, p FROM dist"
