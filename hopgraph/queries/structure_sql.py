"""Reference SQL (DuckDB) for the PageRank, Java-id, component and triangle jobs in ``structure``."""

from hopgraph.queries.sql_common import (
    PLACEMENT_VISITS,
    converged_pagerank,
    graph,
    java_components,
    java_hash,
    triangles,
)

_G = f"WITH RECURSIVE {PLACEMENT_VISITS},{graph('student_id')}"


def _weighted_pagerank(rounds: int = 10) -> str:
    return f"""
wpr(round, item, score) AS (
  SELECT 0, item, 1.0::DOUBLE FROM nodes
  UNION ALL
  SELECT round + 1, item, 0.15 + 0.85 * sum(c) FROM (
    SELECT round, item, 0.0::DOUBLE AS c FROM wpr
    UNION ALL
    SELECT w.round, s.dst, w.score * s.share FROM wpr w JOIN shares s ON w.item = s.src)
  WHERE round < {rounds}
  GROUP BY round, item)"""


WEIGHTED_PAGERANK_SQL = f"""{_G},{_weighted_pagerank()}
SELECT item, score FROM wpr WHERE round = 10"""

PAGERANK_CONVERGED_SQL = f"""{_G},{converged_pagerank(
    "SELECT item AS node FROM nodes", "SELECT src, dst, link_share AS share FROM shares")}
SELECT node AS item, rank FROM pr_final"""

JAVA_VERTEX_IDS_SQL = f"{_G}\nSELECT item, {java_hash('item')} AS id FROM nodes"

JAVA_ID_COLLISIONS_SQL = f"""{_G},
ids AS (SELECT item, {java_hash('item')} AS id FROM nodes)
SELECT id, list(item ORDER BY item) AS items FROM ids GROUP BY id HAVING count(*) > 1"""

_IDS = f"ids AS (SELECT item, {java_hash('item')} AS id FROM nodes)"

CANONICAL_LINKS_SQL = f"""{_G},
{_IDS}
SELECT l.student_id, l.src_pos, l.dst_pos, least(a.id, b.id) AS src_id, greatest(a.id, b.id) AS dst_id,
       l.weight
FROM links l JOIN ids a ON l.src = a.item JOIN ids b ON l.dst = b.item"""

PAGERANK_CANONICAL_SQL = f"""{_G},
{_IDS},
idlinks AS (
  SELECT least(a.id, b.id) AS src, greatest(a.id, b.id) AS dst
  FROM links l JOIN ids a ON l.src = a.item JOIN ids b ON l.dst = b.item),
idcounts AS (SELECT src, dst, count(*) AS m FROM idlinks GROUP BY src, dst),{converged_pagerank(
    "SELECT DISTINCT id AS node FROM ids",
    "SELECT src, dst, m / sum(m) OVER (PARTITION BY src) AS share FROM idcounts")}
SELECT i.item, p.rank FROM ids i JOIN pr_final p ON i.id = p.node"""

_C = f"{_G},{java_components()}"

CONNECTED_COMPONENTS_SQL = f"{_C}\nSELECT item, component FROM comp"

COMPONENT_REPRESENTATIVES_SQL = f"{_C}\nSELECT item, representative FROM comp"

COMPONENT_MEMBERS_SQL = f"""{_C}
SELECT representative, list(item ORDER BY item) AS members FROM comp GROUP BY representative"""

COMPONENT_SIZE_HISTOGRAM_SQL = f"""{_C}
SELECT size, count(*) AS components
FROM (SELECT representative, count(*) AS size FROM comp GROUP BY representative) GROUP BY size"""

_T = f"{_G},{triangles()}"

TRIANGLE_COUNTS_SQL = f"{_T}\nSELECT item, triangles FROM tri_counts"

LOCAL_CLUSTERING_SQL = f"""{_T}
SELECT t.item, CAST(coalesce(d.degree, 0) AS BIGINT) AS degree, t.triangles,
       CASE WHEN coalesce(d.degree, 0) >= 2 THEN 2.0 * t.triangles / (d.degree * (d.degree - 1)) END
         AS clustering
FROM tri_counts t LEFT JOIN degrees d USING (item)"""

GRAPH_PROFILE_SQL = f"""{_G},{java_components()},{triangles()}
SELECT
  (SELECT count(*) FROM (SELECT DISTINCT student_id FROM visits)) AS sequences,
  (SELECT count(*) FROM nodes) AS vertices,
  (SELECT count(*) FROM links) AS links,
  (SELECT count(*) FROM edges) AS edges,
  (SELECT count(*) FROM edges WHERE src = dst) AS self_loop_edges,
  (SELECT count(*) FROM nodes WHERE item NOT IN (SELECT src FROM edges)) AS dead_ends,
  (SELECT count(DISTINCT representative) FROM comp) AS components,
  (SELECT count(*) FROM nodes WHERE item NOT IN (SELECT a FROM simple_edges UNION SELECT b FROM simple_edges))
    AS isolated,
  (SELECT count(*) FROM tri) AS triangles"""
