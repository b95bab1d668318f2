"""Reference SQL (DuckDB dialect) of the placement jobs."""

from __future__ import annotations

from hopgraph.queries.sql_common import PLACEMENT_VISITS, graph

# The state of every placement at every moment that something was recorded or
# changed, then runs of equal states.
PLACEMENT_VERSIONS_SQL = """
WITH feed AS (SELECT DISTINCT ON (placement_id) * FROM placements),
made AS (
  SELECT DISTINCT ON (change_id) *, lower(trim(op)) AS kind FROM placement_changes
  WHERE lower(trim(op)) IN ('insert', 'update', 'delete')),
moments AS (
  SELECT placement_id, recorded_at AS t FROM feed UNION SELECT placement_id, changed_at FROM made),
changed AS (
  SELECT m.placement_id, m.t, c.kind, c.student_id, c.term_code, c.term_start, c.employer_id, c.employer_name,
         row_number() OVER (PARTITION BY m.placement_id, m.t ORDER BY c.changed_at DESC, c.change_id DESC) AS rn
  FROM moments m JOIN made c ON c.placement_id = m.placement_id AND c.changed_at <= m.t),
states AS (
  SELECT m.placement_id, m.t, CASE
    WHEN c.kind = 'delete' THEN NULL
    WHEN c.kind IS NOT NULL THEN struct_pack(a := c.student_id, b := c.term_code, c := c.term_start, d := c.employer_id, e := c.employer_name)
    WHEN f.recorded_at <= m.t THEN struct_pack(a := f.student_id, b := f.term_code, c := f.term_start, d := f.employer_id, e := f.employer_name)
    END AS s
  FROM moments m LEFT JOIN changed c ON c.placement_id = m.placement_id AND c.t = m.t AND c.rn = 1
  LEFT JOIN feed f ON f.placement_id = m.placement_id),
turns AS (
  SELECT * FROM (SELECT *, lag(s) OVER (PARTITION BY placement_id ORDER BY t) AS p FROM states)
  WHERE s IS DISTINCT FROM p),
periods AS (SELECT *, lead(t) OVER (PARTITION BY placement_id ORDER BY t) AS until FROM turns)
SELECT placement_id, t AS valid_from, until AS valid_to, s.a AS student_id, s.b AS term_code,
       s.c AS term_start, s.d AS employer_id, s.e AS employer_name
FROM periods WHERE s IS NOT NULL"""

PUBLISHED_PLACEMENTS_SQL = r"""
WITH last_change AS (
  SELECT * FROM (
    SELECT *, lower(trim(op)) AS kind,
           row_number() OVER (PARTITION BY placement_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM placement_changes WHERE lower(trim(op)) IN ('insert', 'update', 'delete')) WHERE rn = 1),
latest AS (
  SELECT placement_id, student_id, term_code, term_start, employer_id, employer_name FROM last_change WHERE kind <> 'delete'
  UNION ALL
  SELECT DISTINCT ON (placement_id) placement_id, student_id, term_code, term_start, employer_id, employer_name
  FROM placements WHERE placement_id NOT IN (SELECT placement_id FROM last_change)),
found AS (
  SELECT l.*, coalesce(
    (SELECT min(e.employer_id) FROM employers e WHERE e.employer_id = l.employer_id),
    (SELECT min(e.employer_id) FROM employers e WHERE e.name = l.employer_name),
    (SELECT min(e.employer_id) FROM (SELECT employer_id, unnest(aliases) AS alias FROM employers) e
     WHERE e.alias = l.employer_name)) AS match
  FROM latest l)
SELECT f.placement_id, f.student_id, f.term_code, f.term_start, f.match AS employer_id,
       coalesce(e.name, f.employer_name) AS employer_name
FROM found f LEFT JOIN employers e ON e.employer_id = f.match
WHERE f.student_id IN (SELECT student_id FROM students)
  AND (f.match IS NOT NULL OR NOT regexp_full_match(coalesce(f.employer_name, ''), '[\s\x0b\x85\p{Z}]*'))"""

# Every way to pick two or more places of a history, once per history and path.
SHARED_CAREER_PATHS_SQL = f"""
WITH {PLACEMENT_VISITS},
histories AS (SELECT student_id, list(item ORDER BY pos) AS items FROM visits GROUP BY student_id),
picks AS (
  SELECT DISTINCT student_id, list_transform(
    list_filter(range(1, len(items) + 1), lambda i: (m >> (i - 1)) & 1 = 1), lambda i: items[i]) AS path
  FROM histories, range(1, 64) AS r(m) WHERE m < 1 << len(items))
SELECT path, count(*) AS students FROM picks WHERE len(path) >= 2
GROUP BY path HAVING 500 * count(*) >= (SELECT count(*) FROM histories)"""

_BACK = "\n".join(
    f""", r{k} AS (
  SELECT t.src AS item, r.target, max(t.p * r.p) AS p FROM transitions t JOIN r{k - 1} r ON r.item = t.dst GROUP BY ALL)"""
    for k in range(1, 6)
)

# The probabilities of the likeliest routes; several routes can share one.
LIKELIEST_ROUTES_SQL = f"""
WITH {PLACEMENT_VISITS}, {graph('student_id')},
r0 AS (SELECT item, item AS target, 1.0::DOUBLE AS p FROM vertices ORDER BY visits DESC, item LIMIT 10){_BACK}
SELECT item, target, max(p) AS p
FROM (SELECT * FROM r1 UNION ALL SELECT * FROM r2 UNION ALL SELECT * FROM r3 UNION ALL SELECT * FROM r4 UNION ALL SELECT * FROM r5)
WHERE item <> target GROUP BY ALL"""
