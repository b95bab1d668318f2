"""Reference SQL (DuckDB) for the graph-table and flow-rank jobs in ``graph_jobs``."""

from hopgraph.queries.sql_common import PLACEMENT_VISITS, graph

_G = f"WITH {PLACEMENT_VISITS},{graph('student_id')}"

_POS_COUNTS = "[" + ", ".join(f"count(*) FILTER (WHERE pos = {p})" for p in range(6)) + "]::BIGINT[]"

EMPLOYER_VERTICES_SQL = f"""{_G}
SELECT item, count(*) AS visits, {_POS_COUNTS} AS pos_counts FROM visits GROUP BY item"""

WEIGHTED_EDGES_SQL = f"{_G}\nSELECT src, dst, weight, n_links FROM edges"

OUT_WEIGHTS_SQL = f"""{_G}
SELECT v.item, CAST(coalesce(o.w, 0) AS BIGINT) AS out_weight, CAST(coalesce(o.m, 0) AS BIGINT) AS out_links
FROM vertices v LEFT JOIN (SELECT src, sum(weight) AS w, sum(n_links) AS m FROM edges GROUP BY src) o
ON v.item = o.src"""

DIRECTORY_VERTICES_SQL = f"""{_G},
stats AS (SELECT item, count(*) AS visits, {_POS_COUNTS} AS pos_counts FROM visits GROUP BY item)
SELECT e.employer_id, e.name, s.visits, s.pos_counts FROM employers e JOIN stats s ON e.name = s.item"""

FLOW_RANK_SQL = f"{_G}\nSELECT item, score FROM flow"

FLOW_RANK_NORMALIZED_SQL = f"""{_G}
SELECT item, visits, score, score / visits AS per_visit, score / sqrt(visits) AS per_sqrt_visit,
       score / ln(visits + exp(1)) AS per_log_visit
FROM flow"""

RANKED_FLOW_SCORES_SQL = f"""{_G}
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, item) AS position, item, score FROM flow"""

TOP_FLOW_RANK_SQL = f"""{_G}
SELECT CAST(row_number() OVER (ORDER BY round(score, 9) DESC, item) AS INTEGER) AS position,
       item, score, visits
FROM flow ORDER BY round(score, 9) DESC, item LIMIT 10"""

DAMPED_RANK_SQL = f"{_G}\nSELECT item, damped AS score FROM flow"

EMPLOYER_NET_FLOW_SQL = f"""{_G},
ins AS (SELECT dst AS item, sum(weight) AS w FROM edges WHERE src <> dst GROUP BY dst),
outs AS (SELECT src AS item, sum(weight) AS w FROM edges WHERE src <> dst GROUP BY src)
SELECT v.item, CAST(coalesce(i.w, 0) AS BIGINT) AS in_weight, CAST(coalesce(o.w, 0) AS BIGINT) AS out_weight,
       CAST(coalesce(i.w, 0) - coalesce(o.w, 0) AS BIGINT) AS net
FROM vertices v LEFT JOIN ins i USING (item) LEFT JOIN outs o USING (item)"""

FLOW_RANK_AFTER_CHANGES_SQL = """WITH base AS (
  SELECT DISTINCT placement_id, student_id, term_start, employer_name FROM placements),
ch AS (
  SELECT DISTINCT change_id, placement_id, lower(trim(op)) AS op, student_id, term_start, employer_name,
         changed_at
  FROM placement_changes WHERE lower(trim(op)) IN ('insert', 'update', 'delete')),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY placement_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM ch) WHERE rn = 1),
merged AS (
  SELECT coalesce(w.placement_id, b.placement_id) AS placement_id,
    CASE WHEN w.placement_id IS NULL THEN b.student_id ELSE w.student_id END AS student_id,
    CASE WHEN w.placement_id IS NULL THEN b.term_start ELSE w.term_start END AS term_start,
    CASE WHEN w.placement_id IS NULL THEN b.employer_name ELSE w.employer_name END AS employer_name
  FROM base b FULL JOIN win w ON b.placement_id = w.placement_id
  WHERE w.op IS DISTINCT FROM 'delete'),
""" + PLACEMENT_VISITS.replace("FROM placements WHERE", "FROM merged WHERE", 1) + "," + graph(
    "student_id"
) + "\nSELECT item, score FROM flow"

FLOW_RANK_BY_PROGRAM_SQL = f"""WITH {PLACEMENT_VISITS},
pv AS (SELECT s.program, v.student_id, v.pos, v.item FROM visits v JOIN students s USING (student_id)),
pverts AS (SELECT program, item, count(*) AS c FROM pv GROUP BY program, item),
plinks AS (
  SELECT a.program, a.item AS src, b.item AS dst, b.pos - a.pos AS w
  FROM pv a JOIN pv b ON a.student_id = b.student_id AND a.pos < b.pos),
pedges AS (SELECT program, src, dst, sum(w) AS w FROM plinks GROUP BY program, src, dst),
pshares AS (SELECT program, src, dst, w / sum(w) OVER (PARTITION BY program, src) AS share FROM pedges),
pin AS (
  SELECT s.program, s.dst AS item, sum(v.c * s.share) AS inflow
  FROM pshares s JOIN pverts v ON s.program IS NOT DISTINCT FROM v.program AND s.src = v.item
  GROUP BY s.program, s.dst)
SELECT v.program, v.item, coalesce(i.inflow, 0.0) AS score
FROM pverts v LEFT JOIN pin i ON v.program IS NOT DISTINCT FROM i.program AND v.item = i.item"""

# Eras of five calendar years, the job's default.
FLOW_RANK_BY_ERA_SQL = """WITH dedup AS (
  SELECT DISTINCT student_id, CAST(floor(year(term_start) / 5) * 5 AS INTEGER) AS era_start,
         term_start, placement_id, employer_name
  FROM placements WHERE employer_name IS NOT NULL),
ranked AS (
  SELECT student_id, era_start, employer_name,
         row_number() OVER (PARTITION BY student_id, era_start ORDER BY term_start DESC, placement_id DESC) AS rn,
         count(*) OVER (PARTITION BY student_id, era_start) AS n
  FROM dedup),
ev AS (
  SELECT student_id, era_start, least(n, 6) - rn AS pos, employer_name AS item FROM ranked WHERE rn <= 6),
everts AS (SELECT era_start, item, count(*) AS c FROM ev GROUP BY era_start, item),
elinks AS (
  SELECT a.era_start, a.item AS src, b.item AS dst, b.pos - a.pos AS w
  FROM ev a JOIN ev b ON a.student_id = b.student_id
   AND a.era_start IS NOT DISTINCT FROM b.era_start AND a.pos < b.pos),
eedges AS (SELECT era_start, src, dst, sum(w) AS w FROM elinks GROUP BY era_start, src, dst),
eshares AS (SELECT era_start, src, dst, w / sum(w) OVER (PARTITION BY era_start, src) AS share FROM eedges),
ein AS (
  SELECT s.era_start, s.dst AS item, sum(v.c * s.share) AS inflow
  FROM eshares s JOIN everts v ON s.era_start IS NOT DISTINCT FROM v.era_start AND s.src = v.item
  GROUP BY s.era_start, s.dst)
SELECT v.era_start, v.item, coalesce(i.inflow, 0.0) AS score
FROM everts v LEFT JOIN ein i ON v.era_start IS NOT DISTINCT FROM i.era_start AND v.item = i.item"""

_RESOLVED = """
by_name AS (
  SELECT spelling, min(canon) AS canon FROM (
    SELECT name AS spelling, name AS canon FROM employers
    UNION ALL SELECT unnest(aliases), name FROM employers)
  GROUP BY spelling HAVING count(DISTINCT canon) = 1),
resolved AS (
  SELECT p.placement_id, p.student_id, p.term_start,
         coalesce(e.name, b.canon, p.employer_name) AS employer_name
  FROM placements p LEFT JOIN employers e ON p.employer_id = e.employer_id
  LEFT JOIN by_name b ON p.employer_name = b.spelling),"""

ALIAS_RESOLVED_FLOW_RANK_SQL = "WITH " + _RESOLVED + PLACEMENT_VISITS.replace(
    "FROM placements WHERE", "FROM resolved WHERE", 1
) + "," + graph("student_id") + "\nSELECT item, visits, score FROM flow"

INDUSTRY_TRANSITIONS_SQL = "WITH " + _RESOLVED + PLACEMENT_VISITS.replace(
    "FROM placements WHERE", "FROM resolved WHERE", 1
) + "," + graph("student_id") + """,
tagged AS (
  SELECT coalesce(a.industry, 'unknown') AS src_industry, coalesce(b.industry, 'unknown') AS dst_industry
  FROM moves m LEFT JOIN employers a ON m.src = a.name LEFT JOIN employers b ON m.dst = b.name)
SELECT src_industry, dst_industry, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY src_industry) AS p
FROM tagged GROUP BY src_industry, dst_industry"""
