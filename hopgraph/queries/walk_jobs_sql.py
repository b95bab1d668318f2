"""Reference SQL (DuckDB) for the chain, walk and prediction jobs in ``walk_jobs``."""

from hopgraph.queries.sql_common import PLACEMENT_VISITS, graph, step_distribution

_G = f"WITH {PLACEMENT_VISITS},{graph('student_id')}"
_D = f"{_G},{step_distribution()}"

TRANSITION_TABLE_SQL = f"{_G}\nSELECT src, dst, n, CAST(total AS BIGINT) AS total, p FROM transitions"

STEP_DISTRIBUTION_SQL = f"{_D}\nSELECT step, item, p FROM dist"

EXPECTED_STEP_RANKING_SQL = f"""{_D}
SELECT step, CAST(row_number() OVER (PARTITION BY step ORDER BY round(p, 9) DESC, item) AS INTEGER) AS rank,
       item, p
FROM dist"""

EXPECTED_STEP_TOP10_SQL = f"""{_D}
SELECT * FROM (
  SELECT step, CAST(row_number() OVER (PARTITION BY step ORDER BY round(p, 9) DESC, item) AS INTEGER) AS rank,
         item, p FROM dist) WHERE rank <= 10"""

EXPECTED_STEP_REPORT_SQL = f"""{_D},
top AS (
  SELECT * FROM (
    SELECT step, row_number() OVER (PARTITION BY step ORDER BY round(p, 9) DESC, item) AS rank, item
    FROM dist) WHERE rank <= 10),
names AS (SELECT step, string_agg(item, ', ' ORDER BY rank) AS names FROM top GROUP BY step)
SELECT CAST(s.step + 1 AS INTEGER) AS step, 'Term ' || (s.step + 1) || ': ' || coalesce(n.names, '') AS line
FROM range(6) s(step) LEFT JOIN names n ON n.step = s.step"""

NEXT_EMPLOYER_PREDICTION_SQL = f"""{_G},
best AS (
  SELECT src, dst, n, total FROM (
    SELECT *, row_number() OVER (PARTITION BY src ORDER BY n DESC, dst) AS r FROM transitions) WHERE r = 1),
last AS (
  SELECT student_id, item FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY pos DESC) AS r FROM visits) WHERE r = 1)
SELECT l.student_id, l.item AS last_item, b.dst AS predicted, b.n / b.total AS p
FROM last l JOIN best b ON l.item = b.src"""

NEXT_EMPLOYER_HOLDOUT_ACCURACY_SQL = f"""{_G},
tagged AS (SELECT *, pos = max(pos) OVER (PARTITION BY student_id) AS held FROM moves),
training AS (SELECT src, dst, count(*) AS n FROM tagged WHERE NOT held GROUP BY src, dst),
best AS (
  SELECT src, dst FROM (
    SELECT *, row_number() OVER (PARTITION BY src ORDER BY n DESC, dst) AS r FROM training) WHERE r = 1),
scored AS (SELECT t.dst AS actual, b.dst AS predicted FROM tagged t LEFT JOIN best b ON t.src = b.src WHERE t.held)
SELECT count(*) AS evaluated, count(predicted) AS covered, count(*) FILTER (WHERE predicted = actual) AS hits,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE predicted = actual) / count(*) END AS accuracy
FROM scored"""

TOP_NEXT_EMPLOYERS_SQL = f"""{_G}
SELECT * FROM (
  SELECT src, CAST(row_number() OVER (PARTITION BY src ORDER BY n DESC, dst) AS INTEGER) AS rank, dst, n, p
  FROM transitions) WHERE rank <= 5"""

EMPLOYER_RETURN_RATE_SQL = f"""{_G}
SELECT src AS item, count(*) AS moves, count(*) FILTER (WHERE src = dst) AS returns,
       count(*) FILTER (WHERE src = dst) / count(*) AS rate
FROM moves GROUP BY src"""

TERM_TOP_EMPLOYERS_SQL = f"""{_G}
SELECT * FROM (
  SELECT pos, CAST(row_number() OVER (PARTITION BY pos ORDER BY visits DESC, item) AS INTEGER) AS rank,
         item, visits
  FROM (SELECT pos, item, count(*) AS visits FROM visits GROUP BY pos, item)) WHERE rank <= 10"""
