"""Reference SQL (DuckDB) for the placement-feed jobs in ``histories``."""

from hopgraph.queries.sql_common import PLACEMENT_VISITS, graph

_G = f"WITH {PLACEMENT_VISITS},{graph('student_id')}"

PLACEMENT_HISTORIES_SQL = f"""WITH {PLACEMENT_VISITS}
SELECT student_id, list(employer_name ORDER BY term_start, placement_id) AS employers
FROM dedup GROUP BY student_id"""

TRUNCATED_HISTORIES_SQL = f"""WITH {PLACEMENT_VISITS}
SELECT student_id, list(item ORDER BY pos) AS items FROM visits GROUP BY student_id"""

HISTORY_VISITS_SQL = f"WITH {PLACEMENT_VISITS}\nSELECT student_id, pos, item FROM visits"

FORWARD_LINKS_SQL = f"{_G}\nSELECT student_id, src, src_pos, dst, dst_pos, weight FROM links"

ADJACENT_PAIRS_SQL = f"{_G}\nSELECT student_id, CAST(pos AS INTEGER) AS pos, src, dst FROM moves"

WALK_STARTS_SQL = f"{_G}\nSELECT student_id, item FROM starts"

HISTORY_LENGTH_DISTRIBUTION_SQL = f"""WITH {PLACEMENT_VISITS}
SELECT length, count(*) AS students
FROM (SELECT student_id, count(*) AS length FROM dedup GROUP BY student_id) GROUP BY length"""

DEDUPE_PLACEMENTS_SQL = """SELECT DISTINCT placement_id, student_id, term_code, term_start, employer_id,
       employer_name, role_title, work_city, recorded_at, source FROM placements"""

# White space as the Unicode White_Space property.
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

QUARANTINE_PLACEMENTS_SQL = f"""WITH ids AS (
  SELECT placement_id, any_value(student_id) AS student_id, any_value(employer_name) AS employer_name,
         count(*) AS copies
  FROM placements GROUP BY placement_id)
SELECT placement_id, student_id, 'null_employer' AS reason FROM ids WHERE employer_name IS NULL
UNION ALL
SELECT placement_id, student_id, 'blank_employer' FROM ids
WHERE employer_name IS NOT NULL AND regexp_full_match(employer_name, $${_WS}*$$)
UNION ALL
SELECT placement_id, student_id, 'unknown_student' FROM ids i
WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = i.student_id)
UNION ALL
SELECT placement_id, student_id, 'resent' FROM ids WHERE copies > 1"""

_CHANGES = """
ch AS (
  SELECT DISTINCT change_id, placement_id, lower(trim(op)) AS op, student_id, term_code, term_start,
         employer_id, employer_name, changed_at
  FROM placement_changes WHERE lower(trim(op)) IN ('insert', 'update', 'delete') {filter}),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY placement_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM ch) WHERE rn = 1)"""

_MERGED_SELECT = """SELECT coalesce(w.placement_id, b.placement_id) AS placement_id,
  CASE WHEN w.placement_id IS NULL THEN b.student_id ELSE w.student_id END AS student_id,
  CASE WHEN w.placement_id IS NULL THEN b.term_code ELSE w.term_code END AS term_code,
  CASE WHEN w.placement_id IS NULL THEN b.term_start ELSE w.term_start END AS term_start,
  CASE WHEN w.placement_id IS NULL THEN b.employer_id ELSE w.employer_id END AS employer_id,
  CASE WHEN w.placement_id IS NULL THEN b.employer_name ELSE w.employer_name END AS employer_name,
  b.role_title{extra}, b.source
FROM base b FULL JOIN win w ON b.placement_id = w.placement_id
WHERE w.op IS DISTINCT FROM 'delete'"""

MERGE_PLACEMENT_CHANGES_SQL = f"""WITH base AS (
  SELECT DISTINCT placement_id, student_id, term_code, term_start, employer_id, employer_name,
         role_title, work_city, source FROM placements),
{_CHANGES.format(filter='')}
{_MERGED_SELECT.format(extra=', b.work_city')}"""

PLACEMENTS_AS_OF_SQL = f"""WITH base AS (
  SELECT DISTINCT placement_id, student_id, term_code, term_start, employer_id, employer_name,
         role_title, work_city, source FROM placements
  WHERE recorded_at <= TIMESTAMP '2020-01-01 00:00:00'),
{_CHANGES.format(filter="AND changed_at <= TIMESTAMP '2020-01-01 00:00:00'")}
{_MERGED_SELECT.format(extra='')}"""

UNMATCHED_EMPLOYER_NAMES_SQL = """WITH known AS (
  SELECT name AS n FROM employers UNION SELECT unnest(aliases) FROM employers),
rows AS (SELECT DISTINCT placement_id, student_id, employer_name FROM placements WHERE employer_name IS NOT NULL)
SELECT employer_name, count(DISTINCT placement_id) AS placements, count(DISTINCT student_id) AS students
FROM rows r WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.n = r.employer_name)
GROUP BY employer_name"""

CASE_VARIANT_GROUPS_SQL = f"""WITH rows AS (
  SELECT DISTINCT placement_id, employer_name FROM placements WHERE employer_name IS NOT NULL),
normed AS (
  SELECT placement_id, employer_name,
         lower(regexp_replace(regexp_replace(employer_name, '^{_WS}+|{_WS}+$', '', 'g'),
                              '{_WS}+', ' ', 'g')) AS norm_name
  FROM rows)
SELECT norm_name, list(DISTINCT employer_name ORDER BY employer_name) AS variants,
       count(DISTINCT placement_id) AS placements
FROM normed GROUP BY norm_name HAVING count(DISTINCT employer_name) >= 2"""
