"""Shared SQL building blocks of the reference queries (DuckDB dialect).

The reference SQL states each job's result independently of the Spark
plan: histories by window functions, links by a self-join, iterations by
recursive CTEs.  The tests compare the jobs with it on the sample tables.
"""

from __future__ import annotations

# Last six placements per student as visits(student_id, pos, item).
PLACEMENT_VISITS = """
dedup AS (
  SELECT DISTINCT student_id, term_start, placement_id, employer_name
  FROM placements WHERE employer_name IS NOT NULL),
ranked AS (
  SELECT student_id, employer_name,
         row_number() OVER (PARTITION BY student_id ORDER BY term_start DESC, placement_id DESC) AS rn,
         count(*) OVER (PARTITION BY student_id) AS n
  FROM dedup),
visits AS (
  SELECT student_id, CAST(least(n, 6) - rn AS INTEGER) AS pos, employer_name AS item
  FROM ranked WHERE rn <= 6)"""

# Valid export lines: '[', quoted names separated by ', ', ']'.
VALID_LINE_RE = r"""\[(?:(?:'[^']*'|"[^"]*")(?:, (?:'[^']*'|"[^"]*"))*)?\]"""
QUOTED_NAME_RE = "'[^']*'|\"[^\"]*\""

EXPORT_PARSED = f"""
parsed AS (
  SELECT line_no, batch,
         list_transform(regexp_extract_all(line, $${QUOTED_NAME_RE}$$),
                        lambda x: substr(x, 2, length(x) - 2)) AS items
  FROM coop_lines WHERE regexp_full_match(line, $${VALID_LINE_RE}$$))"""

# Last six names of every valid export line as visits(line_no, pos, item).
EXPORT_VISITS = f"""{EXPORT_PARSED},
truncated AS (
  SELECT line_no, list_slice(items, greatest(len(items) - 5, 1), len(items)) AS items FROM parsed),
visits AS (
  SELECT line_no, CAST(u.i - 1 AS INTEGER) AS pos, items[u.i] AS item
  FROM truncated, unnest(range(1, len(items) + 1)) AS u(i))"""


def lineitem_visits(column: str, where: str = "TRUE") -> str:
    """Last six values of ``column`` per order as visits(l_orderkey, pos, item)."""
    return f"""
ranked AS (
  SELECT l_orderkey, CAST({column} AS VARCHAR) AS item,
         row_number() OVER (PARTITION BY l_orderkey ORDER BY l_shipdate DESC NULLS LAST,
             l_linenumber DESC NULLS LAST, l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY l_orderkey) AS n
  FROM lineitem WHERE {column} IS NOT NULL AND {where}),
visits AS (
  SELECT l_orderkey, CAST(least(n, 6) - rn AS INTEGER) AS pos, item FROM ranked WHERE rn <= 6)"""


EVENT_VISITS = """
ranked AS (
  SELECT user_id, event_type AS item,
         row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST,
             event_id DESC NULLS LAST, event_type DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL),
visits AS (
  SELECT user_id, CAST(least(n, 6) - rn AS INTEGER) AS pos, item FROM ranked WHERE rn <= 6)"""


def graph(key: str) -> str:
    """Graph tables over visits(key, pos, item)."""
    return f"""
links AS (
  SELECT a.{key}, a.item AS src, a.pos AS src_pos, b.item AS dst, b.pos AS dst_pos,
         CAST(b.pos - a.pos AS INTEGER) AS weight
  FROM visits a JOIN visits b ON a.{key} = b.{key} AND a.pos < b.pos),
vertices AS (SELECT item, count(*) AS visits FROM visits GROUP BY item),
edges AS (
  SELECT src, dst, CAST(sum(weight) AS BIGINT) AS weight, count(*) AS n_links
  FROM links GROUP BY src, dst),
shares AS (
  SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS share,
         n_links / sum(n_links) OVER (PARTITION BY src) AS link_share
  FROM edges),
inflow AS (
  SELECT s.dst AS item, sum(v.visits * s.share) AS inflow, sum(s.share) AS unit_inflow
  FROM shares s JOIN vertices v ON s.src = v.item GROUP BY s.dst),
flow AS (
  SELECT v.item, v.visits, coalesce(i.inflow, 0.0) AS score,
         0.15 + 0.85 * coalesce(i.unit_inflow, 0.0) AS damped
  FROM vertices v LEFT JOIN inflow i USING (item)),
moves AS (
  SELECT a.{key}, a.pos, a.item AS src, b.item AS dst
  FROM visits a JOIN visits b ON a.{key} = b.{key} AND b.pos = a.pos + 1),
transitions AS (
  SELECT src, dst, n, sum(n) OVER (PARTITION BY src) AS total,
         n / sum(n) OVER (PARTITION BY src) AS p
  FROM (SELECT src, dst, count(*) AS n FROM moves GROUP BY src, dst)),
starts AS (SELECT {key}, item FROM visits WHERE pos = 0),
simple_edges AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM links WHERE src <> dst),
nodes AS (SELECT DISTINCT item FROM visits)"""


def java_hash(col: str) -> str:
    """Java String.hashCode of ``col`` over its UTF-16 code units, signed."""
    cp = f"unicode(substring({col}, i::BIGINT, 1))"
    units = (
        f"flatten(list_transform(range(1, length({col}) + 1), lambda i: CASE WHEN {cp} < 65536 "
        f"THEN [{cp}::BIGINT] ELSE [55296 + (({cp} - 65536) >> 10), 56320 + (({cp} - 65536) & 1023)]::BIGINT[] END))"
    )
    folded = f"list_reduce(list_prepend(0::BIGINT, {units}), lambda h, u: (h * 31 + u) % 4294967296)"
    return f"(CASE WHEN {folded} >= 2147483648 THEN {folded} - 4294967296 ELSE {folded} END)"


def step_distribution(steps: int = 6) -> str:
    """p_t(item) for t = 0..steps-1 as dist(step, item, p), unrolled."""
    parts = [
        "p0 AS (SELECT item, count(*) / (SELECT count(*) FROM starts) AS p FROM starts GROUP BY item)"
    ]
    for t in range(1, steps):
        parts.append(
            f"p{t} AS (SELECT t.dst AS item, sum(q.p * t.p) AS p FROM p{t - 1} q "
            f"JOIN transitions t ON q.item = t.src GROUP BY t.dst)"
        )
    union = " UNION ALL ".join(f"SELECT {t} AS step, item, p FROM p{t}" for t in range(steps))
    parts.append(f"dist AS (SELECT CAST(step AS INTEGER) AS step, item, p FROM ({union}) WHERE p > 0)")
    return ",\n".join(parts)


def converged_pagerank(nodes: str, shares: str) -> str:
    """Delta PageRank to tolerance 1e-4 as pr_final(node, rank).

    ``nodes`` selects ``node``; ``shares`` selects ``(src, dst, share)``.
    """
    return f"""
pr_nodes AS ({nodes}),
pr_shares AS ({shares}),
pr(round, node, rank, delta) AS (
  SELECT 0, node, 0.15::DOUBLE, 0.15::DOUBLE FROM pr_nodes
  UNION ALL
  SELECT round + 1, node, sum(rank) + 0.85 * sum(msg), 0.85 * sum(msg) FROM (
    SELECT round, node, rank, 0.0::DOUBLE AS msg FROM pr
    UNION ALL
    SELECT p.round, s.dst, 0.0, p.delta * s.share
    FROM pr p JOIN pr_shares s ON p.node = s.src WHERE p.delta > 0.0001)
  WHERE (SELECT max(delta) FROM pr) > 0.0001
  GROUP BY round, node),
pr_final AS (SELECT node, rank FROM pr WHERE round = (SELECT max(round) FROM pr))"""


def java_components() -> str:
    """Components over nodes/simple_edges as comp(item, component, representative)."""
    return f"""
cc_edges AS (SELECT a, b FROM simple_edges UNION ALL SELECT b, a FROM simple_edges),
cc(round, item, lab, changed) AS (
  SELECT 0, item, struct_pack(id := {java_hash('item')}, name := item), TRUE FROM nodes
  UNION ALL
  SELECT round + 1, item, min(lab), min(lab) <> min(own) FROM (
    SELECT round, item, lab, lab AS own FROM cc
    UNION ALL
    SELECT c.round, e.b, c.lab, NULL FROM cc c JOIN cc_edges e ON c.item = e.a)
  WHERE (SELECT bool_or(changed) FROM cc)
  GROUP BY round, item),
comp AS (
  SELECT item, lab.id AS component, lab.name AS representative
  FROM cc WHERE round = (SELECT max(round) FROM cc))"""


def triangles() -> str:
    """Triangles of simple_edges as tri(u, v, w) and per-vertex counts tri_counts(item, triangles)."""
    return """
tri AS (
  SELECT e1.a AS u, e1.b AS v, e2.b AS w
  FROM simple_edges e1 JOIN simple_edges e2 ON e1.b = e2.a
  JOIN simple_edges e3 ON e3.a = e1.a AND e3.b = e2.b),
tri_counts AS (
  SELECT n.item, CAST(coalesce(c.t, 0) AS BIGINT) AS triangles
  FROM nodes n LEFT JOIN (
    SELECT item, count(*) AS t FROM (
      SELECT u AS item FROM tri UNION ALL SELECT v FROM tri UNION ALL SELECT w FROM tri)
    GROUP BY item) c USING (item)),
degrees AS (
  SELECT item, count(*) AS degree FROM (SELECT a AS item FROM simple_edges UNION ALL SELECT b FROM simple_edges)
  GROUP BY item)"""
