"""DuckDB SQL for the link-graph queries; PageRank is ten chained rounds."""

_GRAPH = """
WITH pages AS (
  SELECT page, any_value(links) AS links FROM web_links GROUP BY page
), edges AS (
  SELECT src, dst FROM (SELECT page AS src, unnest(links) AS dst FROM pages) WHERE dst IS NOT NULL
), verts AS (
  SELECT page, bool_or(t) AS in_table FROM (
    SELECT page, true AS t FROM web_links UNION ALL SELECT dst, false FROM edges
  ) GROUP BY page
), n AS (SELECT count(*)::DOUBLE AS n FROM verts),
outdeg AS (SELECT src, count(*) AS d FROM edges GROUP BY src),
w AS (SELECT e.src, e.dst, 1.0 / o.d AS w FROM edges e JOIN outdeg o USING (src)),
r0 AS (SELECT page, 1.0 / (SELECT n FROM n) AS rank FROM verts)
"""


def _round(prev: str, cur: str) -> str:
    return f""", {cur} AS (
  SELECT v.page, 0.15 / (SELECT n FROM n) + 0.85 * coalesce(c.s, 0) AS rank
  FROM verts v LEFT JOIN (
    SELECT w.dst, sum({prev}.rank * w.w) AS s FROM w JOIN {prev} ON w.src = {prev}.page GROUP BY w.dst
  ) c ON v.page = c.dst
)"""


_TEN_ROUNDS = _GRAPH + "".join(_round(f"r{i}", f"r{i + 1}") for i in range(10))

PAGERANK_JOB_SQL = _TEN_ROUNDS + """
SELECT page, rank FROM r10
"""

TOP_RANKED_PAGES_SQL = _TEN_ROUNDS + """
SELECT CAST(row_number() OVER (ORDER BY rank DESC, page COLLATE C) AS INTEGER) AS position, page, rank
FROM r10 ORDER BY position LIMIT 20
"""

PAGERANK_AS_CODED_SQL = _GRAPH + """
SELECT src AS page,
       list_reduce([1.0 / n.n] || list_transform(range(10), lambda i: CAST(d AS DOUBLE)),
                   lambda r, dd: 0.15 / n.n + 0.85 * r / dd) AS rank
FROM outdeg CROSS JOIN n
"""

RANK_SHARES_SQL = _GRAPH + """
SELECT src AS page, d AS out_degree, (1.0 / (SELECT n FROM n)) / d AS share FROM outdeg
"""

LINK_DEGREE_STATS_SQL = _GRAPH + """
SELECT v.page, coalesce(o.d, 0) AS out_degree, coalesce(o.dd, 0) AS distinct_out,
       coalesce(i.d, 0) AS in_degree, v.in_table
FROM verts v
LEFT JOIN (SELECT src, count(*) AS d, count(DISTINCT dst) AS dd FROM edges GROUP BY src) o ON v.page = o.src
LEFT JOIN (SELECT dst, count(*) AS d FROM edges GROUP BY dst) i ON v.page = i.dst
"""

DEAD_END_PAGES_SQL = _GRAPH + """
SELECT v.page, v.in_table, coalesce(i.d, 0) AS in_degree
FROM verts v LEFT JOIN (SELECT dst, count(*) AS d FROM edges GROUP BY dst) i ON v.page = i.dst
WHERE v.page NOT IN (SELECT src FROM edges)
"""
