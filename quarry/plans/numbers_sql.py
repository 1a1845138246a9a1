"""DuckDB SQL for the integer-column queries.

The factorisation twin divides by every candidate up to the square root with
a recursive query, independently of the array fold used in Spark.
"""

_FACTORS = """
WITH RECURSIVE vals AS (
  SELECT n, count(*) AS copies FROM numbers WHERE n >= 2 GROUP BY n
), steps(n, rem, d, f) AS (
  SELECT n, CAST(n AS BIGINT), CAST(2 AS BIGINT), CAST(NULL AS BIGINT) FROM vals
  UNION ALL
  SELECT n,
         CASE WHEN rem % d = 0 THEN rem // d ELSE rem END,
         CASE WHEN rem % d = 0 THEN d WHEN d = 2 THEN 3 ELSE d + 2 END,
         CASE WHEN rem % d = 0 THEN d END
  FROM steps WHERE rem > 1 AND d * d <= rem
), factors AS (
  SELECT n, f FROM steps WHERE f IS NOT NULL
  UNION ALL
  SELECT n, rem FROM steps WHERE rem > 1 AND d * d > rem
)
"""

NUMBER_FACTOR_JOB_SQL = _FACTORS + """
SELECT v.n, list(CAST(f.f AS INTEGER) ORDER BY f.f) AS factors, v.copies
FROM vals v JOIN factors f USING (n) GROUP BY v.n, v.copies
"""

FACTOR_HISTOGRAM_SQL = _FACTORS + """
, mult AS (SELECT n, f AS prime, count(*) AS m FROM factors GROUP BY n, f)
SELECT CAST(prime AS INTEGER) AS prime, CAST(sum(m * copies) AS BIGINT) AS occurrences,
       CAST(sum(copies) AS BIGINT) AS numbers
FROM mult JOIN vals USING (n) GROUP BY prime
"""

SUM_OF_SQUARES_SQL = """
SELECT CAST(coalesce(sum(CAST(n AS HUGEINT) * n), 0) AS DECIMAL(38,0)) AS total, count(n) AS rows
FROM numbers
"""
