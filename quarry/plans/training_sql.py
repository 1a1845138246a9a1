"""DuckDB SQL for the workout queries, using DuckDB's own JSON reader."""

_RECORDS = r"""
WITH recs AS (
  SELECT file, line_no,
         TRY_CAST(json_extract_string(line, '$.averageHR') AS BIGINT) AS averageHR,
         json_extract_string(line, '$.comment') AS comment,
         json_extract_string(line, '$.device') AS device,
         TRY_CAST(json_extract_string(line, '$.length') AS BIGINT) AS length,
         TRY_CAST(json_extract_string(line, '$.maxHR') AS BIGINT) AS maxHR,
         json_extract_string(line, '$.sportType') AS sportType,
         TRY_CAST(json_extract_string(line, '$.userId') AS BIGINT) AS userId
  FROM training_jsonl
  WHERE json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT'
)
"""

READ_TRAINING_JSONL_SQL = _RECORDS + """
SELECT file, line_no, averageHR, comment, device, length, maxHR, sportType, userId FROM recs
"""

BAD_TRAINING_LINES_SQL = r"""
SELECT file, line_no, line FROM training_jsonl
WHERE NOT regexp_matches(line, '^\s*$')
  AND NOT (json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT')
"""

RUNNING_TRAININGS_SQL = _RECORDS + """
SELECT file, line_no, userId, length, maxHR, averageHR, comment FROM recs WHERE sportType = 'running'
"""

TRAINING_REPORT_JOB_SQL = _RECORDS + """
SELECT sportType AS sport, count(*) AS workouts, max(maxHR) AS max_hr FROM recs GROUP BY sportType
"""

TRAINING_USER_SUMMARY_SQL = _RECORDS + """
SELECT userId, count(*) AS workouts, CAST(sum(length) AS BIGINT) AS total_length,
       avg(averageHR) AS mean_avg_hr, max(maxHR) AS max_hr
FROM recs WHERE userId IS NOT NULL GROUP BY userId
"""

TRAINING_SCHEMA_REPORT_SQL = """
SELECT * FROM (VALUES (1, 'averageHR', 'bigint'), (2, 'comment', 'string'), (3, 'device', 'string'),
                      (4, 'length', 'bigint'), (5, 'maxHR', 'bigint'), (6, 'sportType', 'string'),
                      (7, 'userId', 'bigint')) AS t(position, field, type)
"""
