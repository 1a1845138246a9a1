"""DuckDB SQL for the corpus queries.

``DisCo`` cannot overlap itself (no proper prefix equals a suffix), so its
overlapping count equals the count of non-overlapping matches, which DuckDB
gets by deleting the needle and measuring the loss.
"""

_WORDS = """
WITH w AS (
  SELECT unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word FROM article_lines
)
"""

ARTICLE_CORPUS_REPORT_SQL = r"""
SELECT count(*) AS lines,
  CAST(coalesce(sum(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN 0
                         ELSE len(string_split(rtrim(line, ' '), ' ')) END), 0) AS BIGINT) AS words,
  CAST(coalesce(sum(length(line) + len(regexp_extract_all(line, '[\x{10000}-\x{10FFFF}]'))), 0) AS BIGINT) AS chars,
  CAST(coalesce(sum((length(line) - length(replace(line, 'DisCo', ''))) // 5), 0) AS BIGINT) AS disco,
  count(*) FILTER (WHERE NOT contains(line, 'DisCo')) AS kept
FROM article_lines
"""

FIRST_LINES_SQL = """
SELECT file, line_no, line FROM article_lines ORDER BY file COLLATE C, line_no LIMIT 10
"""

LINES_WITH_NEEDLE_SQL = """
SELECT file, line_no, line FROM article_lines WHERE contains(line, 'DisCo')
"""

LINES_WITHOUT_NEEDLE_SQL = """
SELECT file, line_no, line FROM article_lines WHERE NOT contains(line, 'DisCo')
"""

LINES_NOT_EQUAL_WORD_SQL = """
SELECT file, line_no, line FROM article_lines WHERE line <> 'DisCo'
"""

WORD_FREQUENCIES_SQL = _WORDS + """
SELECT word, count(*) AS n FROM w GROUP BY word
"""

TOP_WORDS_SQL = _WORDS + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word COLLATE C) AS INTEGER) AS position, word, count(*) AS n
FROM w GROUP BY word ORDER BY position LIMIT 20
"""

NEEDLE_COUNT_PER_FILE_SQL = """
SELECT file, count(*) AS lines, count(*) FILTER (WHERE contains(line, 'DisCo')) AS lines_with,
       CAST(sum((length(line) - length(replace(line, 'DisCo', ''))) // 5) AS BIGINT) AS occurrences
FROM article_lines GROUP BY file
"""
