"""DuckDB SQL for the search queries over ``snippets``."""

_TOKENS = """
WITH cleaned AS (
  SELECT doc_id, lower(translate(text, chr(10) || ',.', ' ')) AS t FROM snippets WHERE text IS NOT NULL
), tok AS (
  SELECT doc_id,
         CASE WHEN t <> '' AND rtrim(t, ' ') = '' THEN []::VARCHAR[]
              WHEN t = '' THEN ['']
              ELSE string_split(rtrim(t, ' '), ' ') END AS tokens
  FROM cleaned
), pos AS (
  SELECT doc_id, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos, unnest(tokens) AS term FROM tok
), tf AS (
  SELECT term, doc_id, count(*) AS tf FROM pos GROUP BY term, doc_id
)
"""

TOKENIZE_SNIPPETS_SQL = _TOKENS + """
SELECT doc_id, tokens FROM tok
"""

TERM_FREQUENCIES_SQL = _TOKENS + """
SELECT term, doc_id, tf FROM tf
"""

INVERTED_INDEX_SQL = _TOKENS + """
SELECT term, count(*) AS docs, list({'doc_id': doc_id, 'tf': tf} ORDER BY doc_id) AS postings
FROM tf GROUP BY term
"""

TOKEN_POSITIONS_SQL = _TOKENS + """
SELECT doc_id, pos, term FROM pos
"""

POSITIONAL_INDEX_SQL = _TOKENS + """
SELECT term, count(*) AS occurrences, list({'doc_id': doc_id, 'pos': pos} ORDER BY doc_id, pos) AS postings
FROM pos GROUP BY term
"""

TERM_LOOKUP_SQL = _TOKENS + """
SELECT doc_id, tf FROM tf WHERE term = 'the'
"""

TWO_TERM_SEARCH_SQL = _TOKENS + """
SELECT a.doc_id, a.tf AS tf1, b.tf AS tf2, a.tf * b.tf AS score
FROM tf a JOIN tf b ON a.doc_id = b.doc_id AND a.term = 'of' AND b.term = 'the'
"""

SEARCH_MIN_TF_SCORE_SQL = _TOKENS + """
SELECT a.doc_id, least(a.tf, b.tf) AS score
FROM tf a JOIN tf b ON a.doc_id = b.doc_id AND a.term = 'of' AND b.term = 'the'
"""

SEARCH_FIRST_POSITION_SQL = _TOKENS + """
, p1 AS (SELECT doc_id, min(pos) AS p1 FROM pos WHERE term = 'of' GROUP BY doc_id)
SELECT p.doc_id, p.pos AS pos2, CASE WHEN p.pos - p1.p1 = 1 THEN 1 ELSE 0 END AS score
FROM pos p JOIN p1 ON p.doc_id = p1.doc_id WHERE p.term = 'the'
"""

PHRASE_SEARCH_SQL = _TOKENS + """
SELECT a.doc_id, a.pos FROM pos a JOIN pos b ON a.doc_id = b.doc_id AND b.pos = a.pos + 1
WHERE a.term = 'of' AND b.term = 'the'
"""

BIGRAM_FREQUENCIES_SQL = _TOKENS + """
SELECT a.term AS first, b.term AS second, count(*) AS n
FROM pos a JOIN pos b ON a.doc_id = b.doc_id AND b.pos = a.pos + 1
GROUP BY 1, 2
"""

DUPLICATE_SNIPPETS_SQL = """
SELECT min(doc_id) AS first_doc_id, count(*) AS docs, CAST(length(text) AS BIGINT) AS length
FROM snippets WHERE text IS NOT NULL GROUP BY text HAVING count(*) >= 2
"""

SEARCH_INDEX_BUILD_SQL = _TOKENS + """
SELECT term, count(*) AS docs, CAST(sum(tf) AS BIGINT) AS occurrences FROM tf GROUP BY term
"""
