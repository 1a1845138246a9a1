"""DuckDB SQL computing the access-log queries independently of Spark.

Each constant states what the matching query in ``quarry.plans.weblog``
returns, over tables registered as views under their own names.  DuckDB's
regular expressions have no back-references, so the request's two quote
styles are spelled out as alternatives.
"""

# Well-formed access-log line: client, ident, user, [time offset], a quoted
# request in ' or ", status, size, optional trailing text.
_LINE = (
    r"(?s)^([^ ]+) ([^ ]+) ([^ ]+) "
    r"\[(\d{2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\] "
    r"(?:''([^ ]+) ([^ ]+) ([^ ]+)''|" + '"' + r"([^ ]+) ([^ ]+) ([^ ]+)" + '"' + r") (\d{3}) (\d+|-)(?: .*)?\z"
)

PARSED_LINES_SQL = f"""
WITH pos AS (
  SELECT DISTINCT log_file, line_no, line FROM access_log
), m AS (
  SELECT log_file, line_no, line,
         regexp_matches(line, '{_LINE}') AS ok,
         regexp_extract(line, '{_LINE}',
           ['client','ident','usr','dd','mon','yyyy','hh','mi','ss','sgn','oh','om',
            'm1','p1','r1','m2','p2','r2','status','size']) AS g
  FROM pos
), parsed AS (
  SELECT log_file, line_no, ok,
    CASE WHEN ok THEN g.client END AS client,
    CASE WHEN ok THEN
      try_strptime(g.dd || '/' || g.mon || '/' || g.yyyy || ' ' || g.hh || ':' || g.mi || ':' || g.ss,
                   '%d/%b/%Y %H:%M:%S')
      - to_minutes((CASE WHEN g.sgn = '-' THEN -1 ELSE 1 END) * (TRY_CAST(g.oh AS BIGINT) * 60 + TRY_CAST(g.om AS BIGINT)))
    END AS ts,
    CASE WHEN ok THEN coalesce(nullif(g.m1, ''), g.m2) END AS method,
    CASE WHEN ok THEN coalesce(nullif(g.p1, ''), g.p2) END AS path,
    CASE WHEN ok THEN coalesce(nullif(g.r1, ''), g.r2) END AS protocol,
    CASE WHEN ok THEN TRY_CAST(g.status AS INTEGER) END AS status,
    CASE WHEN ok AND g.size <> '-' THEN TRY_CAST(g.size AS BIGINT) END AS size
  FROM m
)
"""

_REQUESTS = (
    PARSED_LINES_SQL
    + """, requests AS (
  SELECT log_file, line_no, client, ts, method, path, protocol, status, size,
         coalesce(size, 0) AS amount,
         TRY_CAST(nullif(regexp_extract(path, 'customer/([0-9]*)', 1), '') AS BIGINT) AS custId
  FROM parsed WHERE ok
), usage AS (
  SELECT log_file, line_no, custId, amount, client, ts FROM requests
  WHERE method = 'GET' AND custId IS NOT NULL
), cust AS (
  SELECT DISTINCT custId, name, streetAddr, postOffic FROM customers
)
"""
)

LOG_PARSE_SQL = PARSED_LINES_SQL + """
SELECT log_file, line_no, ok, client, ts, method, path, protocol, status, size FROM parsed
"""

LOG_EXTRACT_DEFAULTS_SQL = """
SELECT log_file, line_no,
  CASE WHEN contains(line, 'customer/') THEN regexp_extract(line, 'customer/([0-9]*)', 1) ELSE '000' END AS custId,
  CAST(coalesce(nullif(regexp_extract(line, '([0-9]{1,4})\\z', 1), ''), '0') AS INTEGER) AS amount
FROM access_log
"""

LOG_GET_USAGE_SQL = _REQUESTS + """
SELECT log_file, line_no, custId, amount FROM usage
"""

LOG_BILLING_SQL = _REQUESTS + """
SELECT u.custId, CAST(sum(u.amount) AS BIGINT) AS bytes
FROM usage u WHERE u.custId IN (SELECT custId FROM customers)
GROUP BY u.custId
"""

USAGE_WITH_CUSTOMER_SQL = _REQUESTS + """
SELECT u.log_file, u.line_no, u.custId, u.amount, c.name, c.streetAddr, c.postOffic
FROM usage u JOIN cust c ON u.custId = c.custId
"""

USAGE_CUSTOMER_OUTER_SQL = _REQUESTS + """
SELECT u.log_file, u.line_no, u.custId AS usage_custId, u.amount, c.custId, c.name
FROM usage u FULL OUTER JOIN (SELECT DISTINCT custId, name FROM customers) c ON u.custId = c.custId
"""

PASSIVE_CUSTOMERS_SQL = _REQUESTS + """
SELECT custId, name, streetAddr, postOffic FROM cust
WHERE custId NOT IN (SELECT custId FROM usage)
"""

CUSTOMER_WEEKDAY_USAGE_SQL = _REQUESTS + """
, daily AS (
  SELECT custId, CAST(ts AS DATE) AS day, sum(amount) AS bytes FROM usage
  WHERE custId IN (SELECT custId FROM customers) GROUP BY 1, 2
)
SELECT custId, CAST(isodow(day) AS INTEGER) AS weekday, CAST(sum(bytes) AS BIGINT) AS bytes,
       CAST(max(bytes) AS BIGINT) AS peak_day_bytes
FROM daily GROUP BY 1, 2
"""

BILLING_LATE_ADJUSTMENTS_SQL = _REQUESTS + """
, dated AS (
  SELECT custId, CAST(ts AS DATE) AS day, amount,
         CAST(try_strptime(regexp_extract(log_file, '([0-9]{8})$', 1), '%Y%m%d') AS DATE) AS billed_on
  FROM usage WHERE custId IN (SELECT custId FROM customers)
)
SELECT custId, day, CAST(coalesce(sum(amount) FILTER (WHERE day >= billed_on), 0) AS BIGINT) AS billed_bytes,
       count(*) FILTER (WHERE day < billed_on) AS late_requests,
       CAST(sum(amount) FILTER (WHERE day < billed_on) AS BIGINT) AS late_bytes
FROM dated WHERE billed_on IS NOT NULL GROUP BY 1, 2 HAVING late_requests > 0
"""

UNKNOWN_CUSTOMER_REQUESTS_SQL = _REQUESTS + """
SELECT custId, count(*) AS requests, CAST(sum(amount) AS BIGINT) AS bytes
FROM usage WHERE custId NOT IN (SELECT custId FROM customers)
GROUP BY custId
"""

TOP_CUSTOMERS_BY_BYTES_SQL = _REQUESTS + """
, billed AS (
  SELECT u.custId, CAST(sum(u.amount) AS BIGINT) AS bytes FROM usage u
  WHERE u.custId IN (SELECT custId FROM customers) GROUP BY u.custId
)
SELECT CAST(row_number() OVER (ORDER BY b.bytes DESC, b.custId) AS INTEGER) AS position,
       b.custId, c.name, b.bytes
FROM billed b JOIN (SELECT DISTINCT custId, name FROM customers) c USING (custId)
ORDER BY position LIMIT 10
"""

USAGE_BY_POST_OFFICE_SQL = _REQUESTS + """
SELECT lower(trim(c.postOffic)) AS town, count(DISTINCT u.custId) AS customers,
       CAST(sum(u.amount) AS BIGINT) AS bytes
FROM usage u JOIN cust c ON u.custId = c.custId
GROUP BY 1
"""

HOURLY_REQUEST_COUNTS_SQL = _REQUESTS + """
SELECT date_trunc('hour', ts) AS hour, count(*) AS requests,
       CAST(sum(CASE WHEN method = 'GET' THEN amount ELSE 0 END) AS BIGINT) AS get_bytes,
       count(DISTINCT client) AS clients
FROM requests GROUP BY 1
"""

REQUEST_STATUS_SUMMARY_SQL = _REQUESTS + """
SELECT status, count(*) AS requests, CAST(sum(amount) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE size IS NULL) AS dash_sizes
FROM requests GROUP BY status
"""

STATUS_LABEL_JOIN_SQL = _REQUESTS + """
, labels(status, label) AS (VALUES (200, 'OK'), (206, 'Partial Content'), (304, 'Not Modified'),
                                   (403, 'Forbidden'), (404, 'Not Found'), (500, 'Server Error'))
SELECT coalesce(l.label, 'other') AS label, count(*) AS requests
FROM requests r LEFT JOIN labels l ON r.status = l.status GROUP BY 1
"""

CLIENT_SESSIONS_SQL = _REQUESTS + """
, ordered AS (
  SELECT client, ts, amount,
         CASE WHEN ts - lag(ts) OVER (PARTITION BY client ORDER BY ts) > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS brk
  FROM requests WHERE ts IS NOT NULL
), numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY client ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM ordered
)
SELECT client, min(ts) AS start, max(ts) AS "end", count(*) AS requests, CAST(sum(amount) AS BIGINT) AS bytes
FROM numbered GROUP BY client, sid
"""

DUPLICATE_LOG_LINES_SQL = """
SELECT log_file, line_no, count(*) AS copies FROM access_log
GROUP BY log_file, line_no HAVING count(*) > 1
"""

CUSTOMER_MASTER_DEDUP_SQL = """
SELECT custId, any_value(name) AS name, any_value(streetAddr) AS streetAddr,
       any_value(postOffic) AS postOffic, count(*) AS copies
FROM customers GROUP BY custId
"""

LATE_LINES_SQL = _REQUESTS + """
, prior AS (
  SELECT log_file, line_no, ts,
         max(ts) OVER (PARTITION BY log_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM requests WHERE ts IS NOT NULL
)
SELECT log_file, line_no, ts, CAST(date_diff('second', ts, prior) AS BIGINT) AS lateness
FROM prior WHERE prior IS NOT NULL AND date_diff('second', ts, prior) > 3600
"""

LOG_INGEST_VALIDATED_SQL = _REQUESTS + """
SELECT log_file, line_no, client, ts, method, path, protocol, status, size, custId FROM requests
"""

BILLING_INCREMENTAL_MERGE_SQL = _REQUESTS + """
SELECT custId, CAST(ts AS DATE) AS day, count(*) AS requests, CAST(sum(amount) AS BIGINT) AS bytes
FROM usage WHERE custId IN (SELECT custId FROM customers)
GROUP BY custId, CAST(ts AS DATE)
"""

TOP_CLIENTS_PER_CUSTOMER_SQL = _REQUESTS + """
, per_client AS (
  SELECT custId, client, count(*) AS requests, CAST(sum(amount) AS BIGINT) AS bytes
  FROM usage WHERE custId IN (SELECT custId FROM customers) GROUP BY custId, client
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY custId ORDER BY bytes DESC, client COLLATE C) AS INTEGER) AS rank
  FROM per_client
)
SELECT custId, rank, client, requests, bytes FROM ranked WHERE rank <= 5
"""

REFERER_DOMAINS_SQL = PARSED_LINES_SQL + r"""
, rest AS (
  SELECT p.log_file, p.line_no, coalesce(p.size, 0) AS amount,
         lower(regexp_extract(regexp_extract(l.line, '^(?:[^ ]* ){10}(.*)$', 1),
                              '^"[a-zA-Z][a-zA-Z0-9+.-]*://([^/":?#]+)', 1)) AS host
  FROM parsed p JOIN (SELECT DISTINCT log_file, line_no, line FROM access_log) l USING (log_file, line_no)
  WHERE p.ok
)
SELECT host, count(*) AS requests, CAST(sum(amount) AS BIGINT) AS bytes FROM rest WHERE host <> '' GROUP BY host
"""

WEEKLY_INVOICES_SQL = _REQUESTS + """
, charged AS (
  SELECT custId, amount, ts,
         CAST(date_trunc('week', try_strptime(regexp_extract(log_file, '([0-9]{8})$', 1), '%Y%m%d')) AS DATE) AS week
  FROM usage WHERE ts IS NOT NULL
)
SELECT custId, week, name, streetAddr, postOffic, count(*) AS requests, CAST(sum(amount) AS BIGINT) AS bytes,
       CAST(coalesce(sum(amount) FILTER (WHERE ts < week), 0) AS BIGINT) AS late_bytes
FROM charged JOIN cust USING (custId) WHERE week IS NOT NULL
GROUP BY custId, week, name, streetAddr, postOffic
"""

USAGE_SUBTOTALS_SQL = _REQUESTS + """
, billed AS (
  SELECT r.custId, lower(trim(postOffic, ' ')) AS town, CAST(isodow(ts) AS INTEGER) AS weekday, status, amount
  FROM requests r JOIN cust USING (custId) WHERE method = 'GET' AND ts IS NOT NULL
)
SELECT grouping(town) = 1 AS all_towns, grouping(weekday) = 1 AS all_weekdays, grouping(status) = 1 AS all_statuses,
       town, weekday, status, count(*) AS requests, count(DISTINCT custId) AS customers, CAST(sum(amount) AS BIGINT) AS bytes
FROM billed GROUP BY CUBE (town, weekday, status) HAVING count(*) > 0
"""

FAILURES_SINCE_SUCCESS_SQL = _REQUESTS + """
, succeeded AS (
  SELECT client, ts AS success_ts, min(struct_pack(f := encode(log_file), n := line_no, name := log_file)) AS first
  FROM requests WHERE status BETWEEN 200 AND 299 AND ts IS NOT NULL GROUP BY client, ts
)
SELECT f.log_file, f.line_no, f.client, f.ts, f.status, s.success_ts, s.first.name AS success_file, s.first.n AS success_line_no
FROM (SELECT * FROM requests WHERE status BETWEEN 400 AND 599 AND ts IS NOT NULL) f
ASOF LEFT JOIN succeeded s ON f.client = s.client AND f.ts > s.success_ts
"""

DATASET_DOWNLOADS_SQL = _REQUESTS + """
SELECT regexp_extract(path, 'customer/[0-9]*(/data/([^/?]*))?', 2) AS dataset,
       count(*) AS requests, count(DISTINCT custId) AS customers, CAST(sum(amount) AS BIGINT) AS bytes
FROM requests WHERE method = 'GET' AND custId IN (SELECT custId FROM customers) AND dataset <> '' GROUP BY dataset
"""
