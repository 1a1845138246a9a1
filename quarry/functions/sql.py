"""Log parsing for plain SQL: functions that analysts can call on raw lines.

After :func:`register`, a session's SQL knows

- ``log_request(line)``: the request in a log line as a struct of ``client,
  ts, method, path, protocol, status, amount``, null if the line is malformed;
- ``path_customer(path)``: the customer id in a path, null if there is none;
- ``path_dataset(path)``: the data set that a customer's path names.

They are SQL functions, so Spark merges them into the query's own plan.  A query
that filters on a request's fields does best to take the request from ``LATERAL
VIEW explode(array(request))``: Spark then parses a line once, not again for
each condition.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from quarry.operators.weblog import CUSTOMER_ID_PATTERN, LOG_LINE_PATTERN, MONTHS

_QUOTE_FREE = LOG_LINE_PATTERN.replace(r"""['\"]""", r"[\x22\x27]")

_STRUCT = "STRUCT<client: STRING, ts: TIMESTAMP_NTZ, method: STRING, path: STRING, protocol: STRING, status: INT, amount: BIGINT>"

# A function of its own, because Spark works out an argument once, however often the body uses it.
_FIELDS = f"""
CREATE OR REPLACE TEMPORARY FUNCTION log_fields(slots ARRAY<STRING>) RETURNS {_STRUCT}
RETURN if(slots IS NOT NULL, named_struct(
  'client', slots[0],
  'ts', try_make_timestamp_ntz(
      int(substr(slots[3], 9, 4)),
      int((instr('{MONTHS}', substr(slots[3], 5, 3)) + 2) / 3),
      int(substr(slots[3], 2, 2)),
      int(substr(slots[3], 14, 2)),
      int(substr(slots[3], 17, 2)),
      decimal(substr(slots[3], 20, 2)))
    - make_dt_interval(0, int(substr(slots[4], 1, 3)), int(concat(substr(slots[4], 1, 1), substr(slots[4], 4, 2))), 0),
  'method', substr(slots[5], 2),
  'path', slots[6],
  'protocol', substr(slots[7], 1, length(slots[7]) - 1),
  'status', int(slots[8]),
  'amount', if(slots[9] = '-', 0, try_cast(slots[9] AS BIGINT))), NULL)
"""

_REQUEST = f"""
CREATE OR REPLACE TEMPORARY FUNCTION log_request(line STRING) RETURNS {_STRUCT}
RETURN log_fields(if(line RLIKE r'{_QUOTE_FREE}', split(line, ' ', 11), NULL))
"""

_CUSTOMER = f"""
CREATE OR REPLACE TEMPORARY FUNCTION path_customer(path STRING) RETURNS BIGINT
RETURN try_cast(regexp_extract(path, r'{CUSTOMER_ID_PATTERN}', 1) AS BIGINT)
"""

_DATASET = f"""
CREATE OR REPLACE TEMPORARY FUNCTION path_dataset(path STRING) RETURNS STRING
RETURN nullif(regexp_extract(path, r'{CUSTOMER_ID_PATTERN}(?:/data/([^/?]*))?', 2), '')
"""


def register(spark: SparkSession) -> None:
    """Make the functions known to the session's SQL; doing so again changes nothing."""
    for statement in (_FIELDS, _REQUEST, _CUSTOMER, _DATASET):
        spark.sql(statement)
