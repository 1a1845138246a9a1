"""Access-log and billing queries over a folder of tables.

Each function takes a session and the folder holding ``access_log.parquet``
and ``customers.parquet`` and returns a lazy DataFrame.  The SQL twins in
``quarry.plans.weblog_sql`` state the same results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import sql
from quarry.operators import ingest, log_timeline
from quarry.operators import weblog as wl
from quarry.operators import weblog_reports as rep
from quarry.session import fresh_dir
from quarry.sources.tables import read_table


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customers")


def log_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total downloaded bytes per known customer from raw access-log lines."""
    return wl.billing(wl.usage_lines(_logs(spark, data_dir)), _customers(spark, data_dir))


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct log position split into typed fields; malformed lines get nulls."""
    fields = wl.parse_log_lines(_logs(spark, data_dir)).select(
        "log_file", "line_no", "ok", "client", "ts", "method", "path", "protocol", "status", "size"
    )
    return wl.distinct_positions(fields)


def log_extract_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line customer id text and last four digits, with defaults, for every row."""
    return wl.extract_defaults(_logs(spark, data_dir))


def log_get_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """GET requests naming a customer id, with the full response size."""
    return wl.usage_lines(_logs(spark, data_dir))


def usage_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage rows of known customers with the customer's name and address."""
    return rep.usage_with_customer(wl.usage_lines(_logs(spark, data_dir)), _customers(spark, data_dir))


def usage_customer_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage rows and customers, unmatched rows of both sides padded with nulls."""
    return rep.usage_customer_outer(wl.usage_lines(_logs(spark, data_dir)), _customers(spark, data_dir))


def passive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers that no GET usage line names."""
    usage = wl.usage_lines(_logs(spark, data_dir))
    return rep.passive_customers(usage, _customers(spark, data_dir)).select(
        "custId", "name", "streetAddr", "postOffic"
    )


def customer_weekday_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed bytes per customer and weekday, to size daily capacity."""
    return rep.weekday_usage(wl.dated_usage(_logs(spark, data_dir)), _customers(spark, data_dir))


def billing_late_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage logged after its day was billed; the table is stored in the shared folder and read back."""
    path = fresh_dir(spark, "late-adjustments")
    rep.late_adjustments(wl.dated_usage(_logs(spark, data_dir)), _customers(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def unknown_customer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per usage id missing from the customer register."""
    return rep.unknown_customer_usage(wl.usage_lines(_logs(spark, data_dir)), _customers(spark, data_dir))


def top_customers_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten known customers with the most billed bytes."""
    return rep.top_customers(wl.usage_lines(_logs(spark, data_dir)), _customers(spark, data_dir), 10)


def usage_by_post_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed bytes and active customers per post-office town."""
    return rep.usage_by_post_office(wl.usage_lines(_logs(spark, data_dir)), _customers(spark, data_dir))


def hourly_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, GET bytes and distinct clients per UTC hour."""
    reqs = wl.parsed_requests(_logs(spark, data_dir), ("client", "ts", "method", "amount"))
    return rep.hourly_request_counts(reqs)


def request_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes and '-' sizes per HTTP status."""
    return rep.request_status_summary(wl.parsed_requests(_logs(spark, data_dir), ("status", "size", "amount")))


def status_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per status label from a literal label table."""
    return rep.status_label_counts(spark, wl.parsed_requests(_logs(spark, data_dir), ("status",)))


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per client with gaps of at most 30 minutes."""
    return rep.client_sessions(wl.parsed_requests(_logs(spark, data_dir), ("client", "ts", "amount")))


def duplicate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log positions delivered more than once."""
    return rep.duplicate_positions(_logs(spark, data_dir))


def customer_master_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer with its number of copies in the register."""
    return rep.customer_master(_customers(spark, data_dir))


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines written more than an hour after a later request time in the same file."""
    return rep.late_lines(wl.parsed_requests(_logs(spark, data_dir), ("ts",)))


def late_lines_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late lines per server and day, to set stream watermarks."""
    return rep.late_lines_by_server(late_lines(spark, data_dir))


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client sessions per five-minute duration bucket, to tune the session gap."""
    return rep.session_lengths(client_sessions(spark, data_dir))


def approx_distinct_clients_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact requests and approximate distinct clients per usage id."""
    return rep.distinct_clients_per_customer(wl.usage_lines(_logs(spark, data_dir), with_client=True))


def approx_bytes_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate size percentiles per known customer."""
    return rep.bytes_percentiles(wl.usage_lines(_logs(spark, data_dir)), _customers(spark, data_dir))


def parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed requests, one per position, with amount and customer id."""
    return wl.parsed_requests(_logs(spark, data_dir)).select(
        "log_file", "line_no", "client", "ts", "method", "path", "protocol", "status", "size", "custId"
    )



def log_ingest_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the logs into a typed request table and a quarantine, then read the requests back."""
    requests_path, _ = ingest.ingest_access_logs(_logs(spark, data_dir), fresh_dir(spark, "ingest"))
    return ingest.read_ingested(spark, requests_path)


def billing_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer, per-day billing built by merging daily log batches oldest first."""
    ledger = ingest.DailyBilling(spark, fresh_dir(spark, "daily-billing"))
    return ledger.run(_logs(spark, data_dir), _customers(spark, data_dir))


def weekly_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices of every week of log files; a second run over the same files issues nothing again."""
    billing = ingest.DailyBilling(spark, fresh_dir(spark, "invoices"))
    billing.merge(_logs(spark, data_dir))
    invoices = ingest.WeeklyInvoices(billing)
    invoices.issue(_customers(spark, data_dir))
    return invoices.table()


def usage_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed usage by town, weekday and status with every subtotal."""
    requests = wl.parsed_requests(_logs(spark, data_dir), ("ts", "method", "status", "amount", "custId"))
    return rep.usage_subtotals(requests, _customers(spark, data_dir))


def failures_since_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failed request with the same client's latest earlier success."""
    return log_timeline.failures_since_success(wl.parsed_requests(_logs(spark, data_dir), ("client", "ts", "status")))


def peak_sessions_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most client sessions open at the same time in each hour."""
    requests = wl.parsed_requests(_logs(spark, data_dir), ("client", "ts")).withColumn("amount", F.lit(0))
    return log_timeline.peak_sessions(rep.client_sessions(requests))


def rolling_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active clients from stored daily summaries."""
    path = fresh_dir(spark, "daily-clients")
    log_timeline.store_daily_clients(wl.parsed_requests(_logs(spark, data_dir), ("client", "ts")), path)
    return log_timeline.rolling_active_clients(spark, path)


#: Requests, customers and bytes per data set, in plain SQL over raw log lines.
#: Each line is parsed once, and the register is joined to totals, not to lines.
DOWNLOADS = """
SELECT dataset, sum(requests) AS requests, count(*) AS customers, sum(bytes) AS bytes
FROM (
  SELECT dataset, custId, count(*) AS requests, sum(amount) AS bytes
  FROM (
    SELECT DISTINCT log_file, line_no, path_customer(request.path) AS custId, path_dataset(request.path) AS dataset, request.amount
    FROM (SELECT log_file, line_no, log_request(line) AS parsed FROM {logs})
    LATERAL VIEW explode(array(parsed)) AS request
    WHERE request.method = 'GET'
  )
  WHERE dataset IS NOT NULL AND amount IS NOT NULL
  GROUP BY dataset, custId
)
LEFT SEMI JOIN {customers} USING (custId)
GROUP BY dataset
"""


def dataset_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who downloads which data set, and how much."""
    sql.register(spark)
    return spark.sql(DOWNLOADS, logs=_logs(spark, data_dir), customers=_customers(spark, data_dir))


def top_clients_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five client addresses with most billed bytes per known customer."""
    usage = wl.usage_lines(_logs(spark, data_dir), with_client=True)
    return rep.top_clients(usage, _customers(spark, data_dir), 5)


def referer_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per referer host."""
    return rep.referer_domains(_logs(spark, data_dir))
