"""Reports over parsed requests: customers, hours, statuses, sessions, lateness.

Every report aggregates with partial (map-side) aggregation before its
shuffle.  Order-dependent work (sessions, lateness) is first summarised per
bounded bucket and then stitched together over the much smaller per-bucket
summaries, so a client or a log file holding a third of all lines never has
to be sorted in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.timestamps import day_of, hour_start
from quarry.operators.weblog import customer_totals, known_customers, well_formed_requests
from quarry.session import checkpoint_root

# HTTP status labels used by the status report.
STATUS_LABELS = [
    (200, "OK"),
    (206, "Partial Content"),
    (304, "Not Modified"),
    (403, "Forbidden"),
    (404, "Not Found"),
    (500, "Server Error"),
]

SESSION_GAP_SECONDS = 30 * 60
LATE_AFTER_SECONDS = 3600
# Lines per stretch of a log file when computing running maxima in parallel.
LINES_PER_STRETCH = 1 << 16


def usage_with_customer(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Usage rows of known customers, enriched with name and address."""
    people = known_customers(customers).select("custId", "name", "streetAddr", "postOffic")
    return usage.join(people, "custId", "inner").select(
        "log_file", "line_no", "custId", "amount", "name", "streetAddr", "postOffic"
    )


def usage_customer_outer(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Full outer pairing of usage rows and customers, unique column names.

    Written as a left outer join (which adaptive execution can split when one
    customer is hot, unlike a full outer join) plus the customers that have
    no usage at all.  The compact usage rows feed both branches, so they are
    checkpointed once instead of being parsed from the log twice.
    """
    checkpoint_root(usage.sparkSession)
    usage = usage.checkpoint(eager=True)
    people = known_customers(customers).select("custId", "name")
    left = usage.withColumnRenamed("custId", "usage_custId")
    matched = left.join(people, left["usage_custId"] == people["custId"], "left").select(
        "log_file", "line_no", "usage_custId", "amount", people["custId"], "name"
    )
    idle = passive_customers(usage, people).select(
        F.lit(None).cast("string").alias("log_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("bigint").alias("usage_custId"),
        F.lit(None).cast("bigint").alias("amount"),
        "custId",
        "name",
    )
    return matched.unionByName(idle)


def passive_customers(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers that no usage line names, one row per customer."""
    active = usage.select("custId").distinct()
    return known_customers(customers).join(active, "custId", "left_anti")


def weekday_usage(dated: DataFrame, customers: DataFrame) -> DataFrame:
    """Bytes per known customer and weekday (1 is Monday), and those of its busiest single day."""
    daily = dated.groupBy("custId", "day").agg(F.sum("amount").alias("daily")).join(customers.select("custId"), "custId", "left_semi")
    return daily.groupBy("custId", (F.weekday("day") + 1).alias("weekday")).agg(
        F.sum("daily").alias("bytes"), F.max("daily").alias("peak_day_bytes")
    )


def late_adjustments(dated: DataFrame, customers: DataFrame) -> DataFrame:
    """Usage that was logged after its day was billed, per known customer and day.

    A log file ends its name with the date (``yyyymmdd``) it was billed on; a
    line of an earlier day is late.  Files without a date are left out.
    """
    billed_on = F.try_to_timestamp(F.regexp_extract("log_file", r"(\d{8})$", 1), F.lit("yyyyMMdd")).cast("date")
    late = F.col("day") < F.col("billed_on")
    return (
        dated.withColumn("billed_on", billed_on)
        .where(F.col("billed_on").isNotNull())
        .groupBy("custId", "day")
        .agg(
            F.coalesce(F.sum(F.when(~late, F.col("amount"))), F.lit(0)).cast("bigint").alias("billed_bytes"),
            F.count(F.when(late, 1)).alias("late_requests"),
            F.sum(F.when(late, F.col("amount"))).cast("bigint").alias("late_bytes"),
        )
        .where("late_requests > 0")
        .join(customers.select("custId"), "custId", "left_semi")
    )


def usage_subtotals(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Billed usage by town, weekday and status, with every subtotal.

    ``requests`` has ``ts, method, status, amount, custId``.  ``all_towns``,
    ``all_weekdays`` and ``all_statuses`` tell the rows that sum over a column,
    which is null there, from rows of customers without a town.  Usage is
    summed per customer first, so only those sums are multiplied by the eight
    combinations of columns.
    """
    billed = requests.where("method = 'GET' and custId is not null")
    per_customer = billed.groupBy("custId", (F.weekday("ts") + 1).alias("weekday"), "status").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("amount").alias("bytes")
    )
    towns = known_customers(customers).select("custId", F.lower(F.trim("postOffic")).alias("town"))
    return (
        per_customer.join(towns, "custId")
        .cube("town", "weekday", "status")
        .agg(
            *[(F.grouping(c) == 1).alias(f"all_{name}") for c, name in (("town", "towns"), ("weekday", "weekdays"), ("status", "statuses"))],
            F.sum("requests").alias("requests"),
            F.countDistinct("custId").alias("customers"),
            F.sum("bytes").alias("bytes"),
        )
        .where("requests is not null")
        .select("all_towns", "all_weekdays", "all_statuses", "town", "weekday", "status", "requests", "customers", "bytes")
    )


def unknown_customer_usage(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Requests and bytes per usage id that is not in the register."""
    return customer_totals(usage).join(customers.select("custId"), "custId", "left_anti")


def top_customers(usage: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known customers with most bytes; ties by id ascending."""
    totals = customer_totals(usage).select("custId", "bytes")
    names = known_customers(customers).select("custId", "name")
    top = totals.join(names, "custId", "inner").orderBy(F.desc("bytes"), F.asc("custId")).limit(k)
    ranked = top.withColumn(
        "position", F.row_number().over(Window.orderBy(F.desc("bytes"), F.asc("custId"))).cast("int")
    )
    return ranked.select("position", "custId", "name", "bytes")


def usage_by_post_office(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Bytes and active customers per normalised post-office town."""
    totals = customer_totals(usage).select("custId", "bytes")
    towns = known_customers(customers).select("custId", F.lower(F.trim(F.col("postOffic"))).alias("town"))
    return (
        totals.join(towns, "custId", "inner")
        .groupBy("town")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("bytes").cast("bigint").alias("bytes"))
    )


def hourly_request_counts(requests: DataFrame) -> DataFrame:
    """Requests, GET bytes and distinct clients per UTC hour."""
    get_bytes = F.when(F.col("method") == F.lit("GET"), F.col("amount")).otherwise(F.lit(0))
    return (
        requests.withColumn("hour", hour_start(F.col("ts")))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(get_bytes).cast("bigint").alias("get_bytes"),
            F.countDistinct("client").alias("clients"),
        )
    )


def request_status_summary(requests: DataFrame) -> DataFrame:
    """Requests, bytes and '-' sizes per status."""
    return requests.groupBy("status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("amount").cast("bigint").alias("bytes"),
        F.count(F.when(F.col("size").isNull(), F.lit(1))).alias("dash_sizes"),
    )


def status_label_counts(spark: SparkSession, requests: DataFrame) -> DataFrame:
    """Requests per status label, 'other' for statuses without a label.

    Requests are counted per status first; the six-row label table is then
    broadcast, its size being fixed.
    """
    labels = spark.createDataFrame(STATUS_LABELS, "status int, label string")
    per_status = requests.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))
    labelled = per_status.join(F.broadcast(labels), "status", "left")
    return labelled.groupBy(F.coalesce(F.col("label"), F.lit("other")).alias("label")).agg(
        F.sum("requests").cast("bigint").alias("requests")
    )


def client_sessions(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per client: runs of requests with gaps of at most ``gap_seconds``.

    Time is cut into buckets ``gap_seconds`` long.  Two requests in the same
    bucket are less than a gap apart, so a bucket never splits a session:
    each (client, bucket) is summarised by one aggregation (partial, so a busy
    client is pre-summed in every task).  The summaries are then stitched per
    client in time order; a client has at most one summary per bucket, a
    number bounded by the time span, not by the request count.
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap_seconds))
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    bucket = F.floor(F.timestamp_diff("SECOND", epoch, F.col("ts")) / F.lit(gap_seconds))
    pieces = (
        requests.where(F.col("ts").isNotNull())
        .groupBy("client", bucket.alias("bucket"))
        .agg(
            F.min("ts").alias("start"),
            F.max("ts").alias("end"),
            F.count(F.lit(1)).alias("requests"),
            F.sum("amount").alias("bytes"),
        )
    )
    per_client = Window.partitionBy("client").orderBy("start")
    stitched = pieces.withColumn(
        "brk", F.when(F.col("start") - F.lag("end").over(per_client) > gap, 1).otherwise(0)
    ).withColumn("session", F.sum("brk").over(per_client.rowsBetween(Window.unboundedPreceding, 0)))
    return stitched.groupBy("client", "session").agg(
        F.min("start").cast("timestamp_ntz").alias("start"),
        F.max("end").cast("timestamp_ntz").alias("end"),
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    ).drop("session")


def duplicate_positions(raw: DataFrame) -> DataFrame:
    """(log_file, line_no) pairs delivered more than once, with their copies."""
    return (
        raw.groupBy("log_file", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def customer_master(customers: DataFrame) -> DataFrame:
    """One row per customer id with its stored values and number of copies.

    Rows with the same id are identical, so grouping by the whole row is one
    row per id and stays a hash aggregation.
    """
    return customers.groupBy("custId", "name", "streetAddr", "postOffic").agg(F.count(F.lit(1)).alias("copies"))


def late_lines(requests: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Lines whose request time is well before a time written earlier in the file.

    ``prior`` is the running maximum of earlier times in the same file.  The
    file is cut into stretches of :data:`LINES_PER_STRETCH` lines.  A window
    gives the running maximum inside each stretch; the stretch maxima are carried forward over the
    (few) stretches of a file and joined back.  The compact (file, line,
    time) rows are checkpointed into the shared checkpoint folder first, so
    both branches read them instead of parsing the log twice.
    """
    checkpoint_root(requests.sparkSession)
    reqs = (
        requests.where(F.col("ts").isNotNull())
        .select("log_file", "line_no", "ts", F.floor(F.col("line_no") / LINES_PER_STRETCH).alias("stretch"))
        .checkpoint(eager=True)
    )
    stretch = Window.partitionBy("log_file", "stretch")
    inside = stretch.orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    windowed = reqs.select(
        "log_file",
        "line_no",
        "ts",
        "stretch",
        F.max("ts").over(inside).alias("inside"),
    )
    per_stretch = reqs.groupBy("log_file", "stretch").agg(F.max("ts").alias("stretch_max"))
    before = Window.partitionBy("log_file").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_stretch.select("log_file", "stretch", F.max("stretch_max").over(before).alias("carried"))
    with_prior = windowed.join(carried, ["log_file", "stretch"], "left")
    prior = F.greatest(F.col("inside"), F.col("carried"))
    lateness = F.timestamp_diff("SECOND", F.col("ts"), prior)
    return (
        with_prior.withColumn("lateness", lateness)
        .where(F.col("lateness") > late_after_seconds)
        .select("log_file", "line_no", "ts", F.col("lateness").cast("bigint").alias("lateness"))
    )


def late_lines_by_server(late: DataFrame) -> DataFrame:
    """Late lines and the greatest lateness per server (first folder of the log file) and UTC day."""
    return late.groupBy(F.substring_index("log_file", "/", 1).alias("server"), day_of(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("late_lines"), F.max("lateness").alias("max_lateness")
    )


def session_lengths(sessions: DataFrame, minutes: int = 5) -> DataFrame:
    """Sessions per duration bucket of ``minutes``; ``from_minute`` is the bucket's lower bound."""
    bucket = F.floor(F.timestamp_diff("SECOND", F.col("start"), F.col("end")) / (60 * minutes)) * minutes
    return sessions.groupBy(bucket.cast("bigint").alias("from_minute")).agg(F.count(F.lit(1)).alias("sessions"))


def distinct_clients_per_customer(usage_with_client: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact requests and HyperLogLog distinct clients per usage id.

    A sketch starts as a short list and grows with the clients it has seen, so
    the many ids with few clients take few bytes each.
    """
    size = math.ceil(2 * math.log2(1.04 / rsd))
    return usage_with_client.groupBy("custId").agg(
        F.count(F.lit(1)).alias("requests"),
        F.hll_sketch_estimate(F.hll_sketch_agg("client", size)).cast("bigint").alias("clients_est"),
    )


def bytes_percentiles(usage: DataFrame, customers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact requests and approximate p50/p95/p99 of size per known customer.

    ``percentile_approx`` keeps a bounded summary per customer, merged across
    partitions, with rank error about ``requests / accuracy``.
    """
    q = F.percentile_approx("amount", [0.5, 0.95, 0.99], accuracy)
    per_id = usage.groupBy("custId").agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
    known = per_id.join(customers.select("custId"), "custId", "left_semi")
    return known.select(
        "custId",
        "requests",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p95"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


# Buckets per customer when ranking its clients, so that one busy customer's
# clients are ranked in many tasks before the final per-customer ranking.
CLIENT_RANK_BUCKETS = 16


def top_clients(usage_with_client: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` client addresses with most bytes per known customer, ties by address.

    Bytes are summed per (customer, client) with partial aggregation; clients
    are then ranked within hash buckets of each customer, keeping ``k`` per
    bucket, and only those survivors are ranked per customer.  No task ever
    holds all clients of a hot customer.
    """
    per_client = usage_with_client.join(customers.select("custId"), "custId", "left_semi").groupBy(
        "custId", "client"
    ).agg(F.sum("amount").cast("bigint").alias("bytes"), F.count(F.lit(1)).alias("requests"))
    bucket = F.pmod(F.xxhash64("client"), F.lit(CLIENT_RANK_BUCKETS))
    order = [F.desc("bytes"), F.asc("client")]
    in_bucket = Window.partitionBy("custId", "bucket").orderBy(*order)
    survivors = (
        per_client.withColumn("bucket", bucket)
        .withColumn("r", F.row_number().over(in_bucket))
        .where(F.col("r") <= k)
        .drop("r", "bucket")
    )
    final = Window.partitionBy("custId").orderBy(*order)
    return (
        survivors.withColumn("rank", F.row_number().over(final).cast("int"))
        .where(F.col("rank") <= k)
        .select("custId", "rank", "client", "requests", "bytes")
    )


# Host of a referer URL written in double quotes right after the size.
REFERER_HOST = r'^"[a-zA-Z][a-zA-Z0-9+.-]*://([^/":?#]+)'


def referer_domains(raw: DataFrame) -> DataFrame:
    """Requests and bytes per referer host, from well-formed lines that carry a referer.

    The referer is a double-quoted URL right after the size; lines without
    one, or with ``"-"``, are not counted.  Hosts are lower-cased.
    """
    reqs = well_formed_requests(raw, with_rest=True).select(
        "log_file",
        "line_no",
        "amount",
        F.lower(F.regexp_extract(F.coalesce(F.col("rest"), F.lit("")), REFERER_HOST, 1)).alias("host"),
    )
    return (
        reqs.where((F.col("host") != F.lit("")) & F.col("amount").isNotNull())
        .distinct()
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("amount").cast("bigint").alias("bytes"))
    )
