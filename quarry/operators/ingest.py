"""Batch jobs that keep tables: validated logs, daily billing and weekly invoices.

All are safe to rerun.  Ingestion overwrites its two tables from the full
input, so a rerun after a stop leaves them exactly as a clean run would.
Billing stores totals for each log file and remembers what it has seen of the
file, so a file that has grown since is merged again in place of its earlier
totals, never on top of them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.timestamps import day_of
from quarry.operators import weblog

_FILE_DATE = r"(\d{8})$"


def file_day(log_file: Column) -> Column:
    """The date (``yyyymmdd``) that ends a log file's name; null if there is none."""
    return F.try_to_timestamp(F.regexp_extract(log_file, _FILE_DATE, 1), F.lit("yyyyMMdd")).cast("date")


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None before anything has been written to it."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def validated_requests(raw: DataFrame) -> DataFrame:
    """The clean request table: one row per well-formed position, typed, with ``custId``."""
    return weblog.parsed_requests(raw).select(
        "log_file", "line_no", "client", "ts", "method", "path", "protocol", "status", "size", "custId"
    )


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """Every line that is not among the validated requests, once, with file, line number and ``reason``."""
    parsed = weblog.parse_log_lines(raw).withColumn("id_fits", weblog.id_fits(F.col("path")))
    reason = (
        F.when(~F.col("ok"), "malformed")
        .when(F.col("ts").isNull(), "impossible time")
        # Only a line without a size is matched against the whole pattern.
        .when(F.col("size").isNull() & (F.regexp_extract("line", weblog.LOG_LINE_PATTERN, 18) != "-"), "size too large")
        .when(~F.col("id_fits"), "customer id too large")
    )
    # Out of a one-element generator, so that the filter does not work out the reason a second time.
    found = parsed.select("log_file", "line_no", "line", F.explode(F.array(reason)).alias("reason"))
    return found.where("reason is not null").distinct()


def ingest_access_logs(raw: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write ``requests`` and ``quarantine`` tables under ``out_dir``; returns their paths.

    The request table is partitioned by the UTC day of the request, so later
    day-bounded jobs read only the days they need.  Rows are dealt out by day,
    large days over several tasks, so that each day has few files.
    """
    requests_path = f"{out_dir.rstrip('/')}/requests"
    quarantine_path = f"{out_dir.rstrip('/')}/quarantine"
    clean = validated_requests(raw).withColumn("day", day_of(F.col("ts"))).hint("rebalance", "day")
    clean.write.mode("overwrite").partitionBy("day").parquet(requests_path)
    quarantined_lines(raw).write.mode("overwrite").parquet(quarantine_path)
    return requests_path, quarantine_path


def read_ingested(spark: SparkSession, requests_path: str) -> DataFrame:
    return spark.read.parquet(requests_path).drop("day")


class DailyBilling:
    """Per-customer, per-day totals kept current from log files as they arrive, grow or come late.

    ``totals`` holds, for each merged file, requests and bytes per customer id
    and day; ``files`` records what the file was like then: its rows and its
    last line.  A merge takes the files that are new or differ from their
    record.  The newest record of a file says which totals count, so a merge
    that stops before its record is written has no effect, and merging again
    changes nothing.  All ids are stored, known or not: a customer who
    registers later gets the usage from before.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.dir = table_dir.rstrip("/")

    def _newest(self) -> DataFrame | None:
        """``log_file, number, run, rows, last_line``: the record that counts for each file."""
        files = read_stored(self.spark, f"{self.dir}/files")
        if files is None:
            return None
        return files.groupBy("log_file").agg(F.max(F.struct("number", "run", "rows", "last_line")).alias("r")).select("log_file", "r.*")

    def merge(self, raw: DataFrame, reprocess: list[str] | None = None) -> list[str]:
        """Merge the files of ``raw`` that are new or changed, and those of the dates in ``reprocess``.

        ``raw`` must hold each of its files whole.  Returns the dates of the
        merged files, oldest first.  Files without a date in their name are
        left out.
        """
        date, run, number = F.regexp_extract("log_file", _FILE_DATE, 1), f"r{uuid.uuid4().hex}", 1
        found = raw.where(date != "").groupBy("log_file").agg(F.count(F.lit(1)).alias("rows"), F.max("line_no").alias("last_line"))
        newest = self._newest()
        if newest is not None:
            number += newest.agg(F.max("number")).first()[0] or 0
            same = newest if not reprocess else newest.where(~date.isin(reprocess))
            found = found.join(same, ["log_file", "rows", "last_line"], "left_anti")
        # Recorded before the lines are read: lines that arrive meanwhile make the file differ from its record.
        found.withColumn("number", F.lit(number)).write.parquet(f"{self.dir}/pending/run={run}")
        pending = self.spark.read.parquet(f"{self.dir}/pending/run={run}")
        dates = sorted(r[0] for r in pending.select(date).distinct().collect())
        if dates:
            usage = weblog.dated_usage(raw.join(pending.select("log_file"), "log_file", "left_semi"))
            totals = usage.groupBy("log_file", "custId", "day").agg(F.count(F.lit(1)).alias("requests"), F.sum("amount").alias("bytes"))
            totals.write.parquet(f"{self.dir}/totals/run={run}")
            pending.write.parquet(f"{self.dir}/files/run={run}")
        return dates

    def file_totals(self) -> DataFrame:
        """``log_file, custId, day, requests, bytes`` of every merged file as it was last merged."""
        newest = self._newest()
        if newest is None:
            return self.spark.createDataFrame([], "log_file string, custId bigint, day date, requests bigint, bytes bigint")
        totals = self.spark.read.parquet(f"{self.dir}/totals").join(newest, ["log_file", "run"], "left_semi")
        return totals.select("log_file", "custId", "day", "requests", "bytes")

    def table(self, customers: DataFrame) -> DataFrame:
        """``custId, day, requests, bytes`` of the customers, summed over all files."""
        summed = self.file_totals().groupBy("custId", "day").agg(F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
        return summed.join(customers.select("custId"), "custId", "left_semi")

    def run(self, raw: DataFrame, customers: DataFrame) -> DataFrame:
        """Merge what is new in ``raw`` and return the table."""
        self.merge(raw)
        return self.table(customers)


class WeeklyInvoices:
    """Invoices per customer and week, issued once from the totals that :class:`DailyBilling` keeps.

    A file's usage is charged in the week (Monday to Sunday) of the date in its
    name.  Requests made before that Monday were logged too late for their own
    week's invoice; they are part of this one and shown as ``late_bytes``.
    """

    def __init__(self, billing: DailyBilling):
        self.billing = billing
        self.path = f"{billing.dir}/invoices"

    def issue(self, customers: DataFrame, before: dt.date | None = None) -> list[dt.date]:
        """Issue the invoices of all weeks not issued yet, oldest first; returns their Mondays.

        ``before`` leaves out weeks from that date on, whose files may still
        grow.  Issued weeks stay as they are, whatever happens to their files
        or customers.  One week is written at a time, so a run that stops part
        way is finished by running again.
        """
        monday = F.date_trunc("week", file_day(F.col("log_file"))).cast("date")
        charged = self.billing.file_totals().withColumn("week", monday).where("week is not null")
        if before:
            charged = charged.where(F.col("week") < F.lit(before))
        issued = self.weeks()
        due = sorted({r["week"] for r in charged.select("week").distinct().collect()} - issued)
        for week in due:
            lines = charged.where(F.col("week") == F.lit(week)).groupBy("custId").agg(
                F.sum("requests").alias("requests"),
                F.sum("bytes").alias("bytes"),
                F.sum(F.when(F.col("day") < F.lit(week), F.col("bytes")).otherwise(0)).alias("late_bytes"),
            )
            people = weblog.known_customers(customers).select("custId", "name", "streetAddr", "postOffic")
            invoices = people.join(lines, "custId").withColumn("week", F.lit(week))
            invoices.write.mode("overwrite").parquet(f"{self.path}/of={week:%Y%m%d}")
        return due

    def weeks(self) -> set[dt.date]:
        """The Mondays of all weeks whose invoices have been issued."""
        stored = read_stored(self.billing.spark, self.path)
        return set() if stored is None else {r["week"] for r in stored.select("week").distinct().collect()}

    def table(self) -> DataFrame:
        """``custId, week, name, streetAddr, postOffic, requests, bytes, late_bytes`` of all issued invoices."""
        stored = read_stored(self.billing.spark, self.path)
        schema = "custId bigint, week date, name string, streetAddr string, postOffic string, requests bigint, bytes bigint, late_bytes bigint"
        if stored is None:
            return self.billing.spark.createDataFrame([], schema)
        return stored.select("custId", "week", "name", "streetAddr", "postOffic", "requests", "bytes", "late_bytes")
