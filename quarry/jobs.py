"""Standalone jobs: read a folder of input tables, write results to an output folder.

Run with ``spark-submit`` (or ``python -m quarry.jobs``)::

    python -m quarry.jobs log-billing --input /data/tables --output /data/out/billing

Every job reads the raw-line tables it needs from ``--input`` (Parquet,
``<name>.parquet``; ``raw-file-reports`` reads folders of text files), writes Parquet (or text, where noted) under
``--output`` with overwrite semantics, and can therefore be rerun safely.
Jobs that set bad input aside write it to ``<output>/quarantine``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import clubs, corpus, graph, ingest, league, numbers, raw_files, search, training, weblog, weblog_reports
from quarry.session import build_session
from quarry.sources.tables import read_table
from quarry.sources.text import write_text_files


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def log_billing(spark: SparkSession, src: str, out: str) -> None:
    """Billed bytes per known customer from the raw access log."""
    usage = weblog.usage_lines(read_table(spark, src, "access_log"))
    _write(weblog.billing(usage, read_table(spark, src, "customers")), f"{out}/billing")


def passive_customers(spark: SparkSession, src: str, out: str) -> None:
    """Customers without any GET usage."""
    usage = weblog.usage_lines(read_table(spark, src, "access_log"))
    _write(weblog_reports.passive_customers(usage, read_table(spark, src, "customers")), f"{out}/passive_customers")


def customer_dedup(spark: SparkSession, src: str, out: str) -> None:
    """One row per customer with its number of copies."""
    _write(weblog_reports.customer_master(read_table(spark, src, "customers")), f"{out}/customers")


def ingest_logs(spark: SparkSession, src: str, out: str) -> None:
    """Typed request table partitioned by day, plus the quarantine of malformed lines."""
    ingest.ingest_access_logs(read_table(spark, src, "access_log"), out)


def daily_billing(spark: SparkSession, src: str, out: str) -> None:
    """Merge new and grown log files into the per-customer, per-day totals and write the billing table."""
    ledger = ingest.DailyBilling(spark, out)
    _write(ledger.run(read_table(spark, src, "access_log"), read_table(spark, src, "customers")), f"{out}/billing")


def weekly_invoices(spark: SparkSession, src: str, out: str) -> None:
    """Merge the log files and issue the invoices of every week not issued yet."""
    ledger = ingest.DailyBilling(spark, out)
    ledger.merge(read_table(spark, src, "access_log"))
    ingest.WeeklyInvoices(ledger).issue(read_table(spark, src, "customers"))


def read_matches(spark: SparkSession, src: str, out: str) -> None:
    """Typed match records and the quarantine of lines that are not matches."""
    lines = read_table(spark, src, "match_csv")
    _write(league.read_matches(lines), f"{out}/matches")
    _write(league.bad_lines(lines), f"{out}/quarantine")


def league_table(spark: SparkSession, src: str, out: str) -> None:
    """Standings per season file, plus the quarantine of bad match lines."""
    lines = read_table(spark, src, "match_csv")
    _write(league.league_table(league.read_matches(lines)), f"{out}/standings")
    _write(league.bad_lines(lines), f"{out}/quarantine")


def league_report_lines(spark: SparkSession, src: str, out: str) -> None:
    """One text file per season with ``(team,points)`` lines in position order."""
    table = league.league_table(league.read_matches(read_table(spark, src, "match_csv")))
    lines = league.report_lines(table).withColumnRenamed("position", "line_no")
    write_text_files(lines, f"{out}/standings_text")


def audience_report(spark: SparkSession, src: str, out: str) -> None:
    """Home audience totals and averages per team, written in report order."""
    report = league.audience_report(league.read_matches(read_table(spark, src, "match_csv")))
    report.coalesce(1).write.mode("overwrite").parquet(f"{out}/audience_report")


def players_per_listed_club(spark: SparkSession, src: str, out: str) -> None:
    """Player count for every listed club."""
    table = clubs.players_per_listed_club(read_table(spark, src, "club_csv"), read_table(spark, src, "player_csv"))
    _write(table, f"{out}/players_per_club")


def number_factors(spark: SparkSession, src: str, out: str) -> None:
    """Prime factors of every distinct integer of at least 2."""
    _write(numbers.factor_table(read_table(spark, src, "numbers")), f"{out}/factors")


def corpus_report(spark: SparkSession, src: str, out: str) -> None:
    """Corpus statistics, and the article lines without DisCo as text files per article."""
    lines = read_table(spark, src, "article_lines")
    _write(corpus.corpus_report(lines), f"{out}/report")
    write_text_files(corpus.lines_without(lines), f"{out}/articles_without_needle")


def search_index(spark: SparkSession, src: str, out: str) -> None:
    """Term-frequency and position tables of all snippets, sorted by term."""
    search.write_indexes(search.tokenize(read_table(spark, src, "snippets")), out)


def pagerank(spark: SparkSession, src: str, out: str) -> None:
    """Ten rounds of damped PageRank over the link graph."""
    _write(graph.pagerank(read_table(spark, src, "web_links"), rounds=10), f"{out}/ranks")


def training_report(spark: SparkSession, src: str, out: str) -> None:
    """Inferred workout schema, workouts and peak heart rate per sport, and the malformed lines."""
    lines = read_table(spark, src, "training_jsonl")
    fields = training.infer_fields(lines)
    schema = spark.createDataFrame(training.schema_report(fields), "position int, field string, type string")
    _write(schema, f"{out}/schema")
    _write(training.per_sport(training.records(lines, fields)), f"{out}/per_sport")
    _write(training.bad_lines(lines), f"{out}/quarantine")


def raw_file_reports(spark: SparkSession, src: str, out: str) -> None:
    """Billing, league and workout reports from the text files in ``logs``, ``matches`` and ``workouts``."""
    raw_files.write_reports(spark, f"{src}/logs", f"{src}/matches", f"{src}/workouts", read_table(spark, src, "customers"), out)


JOBS: dict[str, Callable[[SparkSession, str, str], None]] = {
    "log-billing": log_billing,
    "passive-customers": passive_customers,
    "customer-dedup": customer_dedup,
    "ingest-logs": ingest_logs,
    "daily-billing": daily_billing,
    "weekly-invoices": weekly_invoices,
    "read-matches": read_matches,
    "league-table": league_table,
    "league-report-lines": league_report_lines,
    "audience-report": audience_report,
    "players-per-listed-club": players_per_listed_club,
    "number-factors": number_factors,
    "corpus-report": corpus_report,
    "search-index": search_index,
    "pagerank": pagerank,
    "training-report": training_report,
    "raw-file-reports": raw_file_reports,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder holding the <table>.parquet inputs")
    parser.add_argument("--output", required=True, help="folder the job writes to")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    running = SparkSession.getActiveSession()
    spark = build_session(f"quarry-{args.job}", master=args.master)
    JOBS[args.job](spark, args.input.rstrip("/"), args.output.rstrip("/"))
    if running is None:
        spark.stop()


if __name__ == "__main__":
    main()
