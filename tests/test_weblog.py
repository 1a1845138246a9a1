"""Access-log parsing and billing on small hand-built lines.

Every log line below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators import ingest, weblog, weblog_reports

GOOD = "10.0.0.1 - - [14/Mar/2016:10:00:00 +0200] 'GET /api/customer/42/data/x HTTP/1.1' 200 12345"


def _logs(spark, lines):
    rows = [(f, n, line) for f, n, line in lines]
    return spark.createDataFrame(rows, "log_file string, line_no bigint, line string")


def _parse_one(spark, line):
    df = weblog.parse_log_lines(_logs(spark, [("f", 1, line)]))
    return df.first().asDict()


def test_well_formed_line_fields(spark):
    row = _parse_one(spark, GOOD)
    assert row["ok"] is True
    assert row["client"] == "10.0.0.1"
    assert row["ts"] == dt.datetime(2016, 3, 14, 8, 0, 0)
    assert (row["method"], row["path"], row["protocol"]) == ("GET", "/api/customer/42/data/x", "HTTP/1.1")
    assert (row["status"], row["size"]) == (200, 12345)


def test_negative_offset_and_double_quotes_and_trailer(spark):
    line = '2001:db8::1 - - [01/Mar/2016:23:30:00 -0800] "POST /a HTTP/2.0" 404 - "ref" "agent x"'
    row = _parse_one(spark, line)
    assert row["ok"] is True
    assert row["ts"] == dt.datetime(2016, 3, 2, 7, 30, 0)
    assert row["size"] is None
    assert row["client"] == "2001:db8::1"


def test_malformed_lines_have_null_fields(spark):
    bad = [
        "",
        GOOD.replace("'GET", '"GET'),
        GOOD.replace(" 200 ", " 20 "),
        GOOD.replace(" 12345", " 12a45"),
        GOOD.replace("Mar", "March"),
        GOOD.replace("10.0.0.1 -", "10.0.0.1  -"),
        GOOD[:40],
        GOOD + "\n",
    ]
    df = weblog.parse_log_lines(_logs(spark, [("f", i, line) for i, line in enumerate(bad)]))
    rows = df.collect()
    assert all(r["ok"] is False for r in rows)
    assert all(r["client"] is None and r["ts"] is None and r["status"] is None for r in rows)


def test_trailing_space_then_nothing_is_well_formed(spark):
    assert _parse_one(spark, GOOD + " ")["ok"] is True


def test_usage_rules(spark):
    # Made-up lines: a re-shipped row, identical text at another position,
    # POST, no id, letters after customer/, a second customer/ segment.
    lines = [
        ("a", 1, GOOD),
        ("a", 1, GOOD),
        ("a", 2, GOOD),
        ("a", 3, GOOD.replace("GET", "POST")),
        ("a", 4, GOOD.replace("/api/customer/42/data/x", "/static/app.js")),
        ("a", 5, GOOD.replace("customer/42", "customer/abc")),
        ("a", 6, GOOD.replace("customer/42/data/x", "customer//data/customer/7")),
        ("a", 7, GOOD.replace("12345", "-")),
        ("a", 8, GOOD.replace("customer/42", "customer/4000000001?x=1")),
    ]
    usage = weblog.usage_lines(_logs(spark, lines)).orderBy("line_no").collect()
    assert [(r["line_no"], r["custId"], r["amount"]) for r in usage] == [
        (1, 42, 12345),
        (2, 42, 12345),
        (7, 42, 0),
        (8, 4000000001, 12345),
    ]


def test_billing_keeps_known_customers_only(spark):
    lines = [("a", 1, GOOD), ("a", 2, GOOD.replace("customer/42", "customer/9")), ("b", 1, GOOD)]
    customers = spark.createDataFrame(
        [(42, "N", None, None), (42, "N", None, None), (5, "M", None, None)],
        "custId bigint, name string, streetAddr string, postOffic string",
    )
    billed = weblog.billing(weblog.usage_lines(_logs(spark, lines)), customers).collect()
    assert [(r["custId"], r["bytes"]) for r in billed] == [(42, 24690)]
    passive = weblog_reports.passive_customers(weblog.usage_lines(_logs(spark, lines)), customers).collect()
    assert [r["custId"] for r in passive] == [5]


def test_extract_defaults(spark):
    lines = [
        ("a", 1, GOOD),
        ("a", 2, "x customer/ y 0042"),
        ("a", 3, "nothing here"),
        ("a", 4, ""),
        ("a", 5, "customer/12/customer/34 7"),
    ]
    got = weblog.extract_defaults(_logs(spark, lines)).orderBy("line_no").collect()
    assert [(r["custId"], r["amount"]) for r in got] == [("42", 2345), ("", 42), ("000", 0), ("000", 0), ("12", 7)]


def test_sessions_split_on_gaps_over_thirty_minutes(spark):
    def at(minutes):
        return dt.datetime(2016, 3, 1, 0, 0) + dt.timedelta(minutes=minutes)

    reqs = spark.createDataFrame(
        [("c", at(0), 1), ("c", at(30), 2), ("c", at(61), 3), ("c", at(61), 4), ("d", at(5), 5), ("c", at(150), 6)],
        "client string, ts timestamp_ntz, amount bigint",
    )
    got = weblog_reports.client_sessions(reqs).orderBy("client", "start").collect()
    assert [(r["client"], r["requests"], r["bytes"]) for r in got] == [("c", 2, 3), ("c", 2, 7), ("c", 1, 6), ("d", 1, 5)]


def test_late_lines_use_running_maximum(spark):
    t0 = dt.datetime(2016, 3, 1, 12, 0)
    reqs = spark.createDataFrame(
        [
            ("f", 1, t0),
            ("f", 2, t0 - dt.timedelta(hours=2)),
            ("f", 3, t0 - dt.timedelta(minutes=30)),
            ("f", 4, t0 - dt.timedelta(seconds=3601)),
            ("g", 1, t0 - dt.timedelta(hours=5)),
        ],
        "log_file string, line_no bigint, ts timestamp_ntz",
    )
    got = weblog_reports.late_lines(reqs).orderBy("log_file", "line_no").collect()
    assert [(r["line_no"], r["lateness"]) for r in got] == [(2, 7200), (4, 3601)]


def test_ingest_rerun_leaves_tables_unchanged(spark, scratch):
    lines = _logs(spark, [("a-20160301", 1, GOOD), ("a-20160301", 1, GOOD), ("a-20160301", 2, ""), ("a-20160301", 3, "junk")])
    req1, quar1 = ingest.ingest_access_logs(lines, scratch)
    first = (sorted(spark.read.parquet(req1).collect()), sorted(spark.read.parquet(quar1).collect()))
    ingest.ingest_access_logs(lines, scratch)
    second = (sorted(spark.read.parquet(req1).collect()), sorted(spark.read.parquet(quar1).collect()))
    assert first == second
    assert len(first[0]) == 1 and [r["line_no"] for r in first[1]] == [2, 3]


def test_daily_billing_reprocessing_does_not_double(spark, scratch):
    late = GOOD.replace("14/Mar/2016:10", "13/Mar/2016:23")
    lines = _logs(spark, [("w-20160314", 1, GOOD), ("w-20160315", 1, late), ("w-20160315", 2, GOOD)])
    customers = spark.createDataFrame([(42, "N", None, None)], "custId bigint, name string, streetAddr string, postOffic string")
    ledger = ingest.DailyBilling(spark, scratch)
    first = sorted(tuple(r) for r in ledger.run(lines, customers).collect())
    assert ledger.merge(lines) == []
    ledger.merge(lines, reprocess=["20160315"])
    again = sorted(tuple(r) for r in ledger.table(customers).collect())
    assert first == again
    assert [(str(d), n, b) for _, d, n, b in again] == [("2016-03-13", 1, 12345), ("2016-03-14", 2, 24690)]


def test_slot_parser_agrees_with_whole_line_pattern(spark, data_root):
    import os

    tables = [os.path.join(data_root, d, "access_log.parquet") for d in ("sf0.01", "odd")]
    raw = spark.read.parquet(*[t for t in tables if os.path.exists(t)])
    # Made-up variants of a good line that probe each slot check.
    variants = [
        GOOD.replace(" 200 ", " 2000 "),
        GOOD.replace("'GET", "'"),
        GOOD.replace("HTTP/1.1'", "'"),
        GOOD.replace("+0200]", "+020]"),
        GOOD.replace("[14", "[4"),
        GOOD + "  two spaces",
        GOOD.replace("10.0.0.1", ""),
        GOOD.replace("'GET /api", "'GET  /api"),
        GOOD.replace("HTTP/1.1'", "HTTP/1.1\""),
        "a b c [14/Mar/2016:10:00:00 +0200] \"GET x'y HTTP/1.0\" 500 -",
        GOOD.replace(" 12345", " 12345\r"),
    ]
    extra = _logs(spark, [("v", i, line) for i, line in enumerate(variants)])
    both = raw.unionByName(extra)
    checked = weblog.parse_log_lines(both).select(
        "ok", F.col("line").rlike(weblog.LOG_LINE_PATTERN).alias("pattern"), "line"
    )
    disagree = checked.where(F.col("ok") != F.col("pattern")).limit(5).collect()
    assert disagree == []
    assert checked.where("ok").count() > 0 and checked.where("not ok").count() > 0


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    # 02:30 UTC on 13 March 2016 falls in a daylight-saving gap of US zones.
    line = "10.0.0.9 - - [13/Mar/2016:02:30:00 +0000] 'GET /api/customer/1/data/x HTTP/1.1' 200 10"
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        reqs = weblog.parsed_requests(_logs(spark, [("f", 1, line)]))
        hours = [r["hour"] for r in weblog_reports.hourly_request_counts(reqs).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert hours == [dt.datetime(2016, 3, 13, 2, 0, 0)]
