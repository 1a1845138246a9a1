"""Inputs that must not stop or distort a job: late files, oversized numbers, two objects on a line.

All log and workout lines here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators import ingest, training, weblog, weblog_reports
from quarry.operators.ingest import DailyBilling, WeeklyInvoices

_LINE = "10.0.0.1 - - [14/Mar/2016:10:00:00 +0000] 'GET /api/customer/{}/data/a HTTP/1.1' 200 {}"


def _log(spark, rows):
    return spark.createDataFrame([(f, n, _LINE.format(c, s)) for f, n, c, s in rows], "log_file string, line_no long, line string")


CUSTOMERS = "custId long, name string, streetAddr string, postOffic string"


def _table(billing, customers):
    return sorted((r.custId, str(r.day), r.requests, r.bytes) for r in billing.table(customers).collect())


def test_files_that_come_late_or_grow_are_billed_once(spark, scratch):
    customers = spark.createDataFrame([(7, "A", None, None)], CUSTOMERS)
    billing = DailyBilling(spark, f"{scratch}/daily")
    first, second = _log(spark, [("web1/access.log-20160314", 1, 7, 10)]), _log(spark, [("web2/access.log-20160314", 1, 7, 5)])
    assert billing.merge(first) == ["20160314"]
    assert billing.merge(second) == ["20160314"]
    assert billing.merge(first.union(second)) == []
    billing.merge(first.union(second), reprocess=["20160314"])
    assert _table(billing, customers) == [(7, "2016-03-14", 2, 15)]
    grown = _log(spark, [("web1/access.log-20160314", n, 7, 10) for n in (1, 2, 2, 3)])
    assert billing.merge(grown.union(second)) == ["20160314"]
    assert _table(billing, customers) == [(7, "2016-03-14", 4, 35)] == _table(_fresh(spark, scratch, grown.union(second)), customers)
    # The same file again, now without any billable line.
    billing.merge(grown.withColumn("line", F.lit("")), reprocess=["20160314"])
    assert _table(billing, customers) == [(7, "2016-03-14", 1, 5)]


def _fresh(spark, scratch, log):
    billing = DailyBilling(spark, f"{scratch}/full")
    billing.merge(log)
    return billing


def test_usage_from_before_a_customer_registered(spark, scratch):
    billing = DailyBilling(spark, f"{scratch}/daily")
    nobody = spark.createDataFrame([], CUSTOMERS)
    assert _table(billing, nobody) == []
    billing.merge(_log(spark, [("w/access.log-20160314", 1, 7, 10), ("w/access.log-20160314", 2, "x", 1)]))
    assert _table(billing, nobody) == []
    assert _table(billing, spark.createDataFrame([(7, "A", None, None)], CUSTOMERS)) == [(7, "2016-03-14", 1, 10)]


def test_issued_invoices_stay(spark, scratch):
    customers = spark.createDataFrame([(7, "A", "Road 1", None), (8, "B", None, "Town")], CUSTOMERS)
    billing = DailyBilling(spark, f"{scratch}/daily")
    invoices = WeeklyInvoices(billing)
    # All requests are of Monday, 14 March; the second file belongs to the week after.
    log = _log(spark, [("w/access.log-20160320", 1, 7, 10), ("w/access.log-20160321", 1, 7, 5), ("w/access.log-20160321", 2, 8, 2), ("w/undated", 1, 7, 99)])
    billing.merge(log.where("log_file like '%20'"))
    week, after = dt.date(2016, 3, 14), dt.date(2016, 3, 21)
    assert invoices.issue(customers) == [week]
    billing.merge(log)
    assert invoices.issue(customers.where("custId = 8"), before=after) == []
    assert invoices.issue(customers) == [after] and invoices.issue(customers) == []
    assert sorted(map(tuple, invoices.table().collect())) == [
        (7, week, "A", "Road 1", None, 1, 10, 0), (7, after, "A", "Road 1", None, 1, 5, 5), (8, after, "B", None, "Town", 1, 2, 2)
    ]


def test_values_that_cannot_be_read_are_set_aside_everywhere(spark):
    good = _LINE.format(7, 3)
    lines = [good, _LINE.format(7, "9" * 20), _LINE.format("9" * 20, 3), good.replace("14/Mar", "31/Feb"), good[:50], _LINE.format("x", "-")]
    log = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "log_file string, line_no long, line string")
    reasons = {r.line_no: r.reason for r in ingest.quarantined_lines(log).collect()}
    assert reasons == {1: "size too large", 2: "customer id too large", 3: "impossible time", 4: "malformed"}
    assert sorted(r.line_no for r in ingest.validated_requests(log).collect()) == [0, 5]
    assert sorted(r.line_no for r in weblog.usage_lines(log).collect()) == [0, 3]
    assert [r.line_no for r in weblog.dated_usage(log).collect()] == [0]
    summary = weblog_reports.request_status_summary(weblog.parsed_requests(log, ("status", "size", "amount"))).first()
    assert (summary.requests, summary.dash_sizes) == (4, 1)
    hours = weblog_reports.hourly_request_counts(weblog.parsed_requests(log, ("client", "ts", "method", "amount"))).collect()
    assert [(h.hour.hour, h.requests) for h in hours] == [(10, 3)]


def test_numbers_that_do_not_fit_do_not_stop_the_parser(spark):
    lines = _log(spark, [("f", 1, "9" * 20, 1), ("f", 2, "9" * 45, 1), ("f", 3, 7, "9" * 20), ("f", 4, 7, 3)])
    assert [r.size for r in weblog.parse_log_lines(lines).orderBy("line_no").collect()] == [1, 1, None, 3]
    ids = weblog.parse_log_lines(lines).select("line_no", weblog.path_customer_id(F.col("path")).alias("c"))
    assert [r.c for r in ids.orderBy("line_no").collect()] == [None, None, 7, 7]


def test_two_objects_on_a_line_are_malformed(spark):
    texts = ['{"userId":1}', '{"userId":1}{"userId":2}', '{"userId":3} junk}', ' {"userId":4} ', '{"userId":5},{"userId":6}', '{"userId":1},"end"],{}', '{"userId":1,"userId":2}']
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file string, line_no long, line string")
    assert sorted(r.line_no for r in training.bad_lines(lines).collect()) == [1, 2, 4, 5, 6]


def test_the_reason_for_setting_a_line_aside_is_worked_out_once(spark):
    # Made-up log lines.
    text = "10.0.0.1 - - [01/Mar/2016:00:00:00 +0000] 'GET /api/customer/1/data HTTP/1.1' 200 "
    lines = spark.createDataFrame([("a", 1, text + "5"), ("a", 2, text + "9" * 30), ("a", 3, "nothing"), ("a", 3, "nothing"), ("a", 4, text + "-")], "log_file string, line_no bigint, line string")
    aside = ingest.quarantined_lines(lines)
    assert sorted((r.line_no, r.reason) for r in aside.collect()) == [(2, "size too large"), (3, "malformed")]
    plan = aside._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(weblog.LOG_LINE_PATTERN) == 1


def test_only_lines_without_a_size_are_matched_against_the_whole_pattern(spark):
    # Made-up log lines.
    text = "10.0.0.1 - - [{}/Feb/2016:00:00:00 +0000] 'GET /api/customer/{} HTTP/1.1' 200 {}"
    texts = [text.format(1, 1, 5), text.format("01", 1, 5), text.format("01", 1, "-"), text.format("01", "", 5), text.format(31, 1, 5), text.format("01", "9" * 20, "-"), text.format("01", "9" * 20, "9" * 20), "", None]
    lines = spark.createDataFrame([("a", i, t) for i, t in enumerate(texts)] + [("a", 0, texts[0]), (None, None, "")], "log_file string, line_no bigint, line string")
    aside = ingest.quarantined_lines(lines)
    found = sorted(((r.log_file, r.line_no, r.reason) for r in aside.collect()), key=repr)
    assert found == [("a", 0, "malformed"), ("a", 4, "impossible time"), ("a", 5, "customer id too large"), ("a", 6, "size too large"), ("a", 7, "malformed"), ("a", 8, "impossible time"), (None, None, "malformed")]
    plan = aside._jdf.queryExecution().optimizedPlan().toString()
    [matched] = [step for step in plan.splitlines() if weblog.LOG_LINE_PATTERN in step]
    assert "Generate explode(array(CASE WHEN" in matched
