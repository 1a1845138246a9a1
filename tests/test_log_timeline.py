"""Reports that follow clients through time, against plain loops over made-up requests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from quarry.functions import sql
from quarry.operators import log_timeline, weblog, weblog_reports
from quarry.plans import weblog as weblog_queries

START = dt.datetime(2016, 3, 14, 22, 0)


@pytest.fixture(scope="module")
def rows():
    numbers, out = random.Random(5), []
    for i in range(600):
        client = f"c{min(numbers.randrange(12), 5)}"  # c5 makes half of the requests
        ts = START + dt.timedelta(seconds=numbers.choice([numbers.randrange(90_000), 600 * numbers.randrange(150)]))
        out.append((f"f{numbers.randrange(3)}", i, client, ts, numbers.choice([200, 206, 304, 404, 500])))
    return out


@pytest.fixture(scope="module")
def requests(spark, rows):
    return spark.createDataFrame(rows, "log_file string, line_no long, client string, ts timestamp_ntz, status int").repartition(4)


def test_latest_success_before_each_failure(requests, rows):
    expected = []
    for file, line, client, ts, status in rows:
        if status >= 400:
            earlier = [(-(t - START).total_seconds(), f, n, t) for f, n, c, t, s in rows if c == client and s in (200, 206) and t < ts]
            _, f, n, t = min(earlier) if earlier else (None,) * 4
            expected.append((file, line, client, ts, status, t, f, n))
    found = log_timeline.failures_since_success(requests)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert any(r[5] is None for r in expected)


def test_peak_counts_sessions_second_by_second(spark, requests):
    sessions = [(START, START), (START, START + dt.timedelta(hours=3, seconds=5)), (START + dt.timedelta(minutes=59, seconds=59), START + dt.timedelta(hours=1))]
    sessions += [(r.start, r.end) for r in weblog_reports.client_sessions(requests.selectExpr("client", "ts", "1 amount")).collect()][:40]
    open_at = defaultdict(int)
    for start, end in sessions:
        for second in range(int((end - start).total_seconds()) + 1):
            open_at[start + dt.timedelta(seconds=second)] += 1
    expected = {}
    for second in sorted(open_at):
        hour = second.replace(minute=0, second=0)
        if open_at[second] > expected.get(hour, (0,))[0]:
            expected[hour] = (open_at[second], second)
    found = log_timeline.peak_sessions(spark.createDataFrame(sessions, "start timestamp_ntz, end timestamp_ntz")).collect()
    assert {r.hour: (r.peak, r.peak_at) for r in found} == expected


def test_rolling_clients_from_stored_days(spark, scratch):
    rows = [(f"c{i % (40 + day)}", START + dt.timedelta(days=day)) for day in (0, 1, 6, 7, 29, 30, 45) for i in range(100)]
    log_timeline.store_daily_clients(spark.createDataFrame(rows, "client string, ts timestamp_ntz"), scratch)
    found = {r.day: r for r in log_timeline.rolling_active_clients(spark, scratch).collect()}
    assert len(found) == 7
    for day, r in found.items():
        exact = [len({c for c, ts in rows if 0 <= (day - ts.date()).days < span}) for span in (1, 7, 30)]
        assert r.requests == 100
        assert all(abs(a - b) <= max(2, 0.05 * b) for a, b in zip((r.day_clients, r.week_clients, r.month_clients), exact))
    assert abs(log_timeline.active_clients(spark, scratch, "2016-03-14", "2016-03-20") - 46) <= 2.3
    assert log_timeline.active_clients(spark, scratch, "2015-01-01", "2015-02-01") == 0


def test_subtotals_keep_customers_without_a_town_apart(spark):
    rows = [("f", i, START, "GET", 200, i + 1, cust) for i, cust in enumerate([1, 1, 2, 3, 9])]
    requests = spark.createDataFrame(rows, "log_file string, line_no long, ts timestamp_ntz, method string, status int, amount long, custId long")
    customers = spark.createDataFrame([(1, "a", None, " Oulu "), (2, "b", None, "OULU"), (3, "c", None, None)], "custId long, name string, streetAddr string, postOffic string")
    found = {(r.all_towns, r.town): (r.requests, r.customers, r.bytes) for r in weblog_reports.usage_subtotals(requests, customers).where("all_weekdays and all_statuses").collect()}
    assert found == {(True, None): (4, 3, 10), (False, "oulu"): (3, 2, 6), (False, None): (1, 1, 4)}
    assert weblog_reports.usage_subtotals(requests.limit(0), customers).count() == 0


def test_sql_functions_agree_with_the_parser(spark, sf001):
    good = "10.0.0.1 - - [14/Mar/2016:10:00:00 -0230] \"GET /api/customer/7/data/a%20b?x=1 HTTP/1.1\" 200 -"
    made_up = [good, good.replace("14/", "31/").replace("Mar", "Feb"), good.replace("200 -", "200 " + "9" * 20), good[:-2], ""]
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(made_up)], "log_file string, line_no long, line string")
    lines = lines.unionByName(spark.read.parquet(f"{sf001}/access_log.parquet").select("log_file", "line_no", "line"))
    sql.register(spark)
    parsed = spark.sql("SELECT log_file, line_no, r.client, r.ts, r.method, r.path, r.protocol, r.status, r.amount FROM (SELECT *, log_request(line) AS r FROM {lines}) WHERE r IS NOT NULL", lines=lines)
    direct = weblog.well_formed_requests(lines).select(*parsed.columns)
    assert parsed.exceptAll(direct).count() == direct.exceptAll(parsed).count() == 0 and direct.count() > 1000
    names = ["/customer/7/data/a?b", "/customer/7/data/", "/customer/7/data/x/y", "/customer/a/customer/7/data/x", "/customer/7x/data/x", "/"]
    paths = spark.createDataFrame([(n,) for n in names], "path string")
    assert [tuple(r) for r in spark.sql("SELECT path_customer(path), path_dataset(path) FROM {paths}", paths=paths).collect()] == [(7, "a"), (7, None), (7, "x"), (None, None), (7, None), (None, None)]


def test_downloads_parse_each_line_once(spark, scratch):
    # Made-up log lines.
    def line(path, size="5", method="GET"):
        return f"10.0.0.1 - - [14/Mar/2016:10:00:00 +0000] '{method} {path} HTTP/1.1' 200 {size}"

    texts = [
        line("/customer/1/data/a"), line("/customer/1/data/a?x", "-"), line("/customer/2/data/a/b"), line("/customer/9/data/a"),
        line("/customer/1/data/a", method="PUT"), line("/customer/2/data/b", "9" * 20), line("/customer/2/data/"), line("/"), "nothing", "", None,
    ]
    rows = [("f", i, text) for i, text in enumerate(texts)] + [("f", 0, texts[0]), (None, None, texts[0])]
    spark.createDataFrame(rows, "log_file string, line_no long, line string").write.parquet(f"{scratch}/access_log.parquet")
    known = [(1, "x"), (1, "x"), (2, None), (None, None)]
    spark.createDataFrame(known, "custId long, name string").write.parquet(f"{scratch}/customers.parquet")
    found = weblog_queries.dataset_downloads(spark, scratch)
    assert [r.asDict() for r in found.collect()] == [{"dataset": "a", "requests": 4, "customers": 2, "bytes": 15}]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("RLIKE(") == 1
