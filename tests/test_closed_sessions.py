"""Sessions written as they close, over log files that arrive day by day."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from quarry.streaming import sessions

SCHEMA = "log_file string, line_no bigint, line string"


def _row(file_day: int, line_no: int, client: str, at: datetime, size="10"):
    # Made-up access-log lines for the stream test.
    return f"web-201603{file_day:02d}", line_no, f"{client} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] 'GET /x HTTP/1.1' 200 {size}"


def _by_hand(rows_by_client):
    found = []
    for client, times in rows_by_client.items():
        session = []
        for at in sorted(times):
            if session and at - session[-1] > timedelta(minutes=30):
                found.append((client, session[0], session[-1], len(session), 10 * len(session)))
                session = []
            session.append(at)
        found.append((client, session[0], session[-1], len(session), 10 * len(session)))
    return sorted(found)


def test_each_session_is_written_once_when_it_closes(spark, scratch):
    source, checkpoint, sink = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/sink"
    draw, counted = random.Random(3), {}
    closed = []
    for day in range(1, 5):
        midnight, rows = datetime(2016, 3, day), []
        for i in range(300):
            client = draw.choice(["busy", "busy", "busy", "a", "b"]) if day < 4 else "late"
            # Some requests reach the log of the next day; those made before noon of the day before are too late.
            at = midnight + timedelta(seconds=draw.randrange(-16 * 3600, 24 * 3600))
            rows.append(_row(day, i, client, at))
            if at >= midnight - timedelta(hours=12):
                counted.setdefault(client, []).append(at)
        rows += [_row(day, 999, "a", midnight, size="9" * 20), (f"web-201603{day:02d}", 1000, "not a request"), ("undated", day, rows[0][2])]
        spark.createDataFrame(rows + rows[:50], SCHEMA).write.parquet(f"{source}/{day}")
        sessions.start_closed_sessions(spark, f"{source}/*", checkpoint, sink, state_partitions=3).awaitTermination()
        closed.append(spark.read.schema(sessions.SESSION).parquet(sink).count())
    assert sorted(tuple(r) for r in sessions.all_sessions(spark, checkpoint, sink).collect()) == _by_hand(counted)
    assert 0 < closed[1] < closed[2] < closed[3]
    # Only what may still grow is kept: nothing that ended over half an hour before noon of the third.
    still_open = sessions.open_sessions(spark, checkpoint).collect()
    assert still_open and min(r["end"] for r in still_open) >= datetime(2016, 3, 3, 11, 30)


def test_many_clients_share_few_calls(spark, scratch, monkeypatch):
    """Each client has two sessions; the work for each batch must not grow by a call of Python for each client."""
    source, checkpoint, sink = f"{scratch}/many-src", f"{scratch}/many-ck", f"{scratch}/many-sink"
    monkeypatch.setattr(sessions, "BUCKETS", 4)
    at = datetime(2016, 3, 1, 8)
    rows = [_row(1, 2 * i + k, f"10.0.{i // 250}.{i % 250}", at + timedelta(hours=k)) for i in range(2000) for k in (0, 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(source)
    sessions.start_closed_sessions(spark, source, checkpoint, sink, state_partitions=2).awaitTermination()
    found = sessions.all_sessions(spark, checkpoint, sink)
    assert found.count() == 4000 and found.select("client").distinct().count() == 2000
    assert spark.read.format("statestore").option("operatorId", 0).load(checkpoint).count() <= 4
