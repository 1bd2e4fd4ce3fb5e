"""Device sessions: gaps, records in any order, and restarts. The log records are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockroom.operators.sessions import activity_spans, sessions

T0 = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def _record(offset: int, hours: float, device: str | None = "dev-1"):
    return (device and device.encode(), None, "device_logs", 0, offset, T0 + dt.timedelta(hours=hours), 0)


def _found(df) -> list[tuple]:
    rows = df.select("device", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "records").collect()
    return sorted((d, (a - T0.timestamp()) / 3600, (b - T0.timestamp()) / 3600, n) for d, a, b, n in rows)


def test_events_exactly_the_gap_apart_share_a_session(spark):
    times = [T0, T0 + dt.timedelta(seconds=10), T0 + dt.timedelta(seconds=20, microseconds=1), T0 + dt.timedelta(seconds=25)]
    events = spark.createDataFrame([("a", t) for t in times] + [(None, T0), ("b", None)], "who string, at timestamp")
    found = sessions(activity_spans(events, ["who"], "at", 10), 10).select("who", "events").collect()
    assert sorted(map(tuple, found), key=repr) == [("a", 2), ("a", 2), (None, 1)]


def test_sessions_equal_a_plain_walk_over_all_events(spark):
    rows = [(n % 3, (n * n * 7919) % 5000) for n in range(400)]
    events = spark.createDataFrame(rows, "who int, at int").withColumn("at", F.timestamp_seconds("at"))
    want = []
    for who in range(3):
        last = None
        for at in sorted(t for w, t in rows if w == who):
            if last is None or at - last > 30:
                want.append([who, at, at, 0])
            want[-1][2:] = [at, want[-1][3] + 1]
            last = at
    got = sessions(activity_spans(events, ["who"], "at", 30), 30).select(
        "who", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "events").collect()
    assert sorted(map(list, got)) == want
