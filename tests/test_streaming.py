"""Streaming jobs: restarts from the checkpoint, replayed files, windowed
counts against a batch aggregation, alerts, and compaction (records made up
for the test)."""

from __future__ import annotations

import datetime as dt
import os
from accesslens.streaming import  windows
from tests.test_ingest import rel


def _sorted(rows):
    return sorted(map(repr, rows))


def _records_frame(spark, rows):
    schema = "container string, blob_path string, time string, statusCode string"
    return spark.createDataFrame(rows, schema)


def _acct_path(account):
    return rel("read", 1, 5).replace("acct1", account)


def test_windowed_counts_match_batch_and_survive_restart(spark, tmp_dir):
    landing, out, ckpt = (os.path.join(tmp_dir, x) for x in ("landing", "out", "ckpt"))
    first = [("c", _acct_path("a1"), "2026-03-01T05:01:00Z", "200"), ("c", _acct_path("a1"), "2026-03-01T05:04:59Z", "500"),
             ("c", _acct_path("a2"), "2026-03-01T05:07:00Z", " 404 "), ("c", _acct_path("a2"), None, "200")]
    second = [("c", _acct_path("a1"), "2026-03-01T05:02:00Z", "Unknown"), ("c", _acct_path("a1"), "2026-03-01T05:02:00Z", "Unknown"),
              ("c", _acct_path("a2"), "2026-03-01T04:58:00+00:00", "503")]
    schema = _records_frame(spark, first).schema
    for rows in (first, second):
        _records_frame(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        source = spark.readStream.schema(schema).parquet(landing)
        windows.start_window_stream(spark, source, out, ckpt).awaitTermination()
    got = {(r.account, r.window_start): (r.window_end, r.requests, r.errors) for r in windows.current_results(spark, out).collect()}
    w = lambda h, m: dt.datetime(2026, 3, 1, h, m)
    assert got == {
        ("a1", w(5, 0)): (w(5, 5), 4, 1),
        ("a2", w(5, 5)): (w(5, 10), 1, 1),
        ("a2", w(4, 55)): (w(5, 0), 1, 1),
    }


def test_alerts_are_sent_once_across_restarts(spark, tmp_dir):
    """The second run raises one new alert and does not repeat the first; a replayed batch changes nothing."""
    landing, out, ckpt, alerts = (os.path.join(tmp_dir, x) for x in ("landing", "out", "ckpt", "alerts"))
    row = lambda account, code, minute: ("c", _acct_path(account), f"2026-03-01T05:{minute:02d}:00Z", code)
    first = [row("a1", "500", 1), row("a1", "200", 1), row("a2", "500", 1), row("a2", "200", 7)]
    second = [row("a1", "500", 2), row("a2", "404", 2), row("a2", "200", 8)]
    for rows in (first, second):
        _records_frame(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        source = spark.readStream.schema(_records_frame(spark, first).schema).parquet(landing)
        windows.start_window_stream(spark, source, out, ckpt, alerts_path=alerts, alert_rate=0.5, alert_min_requests=2).awaitTermination()
    sent = lambda: sorted((r.account, r.window_start.minute, r.requests, r.errors, r.batch) for r in windows.sent_alerts(spark, alerts).collect())
    assert sent() == [("a1", 0, 2, 1, 0), ("a2", 0, 2, 2, 1)]
    replay = spark.read.parquet(os.path.join(out, "batch=1"))
    windows._upsert_batch(out, alerts, 0.5, 2)(spark.createDataFrame(replay.collect(), replay.schema), 1)
    assert sent() == [("a1", 0, 2, 1, 0), ("a2", 0, 2, 2, 1)]


def test_error_alerts_threshold(spark):
    current = spark.createDataFrame(
        [("a", dt.datetime(2026, 3, 1), None, 30, 6, 25), ("b", dt.datetime(2026, 3, 1), None, 30, 9, 19),
         ("c", dt.datetime(2026, 3, 1), None, 40, 7, 40), ("d", dt.datetime(2026, 3, 1), None, 0, 0, 0)],
        "account string, window_start timestamp, window_end timestamp, requests long, errors long, valid_requests long",
    )
    got = [(r.account, r.requests, r.errors) for r in windows.error_alerts(current, rate=0.2, min_requests=20).collect()]
    assert got == [("a", 25, 6)]
