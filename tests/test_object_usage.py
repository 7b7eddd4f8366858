"""Rereads, read coverage, lifetimes and level shifts against brute-force versions and worked examples."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from accesslens.operators import level_shifts, object_usage
from accesslens.operators.view import REQUESTS_VIEW_SQL
from accesslens.plans import queries as q
from tests.compare import duck
from tests.test_ingest import rel

RECORDS = (
    "blob_path string, time string, callerIpAddress string, operationName string, statusCode string, uri string, "
    "properties struct<downloadRange:string,responseBodySize:long>, correlationId string"
)
PATH = r"nullif(regexp_extract(uri, '^[^/?]*://[^/?]*/([^?]*)', 1), '')"


@pytest.fixture(params=["sf0.01", "odd"], scope="module")
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def request(folder, time, operation, address="10.0.0.1:80", code="200", part=None, size=10, uri="https://a/fs/x?q", number="1"):
    return rel(folder, 1, 5), time, address, operation, code, uri, (part, size), number


def test_rereads_are_avoidable_until_the_object_changes(spark, monkeypatch):
    monkeypatch.setattr(object_usage, "STRETCH", 60_000_000)  # requests lie in different stretches
    at = lambda minute: f"2026-03-01T05:{minute:02d}:00Z"
    rows = [
        request("read", at(1), "ReadFile"),
        request("read", at(1), "ReadFile", number="2"),  # same time: neither is earlier
        request("read", at(2), "GetBlob"),  # avoidable
        request("read", at(2), "GetBlob"),  # the same line delivered twice
        request("read", at(3), "GetBlob", part="bytes=0-9"),  # another range
        request("read", at(3), "GetBlob", address="10.0.0.2"),  # another client
        request("write", at(4), "AppendFile", code="500", address=None),  # counts although it failed
        request("read", at(5), "GetBlob", size=None),
        request("read", at(9), "GetBlob", code=" 206 "),  # avoidable
        request("delete", at(9), "DeleteFile", uri="https://a/fs/y"),
        request("read", at(10), "GetBlob", code="404"),
        request("write", at(11), "AppendFile"),
        request("read", at(11), "GetBlob"),
        request("read", None, "GetBlob"),
        request("read", at(12), "GetBlob", uri=None),
    ]
    out = object_usage.avoidable_rereads(spark.createDataFrame(rows, RECORDS)).collect()
    assert [tuple(r) for r in out] == [("acct1", 8, 2, 70, 20)]


def test_coverage_equals_counted_bytes(spark):
    rng = np.random.default_rng(1)
    rows, reads = [], defaultdict(list)
    for i in range(300):
        uri, begin = f"https://a/fs/{i % 7}", int(rng.integers(0, 200))
        end = begin + int(rng.integers(-3, 30))
        rows.append(request("read", None, "GetBlob", part=f"bytes={begin}-{end}", uri=uri, number=str(i)))
        reads[f"fs/{i % 7}"].append((begin, end))
    rows += [request("read", None, "GetBlob", size=5, uri="https://a/fs/0"), request("read", None, "GetBlob", size=0, uri="https://a/fs/9"), request("read", None, "GetBlob", part="")]
    reads["fs/0"].append((0, 4))
    most = 2**63 - 1
    rows += [request("read", None, "GetBlob", part=f"bytes=0-{most}", uri="https://a/huge"), request("read", None, "GetBlob", part=f"bytes=0-{most + 1}", uri="https://a/huge")]
    expected = {("acct1", "huge", 1, most + 1, most + 1, 1, 1)}
    for name, ranges in reads.items():
        depth = np.zeros(300, dtype=int)
        for begin, end in ranges:
            depth[begin : end + 1] += 1
        pieces = int(np.sum((depth > 0) & (np.concatenate([[0], depth[:-1]]) == 0)))
        expected.add(("acct1", name, sum(e >= b for b, e in ranges), int(depth.sum()), int((depth > 0).sum()), pieces, int(depth.max())))
    out = object_usage.object_read_coverage(spark.createDataFrame(rows, RECORDS))
    assert {(r[0], r[1], *(int(x) for x in r[2:])) for r in out.collect()} == expected


def test_coverage_of_stored_reads(spark, tables):
    """The number and length of all ranges, and the laws that tie the columns together."""
    found = q.object_read_coverage(spark, tables).collect()
    sql = f"""WITH {REQUESTS_VIEW_SQL.replace("FROM access_records", "FROM (SELECT DISTINCT * FROM access_records)")},
      x AS (SELECT account, {PATH} AS object, properties.downloadRange AS part, properties.responseBodySize AS size FROM r
            WHERE folder = 'read' AND operationName IN ('ReadFile', 'GetBlob') AND code IN (200, 206)),
      y AS (SELECT account, object, CASE WHEN part IS NULL THEN 0 ELSE TRY_CAST(regexp_extract(part, 'bytes=(\\d+)-(\\d+)', 1) AS BIGINT) END AS b,
                   CASE WHEN part IS NULL THEN size - 1 ELSE TRY_CAST(regexp_extract(part, 'bytes=(\\d+)-(\\d+)', 2) AS BIGINT) END AS e FROM x)
      SELECT account, object, count(*), sum(CAST(e AS HUGEINT) - b + 1) FROM y WHERE object IS NOT NULL AND e >= b GROUP BY ALL"""
    assert sorted((r[0], r[1], r[2], int(r[3])) for r in found) == sorted((*r[:3], int(r[3])) for r in duck(tables).execute(sql).fetchall())
    assert found and all(r.bytes_covered <= r.bytes_read <= r.bytes_covered * r.max_reads and r.pieces <= r.reads for r in found)


def test_lifetimes_of_a_worked_example(spark):
    """Five lives: ended after 1, 1 and 3 days, alive for 2 and 9 days at the end of the logs."""
    on = lambda day, hour=0: f"2026-03-{day:02d}T{hour:02d}:00:00Z"
    rows = []
    for name, events in {
        "a": [("PutBlob", on(1)), ("DeleteBlob", on(2, 5))],
        # The first delete has no life to end, the second create no life to start.
        "b": [("DeleteFile", on(1)), ("CreateFile", on(1, 1)), ("CreateFile", on(2)), ("DeleteFile", on(2, 1)), ("DeleteFile", on(5)), ("CreateFile", on(6)), ("DeleteFile", on(9))],
        "c": [("CreateFile", on(8))],
        "d": [("CreateFile", on(1)), ("GetBlob", on(10))],
    }.items():
        rows += [request("write", time, operation, uri=f"https://a/{name}") for operation, time in events]
    rows += [request("write", on(3), "DeleteBlob", uri="https://a/d", code="404"), request("write", on(3), "CreateFile", uri=None)]
    out = sorted(tuple(r) for r in object_usage.object_lifetimes(spark.createDataFrame(rows, RECORDS)).collect())
    assert out == [("acct1", 1, 5, 2, pytest.approx(3 / 5)), ("acct1", 3, 2, 1, pytest.approx(3 / 10))]


def brute_force_lifetimes(tables):
    con = duck(tables)
    latest = con.execute(f"WITH {REQUESTS_VIEW_SQL} SELECT max(ts) FROM r").fetchone()[0]
    events = con.execute(
        f"""WITH {REQUESTS_VIEW_SQL} SELECT account, {PATH} AS object, ts, operationName LIKE 'Delete%' AS deletes FROM r
        WHERE ts IS NOT NULL AND object IS NOT NULL AND code BETWEEN 200 AND 299
          AND operationName IN ('CreateFile', 'PutBlob', 'PutBlockList', 'DeleteFile', 'DeleteBlob') ORDER BY ts, deletes""".replace("AND object IS", f"AND {PATH} IS")
    ).fetchall()
    alive, lives = {}, defaultdict(list)
    for account, name, ts, deletes in events:
        if not deletes:
            alive.setdefault((account, name), ts)
        elif (account, name) in alive:
            lives[account].append(((ts - alive.pop((account, name))).days, True))
    for (account, _), ts in alive.items():
        lives[account].append(((latest - ts).days, False))
    for account, found in lives.items():
        survival = 1.0
        for age in sorted({a for a, ended in found if ended}):
            at_risk, ended = sum(a >= age for a, _ in found), sum(a == age and e for a, e in found)
            survival *= 1 - ended / at_risk
            yield account, age, at_risk, ended, pytest.approx(survival)


def test_lifetimes_of_stored_objects(spark, tables):
    assert sorted(tuple(r) for r in q.object_lifetimes(spark, tables).collect()) == sorted(brute_force_lifetimes(tables), key=lambda r: r[:2])


def test_segments_find_made_up_shifts():
    rng = np.random.default_rng(3)
    rhythm = np.tile(50 + 30 * np.sin(np.arange(168) / 24 * 2 * np.pi), 5)[:720]
    series = rhythm + rng.normal(0, 2, 720)
    assert level_shifts.best_segments(level_shifts.without_rhythm(series)) == [(0, 720)]
    assert level_shifts.best_segments(np.zeros(720)) == [(0, 720)]
    series[300:340] += 60
    cuts = level_shifts.best_segments(level_shifts.without_rhythm(series))
    assert (300, 340) in cuts and cuts[0][0] == 0 and cuts[-1][1] == 720


def test_segments_equal_all_cuts():
    rng = np.random.default_rng(5)
    for _ in range(20):
        x = rng.integers(0, 3, 9).astype(float) + np.repeat(rng.integers(0, 9, 3), 3)
        extra = 3 * np.log(9) * np.mean(np.diff(x) ** 2) / 2
        cost = lambda cuts: sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + extra for a, b in cuts)
        ways = []
        for mask in range(256):
            edges = [0, *(i + 1 for i in range(8) if mask >> i & 1), 9]
            ways.append(list(zip(edges[:-1], edges[1:], strict=True)))
        assert cost(level_shifts.best_segments(x)) == pytest.approx(min(map(cost, ways)))


def test_change_points_cover_the_period(spark, tables):
    start = datetime(2026, 3, 1)
    counts = duck(tables).execute(f"WITH {REQUESTS_VIEW_SQL} SELECT account, ts FROM r WHERE ts >= '2026-03-01' AND ts < '2026-03-31'").fetchall()
    total, per_account = defaultdict(int), defaultdict(list)
    for account, _ in counts:
        total[account] += 1
    for r in q.traffic_change_points(spark, tables).collect():
        per_account[r.account].append((r.segment_start, r.segment_end, r.level))
    assert set(per_account) == set(total)
    for account, segments in per_account.items():
        segments.sort()
        assert segments[0][0] == start and segments[-1][1] == start + timedelta(hours=720)
        assert all(a[1] == b[0] for a, b in zip(segments, segments[1:]))
        assert sum((b - a).total_seconds() / 3600 * level for a, b, level in segments) == pytest.approx(total[account])
