"""Share ingest over raw trees written by the tests (records are made up for
the test, including deliberately broken lines)."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest

from accesslens.operators.normalize import flatten, union_categories
from accesslens.sources.raw_logs import scan_logs

PREFIX = "subscriptions/s1/resourceGroups/rg1/providers/Microsoft.Storage/storageAccounts/acct1/blobServices/default"


def rel(cat: str, day: int, hour: int, name: str = "f.json") -> str:
    return f"logs/{cat}/{PREFIX}/y=2026/m=03/d={day:02d}/h={hour:02d}/m=00/{name}"


def write_file(root: str, relpath: str, lines: list[str]) -> None:
    path = os.path.join(root, relpath)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def record(time, op, **props):
    rec = {
        "time": time,
        "callerIpAddress": "10.0.0.1:1",
        "correlationId": f"c-{op}-{time}",
        "durationMs": 10,
        "operationName": op,
        "operationVersion": "2023-11-03",
        "protocol": "HTTPS",
        "statusCode": "200",
        "statusText": "Success",
        "uri": "https://acct1.dfs.store.example/fs/a",
    }
    rec["properties"] = {
        "clientRequestId": "r",
        "conditionsUsed": "If-Match=\"x\"",
        "downloadRange": "bytes=0-1023",
        "etag": "0x1",
        "responseBodySize": 1024,
        "serverLatencyMs": 3,
        "userAgentHeader": "ua/1",
        **props,
    }
    return json.dumps(rec)


@pytest.fixture()
def tree(tmp_dir):
    root = os.path.join(tmp_dir, "share")
    write_file(root, rel("read", 1, 5), [
        record("2026-03-01T05:10:00.1234567Z", "ReadFile"),
        record("2026-03-01T05:10:00.1234567Z", "ReadFile"),
        "﻿" + record("2026-03-01T05:20:00Z", "GetBlob") + "\r",
        "",
        "   ",
        "{broken",
        "null",
        '[{"time":"2026-03-01T05:30:00Z","operationName":"ListBlobs"},{"time":"2026-03-01T05:31:00Z","operationName":"ListBlobs"}]',
        '{"time":"2026-03-01T05:40:00Z","operationName":"ReadFile","durationMs":"slow","statusCode":200}',
        '{"time":"not-a-time","operationName":"ReadFile"}',
    ])
    write_file(root, rel("read", 2, 7), [record("2026-03-03T01:00:00+02:00", "ReadFile")])
    write_file(root, rel("write", 1, 6), [record("2026-03-01T06:00:00Z", "AppendFile")])
    write_file(root, rel("delete", 2, 8), [record("2026-03-02 08:00:00", "DeleteFile")])
    write_file(root, "logs/read/other/f.json", [record("2026-03-01T05:00:00Z", "Stray")])
    write_file(root, "logs/metrics/" + PREFIX + "/y=2026/m=03/d=01/h=05/m=00/f.json", [record("2026-03-01T05:00:00Z", "Metric")])
    write_file(root, rel("read", 1, 5).replace("subscriptions", "SUBSCRIPTIONS"), [record("2026-03-01T05:00:00Z", "Upper")])
    return root


def test_huge_range_bounds_do_not_fail(spark):
    from accesslens.operators.objects import range_read_sizes

    path = rel("read", 1, 5)
    rows = [("c", path, {"downloadRange": "bytes=0-" + "9" * 38}), ("c", path, {"downloadRange": "bytes=0-4194303"}), ("c", path, {"downloadRange": "bytes=" + "9" * 40 + "-1"})]
    df = spark.createDataFrame(rows, "container string, blob_path string, properties struct<downloadRange:string>")
    df = df.selectExpr("*", "CAST(NULL AS STRING) AS time", "CAST(NULL AS STRING) AS callerIpAddress", "CAST(NULL AS STRING) AS statusCode", "CAST(NULL AS STRING) AS uri")
    r = range_read_sizes(df).first()
    assert (r.reads, r.ranged, r.unmatched, r.full_4mib) == (3, 3, 0, 1)
    assert r.avg_range_bytes == 4194304.0


def test_inferred_schema_scan_reads_unknown_fields(spark, tmp_dir):
    root = os.path.join(tmp_dir, "share")
    line = json.loads(record("2026-03-01T05:10:00Z", "ReadFile"))
    line.update({"resourceId": "/SUBSCRIPTIONS/S1", "category": "StorageRead", "identity": {"type": "SAS"}})
    write_file(root, rel("read", 1, 5), [json.dumps(line)])
    raw = scan_logs(spark, root, infer=True)
    assert {"resourceId", "identity", "recordCategory", "category", "source_file"} <= set(raw.columns)
    row = raw.first()
    assert (row.resourceId, row.identity.type, row.recordCategory, row.category) == ("/SUBSCRIPTIONS/S1", "SAS", "StorageRead", "read")
