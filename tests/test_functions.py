"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from accesslens import functions as AF
from accesslens.functions.json_lines import classify_text, field_kinds_of_text
from accesslens.operators.objects import etag_version, power_of_two_floor


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


TIMES = [
    ("2026-03-04T05:06:07.1234567Z", dt.datetime(2026, 3, 4, 5, 6, 7, 123456)),
    ("2024-01-31T23:59:59.9999999Z", dt.datetime(2024, 1, 31, 23, 59, 59, 999999)),
    ("2026-03-04T05:06:07+02:00", dt.datetime(2026, 3, 4, 3, 6, 7)),
    ("2026-03-04T05:06:07-05:00", dt.datetime(2026, 3, 4, 10, 6, 7)),
    ("2026-03-04 05:06:07", dt.datetime(2026, 3, 4, 5, 6, 7)),
    ("2026-03-04T05:06:07", dt.datetime(2026, 3, 4, 5, 6, 7)),
    ("2026-03-04T05:06:07.5Z", dt.datetime(2026, 3, 4, 5, 6, 7, 500000)),
    ("2026-03-04T05:06:07.123Z", dt.datetime(2026, 3, 4, 5, 6, 7, 123000)),
    ("2026-02-30T10:00:00Z", None),
    ("2026-03-04T24:00:00Z", None),
    ("not-a-time", None),
    ("", None),
    ("1772323200", None),
    ("03/04/2026 10:11:12", None),
    ("2026-03-04T05:06Z", None),
    ("2026-03-04T05:06:07.Z", None),
    ("2026-03-04T05:06:07Z\n", None),
    (None, None),
]


def test_event_time(spark):
    got = _one(spark, AF.event_time, [t for t, _ in TIMES])
    assert got == [e for _, e in TIMES]


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-04 05:06:07",)], "v string")
        got = df.select(F.unix_seconds(AF.event_time("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == int(dt.datetime(2026, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize(
    "value, start, end",
    [
        ("bytes=0-1023", "0", "1023"),
        ("bytes=0-9,20-29", "0", "9"),
        ("x bytes=007-3", "007", "3"),
        ("bytes=512-", "", ""),
        ("bytes=-500", "", ""),
        ("BYTES=0-9", "", ""),
        ("bytes = 1-2", "", ""),
        ("", "", ""),
        (None, None, None),
    ],
)
def test_byte_range(spark, value, start, end):
    assert _one(spark, AF.range_start, [value]) == [start]
    assert _one(spark, AF.range_end, [value]) == [end]


def test_caller_address(spark):
    values = ["10.0.0.1:443", " 10.0.0.1 ", "10.0.0.1", "2001:db8::1", "[::1]:80", "", "   ", None, "host:1:2"]
    assert _one(spark, AF.caller_address, values) == [
        "10.0.0.1",
        "10.0.0.1",
        "10.0.0.1",
        "2001:db8::1",
        "[::1]:80",
        None,
        None,
        None,
        "host:1:2",
    ]


def test_caller_subnet(spark):
    values = ["10.1.2.3", "010.001.2.3", "256.1.1.1", "1.2.3", "2001:db8::1", "a.b.c.d", None, "", "0000000001.2.3.4"]
    assert _one(spark, AF.caller_subnet, values) == [
        "10.1.2.0/24",
        "010.001.2.0/24",
        "other",
        "other",
        "other",
        "other",
        "none",
        "none",
        "0000000001.2.3.0/24",
    ]


def test_status_code(spark):
    values = ["200", " 404 ", "Unknown", "2000", "20", None, "503"]
    assert _one(spark, AF.status_code, values) == [200, 404, None, None, None, None, 503]
    assert _one(spark, AF.is_error, values) == [False, True, False, False, False, False, True]


def test_share_slug(spark):
    # Sender names are made up for the test.
    values = ["  Example  Corp ", "EXAMPLE\tCORP", "Étoile Médias", "a b", "x", None]
    assert _one(spark, AF.share_slug, values) == ["example-corp", "example-corp", "étoile-médias", "a-b", "x", None]


def test_table_name(spark):
    assert _one(spark, AF.table_name_for, ["étoile-médias", "a.b c"]) == ["logs__toile_m_dias", "logs_a_b_c"]


def test_uri_parts(spark):
    uris = ["https://acct.dfs.store.example/fs/a/b?x=1", "http://h/fs2?q", "https://h/", "ftp://h/x", None]
    assert _one(spark, AF.object_of_uri, uris) == [
        "https://acct.dfs.store.example/fs/a/b",
        "http://h/fs2",
        "https://h/",
        "ftp://h/x",
        None,
    ]
    assert _one(spark, AF.uri_filesystem, uris) == ["fs", "fs2", None, None, None]


LAYOUT = (
    "logs/read/subscriptions/s/resourceGroups/rg/providers/Microsoft.Storage/storageAccounts/acct/"
    "blobServices/default/y=2026/m=03/d=01/h=05/m=00/f.json"
)


def test_path_parts(spark):
    paths = [
        LAYOUT,
        LAYOUT.replace("subscriptions", "SUBSCRIPTIONS"),
        LAYOUT.replace("logs/read", "logs/metrics"),
        LAYOUT.replace("m=03/d=01/h=05", "m=3/d=1/h=5"),
        LAYOUT.replace("m=03/d=01", "m=02/d=30"),
        "logs/read/other/f.json",
    ]
    assert _one(spark, AF.fits_layout, paths) == [True, False, False, True, True, False]
    assert _one(spark, AF.log_folder, paths) == ["read", "read", "metrics", "read", "read", "read"]
    assert _one(spark, AF.path_account, paths)[0] == "acct"
    assert _one(spark, AF.path_resource_group, paths)[0] == "rg"
    assert _one(spark, AF.path_subscription, paths)[0] == "s"
    hours = _one(spark, AF.folder_hour, paths)
    assert hours[0] == dt.datetime(2026, 3, 1, 5)
    assert hours[3] == dt.datetime(2026, 3, 1, 5)
    assert hours[4] is None
    assert hours[5] is None


def test_power_of_two_floor(spark):
    sizes = [0, 1, 2, 3, 4, 1023, 1024, 4194304, 9223372036854775807]
    got = _one(spark, power_of_two_floor, sizes, "bigint")
    assert got == [0, 1, 2, 2, 4, 512, 1024, 4194304, 4611686018427387904]


def test_etag_version(spark):
    assert _one(spark, etag_version, ['"0x8da"', "0x8DA", '"0x8DA', None]) == ["0X8DA", "0X8DA", "0X8DA", None]


@pytest.mark.parametrize(
    "text, reason",
    [
        ('{"time":"t","durationMs":5}', "ok"),
        ('﻿{"time":"t"}\r', "ok"),
        ("", "blank"),
        (" \t ", "blank"),
        ("﻿\r", "blank"),
        ("{broken", "not_json"),
        ('{"a":1} trailing', "not_json"),
        ("NaN", "not_json"),
        ("null", "not_object"),
        ('[{"time":"t"}]', "not_object"),
        ('"s"', "not_object"),
        ('{"time":"t","durationMs":"slow"}', "bad_type"),
        ('{"time":"t","durationMs":1.0}', "bad_type"),
        ('{"time":"t","durationMs":1e3}', "bad_type"),
        ('{"time":"t","durationMs":true}', "bad_type"),
        ('{"time":"t","properties":{"responseBodySize":"n/a"}}', "bad_type"),
        ('{"time":"t","properties":{"serverLatencyMs":2.5}}', "bad_type"),
        ('{"time":7}', "bad_type"),
        ('{"time":"t","durationMs":null}', "ok"),
        ('{"durationMs":3}', "no_time"),
        ('{"time":null}', "no_time"),
    ],
)
def test_classify_text(text, reason):
    assert classify_text(text) == reason


def test_field_kinds():
    kinds = field_kinds_of_text('{"a":1,"b":1.5,"c":"x","d":{"e":null,"f":[1],"g":{"h":true}},"i":1e3}')
    assert {k["field"]: k["kind"] for k in kinds} == {
        "a": "integer",
        "b": "number",
        "c": "string",
        "d": "object",
        "d.e": "null",
        "d.f": "array",
        "d.g": "object",
        "d.g.h": "boolean",
        "i": "number",
    }
    assert field_kinds_of_text("[1]") is None
    assert field_kinds_of_text("{bad") is None


def test_field_kinds_of_many_lines_need_little_memory():
    import json
    import tracemalloc

    import pyarrow as pa

    from accesslens.functions.json_lines import line_field_kinds

    line = json.dumps({f"field{i}": i for i in range(20)})
    lines = pa.array([line, None, "[1]"] * 2000)
    tracemalloc.start()
    found = line_field_kinds.func(lines)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pylist()[-3:] == [field_kinds_of_text(line), None, None] and len(found) == len(lines)
    assert peak < 2_000_000
