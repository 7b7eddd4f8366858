"""Queries without reference SQL, checked against brute-force versions or the
laws their results must satisfy, at sf0.01 and on the odd tables."""

from __future__ import annotations

import collections
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from accesslens.functions.json_lines import classify_text, field_kinds_of_text
from accesslens.operators.models import FEATURES
from accesslens.operators.view import REQUESTS_VIEW_SQL
from accesslens.plans import queries as q
from tests.compare import duck

LAYOUT = re.compile(
    r"logs/(read|write|delete)/subscriptions/[^/]+/resourceGroups/[^/]+/providers/Microsoft\.Storage"
    r"/storageAccounts/[^/]+/blobServices/default/y=[^/]+/m=[^/]+/d=[^/]+/h=[^/]+/m=[^/]+/[^/]+"
)


@pytest.fixture(params=["sf0.01", "odd"], scope="module")
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _view(tables, sql):
    return duck(tables).execute("WITH " + REQUESTS_VIEW_SQL + " " + sql).fetchall()


def _busiest(tables):
    return duck(tables).execute(
        "SELECT container FROM access_records GROUP BY 1 ORDER BY count(*) DESC, container LIMIT 1"
    ).fetchone()[0]


def test_sample_sizes_and_membership(spark, tables):
    f, m = 0.01, 5
    sample = q.sample_requests_by_operation(spark, tables, fraction=f, minimum=m, seed=7)
    got = sample.collect()
    again = q.sample_requests_by_operation(spark, tables, fraction=f, minimum=m, seed=7).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))
    sizes = collections.Counter(r.operationName for r in got)
    population = collections.Counter(
        dict(duck(tables).execute("SELECT operationName, count(*) FROM access_records GROUP BY 1").fetchall())
    )
    for op, n in population.items():
        s = sizes.get(op, 0)
        assert min(n, m) <= s
        assert abs(s - max(min(n, m), f * n)) <= 3 * math.sqrt(f * n) + 1
    pool = collections.Counter(
        duck(tables).execute("SELECT container, blob_path, time, correlationId, operationName FROM access_records").fetchall()
    )
    drawn = collections.Counter(tuple(r) for r in got)
    assert all(pool[k] >= v for k, v in drawn.items())


def test_approx_latency_percentiles_rank_error(spark, tables):
    values = collections.defaultdict(list)
    for account, d in _view(tables, "SELECT account, durationMs FROM r WHERE durationMs IS NOT NULL"):
        values[account].append(d)
    got = {r.account: r for r in q.approx_latency_percentiles(spark, tables).collect()}
    assert set(got) == set(values)
    for account, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[account]
        assert row.requests == n and row.max_duration == vs[-1]
        for p, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert any(abs(i - target) <= 0.01 * n for i in ranks), (account, p, v)


def test_kmeans_fixed_point(spark, tables):
    rows = q.account_traffic_clusters(spark, tables, k=4).collect()
    feats = {}
    for account, n, rd, wr, de, err, valid in _view(
        tables,
        "SELECT account, count(*), count(*) FILTER (WHERE folder='read'), count(*) FILTER (WHERE folder='write'),"
        " count(*) FILTER (WHERE folder='delete'), count(*) FILTER (WHERE error), count(code) FROM r GROUP BY account",
    ):
        feats[account] = (rd / n, wr / n, de / n, err / valid if valid else 0.0, math.log10(1 + n) / 7)
    assert {r.account for r in rows} == set(feats)
    centroids = {}
    for r in rows:
        centroids[r.cluster] = tuple(getattr(r, f) for f in FEATURES)
    assert len(centroids) == min(4, len(feats))
    for c, centre in centroids.items():
        members = [feats[r.account] for r in rows if r.cluster == c]
        mean = tuple(sum(x) / len(members) for x in zip(*members))
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(mean, centre))
    for r in rows:
        own = math.dist(feats[r.account], centroids[r.cluster])
        assert math.isclose(own, r.distance, abs_tol=1e-9)
        assert all(own <= math.dist(feats[r.account], other) + 1e-6 for other in centroids.values())


def _lines(tables):
    return pq.read_table(os.path.join(tables, "log_lines.parquet")).to_pylist()


def test_quarantine_brute_force(spark, tables):
    expected = {}
    for row in _lines(tables):
        reason = classify_text(row["line"])
        if reason != "blank":
            key = (row["container"], row["blob_path"], row["line_no"])
            expected[key] = (reason, LAYOUT.fullmatch(row["blob_path"]) is None)
    got = {(r.container, r.blob_path, r.line_no): (r.reason, r.outside_layout) for r in q.quarantine_malformed_lines(spark, tables).collect()}
    assert got == expected


def test_infer_schema_brute_force(spark, tables):
    kinds, lines = collections.defaultdict(set), collections.Counter()
    for row in _lines(tables):
        for fk in field_kinds_of_text(row["line"]) or []:
            kinds[fk["field"]].add(fk["kind"])
            lines[fk["field"]] += 1
    got = {r.field: (list(r.kinds), r.lines) for r in q.infer_log_schema(spark, tables).collect()}
    assert got == {f: (sorted(kinds[f]), lines[f]) for f in kinds}


def test_file_health_brute_force(spark, tables):
    files = collections.defaultdict(list)
    for row in _lines(tables):
        files[(row["container"], row["blob_path"])].append((row["line_no"], row["line"]))
    expected = {}
    for (c, p), rows in files.items():
        rows.sort()
        reasons = [classify_text(t) for _, t in rows]
        seen, repeated = set(), 0
        for _, t in rows:
            repeated += t in seen
            seen.add(t)
        expected[(c, p)] = (
            len(rows),
            sum(x == "blank" for x in reasons),
            sum(x in ("not_json", "not_object") for x in reasons),
            repeated,
            LAYOUT.fullmatch(p) is not None,
        )
    got = {(r.container, r.blob_path): (r.lines, r.blank, r.not_object, r.repeated, r.inside_layout) for r in q.file_health_report(spark, tables).collect()}
    assert got == expected


def test_forecast_is_mean_of_last_week(spark, tables):
    rows = q.hourly_volume_forecast(spark, tables).collect()
    counts = _view(tables, "SELECT account, date_trunc('hour', ts) AS h, count(*) FROM r WHERE ts IS NOT NULL GROUP BY ALL")
    import datetime as dt
    import statistics

    daily = collections.Counter()
    for _, h, n in counts:
        daily[dt.datetime(h.year, h.month, h.day)] += n
    usual = statistics.median(daily.values())
    day_after = max(d for d, n in daily.items() if 2 * n >= usual) + dt.timedelta(days=1)
    start = day_after - dt.timedelta(days=7)
    sums = collections.Counter()
    for a, h, n in counts:
        if start <= h < day_after:
            sums[(a, h.hour)] += n
    accounts = {a for a, _, _ in counts}
    assert len(rows) == 24 * len(accounts)
    for r in rows:
        assert r.hour >= day_after and r.hour < day_after + dt.timedelta(days=1)
        assert math.isclose(r.forecast, sums[(r.account, r.hour.hour)] / 7, abs_tol=1e-9)


def test_failure_model_is_evaluated_on_held_out_rows(spark, tables):
    rows = q.failure_probability_model(spark, tables).collect()
    assert rows
    total = duck(tables).execute(
        "WITH " + REQUESTS_VIEW_SQL + " SELECT count(*) FROM r WHERE code IS NOT NULL AND ts IS NOT NULL"
    ).fetchone()[0]
    held_out = sum(r.requests for r in rows)
    assert 0.1 * total < held_out < 0.3 * total
    for r in rows:
        assert 0.0 <= r.predicted_failure_probability <= 1.0
        assert 0.0 <= r.observed_failure_rate <= 1.0
    assert 0.0 <= rows[0].heldout_auc <= 1.0


def _made_up_records(spark, requests):
    """Requests made up for the test, as (folder, object, time)."""
    path = (
        "logs/{}/subscriptions/s/resourceGroups/rg/providers/Microsoft.Storage/storageAccounts/acct/"
        "blobServices/default/y=2026/m=03/d=01/h=05/m=00/f.json"
    )
    rows = [(path.format(f), t, None, None, o, None) for f, o, t in requests]
    sizes = "properties struct<responseBodySize:bigint,requestBodySize:bigint>"
    return spark.createDataFrame(rows, f"blob_path string, time string, callerIpAddress string, statusCode string, uri string, {sizes}")


def test_tiers_and_forecast_ignore_a_stray_future_record(spark):
    from accesslens.operators.models import hourly_volume_forecast
    from accesslens.operators.objects import access_tier_advice

    busy = [("read", "busy", f"2026-03-{d:02}T05:00:0{s}Z") for d in range(1, 31) for s in range(4)]
    others = [("write", "fresh", "2026-03-29T01:00:00Z"), ("write", "old", "2026-03-02T01:00:00Z"), ("read", "stray", "2099-01-01T00:00:00Z")]
    df = _made_up_records(spark, busy + others + [("delete", "gone", "2026-03-30T00:00:00Z")])
    tiers = {r.object: (r.tier, r.idle_days) for r in access_tier_advice(df).collect()}
    assert tiers == {"busy": ("hot", 0), "fresh": ("cool", 1), "old": ("archive", 28), "stray": ("cool", 0), "gone": ("archive", None)}
    forecast = {r.hour.isoformat(): r.forecast for r in hourly_volume_forecast(df).collect()}
    assert forecast["2026-03-31T05:00:00"] == 4.0 and len(forecast) == 24


def test_cost_follows_the_rates(spark, tables):
    from accesslens.operators.costs import default_rates

    rates = default_rates(spark)
    once = {(r.account, r.day): r.cost for r in q.operation_cost_estimate(spark, tables).collect()}
    doubled = q.operation_cost_estimate(spark, tables, rates.selectExpr("item", "price * 2 AS price")).collect()
    assert once and all(math.isclose(r.cost, 2 * once[r.account, r.day]) for r in doubled)
    for bad in (rates.where("item <> 'list'"), rates.union(rates.where("item = 'gib'"))):
        with pytest.raises(ValueError, match="rate table"):
            q.operation_cost_estimate(spark, tables, bad)


def test_dedupe_copies_sum_to_input(spark, tables):
    total = duck(tables).execute("SELECT count(*) FROM access_records").fetchone()[0]
    assert sum(r.copies for r in q.dedupe_records(spark, tables).collect()) == total


def test_json_helper_matches_python(spark, tables):
    for row in _lines(tables):
        text = row["line"]
        reason = classify_text(text)
        if reason in ("ok", "bad_type", "no_time"):
            assert isinstance(json.loads(text.lstrip("﻿").rstrip("\r")), dict)


def test_schema_drift_brute_force(spark, tables):
    import datetime as dt

    first_kind, first_field, first_share, per_day = {}, {}, {}, collections.Counter()
    for row in _lines(tables):
        m = re.search(r"/y=([0-9]+)/m=([0-9]+)/d=([0-9]+)/", row["blob_path"])
        if not m or max(len(g) for g in m.groups()) > 9:
            continue
        try:
            day = dt.date(*(int(g) for g in m.groups()))
        except ValueError:
            continue
        for fk in field_kinds_of_text(row["line"]) or []:
            c, f, k = row["container"], fk["field"], fk["kind"]
            per_day[(c, day, f, k)] += 1
            first_kind[(c, f, k)] = min(first_kind.get((c, f, k), day), day)
            first_field[(c, f)] = min(first_field.get((c, f), day), day)
            first_share[c] = min(first_share.get(c, day), day)
    expected = {
        (c, d, f, k): ("new_field" if d == first_field[(c, f)] else "new_kind", n)
        for (c, d, f, k), n in per_day.items()
        if d == first_kind[(c, f, k)] and d > first_share[c]
    }
    got = {(r.container, r.day, r.field, r.kind): (r.change, r.lines) for r in q.share_schema_drift(spark, tables).collect()}
    assert got == expected


def test_deduplicated_table_and_quarantine_table(spark, tables, tmp_dir):
    q.dedupe_records(spark, tables, os.path.join(tmp_dir, "dedup"))
    deduped = spark.read.parquet(os.path.join(tmp_dir, "dedup"))
    con = duck(tables)
    assert deduped.columns == [d[0] for d in con.execute("SELECT * FROM access_records LIMIT 0").description]
    assert deduped.count() == con.execute("SELECT count(*) FROM (SELECT DISTINCT * FROM access_records)").fetchone()[0]
    q.quarantine_malformed_lines(spark, tables, os.path.join(tmp_dir, "quarantine"), os.path.join(tmp_dir, "accepted"))
    good = spark.read.parquet(os.path.join(tmp_dir, "accepted"))
    bad = spark.read.parquet(os.path.join(tmp_dir, "quarantine"))
    reasons = collections.Counter(classify_text(r["line"]) for r in _lines(tables))
    assert bad.count() == sum(n for k, n in reasons.items() if k not in ("ok", "blank"))
    assert bad.where("line IS NULL").count() == 0
    expected_good = sum(1 for r in _lines(tables) if classify_text(r["line"]) == "ok" and LAYOUT.fullmatch(r["blob_path"]))
    assert good.count() == expected_good
    assert good.where("time IS NULL").count() == 0 and "hour" in good.columns


def test_failure_model_finds_a_made_up_cause(spark):
    """Writes of one account fail nine times in ten, everything else once in ten."""
    from pyspark.sql import functions as F

    from accesslens.operators.models import failure_probability_model
    from tests.test_ingest import rel

    bad = (F.col("id") % 4) == 0
    rows = spark.range(4000).select(
        F.when(bad, rel("write", 1, 5)).otherwise(rel("read", 1, 5)).alias("blob_path"),
        F.when(bad, "PutBlob").otherwise("GetBlob").alias("operationName"),
        F.when(F.rand(3) < F.when(bad, 0.9).otherwise(0.1), "500").otherwise("200").alias("statusCode"),
        F.lit("2026-03-01T05:10:00Z").alias("time"),
        F.lit(None).cast("string").alias("callerIpAddress"),
        F.lit(None).cast("string").alias("uri"),
        F.struct(F.lit(10).cast("long").alias("responseBodySize"), F.lit(10).cast("long").alias("requestBodySize")).alias("properties"),
    )
    found = {r.operationName: r for r in failure_probability_model(rows).collect()}
    assert found["PutBlob"].predicted_failure_probability > 0.75 and found["GetBlob"].predicted_failure_probability < 0.25
    assert found["PutBlob"].heldout_auc > 0.8


def test_equal_accounts_fill_all_clusters(spark):
    from accesslens.operators.models import kmeans_fixed_point

    rows = [("a", *[0.5] * 5), ("b", *[0.5] * 5), ("c", *[0.5] * 5), ("d", *[0.1] * 5)]
    points = spark.createDataFrame(rows, "account string, " + ", ".join(f"{f} double" for f in FEATURES))
    for k, sizes in ((2, [1, 3]), (3, [1, 1, 2]), (4, [1, 1, 1, 1]), (9, [1, 1, 1, 1])):
        assigned, centroids = kmeans_fixed_point(spark, points, k)
        found = assigned.collect()
        assert sorted(collections.Counter(r.cluster for r in found).values()) == sizes
        assert all(centroids[r.cluster] == pytest.approx([r[f] for f in FEATURES]) for r in found)


def test_latency_model_with_constant_latency(spark):
    from accesslens.operators.latency import latency_model_by_operation

    path = (
        "logs/read/subscriptions/s/resourceGroups/rg/providers/Microsoft.Storage/storageAccounts/acct/"
        "blobServices/default/y=2026/m=03/d=01/h=05/m=00/f.json"
    )
    rows = [("GetBlob", 1, 5), ("GetBlob", 1000, 5), ("ReadFile", 1, 2), ("ReadFile", 3, 4), ("ReadFile", 7, 8), ("ListBlobs", 5, 1), ("ListBlobs", 5, 2)]
    df = spark.createDataFrame(
        [("c", path, op, {"responseBodySize": size, "serverLatencyMs": lat}) for op, size, lat in rows],
        "container string, blob_path string, operationName string, properties struct<responseBodySize:bigint,serverLatencyMs:bigint>",
    ).selectExpr("*", "CAST(NULL AS STRING) AS time", "CAST(NULL AS STRING) AS callerIpAddress", "CAST(NULL AS STRING) AS statusCode", "CAST(NULL AS STRING) AS uri")
    got = {r.operationName: r for r in latency_model_by_operation(df).collect()}
    assert set(got) == {"GetBlob", "ReadFile"}
    assert got["GetBlob"].slope == 0.0 and got["GetBlob"].intercept == 5.0 and got["GetBlob"].r2 is None
    xs = [math.log2(1 + s) for s in (1, 3, 7)]
    ys = [2.0, 4.0, 8.0]
    mx, my = sum(xs) / 3, sum(ys) / 3
    slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    assert math.isclose(got["ReadFile"].slope, slope) and math.isclose(got["ReadFile"].intercept, my - slope * mx)
    assert 0.0 <= got["ReadFile"].r2 <= 1.0


def test_sample_keeps_the_minimum_of_a_large_stratum_and_ignores_file_splits(spark):
    from accesslens.operators.sampling import sample_requests_by_operation

    rows = spark.range(250_000).selectExpr("'c' container", "'p' blob_path", "'t' time", "cast(id as string) correlationId", "'GetBlob' operationName")
    ids = lambda df: sorted(r["correlationId"] for r in sample_requests_by_operation(df, fraction=1e-6, minimum=5).collect())
    assert len(ids(rows)) == 5 and ids(rows) == ids(rows.repartition(7))
