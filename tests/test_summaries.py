"""Stored hourly summaries against exact figures, and which hours an update touches."""

from __future__ import annotations

import math
import os

import pytest

from accesslens.operators import summaries
from accesslens.operators.view import REQUESTS_VIEW_SQL
from accesslens.plans import queries as q
from tests.compare import duck
from tests.test_ingest import rel


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summaries_answer_a_time_range(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    sql = f"""WITH {REQUESTS_VIEW_SQL} SELECT account, count(*), count(*) FILTER (WHERE error), count(DISTINCT address), list_sort(list(durationMs) FILTER (WHERE durationMs IS NOT NULL))
      FROM r WHERE ts >= '2026-03-09 22:00' AND ts < '2026-03-20 05:00' GROUP BY account"""
    expected = {r[0]: r[1:] for r in duck(tables).execute(sql).fetchall()}
    found = q.hourly_traffic_summaries(spark, tables).collect()
    assert {r.account for r in found} == set(expected) and found
    for r in found:
        requests, errors, callers, durations = expected[r.account]
        assert (r.requests, r.errors) == (requests, errors)
        assert abs(r.callers_estimate - callers) <= (0 if callers < 100 else 0.05 * callers)
        for p, value in ((0.5, r.p50), (0.99, r.p99)):
            if not durations:
                assert value is None
                continue
            n, rank = len(durations), math.ceil(p * len(durations))
            near = durations[max(math.ceil(rank - 0.01 * n), 1) - 1 : math.floor(rank + 0.01 * n)]
            assert value in near


def test_an_update_rewrites_only_its_hours(spark, tmp_dir):
    path = os.path.join(tmp_dir, "summaries")
    columns = "blob_path string, time string, callerIpAddress string, statusCode string, uri string, durationMs long"
    rows = lambda *times: spark.createDataFrame([(rel("read", 1, 5), f"2026-03-01T{t}Z", "10.0.0.1", "500", None, 5) for t in times], columns)
    files = lambda hour: sorted(os.listdir(os.path.join(path, f"hour=2026-03-01-{hour}")))
    summaries.update_summaries(spark, rows("05:10:00", "06:10:00"), path)
    before = files("05"), files("06")
    summaries.update_summaries(spark, rows("06:50:00", "07:00:00"), path)
    assert files("05") == before[0] and files("06") != before[1]
    found = {r.hour: (r.requests, r.errors) for r in summaries.stored_summaries(spark, path).collect()}
    assert found == {"2026-03-01-05": (1, 1), "2026-03-01-06": (2, 2), "2026-03-01-07": (1, 1)}
