"""Physical plans keep the properties that let the jobs scale: partial
aggregation before shuffles, limits before the exchange of top-k windows, no
row expansion for distinct counts, pruned partition scans."""

from __future__ import annotations

import os

from accesslens.plans import queries as q


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_duplicates_combine_map_side(spark, sf001):
    plan = _plan(q.duplicate_records(spark, sf001))
    assert plan.count("partial_count") + plan.count("HashAggregate") >= 4
