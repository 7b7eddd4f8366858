"""When an account's request level changed, apart from its daily and weekly rhythm."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.view import n_rows, requests_view

# Cost of one more segment, in multiples of ln(hours) times the noise of the series.
SEGMENT_COST = 3
# Sums that differ by less than this share count as equal.
EQUAL = 1e-9

SEGMENTS = "account string, first_hour int, end_hour int, level double"


def without_rhythm(counts: np.ndarray, week: int = 168) -> np.ndarray:
    """Counts minus the median of their hour of the week."""
    out = counts.astype(float)
    for hour in range(min(week, len(counts))):
        out[hour::week] -= np.median(counts[hour::week])
    return out


def best_segments(x: np.ndarray) -> list[tuple[int, int]]:
    """Cut a series so that squared deviations from the segment means, plus a cost for each segment, are least.

    The cost follows from the noise: half the mean squared difference of
    neighbouring values. Of equally good cuts the one with fewest segments wins.
    """
    n = len(x)
    extra = SEGMENT_COST * np.log(n) * np.mean(np.diff(x) ** 2) / 2 if n > 1 else 0.0
    total, squares = np.concatenate([[0.0], np.cumsum(x)]), np.concatenate([[0.0], np.cumsum(x**2)])
    cost, segments, begin = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    for end in range(1, n + 1):
        spread = squares[end] - squares[:end] - (total[end] - total[:end]) ** 2 / (end - np.arange(end))
        sums = cost[:end] + np.maximum(spread, 0) + extra
        near = np.flatnonzero(sums <= sums.min() + EQUAL * max(abs(sums.min()), squares[end] * EQUAL))
        best = near[np.lexsort((sums[near], segments[near]))[0]]
        cost[end], segments[end], begin[end] = sums[best], segments[best] + 1, best
    out, end = [], n
    while end:
        out.append((int(begin[end]), end))
        end = begin[end]
    return out[::-1]


def traffic_change_points(records: DataFrame, start: datetime, hours: int) -> DataFrame:
    """Segments of steady request level per account over ``hours`` hours from ``start`` (UTC).

    Hours without requests count 0. The segments of an account cover the period
    without gaps; ``level`` is the mean number of requests an hour. Requests are
    counted per hour first, so one account never holds more than ``hours`` rows.
    """
    begin = F.lit(start.isoformat(sep=" ") + "Z").cast("timestamp")
    hour = F.floor((F.unix_seconds("ts") - F.unix_seconds(begin)) / 3600).cast("int")
    counts = requests_view(records).where("ts is not null").groupBy("account", hour.alias("at")).agg(n_rows().alias("n")).where(F.col("at").between(0, hours - 1))

    def segments(account: tuple, found: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(hours)
        series[found["at"]] = found["n"]
        cuts = best_segments(without_rhythm(series))
        return pd.DataFrame([(account[0], a, b, series[a:b].mean()) for a, b in cuts], columns=["account", "first_hour", "end_hour", "level"])

    at = lambda c: F.timestamp_seconds(F.unix_seconds(begin) + F.col(c) * 3600)
    found = counts.groupBy("account").applyInPandas(segments, SEGMENTS)
    return found.select("account", at("first_hour").alias("segment_start"), at("end_hour").alias("segment_end"), "level")
