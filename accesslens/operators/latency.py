"""Latency: exact and approximate percentiles, server versus other time, and
a per-operation latency model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.view import REQUESTS_VIEW_SQL, count_if, n_rows, requests_view



def nearest_rank(col: str, p: float) -> F.Column:
    """Exact nearest-rank percentile: the smallest value v_i with
    i >= ceil(p * n). ``percentile_disc`` keeps a value -> count map per
    group (bounded by distinct values) and merges it map-side."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {col})").cast("bigint")


def latency_percentiles_by_operation(records: DataFrame) -> DataFrame:
    """p50/p90/p99 of durationMs and p50 of server latency per category
    folder and operation."""
    # Every measure is over rows with a duration; the server percentile
    # further needs a server time.
    v = requests_view(records).select(
        F.col("folder").alias("category"),
        "operationName",
        "durationMs",
        F.when(F.col("durationMs").isNotNull(), F.col("properties.serverLatencyMs")).alias("server"),
    )
    return v.groupBy("category", "operationName").agg(
        F.count("durationMs").alias("requests"),
        nearest_rank("durationMs", 0.5).alias("p50"),
        nearest_rank("durationMs", 0.9).alias("p90"),
        nearest_rank("durationMs", 0.99).alias("p99"),
        nearest_rank("server", 0.5).alias("p50_server"),
    )


def approx_latency_percentiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-account p50/p95/p99 of durationMs from a quantile sketch (rank error
    about n / accuracy), with exact count and maximum."""
    v = requests_view(records).where(F.col("durationMs").isNotNull())
    q = F.percentile_approx("durationMs", [0.5, 0.95, 0.99], accuracy)
    return v.groupBy("account").agg(
        n_rows().alias("requests"), q.alias("_q"), F.max("durationMs").alias("max_duration")
    ).select(
        "account",
        "requests",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
        "max_duration",
    )


def server_vs_network_latency(records: DataFrame) -> DataFrame:
    """Mean total, server and remaining (client and network) time per
    account and category, counting records where server > total."""
    v = requests_view(records).select(
        "account", F.col("folder").alias("category"), "durationMs", F.col("properties.serverLatencyMs").alias("server")
    ).where(F.col("durationMs").isNotNull() & F.col("server").isNotNull())
    return v.groupBy("account", "category").agg(
        n_rows().alias("requests"),
        F.avg("durationMs").alias("avg_duration"),
        F.avg("server").alias("avg_server"),
        F.avg(F.col("durationMs") - F.col("server")).alias("avg_other"),
        count_if(F.col("server") > F.col("durationMs")).alias("server_over_total"),
    )


def latency_model_by_operation(records: DataFrame) -> DataFrame:
    """Least-squares line server latency ~ log2(1 + response size) per read
    operation, from mergeable moments (covariance, variance, correlation)."""
    v = requests_view(records).where(
        (F.col("folder") == "read")
        & F.col("operationName").isNotNull()
        & F.col("properties.serverLatencyMs").isNotNull()
        & (F.col("properties.responseBodySize") >= 0)
    ).select(
        "operationName",
        F.log2(F.col("properties.responseBodySize") + 1).alias("x"),
        F.col("properties.serverLatencyMs").cast("double").alias("y"),
    )
    fit = v.groupBy("operationName").agg(
        n_rows().alias("n"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.min("x").alias("x_lo"),
        F.max("x").alias("x_hi"),
        F.min("y").alias("y_lo"),
        F.max("y").alias("y_hi"),
    )
    # Divisions are guarded: a group with constant x is dropped, one with
    # constant y has no r2 (correlation would divide by zero).
    slope = F.try_divide(F.col("cxy"), F.col("vx"))
    r2 = F.try_divide(F.col("cxy") * F.col("cxy"), F.col("vx") * F.col("vy"))
    return fit.where((F.col("n") >= 2) & (F.col("x_lo") < F.col("x_hi"))).select(
        "operationName",
        "n",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(F.col("y_lo") < F.col("y_hi"), r2).alias("r2"),
    )


# Reference SQL (DuckDB) of the latency queries. Nearest rank is spelled out
# as the ceil(p * n)-th value of the sorted list.
def _nearest_rank_sql(col: str, p: float) -> str:
    return (
        f"list_sort(list({col}) FILTER (WHERE {col} IS NOT NULL))"
        f"[CAST(greatest(ceil({p} * count({col})), 1) AS BIGINT)]"
    )


LATENCY_PERCENTILES_BY_OPERATION_SQL = "WITH " + REQUESTS_VIEW_SQL + """
SELECT folder AS category, operationName, count(durationMs) AS requests,
       """ + _nearest_rank_sql("durationMs", 0.5) + """ AS p50,
       """ + _nearest_rank_sql("durationMs", 0.9) + """ AS p90,
       """ + _nearest_rank_sql("durationMs", 0.99) + """ AS p99,
       """ + _nearest_rank_sql("CASE WHEN durationMs IS NOT NULL THEN properties.serverLatencyMs END", 0.5) + """ AS p50_server
FROM r GROUP BY ALL"""

SERVER_VS_NETWORK_LATENCY_SQL = "WITH " + REQUESTS_VIEW_SQL + """
SELECT account, folder AS category, count(*) AS requests, avg(durationMs) AS avg_duration,
       avg(properties.serverLatencyMs) AS avg_server, avg(durationMs - properties.serverLatencyMs) AS avg_other,
       count(*) FILTER (WHERE properties.serverLatencyMs > durationMs) AS server_over_total
FROM r WHERE durationMs IS NOT NULL AND properties.serverLatencyMs IS NOT NULL GROUP BY ALL"""

LATENCY_MODEL_BY_OPERATION_SQL = "WITH " + REQUESTS_VIEW_SQL + """,
p AS (SELECT operationName, log2(properties.responseBodySize + 1) AS x, CAST(properties.serverLatencyMs AS DOUBLE) AS y
      FROM r WHERE folder = 'read' AND operationName IS NOT NULL AND properties.serverLatencyMs IS NOT NULL
        AND properties.responseBodySize >= 0),
f AS (SELECT operationName, count(*) AS n, covar_pop(y, x) / var_pop(x) AS slope, avg(x) AS mx, avg(y) AS my,
             corr(x, y) AS r, min(x) AS x_lo, max(x) AS x_hi, min(y) AS y_lo, max(y) AS y_hi
      FROM p GROUP BY operationName)
SELECT operationName, n, slope, my - slope * mx AS intercept, CASE WHEN y_lo < y_hi THEN r * r END AS r2
FROM f WHERE n >= 2 AND x_lo < x_hi"""
