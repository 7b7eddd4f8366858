"""Failures: error rates by operation and hour, status breakdowns,
throttling, retries, conditional requests and protocols."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions import hour_start
from accesslens.operators.view import REQUESTS_VIEW_SQL, count_if, n_rows, requests_view


# Status texts the service uses when it throttles a client.
THROTTLING_TEXTS = ("ClientThrottlingError", "ServerBusyError")


def error_rate_by_operation(records: DataFrame) -> DataFrame:
    """Client and server errors and the error rate per operation."""
    v = requests_view(records)
    code = F.col("code")
    agg = v.groupBy("operationName").agg(
        n_rows().alias("requests"),
        count_if((code >= 400) & (code <= 499)).alias("client_errors"),
        count_if((code >= 500) & (code <= 599)).alias("server_errors"),
        count_if(code.isNull()).alias("invalid_status"),
    )
    valid = F.col("requests") - F.col("invalid_status")
    return agg.withColumn(
        "error_rate", F.when(valid > 0, (F.col("client_errors") + F.col("server_errors")) / valid)
    )


def error_rate_by_account_hour(records: DataFrame) -> DataFrame:
    """Error rate per account and hour over requests with a valid code."""
    v = requests_view(records).where(F.col("ts").isNotNull() & F.col("code").isNotNull())
    return (
        v.groupBy("account", hour_start("ts").alias("hour"))
        .agg(n_rows().alias("requests"), count_if(F.col("error")).alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("requests"))
    )


def status_code_breakdown(records: DataFrame) -> DataFrame:
    """Requests per category, status code and status text as stored, with
    their share of the category (a window over the small aggregate)."""
    v = requests_view(records)
    per = v.groupBy(F.col("folder").alias("category"), "statusCode", "statusText").agg(n_rows().alias("requests"))
    return per.withColumn("share", F.col("requests") / F.sum("requests").over(Window.partitionBy("category")))


def throttled_requests_by_account(records: DataFrame) -> DataFrame:
    """Accounts with throttled requests, their throttled hours and the worst
    hour (most throttled requests, earliest on ties)."""
    v = requests_view(records)
    throttled = (F.trim(F.col("statusCode")) == "503") | F.col("statusText").isin(*THROTTLING_TEXTS)
    per_hour = (
        v.where(throttled)
        .groupBy("account", hour_start("ts").alias("hour"))
        .agg(n_rows().alias("n"))
    )
    hours = per_hour.groupBy("account").agg(
        F.sum("n").alias("throttled"),
        F.count("hour").alias("throttled_hours"),
        F.min_by(F.col("hour"), F.struct(F.col("hour").isNull(), -F.col("n"), F.col("hour"))).alias("worst_hour"),
    )
    totals = v.groupBy("account").agg(n_rows().alias("requests"))
    return hours.join(totals, "account").select(
        "account", F.col("throttled").cast("bigint"), "requests", "throttled_hours", "worst_hour"
    )


def retried_requests(records: DataFrame) -> DataFrame:
    """Correlation ids on more than one row: rows, distinct rows, statuses,
    accounts, and whether the rows are exact repeats only."""
    groups = records.where(F.col("correlationId").isNotNull()).groupBy(*records.columns).agg(n_rows().alias("copies"))
    v = requests_view(groups)
    return (
        v.groupBy("correlationId")
        .agg(
            F.sum("copies").alias("rows"),
            n_rows().alias("distinct_rows"),
            F.array_sort(F.collect_set("statusCode")).alias("statuses"),
            F.array_sort(F.collect_set("account")).alias("accounts"),
        )
        .where(F.col("rows") > 1)
        .select(
            "correlationId",
            F.col("rows").cast("bigint"),
            "distinct_rows",
            "statuses",
            "accounts",
            (F.col("distinct_rows") == 1).alias("exact_repeat_only"),
        )
    )


def conditional_request_share(records: DataFrame) -> DataFrame:
    """Conditional headers per account and kind on read and write requests,
    with how many were answered 304 or 412."""
    v = requests_view(records).where(F.col("folder").isin("read", "write"))
    cond = F.col("properties.conditionsUsed")
    kind = F.when(cond.isNull(), F.lit("none")).otherwise(F.trim(F.substring_index(cond, "=", 1)))
    return v.groupBy("account", kind.alias("condition")).agg(
        n_rows().alias("requests"),
        count_if(F.trim(F.col("statusCode")).isin("304", "412")).alias("not_modified"),
    )


def protocol_mix_by_account(records: DataFrame) -> DataFrame:
    """Requests per account and normalised protocol, with the raw spellings."""
    v = requests_view(records)
    p = F.upper(F.trim(F.col("protocol")))
    norm = F.when(p.isNull() | (p == ""), F.lit("UNKNOWN")).otherwise(p)
    return v.groupBy("account", norm.alias("protocol_norm")).agg(
        n_rows().alias("requests"), F.array_sort(F.collect_set("protocol")).alias("raw_variants")
    )



# Reference SQL (DuckDB) of the error queries.
ERROR_RATE_BY_OPERATION_SQL = "WITH " + REQUESTS_VIEW_SQL + """,
a AS (SELECT operationName, count(*) AS requests, count(*) FILTER (WHERE code BETWEEN 400 AND 499) AS client_errors,
             count(*) FILTER (WHERE code BETWEEN 500 AND 599) AS server_errors, count(*) FILTER (WHERE code IS NULL) AS invalid_status
      FROM r GROUP BY operationName)
SELECT *, CASE WHEN requests - invalid_status > 0 THEN (client_errors + server_errors) / (requests - invalid_status) END AS error_rate
FROM a"""

ERROR_RATE_BY_ACCOUNT_HOUR_SQL = "WITH " + REQUESTS_VIEW_SQL + """
SELECT account, date_trunc('hour', ts) AS hour, count(*) AS requests, count(*) FILTER (WHERE error) AS errors,
       (count(*) FILTER (WHERE error)) / count(*) AS error_rate
FROM r WHERE ts IS NOT NULL AND code IS NOT NULL GROUP BY ALL"""

STATUS_CODE_BREAKDOWN_SQL = "WITH " + REQUESTS_VIEW_SQL + """,
a AS (SELECT folder AS category, statusCode, statusText, count(*) AS requests FROM r GROUP BY ALL)
SELECT *, requests / sum(requests) OVER (PARTITION BY category) AS share FROM a"""

THROTTLED_REQUESTS_BY_ACCOUNT_SQL = "WITH " + REQUESTS_VIEW_SQL + """,
t AS (SELECT account, date_trunc('hour', ts) AS hour, count(*) AS n FROM r
      WHERE trim(statusCode) = '503' OR statusText IN ('ClientThrottlingError', 'ServerBusyError') GROUP BY ALL),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account ORDER BY hour IS NULL, n DESC, hour) AS rn FROM t) WHERE rn = 1),
a AS (SELECT account, CAST(sum(n) AS BIGINT) AS throttled, count(hour) AS throttled_hours FROM t GROUP BY account),
tot AS (SELECT account, count(*) AS requests FROM r GROUP BY account)
SELECT a.account, a.throttled, tot.requests, a.throttled_hours, w.hour AS worst_hour
FROM a JOIN tot ON a.account = tot.account JOIN w ON a.account = w.account"""

RETRIED_REQUESTS_SQL = r"""WITH g AS (SELECT *, count(*) AS copies FROM access_records WHERE correlationId IS NOT NULL GROUP BY ALL)
SELECT correlationId, CAST(sum(copies) AS BIGINT) AS "rows", count(*) AS distinct_rows,
       list_sort(list_distinct(list(statusCode))) AS statuses,
       list_sort(list_distinct(list(regexp_extract(blob_path, 'storageAccounts/([^/]*)', 1)))) AS accounts,
       count(*) = 1 AS exact_repeat_only
FROM g GROUP BY correlationId HAVING sum(copies) > 1"""

CONDITIONAL_REQUEST_SHARE_SQL = "WITH " + REQUESTS_VIEW_SQL + """
SELECT account, CASE WHEN properties.conditionsUsed IS NULL THEN 'none'
                     ELSE trim(split_part(properties.conditionsUsed, '=', 1)) END AS condition,
       count(*) AS requests, count(*) FILTER (WHERE trim(statusCode) IN ('304', '412')) AS not_modified
FROM r WHERE folder IN ('read', 'write') GROUP BY ALL"""

PROTOCOL_MIX_BY_ACCOUNT_SQL = "WITH " + REQUESTS_VIEW_SQL + """
SELECT account, CASE WHEN protocol IS NULL OR upper(trim(protocol)) = '' THEN 'UNKNOWN' ELSE upper(trim(protocol)) END AS protocol_norm,
       count(*) AS requests, list_sort(list_distinct(list(protocol))) AS raw_variants
FROM r GROUP BY ALL"""
