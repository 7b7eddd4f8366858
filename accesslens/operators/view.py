"""Derived request keys used across the analyses.

``requests_view`` adds every derived key as a column; Catalyst prunes the ones
a query does not use, so each query only pays for what it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions import (
    caller_address,
    event_time,
    is_error,
    log_folder,
    object_of_uri,
    path_account,
    status_code,
)


def requests_view(records: DataFrame) -> DataFrame:
    """Add ``ts`` (UTC instant of ``time``), ``account`` and ``folder`` (from
    the file path), ``address`` (caller without port), ``code`` (valid
    three-digit status), ``error`` (code >= 400) and ``object`` (uri up to
    '?')."""
    return records.select(
        "*",
        event_time("time").alias("ts"),
        path_account("blob_path").alias("account"),
        log_folder("blob_path").alias("folder"),
        caller_address("callerIpAddress").alias("address"),
        status_code("statusCode").alias("code"),
        is_error("statusCode").alias("error"),
        object_of_uri("uri").alias("object"),
    )


def n_rows() -> F.Column:
    """Number of rows, NULLs included."""
    return F.count(F.lit(1))


def count_if(cond) -> F.Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def sum_or_zero(value, cond=None) -> F.Column:
    """Sum of non-NULL ``value`` (where ``cond``), 0 when there is none."""
    v = value if cond is None else F.when(cond, value)
    return F.coalesce(F.sum(v), F.lit(0)).cast("bigint")


def end_of_data(view: DataFrame) -> F.Column:
    """Midnight after the last day with at least half the median daily requests.

    A day that is only partly delivered, or a few records dated in the future,
    do not move it.
    """
    daily = view.where(F.col("ts").isNotNull()).groupBy(F.date_trunc("day", "ts").alias("day")).agg(n_rows().alias("n"))
    usual = daily.agg(F.median("n")).scalar()
    return daily.where(F.col("n") * 2 >= usual).agg(F.max("day") + F.expr("make_dt_interval(1)")).scalar()


# Reference SQL (DuckDB): the same derived keys as ``requests_view``, as a CTE
# named ``r`` over the access_records view. Query statements below and in the
# other operator modules start from it.
EVENT_TIME_SQL = r"""CASE WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})?')
  THEN try_strptime(substr({t}, 1, 10) || ' ' || substr({t}, 12, 8), '%Y-%m-%d %H:%M:%S')
     + to_microseconds(CAST(rpad(substr(regexp_extract({t}, '\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT))
     - to_minutes(CASE WHEN regexp_matches({t}, '[+-]\d{{2}}:\d{{2}}$')
         THEN (CASE WHEN substr({t}, -6, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr({t}, -5, 2) AS BIGINT) * 60 + CAST(substr({t}, -2, 2) AS BIGINT))
         ELSE 0 END)
END"""

REQUESTS_VIEW_SQL = r"""r AS (
  SELECT *,
    {ts} AS ts,
    regexp_extract(blob_path, 'storageAccounts/([^/]*)', 1) AS account,
    regexp_extract(blob_path, '^logs/([^/]+)', 1) AS folder,
    CASE WHEN length(trim(callerIpAddress)) > 0 THEN
      CASE WHEN length(trim(callerIpAddress)) - length(replace(trim(callerIpAddress), ':', '')) = 1
           THEN split_part(trim(callerIpAddress), ':', 1) ELSE trim(callerIpAddress) END END AS address,
    CASE WHEN regexp_full_match(trim(statusCode), '\d{{3}}') THEN CAST(trim(statusCode) AS INTEGER) END AS code,
    coalesce(regexp_full_match(trim(statusCode), '\d{{3}}') AND CAST(CASE WHEN regexp_full_match(trim(statusCode), '\d{{3}}') THEN trim(statusCode) END AS INTEGER) >= 400, false) AS error,
    split_part(uri, '?', 1) AS object
  FROM access_records)""".format(ts=EVENT_TIME_SQL.format(t="time"))

# The share with the most requests (smallest name on ties).
BUSIEST_CONTAINER_SQL = "(SELECT container FROM access_records GROUP BY container ORDER BY count(*) DESC, container LIMIT 1)"
