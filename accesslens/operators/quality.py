"""Data-quality checks of shared logs: repeats, late filing, bad times,
category and account mismatches, masked fields, raw file health and line
validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions import fits_layout, folder_hour, hour_start
from accesslens.functions.json_lines import line_field_kinds, line_reason
from accesslens.operators.view import REQUESTS_VIEW_SQL, count_if, requests_view
from accesslens.schema import BLANKED_FIELDS, CATEGORY_NAMES


def _full_row_groups(records: DataFrame) -> DataFrame:
    """One row per distinct full record (NULL equal to NULL, nested fields
    compared one by one) with ``copies``. Partial aggregation collapses
    copies before the shuffle, so a heavily repeated line costs little."""
    return records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_records(records: DataFrame) -> DataFrame:
    """Files holding repeated lines: rows, distinct rows and extra copies."""
    groups = _full_row_groups(records)
    return (
        groups.groupBy("container", "blob_path")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.max("copies").alias("_most"),
        )
        .where(F.col("_most") > 1)
        .select("container", "blob_path", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"))
    )


def dedupe_records(records: DataFrame) -> DataFrame:
    """Each distinct record once, all input columns kept, with ``copies``."""
    return _full_row_groups(records)


def dedupe_summary(deduped: DataFrame) -> DataFrame:
    """The identifying columns of each distinct record and its copies."""
    return deduped.select("container", "blob_path", "time", "correlationId", "operationName", "statusCode", "copies")


def late_filed_records(records: DataFrame) -> DataFrame:
    """Records per share by lag (hours from the record's own hour to the hour
    folder it was filed under), lag 0 left out."""
    v = requests_view(records).select("container", "ts", folder_hour("blob_path").alias("fh"))
    lag = ((F.unix_seconds("fh") - F.unix_seconds(hour_start("ts"))) / 3600).cast("bigint")
    return (
        v.where(F.col("ts").isNotNull() & F.col("fh").isNotNull())
        .select("container", lag.alias("lag_hours"))
        .where(F.col("lag_hours") != 0)
        .groupBy("container", "lag_hours")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def unparseable_times(records: DataFrame) -> DataFrame:
    """Distinct time texts (NULL included) that are no instant, per share."""
    v = requests_view(records)
    return (
        v.where(F.col("ts").isNull())
        .groupBy("container", "time")
        .agg(F.count(F.lit(1)).alias("records"), F.min("blob_path").alias("example_blob_path"))
    )


def operation_folder(op) -> F.Column:
    """Category folder an operation belongs to by its name."""
    return (
        F.when(op.isNull(), F.lit(None))
        .when(op.startswith("Delete"), F.lit("delete"))
        .when(op.startswith("Read") | op.startswith("Get") | op.startswith("List"), F.lit("read"))
        .otherwise(F.lit("write"))
    )


def category_mismatch(records: DataFrame) -> DataFrame:
    """Records whose category field or operation disagrees with the folder
    they were filed under, per (folder, category, operation)."""
    v = requests_view(records)
    expected = F.coalesce(*[F.when(F.col("folder") == k, F.lit(n)) for k, n in CATEGORY_NAMES.items()])
    op_folder = operation_folder(F.col("operationName"))
    bad_category = F.col("category").isNull() | expected.isNull() | (F.col("category") != expected)
    bad_operation = op_folder.isNotNull() & (op_folder != F.col("folder"))
    return (
        v.where(bad_category | bad_operation)
        .groupBy("folder", "category", "operationName")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def account_name_mismatch(records: DataFrame) -> DataFrame:
    """Records whose own account name differs from (or lacks) the account
    folder they were filed under."""
    v = requests_view(records).select(
        F.col("account").alias("path_account"), F.col("properties.accountName").alias("record_account")
    )
    return (
        v.where(F.col("record_account").isNull() | (F.col("record_account") != F.col("path_account")))
        .groupBy("path_account", "record_account")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(
            "path_account",
            "record_account",
            F.coalesce(F.lower("path_account") == F.lower("record_account"), F.lit(False)).alias("case_only"),
            "records",
        )
    )


def masked_field_losses(records: DataFrame) -> DataFrame:
    """Values the share table blanks, per (folder, field): one aggregate pass,
    then the fixed pairs as rows (pairs without values give 0)."""
    v = requests_view(records)
    pairs = [(folder, field) for folder, fields in BLANKED_FIELDS.items() for field in fields]
    aggs = [
        count_if((F.col("folder") == folder) & F.col(f"properties.{field}").isNotNull()).alias(f"{folder}__{field}")
        for folder, field in pairs
    ]
    wide = v.where(F.col("folder").isin(*BLANKED_FIELDS)).agg(*aggs)
    stack = ", ".join(f"'{folder}', '{field}', `{folder}__{field}`" for folder, field in pairs)
    return wide.selectExpr(f"stack({len(pairs)}, {stack}) as (folder, field, rows_with_value)")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every raw line with its validation ``reason`` and ``outside_layout``."""
    return lines.select(
        "*",
        line_reason(F.col("line")).alias("reason"),
        (~fits_layout("blob_path")).alias("outside_layout"),
    )


def infer_log_schema(lines: DataFrame) -> DataFrame:
    """Field paths of JSON-object lines with the JSON kinds seen and the
    number of lines carrying each path. Per-line facts come from a batched
    helper; aggregation is a two-level Spark groupBy (kinds per field are at
    most seven)."""
    facts = lines.select(F.explode(line_field_kinds(F.col("line"))).alias("f")).select("f.field", "f.kind")
    per_kind = facts.groupBy("field", "kind").agg(F.count(F.lit(1)).alias("n"))
    return per_kind.groupBy("field").agg(
        F.array_sort(F.collect_list("kind")).alias("kinds"), F.sum("n").alias("lines")
    )


def file_health_report(lines: DataFrame) -> DataFrame:
    """Per raw file: lines, blank lines, non-object lines, lines repeating an
    earlier line, and whether the file fits the request-log layout."""
    per_text = lines.groupBy("container", "blob_path", "line").agg(F.count(F.lit(1)).alias("n"))
    reason = line_reason(F.col("line"))
    return (
        per_text.select("container", "blob_path", "n", reason.alias("reason"))
        .groupBy("container", "blob_path")
        .agg(
            F.sum("n").alias("lines"),
            F.sum(F.when(F.col("reason") == "blank", F.col("n")).otherwise(0)).alias("blank"),
            F.sum(F.when(F.col("reason").isin("not_json", "not_object"), F.col("n")).otherwise(0)).alias("not_object"),
            F.sum(F.col("n") - 1).alias("repeated"),
        )
        .select(
            "container",
            "blob_path",
            F.col("lines").cast("bigint"),
            F.col("blank").cast("bigint"),
            F.col("not_object").cast("bigint"),
            F.col("repeated").cast("bigint"),
            fits_layout("blob_path").alias("inside_layout"),
        )
    )


# Reference SQL (DuckDB) of the quality checks.
_FULL_ROW_GROUPS_SQL = "g AS (SELECT *, count(*) AS copies FROM access_records GROUP BY ALL)"

DUPLICATE_RECORDS_SQL = "WITH " + _FULL_ROW_GROUPS_SQL + """
SELECT container, blob_path, CAST(sum(copies) AS BIGINT) AS "rows", count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS extra_copies
FROM g GROUP BY container, blob_path HAVING max(copies) > 1"""

DEDUPE_RECORDS_SQL = "WITH " + _FULL_ROW_GROUPS_SQL + """
SELECT container, blob_path, time, correlationId, operationName, statusCode, copies FROM g"""

LATE_FILED_RECORDS_SQL = "WITH " + REQUESTS_VIEW_SQL + r""",
f AS (
  SELECT container, ts,
    regexp_extract(blob_path, '/y=(\d+)/m=(\d+)/d=(\d+)/h=(\d+)/', 1) AS y,
    regexp_extract(blob_path, '/y=(\d+)/m=(\d+)/d=(\d+)/h=(\d+)/', 2) AS mo,
    regexp_extract(blob_path, '/y=(\d+)/m=(\d+)/d=(\d+)/h=(\d+)/', 3) AS d,
    regexp_extract(blob_path, '/y=(\d+)/m=(\d+)/d=(\d+)/h=(\d+)/', 4) AS h
  FROM r),
g AS (
  SELECT container, ts,
    CASE WHEN y <> '' AND greatest(length(y), length(mo), length(d), length(h)) <= 9 THEN
      try_strptime(printf('%04d-%02d-%02d %02d', CAST(y AS BIGINT), CAST(mo AS BIGINT), CAST(d AS BIGINT), CAST(h AS BIGINT)), '%Y-%m-%d %H') END AS fh
  FROM f)
SELECT container, CAST((epoch(fh) - epoch(date_trunc('hour', ts))) / 3600 AS BIGINT) AS lag_hours, count(*) AS records
FROM g WHERE ts IS NOT NULL AND fh IS NOT NULL AND fh <> date_trunc('hour', ts)
GROUP BY ALL"""

UNPARSEABLE_TIMES_SQL = "WITH " + REQUESTS_VIEW_SQL + """
SELECT container, time, count(*) AS records, min(blob_path) AS example_blob_path
FROM r WHERE ts IS NULL GROUP BY container, time"""

CATEGORY_MISMATCH_SQL = "WITH " + REQUESTS_VIEW_SQL + """,
x AS (
  SELECT folder, category, operationName,
    CASE folder WHEN 'read' THEN 'StorageRead' WHEN 'write' THEN 'StorageWrite' WHEN 'delete' THEN 'StorageDelete' END AS expected,
    CASE WHEN operationName IS NULL THEN NULL
         WHEN starts_with(operationName, 'Delete') THEN 'delete'
         WHEN starts_with(operationName, 'Read') OR starts_with(operationName, 'Get') OR starts_with(operationName, 'List') THEN 'read'
         ELSE 'write' END AS op_folder
  FROM r)
SELECT folder, category, operationName, count(*) AS records FROM x
WHERE category IS NULL OR expected IS NULL OR category <> expected OR (op_folder IS NOT NULL AND op_folder <> folder)
GROUP BY ALL"""

ACCOUNT_NAME_MISMATCH_SQL = "WITH " + REQUESTS_VIEW_SQL + """
SELECT account AS path_account, properties.accountName AS record_account,
       coalesce(lower(account) = lower(properties.accountName), false) AS case_only, count(*) AS records
FROM r WHERE properties.accountName IS NULL OR properties.accountName <> account
GROUP BY ALL"""

MASKED_FIELD_LOSSES_SQL = "WITH " + REQUESTS_VIEW_SQL + """
SELECT 'write' AS folder, 'downloadRange' AS field, count(*) FILTER (WHERE folder = 'write' AND properties.downloadRange IS NOT NULL) AS rows_with_value FROM r
UNION ALL SELECT 'write', 'responseBodySize', count(*) FILTER (WHERE folder = 'write' AND properties.responseBodySize IS NOT NULL) FROM r
UNION ALL SELECT 'delete', 'downloadRange', count(*) FILTER (WHERE folder = 'delete' AND properties.downloadRange IS NOT NULL) FROM r
UNION ALL SELECT 'delete', 'responseBodySize', count(*) FILTER (WHERE folder = 'delete' AND properties.responseBodySize IS NOT NULL) FROM r
UNION ALL SELECT 'delete', 'conditionsUsed', count(*) FILTER (WHERE folder = 'delete' AND properties.conditionsUsed IS NOT NULL) FROM r"""


def share_schema_drift(lines: DataFrame) -> DataFrame:
    """Per share and day (named by the file's y=/m=/d= folders), the field
    paths of its raw JSON-object lines that appear for the first time
    ('new_field') or show a JSON kind not seen on an earlier day
    ('new_kind'), with the number of lines carrying them that day. A change
    of a sender's log schema is seen before it breaks the fixed read schema.
    The first day of a share sets the baseline and is not reported.

    Per-line facts come from the batched JSON helper; everything after is an
    aggregation to one row per (share, day, field, kind) and windows over
    those few rows.
    """
    from pyspark.sql import Window

    from accesslens.functions import folder_day

    facts = lines.select(
        "container", folder_day("blob_path").alias("day"), F.explode(line_field_kinds(F.col("line"))).alias("f")
    ).where(F.col("day").isNotNull())
    per_day = facts.groupBy("container", "day", F.col("f.field").alias("field"), F.col("f.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    first_of_kind = F.min("day").over(Window.partitionBy("container", "field", "kind"))
    first_of_field = F.min("day").over(Window.partitionBy("container", "field"))
    first_of_share = F.min("day").over(Window.partitionBy("container"))
    marked = per_day.select("*", first_of_kind.alias("_k"), first_of_field.alias("_f"), first_of_share.alias("_s"))
    return marked.where((F.col("day") == F.col("_k")) & (F.col("day") > F.col("_s"))).select(
        "container",
        "day",
        "field",
        "kind",
        F.when(F.col("day") == F.col("_f"), F.lit("new_field")).otherwise(F.lit("new_kind")).alias("change"),
        "lines",
    )


def ingest_volume_by_hour_folder(records: DataFrame) -> DataFrame:
    """Per share and hour folder (the first y=/m=/d=/h= folders of the file
    path): files and records delivered, and the earliest and latest request
    time filed there. Sizes each hour's refresh and shows how far records
    stray from the folder they are filed under. Files whose folders name no
    valid hour are left out."""
    v = requests_view(records).withColumn("folder_hour", folder_hour("blob_path")).where(F.col("folder_hour").isNotNull())
    per_file = v.groupBy("container", "folder_hour", "blob_path").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi")
    )
    return per_file.groupBy("container", "folder_hour").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("n").cast("bigint").alias("records"),
        F.min("lo").alias("earliest_ts"),
        F.max("hi").alias("latest_ts"),
    )


INGEST_VOLUME_BY_HOUR_FOLDER_SQL = "WITH " + REQUESTS_VIEW_SQL + r""",
f AS (
  SELECT container, blob_path, ts,
    regexp_extract(blob_path, '/y=(\d+)/m=(\d+)/d=(\d+)/h=(\d+)/', 1) AS y,
    regexp_extract(blob_path, '/y=(\d+)/m=(\d+)/d=(\d+)/h=(\d+)/', 2) AS mo,
    regexp_extract(blob_path, '/y=(\d+)/m=(\d+)/d=(\d+)/h=(\d+)/', 3) AS d,
    regexp_extract(blob_path, '/y=(\d+)/m=(\d+)/d=(\d+)/h=(\d+)/', 4) AS h
  FROM r),
g AS (
  SELECT container, blob_path, ts,
    CASE WHEN y <> '' AND greatest(length(y), length(mo), length(d), length(h)) <= 9 THEN
      try_strptime(printf('%04d-%02d-%02d %02d', CAST(y AS BIGINT), CAST(mo AS BIGINT), CAST(d AS BIGINT), CAST(h AS BIGINT)), '%Y-%m-%d %H') END AS folder_hour
  FROM f)
SELECT container, folder_hour, count(DISTINCT blob_path) AS files, count(*) AS records,
       min(ts) AS earliest_ts, max(ts) AS latest_ts
FROM g WHERE folder_hour IS NOT NULL GROUP BY container, folder_hour"""
