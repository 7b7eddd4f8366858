"""Table-level queries: each reads the stored tables under ``tables_dir``
and returns a DataFrame (nothing is collected except, where a query needs a
default share, the one busiest container name).

Share-scoped queries take ``container``; without one they use the share with
the most requests.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import folder_day
from accesslens.operators import costs, errors, latency, level_shifts, object_usage, objects, provenance, quality, summaries
from accesslens.operators.enrich import to_share_table
from accesslens.operators.normalize import mask_by_category
from accesslens.session import apply_job_settings, scratch_dir
from accesslens.sources.raw_logs import line_records
from accesslens.sources.tables import read_table as _read_table


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table, with the session pinned to the job settings (UTC)
    first: days and hours of request times are UTC days and hours."""
    apply_job_settings(spark)
    return _read_table(spark, tables_dir, name)


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The access_records table: one row per request-log line."""
    return read_table(spark, tables_dir, "access_records")


def busiest_container(records_df: DataFrame) -> str:
    """The share with the most requests (smallest name on ties)."""
    row = records_df.groupBy("container").count().orderBy(F.desc("count"), "container").first()
    if row is None:
        raise ValueError("no requests in the tables")
    return row["container"]


def _share(spark: SparkSession, tables_dir: str, container: str | None) -> tuple[DataFrame, str]:
    r = records(spark, tables_dir)
    return r, container if container is not None else busiest_container(r)


# Share queries ---------------------------------------------------------------


# Default drill-down window: the first six hours of 2026-03-10 (UTC).
DEFAULT_RANGE = ("2026-03-10 00:00:00", "2026-03-10 06:00:00")


# Data quality ----------------------------------------------------------------


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files holding repeated lines: rows, distinct rows and extra copies."""
    return quality.duplicate_records(records(spark, tables_dir))


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{scratch_dir(spark)}/{name}-{uuid.uuid4().hex}"


def dedupe_records(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write each distinct access record once, with the input's columns, as Parquet at ``path`` (a new
    folder in the shared scratch space by default); returns the identifying columns and copies."""
    recs = records(spark, tables_dir)
    grouped = _new_folder(spark, "grouped")
    quality.dedupe_records(recs).write.parquet(grouped)
    deduped = spark.read.parquet(grouped)
    deduped.select(*recs.columns).write.parquet(path or _new_folder(spark, "deduplicated"))
    return quality.dedupe_summary(deduped)


def late_filed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per share by lag (hours from the record's own hour to the hour folder it was filed
    under), lag 0 left out."""
    return quality.late_filed_records(records(spark, tables_dir))


def unparseable_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct time texts (NULL included) that are no instant, per share."""
    return quality.unparseable_times(records(spark, tables_dir))


def category_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose category field or operation disagrees with the folder they were filed under, per
    (folder, category, operation)."""
    return quality.category_mismatch(records(spark, tables_dir))


def account_name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose own account name differs from (or lacks) the account folder they were filed under."""
    return quality.account_name_mismatch(records(spark, tables_dir))


def masked_field_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values the share table blanks, per (folder, field): one aggregate pass, then the fixed pairs as
    rows (pairs without values give 0)."""
    return quality.masked_field_losses(records(spark, tables_dir))


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None, accepted_path: str | None = None) -> DataFrame:
    """Validate the raw lines: bad ones are set aside, good ones inside the layout go through the ingest.

    Bad lines are written with their text and reason as Parquet at
    ``quarantine_path``, and the share table rows of the good ones at
    ``accepted_path``; both are new folders in the shared scratch space by
    default. Returns the verdict on every line that is not blank: 'not_json',
    'not_object', 'bad_type', 'no_time' or 'ok', and whether its file sits
    outside the layout.
    """
    judged = _new_folder(spark, "judged")
    quality.classify_lines(read_table(spark, tables_dir, "log_lines")).where("reason <> 'blank'").write.parquet(judged)
    lines = spark.read.parquet(judged)
    lines.where("reason <> 'ok'").drop("outside_layout").write.parquet(quarantine_path or _new_folder(spark, "quarantine"))
    good = lines.where("reason = 'ok' and not outside_layout").select(F.col("line").alias("value"), F.struct(F.col("blob_path").alias("file_path")).alias("_metadata"))
    to_share_table(mask_by_category(line_records(good))).write.parquet(accepted_path or _new_folder(spark, "accepted"))
    return lines.select("container", "blob_path", "line_no", "reason", "outside_layout")


def infer_log_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field paths of JSON-object lines with the JSON kinds seen and the number of lines carrying each
    path. Per-line facts come from a batched helper; aggregation is a two-level Spark groupBy
    (kinds per field are at most seven)."""
    return quality.infer_log_schema(read_table(spark, tables_dir, "log_lines"))


def file_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file: lines, blank lines, non-object lines, lines repeating an earlier line, and whether
    the file fits the request-log layout."""
    return quality.file_health_report(read_table(spark, tables_dir, "log_lines"))


# Provenance ------------------------------------------------------------------


def route_log_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sender log blobs mapped to their paths in the receiver's share."""
    return provenance.route_log_objects(read_table(spark, tables_dir, "blob_manifest"))


def reconcile_manifest_with_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths listed but without records ('no_records') and paths with records but not listed
    ('not_listed'). Both sides are aggregated per path before the full outer join."""
    return provenance.reconcile_manifest_with_records(
        read_table(spark, tables_dir, "blob_manifest"), records(spark, tables_dir)
    )


def manifest_category_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored request-log volume per sender account, category and day named by the blob's y=/m=/d=
    folders."""
    return provenance.manifest_category_sizes(read_table(spark, tables_dir, "blob_manifest"))


def extract_resource_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resource group of each listed account id: the text between the first '/resourceGroups/' (case-
    sensitive) and the next '/'."""
    return provenance.extract_resource_group(read_table(spark, tables_dir, "account_inventory"))


def flatten_account_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed storage account with its listing position and whether it is the first listing
    of its name."""
    return provenance.flatten_account_inventory(read_table(spark, tables_dir, "account_inventory"))


def resolve_storage_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account seen in the log paths with its request count and the winning listing's
    subscription, resource id and location (NULL when unlisted). Both sides are one row per
    account name."""
    return provenance.resolve_storage_account(records(spark, tables_dir), read_table(spark, tables_dir, "account_inventory"))


def unknown_storage_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts sending logs that no listing names, with their shares."""
    return provenance.unknown_storage_accounts(records(spark, tables_dir), read_table(spark, tables_dir, "account_inventory"))


def duplicate_account_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names listed more than once, their subscriptions in listing order and the subscription that wins
    the lookup."""
    return provenance.duplicate_account_names(read_table(spark, tables_dir, "account_inventory"))


def label_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Container slug and share name a receiver derives from each invitation, and whether logs arrived
    in that container."""
    return provenance.label_share(read_table(spark, tables_dir, "share_invitations"), records(spark, tables_dir))


def invitation_for_container(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each share container, the invitation it came from: among invitations whose slug is the
    container, the latest sent, ties to the smallest id."""
    return provenance.invitation_for_container(records(spark, tables_dir), read_table(spark, tables_dir, "share_invitations"))


def account_location_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request volume per account location (winning listing; NULL when the account is unlisted), with
    distinct accounts and caller addresses."""
    return provenance.requests_by_location(records(spark, tables_dir), read_table(spark, tables_dir, "account_inventory"))


# Traffic ---------------------------------------------------------------------


# Callers ---------------------------------------------------------------------


# Latency ---------------------------------------------------------------------


def latency_percentiles_by_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p50/p90/p99 of durationMs and p50 of server latency per category folder and operation."""
    return latency.latency_percentiles_by_operation(records(spark, tables_dir))


def approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account p50/p95/p99 of durationMs from a quantile sketch (rank error about n / accuracy),
    with exact count and maximum."""
    return latency.approx_latency_percentiles(records(spark, tables_dir))


def server_vs_network_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean total, server and remaining (client and network) time per account and category, counting
    records where server > total."""
    return latency.server_vs_network_latency(records(spark, tables_dir))


def latency_model_by_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line server latency ~ log2(1 + response size) per read operation, from mergeable
    moments (covariance, variance, correlation)."""
    return latency.latency_model_by_operation(records(spark, tables_dir))


# Errors ----------------------------------------------------------------------


def error_rate_by_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client and server errors and the error rate per operation."""
    return errors.error_rate_by_operation(records(spark, tables_dir))


def error_rate_by_account_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error rate per account and hour over requests with a valid code."""
    return errors.error_rate_by_account_hour(records(spark, tables_dir))


def status_code_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per category, status code and status text as stored, with their share of the category
    (a window over the small aggregate)."""
    return errors.status_code_breakdown(records(spark, tables_dir))


def throttled_requests_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with throttled requests, their throttled hours and the worst hour (most throttled
    requests, earliest on ties)."""
    return errors.throttled_requests_by_account(records(spark, tables_dir))


def retried_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation ids on more than one row: rows, distinct rows, statuses, accounts, and whether the
    rows are exact repeats only."""
    return errors.retried_requests(records(spark, tables_dir))


def conditional_request_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conditional headers per account and kind on read and write requests, with how many were answered
    304 or 412."""
    return errors.conditional_request_share(records(spark, tables_dir))


def protocol_mix_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per account and normalised protocol, with the raw spellings."""
    return errors.protocol_mix_by_account(records(spark, tables_dir))


# Objects ---------------------------------------------------------------------


def read_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read responses per operation in power-of-two size buckets."""
    return objects.read_size_histogram(records(spark, tables_dir))


def bytes_transferred_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes read (read responses) and written (write requests) per account and endpoint kind."""
    return objects.bytes_transferred_by_account(records(spark, tables_dir))


def range_read_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranged reads per account: how many, how many unparseable, their mean length and how many are
    exactly one 4 MiB block."""
    return objects.range_read_sizes(records(spark, tables_dir))


def small_read_share_by_account(spark: SparkSession, tables_dir: str, threshold: int = objects.SMALL_READ_BYTES) -> DataFrame:
    """Share of small data reads (ReadFile/GetBlob) per account and the nearest-rank median read size."""
    return objects.small_read_share_by_account(records(spark, tables_dir), threshold)


def top_objects_by_reads(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each account's k most-read objects (ties by object)."""
    return objects.top_objects_by_reads(records(spark, tables_dir), k)


def approx_top_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects with at least ``phi`` of all reads. Counts are exact: the per-object aggregation is
    combined map-side and spills when large, and the total is a scalar subquery, so nothing is
    collected. Exact counts satisfy any stated count error."""
    return objects.approx_top_objects(records(spark, tables_dir))


def cold_objects(spark: SparkSession, tables_dir: str, days: int = objects.COLD_DAYS) -> DataFrame:
    """Objects whose last read is missing or older than ``days`` before the latest request time in the
    logs."""
    return objects.cold_objects(records(spark, tables_dir), days)


def object_version_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct versions (etags) clients saw per object."""
    return objects.object_version_churn(records(spark, tables_dir))


def access_tier_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A storage tier per object from how often and how recently it is read, how many bytes its reads
    move and how often it is rewritten."""
    return objects.access_tier_advice(records(spark, tables_dir))


# Models and samples ----------------------------------------------------------


def account_traffic_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Cluster of each account by traffic profile, with its cluster's centroid coordinates and the
    account's Euclidean distance to that centroid."""
    from accesslens.operators import models

    return models.account_traffic_clusters(spark, records(spark, tables_dir), k)


def failure_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression of request failure on operation, account, hour of day and size, trained on a
    random split and evaluated on the held-out rows. One row per (account, operation) of the
    held-out set: requests, observed failure rate, mean predicted probability, and the model's
    held-out area under the ROC curve."""
    from accesslens.operators import models

    return models.failure_probability_model(records(spark, tables_dir))


def operation_cost_estimate(spark: SparkSession, tables_dir: str, rates: DataFrame | None = None) -> DataFrame:
    """Transactions by billing class, bytes and cost per account and day, from a table of rates (item, price)."""
    return costs.operation_cost_estimate(records(spark, tables_dir), rates)


def hourly_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per account for each hour of the day after the last complete one: the mean count of the same
    hour of day over the last ``days`` days (hours without requests count 0), a seasonal-average
    forecast."""
    from accesslens.operators import models

    return models.hourly_volume_forecast(records(spark, tables_dir))


def sample_requests_by_operation(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, minimum: int = 5, seed: int = 42
) -> DataFrame:
    """A sample with about ``fraction`` of each operation's rows and at least ``minimum`` (or all) rows
    of every operation."""
    from accesslens.operators import sampling

    return sampling.sample_requests_by_operation(records(spark, tables_dir), fraction, minimum, seed)


# Per-record derivations of the share table -----------------------------------


# Added analyses ----------------------------------------------------------------


def small_write_share_by_account(spark: SparkSession, tables_dir: str, threshold: int = objects.SMALL_READ_BYTES) -> DataFrame:
    """Share of small data writes per account: append, block and blob uploads whose request body is
    below ``threshold`` bytes, with the nearest-rank median write size. Many small appends mean
    many billed transactions and small files downstream, so batching writes is the usual advice."""
    return objects.small_write_share_by_account(records(spark, tables_dir), threshold)


def share_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per share and day (named by the file's y=/m=/d= folders), the field paths of its raw JSON-object
    lines that appear for the first time ('new_field') or show a JSON kind not seen on an
    earlier day ('new_kind'), with the number of lines carrying them that day. A change of a
    sender's log schema is seen before it breaks the fixed read schema. The first day of a share
    sets the baseline and is not reported."""
    return quality.share_schema_drift(read_table(spark, tables_dir, "log_lines"))


def ingest_volume_by_hour_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per share and hour folder: files, records, and the earliest and latest
    request time filed there, for sizing hour refreshes."""
    return quality.ingest_volume_by_hour_folder(records(spark, tables_dir))


def manifest_delivery_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender account and category, how long after its hour a log blob
    stops changing (mean, maximum, 99th percentile), for refresh timing."""
    return provenance.manifest_delivery_delay(read_table(spark, tables_dir, "blob_manifest"))


def object_hot_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and object directory, requests and the busiest second,
    against per-prefix request-rate limits."""
    return objects.object_hot_prefixes(records(spark, tables_dir))


def avoidable_rereads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads and bytes per account that clients could save by keeping unchanged data they already fetched."""
    return object_usage.avoidable_rereads(records(spark, tables_dir))


def object_read_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each object that were ever read, in how many pieces, and how often the same ones."""
    return object_usage.object_read_coverage(records(spark, tables_dir))


def object_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each account's objects that survive a given number of days."""
    return object_usage.object_lifetimes(records(spark, tables_dir))


def traffic_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of March 2026 in which an account's request level, apart from its weekly rhythm, stayed the same."""
    return level_shifts.traffic_change_points(records(spark, tables_dir), datetime(2026, 3, 1), 720)


def hourly_traffic_summaries(
    spark: SparkSession, tables_dir: str, cut: date = date(2026, 3, 16), start: datetime = datetime(2026, 3, 9, 22), end: datetime = datetime(2026, 3, 20, 5)
) -> DataFrame:
    """Traffic per account between two hours, answered from stored hourly summaries.

    The summaries are first built from the files of the days before ``cut`` and
    then updated with all others, late requests included.
    """
    rows, path = records(spark, tables_dir), _new_folder(spark, "summaries")
    earlier = F.coalesce(folder_day("blob_path") < F.lit(cut), F.lit(False))
    summaries.update_summaries(spark, rows.where(earlier), path)
    summaries.update_summaries(spark, rows.where(~earlier), path)
    return summaries.traffic_between(summaries.stored_summaries(spark, path), start, end)
