"""The stored tables of a log-sharing setup, one Parquet dataset each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# access_records: one row per request-log line as the fixed schema reads it,
#   with the share container and the file path inside it.
# log_lines: raw text of further log files, one row per physical line.
# blob_manifest: listing of the senders' stored blobs before sharing.
# account_inventory: per-subscription storage account listing.
# share_invitations: received share invitations.
TABLES = ("access_records", "log_lines", "blob_manifest", "account_inventory", "share_invitations")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
