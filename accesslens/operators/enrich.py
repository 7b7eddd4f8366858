"""Derived columns of the share table: event time, byte range and hour parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions import event_time, range_end, range_start
from accesslens.schema import TABLE_NAMES


def with_timestamp(df: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``timestamp`` parsed from ``time`` (UTC when no zone is given).

    Unparseable times give NULL; with ``strict`` the job fails instead.
    """
    ts = event_time("time")
    if strict:
        ts = F.when(
            F.col("time").isNotNull() & ts.isNull(),
            F.raise_error(F.concat(F.lit("unparseable request time: "), F.col("time"))),
        ).otherwise(ts)
    return df.withColumn("timestamp", ts)


def with_byte_range(df: DataFrame) -> DataFrame:
    """Add ``rangeStart``/``rangeEnd``: text of the first complete
    ``bytes=S-E`` in ``downloadRange``; '' without one, NULL for NULL."""
    return df.withColumns(
        {"rangeStart": range_start("downloadRange"), "rangeEnd": range_end("downloadRange")}
    )


def with_time_parts(df: DataFrame) -> DataFrame:
    """Add ``year``, ``month``, ``day`` and ``hour`` of ``timestamp`` (UTC)."""
    ts = F.col("timestamp")
    return df.withColumns(
        {"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts), "hour": F.hour(ts)}
    )


def with_share_columns(flat: DataFrame, strict: bool = False) -> DataFrame:
    """Add the share table's derived columns to the 17 flat columns; others stay."""
    return with_time_parts(with_byte_range(with_timestamp(flat, strict)))


def to_share_table(flat: DataFrame, strict: bool = False) -> DataFrame:
    """The 24 share-table columns from the 17 flat columns."""
    return with_share_columns(flat, strict).select(*TABLE_NAMES)


def records_with_share_columns(records: DataFrame) -> DataFrame:
    """``container`` and ``blob_path`` next to the 24 share-table columns of
    a records frame (category from the path, as in the ingest)."""
    from accesslens.functions import log_folder
    from accesslens.operators.normalize import mask_by_category

    tagged = records.withColumn("_folder", log_folder("blob_path"))
    flat = mask_by_category(tagged, "_folder", keep=("container", "blob_path"))
    return with_share_columns(flat).select("container", "blob_path", *TABLE_NAMES)
