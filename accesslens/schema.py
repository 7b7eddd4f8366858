"""Schemas of raw log records and of the per-share request table."""

from __future__ import annotations

from pyspark.sql import types as T

# Log categories as they appear as folders under ``logs/`` in a share.
CATEGORIES = ("read", "write", "delete")

# The category value a record carries in its own ``category`` field, per folder.
CATEGORY_NAMES = {"read": "StorageRead", "write": "StorageWrite", "delete": "StorageDelete"}

# Fields of the nested ``properties`` object that the share table keeps.
PROPERTY_FIELDS = T.StructType(
    [
        T.StructField("clientRequestId", T.StringType()),
        T.StructField("conditionsUsed", T.StringType()),
        T.StructField("downloadRange", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("responseBodySize", T.LongType()),
        T.StructField("serverLatencyMs", T.LongType()),
        T.StructField("userAgentHeader", T.StringType()),
    ]
)

# One raw JSON log line, read with a fixed schema: unknown fields are ignored,
# a field absent from every line is NULL instead of an analysis error, and an
# integer field holding text is NULL while the rest of the line is kept.
RAW_RECORD = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("callerIpAddress", T.StringType()),
        T.StructField("correlationId", T.StringType()),
        T.StructField("durationMs", T.LongType()),
        T.StructField("operationName", T.StringType()),
        T.StructField("operationVersion", T.StringType()),
        T.StructField("properties", PROPERTY_FIELDS),
        T.StructField("protocol", T.StringType()),
        T.StructField("statusCode", T.StringType()),
        T.StructField("statusText", T.StringType()),
        T.StructField("uri", T.StringType()),
    ]
)

# The 17 flat columns of a record, in table order, with their types.
FLAT_COLUMNS = (
    ("time", T.StringType()),
    ("callerIpAddress", T.StringType()),
    ("correlationId", T.StringType()),
    ("durationMs", T.LongType()),
    ("operationName", T.StringType()),
    ("operationVersion", T.StringType()),
    ("clientRequestId", T.StringType()),
    ("conditionsUsed", T.StringType()),
    ("downloadRange", T.StringType()),
    ("etag", T.StringType()),
    ("responseBodySize", T.LongType()),
    ("serverLatencyMs", T.LongType()),
    ("userAgentHeader", T.StringType()),
    ("protocol", T.StringType()),
    ("statusCode", T.StringType()),
    ("statusText", T.StringType()),
    ("uri", T.StringType()),
)
FLAT_NAMES = tuple(name for name, _ in FLAT_COLUMNS)
FLAT_TYPES = dict(FLAT_COLUMNS)
PROPERTY_NAMES = tuple(f.name for f in PROPERTY_FIELDS.fields)

# Fields a category does not keep: the share table holds NULL there even when
# the raw line carried a value.
BLANKED_FIELDS = {
    "read": (),
    "write": ("downloadRange", "responseBodySize"),
    "delete": ("downloadRange", "responseBodySize", "conditionsUsed"),
}

# Columns derived from the flat columns.
DERIVED_COLUMNS = (
    ("timestamp", T.TimestampType()),
    ("rangeStart", T.StringType()),
    ("rangeEnd", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("hour", T.IntegerType()),
)
PARTITION_COLUMNS = ("year", "month", "day", "hour")

TABLE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in FLAT_COLUMNS + DERIVED_COLUMNS])
TABLE_NAMES = tuple(f.name for f in TABLE_SCHEMA.fields)

# Relative path of a request-log file inside a share, one wildcard segment per
# '*' of the folder glob  logs/<category>/subscriptions/*/resourceGroups/*/
# providers/Microsoft.Storage/storageAccounts/*/blobServices/default/
# y=*/m=*/d=*/h=*/m=*/*  (case-sensitive).
LAYOUT_REGEX = (
    r"logs/(read|write|delete)/subscriptions/[^/]+/resourceGroups/[^/]+"
    r"/providers/Microsoft\.Storage/storageAccounts/[^/]+/blobServices/default"
    r"/y=[^/]+/m=[^/]+/d=[^/]+/h=[^/]+/m=[^/]+/[^/]+"
)
