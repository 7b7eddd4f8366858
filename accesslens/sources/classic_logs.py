"""Reader for classic storage logs, format 1.0.

A line holds 30 fields separated by ';'. Values that contain ';', quotes or line
breaks are quoted and HTML-encoded, so a raw quote or line break never occurs
inside one; all other values stand as they are. An empty field has no value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.schema import FLAT_COLUMNS

FIELDS = 30
VERSION = "1.0"

# Position in the line (from 1) of each field that a share table keeps. The
# format has no download range and no protocol.
POSITIONS = {
    "time": 2,
    "operationName": 3,
    "statusText": 4,
    "statusCode": 5,
    "durationMs": 6,
    "serverLatencyMs": 7,
    "uri": 12,
    "correlationId": 14,
    "callerIpAddress": 16,
    "operationVersion": 17,
    "responseBodySize": 21,
    "etag": 25,
    "conditionsUsed": 27,
    "userAgentHeader": 28,
    "clientRequestId": 30,
}

# Character references and what they stand for; the ampersand comes last.
REFERENCES = (("&quot;", '"'), ("&#39;", "'"), ("&#10;", "\n"), ("&#13;", "\r"), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&"))


def decoded(field: Column) -> Column:
    """The value of a field as written: quoted ones lose their quotes and character references; '' is NULL."""
    value = field.substr(F.lit(2), F.length(field) - 2)
    for reference, character in REFERENCES:
        value = F.replace(value, F.lit(reference), F.lit(character))
    value = F.when(field.startswith('"'), value).otherwise(field)
    return F.when(value != "", value)


def classic_lines(spark: SparkSession, root: str) -> DataFrame:
    """(source_file, line, fields) of every line below ``root`` that is not empty; ``fields`` is NULL where a line does not fit the format."""
    lines = spark.read.option("recursiveFileLookup", "true").text(root).where("value <> ''")
    fields = F.regexp_extract_all(F.concat(F.lit(";"), "value"), F.lit(';("[^"]*"|[^";]*)'), F.lit(1))
    lines = lines.select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"), fields.alias("fields"))
    fits = (F.size("fields") == FIELDS) & (F.element_at("fields", 1) == VERSION) & (F.concat_ws(";", "fields") == F.col("line"))
    return lines.select("source_file", "line", F.when(fits, F.col("fields")).alias("fields"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The lines that do not fit the format, with their file."""
    return lines.where("fields is null").select("source_file", "line")


def classic_records(lines: DataFrame) -> DataFrame:
    """The 17 flat record columns of the lines that fit; a number field holding text is NULL."""
    columns = []
    for name, kind in FLAT_COLUMNS:
        value = decoded(F.element_at("fields", POSITIONS[name])) if name in POSITIONS else F.lit(None)
        columns.append(value.try_cast(kind).alias(name))
    return lines.where("fields is not null").select(*columns)
