"""Scan of a share's raw request-log tree.

A share root holds ``logs/<read|write|delete>/...`` trees of JSON-lines files
(see ``accesslens.schema.LAYOUT_REGEX``). The folder layout repeats ``m=``
(month and minute) and is not a Hive partition scheme, so partition discovery
is off: the scan lists files recursively and keeps only those whose path fits
the layout, taking the category from the path.

Listing is the expensive part of a tree of many small hourly files. The
account folders (``.../storageAccounts/<account>``) are found with one glob on
the driver; Spark then lists below them in parallel, one listing task per
account tree. (Globbing further down, to day folders, was measured slower:
thousands of roots cost more than they save.)
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.functions.paths import layout_category
from accesslens.schema import CATEGORIES, RAW_RECORD
from accesslens.session import session_conf

# Raw text of a line the JSON reader could not read cleanly.
CORRUPT = "_corrupt_record"

# A line is parsed inside an object, before this key. The parser reaches the key
# only if the line is complete JSON.
COMPLETE = "line is complete"
PARSED_LINE = T.StructType([T.StructField("records", T.ArrayType(RAW_RECORD)), T.StructField(COMPLETE, T.IntegerType())])
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
INFERRED_JSON = {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}

# Estimated cost of opening a file, in bytes, when packing raw log files into
# scan tasks. Diagnostic logs are many small hourly blobs; the 4 MiB default
# would give each task only a few dozen of them.
SMALL_FILE_OPEN_COST = 128 * 1024

# Folder levels above the per-account trees, fixed by the layout.
ACCOUNT_LEVEL = "logs/{cats}/subscriptions/*/resourceGroups/*/providers/Microsoft.Storage/storageAccounts/*"


def glob_escape(path: str) -> str:
    """Escape Hadoop glob characters in a literal path."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def account_roots(spark: SparkSession, root: str, categories: Iterable[str]) -> list[str]:
    """Account folders of the wanted categories under a share root. A missing
    share root is an error; a root without a ``logs`` folder, or without some
    category, simply has none there."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root.rstrip("/"))
    fs = base.getFileSystem(conf)
    if not fs.exists(base):
        raise FileNotFoundError(f"no share root {root}")
    cats = ",".join(c for c in CATEGORIES if c in set(categories))
    if not cats:
        return []
    pattern = glob_escape(root.rstrip("/")) + "/" + ACCOUNT_LEVEL.format(cats="{" + cats + "}")
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern)) or []
    return sorted(s.getPath().toString() for s in found if s.isDirectory())


def scan_logs(
    spark: SparkSession,
    root: str | list[str],
    categories: Iterable[str] = CATEGORIES,
    infer: bool | T.StructType = False,
) -> DataFrame:
    """Read the request-log files of one share.

    Returns the raw record columns plus ``category`` (the folder after
    ``logs/``) and ``source_file``. Files outside the layout and categories not
    asked for are left out; a category without files simply gives no rows, a
    missing share root is an error. With ``infer`` the field types are
    discovered from the data instead of the fixed schema (an extra pass).
    Types that ``infer_types`` found earlier may be given instead, to read a
    share in several scans with the same columns.

    ``root`` may also be a list of roots, e.g. separate landing folders.
    """
    wanted = [c for c in CATEGORIES if c in set(categories)]
    roots = [root] if isinstance(root, str) else list(root)
    paths = [p for r in roots for p in account_roots(spark, r, wanted)]
    reader = spark.read.option("recursiveFileLookup", "true")
    if not paths:
        nowhere = F.struct(F.lit(None).cast("string").alias("file_path")).alias("_metadata")
        return line_records(spark.createDataFrame([], "value string").select("value", nowhere))
    # List every account tree in its own task, however few there are.
    # The listing leaves out where blocks are stored: the driver gets it for every
    # file, and it helps little to read small ones.
    with (
        session_conf(spark, "spark.sql.sources.parallelPartitionDiscovery.threshold", "1"),
        session_conf(spark, "spark.sql.sources.ignoreDataLocality", "true"),
    ):
        if infer is not False:
            found = tag_lines(reader.json(paths, schema=None if infer is True else infer, **INFERRED_JSON))
        else:
            found = line_records(reader.text(paths).select("value", "_metadata"))
    return found.where(F.col("category").isin(*wanted))


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """The text lines (``value``) of all log files of a share, as they are."""
    paths = account_roots(spark, root, CATEGORIES)
    if not paths:
        return spark.createDataFrame([], "value string")
    with (
        session_conf(spark, "spark.sql.sources.parallelPartitionDiscovery.threshold", "1"),
        session_conf(spark, "spark.sql.sources.ignoreDataLocality", "true"),
    ):
        return spark.read.option("recursiveFileLookup", "true").text(paths)


def infer_types(spark: SparkSession, lines_path: str) -> T.StructType:
    """The field types of an inferred scan over the log lines in the text files at ``lines_path``."""
    return spark.read.json(lines_path, **INFERRED_JSON).schema


def line_records(lines: DataFrame) -> DataFrame:
    """The records of text lines (``value``, ``_metadata``), with ``category`` and ``source_file``.

    A blank line gives no row and an array of objects one row each. Any other
    line that is not exactly one JSON object (cut off, followed by more text, a
    number) gives one row of NULL fields. A value of the wrong type is NULL and
    leaves the other fields of its line alone.
    """
    line, path = F.regexp_replace("value", "^\ufeff", ""), F.col("_metadata.file_path")
    is_array = line.rlike(r"^\s*\[")
    array = F.when(is_array, line).otherwise(F.concat(F.lit("["), line, F.lit("]")))
    whole = F.concat(F.lit('{"records":'), array, F.lit(f',"{COMPLETE}":1}}'))
    parsed = lines.where(line.rlike(r"[^\s\p{Z}]")).select(
        F.from_json(whole, PARSED_LINE, STRICT_JSON).alias("line"), is_array.alias("is_array"), layout_category(path).alias("category"), path.alias("source_file")
    )
    records = F.col("line.records")
    usable = F.col("line")[COMPLETE].isNotNull() & F.forall(records, lambda r: r.isNotNull()) & (F.col("is_array") | (F.size(records) == 1))
    found = F.when(usable, records).otherwise(F.array(F.lit(None).cast(RAW_RECORD)))
    return parsed.select(F.explode(found).alias("record"), "category", "source_file").select("record.*", "category", "source_file")


def tag_lines(raw: DataFrame) -> DataFrame:
    """Blank unreadable lines of an inferred scan and add ``category`` and ``source_file``.

    The reader keeps the fields it parsed before a syntax error (a truncated
    object yields its first fields). A line that is not valid JSON carries no
    record, so all its fields become NULL. A line that is valid JSON but has a
    value of the wrong type (an integer field holding text) keeps its other
    fields. Only bad lines carry their text, so the check costs little.
    """
    path = F.col("_metadata.file_path")
    if "category" in raw.columns:
        # An inferred schema can carry the record's own category field; the
        # category of a line is the one its folder names.
        raw = raw.withColumnRenamed("category", "recordCategory")
    fields = [c for c in raw.columns if c not in ("_metadata", CORRUPT)]
    if CORRUPT in raw.columns:
        unreadable = F.col(CORRUPT).isNotNull() & F.try_parse_json(F.col(CORRUPT)).isNull()
        cols = [F.when(~unreadable, F.col(c)).alias(c) for c in fields]
    else:
        cols = [F.col(c) for c in fields]
    return raw.select(*cols, layout_category(path).alias("category"), path.alias("source_file"))
