"""Objects: read sizes and ranges, hot and cold objects, versions, and a
storage tier suggestion per object."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions import range_end, range_start
from accesslens.operators.latency import nearest_rank
from accesslens.operators.view import REQUESTS_VIEW_SQL, count_if, end_of_data, n_rows, requests_view, sum_or_zero


# Length of a full-block ranged read (4 MiB), the usual SDK download chunk.
FULL_BLOCK_BYTES = 4194304

# Reads below this many bytes count as small.
SMALL_READ_BYTES = 65536


def _reads(records: DataFrame) -> DataFrame:
    return requests_view(records).where(F.col("folder") == "read")


def power_of_two_floor(size) -> F.Column:
    """Largest power of two not above ``size`` (0 for 0), exact for bigint:
    the bit length of the value gives the exponent."""
    bits = F.length(F.bin(size))
    one = F.lit(1).cast("bigint")
    return F.when(size == 0, F.lit(0).cast("bigint")).otherwise(F.call_function("shiftleft", one, bits - 1))


def read_size_histogram(records: DataFrame) -> DataFrame:
    """Read responses per operation in power-of-two size buckets."""
    size = F.col("properties.responseBodySize")
    v = _reads(records).where(size.isNotNull() & (size >= 0))
    return v.groupBy("operationName", power_of_two_floor(size).alias("bucket_low")).agg(
        n_rows().alias("requests"), F.sum(size).alias("bytes")
    )


def bytes_transferred_by_account(records: DataFrame) -> DataFrame:
    """Bytes read (read responses) and written (write requests) per account
    and endpoint kind."""
    v = requests_view(records)
    folder = F.col("folder")
    return v.groupBy("account", F.col("properties.serviceType").alias("endpoint")).agg(
        n_rows().alias("requests"),
        sum_or_zero(F.col("properties.responseBodySize"), folder == "read").alias("bytes_read"),
        sum_or_zero(F.col("properties.requestBodySize"), folder == "write").alias("bytes_written"),
    )


def range_read_sizes(records: DataFrame) -> DataFrame:
    """Ranged reads per account: how many, how many unparseable, their mean
    length and how many are exactly one 4 MiB block."""
    dr = F.col("properties.downloadRange")
    s_txt, e_txt = range_start(dr), range_end(dr)
    matched = dr.isNotNull() & (s_txt != "")
    s_long, e_long = s_txt.try_cast("bigint"), e_txt.try_cast("bigint")
    fits = matched & s_long.isNotNull() & e_long.isNotNull() & (e_long >= s_long)
    length = (e_long - s_long).cast("double") + 1
    # Exact length of any match, NULL (not an error) beyond 38 digits.
    exact_len = F.try_add(F.try_subtract(e_txt.try_cast("decimal(38,0)"), s_txt.try_cast("decimal(38,0)")), F.lit(1))
    v = _reads(records)
    return v.groupBy("account").agg(
        n_rows().alias("reads"),
        count_if(matched).alias("ranged"),
        count_if(dr.isNotNull() & ~matched).alias("unmatched"),
        F.avg(F.when(fits, length)).alias("avg_range_bytes"),
        count_if(matched & (exact_len == FULL_BLOCK_BYTES)).alias("full_4mib"),
    )


def small_read_share_by_account(records: DataFrame, threshold: int = SMALL_READ_BYTES) -> DataFrame:
    """Share of small data reads (ReadFile/GetBlob) per account and the
    nearest-rank median read size."""
    size = F.col("properties.responseBodySize")
    v = _reads(records).where(F.col("operationName").isin("ReadFile", "GetBlob") & size.isNotNull())
    return (
        v.select("account", size.alias("size"))
        .groupBy("account")
        .agg(n_rows().alias("reads"), count_if(F.col("size") < threshold).alias("small_reads"), nearest_rank("size", 0.5).alias("median_size"))
        .select("account", "reads", "small_reads", (F.col("small_reads") / F.col("reads")).alias("small_share"), "median_size")
    )


def top_objects_by_reads(records: DataFrame, k: int = 10) -> DataFrame:
    """Each account's k most-read objects (ties by object)."""
    v = _reads(records).where(F.col("uri").isNotNull())
    per = v.groupBy("account", "object").agg(
        n_rows().alias("reads"), F.sum("properties.responseBodySize").alias("bytes")
    )
    rank = F.row_number().over(Window.partitionBy("account").orderBy(F.desc("reads"), "object"))
    return per.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select(
        "account", "rank", "object", "reads", "bytes"
    )


def approx_top_objects(records: DataFrame, phi: float = 0.001) -> DataFrame:
    """Objects with at least ``phi`` of all reads. Counts are exact: the
    per-object aggregation is combined map-side and spills when large, and
    the total is a scalar subquery, so nothing is collected. Exact counts
    satisfy any stated count error."""
    v = _reads(records).where(F.col("uri").isNotNull())
    per = v.groupBy("object").agg(n_rows().alias("reads_estimate"))
    total = v.agg(n_rows()).scalar()
    return per.where(F.col("reads_estimate") >= F.lit(phi) * total)


# Objects not read in this many final days of the logs are cold.
COLD_DAYS = 7


def cold_objects(records: DataFrame, days: int = COLD_DAYS) -> DataFrame:
    """Objects whose last read is missing or older than ``days`` before the
    latest request time in the logs."""
    v = requests_view(records).where(F.col("ts").isNotNull() & F.col("uri").isNotNull())
    latest = v.agg(F.max("ts")).scalar()
    folder = F.col("folder")
    per = v.groupBy("object").agg(
        F.max(F.when(folder == "read", F.col("ts"))).alias("last_read"),
        F.max(F.when(folder == "write", F.col("ts"))).alias("last_write"),
        count_if(folder == "read").alias("reads"),
        count_if(folder == "write").alias("writes"),
    )
    cutoff = latest - F.expr(f"make_dt_interval({int(days)})")
    return per.where(F.col("last_read").isNull() | (F.col("last_read") < cutoff))


def etag_version(etag) -> F.Column:
    """Etag without surrounding double quotes, upper-cased."""
    return F.upper(F.regexp_replace(etag, r'^"+|"+$', ""))


def object_version_churn(records: DataFrame) -> DataFrame:
    """Distinct versions (etags) clients saw per object."""
    v = requests_view(records).where(F.col("uri").isNotNull()).withColumn("etag_norm", etag_version(F.col("properties.etag")))
    v = v.where(F.col("etag_norm").isNotNull())
    return v.groupBy("object").agg(
        F.countDistinct("etag_norm").alias("versions"),
        n_rows().alias("rows"),
        count_if(F.col("folder") == "write").alias("writes"),
    )


# Tier rules: an object read at least HOT_READS_PER_WEEK times in the last
# week of the logs is hot; one read within the last COOL_DAYS days is cool;
# anything else (never read, or only earlier) is a candidate for archive.
HOT_READS_PER_WEEK = 10
COOL_DAYS = 14


def access_tier_advice(records: DataFrame, hot_reads: int = HOT_READS_PER_WEEK, cool_days: int = COOL_DAYS) -> DataFrame:
    """A storage tier per object from how often it is read and how recently it was read or written.

    An object is idle since its last read or write; a fresh object that nobody
    has read yet is not archived. Times count back from the end of the data.
    """
    v = requests_view(records).where(F.col("ts").isNotNull() & F.col("uri").isNotNull())
    latest = end_of_data(v)
    folder = F.col("folder")
    week_ago = latest - F.expr("make_dt_interval(7)")
    per = v.groupBy("account", "object").agg(
        count_if(folder == "read").alias("reads"),
        count_if((folder == "read") & (F.col("ts") >= week_ago)).alias("reads_last_week"),
        count_if(folder == "write").alias("writes"),
        F.max(F.when(folder == "read", F.col("ts"))).alias("last_read"),
        F.max(F.when(folder == "write", F.col("ts"))).alias("last_write"),
        sum_or_zero(F.col("properties.responseBodySize"), folder == "read").alias("bytes_read"),
    )
    last_use = F.greatest("last_read", "last_write")
    idle_days = F.greatest(F.floor((F.unix_seconds(latest) - F.unix_seconds(last_use)) / 86400), F.lit(0)).cast("int")
    idle_days = F.when(last_use.isNotNull(), idle_days)
    tier = (
        F.when(F.col("reads_last_week") >= hot_reads, F.lit("hot"))
        .when(idle_days <= cool_days, F.lit("cool"))
        .otherwise(F.lit("archive"))
    )
    return per.select("account", "object", "reads", "reads_last_week", "writes", "bytes_read", "last_read", "last_write", idle_days.alias("idle_days"), tier.alias("tier"))


# Reference SQL (DuckDB) of the object queries.
READ_SIZE_HISTOGRAM_SQL = "WITH " + REQUESTS_VIEW_SQL + """
SELECT operationName,
       CASE WHEN properties.responseBodySize = 0 THEN CAST(0 AS BIGINT)
            ELSE CAST(1 AS BIGINT) << (length(bin(properties.responseBodySize)) - 1) END AS bucket_low,
       count(*) AS requests, CAST(sum(properties.responseBodySize) AS BIGINT) AS bytes
FROM r WHERE folder = 'read' AND properties.responseBodySize >= 0 GROUP BY ALL"""

BYTES_TRANSFERRED_BY_ACCOUNT_SQL = "WITH " + REQUESTS_VIEW_SQL + """
SELECT account, properties.serviceType AS endpoint, count(*) AS requests,
       CAST(coalesce(sum(properties.responseBodySize) FILTER (WHERE folder = 'read'), 0) AS BIGINT) AS bytes_read,
       CAST(coalesce(sum(properties.requestBodySize) FILTER (WHERE folder = 'write'), 0) AS BIGINT) AS bytes_written
FROM r GROUP BY ALL"""

RANGE_READ_SIZES_SQL = "WITH " + REQUESTS_VIEW_SQL + r""",
x AS (SELECT account, properties.downloadRange AS dr,
             regexp_extract(properties.downloadRange, 'bytes=(\d+)-(\d+)', 1) AS s,
             regexp_extract(properties.downloadRange, 'bytes=(\d+)-(\d+)', 2) AS e
      FROM r WHERE folder = 'read'),
y AS (SELECT *, dr IS NOT NULL AND s <> '' AS matched, TRY_CAST(s AS BIGINT) AS sl, TRY_CAST(e AS BIGINT) AS el FROM x)
SELECT account, count(*) AS reads, count(*) FILTER (WHERE matched) AS ranged,
       count(*) FILTER (WHERE dr IS NOT NULL AND NOT matched) AS unmatched,
       avg(CAST(el - sl AS DOUBLE) + 1) FILTER (WHERE matched AND sl IS NOT NULL AND el IS NOT NULL AND el >= sl) AS avg_range_bytes,
       count(*) FILTER (WHERE matched AND TRY_CAST(e AS DECIMAL(38, 0)) - TRY_CAST(s AS DECIMAL(38, 0)) + 1 = 4194304) AS full_4mib
FROM y GROUP BY account"""

SMALL_READ_SHARE_BY_ACCOUNT_SQL = "WITH " + REQUESTS_VIEW_SQL + """,
x AS (SELECT account, properties.responseBodySize AS size FROM r
      WHERE folder = 'read' AND operationName IN ('ReadFile', 'GetBlob') AND properties.responseBodySize IS NOT NULL)
SELECT account, count(*) AS reads, count(*) FILTER (WHERE size < 65536) AS small_reads,
       (count(*) FILTER (WHERE size < 65536)) / count(*) AS small_share,
       list_sort(list(size))[CAST(greatest(ceil(0.5 * count(*)), 1) AS BIGINT)] AS median_size
FROM x GROUP BY account"""

TOP_OBJECTS_BY_READS_SQL = "WITH " + REQUESTS_VIEW_SQL + """,
a AS (SELECT account, object, count(*) AS reads, CAST(sum(properties.responseBodySize) AS BIGINT) AS bytes
      FROM r WHERE folder = 'read' AND uri IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY reads DESC, object) AS rank FROM a)
SELECT account, CAST(rank AS INTEGER) AS rank, object, reads, bytes FROM k WHERE rank <= 10"""

APPROX_TOP_OBJECTS_SQL = "WITH " + REQUESTS_VIEW_SQL + """
SELECT object, count(*) AS reads_estimate FROM r WHERE folder = 'read' AND uri IS NOT NULL GROUP BY object
HAVING count(*) >= 0.001 * (SELECT count(*) FROM r WHERE folder = 'read' AND uri IS NOT NULL)"""

COLD_OBJECTS_SQL = "WITH " + REQUESTS_VIEW_SQL + """,
v AS (SELECT * FROM r WHERE ts IS NOT NULL AND uri IS NOT NULL),
o AS (SELECT object, max(ts) FILTER (WHERE folder = 'read') AS last_read, max(ts) FILTER (WHERE folder = 'write') AS last_write,
             count(*) FILTER (WHERE folder = 'read') AS reads, count(*) FILTER (WHERE folder = 'write') AS writes
      FROM v GROUP BY object)
SELECT * FROM o WHERE last_read IS NULL OR last_read < (SELECT max(ts) FROM v) - INTERVAL 7 DAY"""

OBJECT_VERSION_CHURN_SQL = "WITH " + REQUESTS_VIEW_SQL + """,
v AS (SELECT *, upper(regexp_replace(properties.etag, '^"+|"+$', '', 'g')) AS etag_norm FROM r WHERE uri IS NOT NULL)
SELECT object, count(DISTINCT etag_norm) AS versions, count(*) AS "rows", count(*) FILTER (WHERE folder = 'write') AS writes
FROM v WHERE etag_norm IS NOT NULL GROUP BY object"""


# Write operations that carry data in their request body.
DATA_WRITE_OPERATIONS = ("AppendFile", "PutBlock", "PutBlob", "FlushFile")


def small_write_share_by_account(records: DataFrame, threshold: int = SMALL_READ_BYTES) -> DataFrame:
    """Share of small data writes per account: append, block and blob uploads
    whose request body is below ``threshold`` bytes, with the nearest-rank
    median write size. Many small appends mean many billed transactions and
    small files downstream, so batching writes is the usual advice."""
    size = F.col("properties.requestBodySize")
    v = requests_view(records).where(
        (F.col("folder") == "write") & F.col("operationName").isin(*DATA_WRITE_OPERATIONS) & size.isNotNull()
    )
    return (
        v.select("account", size.alias("size"))
        .groupBy("account")
        .agg(n_rows().alias("writes"), count_if(F.col("size") < threshold).alias("small_writes"), nearest_rank("size", 0.5).alias("median_size"))
        .select("account", "writes", "small_writes", (F.col("small_writes") / F.col("writes")).alias("small_share"), "median_size")
    )


SMALL_WRITE_SHARE_BY_ACCOUNT_SQL = "WITH " + REQUESTS_VIEW_SQL + """,
x AS (SELECT account, properties.requestBodySize AS size FROM r
      WHERE folder = 'write' AND operationName IN ('AppendFile', 'PutBlock', 'PutBlob', 'FlushFile')
        AND properties.requestBodySize IS NOT NULL)
SELECT account, count(*) AS writes, count(*) FILTER (WHERE size < 65536) AS small_writes,
       (count(*) FILTER (WHERE size < 65536)) / count(*) AS small_share,
       list_sort(list(size))[CAST(greatest(ceil(0.5 * count(*)), 1) AS BIGINT)] AS median_size
FROM x GROUP BY account"""


def object_hot_prefixes(records: DataFrame) -> DataFrame:
    """Per account and object directory (the object up to and including its
    last '/'), all timed requests and the busiest second (earliest on ties)
    with its requests. Storage services limit request rates per path prefix,
    so a directory whose peak second is high needs its keys spread out.
    Counts are aggregated per second first; the peak is a ``min_by`` over
    (-count, second)."""
    v = requests_view(records).where(F.col("ts").isNotNull() & F.col("uri").isNotNull())
    prefix = F.regexp_extract(F.col("object"), r"^(.*/)", 1)
    per_second = v.groupBy("account", prefix.alias("prefix"), F.date_trunc("second", "ts").alias("sec")).agg(
        n_rows().alias("n")
    )
    return per_second.groupBy("account", "prefix").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.min_by(F.struct("sec", "n"), F.struct(-F.col("n"), F.col("sec"))).alias("p"),
    ).select("account", "prefix", "requests", F.col("p.sec").alias("peak_second"), F.col("p.n").alias("peak_second_requests"))


OBJECT_HOT_PREFIXES_SQL = "WITH " + REQUESTS_VIEW_SQL + """,
s AS (SELECT account, regexp_extract(object, '^(.*/)', 1) AS prefix, date_trunc('second', ts) AS sec, count(*) AS n
      FROM r WHERE ts IS NOT NULL AND uri IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY account, prefix ORDER BY n DESC, sec) AS rn,
             sum(n) OVER (PARTITION BY account, prefix) AS total FROM s)
SELECT account, prefix, CAST(total AS BIGINT) AS requests, sec AS peak_second, n AS peak_second_requests
FROM k WHERE rn = 1"""
