"""How objects are used over time: repeated reads, bytes covered by reads, and lifetimes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions import range_end, range_start, uri_path
from accesslens.operators.view import REQUESTS_VIEW_SQL, count_if, n_rows, requests_view, sum_or_zero

# Operations that return an object's bytes, and the codes of those that did.
DATA_READS = ("ReadFile", "GetBlob")
READ_CODES = (200, 206)

# Requests of one object are matched within stretches of this many microseconds.
STRETCH = 3_600_000_000


def _data_read() -> Column:
    return (F.col("folder") == "read") & F.col("operationName").isin(*DATA_READS) & F.col("code").isin(*READ_CODES)


def latest_before(rows: DataFrame, keys: list[str], marked: Column, name: str, inclusive: bool) -> DataFrame:
    """Add ``name``: the latest time ``t`` of a ``marked`` row with the same ``keys``, before (or at) each row's own.

    Each stretch of time is searched on its own, and what earlier stretches hold
    is carried over as one row a stretch. The requests of a busy object are thus
    spread over many tasks. The keys must not be NULL.
    """
    at = F.when(marked, F.col("t"))
    near = Window.partitionBy(*keys, "stretch").orderBy("t").rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    earlier = Window.partitionBy(*keys).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*keys, "stretch").agg(F.max(at).alias("latest")).withColumn("carried", F.max("latest").over(earlier)).drop("latest")
    return rows.withColumn(name, F.max(at).over(near)).join(carried, [*keys, "stretch"]).withColumn(name, F.greatest(name, "carried")).drop("carried")


def avoidable_rereads(records: DataFrame) -> DataFrame:
    """Reads and bytes per account that clients could save by keeping what they already fetched.

    A read is avoidable if the same address read the same range of the object
    before and nobody sent a write or delete for the object since. Lines
    delivered twice count once.
    """
    view = requests_view(records.distinct()).withColumn("path", uri_path("uri")).where("ts is not null and path is not null")
    changes = F.col("folder").isin("write", "delete")
    read = _data_read() & F.col("address").isNotNull()
    view = view.where(read | changes).select(
        "account",
        "path",
        F.unix_micros("ts").alias("t"),
        changes.alias("changes"),
        F.coalesce("address", F.lit("")).alias("address"),
        F.coalesce(F.concat(F.lit("="), "properties.downloadRange"), F.lit("")).alias("part"),
        F.col("properties.responseBodySize").alias("size"),
    )
    view = view.withColumn("stretch", F.floor(F.col("t") / STRETCH))
    seen = latest_before(view, ["account", "path"], F.col("changes"), "changed", inclusive=True).where("not changes")
    seen = latest_before(seen, ["account", "path", "address", "part"], F.lit(True), "fetched", inclusive=False)
    avoidable = F.col("fetched").isNotNull() & (F.col("changed").isNull() | (F.col("changed") < F.col("fetched")))
    return seen.groupBy("account").agg(
        n_rows().alias("reads"), count_if(avoidable).alias("avoidable_reads"), sum_or_zero(F.col("size")).alias("bytes"), sum_or_zero(F.col("size"), avoidable).alias("avoidable_bytes")
    )


def object_read_coverage(records: DataFrame) -> DataFrame:
    """How much of each object was ever read, in how many pieces, and how often the same bytes.

    A read covers the byte range it asked for, or the whole response where it
    asked for none. The ends of all ranges are swept in order; equal ends are
    added up first, so a busy object costs one row for each different end.
    """
    asked, size = F.col("properties.downloadRange"), F.col("properties.responseBodySize")
    begin = F.when(asked.isNull(), F.lit(0).cast("long")).otherwise(range_start(asked).try_cast("long"))
    end = F.when(asked.isNull(), size - 1).otherwise(range_end(asked).try_cast("long"))
    view = requests_view(records.where(F.col("operationName").isin(*DATA_READS)).distinct()).where(_data_read())
    ranges = view.select("account", uri_path("uri").alias("object"), begin.alias("begin"), end.alias("end")).where("object is not null and end >= begin")
    # The end after the last byte may lie beyond 64 bits.
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    ends = ranges.select(
        "account", "object", F.explode(F.array(F.struct(exact("begin").alias("at"), F.lit(1).alias("step")), F.struct((exact("end") + 1).cast("decimal(20,0)").alias("at"), F.lit(-1).alias("step")))).alias("e")
    )
    ends = ends.groupBy("account", "object", "e.at").agg(F.sum("e.step").alias("step"), count_if(F.col("e.step") == 1).alias("begun"))
    order = Window.partitionBy("account", "object").orderBy("at")
    swept = ends.select("*", F.sum("step").over(order).alias("depth"), (F.lead("at").over(order) - F.col("at")).alias("length"))
    swept = swept.withColumn("opens", (F.col("depth") > 0) & (F.col("depth") == F.col("step")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,0)")
    return swept.groupBy("account", "object").agg(
        F.sum("begun").alias("reads"),
        total(F.col("length") * F.col("depth")).alias("bytes_read"),
        total(F.when(F.col("depth") > 0, F.col("length"))).alias("bytes_covered"),
        count_if(F.col("opens")).alias("pieces"),
        F.max("depth").alias("max_reads"),
    )


CREATES = ("CreateFile", "PutBlob", "PutBlockList")
DELETES = ("DeleteFile", "DeleteBlob")


def object_lifetimes(records: DataFrame) -> DataFrame:
    """Survival of each account's objects by age in whole days (Kaplan-Meier estimate).

    A successful create starts a life unless one is open, and a successful delete
    ends it. Objects still alive at the end of the logs count as at risk up to
    their age, but not as ended.
    """
    view = requests_view(records).where("ts is not null")
    latest = view.agg(F.unix_micros(F.max("ts"))).scalar()
    creates = F.col("operationName").isin(*CREATES)
    events = view.where((creates | F.col("operationName").isin(*DELETES)) & F.col("code").between(200, 299))
    events = events.select("account", uri_path("uri").alias("object"), F.unix_micros("ts").alias("t"), (~creates).alias("deletes")).where("object is not null").distinct()
    order = Window.partitionBy("account", "object").orderBy("t", "deletes")
    # Of creates in a row the first counts, and of deletes in a row the first.
    changes = events.withColumn("before", F.lag("deletes", 1, True).over(order)).where("before <> deletes")
    lives = changes.withColumn("end", F.lead("t").over(order)).where("not deletes")
    age = F.floor((F.coalesce("end", latest) - F.col("t")) / 86_400_000_000)
    ages = lives.groupBy("account", age.alias("age_days")).agg(F.count("end").alias("ended"), n_rows().alias("lives"))
    older, younger = Window.partitionBy("account").orderBy(F.desc("age_days")), Window.partitionBy("account").orderBy("age_days")
    ages = ages.withColumn("at_risk", F.sum("lives").over(older)).where("ended > 0")
    return ages.select("account", "age_days", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(younger).alias("survival"))


# Reference SQL (DuckDB).
_OBJECT_PATH_SQL = r"nullif(regexp_extract(uri, '^[^/?]*://[^/?]*/([^?]*)', 1), '')"

AVOIDABLE_REREADS_SQL = ("WITH " + REQUESTS_VIEW_SQL.replace("FROM access_records", "FROM (SELECT DISTINCT * FROM access_records)") + """,
v AS (SELECT account, folder, address, ts, properties.downloadRange AS part, properties.responseBodySize AS size, {path} AS path,
             folder = 'read' AND operationName IN ('ReadFile', 'GetBlob') AND code IN (200, 206) AND address IS NOT NULL AS reads
      FROM r WHERE ts IS NOT NULL AND {path} IS NOT NULL),
w AS (SELECT *, max(CASE WHEN folder IN ('write', 'delete') THEN ts END) OVER (PARTITION BY account, path ORDER BY ts) AS changed,
             max(CASE WHEN reads THEN ts END) OVER (PARTITION BY account, path, reads, address, part ORDER BY ts
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS fetched FROM v),
x AS (SELECT *, fetched IS NOT NULL AND (changed IS NULL OR changed < fetched) AS avoidable FROM w WHERE reads)
SELECT account, count(*) AS reads, count(*) FILTER (WHERE avoidable) AS avoidable_reads,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes, CAST(coalesce(sum(size) FILTER (WHERE avoidable), 0) AS BIGINT) AS avoidable_bytes
FROM x GROUP BY account""").replace("{path}", _OBJECT_PATH_SQL)
