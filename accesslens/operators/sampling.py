"""Stratified random sample of requests per operation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12


def sample_requests_by_operation(records: DataFrame, fraction: float = 0.01, minimum: int = 5, seed: int = 42) -> DataFrame:
    """A sample of each operation's rows: ``fraction`` of them, but at least
    ``minimum`` (or all).

    Every row gets a key, a hash of its contents and the seed, and the rows with
    the smallest keys are taken. Row counts per bucket of keys show which
    buckets are taken whole; only the last one is sorted. The same seed gives
    the same rows, however the files are split.
    """
    columns = ["container", "blob_path", "time", "correlationId", "operationName"]
    key = F.xxhash64(*records.columns, F.lit(seed))
    keyed = records.select(*columns, key.alias("_key"), F.shiftrightunsigned(key, 64 - BUCKET_BITS).alias("_bucket"))
    counts = keyed.groupBy(F.col("operationName").alias("_op"), F.col("_bucket").alias("_b")).agg(F.count("*").alias("_rows"))
    stratum = Window.partitionBy("_op")
    earlier = stratum.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    n = F.sum("_rows").over(stratum)
    target = F.greatest(F.least(n, F.lit(minimum)), F.round(n * fraction)).cast("bigint")
    taken = counts.withColumn("_left", target - F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).where("_left > 0")
    held = keyed.join(taken, keyed["operationName"].eqNullSafe(taken["_op"]) & (F.col("_bucket") == F.col("_b")))
    whole = held.where("_rows <= _left").select(*columns)
    rank = F.row_number().over(Window.partitionBy("_op", "_b").orderBy("_key"))
    last = held.where("_rows > _left").withColumn("_rank", rank).where("_rank <= _left").select(*columns)
    return whole.unionByName(last)
