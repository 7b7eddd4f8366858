"""Small stored summaries per account and hour that answer any time range without the requests.

Each summary holds exact counts and two sketches that can be merged: one of the
client addresses, one of the durations. New requests change only the summaries
of their own hours, so late ones cost as little as recent ones.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators.view import count_if, n_rows, requests_view
from accesslens.session import scratch_dir

CALLER_BITS = 12  # 4096 cells: about 2% error, exact for small sets
DURATION_K = 800  # about half a percent of the ranks

HOUR = "hour_start"


def hourly_summaries(records: DataFrame) -> DataFrame:
    """One summary per account and hour (UTC); requests without a time are left out."""
    view = requests_view(records).where("ts is not null").withColumn(HOUR, F.date_trunc("hour", "ts"))
    return view.groupBy("account", HOUR).agg(
        n_rows().alias("requests"),
        count_if(F.col("error")).alias("errors"),
        F.hll_sketch_agg("address", F.lit(CALLER_BITS)).alias("callers"),
        F.kll_sketch_agg_bigint("durationMs", F.lit(DURATION_K)).alias("durations"),
    )


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        F.hll_union_agg("callers").alias("callers"),
        F.kll_merge_agg_bigint("durations", F.lit(DURATION_K)).alias("durations"),
    )


def _write(summaries: DataFrame, path: str) -> None:
    """Replace the hours that occur in ``summaries``, one folder each, and leave all others."""
    rows = summaries.withColumn("hour", F.date_format(HOUR, "yyyy-MM-dd-HH"))
    rows.repartition("hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(path)


def update_summaries(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Add ``records`` to the summaries stored at ``path``; the first call creates them.

    Every request must be given once. Only hours that receive requests are read
    and written again.
    """
    new = hourly_summaries(records)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        staged = f"{scratch_dir(spark)}/summaries-{uuid.uuid4().hex}"
        new.write.parquet(staged)
        new = spark.read.parquet(staged)
        # One row per hour of new requests: a bounded broadcast that prunes the stored folders.
        hours = new.select(F.date_format(HOUR, "yyyy-MM-dd-HH").alias("hour")).distinct()
        old = stored_summaries(spark, path).join(F.broadcast(hours), "hour", "left_semi").select(new.columns)
        # What is replaced must not be read while it is written.
        _merged(old.unionByName(new), "account", HOUR).write.parquet(f"{staged}-merged")
        new = spark.read.parquet(f"{staged}-merged")
    _write(new, path)


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    columns = f"account string, {HOUR} timestamp, requests long, errors long, callers binary, durations binary, hour string"
    return spark.read.schema(columns).parquet(path)


def traffic_between(summaries: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Requests, errors, callers and duration percentiles per account from ``start`` to before ``end`` (whole hours, UTC)."""
    inside = (F.col("hour") >= f"{start:%Y-%m-%d-%H}") & (F.col("hour") < f"{end:%Y-%m-%d-%H}")
    quantile = lambda p: F.when(F.kll_sketch_get_n_bigint("durations") > 0, F.kll_sketch_get_quantile_bigint("durations", F.lit(p)))
    return _merged(summaries.where(inside), "account").select(
        "account", "requests", "errors", F.hll_sketch_estimate("callers").alias("callers_estimate"), quantile(0.5).alias("p50"), quantile(0.99).alias("p99")
    )
