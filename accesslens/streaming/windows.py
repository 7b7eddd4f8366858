"""Live per-account request counts in five-minute windows, and error alerts.

The windowed aggregation keeps its state in the checkpoint, so a restarted
query continues the counts. No watermark is set because records may arrive in
any order and none may be dropped for lateness; state therefore holds one
entry per (account, window) seen (for a deployment, a watermark wider than
the largest expected lateness bounds it).

Each micro-batch writes the windows it updated into its own ``batch=<id>``
folder, overwriting it, so a replayed batch replaces its earlier attempt. The
current value of a window is its row from the highest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.functions import is_error, path_account, status_code
from accesslens.functions.times import event_time
from accesslens.operators.view import count_if

WINDOW = "5 minutes"

# Alert thresholds: error share of a window and requests it needs first.
ALERT_RATE = 0.2
ALERT_MIN_REQUESTS = 20


def windowed_request_counts(stream: DataFrame, window: str = WINDOW) -> DataFrame:
    """Requests, errors and requests with a valid status per account and
    window of request time (rows without a time are ignored)."""
    rows = stream.select(
        event_time("time").alias("ts"),
        path_account("blob_path").alias("account"),
        status_code("statusCode").alias("code"),
        is_error("statusCode").alias("error"),
    ).where(F.col("ts").isNotNull())
    return rows.groupBy("account", F.window("ts", window).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        count_if(F.col("error")).alias("errors"),
        count_if(F.col("code").isNotNull()).alias("valid_requests"),
    ).select(
        "account",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "requests",
        "errors",
        "valid_requests",
    )


ALERT_SCHEMA = "account string, window_start timestamp, requests long, errors long, error_rate double"


def sent_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts sent so far, each once, with the counts that raised it and its ``batch``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(alerts_path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], f"{ALERT_SCHEMA}, batch long")
    return spark.read.schema(f"{ALERT_SCHEMA}, batch long").parquet(alerts_path)


def _upsert_batch(output_path: str, alerts_path: str | None = None, rate: float = ALERT_RATE, min_requests: int = ALERT_MIN_REQUESTS):
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{output_path.rstrip('/')}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        if alerts_path:
            # What earlier batches sent is not sent again. A replayed batch looks at
            # the same earlier ones and replaces its own first attempt.
            spark = batch.sparkSession
            earlier = sent_alerts(spark, alerts_path).where(F.col("batch") < batch_id)
            found = error_alerts(spark.read.schema(batch.schema).parquet(folder), rate, min_requests)
            new = found.join(earlier, ["account", "window_start"], "left_anti")
            new.write.mode("overwrite").parquet(f"{alerts_path.rstrip('/')}/batch={batch_id}")

    return write


# State store for the windowed counts: RocksDB keeps large state off the JVM
# heap and checkpoints it incrementally.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_window_stream(
    spark: SparkSession,
    source: DataFrame,
    output_path: str,
    checkpoint: str,
    window: str = WINDOW,
    available_now: bool = True,
    processing_time: str | None = None,
    state_store: str | None = ROCKSDB_STATE_STORE,
    alerts_path: str | None = None,
    alert_rate: float = ALERT_RATE,
    alert_min_requests: int = ALERT_MIN_REQUESTS,
) -> StreamingQuery:
    """Start (or resume) the windowed counts of a streaming record frame.

    With ``alerts_path`` every window is written there once, in the batch in
    which its error share first reaches ``alert_rate`` (see ``sent_alerts``).

    The state store provider is fixed by a query's first run (a restart
    keeps the one in its checkpoint); ``state_store=None`` leaves the
    session's choice.
    """
    if state_store:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", state_store)
    writer = (
        windowed_request_counts(source, window)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_batch(output_path, alerts_path, alert_rate, alert_min_requests))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_results(spark: SparkSession, output_path: str) -> DataFrame:
    """Current value of every window: its row from the latest batch."""
    updates = spark.read.parquet(output_path)
    latest = F.max_by(F.struct("window_end", "requests", "errors", "valid_requests"), "batch")
    return updates.groupBy("account", "window_start").agg(latest.alias("r")).select(
        "account", "window_start", "r.window_end", "r.requests", "r.errors", "r.valid_requests"
    )


def error_alerts(current: DataFrame, rate: float = ALERT_RATE, min_requests: int = ALERT_MIN_REQUESTS) -> DataFrame:
    """Windows whose error share among requests with a valid status reaches
    ``rate`` with at least ``min_requests`` such requests; one row each."""
    share = F.try_divide(F.col("errors"), F.col("valid_requests"))
    return current.where((F.col("valid_requests") >= min_requests) & (share >= rate)).select(
        "account",
        "window_start",
        F.col("valid_requests").alias("requests"),
        "errors",
        share.alias("error_rate"),
    )
