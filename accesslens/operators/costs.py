"""What requests and transferred bytes cost, from a table of rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import utc_day
from accesslens.operators.quality import dedupe_records
from accesslens.operators.view import REQUESTS_VIEW_SQL, count_if, requests_view, sum_or_zero

# Price of 10,000 transactions of each class, and of one GiB transferred.
DEFAULT_RATES = {"read": 0.004, "write": 0.05, "list": 0.05, "other": 0.004, "gib": 0.02}


def default_rates(spark: SparkSession) -> DataFrame:
    """The default rate table (item, price)."""
    return spark.createDataFrame(list(DEFAULT_RATES.items()), "item string, price double")


def checked_rates(rates: DataFrame) -> dict[str, float]:
    """Price per item; a table that lacks a rate or gives one twice is refused."""
    known = rates.where(F.col("item").isin(*DEFAULT_RATES))
    # At most one row per known item reaches the driver.
    found = {r["item"]: r for r in known.groupBy("item").agg(F.count("*").alias("n"), F.max("price").alias("price")).collect()}
    missing = [i for i in DEFAULT_RATES if i not in found or found[i]["price"] is None]
    repeated = [i for i in found if found[i]["n"] > 1]
    if missing or repeated:
        raise ValueError(f"rate table: missing {missing}, given more than once {repeated}")
    return {item: float(r["price"]) for item, r in found.items()}


def operation_cost_estimate(records: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    """Transactions by billing class, bytes and cost per account and UTC day.

    A line delivered twice is billed once. Requests without a readable time
    form a group of their own (NULL day).
    """
    price = checked_rates(default_rates(records.sparkSession) if rates is None else rates)
    v = requests_view(dedupe_records(records))
    folder = F.col("folder")
    billing = F.when(F.col("operationName").startswith("List"), "list").when(folder.isin("read", "write"), folder).otherwise("other")
    per_day = v.withColumn("class", billing).groupBy("account", utc_day("ts").alias("day")).agg(
        *(count_if(F.col("class") == c).alias(f"{c}s") for c in ("read", "write", "list", "other")),
        (
            sum_or_zero(F.col("properties.responseBodySize"), folder == "read")
            + sum_or_zero(F.col("properties.requestBodySize"), folder == "write")
        ).alias("bytes"),
    )
    transactions = sum(F.col(f"{c}s") / 10_000 * F.lit(price[c]) for c in ("read", "write", "list", "other"))
    return per_day.withColumn("cost", transactions + F.col("bytes") / (1 << 30) * F.lit(price["gib"]))


OPERATION_COST_ESTIMATE_SQL = "WITH " + REQUESTS_VIEW_SQL + """,
x AS (SELECT DISTINCT * FROM r),
c AS (SELECT *, CASE WHEN operationName LIKE 'List%' THEN 'list' WHEN folder IN ('read', 'write') THEN folder ELSE 'other' END AS class FROM x),
d AS (SELECT account, CAST(ts AS DATE) AS day, count(*) FILTER (WHERE class = 'read') AS reads, count(*) FILTER (WHERE class = 'write') AS writes,
             count(*) FILTER (WHERE class = 'list') AS lists, count(*) FILTER (WHERE class = 'other') AS others,
             CAST(coalesce(sum(properties.responseBodySize) FILTER (WHERE folder = 'read'), 0)
                + coalesce(sum(properties.requestBodySize) FILTER (WHERE folder = 'write'), 0) AS BIGINT) AS bytes
      FROM c GROUP BY ALL)
SELECT *, (reads * 0.004 + writes * 0.05 + lists * 0.05 + others * 0.004) / 10000.0 + bytes / 1073741824.0 * 0.02 AS cost FROM d"""
