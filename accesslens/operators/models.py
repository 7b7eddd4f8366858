"""Models over account traffic: k-means traffic profiles, a request failure
model and an hourly volume forecast."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.functions import hour_start
from accesslens.operators.view import end_of_data, count_if, n_rows, requests_view

FEATURES = ("read_share", "write_share", "delete_share", "error_share", "size")


def account_features(records: DataFrame) -> DataFrame:
    """Traffic profile per account: category shares, error share among
    requests with a valid status, and log10(1 + requests) / 7."""
    v = requests_view(records)
    folder = F.col("folder")
    agg = v.groupBy("account").agg(
        n_rows().alias("requests"),
        count_if(folder == "read").alias("r"),
        count_if(folder == "write").alias("w"),
        count_if(folder == "delete").alias("d"),
        count_if(F.col("error")).alias("e"),
        count_if(F.col("code").isNotNull()).alias("valid"),
    )
    return agg.select(
        "account",
        (F.col("r") / F.col("requests")).alias("read_share"),
        (F.col("w") / F.col("requests")).alias("write_share"),
        (F.col("d") / F.col("requests")).alias("delete_share"),
        F.when(F.col("valid") > 0, F.col("e") / F.col("valid")).otherwise(F.lit(0.0)).alias("error_share"),
        (F.log10(F.col("requests") + 1) / 7).alias("size"),
    )


def _sq_distance(centroid: list[float]) -> F.Column:
    return sum(((F.col(f) - F.lit(float(c))) ** 2 for f, c in zip(FEATURES, centroid)), F.lit(0.0))


def _assign(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    dist = F.array(*[_sq_distance(c) for c in centroids])
    # Nearest centroid, ties to the smaller index.
    best = F.array_min(F.transform(dist, lambda d, i: F.struct(d.alias("d"), i.alias("i"))))
    return points.withColumn("cluster", best["i"].cast("int")).withColumn("_d2", best["d"])


def kmeans_fixed_point(spark: SparkSession, points: DataFrame, k: int = 4, seed: int = 7, max_rounds: int = 1000) -> tuple[DataFrame, list[list[float]]]:
    """Lloyd iterations until the assignment no longer changes.

    Starts from Spark ML's k-means|| centres, then alternates assignment and
    mean updates (each a Spark job over the points; only k centroids reach
    the driver). An empty cluster is reseeded with the point farthest from
    its centroid. The result is a fixed point: every centroid is the mean of
    its members and every point is nearest to its own centroid; a run that
    does not get there within ``max_rounds`` fails instead of returning a
    partial result.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    from accesslens.session import scratch_dir

    scratch_dir(spark)
    pts = points.checkpoint(eager=True)
    n = pts.count()
    k_eff = min(k, n)
    if k_eff == 0:
        return pts.withColumn("cluster", F.lit(None).cast("int")).withColumn("_d2", F.lit(None).cast("double")), []
    profiles = [list(r) for r in pts.select(*FEATURES).distinct().limit(k_eff).collect()]
    if len(profiles) < k_eff:
        return _one_cluster_per_profile(pts, profiles, k_eff)
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="_v").transform(pts)
    model = KMeans(k=k_eff, seed=seed, featuresCol="_v", maxIter=50).fit(vec)
    centroids = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centroids) < k_eff:
        centroids.append(centroids[-1])
    previous = None
    for _ in range(max_rounds):
        assigned = _assign(pts, centroids).checkpoint(eager=True)
        means = {
            r["cluster"]: [r[f] for f in FEATURES]
            for r in assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()
        }
        empty = [i for i in range(k_eff) if i not in means]
        if empty:
            far = assigned.orderBy(F.desc("_d2"), "account").limit(len(empty)).collect()
            for i, row in zip(empty, far):
                means[i] = [row[f] for f in FEATURES]
        new = [means[i] for i in range(k_eff)]
        labels = assigned.select("account", "cluster")
        if previous is not None and not empty:
            moved = labels.join(previous, "account").where(F.col("cluster") != F.col("_prev")).limit(1).count()
            if moved == 0 and all(math.isclose(a, b, abs_tol=1e-12) for c1, c2 in zip(new, centroids) for a, b in zip(c1, c2)):
                return assigned, new
        previous = labels.withColumnRenamed("cluster", "_prev")
        centroids = new
    raise RuntimeError(f"k-means did not reach a fixed point in {max_rounds} rounds")


def _one_cluster_per_profile(points: DataFrame, profiles: list[list[float]], k: int) -> tuple[DataFrame, list[list[float]]]:
    """Clusters for fewer than ``k`` different profiles: one each, and the spare
    ones go to single accounts that share their profile with another."""
    profiles = sorted(profiles)
    rank = F.row_number().over(Window.partitionBy(*FEATURES).orderBy("account"))
    alone = points.withColumn("_rank", rank).where("_rank > 1").orderBy("account").limit(k - len(profiles)).select("account", *FEATURES).collect()
    spare = F.lit(None).cast("int")
    for i, row in enumerate(alone, len(profiles)):
        spare = F.when(F.col("account") == row["account"], F.lit(i)).otherwise(spare)
    assigned = _assign(points, profiles).withColumn("cluster", F.coalesce(spare, "cluster"))
    return assigned, profiles + [[row[f] for f in FEATURES] for row in alone]


def account_traffic_clusters(spark: SparkSession, records: DataFrame, k: int = 4) -> DataFrame:
    """Cluster of each account by traffic profile, with its cluster's centroid
    coordinates and the account's Euclidean distance to that centroid."""
    assigned, centroids = kmeans_fixed_point(spark, account_features(records), k)
    if not centroids:
        return assigned.select("account", "cluster", *FEATURES, F.lit(None).cast("double").alias("distance"))
    cent = spark.createDataFrame(
        [(i, *map(float, c)) for i, c in enumerate(centroids)],
        "cluster int, " + ", ".join(f"{f} double" for f in FEATURES),
    )
    # k rows: a bounded broadcast.
    return assigned.select("account", "cluster", F.sqrt("_d2").alias("distance")).join(F.broadcast(cent), "cluster").select(
        "account", "cluster", *FEATURES, "distance"
    )


def failure_training_rows(records: DataFrame) -> DataFrame:
    """Requests with a valid status as (label, operation, account, hour of
    day, log size) rows."""
    v = requests_view(records).where(F.col("code").isNotNull() & F.col("ts").isNotNull())
    size = F.coalesce(F.col("properties.responseBodySize"), F.col("properties.requestBodySize"), F.lit(0))
    return v.select(
        F.col("error").cast("double").alias("label"),
        F.coalesce(F.col("operationName"), F.lit("(none)")).alias("operation"),
        "account",
        F.hour("ts").alias("hour_of_day"),
        F.log1p(F.greatest(size, F.lit(0)).cast("double")).alias("log_size"),
    )


def failure_probability_model(records: DataFrame, seed: int = 11, test_fraction: float = 0.2) -> DataFrame:
    """Logistic regression of request failure on operation, account, hour of
    day and size, trained on a random split and evaluated on the held-out
    rows. One row per (account, operation) of the held-out set: requests,
    observed failure rate, mean predicted probability, and the model's
    held-out area under the ROC curve."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rows = failure_training_rows(records)
    train, test = rows.randomSplit([1 - test_fraction, test_fraction], seed=seed)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=["operation", "account"], outputCols=["op_i", "acct_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["op_i", "acct_i", "hour_of_day"], outputCols=["op_v", "acct_v", "hour_v"], handleInvalid="keep"),
            VectorAssembler(inputCols=["op_v", "acct_v", "hour_v", "log_size"], outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test).withColumn("p", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
    return scored.groupBy("account", F.col("operation").alias("operationName")).agg(
        n_rows().alias("requests"),
        F.avg("label").alias("observed_failure_rate"),
        F.avg("p").alias("predicted_failure_probability"),
    ).withColumn("heldout_auc", F.lit(float(auc)))


# Days of history the hourly forecast averages.
FORECAST_DAYS = 7


def hourly_volume_forecast(records: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Requests per account for each hour of the day after the last complete one:
    the mean count of the same hour of day over the last ``days`` days
    (hours without requests count 0), a seasonal-average forecast."""
    v = requests_view(records).where(F.col("ts").isNotNull())
    per_hour = v.groupBy("account", hour_start("ts").alias("hour")).agg(n_rows().alias("n"))
    day_after = end_of_data(v)
    window_start = day_after - F.expr(f"make_dt_interval({int(days)})")
    recent = per_hour.where((F.col("hour") >= window_start) & (F.col("hour") < day_after))
    by_hod = recent.groupBy("account", F.hour("hour").alias("hod")).agg((F.sum("n") / F.lit(days)).alias("forecast"))
    accounts = per_hour.select("account").distinct()
    grid = accounts.select("account", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hod"))
    return grid.join(by_hod, ["account", "hod"], "left").select(
        "account",
        (day_after + F.make_dt_interval(F.lit(0), F.col("hod"))).alias("hour"),
        F.coalesce(F.col("forecast"), F.lit(0.0)).alias("forecast"),
    )
