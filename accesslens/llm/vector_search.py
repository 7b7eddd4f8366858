"""Exact nearest neighbours by inner product, with MaxScore pruning.

A vector is a document whose terms are its dimensions, and a dimension's
posting list holds the component of every vector of a shard. The largest
product a query can get from a dimension bounds that term's score. Terms are
split so that the bounds of the non-essential ones cannot lift a candidate over
the threshold alone: only essential postings are traversed for all candidates,
the others are probed for candidates that can still enter the best ``k``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm.staging import stored

NEIGHBOURS = 5
SHARD_VECTORS = 20_000
QUERY_BLOCK = 2_000
SCALE = 256

FOUND_SCHEMA = "query_id long, vec_id long, score long"


def quantized(vectors: pd.Series, scale: int = SCALE) -> np.ndarray:
    """Rows of floor(scale * x) as whole float64 values; shorter vectors end in zeros."""
    width = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = np.floor(scale * np.asarray(vector, dtype=np.float64))
    return out


def best_of(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, smaller ids first among equals."""
    if len(score) > k:
        keep = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
    else:
        keep = np.arange(len(score))
    return keep[np.lexsort((ids[keep], -score[keep]))[:k]]


def max_score(query: np.ndarray, query_id: int, postings: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``k`` best vectors of one shard.

    ``postings`` has a row for each dimension; ``low`` and ``high`` are its extremes.
    """
    bound = np.maximum(query * low, query * high)
    spread = bound - np.minimum(query * low, query * high)
    terms = np.argsort(-spread, kind="stable")
    # Full scores of a first few candidates give the threshold.
    seed = np.flatnonzero(ids[: 64 * k] != query_id)
    scores = query @ postings[:, seed]
    threshold = np.sort(scores)[-k] if len(seed) >= k else -np.inf
    rest = np.concatenate([np.cumsum(bound[terms][::-1])[::-1], [0.0]])
    essential = max(1, int(np.argmax(rest < threshold)))  # the terms after it cannot reach the threshold alone
    partial = query[terms[:essential]] @ postings[terms[:essential]]
    alive = np.flatnonzero((partial + rest[essential] >= threshold) & (ids != query_id))
    partial = partial[alive]
    for begin in range(essential, len(terms), 8):
        probe = terms[begin : begin + 8]
        partial = partial + query[probe] @ postings[np.ix_(probe, alive)]
        still = partial + rest[min(begin + 8, len(terms))] >= threshold
        alive, partial = alive[still], partial[still]
    best = best_of(partial, ids[alive], k)
    return alive[best], partial[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, scale: int = SCALE) -> DataFrame:
    """The ``k`` best inner products of every query among all other vectors.

    Both inputs hold (vec_id, embedding). Components count as floor(scale * x).
    Rows whose id or vector is NULL, or whose vector holds a NULL or non-finite
    component, take no part. Repeated query rows count once. Ties go to the smaller id; fewer candidates than
    ``k`` give fewer rows. Returns query_id, rank, vec_id and score.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite)
    vectors, queries = vectors.where(usable).select("vec_id", "embedding"), queries.where(usable).select("vec_id", "embedding")
    shards, blocks = vectors.count() // SHARD_VECTORS + 1, queries.count() // QUERY_BLOCK + 1
    # Each shard of the postings meets each block of queries in a group of its own.
    spread = F.xxhash64("vec_id", "embedding")
    grid = lambda own, n, other, m: [F.pmod(spread, F.lit(n)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other)]
    left = vectors.select("*", *grid("shard", shards, "block", blocks))
    right = queries.select("*", *grid("block", blocks, "shard", shards))

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found: list[pd.DataFrame] = []
        if len(own) and len(asked):
            held, wanted = quantized(own["embedding"], scale), quantized(asked["embedding"], scale)
            width = max(held.shape[1], wanted.shape[1])
            held, wanted = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (held, wanted))
            postings, ids = np.ascontiguousarray(held.T), own["vec_id"].to_numpy()
            low, high = postings.min(axis=1), postings.max(axis=1)
            for query_id, query in zip(asked["vec_id"].to_numpy(), wanted, strict=True):
                best, scores = max_score(query, query_id, postings, ids, low, high, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(search, FOUND_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # A query row that is given more than once finds every neighbour as often.
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest stored embeddings of every fiftieth one."""
    vectors = stored(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))
