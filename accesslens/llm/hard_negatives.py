"""Mine hard negatives: rows of another label that score almost as high as a positive.

An inverted multi-index finds them. Every vector is cut into two halves, each
half space has a codebook, and a vector lies in the cell of its two codes. The
score of a cell cannot exceed the sum of two half scores: that of the code plus
what the radius around it allows. A heap visits the cells by that sum, highest
first (the multi-sequence algorithm), and a search ends when no cell left can
change any of its score windows. Results are therefore exact; the codebooks
only decide how soon a search may end.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm.staging import staged, stored
from accesslens.llm.vector_search import SCALE, best_of, quantized

CODES = 24  # of each half space
CODEBOOK_ROWS = 4096  # the codebooks are fitted on this many rows at most
SHARD_VECTORS = 20_000
ANCHOR_BLOCK = 1_000
VISIT_ROWS = 512  # rows of several cells are scored together

POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = POSITIVES + ", negative_id long, negative_score long"


def nearest_codes(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.argmin((book**2).sum(axis=1) - 2 * half @ book.T, axis=1)


def codebook(half: np.ndarray, codes: int = CODES, rounds: int = 10) -> np.ndarray:
    """Centres of ``half`` by k-means; fewer where there are fewer different rows."""
    distinct = np.unique(half, axis=0)
    book = distinct[np.random.default_rng(0).permutation(len(distinct))[:codes]]
    for _ in range(rounds if len(book) else 0):
        own = nearest_codes(half, book)
        sizes = np.bincount(own, minlength=len(book))
        sums = np.zeros_like(book)
        np.add.at(sums, own, half)
        book = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], book)
    return book


class MultiIndex:
    """The vectors of a shard, stored cell by cell."""

    def __init__(self, vectors: np.ndarray, books: list[np.ndarray]) -> None:
        self.books, self.middle = books, books[0].shape[1]
        codes, self.radii = [], []
        for half, book in zip(self.halves(vectors), books, strict=True):
            own = nearest_codes(half, book)
            radius = np.full(len(book), -np.inf)  # codes without vectors are never visited
            np.maximum.at(radius, own, np.sqrt(((half - book[own]) ** 2).sum(axis=1)))
            codes.append(own)
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        self.order = np.argsort(cell, kind="stable")
        self.vectors = vectors[self.order]
        self.bounds = np.searchsorted(cell[self.order], np.arange(len(books[0]) * len(books[1]) + 1))

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[..., : self.middle], vectors[..., self.middle :]

    def visit(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Positions and scores of all vectors, the most promising cells first.

        The third value is the most that any vector not yet returned can score.
        """
        sides = []
        for half, book, radius in zip(self.halves(query), self.books, self.radii, strict=True):
            used = np.flatnonzero(radius >= 0)
            most = book[used] @ half + np.linalg.norm(half) * radius[used]
            by_bound = np.argsort(-most, kind="stable")
            sides.append((used[by_bound], most[by_bound]))
        (left, left_most), (right, right_most) = sides
        slack = 1e-9 * (np.abs(left_most).max() + np.abs(right_most).max() + 1)  # rounding of the bounds
        heap = [(-(left_most[0] + right_most[0]), 0, 0)]
        ranges: list[np.ndarray] = []
        waiting = 0
        while heap:
            _, i, j = heapq.heappop(heap)
            # Each cell has one predecessor of a higher bound: (i, j - 1), or (i - 1, 0) in the first column.
            if j + 1 < len(right):
                heapq.heappush(heap, (-(left_most[i] + right_most[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (-(left_most[i + 1] + right_most[0]), i + 1, 0))
            cell = left[i] * len(self.books[1]) + right[j]
            begin, end = self.bounds[cell], self.bounds[cell + 1]
            if begin < end:
                ranges.append(np.arange(begin, end))
                waiting += end - begin
            if waiting and (waiting >= VISIT_ROWS or not heap):
                at = np.concatenate(ranges)
                yield self.order[at], self.vectors[at] @ query, slack - heap[0][0] if heap else -np.inf
                ranges, waiting = [], 0


def windows_of(visited: Iterator[tuple[np.ndarray, np.ndarray, float]], ids: np.ndarray, usable: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of the ``k`` best usable vectors within each score window.

    A window is certified when it holds ``k`` scores above all that is left, or
    when all that is left lies below it.
    """
    found = [(ids[:0], np.empty(0)) for _ in windows]
    for at, scores, rest in visited:
        fits = usable[at]
        at, scores = at[fits], scores[fits]
        open_windows = False
        for i, (low, high) in enumerate(windows):
            inside = (scores >= low) & (scores <= high)
            if inside.any():
                near, score = np.concatenate([found[i][0], ids[at[inside]]]), np.concatenate([found[i][1], scores[inside]])
                best = best_of(score, near, k)
                found[i] = near[best], score[best]
            held = found[i][1]
            open_windows |= rest >= low and not (len(held) == k and held[-1] > rest)
        if not open_windows:
            break
    return found


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: int = SCALE) -> DataFrame:
    """Rows of other labels that score between ``low`` and ``high`` percent of a positive.

    ``vectors`` holds (vec_id, label, embedding), ``anchors`` the vec_id of the
    anchors among them. Components count as floor(scale * x), and the score of
    two rows is their inner product. The positives of an anchor are its best
    other rows of the same label; for each the best negatives are returned.
    Equal scores go to the smaller id, and fewer rows give fewer results.

    Rows whose id, label or vector is NULL, or whose vector holds a NULL or
    non-finite component, take no part. Of rows that share an id only the least
    (by label, then vector) counts. Shorter vectors end in zeros. Other columns
    are ignored. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite)
    rows = vectors.where(usable).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    rows = staged(rows.select("vec_id", F.col("row.label").cast("long").alias("label"), "row.embedding"), "vectors")
    asked = staged(rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"), "anchors")
    width = max(rows.agg(F.max(F.size("embedding"))).first()[0] or 0, 2)
    middle = width // 2

    def matrix(embeddings: pd.Series) -> np.ndarray:
        held = quantized(embeddings, scale)
        return np.pad(held, ((0, 0), (0, width - held.shape[1])))

    sample = matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CODEBOOK_ROWS).select("embedding").toPandas()["embedding"])
    books = [codebook(sample[:, :middle]), codebook(sample[:, middle:])]
    shards, blocks = rows.count() // SHARD_VECTORS + 1, asked.count() // ANCHOR_BLOCK + 1
    # Each shard meets each block of anchors in a group of its own.
    grid = lambda own, n, other, m: [F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other)]
    stock = rows.select("*", *grid("shard", shards, "block", blocks)).groupBy("shard", "block")

    def find_positives(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(wanted):
            index, ids, labels = MultiIndex(matrix(own["embedding"]), books), own["vec_id"].to_numpy(), own["label"].to_numpy()
            for anchor, label, query in zip(wanted["vec_id"], wanted["label"], matrix(wanted["embedding"]), strict=True):
                [(near, score)] = windows_of(index.visit(query), ids, (labels == label) & (ids != anchor), [(-np.inf, np.inf)], positives)
                found.append(pd.DataFrame({"anchor_id": anchor, "positive_id": near, "positive_score": score.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []}, dtype=np.int64)

    def find_negatives(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(wanted):
            index, ids, labels = MultiIndex(matrix(own["embedding"]), books), own["vec_id"].to_numpy(), own["label"].to_numpy()
            for anchor, label, query, pairs in zip(wanted["vec_id"], wanted["label"], matrix(wanted["embedding"]), wanted["pairs"], strict=True):
                spans = [(-(-low * pair["positive_score"] // 100), high * pair["positive_score"] // 100) for pair in pairs]
                for pair, (near, score) in zip(pairs, windows_of(index.visit(query), ids, labels != label, spans, negatives), strict=True):
                    found.append(pd.DataFrame({"anchor_id": anchor, **pair, "negative_id": near, "negative_score": score.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({c.split()[0]: [] for c in NEGATIVES.split(", ")}, dtype=np.int64)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    blocked = asked.select("*", *grid("block", blocks, "shard", shards))
    near = stock.cogroup(blocked.groupBy("shard", "block")).applyInPandas(find_positives, POSITIVES)
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    pairs = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("pairs"))
    blocked = asked.join(pairs, "vec_id").select("*", *grid("block", blocks, "shard", shards))
    found = stock.cogroup(blocked.groupBy("shard", "block")).applyInPandas(find_negatives, NEGATIVES)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth stored embedding.

    Every seventh row gets the next label first, so that some neighbours carry a wrong one.
    """
    vectors = stored(spark, tables_dir, "embeddings")
    vectors = vectors.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives(vectors, vectors.where(F.col("vec_id") % 100 == 0))
