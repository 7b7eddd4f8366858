"""Classify text quality with supervised subword embeddings.

Every word, every run of characters and every immediately repeated word is
hashed to a learned vector. A text is the average of its vectors, and a softmax
on top gives the probability of good quality. Numpy stochastic gradient descent
trains the vectors and the softmax together on a bounded sample of labelled
texts. Because the average is linear, scoring needs just one number per vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.staging import extended, stored
from accesslens.llm.words import split_words, text_chunks

TRAINING_TEXTS = 2000  # labelled texts to learn from, at most
BUCKET_BITS = 17
DIMENSIONS = 8
EPOCHS = 4
RATE = 0.2
CHARACTER_RUNS = (3, 5)


def text_features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Groups of features: the bucket of each, and the bounds of every text in them."""
    words = split_words(texts)
    shift = np.uint64(64 - BUCKET_BITS)
    again = np.zeros(len(words.hashes), dtype=bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    groups = [
        ((words.hashes >> shift).astype(np.int32), words.first),
        (again.astype(np.int32), words.first),  # buckets 0 and 1 serve as "new" and "repeated"
    ]
    bounds = np.cumsum([0, *(len(t.as_buffer()) if t.is_valid else 0 for t in texts)])
    data = words.data.astype(np.uint64)
    for size in CHARACTER_RUNS:
        if len(data) >= size:
            run = data[: len(data) - size + 1].copy()
            for i in range(1, size):
                run |= data[i : len(data) - size + 1 + i] << np.uint64(8 * i)
            run = ((run + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int32)
        else:
            run = np.empty(0, dtype=np.int32)
        # A run belongs to the text it starts in; the last few of a text reach into the next one.
        inside = np.ones(len(run), dtype=bool)
        for back in range(1, size):
            inside[np.maximum(bounds[(bounds >= back) & (bounds - back < len(run))] - back, 0)] = False
        groups.append((run[inside], np.concatenate([[0], np.cumsum(inside)])[np.minimum(bounds, len(run))]))
    return groups


def train_vectors(texts: list[str], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Log-odds of good quality that each bucket adds, and those of an empty text."""
    rng = np.random.default_rng(7)
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output, bias = np.zeros((2, DIMENSIONS), dtype=np.float32), np.zeros(2, dtype=np.float32)
    rows = []
    for text in texts:
        held = [(ids, np.full(len(ids), 1 / len(ids), dtype=np.float32)) for ids, _ in text_features(pa.array([text])) if len(ids)]
        if held:
            ids, place = np.unique(np.concatenate([x for x, _ in held]), return_inverse=True)
            rows.append((ids, np.bincount(place, np.concatenate([w for _, w in held])).astype(np.float32)))
        else:
            rows.append((np.empty(0, dtype=np.int32), np.empty(0, dtype=np.float32)))
    steps = EPOCHS * len(rows)
    for step in range(steps):
        if step % len(rows) == 0:
            order = rng.permutation(len(rows))
        row = order[step % len(rows)]
        rate, (ids, weight) = np.float32(RATE * (1 - step / steps)), rows[row]
        mean = weight @ vectors[ids]
        odds = np.exp((z := output @ mean + bias) - z.max())
        error = odds / odds.sum()
        error[labels[row]] -= 1
        back = error @ output
        output -= rate * np.outer(error, mean)
        bias -= rate * np.float32(0.01) * error
        vectors[ids] -= rate * np.outer(weight, back)
    return vectors @ (output[1] - output[0]), float(bias[1] - bias[0])


def classify_quality(docs: DataFrame, labelled: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with score (0 to 1) and predicted (1 from 0.5 on).

    ``labelled`` holds (text, quality); at most TRAINING_TEXTS rows of it are
    learned from. Only the text counts. NULL and empty texts get the score of
    the prior; without labelled rows every score is 0.5.
    """
    sample = labelled.where("quality in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), "quality").limit(TRAINING_TEXTS).toArrow().to_pandas()
    if len(sample):
        odds, prior = train_vectors(sample["text"].tolist(), sample["quality"].to_numpy(np.int64))
    else:
        odds, prior = np.zeros(1 << BUCKET_BITS, dtype=np.float32), 0.0
    model = docs.sparkSession.sparkContext.broadcast((odds.astype(np.float32), prior))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds, prior = model.value
        for batch in text_chunks(batches):
            total = np.full(batch.num_rows, prior)
            for ids, bounds in text_features(batch.column("text")):
                sums = np.concatenate([[0.0], np.cumsum(odds[ids], dtype=np.float64)])[bounds]
                total += np.diff(sums) / np.maximum(np.diff(bounds), 1)
            scores = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
            columns = [*(batch.column(c) for c in keep), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "score", "predicted"])

    texts = docs.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(score, extended(texts, keep, "score double, predicted int"))


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, quality) of the labelled documents to learn from, chosen by a hash of their id.

    A third of the ids is held out for measuring the classifier.
    """
    fold = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3
    marks = labels.where((fold != 1) & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every stored document, learned from the stored labels."""
    docs = stored(spark, tables_dir, "documents")
    fold = F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % 3
    labelled = training_rows(docs, stored(spark, tables_dir, "labels"))
    return classify_quality(docs.withColumn("held_out", fold == 1), labelled, ["doc_id", "held_out"])
