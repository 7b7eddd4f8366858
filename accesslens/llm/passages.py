"""Remove long passages that an earlier document already holds.

A passage is a window of consecutive words. Two passes avoid shuffling every
window: a count-min sketch, merged from all partitions, first overestimates how
often windows occur, and only windows that may be repeated are then grouped
exactly. To keep the sketch small it counts one anchor per window: the smallest
hash of a few words inside it. Equal windows have equal anchors, so an anchor
occurs in at least as many documents as any of its windows, and none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.sketches import WIDTH_BITS, bit_map, cells, is_set
from accesslens.llm.staging import stored
from accesslens.llm.words import Words, split_words, text_chunks

WINDOW_WORDS = 50
ANCHOR_WORDS = 8
SKETCH_ROWS = 2


def windows_with_anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor of every window of ``size`` words."""
    begin, hashes = words.windows(size)
    few = min(ANCHOR_WORDS, size)
    at, grams = words.windows(few)
    lowest = np.full(len(words.hashes) + size, np.iinfo(np.uint64).max, dtype=np.uint64)
    lowest[at] = grams
    reach, span = 1, size - few + 1  # grams in a window
    while reach < span:
        step = min(reach, span - reach)
        lowest[:-step] = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    return begin, hashes, lowest[begin]


def repeated_anchor_cells(texts: DataFrame, size: int) -> np.ndarray:
    """Bit map of the sketch cells that count two or more documents."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            words = split_words(batch.column("text"))
            begin, _, anchors = windows_with_anchors(words, size)
            text = words.text_of_word()[begin]
            new = np.ones(len(begin), dtype=bool)  # neighbouring windows mostly share their anchor
            new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
            rows = [cells(anchors[new], row) + (row << WIDTH_BITS) for row in range(SKETCH_ROWS)]
            cell, n = np.unique(np.concatenate(rows), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n.astype(np.int64))], names=["cell", "n"])

    merged = texts.select("text").mapInArrow(sketch, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    return bit_map(merged.where("n > 1"), "cell", SKETCH_ROWS)


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Drop every word inside a window that also starts in a document with a smaller id.

    Windows are judged on the input. Returns doc_id, n_words, n_removed and the
    kept words as ``text``, joined by one space. NULL texts are empty. Rows
    without an id stay whole and take nothing from others; rows that share an id
    do not take from each other.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("content", F.xxhash64("text"))
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_anchor_cells(texts, size))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = repeated.value
        for batch in text_chunks(batches):
            words = split_words(batch.column("text"))
            begin, hashes, anchors = windows_with_anchors(words, size)
            maybe = np.ones(len(begin), dtype=bool)
            for row in range(SKETCH_ROWS):
                maybe &= is_set(bits, cells(anchors, row) + (row << WIDTH_BITS))
            text = words.text_of_word()[begin[maybe]]
            own = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(own),
                    batch.column("content").take(own),
                    pa.array(begin[maybe] - words.first[text], type=pa.int32()),
                    pa.array(hashes[maybe].view(np.int64)),
                ],
                names=["doc_id", "content", "at", "window"],
            )

    windows = texts.where("doc_id is not null").mapInArrow(candidates, "doc_id long, content long, at int, window long")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("source < last")
    taken = windows.join(first.select("window", "source"), "window").where("source < doc_id")
    taken = taken.groupBy("doc_id", "content").agg(F.collect_list("at").alias("repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            kept, sizes = [], []
            for text, repeats in zip(batch.column("text"), batch.column("repeats"), strict=True):
                words = text.as_py().encode().split()
                sizes.append(len(words))
                if repeats.is_valid:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    starts = np.unique(repeats.values.to_numpy())
                    change[starts] += 1
                    change[starts + size] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                kept.append((len(words), b" ".join(words).decode()))
            left = np.array([n for n, _ in kept], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, type=pa.int64()), pa.array(np.array(sizes) - left, type=pa.int64()), pa.array([t for _, t in kept])],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    joined = texts.join(taken, ["doc_id", "content"], "left").select("doc_id", "text", "repeats")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each stored document an earlier one holds, and a digest of the rest."""
    kept = remove_repeated_passages(stored(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
