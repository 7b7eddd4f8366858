"""Pack tokenized documents into training sequences of a fixed length.

Documents are cut only where they exceed a sequence. The packing plan is made
from the number of pieces of each length, so its size depends on the sequence
length and not on the corpus: gaps are closed by one, two or three lengths that
fill them exactly, and what has no exact complement is packed best-fit.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm.staging import staged, stored
from accesslens.llm.words import split_words, text_chunks

SEQUENCE_TOKENS = 2048
END_ID = 0
KEPT_WORDS = 300_000  # about 75 MB in each Python worker

PLAN_SCHEMA = "length int, first long, last long, per_sequence int, sequence long, place int"


def default_tokenizer() -> str:
    """The word-level BPE file of the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


_LETTER_OR_DIGIT = np.array([chr(b).isascii() and chr(b).isalnum() for b in range(256)])
_MARK = np.array([chr(b).isascii() and chr(b).isprintable() and not chr(b).isalnum() and chr(b) not in " '|" for b in range(256)])


def _mark_after_word(data: np.ndarray) -> np.ndarray:
    """Punctuation right after an ASCII letter or digit.

    The tokenizer always ends a token there, so ``word`` and ``word,`` share an
    entry. Apostrophes (contractions) and bars (special tokens) stay attached.
    """
    found = np.zeros(len(data), dtype=bool)
    found[1:] = _MARK[data[1:]] & _LETTER_OR_DIGIT[data[:-1]]
    return found


class WordTokenizer:
    """Token ids of whole texts, encoding every distinct word only once.

    Fits tokenizers that lower-case, drop white space and never join words.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.flat, self.bounds = np.empty(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def _encoded(self, words: list[str]) -> tuple[list[int], list[int]]:
        """Ids of all words in a row, and how many each has."""
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ids = [x.ids for x in found]
        return [i for x in ids for i in x], [len(x) for x in ids]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Words of letters alone end with their one word-end token, so they are encoded many at a time."""
        plain = np.array([w.isalpha() and w.lower().isalpha() for w in words])
        letters = [w for w, p in zip(words, plain, strict=True) if p]
        ids, _ = self._encoded([" ".join(letters[i : i + 100]) for i in range(0, len(letters), 100)])
        own = np.array(ids, dtype=np.uint32)
        sizes = np.diff(np.flatnonzero(self.ends_word[own]), prepend=-1)
        ids, more = self._encoded([w for w, p in zip(words, plain, strict=True) if not p])
        order = np.concatenate([hashes[plain], hashes[~plain]]).tolist()
        self.slots.update(zip(order, range(len(self.slots), len(self.slots) + len(order)), strict=True))
        self.flat = np.concatenate([self.flat, own, np.array(ids, dtype=np.uint32)])
        added = np.cumsum(np.concatenate([sizes, np.array(more, dtype=np.int64)]))
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + added])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the bounds of each text in them."""
        words = split_words(texts, lower=True, also_split=_mark_after_word)
        codes, distinct = pd.factorize(words.hashes)
        if len(self.slots) > KEPT_WORDS:
            self.forget()
        find = self.slots.get
        slots = np.array([find(k, -1) for k in distinct.tolist()], dtype=np.int64)
        if (slots < 0).any():
            where = np.empty(len(distinct), dtype=np.int64)
            where[codes] = np.arange(len(codes))
            data, at = words.data.tobytes(), where[slots < 0]
            spans = zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)
            self._learn(distinct[slots < 0], [data[a:b].decode() for a, b in spans])
            slots[slots < 0] = [find(k) for k in distinct[slots < 0].tolist()]
        begin, sizes = self.bounds[slots][codes], np.diff(self.bounds)[slots][codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.flat[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], sizes)]
        return ids, ends[words.first]


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = True) -> DataFrame:
    """Cut every document into pieces of at most ``capacity`` token ids.

    A document is its ids and one end id. Returns doc_id, piece, start, length,
    ids_crc32 and, with ``keep_ids``, the ids; ``part`` and ``nth`` number the
    pieces of equal length within a task.
    """
    schema = "doc_id long, piece int, start long, length int, ids_crc32 long, part int, nth long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = WordTokenizer(tokenizer), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in text_chunks(batches):
            rows, kept = [], []
            flat, bounds = encoder.encode(batch.column("text"))
            for doc_id, begin, end in zip(batch.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                ids = np.append(flat[begin:end], np.uint32(END_ID)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes()), part, seen[len(own)]))
                    seen[len(own)] += 1
                    if keep_ids:
                        kept.append(own)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
            columns = [pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
            if keep_ids:
                columns, names = [*columns, pa.array(kept, type=pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, schema + (", ids array<int>" if keep_ids else ""))


def _exact_fill(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that sum to ``gap``, the longest first."""
    if left[gap]:
        return [gap]
    sizes = np.flatnonzero(left[:gap])[::-1]
    pairs = sizes[(left[gap - sizes] > (sizes * 2 == gap)) & (sizes * 2 >= gap)]
    if len(pairs):
        return [int(pairs[0]), gap - int(pairs[0])]
    for a in sizes.tolist():
        rest = gap - a
        if 3 * a < gap:
            break
        b = sizes[(sizes < rest) & (sizes * 2 >= rest) & (sizes <= a)]
        for x in b[left[rest - b] > 0].tolist():
            if all(left[y] >= [a, x, rest - x].count(y) for y in (a, x, rest - x)):
                return [a, x, rest - x]
    return None


def packing_plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple]:
    """Which pieces share a sequence, for any number of pieces of each length.

    The longest remaining length is closed with an exact fill if one is
    available, otherwise with the longest lengths that still fit. Each step
    repeats its combination until one of the lengths runs out.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    used, plan, sequence = np.zeros(capacity + 1, dtype=np.int64), [], 0
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1  # the one that is being placed
            gap = capacity - longest
            fill = _exact_fill(left, gap) if gap else []
            if fill is None:
                fill, spare = [], left.copy()
                while gap and len(fits := np.flatnonzero(spare[: gap + 1])):
                    size = int(fits[-1])
                    times = int(min(spare[size], gap // size))
                    fill += [size] * times
                    spare[size] -= times
                    gap -= size * times
            left[longest] += 1
            sizes, times = np.unique([longest, *fill], return_counts=True)
            repeats, place = int((left[sizes] // times).min()), 0
            for size, per in zip(sizes.tolist(), times.tolist(), strict=True):
                n = repeats * per
                plan.append((size, int(used[size]), int(used[size]) + n, per, sequence, place))
                used[size] += n
                left[size] -= n
                place += per * size
            sequence += repeats
    return plan


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of ``tokenized_pieces``."""
    spark = pieces.sparkSession
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(packing_plan(counts, capacity), PLAN_SCHEMA)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["length", "part"]).withColumn("rank", F.col("base") + F.col("nth"))
    step = F.col("rank") - F.col("first")
    # The plan has a few rows per possible length, whatever the size of the corpus.
    return (
        ranked.join(F.broadcast(plan), (ranked.length == plan.length) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
        .withColumn("sequence_id", F.col("sequence") + F.floor(step / F.col("per_sequence")))
        .withColumn("offset", (F.col("place") + (step % F.col("per_sequence")) * plan.length).cast("long"))
        .select(*[pieces[c] for c in pieces.columns if c not in ("part", "nth")], "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = True) -> DataFrame:
    """Pack documents (doc_id, text) into sequences of at most ``capacity`` tokens.

    NULL and empty texts consist of the end id alone. Repeated rows are packed
    once each. Other columns are ignored; no documents give no pieces.
    """
    pieces = staged(tokenized_pieces(docs, tokenizer or default_tokenizer(), capacity, keep_ids), "pieces")
    return place_pieces(pieces, capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placement of every piece of the stored documents, with a checksum of its ids."""
    packed = pack_documents(stored(spark, tables_dir, "documents"), keep_ids=False)
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")
