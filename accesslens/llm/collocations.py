"""Find phrases whose words occur together far more often than apart.

Most pairs of words are rare, and so is every run around them. Two passes count
pairs, then runs of three words made of frequent pairs, in sketches that can only
overestimate; a third one counts words and all runs that may be frequent exactly.

The counts are then laid out as two sorted streams: in prefix order a run follows
its own first words, in suffix order its own last words. One pass over each
stream hands every run the counts of its parts and of its extensions, so nothing
is looked up in a hash table. A part occurs at least as often as the whole, so
runs that are too rare for a phrase are left out of both streams without a loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm.sketches import bit_map, cells, is_set
from accesslens.llm.staging import staged, stored
from accesslens.llm.words import Words, split_words, text_chunks

LONGEST = 3
CODE_BITS = 21  # a run of LONGEST words is one 63-bit number
TOLD_CELLS = 4_000_000  # runs that a task gathers before it tells the counts of their cells
TOLD_WORDS = 1 << 20  # words gathered before it tells exact counts; fewer than there are codes

_BYTES = np.arange(256, dtype=np.uint8)
_ENDS_PIECE = np.isin(_BYTES, np.frombuffer(b".,;:!?\n\x0b\x0c\r", dtype=np.uint8))
_BETWEEN_WORDS = _ENDS_PIECE | np.isin(_BYTES, np.frombuffer(b" \t", dtype=np.uint8))


def candidates(words: Words, piece: np.ndarray, shorter: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and sketch cell of every run of ``size`` words within a piece whose two ``shorter`` runs may be frequent."""
    begin, hashes = words.windows(size)
    fits = (piece[begin] == piece[begin + size - 1]) & shorter[begin] & shorter[begin + 1]
    return begin[fits], cells(hashes[fits])


def maybe_frequent(words: Words, maps: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The piece of each word, and for one word, two words and so on where runs start that may be frequent.

    ``maps`` holds the frequent cells of runs of two words and more.
    """
    piece = np.cumsum(_ENDS_PIECE[words.data])[words.starts]
    flags = [np.ones(len(words.starts), dtype=bool)]
    for size, bits in enumerate(maps, 2):
        begin, cell = candidates(words, piece, flags[-1], size)
        flags.append(np.zeros(len(words.starts), dtype=bool))
        flags[-1][begin[is_set(bits, cell)]] = True
    return piece, flags


def frequent_cells(docs: DataFrame, least: int) -> list[np.ndarray]:
    """For runs of two and three words, a bit map of the sketch cells that count ``least`` of them in all languages together."""
    maps: list[np.ndarray] = []
    for size in range(2, LONGEST + 1):
        known = docs.sparkSession.sparkContext.broadcast(maps)

        def sketch(batches: Iterator[pa.RecordBatch], size: int = size, known: Broadcast = known) -> Iterator[pa.RecordBatch]:
            held: list[np.ndarray] = []

            def told() -> pa.RecordBatch:
                cell, n = np.unique(np.concatenate(held), return_counts=True)
                return pa.RecordBatch.from_arrays([pa.array(cell), pa.array(np.minimum(n, least).astype(np.int32))], names=["cell", "n"])

            for batch in text_chunks(batches):
                words = split_words(batch.column("text"), lower=True, between=_BETWEEN_WORDS)
                piece, flags = maybe_frequent(words, known.value)
                held.append(candidates(words, piece, flags[-1], size)[1].astype(np.int32))
                if sum(map(len, held)) >= TOLD_CELLS:
                    yield told()
                    held = []
            if held:
                yield told()

        counted = docs.select("text").mapInArrow(sketch, "cell int, n int").groupBy("cell").agg(F.sum("n").alias("n"))
        maps = [*maps, bit_map(counted.where(F.col("n") >= least), F.col("cell").cast("long"))]
    return maps


def told_runs(words: pa.Array, languages: pa.Array, flags: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counts of the runs of one word, two words and so on that start at the words marked in ``flags``."""
    for at in range(0, len(words), TOLD_WORDS):
        # Runs that start in this part may reach into the next one.
        size_of_part = min(TOLD_WORDS, len(words) - at)
        encoded, spoken = (x.slice(at, size_of_part + LONGEST - 1).dictionary_encode() for x in (words, languages))
        kinds = len(encoded.dictionary)
        distinct, code = np.unique(spoken.indices.to_numpy().astype(np.int64) * kinds + encoded.indices.to_numpy(), return_inverse=True)
        names = encoded.dictionary.take(pa.array(distinct % kinds))
        run = np.zeros(size_of_part, dtype=np.int64)
        for size, starts in enumerate(flags, 1):
            run = run << CODE_BITS | np.pad(code[size - 1 :], (0, size))[:size_of_part]
            runs, n = np.unique(run[starts[at : at + size_of_part]], return_counts=True)
            parts = [pa.array(runs >> (CODE_BITS * (size - 1 - i)) & ((1 << CODE_BITS) - 1)) for i in range(size)]
            phrase = pc.binary_join_element_wise(*(names.take(part) for part in parts), " ")
            language = spoken.dictionary.take(pa.array(distinct[parts[0].to_numpy()] // kinds))
            yield pa.RecordBatch.from_arrays([language, phrase, pa.array(np.full(len(runs), size, dtype=np.int32)), pa.array(n)], names=["lang", "phrase", "size", "n"])


def run_counts(docs: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, size, n): how often each word, and each run of two or three words, occurs within a piece.

    Longer runs may be missing if they occur fewer than ``least`` times.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_cells(docs, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[pa.Array, pa.Array, list[np.ndarray]]] = []

        def told() -> Iterator[pa.RecordBatch]:
            words, languages, flags = zip(*held, strict=True)
            return told_runs(pa.concat_arrays(words), pa.concat_arrays(languages), [np.concatenate(x) for x in zip(*flags, strict=True)])

        for batch in text_chunks(batches):
            words = split_words(batch.column("text"), lower=True, between=_BETWEEN_WORDS)
            bounds = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int32)
            letters = pa.py_buffer(words.data[~_BETWEEN_WORDS[words.data]])
            texts = pa.StringArray.from_buffers(len(words.starts), pa.py_buffer(bounds), letters)
            held.append((texts, batch.column("lang").take(pa.array(words.text_of_word())), maybe_frequent(words, frequent.value)[1]))
            if sum(len(texts) for texts, _, _ in held) >= TOLD_WORDS:
                yield from told()
                held = []
        if held:
            yield from told()

    told = docs.select("lang", "text").mapInArrow(count, "lang string, phrase string, size int, n long")
    return told.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, least: int = 10, covered: int = 50, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two or three words of each language, by how closely they belong together.

    Texts (NULL: empty) are lower-cased (A-Z) and cut into pieces at punctuation
    and line ends; a phrase lies within one piece. NULL languages count as
    ``und``. A phrase occurs at least ``least`` times. It is cut in two where the
    parts are likeliest to meet by chance: ``l`` and ``r`` are their counts, and
    score is floor(1000000 * a * a / (l * r)) for ``a`` occurrences. Phrases that
    lie in a longer one with at least ``covered`` percent of their occurrences
    are left out. Returns lang, rank, phrase, a, l, r, n (all words of the
    language) and score. Repeated rows count each time, other columns are
    ignored, and an empty table gives no rows.
    """
    counts = run_counts(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"), least)
    counts = staged(counts.where((F.col("n") >= least) | (F.col("size") == 1)), "runs")
    totals = counts.where("size = 1").groupBy("lang").agg(F.sum("n").alias("total"))
    words = F.split("phrase", " ")
    word = lambda at: F.try_element_at(words, F.lit(at))
    runs = counts.where(F.col("n") >= least).select("*", *(word(at).alias(name) for at, name in ((1, "w1"), (2, "w2"), (3, "w3"), (-1, "z1"), (-2, "z2"), (-3, "z3"))))

    def parts(one: str, two: str, three: str) -> list:
        """Counts of the outer word and the outer two words of a run, and the most frequent longer run around them."""
        by_one, by_two = Window.partitionBy("lang", one).orderBy(two, three), Window.partitionBy("lang", one, two).orderBy(three)
        longer = F.max(F.when(F.col("size") == LONGEST, F.col("n"))).over(by_two.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        return [F.first("n").over(by_one).alias(f"{one}_n"), F.first("n").over(by_two).alias(f"{two}_n"), longer.alias(f"{one}_longer")]

    streamed = runs.select("*", *parts("w1", "w2", "w3"))
    streamed = streamed.select("*", *parts("z1", "z2", "z3")).where("size > 1")
    cut = lambda k, l, r: F.struct(F.expr(f"(1000000 * cast(n as decimal(19, 0)) * n) div (cast({l} as decimal(19, 0)) * {r})").alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
    weakest = F.when(F.col("size") == 2, cut(1, "w1_n", "z1_n")).otherwise(F.least(cut(1, "w1_n", "z2_n"), cut(2, "w2_n", "z1_n")))
    covering = F.greatest("w1_longer", "z1_longer")
    phrases = streamed.where((F.col("size") == LONGEST) | covering.isNull() | (100 * covering < covered * F.col("n"))).select("lang", "phrase", F.col("n").alias("a"), weakest.alias("cut"))
    phrases = phrases.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 closest phrases of each language of the stored documents."""
    return collocations(stored(spark, tables_dir, "documents"))
