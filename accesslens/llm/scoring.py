"""Score texts with a byte-level language model (prediction by partial matching).

The model is a trie of byte contexts with the counts of the byte that followed.
A byte that a context has never seen costs an escape to the next shorter
context, where the bytes of the longer one are excluded. The trie holds every
context of the training corpus and stays a distributed table.

Above the trie stands a dictionary of every word of the training corpus, which
grows with it and stays a distributed table. The probability of a word is the
weighted mean of its share of all training words and of its spelling byte by byte.

Every task holds the probabilities of frequent byte grams (a context of full
length and its next byte); all others are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.staging import extended, staged, stored
from accesslens.llm.words import Words, split_words, text_chunks

DEPTH = 5
HEAD_GRAMS = 1 << 24  # the most that can be frequent enough; about half a million are
SLOT_BITS = 22
HEAD_WORDS = 1 << 18
SPELLING = 0.75  # weight of the trie beside the dictionary
END = 10  # follows the last word of a text; also fills the context before the first one
SPACE = 32
NODES = 1 << 48  # a gram of DEPTH + 1 bytes is below this
UNIFORM = float(np.log10(1 / 256))


def byte_stream(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every text as DEPTH end bytes, its words with a space after each, and an end byte.

    Returns the bytes and the offset of each text (plus the end).
    """
    sizes = words.ends - words.starts
    before = np.concatenate([[0], np.cumsum(sizes + 1)])
    texts = np.arange(len(words.first) - 1)
    bounds = before[words.first] + np.arange(len(words.first)) * (DEPTH + 1)
    stream = np.full(bounds[-1], END, dtype=np.uint8)
    at = before[:-1] + np.repeat(texts, words.counts) * (DEPTH + 1) + DEPTH
    letters = np.repeat(words.starts - before[:-1] + np.arange(len(sizes)), sizes) + np.arange(sizes.sum())
    stream[np.repeat(at - before[:-1] + np.arange(len(sizes)), sizes) + np.arange(sizes.sum())] = words.data[letters]
    stream[at + sizes] = SPACE
    return stream, bounds


def _grams(stream: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each scored byte with the DEPTH bytes before it, as one number."""
    wide = stream.astype(np.int64)
    gram = wide[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        gram |= wide[DEPTH - back : len(wide) - back] << (8 * back)
    scored = np.ones(len(stream), dtype=bool)
    scored[(bounds[:-1, None] + np.arange(DEPTH)).ravel()] = False
    return gram[scored[DEPTH:]]


def corpus_counts(texts: DataFrame) -> DataFrame:
    """(kind, key, n): how often each word hash and each byte gram occurs in ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {"word": [], "gram": []}

        def merged(kind: str) -> tuple[np.ndarray, np.ndarray]:
            keys, counts = (np.concatenate(x) for x in zip(*held[kind], strict=True))
            order = np.argsort(keys)
            keys = keys[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
            return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts

        def told(kind: str) -> pa.RecordBatch:
            keys, counts = merged(kind)
            held[kind] = []
            return pa.RecordBatch.from_pydict({"kind": pa.array([kind]).take(pa.array(np.zeros(len(keys), dtype=np.int64))), "key": keys, "n": counts})

        for batch in text_chunks(batches):
            words = split_words(batch.column("text"), lower=True)
            for kind, keys in (("word", words.hashes.view(np.int64)), ("gram", _grams(*byte_stream(words)))):
                held[kind].append(np.unique(keys, return_counts=True))
                if len(held[kind]) >= 8:
                    held[kind] = [merged(kind)]
                    if len(held[kind][0][0]) > 1_000_000:  # told early, so that a task's memory stays bounded
                        yield told(kind)
        for kind, parts in held.items():
            if parts:
                yield told(kind)

    return texts.select("text").mapInArrow(count, "kind string, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def trie_nodes(grams: DataFrame) -> DataFrame:
    """(node, n, weight) of every context in ``grams`` and of every byte seen after it.

    ``node`` is ``gram_node`` of the context and the byte, or ``escape_node`` of
    the context. ``weight`` is the log10 probability of the byte, or what an
    escape adds to that of the next shorter context. Each different next byte of
    a context gives half a count to the escape.
    """
    followers = (
        grams.select("n", "key", F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("depth"))
        .groupBy("depth", F.expr("key & (shiftleft(1L, 8 * (depth + 1)) - 1)").alias("gram"))
        .agg(F.sum("n").alias("n"))
        .withColumn("context", F.shiftright("gram", 8))
    )
    totals = followers.groupBy("depth", "context").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    seen = staged(followers.join(totals, ["depth", "context"]).withColumn("chance", (F.col("n") - 0.5) / F.col("total")), "followers")
    shorter = seen.select((F.col("depth") + 1).alias("depth"), F.col("gram").alias("suffix"), F.col("chance").alias("shorter"))
    longer = seen.withColumn("suffix", F.expr("gram & (shiftleft(1L, 8 * depth) - 1)")).join(shorter, ["depth", "suffix"], "left")
    # Below the empty context all bytes are equally likely. Bytes seen after a context are excluded from its escape.
    contexts = longer.groupBy("depth", "context").agg(
        F.first("total").alias("total"), F.count("*").alias("kinds"), F.sum(F.coalesce("shorter", F.lit(1 / 256))).alias("excluded")
    )
    escape = F.log10(F.col("kinds") / 2 / F.col("total") / F.greatest(1 - F.col("excluded"), F.lit(1e-9)))
    return seen.select(gram_node(F.col("depth"), F.col("gram")).alias("node"), "n", F.log10("chance").alias("weight")).union(
        contexts.select(escape_node(F.col("depth"), F.shiftleft("context", 8)).alias("node"), F.col("total").alias("n"), escape.alias("weight"))
    )


def escape_node(depth: Column, gram: Column) -> Column:
    return (depth.cast("long") * 2 * NODES) + gram.bitwiseAND(F.lit(~255))


def gram_node(depth: Column, gram: Column) -> Column:
    return (depth.cast("long") * 2 + 1) * NODES + gram


def gram_scores(keys: DataFrame, nodes: DataFrame) -> DataFrame:
    """(key, log): log10 probability of the last byte of each distinct ``key`` after the bytes before it."""
    # A gram that training has seen needs one lookup; only the others walk through the shorter contexts.
    whole = nodes.where(F.col("node") >= (2 * DEPTH + 1) * NODES).select((F.col("node") - (2 * DEPTH + 1) * NODES).alias("key"), F.col("weight").alias("log"))
    seen = staged(keys.join(whole, "key", "left"), "seen")
    depth = F.col("depth")
    suffix = F.expr("key & (shiftleft(1L, 8 * (depth + 1)) - 1)")
    steps = seen.where("log is null").select("key", F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("depth"))
    steps = steps.select("key", F.explode(F.array(escape_node(depth, suffix), gram_node(depth, suffix))).alias("node"))
    # Contexts of no or one byte are few and asked for by many keys.
    short = F.col("node") < 4 * NODES
    weights = nodes.select("node", "weight")
    found = steps.where(short).join(F.broadcast(weights.where(short)), "node").union(steps.where(~short).join(weights.where(~short), "node"))
    paths = found.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("node", "weight"))).alias("path"))
    is_gram = lambda x: F.shiftright(x["node"], 48) % 2 == 1
    log = F.aggregate("path", F.lit(UNIFORM), lambda log, x: F.when(is_gram(x), x["weight"]).otherwise(log + x["weight"]))
    return seen.where("log is not null").union(paths.select("key", log.alias("log")))


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)


def slot_table(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each slot the place of its most frequent key, which spares most lookups a binary search."""
    slots, order = np.zeros(1 << SLOT_BITS, dtype=np.int32), np.argsort(counts, kind="stable")
    slots[_slot(keys[order])] = order
    return slots


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, slots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted ``keys``, and their values (0 for the others)."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=bool), np.zeros(len(wanted), dtype=values.dtype)
    if slots is None:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    else:
        at = slots[_slot(wanted)]
        other = np.flatnonzero(keys[at] != wanted)
        at[other] = np.minimum(np.searchsorted(keys, wanted[other]), len(keys) - 1)
    known = keys[at] == wanted
    return known, np.where(known, values[at], 0)


def with_dictionary(spelled: Column, seen: Column, total: int) -> Column:
    """Log10 probability of tokens that occur ``seen`` times among ``total`` training tokens.

    ``spelled`` is their log10 probability under the trie, which counts alone without training tokens.
    """
    if not total:
        return spelled
    by_trie, listed = spelled + float(np.log10(SPELLING)), F.log10(seen * (1 - SPELLING) / total)
    high, low = F.greatest(by_trie, listed), F.least(by_trie, listed)
    return F.when(seen > 0, high + F.log10(1 + F.pow(F.lit(10.0), low - high))).otherwise(by_trie)


def mixed(spelled: np.ndarray, seen: np.ndarray, total: int) -> np.ndarray:
    """``with_dictionary`` for arrays."""
    if not total:
        return spelled
    listed = np.log(np.maximum(seen, np.finfo(np.float64).tiny) / total * (1 - SPELLING))
    return np.logaddexp(spelled * np.log(10) + np.log(SPELLING), np.where(seen > 0, listed, -np.inf)) / np.log(10)


def score_texts(docs: DataFrame, train: DataFrame, keep: list[str]) -> DataFrame:
    """Log10 probability of every text under a model of the ``train`` texts.

    Words are lower-cased (A-Z) and white space between them counts as one
    space. Returns the columns ``keep`` with n_tokens (words plus one end),
    n_known (those that occur in training), train_tokens, base_score (a unigram
word model with add-one smoothing) and score. NULL and empty texts hold the
    end alone. Without training texts every byte is equally likely.
    """
    spark = docs.sparkSession
    counts = staged(corpus_counts(train), "counts")
    texts = train.count()
    words = counts.where("kind = 'word'").select("key", "n")
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = n_words + texts, distinct + (texts > 0)
    # Words and grams with a large enough share of the corpus go to every task; the others are joined.
    # The shares bound their number by HEAD_WORDS and HEAD_GRAMS, and leave as much to join at every corpus size.
    frequent = F.col("n") * HEAD_WORDS >= total
    head = words.where(frequent).toArrow().to_pandas().sort_values("key")
    nodes = staged(trie_nodes(counts.where("kind = 'gram'")), "nodes")
    n_grams = counts.where("kind = 'gram'").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    whole = nodes.where((F.col("node") >= (2 * DEPTH + 1) * NODES) & (F.col("n") * HEAD_GRAMS >= n_grams))
    grams = whole.select((F.col("node") - (2 * DEPTH + 1) * NODES).alias("key"), F.col("weight").cast("float"), "n").toArrow().to_pandas().sort_values("key")
    slots = slot_table(grams["key"].to_numpy(), grams["n"].to_numpy())
    model = spark.sparkContext.broadcast((*(x.to_numpy() for x in (head["key"], head["n"], grams["key"], grams["weight"])), slots))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, seen, gram_keys, gram_logs, slots = model.value
        for batch in text_chunks(batches):
            split = split_words(batch.column("text"), lower=True)
            # Tokens are the words, with the space after each, and one end a text.
            first = split.first + np.arange(batch.num_rows + 1)
            is_word = np.ones(first[-1], dtype=bool)
            is_word[first[1:] - 1] = False
            sizes, hashes = np.ones(len(is_word), dtype=np.int64), np.zeros(len(is_word), dtype=np.int64)
            sizes[is_word] += split.ends - split.starts
            hashes[is_word] = split.hashes.view(np.int64)
            known, times = looked_up(keys, seen, hashes)
            known, times = known | ~is_word, np.where(is_word, times, texts)
            asked = _grams(*byte_stream(split))
            held, logs = looked_up(gram_keys, gram_logs, asked, slots)
            begins = np.cumsum(sizes) - sizes
            spelled, missing = np.add.reduceat(logs.astype(np.float64), begins), np.add.reduceat((~held).astype(np.int64), begins)
            left = ~known | (missing > 0)
            per_text = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[first])
            offsets = lambda x: pa.array(np.concatenate([[0], np.cumsum(x)]), type=pa.int32())
            open_tokens = pa.StructArray.from_arrays(
                [
                    pa.array(hashes[left]),
                    pa.array(times[left], mask=~known[left]),
                    pa.array(spelled[left], type=pa.float32()),
                    pa.ListArray.from_arrays(offsets(missing[left]), pa.array(asked[~held])),
                ],
                names=["key", "n", "spelled", "grams"],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in keep),
                    pa.array(split.counts + 1, type=pa.int64()),
                    pa.array(per_text(known & is_word), type=pa.int64()),
                    pa.array(per_text(np.where(known & is_word, np.log10(times + 1), 0))),
                    pa.array(per_text(np.where(left, 0, mixed(spelled, times, total)))),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(left)])[first], type=pa.int32()), open_tokens),
                ],
                names=[*keep, "n_tokens", "n_head", "head_weight", "score", "open"],
            )

    kept = docs.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
    added = "n_tokens long, n_head long, head_weight double, score double, open array<struct<key:long,n:long,spelled:float,grams:array<long>>>"
    scored = kept.mapInArrow(score, extended(kept, keep, added))
    scored = staged(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    tokens = scored.select("row", F.posexplode("open").alias("at", "token")).select("row", "at", "token.*")
    asked = tokens.select("row", "at", F.explode("grams").alias("key"))
    logs = asked.join(gram_scores(asked.select("key").distinct(), nodes), "key", "left")
    rest = logs.groupBy("row", "at").agg(F.sum(F.coalesce("log", F.lit(UNIFORM))).alias("rest"))
    or_zero = lambda c: F.coalesce(c, F.lit(0))
    # Only tokens with bytes left to look up meet those; the others hold their whole spelling.
    spelled = tokens.where(F.size("grams") > 0).join(rest, ["row", "at"]).select("row", "key", "n", (F.col("spelled") + F.col("rest")).alias("spelled"))
    spelled = spelled.union(tokens.where(F.size("grams") == 0).select("row", "key", "n", F.col("spelled").cast("double")))
    rare = words.where(~frequent).select("key", F.col("n").alias("listed"))
    done = spelled.where("n is not null").select("row", "spelled", "n", F.lit(None).cast("long").alias("listed"))
    done = done.union(spelled.where("n is null").join(rare, "key", "left").select("row", "spelled", or_zero("listed"), "listed"))
    added_up = done.groupBy("row").agg(
        F.count("listed").alias("n_rare"), F.sum(F.log10(F.col("listed") + 1)).alias("rare_weight"), F.sum(with_dictionary(F.col("spelled"), F.col("n"), total)).alias("rest")
    )
    end_weight = float(np.log10(texts + 1))
    return scored.join(added_up, "row", "left").select(
        *keep,
        "n_tokens",
        (F.col("n_head") + or_zero("n_rare") + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("head_weight") + or_zero("rare_weight") + end_weight - F.col("n_tokens") * float(np.log10(total + kinds + 1))).alias("base_score"),
        (F.col("score") + or_zero("rest")).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all stored documents; a seventh of them is held out of training."""
    fold = F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % 7
    docs = stored(spark, tables_dir, "documents").select("doc_id", "text", (fold == 2).alias("held_out"))
    return score_texts(docs, docs.where(~F.col("held_out")), ["doc_id", "held_out"])
