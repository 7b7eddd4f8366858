"""Group documents whose word shingles overlap by a given Jaccard similarity.

Documents with equal shingle sets form one class and are compared once.

1. Each class gets anchors, each made of the smallest hashes of its set under two
   hash functions. Sets of similarity s share a given anchor with probability
   s ** 2, so a pair at 0.75 misses all of them about once in 10**7 pairs. Sharing
   an anchor makes two classes a candidate pair and decides nothing else.
2. Every class is compared with one pivot per anchor, which joins the bulk of
   any group of near copies without looking at all its pairs.
3. Anchors that still hold several components are searched completely by
   T-occurrence: sets that could reach the threshold must occur in at least T
   posting lists of the query's shingles. The longest lists are set aside
   (DivideSkip), the short ones merged, and the long ones probed by binary search
   only for what the short ones left over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.components import connected_components
from accesslens.llm.sketches import WIDTH_BITS, bit_map, is_set
from accesslens.llm.staging import extended, staged, stored
from accesslens.llm.words import mix, split_words, text_chunks

SHINGLE_WORDS = 5
SIMILARITY = 75  # percent
ANCHORS = 20
BLOCK_SETS = 1000

_FACTORS = mix(np.arange(1, 2 * ANCHORS + 1, dtype=np.uint64)) | np.uint64(1)
_CELL_MASK = (1 << WIDTH_BITS) - 1


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a text of fewer words is one shingle."""
    words = split_words(texts, lower=True)
    begin, shingles = words.windows(size)
    at = np.searchsorted(begin, words.first).tolist()
    for text, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
        own = words.hashes[words.first[text] : words.first[text + 1]]
        if 0 < len(own) < size:
            places = np.arange(1, len(own) + 1, dtype=np.uint64)
            yield mix(mix(own + places).sum(keepdims=True) + np.uint64(len(own)))
        else:
            found = np.sort(shingles[a:b])
            yield found[np.append(True, found[1:] != found[:-1])] if b > a else found


def class_of(shingles: np.ndarray) -> int:
    """A 64-bit name of the set as a whole."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def anchors_of(shingles: np.ndarray) -> np.ndarray:
    lowest = (shingles * _FACTORS[:, None]).min(axis=1)
    return mix(mix(lowest[::2]) + lowest[1::2]).view(np.int64)


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    at = np.searchsorted(b, a)
    return int((b[np.minimum(at, len(b) - 1)] == a).sum())


def similar(common: int, a: int, b: int, percent: int = SIMILARITY) -> bool:
    return 100 * common >= percent * (a + b - common)


def document_classes(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with n_shingles, class and anchors (both NULL for a text without words)."""

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            rows = [
                (len(s), class_of(s), anchors_of(s)) if len(s) else (0, None, None) for s in shingle_sets(batch.column("text"))
            ]
            n, names, anchors = zip(*rows, strict=True)
            columns = [pa.array(n, type=pa.int64()), pa.array(names, type=pa.int64()), pa.array(anchors, type=pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *columns], names=[*keep, "n_shingles", "class", "anchors"])

    texts = docs.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(classes, extended(texts, keep, "n_shingles long, class long, anchors array<long>"))


def sets_of(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(class, shingles) of the wanted ``classes``, made from the texts again.

    A bit map drops most other texts inside the scan, the join drops the rest.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(bit_map(classes, F.col("class").bitwiseAND(F.lit(_CELL_MASK))))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            found = {class_of(s): s.tobytes() for s in shingle_sets(batch.column("text")) if len(s)}
            names = np.array(list(found), dtype=np.int64)
            hit = is_set(wanted.value, names & _CELL_MASK)
            chosen = [x for x, h in zip(found.values(), hit, strict=True) if h]
            yield pa.RecordBatch.from_arrays([pa.array(names[hit]), pa.array(chosen, type=pa.binary())], names=["class", "shingles"])

    found = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(sets, "class long, shingles binary")
    return found.join(classes, "class", "left_semi").groupBy("class").agg(F.first("shingles").alias("shingles"))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes that are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in batch.column(c)] for c in ("left", "right"))
            keep = [similar(overlap(x, y), len(x), len(y), percent) for x, y in zip(left, right, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, type=pa.bool_()))

    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(check, "a long, b long")


def t_occurrence_links(names: np.ndarray, sets: list[np.ndarray], components: np.ndarray, percent: int = SIMILARITY) -> list[tuple[int, int]]:
    """All similar pairs of different components among some sets."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    flat = np.concatenate(sets)
    order = np.lexsort((owner, flat))
    shingles, first = np.unique(flat[order], return_index=True)
    postings, ends = owner[order], np.append(first[1:], len(flat))
    entries = np.repeat(np.arange(len(shingles)), ends - first) * len(sets) + postings
    links = []
    for query, own in enumerate(sets):
        lists = np.searchsorted(shingles, own)
        lists = lists[np.argsort(first[lists] - ends[lists], kind="stable")]  # longest first
        needed = -(-percent * len(own) // 100)
        longest = int(ends[lists[0]] - first[lists[0]])
        aside = min(needed - 1, int(needed / (0.01 * np.log2(longest + 1) + 1)))
        short = lists[aside:]
        width = ends[short] - first[short]
        merged = postings[np.arange(width.sum()) + np.repeat(first[short] - np.cumsum(width) + width, width)]
        common = np.bincount(merged, minlength=len(sets))
        alive = np.flatnonzero((common >= needed - aside) & (components != components[query]) & (np.arange(len(sets)) > query))
        if len(alive) and aside:
            probes = lists[:aside, None] * len(sets) + alive
            at = np.minimum(np.searchsorted(entries, probes), len(entries) - 1)
            common[alive] += (entries[at] == probes).sum(axis=0)
        links += [(int(names[query]), int(names[x])) for x in alive if similar(int(common[x]), len(own), int(sizes[x]), percent)]
    return links


def _search_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links inside each block of ``members`` (block, class, component, n).

    A block of more than BLOCK_SETS classes is cut into parts, and every two
    parts meet in a group of their own, so a group's size is bounded.
    """
    part = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    dealt = (
        members.withColumn("parts", F.ceil(F.col("n") / BLOCK_SETS).cast("int"))
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "class", "component")
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        held = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
        links = t_occurrence_links(group["class"].to_numpy(), held, group["component"].to_numpy(), percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    return dealt.join(sets, "class").groupBy("block", "low", "high").applyInPandas(search, "a long, b long")


def jaccard_groups(docs: DataFrame, keep: list[str], percent: int = SIMILARITY) -> DataFrame:
    """Columns ``keep`` of every row of ``docs`` (doc_id, text) with n_shingles, component_id and group.

    ``group`` is the same number for all members of a group, NULL without words. component_id is the smallest doc_id that links of at least ``percent``
    similarity lead to. Texts are lower-cased (A-Z). NULL texts and texts without
    words have an empty set and are linked with nothing; rows without an id can
    belong to a group but do not name it. ``keep`` has to include doc_id.
    """
    classed = staged(document_classes(docs, keep), "classes")
    classes = classed.where("class is not null").groupBy("class").agg(F.first("anchors").alias("anchors"))
    anchors = staged(classes.select("class", F.posexplode("anchors").alias("k", "anchor")), "anchors")
    # One pivot per anchor: a class can meet several, as each anchor orders them anew.
    shared = anchors.groupBy("k", "anchor").agg(
        F.min_by("class", F.xxhash64("class", "k")).alias("pivot"), F.min("class").alias("low"), F.max("class").alias("high")
    )
    shared = shared.where("low < high").select("k", "anchor", "pivot")
    members = staged(anchors.join(shared, ["k", "anchor"]), "members")
    pairs = members.where("class <> pivot").select(F.col("class").alias("a"), F.col("pivot").alias("b")).distinct()
    sets = staged(sets_of(docs, members.select("class").distinct()), "sets")
    links = staged(verified(pairs, sets, percent), "links")
    joined = connected_components(links).withColumnRenamed("node", "class")
    # What still holds several components is searched completely.
    labelled = members.join(joined, "class", "left").withColumn("component", F.coalesce("component", "class"))
    blocks = labelled.groupBy("k", "anchor").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.bit_xor("class").alias("block"), F.count("*").alias("n")
    )
    blocks = blocks.where("low < high").groupBy("block", "n").agg(F.min(F.struct("k", "anchor")).alias("at"))
    contested = blocks.select("block", "n", "at.k", "at.anchor").join(labelled, ["k", "anchor"])
    more = staged(_search_blocks(contested.select("block", "n", "class", "component"), sets, percent), "links")
    final = connected_components(links.union(more)).withColumnRenamed("node", "class")
    grouped = staged(classed.drop("anchors").join(final, "class", "left").withColumn("component", F.coalesce("component", "class")), "grouped")
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "component", "left").select(
        *keep, "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"), F.col("component").alias("group")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every stored document."""
    return jaccard_groups(stored(spark, tables_dir, "documents"), ["doc_id"]).drop("group")
