"""From stored documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and its result is
written to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import contamination, jaccard, packing, personal_data, quality
from accesslens.llm.staging import staged, stored


def _content() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labelled = quality.training_rows(docs, stored(spark, tables_dir, "labels"))
    judged = quality.classify_quality(docs.select(F.struct("*").alias("row"), "text"), labelled, ["row"])
    return judged.where("predicted = 1").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Documents without words belong to no group and stay; of repeated rows one stays.
    """
    groups = jaccard.jaccard_groups(docs.select("doc_id", "text", _content().alias("content")), ["doc_id", "content"])
    first = groups.where("group is not null").groupBy("group").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "content")).alias("first"))
    kept = first.select("first.doc_id", "first.content").union(groups.where("group is null").select("doc_id", "content")).distinct()
    kept = kept.select(F.col("doc_id").alias("id"), F.col("content").alias("kept_content"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), _content().alias("content"))
    chosen = rows.join(kept, rows["id"].eqNullSafe(kept["id"]) & (F.col("content") == F.col("kept_content")), "left_semi")
    return chosen.dropDuplicates(["id", "content"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    texts = docs.select("text", _content().alias("leaked"))
    leaks = contamination.benchmark_leaks(texts, stored(spark, tables_dir, "benchmark"), ["leaked"]).select("leaked").distinct()
    rows = docs.select(F.struct("*").alias("row"), _content().alias("content"))
    return rows.join(leaks, F.col("content") == F.col("leaked"), "left_anti").select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    clean = personal_data.redact_personal_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of a fixed length."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = stored(spark, tables_dir, "documents")
    for at, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, tables_dir)
        if at < len(STAGES) - 1:
            docs = staged(docs, "corpus")
    return docs
