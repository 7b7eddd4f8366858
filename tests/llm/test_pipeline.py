"""The whole corpus pipeline on stored tables with odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, sf001)
        assert kept.columns == docs.columns
        kept = spark.createDataFrame(kept.collect(), docs.schema)
        assert 0 < kept.count() <= before.count()
    assert kept.count() > 0.7 * docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf001)
    assert packed.select("doc_id").distinct().count() == kept.count()
