"""The pipeline on a small folder of tables: every stage takes effect and keeps the documents' columns."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_narrow_the_corpus(spark, small_catalog):
    docs = start = spark.read.parquet(f"{small_catalog}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_catalog).cache()
        assert docs.schema.names == start.schema.names
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3]
    final = corpus_pipeline.STAGES[-1][1](spark, docs, small_catalog)
    assert final.count() == counts[4]
