"""The corpus pipeline over a small data folder."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_keeps_clean_documents_and_their_columns(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, odd_dir)
    assert result.columns[: len(documents.columns)] == documents.columns
    assert result.where("not round_trip").isEmpty()
    assert 0.7 * documents.count() < result.count() < documents.count()
    assert result.count() == result.select("doc_id").distinct().count()
