"""The pipeline from raw documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
import pytest


def test_stages_keep_the_columns_and_take_effect(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        left.append(docs.count())
    assert left[0] > left[1] > left[2] == left[3] > 0


def test_run_packs_what_is_left(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus[0])
    assert {"doc_id", "start", "length", "sequence_id", "offset", "ids"} <= set(pieces.columns)
    assert pieces.count() > 0


@pytest.mark.parametrize("kept", ["false", "text is null"])
def test_run_without_good_documents(spark, corpus, tmp_path, kept):
    for name in ("documents", "labels"):
        rows = spark.read.parquet(f"{corpus[0]}/{name}.parquet")
        rows.where(kept if name == "documents" else "true").write.parquet(f"{tmp_path}/{name}.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in pieces.columns and pieces.count() == 0
