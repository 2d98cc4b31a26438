"""The corpus pipeline on the smallest folder: documents keep their columns and no text is made up."""

from __future__ import annotations

import corpus_pipeline


def test_stages_hand_on_documents_and_end_in_token_ids(spark, small_dir):
    docs = given = spark.read.parquet(f"{small_dir}/documents.parquet").cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.schema.names == given.schema.names, name
        assert docs.join(given, given.columns, "left_anti").isEmpty(), name
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert ids.count() == docs.count() and ids.where("size(ids) = 0 or ids is null").isEmpty()
