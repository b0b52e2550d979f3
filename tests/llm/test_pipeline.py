"""The pipeline's stages keep the documents table's columns and work on one another's results."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, "")
            assert kept.schema.simpleString() == docs.schema.simpleString(), name
            docs = kept
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
        assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.collect()}


def test_run_over_stored_documents(spark, data_dir):
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    sizes = packed.groupBy("sequence_id").sum("length").collect()
    assert sizes and max(r[1] for r in sizes) <= 1024
    assert packed.where("octet_length(ids) = 4 * length").count() == packed.count()
