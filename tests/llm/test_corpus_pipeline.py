"""The corpus pipeline: what each stage takes away stays away, and the rest is packed whole."""

from __future__ import annotations

import corpus_pipeline
from onhand.llm.leaks import find_leaks
from onhand.llm.similar import similar_documents
from onhand.sources.tables import read_table


def test_stages_build_on_each_other(spark, sf001, scratch_dir):
    docs = read_table(spark, sf001, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf001).write.parquet(f"{scratch_dir}/{name}")
        if name == "packing":
            break
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] > counts[4] > 0
    assert find_leaks(docs, read_table(spark, sf001, "benchmark")).count() == 0
    assert similar_documents(docs).where("component_id < doc_id").count() == 0
    packed = spark.read.parquet(f"{scratch_dir}/packing")
    assert packed.select("doc_id").distinct().count() == counts[4]
