"""The stages run one after the other and keep the columns of documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    clean = {r.doc_id for r in docs.collect() if len(set((r.text or "").split())) > 60}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = spark.createDataFrame(stage(spark, docs, sf_small).collect(), docs.schema)
        assert docs.columns == columns, name
    kept = {r.doc_id for r in docs.collect()}
    assert len(kept & clean) > 0.7 * len(clean) and docs.count() == len(kept)
    result = corpus_pipeline.run(spark, sf_small).collect()
    assert result and all(r.round_trip for r in result) and {r.doc_id for r in result} <= kept


def test_odd_rows_and_empty_table(spark, odd, sf_small):
    assert corpus_pipeline.run(spark, odd).count() > 0
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_small).count() == 0, name
