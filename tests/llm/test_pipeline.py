"""The corpus pipeline keeps clean documents and drops what its stages are for."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").withColumn("n_hit", F.lit("clashing name"))
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small).cache()
        assert docs.columns == columns
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept <= ids and len(kept) > 0.85 * len(ids)
        assert len(kept) == len(ids) if name == "line_dedup" else len(kept) < len(ids)
        ids = kept
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, small).collect()} == ids
