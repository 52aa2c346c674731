"""The stages from raw documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.corpus import PASSAGE, SCHEMA, odd_documents


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame(odd_documents(), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns, name
        kept.append({r.doc_id for r in docs.collect()})
    language, copies, clean, _ = kept
    assert language == {r[0] for r in odd_documents()} - {0, 1, 2}
    assert language - copies >= {18, 19, 20} and 9 in copies
    assert copies - clean == {23, 24, 25, 26}
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == clean
