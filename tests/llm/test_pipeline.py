"""The whole pipeline on the smallest sample, and on odd rows."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_filter(spark, root):
    folder = os.path.join(root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert out.dtypes == docs.dtypes, name
        docs, counts = out, [*counts, out.count()]
    assert counts[0] > counts[1] == counts[2] > counts[3] >= counts[4] > counts[0] // 2
    final = corpus_pipeline.run(spark, folder)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: r.text for r in final.collect()} == texts


def test_stages_accept_odd_rows(spark, root):
    folder = os.path.join(root, "sf0.001")
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (2, "", "en", "a", 0), (None, "some words", None, "a", 10)]
    docs = spark.createDataFrame(rows, spark.read.parquet(f"{folder}/documents.parquet").schema)
    for empty in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, empty, folder).count() <= empty.count()
