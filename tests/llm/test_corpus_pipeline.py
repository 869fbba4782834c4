"""The whole pipeline over a small data set."""

import os

import corpus_pipeline


def test_stages_only_take_away_and_tokens_decode_to_what_is_left(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    left, before = docs, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder)
        assert left.columns == docs.columns, name
        after = left.count()
        assert 0 < after <= before, name
        before = after
    texts = {r.doc_id: r.text for r in left.collect()}
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id: r.text for r in tokens} == {i: t or "" for i, t in texts.items()}


def test_stages_accept_an_empty_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    none = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
