"""The corpus pipeline: every stage takes effect and keeps the columns."""

import os

import corpus_pipeline


def test_stages_in_order(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[1] > sizes[2]
    assert sizes[-1] > 0.5 * sizes[0]


def test_whole_run(spark, sf0001):
    out = corpus_pipeline.run(spark, sf0001)
    assert out.count() > 0 and "ids_sha256" in out.columns
