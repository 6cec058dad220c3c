"""The corpus pipeline from documents to pieces on the smallest tables."""

import corpus_pipeline


def test_run(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = corpus_pipeline.run(spark, sf0001).toPandas()
    assert 0 < len(found) < docs.count() and found["doc_id"].is_unique
    assert found["round_trip"].all() and (found["n_tokens"] == found["ids"].map(len)).all()
