"""Languages of held-out documents, and odd texts."""

from pyspark.sql import functions as F

from eventide.llm import language_id

SCHEMA = "doc_id long, text string, lang string, language string"


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language_id.document_languages(docs).join(docs.select("doc_id", "lang"), "doc_id")
    wrong = found.where("held_out and lang is not null and lang != lang_pred").count()
    assert wrong <= 0.02 * found.where("held_out").count()


def test_odd_texts(spark):
    rows = [(i, "the cat and the dog " * 3, "en", None) for i in range(20)] + [(i, "der hund und die katze " * 3, "de", None) for i in range(20, 40)]
    rows += [(90, None, "en", None), (91, "", "de", None), (92, "12 ##", None, None), (93, "und die " * 200_000, None, "x"), (94, "th", None, None), (95, "2² ½ ① Ⅳ", None, None), (96, "½ the cat", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language_id.fit(docs)
    found = {r.doc_id: r.language for r in language_id.identify(docs, model).collect()}
    assert [found[i].lang for i in (0, 25, 90, 91, 92, 93, 95, 96)] == ["en", "de", "und", "und", "und", "de", "und", "en"]
    assert found[90].score == 0 and all(0 <= r.score <= 1 for r in found.values())
    assert language_id.identify(docs.limit(0), model).collect() == []


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None, None)], SCHEMA)
    assert [r.lang_pred for r in language_id.document_languages(docs).collect()] == ["und"]


def test_long_texts_count_like_their_pieces(spark):
    docs = spark.createDataFrame([(1, "abcdefg " * 400_000, "a", None), (2, "hijkl", "b", None)], SCHEMA)
    counts = docs.select("lang", "text").mapInArrow(language_id._count, language_id.COUNTS)
    total = counts.where("lang = 'a' and bucket >= 0").agg(F.sum("n")).first()[0]
    assert total >= 3_200_000
