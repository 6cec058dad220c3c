"""From raw documents to training tokens: judge, cut repeats, drop copies, drop leaks, encode.

Each stage takes (spark, docs, tables_dir). Its result is written to the
cluster's shared folder and read again as the next one's documents, so a lost
executor never sends work back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import latent_leaks, line_quality, line_repeats, sentence_pieces, simhash
from eventide.llm.queries import tokenizer_model
from eventide.session import run_dir
from eventide.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents whose quality reaches the threshold."""
    model = line_quality.learn(docs, read_table(spark, tables_dir, "labels"))
    return line_quality.scored(docs, model, output="_quality").where(F.col("_quality") >= line_quality.THRESHOLD).drop("_quality")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages that stand earlier in the corpus."""
    return line_repeats.without_repeats(docs).drop("n_removed").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return latent_leaks.with_leaks(docs, read_table(spark, tables_dir, "benchmark"), output="_leaks").where(F.size("_leaks") == 0).drop("_leaks")


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's piece ids, where each piece ends in the text's bytes, and whether decoding gives the text back."""
    coded = sentence_pieces.encode(docs.select("doc_id", "lang", "source", "text"), tokenizer_model(spark))
    text = F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "lang", "source", F.size("pieces.ids").alias("n_tokens"), "pieces.ids", "pieces.ends", (F.col("pieces.decoded") == text).alias("round_trip"))


STAGES = [
    ("quality", good_documents),
    ("repeated passages", without_repeated_passages),
    ("near-duplicates", without_near_duplicates),
    ("benchmark leaks", without_leaks),
    ("pieces", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
