"""The operators over a folder of tables, with the settings used in production.

Each function takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import byte_pairs, host_rules, language_id, latent_leaks, line_quality, line_repeats, personal_data, sentence_pieces, simhash, url_rules
from eventide.session import shared_dir
from eventide.sources import tables

MODEL_FILE = "piece_bpe_32k.model"
BYTE_PAIRS_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table, in a session that has a folder for checkpoints."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return tables.read_table(spark, tables_dir, name)


def tokenizer_model(spark: SparkSession, folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A file of a tokenizer folder, TOKENIZER_DIR by default: the SentencePiece model, if not named otherwise."""
    return sentence_pieces.read_model(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, learnt from labelled documents."""
    return line_quality.document_quality(*(read_table(spark, tables_dir, t) for t in ("documents", "labels")))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages that stand earlier in the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_repeats.without_repeats(docs)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with the items."""
    return latent_leaks.leaked_items(*(read_table(spark, tables_dir, t) for t in ("documents", "benchmark")))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded into pieces and decoded again, as counts and digests."""
    return sentence_pieces.piece_digests(read_table(spark, tables_dir, "documents"), tokenizer_model(spark))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by allow and block rules."""
    return url_rules.page_verdicts(read_table(spark, tables_dir, "pages"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.document_spans(read_table(spark, tables_dir, "documents"))


def host_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document measured, and judged together with its host."""
    return host_rules.document_verdicts(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language."""
    return language_id.document_languages(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded into byte-pair tokens and decoded again, as counts and digests."""
    return byte_pairs.token_digests(read_table(spark, tables_dir, "documents"), tokenizer_model(spark, name=BYTE_PAIRS_FILE))
