"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text in parallel and sums them
per language and hash bucket; the matrix of log probabilities has a fixed
number of rows and is sent to the tasks, which score whole texts with numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import held_out, pieces, text_udf

BUCKETS = 1 << 15
SMOOTHING = 0.5
UNKNOWN = "und"
# Letters, and the few numbers such as ² and ½ that are no decimal digits.
LETTER = re.compile(r"[^\W\d_]")
COUNTS = "lang string, bucket int, n bigint"


def buckets(group: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the character trigrams of a group of pieces, and where each piece's begin.

    Every piece stands between two spaces on either side, so that short ones have trigrams too.
    """
    padded = [f"  {p.lower()}  " for p in group]
    # Lower-casing can change a text's length, so the padded pieces are measured.
    starts = np.cumsum([0, *(len(p) for p in padded[:-1])])
    points = np.frombuffer("".join([*padded, "  "]).encode("utf-32-le", "replace"), dtype="<u4")
    mixed = points[:-2] * np.uint32(0x9E3779B1) ^ points[1:-1] * np.uint32(0x85EBCA77) ^ points[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    return mixed & np.uint32(BUCKETS - 1), starts


@dataclass
class LanguageModel:
    """Languages in order, their log priors, and log probabilities by bucket and language."""

    languages: list[str]
    priors: np.ndarray
    logs: np.ndarray

    def __call__(self, texts: list[str | None]) -> pa.Array:
        plain = [t or "" for t in texts]
        totals = np.tile(self.priors, (len(plain), 1))
        for rows, group in pieces(plain, overlap=2):
            found, starts = buckets(group)
            np.add.at(totals, rows, np.add.reduceat(self.logs[found], starts, axis=0, dtype=np.float64))
        best = totals.argmax(axis=1)
        scores = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        known = [any(found[0].isalpha() for found in LETTER.finditer(t)) for t in plain]
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(known, scores, 0.0))], ["lang", "score"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of one task's texts by language; bucket -1 counts the texts."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        by_lang: dict[str, list[str]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            own = counts.setdefault(lang, np.zeros(BUCKETS + 1, dtype=np.int64))
            own[-1] += len(texts)
            for _, group in pieces(texts, overlap=2):
                own[:-1] += np.bincount(buckets(group)[0], minlength=BUCKETS)
    for lang, own in counts.items():
        (used,) = own.nonzero()
        named = np.where(used == BUCKETS, -1, used).astype(np.int32)
        yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array(named), pa.array(own[used])], ["lang", "bucket", "n"])


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row that has a text and a language.

    What comes back to the driver is one sum per language and used bucket,
    at most `BUCKETS` + 1 per language however large the corpus. A corpus
    without such rows gives a model that answers `und`.
    """
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sums = known.mapInArrow(_count, COUNTS).groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique()) or [UNKNOWN]
    counts = np.zeros((BUCKETS + 1, len(languages)))
    if len(sums):
        counts[sums["bucket"].to_numpy(), np.searchsorted(languages, sums["lang"])] = sums["n"]
    texts, counts = counts[-1] + 1, counts[:-1] + SMOOTHING
    return LanguageModel([str(x) for x in languages], np.log(texts / texts.sum()), np.log(counts / counts.sum(axis=0)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", output: str = "language") -> DataFrame:
    """Add a struct column: the likeliest language and its posterior probability.

    A null text, or one without any letter, is `und` with score 0. Of equally
    likely languages the first in the model's order is taken. Every
    column of `docs` stays; one already named like `output` is replaced.
    """
    return docs.withColumn(output, text_udf(lambda: model, "struct<lang:string,score:double>")(F.col(text)))


def document_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language with a model learnt from the documents not held out."""
    model = fit(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
