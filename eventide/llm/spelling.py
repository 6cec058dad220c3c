"""Grouping spelling variants: words that differ by one character from a far more frequent one.

Near words are found by asymmetric chunks. A word gives two disjoint chunks, its
halves. One edit leaves one of them whole, and a near word that is as long or one
character longer holds it at the same place or one further; of all its positional
grams, only those can match. The rest of both words differs by the same edit, so
that half of the rest is whole too: joined with the chunk, it keeps apart the
many words that share a beginning or an ending. Words that meet are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_LETTERS = "[^a-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_CHARS = 5
MIN_COUNT = 3
# A word is a variant of a near one that occurs at least so many times as often.
FREQUENCY_RATIO = 2


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) of the words of whole texts that have `MIN_CHARS` characters and occur `MIN_COUNT` times, or more.

    Words are runs of Latin letters, with A-Z lower-cased. Null and empty texts
    have none. Words are counted in each task before anything is shuffled.
    """
    words = docs.select(F.explode(F.split(F.translate(text, UPPER, LOWER), NO_LETTERS)).alias("word"))
    counts = words.where(F.char_length("word") >= MIN_CHARS).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= MIN_COUNT)


def _meeting_points(word: Column, longer: int) -> Column:
    """Where a word meets those that are `longer` characters shorter and near to it.

    One point for each quarter that the edit may lie in: the half without it,
    and the other quarter of its own half, as one hash.
    """
    size = F.char_length(word) - longer
    middle = F.floor(size / 2)
    borders = [F.lit(0), F.floor(middle / 2), middle, middle + F.floor((size - middle) / 2), size]
    before = lambda end: F.substring(word, F.lit(1), end.cast("int"))
    after = lambda start: F.substring(word, (start + longer + 1).cast("int"), F.char_length(word))
    return F.array(*(F.xxhash64(size, F.lit(i), before(a), after(b)) for i, (a, b) in enumerate(zip(borders, borders[1:], strict=False))))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all pairs one inserted, deleted or replaced character apart, both ways round."""
    of = lambda longer: words.select("word", "n", F.explode(_meeting_points(F.col("word"), longer)).alias("point"))
    chunks, grams = of(0), of(0).unionAll(of(1)).select("point", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Words of equal length meet twice; one meeting is enough.
    once = (F.char_length("word") < F.char_length("near")) | (F.col("word") < F.col("near"))
    pairs = chunks.join(grams, "point").where(once & (F.levenshtein("word", "near", 1) == 1)).drop("point").distinct()
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms (word, form) lead in the end.

    Every round doubles how far each word has come. Forms never lead back, as
    each is more frequent than the last, so the rounds end.
    """
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def variants(words: DataFrame) -> DataFrame:
    """Each word of (word, n) with the form that it is a variant of, and the root that its forms lead to.

    The form is the most frequent near word, of equal ones the first in code-point
    order, if it occurs at least `FREQUENCY_RATIO` times as often; else form and
    form_n are null. A word without a form is its own root. `n_near` counts near
    words. Words must be distinct; no words give no rows.
    """
    words = words.select("word", "n").checkpoint()
    first = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), first.alias("first"))
    frequent = -F.col("first.rank") >= FREQUENCY_RATIO * F.col("n")
    near = near.select("word", "n_near", F.when(frequent, F.col("first.near")).alias("form"), F.when(frequent, -F.col("first.rank")).alias("form_n")).checkpoint()
    roots = _roots(near.where(F.col("form").isNotNull()))
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")
    )


def document_variants(docs: DataFrame) -> DataFrame:
    """The words of all documents, grouped with their spelling variants."""
    return variants(word_counts(docs))
