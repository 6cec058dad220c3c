"""Removal of passages that an earlier document, or an earlier place in the same one, already holds.

Texts are taken apart into units: lines, and the sentences of longer lines.
Every three consecutive units form a window, and windows overlap. Windows are
compared by hash over all documents; each later occurrence covers its units,
covered units are merged, and the text is put together from the rest.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.texts import bound

WINDOW_UNITS = 3
# Longer lines are split into sentences, and longer sentences into parts.
UNIT_WORDS = 25
# Possessive, so that a line is read once and only as far as its 26th word.
LONG = rf"^\s*+(?:\S++\s++){{{UNIT_WORDS}}}\S"
WORD_END = r"\s++(?=\S)"
SENTENCE_END = r"[.!?…]['\"’”»)\]]*+\s++(?=\S)|[。！？](?=[^\s。！？])"
# The same for text without the wider marks; looking for ASCII marks alone takes a third of the time.
WIDE_MARKS = "…。！？"
ASCII_SENTENCE_END = r"[.!?]['\"’”»)\]]*+\s++(?=\S)"
# Windows that are most frequent in a sample of the documents are dealt over all tasks.
HOT_WINDOWS = 2000
HOT_SAMPLE = 0.01


def _is_long(text: Column) -> Column:
    """True for more than `UNIT_WORDS` words; most texts are settled by their length."""
    return (F.length(text) > 2 * UNIT_WORDS) & text.rlike(LONG)


def _split_after(line: Column, pattern: str) -> Column:
    """A line cut after every match; a line holds no newline, so that one can mark the cuts."""
    return F.split(F.regexp_replace(line, pattern, "$0\n"), "\n")


def _sentences(line: Column) -> Column:
    wide = functools.reduce(operator.or_, (line.contains(mark) for mark in WIDE_MARKS))
    return F.when(wide, _split_after(line, SENTENCE_END)).otherwise(_split_after(line, ASCII_SENTENCE_END))


def _parts(sentence: Column) -> Column:
    """A sentence in up to three parts of about as many words each, so that a long one fills a window by itself."""

    def dealt(words: Column) -> Column:
        size = F.size(words)
        count = F.least(F.ceil(size / UNIT_WORDS).cast("int"), F.lit(WINDOW_UNITS))
        begin = lambda k: F.floor(k * size / count).cast("int")
        part = lambda k: F.array_join(F.slice(words, begin(k) + 1, begin(k + 1) - begin(k)), "")
        return F.transform(F.sequence(F.lit(0), count - 1), part)

    return F.when(_is_long(sentence), bound(_split_after(sentence, WORD_END), dealt)).otherwise(F.array(sentence))


def _units(text: Column) -> Column:
    """A text's units in order, each with the number of its line; how a line is split depends on that line alone."""

    def split(line: Column) -> Column:
        return F.when(_is_long(line), F.flatten(F.transform(_sentences(line), _parts))).otherwise(F.array(line))

    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.flatten(F.transform(lines, lambda line, i: F.transform(split(line), lambda unit: F.struct(i.alias("line"), unit.alias("text")))))


def _windows(units: Column) -> Column:
    """Hashes and place of every window over the units that hold anything but white space."""

    def within(found: Column) -> Column:
        # Two hashes of 64 bits: one alone would meet by chance in a very large corpus.
        key = lambda i: [found[i + k] for k in range(WINDOW_UNITS)]
        window = lambda i: F.struct(F.xxhash64(*key(i)).alias("h1"), F.xxhash64(F.lit(1), *key(i)).alias("h2"), i.alias("nth"))
        size = F.size(found) - WINDOW_UNITS
        return F.when(size >= 0, F.transform(F.sequence(F.lit(0), F.greatest(size, F.lit(0))), window))

    # A sentence is the same at the end of a line and before another one.
    hashed = F.transform(units, lambda unit: F.when(F.trim(unit["text"]) != "", F.xxhash64(F.rtrim(unit["text"]))))
    return bound(F.array_compact(hashed), within)


def _without(text: Column, covered: Column) -> Column:
    """The text without its covered units, counted among those that are not blank, and the number of lines they were in."""

    def rest(units: Column) -> Column:
        filled = F.array_compact(F.transform(units, lambda unit, i: F.when(F.trim(unit["text"]) != "", i)))
        gone = bound(filled, lambda places: F.transform(covered, lambda nth: places[nth]))
        return bound(gone, lambda gone: F.struct(joined(units, gone).alias("text"), F.size(F.array_distinct(F.transform(gone, lambda i: units[i]["line"]))).alias("n_lines")))

    def joined(units: Column, gone: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(units) - 1), gone)
        begins = lambda kept, i, k: (k > 0) & (units[kept[F.greatest(k - 1, F.lit(0))]]["line"] != units[i]["line"])
        return bound(kept, lambda kept: F.array_join(F.transform(kept, lambda i, k: F.concat(F.when(begins(kept, i, k), "\n").otherwise(""), units[i]["text"])), ""))

    return bound(_units(text), rest)


def _later(docs: DataFrame, hot_sample: float) -> DataFrame:
    """Every window that stands earlier too: its document, its place `nth`, and its `first` place.

    One shuffle brings equal windows together, where the first in order is
    known at once. Windows found often in a sample of the documents would
    fill a task, so they are spread by document, and their first places, at
    most `HOT_WINDOWS`, are joined afterwards. The sample decides only where
    a window is compared, never whether.
    """
    found = lambda rows: rows.select("doc_id", F.xxhash64("text").alias("version"), F.inline(_windows(_units(F.col("text")))))
    often = found(docs.sample(hot_sample, 1)).groupBy("h1", "h2").count().orderBy(F.desc("count"), "h1", "h2").limit(HOT_WINDOWS)
    place = F.struct("doc_id", "version", "nth")
    spread = F.when(F.col("count").isNotNull(), F.xxhash64("doc_id", "version"))
    windows = found(docs).join(F.broadcast(often), ["h1", "h2"], "left").withColumn("spread", spread).drop("count")
    equal = Window.partitionBy("h1", "h2", "spread").orderBy("doc_id", "version", "nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = windows.withColumn("first", F.first(place).over(equal)).where(F.col("spread").isNotNull() | (place != F.col("first"))).checkpoint()
    firsts = placed.where("spread IS NOT NULL").groupBy("h1", "h2").agg(F.min(place).alias("first_of_all"))
    joined = placed.join(F.broadcast(firsts), ["h1", "h2"], "left").withColumn("first", F.coalesce("first_of_all", "first"))
    return joined.where(place != F.col("first")).select("doc_id", "version", "nth", "first")


def without_repeats(docs: DataFrame, hot_sample: float = HOT_SAMPLE) -> DataFrame:
    """The documents with repeated windows cut from `text`, and `n_removed`, the number of lines cut wholly or in part.

    The first occurrence, by doc_id and then by place, stays; null ids come
    first. Lines of over 25 words count as their sentences, and sentences of
    over 25 words as two units, of over 50 as three, so that any lines of over
    50 words together fill a window. Blank lines neither part nor form windows.
    Where a window overlaps its own first occurrence, only the units beyond
    that are cut, so a line repeated without end leaves three. Texts of fewer
    than three units stay as they are, null texts too, and so do rows that
    repeat both id and text of another. All columns of `docs` are kept; one
    named `n_removed` is replaced. The session needs a checkpoint folder.
    """
    later = _later(docs.select("doc_id", "text"), hot_sample)
    version = F.xxhash64("text")
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & F.col("version").eqNullSafe(F.col("first.version"))
    begin = F.when(same, F.greatest("nth", F.col("first.nth") + WINDOW_UNITS)).otherwise(F.col("nth"))
    spans = later.select("doc_id", "version", begin.alias("from"), (F.col("nth") + WINDOW_UNITS - 1).alias("to")).where("from <= to")
    covered = spans.groupBy(F.col("doc_id").alias("of"), F.col("version").alias("its")).agg(F.collect_set(F.struct("from", "to")).alias("spans"))
    covered = covered.select("of", "its", F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["from"], s["to"])))).alias("covered"))
    # The whole row travels as one column, so that none of its names can clash.
    whole = docs.select(F.struct("*").alias("doc"), version.alias("version"))
    joined = whole.join(covered, F.col("doc.doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("its")), "left")
    cut = joined.withColumn("rest", F.when(F.col("covered").isNotNull(), _without(F.col("doc.text"), F.col("covered"))))
    text = F.when(F.col("covered").isNull(), F.col("doc.text")).otherwise(F.col("rest.text"))
    kept = [text.alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "n_removed"]
    return cut.select(*kept, F.coalesce("rest.n_lines", F.lit(0)).alias("n_removed"))
