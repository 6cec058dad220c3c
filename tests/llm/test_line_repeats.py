"""Cut texts against a plain walk over all windows in order, and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.llm import line_repeats


def plain(docs: dict[int, str]) -> dict[int, str]:
    first, texts = {}, {}
    for doc_id, text in sorted(docs.items()):
        lines = text.split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip(" ")]
        gone = set()
        for n in range(len(filled) - 2):
            key = tuple(lines[i] for i in filled[n : n + 3])
            seen = first.setdefault(key, (doc_id, n))
            if seen != (doc_id, n):
                gone.update(range(max(n, seen[1] + 3) if seen[0] == doc_id else n, n + 3))
        texts[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in {filled[g] for g in gone})
    return texts


@pytest.mark.parametrize("hot_sample", [0.0, 0.3, 1.0])
def test_against_a_plain_walk(spark, hot_sample):
    draw = random.Random(3)
    docs = {i: "\n".join(draw.choice(["a", "b", "c", "", " ", "d e"]) for _ in range(draw.randrange(14))) for i in range(150)}
    docs |= {200: "same line\n" * 5000, 201: "w " * 500_000, 202: "x\ny\nz", 203: "before\nx\ny\nz\nafter"}
    found = line_repeats.without_repeats(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), hot_sample).collect()
    assert {r.doc_id: r.text for r in found} == plain(docs)
    assert {r.doc_id: r.text for r in found}[203] == "before\nafter"


def test_odd_rows(spark):
    passage = "one\ntwo\nthree"
    rows = [(None, passage, "a", 1), (1, None, "b", 1), (1, passage + "\nfour", "c", 1), (2, "", None, 1), (5, "p\nq\nr", "d", 1), (5, "p\nq\nr", "e", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, h1 string, covered int")
    found = line_repeats.without_repeats(docs)
    assert found.columns == [*docs.columns, "n_removed"]
    assert {(r.h1, r.text, r.n_removed) for r in found.collect()} == {("a", passage, 0), ("b", None, 0), ("c", "four", 3), (None, "", 0), ("d", "p\nq\nr", 0), ("e", "p\nq\nr", 0)}
    assert line_repeats.without_repeats(docs.limit(0)).collect() == []


def test_long_passages_of_one_or_two_lines(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    sentences = " ".join(f"{words(name, 12)}." for name in "abcde")
    two = f"{words('f', 30)}\n{words('g', 21)}."
    endless = words("h", 51)
    docs = {1: sentences, 2: f"{two}\nown", 3: endless, 11: f"new\n{sentences}\nmore", 12: two, 13: f"{endless}\nlast", 14: f"{words('i', 30)}. {sentences} {words('j', 5)}."}
    docs |= {15: words("a", 12) + ".", 16: f"{words('f', 30)}\nother"}
    found = {r.doc_id: (r.text, r.n_removed) for r in line_repeats.without_repeats(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()}
    cut = {11: ("new\nmore", 1), 12: ("", 2), 13: ("last", 1), 14: (f"{words('i', 30)}. {words('j', 5)}.", 1)}
    assert found == {i: (text, 0) for i, text in docs.items()} | cut


def test_sentences_end_alike_with_and_without_wide_marks(spark):
    text = "One. Two!  Three?) Four.5 'Five.' Six?! Seven.\tEight .Nine. "
    ends = line_repeats.SENTENCE_END, line_repeats.ASCII_SENTENCE_END
    row = spark.range(1).select(*(line_repeats._split_after(F.lit(text), end) for end in ends), line_repeats._sentences(F.lit(text + "十。九…  X"))).first()
    assert row[0] == row[1] and len(row[0]) == 7
    assert row[2] == [*row[0], "十。", "九…  ", "X"]
