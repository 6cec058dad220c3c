"""Variants against a plain comparison of every word with every other."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("letters", ["ab", "abcdé", "aÿ"])
def test_variants_equal_a_plain_comparison(spark, letters):
    draw = random.Random(letters)
    words = {"".join(draw.choice(letters) for _ in range(draw.randrange(5, 10))) for _ in range(400)}
    words |= {"a" * size for size in (5, 6, 7, 8, 300, 301)}
    counts = {word: 3 * 2 ** draw.randrange(8) + draw.randrange(2) for word in words}
    found = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = found.collect()
    assert len(rows) == len(counts)
    assert {tuple(r) for r in rows} == plain_variants(counts)


def test_chains_of_forms_lead_to_the_last(spark):
    chain = [("a" * size, 3 * 2**size) for size in range(5, 25)]
    found = spelling.variants(spark.createDataFrame(chain, "word string, n long"))
    assert {r.root for r in found.collect()} == {"a" * 24}


def test_words_of_documents(spark):
    texts = [None, "", "Straße STRASSE straße's", "the Thé, théâtre ÉCOLE École×école", "colour colour colour colour color", "Colour1colour COLOR color", "x" * 20000]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts * 3)], "text string, word long")
    lowered = [run.translate({c: c + 32 for c in range(65, 91)}) for text in texts * 3 for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    counts = {word: n for word, n in Counter(lowered).items() if len(word) >= 5 and n >= 3}
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == set(counts.items())
    found = {r.word: r for r in spelling.document_variants(docs).collect()}
    assert found["color"].form == found["color"].root == "colour"
    assert spelling.document_variants(docs.where(F.lit(False))).collect() == []
