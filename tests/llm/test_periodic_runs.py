"""Runs against a plain search that tries every period at every place."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.llm import periodic_runs as pr


def plain_runs(words: list, min_words: int = pr.MIN_WORDS) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at + period == len(words) or words[at] != words[at + period]:
                if at + period - start >= max(2 * period, min_words):
                    found.setdefault((start, at + period), period)
                start = at + 1
    return sorted(((start, end, period) for (start, end), period in found.items()), key=lambda run: (run[0], run[2]))


loops = st.tuples(st.lists(st.integers(0, 2), max_size=12), st.lists(st.integers(0, 3), min_size=1, max_size=15), st.integers(0, 90), st.lists(st.integers(0, 2), max_size=12))


@settings(max_examples=500, deadline=None)
@given(st.lists(loops, max_size=3), st.sampled_from([2, 5, 12, 20]))
def test_runs_equal_a_plain_search(parts, min_words):
    words = [w for before, loop, size, after in parts for w in before + (loop * size)[:size] + after]
    assert [tuple(run) for run in pr.find_runs(np.array(words, dtype=np.int64), min_words).tolist()] == plain_runs(words, min_words)


@pytest.mark.parametrize("word", ["ab", "ba"])
def test_squares_at_the_border_of_two_progressions(word):
    # Both halves repeat with period 2, and every odd period has a square in the middle.
    words = [ord(c) for c in word * 20 + word[::-1] * 20]
    assert [tuple(run) for run in pr.find_runs(np.array(words), 12).tolist()] == plain_runs(words)


def test_documents(spark):
    random.seed(5)
    loop = [f"w{i}" for i in range(7)]
    texts = [None, "", " \n", "same " * 12, "same " * 11, " ".join(["x", *loop * 3, "y"]), " ".join(loop * 4000), "  a b " * 30, " ".join(random.choice("ab") for _ in range(300))]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(3, texts[3], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repetition string")
    found = {row.doc_id: row for row in pr.run_digests(docs).collect()}
    whole = {row.doc_id: row.repetition for row in pr.periodic_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = pr.WORD.findall(text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 7)]
        gone = {k for start, end, period in runs for k in range(start + period, end)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert [(r.start, r.start + r.length, r.period) for r in whole[i].runs] == runs
        assert (whole[i].n_words, whole[i].collapsed) == (len(words), kept)
        row = found[i]
        longest = min(((start - end, start, period) for start, end, period in runs), default=None)
        assert row.n_runs == len(runs)
        assert (row.start, row.length, row.period) == ((longest[1], -longest[0], longest[2]) if longest else (None,) * 3)
        assert row.exponent_milli == (-1000 * longest[0] // longest[2] if longest else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{e - s},{p}\n" for s, e, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert pr.run_digests(docs.limit(0)).collect() == []


def test_long_and_short_texts_share_a_search(monkeypatch):
    monkeypatch.setattr(pr, "STEP_WORDS", 20)
    texts = ["a b " * 9, "c", "a b " * 9, "d e f " * 30, None]
    assert [len(row["runs"]) for row in pr._runs_of(texts).to_pylist()] == [1, 0, 1, 1, 0]
