"""Shared pieces of the text operators: vectorised functions over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points that one step of a vectorised function holds at a time.
STEP_CHARS = 1_000_000


def text_udf(make: Callable[[], Callable[[list], pa.Array]], return_type: str):
    """An Arrow-batched column function over texts.

    `make` runs once per task (to load a model, say) and returns the function
    that turns a list of texts, nulls included, into an Arrow array. Marked
    non-deterministic so that a filter on its result does not run it again.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = make()
        for batch in batches:
            yield function(batch.to_pylist())

    return F.arrow_udf(run, return_type).asNondeterministic()


def pieces(texts: list[str], overlap: int = 0, step: int = STEP_CHARS) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Whole texts as bounded groups of pieces: (row of each piece, pieces).

    Short texts are grouped, long ones are cut into pieces that share
    `overlap` characters, so that memory stays bounded and no text is shortened.
    """
    rows, group, size = [], [], 0
    for row, text in enumerate(texts):
        at = 0
        while True:
            piece = text[at : at + step + overlap]
            if group and size + len(piece) > step:
                yield np.array(rows), group
                rows, group, size = [], [], 0
            rows.append(row)
            group.append(piece)
            size += len(piece)
            at += step
            if at + overlap >= len(text):
                break
    if group:
        yield np.array(rows), group


def grouped(items: Iterable[list | str], limit: int) -> Iterator[list]:
    """Whole texts or lists of words, in order, in groups of at most `limit` characters or words; a longer one is alone."""
    group, size = [], 0
    for item in items:
        if group and size + len(item) > limit:
            yield group
            group, size = [], 0
        group.append(item)
        size += len(item)
    if group:
        yield group


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` applied to a value that is computed once, however often the expression names it."""
    return F.transform(F.array(value), use)[0]


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the documents kept out of training: those of the first of `folds` hash folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0
