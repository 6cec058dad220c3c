"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either is a weighted sum of the
line's own features and those of its neighbours; one more weight says how
strongly adjacent lines agree. Forward-backward passes give each line's
probability of being good, and a document's score is their mean, weighted by
line length.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import held_out, pieces, text_udf

# Labelled documents learnt from at most, and the longest text among them.
TRAINING_DOCS = 4000
TRAINING_CHARS = 200_000
STEPS = 200
THRESHOLD = 0.3
PUNCTUATION = ".,;:?'\"()-"
SPACE, LOWER, UPPER, DIGIT, MARK, OTHER, NEWLINE = range(7)
CLASSES = 7
OWN = 9


@functools.lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of each code point of the basic plane; higher ones count as other."""

    def of(c: str) -> int:
        if c == "\n":
            return NEWLINE
        if c.isspace():
            return SPACE
        if c.isupper():
            return UPPER
        if c.isalpha():
            return LOWER
        return DIGIT if c.isdigit() else MARK if c in PUNCTUATION else OTHER

    return np.array([of(chr(i)) for i in range(0x10000)], dtype=np.uint8)


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Own features of every line, the lines' lengths, and how many lines each text has."""
    counts = np.array([t.count("\n") + 1 for t in texts], dtype=np.int64)
    first = np.cumsum(counts) - counts
    sums = np.zeros((counts.sum(), CLASSES + 2))
    for rows, group in pieces(texts):
        points = np.frombuffer(("\n".join(group) + "\n").encode("utf-32-le", "replace"), dtype="<u4")
        kinds = np.where(points < 0x10000, _classes()[np.minimum(points, 0xFFFF)], OTHER)
        breaks = kinds == NEWLINE
        line = np.cumsum(breaks) - breaks
        n = int(line[-1]) + 1
        found = np.bincount(line * CLASSES + kinds, minlength=n * CLASSES).reshape(n, CLASSES)
        inside = (kinds != SPACE) & ~breaks
        starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        words = np.bincount(line[starts], minlength=n)
        again = np.zeros(n)
        if len(starts):
            mixed = (points.astype(np.uint64) + np.uint64(977)) ** np.uint64(3) * inside
            hashes = np.add.reduceat(mixed, starts)
            again = np.bincount(line[starts[1:][hashes[1:] == hashes[:-1]]], minlength=n)
        # A long text's next piece goes on in the line where the last one stopped.
        places = []
        for row, piece in zip(rows.tolist(), group, strict=True):
            more = piece.count("\n")
            places.append(np.arange(first[row], first[row] + more + 1))
            first[row] += more
        np.add.at(sums, np.concatenate(places), np.column_stack([found, words, again]))
    chars = sums[:, :NEWLINE].sum(axis=1)
    size, letters, n_words = np.maximum(chars, 1), np.maximum(sums[:, LOWER] + sums[:, UPPER], 1), np.maximum(sums[:, CLASSES], 1)
    own = np.column_stack(
        [
            np.log1p(chars) / 5,
            sums[:, UPPER] / letters,
            sums[:, DIGIT] / size,
            sums[:, MARK] / size,
            np.minimum(5 * sums[:, OTHER] / size, 1),
            sums[:, SPACE] / size,
            np.minimum(chars / n_words / 10, 2),
            sums[:, CLASSES + 1] / n_words,
            chars == 0,
        ]
    )
    return own.astype(np.float32), chars, counts


def with_neighbours(own: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it in its text."""
    last = np.cumsum(counts) - 1
    first = last - counts + 1
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[last] = 0, 0
    ends = np.zeros((len(own), 3), dtype=np.float32)
    ends[first, 0], ends[last, 1], ends[:, 2] = 1, 1, 1
    return np.concatenate([own, before, after, ends], axis=1)


def chain(odds: np.ndarray, counts: np.ndarray, agree: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of all chains at once.

    Their sum is each line's log odds of being good. The forward part includes
    the line's own `odds`, the backward part only what follows.
    """
    order = np.argsort(-counts, kind="stable")
    first, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    alive = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right") if len(sizes) else []
    carry = lambda x: np.logaddexp(x + agree, 0) - np.logaddexp(x, agree)
    forward, backward = odds.astype(np.float64), np.zeros(len(odds))
    for t in range(1, len(alive)):
        at = first[: alive[t]] + t
        forward[at] += carry(forward[at - 1])
    for t in range(len(alive) - 1, 0, -1):
        at = first[: alive[t]] + t
        backward[at - 1] = carry(odds[at] + backward[at])
    return forward, backward


def _share(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


@dataclass
class LineModel:
    """Weights of the features, and of the agreement of adjacent lines."""

    weights: np.ndarray
    agree: float

    def __call__(self, texts: list[str | None]) -> pa.Array:
        own, chars, counts = line_features([t or "" for t in texts])
        if not len(counts):
            return pa.array([], pa.float64())
        good = _share(sum(chain(with_neighbours(own, counts) @ self.weights, counts, self.agree)))
        weight, first = chars + 1, np.cumsum(counts) - counts
        return pa.array(np.clip(np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first), 0, 1))


def fit(own: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = STEPS, penalty: float = 1e-4) -> LineModel:
    """Maximise the likelihood of the labels, each text's label standing for all its lines.

    Texts weigh alike, whatever their number of lines.
    """
    features = with_neighbours(own, counts)
    lines, weight = np.repeat(labels, counts), np.repeat(1 / counts, counts) / len(counts)
    inner = np.ones(len(lines), dtype=bool)
    inner[np.cumsum(counts) - counts] = False
    (later,) = inner.nonzero()
    values = np.zeros(features.shape[1] + 1)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        odds, agree = features @ values[:-1], values[-1]
        forward, backward = chain(odds, counts, agree)
        slope = features.T @ ((lines - _share(forward + backward)) * weight)
        a, b = forward[later - 1], (odds + backward)[later]
        same = _share(agree + np.logaddexp(0, a + b) - np.logaddexp(a, b))
        slope = np.append(slope, ((1 - same) * weight[later]).sum()) - penalty * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values += 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return LineModel(values[:-1], float(values[-1]))


def learn(docs: DataFrame, labels: DataFrame) -> LineModel:
    """A model from a bounded sample of labelled documents that are not held out.

    The sample is the first `TRAINING_DOCS` labels in hash order whose text has
    at most `TRAINING_CHARS` characters. Without any label every line is
    undecided and scores 0.5.
    """
    sample = labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(TRAINING_DOCS)

    def make():
        def run(texts: list[str]) -> pa.Array:
            own, _, counts = line_features([t or "" for t in texts])
            offsets = pa.array(np.append(0, np.cumsum(counts)) * OWN, pa.int32())
            return pa.ListArray.from_arrays(offsets, pa.array(own.ravel()))

        return run

    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where(F.coalesce(F.length("text"), F.lit(0)) <= TRAINING_CHARS)
    rows = chosen.select("doc_id", "quality", text_udf(make, "array<float>")("text").alias("own")).toPandas().sort_values("doc_id")
    if rows.empty:
        return LineModel(np.zeros(3 * OWN + 3), 0.0)
    counts = rows["own"].map(len).to_numpy() // OWN
    return fit(np.concatenate(rows["own"].to_list()).reshape(-1, OWN), counts, rows["quality"].to_numpy(dtype=float))


def scored(docs: DataFrame, model: LineModel, text: str = "text", output: str = "score") -> DataFrame:
    """Add each whole text's quality between 0 and 1; null counts as empty, all other columns stay."""
    return docs.withColumn(output, text_udf(lambda: model, "double")(F.col(text)))


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's score, and whether it is good enough to keep."""
    found = scored(docs.select("doc_id", "text"), learn(docs, labels))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
