"""Benchmark passages found in documents, paraphrases included, by latent semantic retrieval.

Passages are weighted by TF-IDF over hashed words. One pass over the corpus
multiplies its passage matrix with random directions; a small decomposition
of the result gives the leading singular vectors. Passages and benchmark items
meet in that latent space by cosine, and every candidate is then checked on
its words: the longest common subsequence with the item, and the item's answer.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import pieces, text_udf

BUCKET_BITS = 12
DIRECTIONS = 128
SEED = 7
# Passages begin every STEP words and are twice as long.
STEP = 16
ITEM_WORDS = 48
# A passage with 0.6 of an item's words has about 0.45 at the worst offset; this leaves room for uneven weights.
MIN_COSINE = 0.4
# Shares of an item's words found in order: enough alone, and enough with its answer.
COPY_SHARE = 0.8
PARAPHRASE_SHARE = 0.6
# Shorter items must stand in a text word for word; those below the second bound can't be told from ordinary language.
MIN_WORDS = 8
MIN_EXACT_WORDS = 4
# Benchmark text sent to the tasks at once; a larger benchmark takes more passes.
BLOCK_BYTES = 16_000_000
STEP_CHARS = 250_000
LEAKS = "array<struct<item_id:bigint,share:double>>"

LETTERS = np.array([i >= 0x80 or chr(i).isalnum() for i in range(256)])
PRIME = 0x9E3779B97F4A7C15


@functools.lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    factors = np.full(1 << bits, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each lower-cased word, and the text that each belongs to."""
    coded = [t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join(coded) + b" ", dtype=np.uint8)
    letters = LETTERS[data]
    edges = np.flatnonzero(letters[1:] != letters[:-1]) + 1
    edges = np.concatenate([[0], edges]) if letters[0] else edges
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is a difference of prefix sums, moved back to the start.
    bits = max(18, int(len(data)).bit_length())
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum((data + np.uint64(1)) * _powers(PRIME, bits)[: len(data)], dtype=np.uint64)])
    hashes = (sums[ends] - sums[starts]) * _powers(pow(PRIME, -1, 1 << 64), bits)[starts]
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes, np.searchsorted(np.cumsum([len(c) + 1 for c in coded]), starts, side="right")


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.uint16)


def _begins(text_of: np.ndarray, step: int) -> np.ndarray:
    """Where every stretch of `step` words begins; none crosses texts."""
    first = np.searchsorted(text_of, text_of)
    return np.flatnonzero((np.arange(len(text_of)) - first) % step == 0)


def _projected(basis: np.ndarray, buckets: np.ndarray, begins: np.ndarray, step: int) -> np.ndarray:
    """Sums of the basis rows of each stretch of at most `step` words."""
    sizes = np.diff(np.append(begins, len(buckets)))
    # Short stretches are filled up with a bucket of zeros, so that all have one shape.
    places = np.full(len(begins) * step, len(basis) - 1, dtype=np.uint16)
    places[np.arange(len(buckets)) + np.repeat(np.arange(len(begins)) * step - begins, sizes)] = buckets
    return basis[places].reshape(len(begins), step, -1).sum(axis=1)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of the words of a group of texts, the passage of each, and where passages begin."""
    for batch in batches:
        for _, group in pieces([t for t in batch["text"].to_pylist() if t], step=STEP_CHARS):
            hashes, text_of = hashed_words(group)
            if len(hashes):
                begins = _begins(text_of, 2 * STEP)
                yield _buckets(hashes), np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(hashes)))), begins


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages that hold each bucket; bucket -1 counts all passages."""
    size, counts, total = 1 << BUCKET_BITS, np.zeros(1 << BUCKET_BITS, dtype=np.int64), 0
    for buckets, passage, begins in _groups(batches):
        held = np.zeros((len(begins), size), dtype=bool)
        held[passage, buckets] = True
        counts += held.sum(axis=0)
        total += len(begins)
    (used,) = counts.nonzero()
    yield pa.record_batch([pa.array(np.append(used, -1).astype(np.int32)), pa.array(np.append(counts[used], total))], ["bucket", "n"])


def _products(weights: np.ndarray, directions: np.ndarray):
    """Each task's share of the passage matrix's square times the random directions."""
    weighted = np.vstack([weights[:, None] * directions, np.zeros(directions.shape[1])]).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(directions.shape[::-1])
        for buckets, passage, begins in _groups(batches):
            seen = _projected(weighted, buckets, begins, 2 * STEP)
            seen /= np.maximum(np.bincount(passage, weights[buckets] ** 2), 1e-9)[:, None]
            for sums, values in zip(total, np.ascontiguousarray(seen.T), strict=True):
                sums += np.bincount(buckets, values[passage], minlength=len(weights))
        total = total.T * weights[:, None]
        (used,) = total.any(axis=1).nonzero()
        values = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1) * total.shape[1], pa.int32()), pa.array(total[used].ravel()))
        yield pa.record_batch([pa.array(used.astype(np.int32)), values], ["bucket", "sums"])

    return run


def latent_basis(docs: DataFrame, text: str = "text") -> np.ndarray:
    """From buckets to latent coordinates: TF-IDF weights times scaled singular vectors, and a last row of zeros.

    Covers every passage of every text. The driver gets one row for each
    bucket, a fixed number. A corpus without words gives coordinates of zero.
    """
    texts = docs.select(F.col(text).alias("text"))
    size = 1 << BUCKET_BITS
    found = texts.mapInArrow(_frequencies, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size + 1)
    counts[found["bucket"].to_numpy(dtype=int)] = found["n"]
    weights = np.log1p(counts[-1] / (1 + counts[:-1]))
    directions = np.random.default_rng(SEED).normal(size=(size, DIRECTIONS))
    parts = texts.mapInArrow(_products(weights, directions), "bucket int, sums array<double>")
    rows = parts.groupBy("bucket").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).toPandas()
    basis = np.zeros((size, DIRECTIONS))
    if len(rows):
        basis[rows["bucket"].to_numpy()] = np.stack(rows["sums"].to_list())
    core = directions.T @ basis
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    kept = values > max(values[-1], 1e-9) * 1e-6
    left, scale, _ = np.linalg.svd(basis @ (vectors[:, kept] / np.sqrt(values[kept])), full_matrices=False)
    scaled = weights[:, None] * left / np.maximum(scale, scale.max(initial=1e-9) * 1e-3)
    return np.vstack([scaled, np.zeros(scaled.shape[1])]).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def common(masks: dict[int, int], words: list[int]) -> int:
    """Positions in `masks` that a longest common subsequence with `words` leaves out, as set bits."""
    rest = (1 << masks["size"]) - 1
    full = rest
    for word in words:
        if mask := masks.get(word):
            met = rest & mask
            rest = (rest + met | rest - met) & full
    return rest


def _masks(words: list[int]) -> dict:
    masks: dict = {"size": len(words)}
    for i, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << i
    return masks


def _share(masks: dict, words: list[int]) -> float:
    return 1 - common(masks, words).bit_count() / masks["size"]


def _sequences(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` consecutive words."""
    count = max(0, len(hashes) - size + 1)
    return sum((hashes[k : k + count] * np.uint64(pow(PRIME, k + 1, 1 << 64)) for k in range(size)), np.zeros(count, dtype=np.uint64))


@dataclass
class Benchmark:
    """Items to look for: ids, texts, and the basis of the latent space."""

    items: list[tuple[int, str]]
    basis: np.ndarray

    def __post_init__(self):
        self.words, self.answers, vectors, self.owner = [], [], [], []
        self.ids, bounds = [], []
        self.exact: dict[int, dict[int, list[int]]] = {}
        for item_id, text in self.items:
            hashes, _ = hashed_words([text])
            if len(hashes) < MIN_WORDS:
                if len(hashes) >= MIN_EXACT_WORDS:
                    self.exact.setdefault(len(hashes), {}).setdefault(int(_sequences(hashes, len(hashes))[0]), []).append(len(self.ids))
                    self.ids.append(item_id)
                    self.words.append(_masks(hashes.tolist()))
                    self.answers.append(self.words[-1])
                continue
            # Items carry no separate answer: it is what their last sentence says.
            last = [s for s in re.split(r"[.?!\n]+", text) if len(hashed_words([s])[0])][-1]
            for at in range(0, max(1, len(hashes) - STEP), ITEM_WORDS):
                vectors.append(self.basis[_buckets(hashes[at : at + ITEM_WORDS])].sum(axis=0))
                self.owner.append(len(self.ids))
                # A short item fills only part of a passage.
                bounds.append(min(MIN_COSINE, 0.9 * PARAPHRASE_SHARE * (len(hashes) / (2 * STEP)) ** 0.5))
            self.ids.append(item_id)
            self.words.append(_masks(hashes.tolist()))
            self.answers.append(_masks(hashed_words([last])[0].tolist()))
        self.vectors = _unit(np.array(vectors, dtype=np.float32).reshape(-1, self.basis.shape[1]))
        self.owner = np.array(self.owner, dtype=np.int64)
        self.bounds = np.array(bounds, dtype=np.float32)
        self.overlap = max((len(t) for _, t in self.items), default=0) * 2

    def candidates(self, hashes: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, first word) of every passage near an item."""
        begins = _begins(text_of, STEP)
        blocks, owner = _projected(self.basis, _buckets(hashes), begins, STEP), text_of[begins]
        follows = np.flatnonzero(owner[1:] == owner[:-1])
        passages = blocks.copy()
        passages[follows] += blocks[follows + 1]
        passages = _unit(passages)
        for at in range(0, len(self.vectors), 4096):
            rows, near = np.nonzero(passages @ self.vectors[at : at + 4096].T >= self.bounds[at : at + 4096])
            yield from zip(owner[rows].tolist(), self.owner[near + at].tolist(), begins[rows].tolist(), strict=True)

    def copies(self, hashes: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[int, int]]:
        """(text, item) of every short item that stands in a text word for word."""
        for size, known in self.exact.items():
            sequences = _sequences(hashes, size)
            for at in np.flatnonzero(np.isin(sequences, np.array(list(known), dtype=np.uint64))):
                if text_of[at] == text_of[at + size - 1]:
                    yield from ((int(text_of[at]), item) for item in known[int(sequences[at])])

    def __call__(self, texts: list[str | None]) -> pa.Array:
        found: list[dict[int, float]] = [{} for _ in texts]
        for rows, group in pieces([t or "" for t in texts], overlap=self.overlap, step=STEP_CHARS):
            hashes, text_of = hashed_words(group)
            if not len(hashes):
                continue
            for text, item in self.copies(hashes, text_of):
                found[rows[text]][item] = 1.0
            if not len(self.vectors):
                continue
            bounds = np.searchsorted(text_of, np.arange(len(group) + 1))
            for text, item, at in self.candidates(hashes, text_of):
                known = found[rows[text]]
                if known.get(item, 0) >= COPY_SHARE:
                    continue
                size = self.words[item]["size"]
                near = hashes[max(at - size, bounds[text]) : min(at + 2 * STEP + size, bounds[text + 1])].tolist()
                share = _share(self.words[item], near)
                if share >= COPY_SHARE or share >= PARAPHRASE_SHARE and _share(self.answers[item], near) >= COPY_SHARE:
                    known[item] = max(share, known.get(item, 0))
        return pa.array([[{"item_id": self.ids[i], "share": s} for i, s in sorted(f.items())] for f in found], pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64())])))


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", output: str = "leaks") -> DataFrame:
    """Add the benchmark items that each whole text holds, with the share of the item's words found in order.

    A text holds an item if at least 0.8 of its words appear in order in one
    place, or 0.6 of them together with its last sentence. Items of four to
    seven words must stand there word for word; shorter ones are left out. Null and empty texts hold none. All other
    columns stay; one named like `output` is replaced.
    """
    items = benchmark.select("item_id", "text").dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    basis = latent_basis(docs, text)
    columns = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = [(r.item_id, r.text) for r in part.orderBy("item_id", "text").collect()]
        columns.append(text_udf(functools.partial(Benchmark, rows, basis), LEAKS)(F.col(text)))
    return docs.withColumn(output, F.flatten(F.array(*columns)))


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it holds."""
    return with_leaks(docs.select("doc_id", "text"), benchmark).select("doc_id", F.inline("leaks")).distinct()
