"""Stretches of words that repeat with a fixed period, found by internal pattern matching.

A run with period q holds every word again q words later. Dyadic blocks, of 4,
8, 16, … words, lie in a grid over each text. A run is long enough to hold a
block of about half its period together with the same block one period on, so
it is found by asking where each block occurs in the windows that follow it. The
suffix array keeps the occurrences of a block together, and a wavelet tree over
it gives the next one at or after a place. Occurrences in one window that overlap
by half or more form a progression. Every distance from a block to an occurrence
is a candidate period, extended in both directions as far as it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import grouped, text_udf

MIN_WORDS = 12
WORD = re.compile(r"[^ \t-\r]+")
# Words of several texts that are searched together; a longer text is searched alone.
STEP_WORDS = 100_000
RESULT = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


class SuffixIndex:
    """Suffixes of one or more texts in order, and names for all stretches of 1, 2, 4, … words.

    `names[k][i]` is the first place in suffix order of those that begin with
    the 2^k words at i, so equal stretches have equal names, and `sizes[k]` is
    how many have each name. Words of different texts must differ. Names end
    where no longer stretch occurs twice.
    """

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.order = np.argsort(words)
        name = np.empty(n, dtype=np.int64)
        name[self.order] = _group_starts(words[self.order])
        self.names, self.sizes = [name], [np.bincount(name, minlength=n)]
        while (half := 1 << len(self.names) - 1) * 2 <= n:
            # Only suffixes that share their name need sorting by what follows.
            shared = np.flatnonzero(self.sizes[-1][name[self.order]] > 1)
            if not len(shared):
                break
            suffixes = self.order[shared]
            after = np.where(suffixes + half < n, name[np.minimum(suffixes + half, n - 1)] + 1, 0)
            key = name[suffixes] * (n + 1) + after
            by_key = np.argsort(key)
            suffixes = self.order[shared] = suffixes[by_key]
            name = name.copy()
            name[suffixes] = shared[_group_starts(key[by_key])]
            self.names.append(name)
            self.sizes.append(np.bincount(name, minlength=n))

    def equal_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from a on equal those from b on."""
        a, b, n, first = a.copy(), b.copy(), len(self.order), a
        for k in reversed(range(len(self.names))):
            same = (b < n) & (self.names[k][np.minimum(a, n - 1)] == self.names[k][np.minimum(b, n - 1)])
            a += same << k
            b += same << k
        return a - first

    def equal_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before a, going back, equal those before b."""
        a, b, first = a.copy(), b.copy(), a
        for k in reversed(range(len(self.names))):
            same = (a >= 1 << k) & (self.names[k][np.maximum(a - (1 << k), 0)] == self.names[k][np.maximum(b - (1 << k), 0)])
            a -= same << k
            b -= same << k
        return first - a


def _group_starts(ordered: np.ndarray) -> np.ndarray:
    """For each place of a sorted array, the first place with the same value."""
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    return np.maximum.accumulate(np.where(first, np.arange(len(ordered)), 0))


class WaveletTree:
    """Range successors: the least value that is at least x among the places [low, high)."""

    def __init__(self, values: np.ndarray, limit: int):
        self.limit, self.levels = limit, []
        for bit in reversed(range(limit.bit_length())):
            ones = (values >> bit & 1).astype(bool)
            zeros_before = np.concatenate([[0], np.cumsum(~ones)])
            self.levels.append((bit, zeros_before, zeros_before[-1]))
            values = np.concatenate([values[~ones], values[ones]])

    def _below(self, low: np.ndarray, high: np.ndarray, x: np.ndarray) -> np.ndarray:
        count = np.zeros_like(x)
        for bit, zeros, all_zeros in self.levels:
            one, low_zeros, high_zeros = x >> bit & 1 == 1, zeros[low], zeros[high]
            count += np.where(one, high_zeros - low_zeros, 0)
            low = np.where(one, all_zeros + low - low_zeros, low_zeros)
            high = np.where(one, all_zeros + high - high_zeros, high_zeros)
        return count

    def successor(self, low: np.ndarray, high: np.ndarray, x: np.ndarray) -> np.ndarray:
        """The successors, or `limit` where there is none."""
        x = np.minimum(x, self.limit)
        nth = self._below(low, high, x)
        none = nth >= high - low
        value = np.zeros_like(x)
        for bit, zeros, all_zeros in self.levels:
            low_zeros, high_zeros = zeros[low], zeros[high]
            one = nth >= high_zeros - low_zeros
            nth = nth - np.where(one, high_zeros - low_zeros, 0)
            value += one << bit
            low = np.where(one, all_zeros + low - low_zeros, low_zeros)
            high = np.where(one, all_zeros + high - high_zeros, high_zeros)
        return np.where(none, self.limit, value)


def _occurrences(index: SuffixIndex, tree: WaveletTree, blocks: np.ndarray, groups: tuple[np.ndarray, np.ndarray], size: int, window: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(block, occurrence) for the occurrences that begin in the `size` places from `window` words after each block."""
    first = tree.successor(*groups, blocks + window)
    end = blocks + window + size
    found = first < np.minimum(end, tree.limit)
    blocks, first, end, low, high = (x[found] for x in (blocks, first, end, *groups))
    yield blocks, first
    second = tree.successor(low, high, first + 1)
    found = second < np.minimum(end, tree.limit)
    blocks, first, second, end = (x[found] for x in (blocks, first, second, end))
    step = second - first
    apart = 2 * step > size
    yield blocks[apart], second[apart]
    # A progression: it goes on as far as its words repeat with its step.
    blocks, first, second, end, step = (x[~apart] for x in (blocks, first, second, end, step))
    # Where it begins within the block's own stretch, its step is the period of all, found by a smaller block.
    new = index.equal_after(blocks, blocks + step) < first - blocks
    blocks, first, second, end, step = (x[new] for x in (blocks, first, second, end, step))
    last = np.minimum(second + index.equal_after(first, second) - size, end - 1)
    more = (last - first) // step
    nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    yield np.repeat(blocks, more), np.repeat(first, more) + nth * np.repeat(step, more)


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All maximal runs as rows (start, end, period), by start and then period.

    `words` are numbers; those of different texts must differ. A run has at
    least `min_words` words and twice its smallest period.
    """
    none = np.zeros((0, 3), dtype=np.int64)
    if len(words) < min_words:
        return none
    index = SuffixIndex(words)
    smallest = 0
    while 3 << smallest <= (min_words + 1) // 2 + 1:
        smallest += 1
    if smallest >= len(index.names):
        return none
    # Only stretches that occur again can be found: the tree leaves out all others.
    again = index.sizes[smallest][index.names[smallest][index.order]] > 1
    place = np.concatenate([[0], np.cumsum(again)])
    tree = WaveletTree(index.order[again], len(words))
    found = [none]
    for k in range(smallest, len(index.names)):
        size, names = 1 << k, index.names[k]
        blocks = np.arange(0, len(words), max(size // 2, 1))
        blocks = blocks[index.sizes[k][names[blocks]] > 1]
        if not len(blocks):
            continue
        low = names[blocks]
        groups = place[low], place[low + index.sizes[k][low]]
        # Blocks of half the size see to shorter periods; the smallest ones see to all.
        for window in range(1 if k == smallest else (3 * size + 1) // 2 - 1, 3 * size - 1, size):
            for block, other in _occurrences(index, tree, blocks, groups, size, window):
                start, end = block - index.equal_before(block, other), other + index.equal_after(block, other)
                period = other - block
                long = end - start >= np.maximum(2 * period, min_words)
                found.append(np.stack([start, end, period], axis=1)[long])
    runs = np.unique(np.concatenate(found), axis=0)
    # Multiples of a run's period give the same stretch; the smallest comes first.
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(group: list[list[str]]) -> Iterator[tuple[int, np.ndarray, str]]:
    """Each text's number of words, its runs by word number, and the text without the repetitions."""
    sizes = np.array([len(words) for words in group])
    codes = pa.array([w for words in group for w in words], pa.string()).dictionary_encode()
    # The text's number goes before the word's, so that texts have no words in common.
    numbers = np.repeat(np.arange(len(group)), sizes) * (len(codes.dictionary) + 1) + codes.indices.to_numpy()
    runs, begins = find_runs(numbers), np.cumsum(sizes) - sizes
    of_text = np.searchsorted(begins + sizes, runs[:, 0], side="right")
    first = np.searchsorted(of_text, np.arange(len(group) + 1))
    for i, words in enumerate(group):
        size = len(words)
        own = runs[first[i] : first[i + 1]] - [begins[i], begins[i], 0]
        if len(own):
            change = np.zeros(size + 1, dtype=np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 1], -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
        yield size, own, " ".join(words)


def _runs_of(texts: list[str | None]) -> pa.Array:
    # Words are split group by group, as they take far more memory than their text.
    split = (WORD.findall(text or "") for text in texts)
    found = [result for group in grouped(split, STEP_WORDS) for result in _search(group)]
    sizes, own_runs, collapsed = zip(*found, strict=True) if found else ((), (), ())
    runs = np.concatenate([np.zeros((0, 3), dtype=np.int64), *own_runs])
    columns = [pa.array(c) for c in (runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2])]
    offsets = pa.array(np.cumsum([0, *map(len, own_runs)]), pa.int32())
    lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), lists, pa.array(collapsed, pa.string())], ["n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, text: str = "text", output: str = "repetition") -> DataFrame:
    """Add one struct column: the number of words of each whole text, its runs, and the text without repetitions.

    Words are parted by ASCII white space. A run is a stretch of at least
    `MIN_WORDS` words and twice its smallest period, as long as the period holds;
    runs are sorted by start, then period, and may overlap. `collapsed` keeps of
    every run only its first period, and joins the words that stay with single
    spaces. Null and empty texts have no words, no runs and collapse to the empty
    text; equal texts get equal results. Every column of `docs` stays; one
    already named like `output` is replaced. Memory grows with the longest text.
    """
    return docs.withColumn(output, text_udf(lambda: _runs_of, RESULT)(F.col(text)))


def _longest(runs: Column) -> Column:
    """The run with the greatest length; of equal ones the first, then the one with the least period."""
    ranked = F.transform(runs, lambda run: F.struct((-run["length"]).alias("rank"), run["start"].alias("start"), run["period"].alias("period"), run["length"].alias("length")))
    return F.array_min(ranked)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs.select("doc_id", "text")).select("doc_id", "repetition.*").withColumn("longest", _longest(F.col("runs")))
    lines = F.transform("runs", lambda run: F.concat(run["start"], F.lit(","), run["length"], F.lit(","), run["period"], F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *(F.col(f"longest.{c}").alias(c) for c in ("start", "length", "period")),
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
        "n_words",
    )
