"""Near-duplicate documents by SimHash fingerprints and anchor points.

Two fingerprints that differ in at most three of 64 bits differ in at most one
bit of one half. The anchors of a half are the words of a covering code: every
32-bit value has one within distance 1, its home. Each fingerprint is stored
at its home and visits every anchor within distance 2 (covering radius plus
threshold), 17 at most, so any two fingerprints whose halves differ in at most
one bit meet at the home of either. Whole fingerprints are compared there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.texts import text_udf

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Fingerprints stored at one anchor before it is split over several tasks.
ANCHOR_RESIDENTS = 4096
COMPARED = 4_000_000
LINKS = "a bigint, b bigint"
# Bit k of a value's syndrome is the parity of the positions whose number has bit k.
PARITIES = (0xAAAAAAAA, 0xCCCCCCCC, 0xF0F0F0F0, 0xFF00FF00, 0xFFFF0000)


def fingerprint(text: str | None) -> np.uint64:
    """The majority bits of the hashes of a text's word shingles, repeats included.

    Only A-Z are lower-cased and only ASCII white space parts words. A text of
    fewer words is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.uint64(0)
    joined = b" ".join(words)
    size = min(SHINGLE_WORDS, len(words))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths).tolist(), ends[size - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), 50_000):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at : at + 50_000], ends[at : at + 50_000], strict=False)], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0]


def fingerprints(docs: DataFrame, text: str = "text", output: str = "fingerprint") -> DataFrame:
    """Add each whole text's 64-bit fingerprint as a long; all other columns stay."""
    make = text_udf(lambda: lambda texts: pa.array(np.array([fingerprint(t) for t in texts], dtype=np.uint64).view(np.int64)), "bigint")
    return docs.withColumn(output, make(F.col(text)))


def _anchored(prints: DataFrame) -> DataFrame:
    """A row for each half of a fingerprint: the half's value, its syndrome and its home anchor."""
    halves = F.array(F.struct(F.lit(0).alias("side"), F.expr("fingerprint & 4294967295L").alias("half")), F.struct(F.lit(1).alias("side"), F.expr("shiftrightunsigned(fingerprint, 32)").alias("half")))
    rows = prints.select("fingerprint", "node", F.inline(halves))
    syndrome = sum((F.bit_count(F.col("half").bitwiseAND(F.lit(mask))) % 2) * (1 << k) for k, mask in enumerate(PARITIES))
    rows = rows.withColumn("syndrome", syndrome.cast("int"))
    # Position 0 has syndrome 0, so a value with syndrome 0 is an anchor itself.
    return rows.withColumn("home", F.expr("if(syndrome = 0, half, half ^ shiftleft(1L, syndrome))"))


def _visited() -> Column:
    """All anchors within distance 2 of a half: those that one or two changed bits lead to."""
    pairs = "transform(filter(sequence(0, 31), i -> i < (i ^ syndrome)), i -> half ^ shiftleft(1L, i) ^ shiftleft(1L, i ^ syndrome))"
    return F.expr(f"if(syndrome = 0, array(half, half ^ 1L), concat(array(home), {pairs}))")


def _links_of(stored: np.ndarray, stored_nodes: np.ndarray, visitors: np.ndarray, nodes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is within `MAX_BITS` at one anchor, one or so per fingerprint.

    A visitor is linked to the first near resident; the residents it is near
    to are joined among themselves, once, however many visitors they share.
    """
    label = np.arange(len(stored))
    step = max(1, COMPARED // len(stored))
    for at in range(0, len(visitors), step):
        near = np.bitwise_count(visitors[at : at + step, None] ^ stored[None, :]) <= MAX_BITS
        first, some = near.argmax(axis=1), near.any(axis=1)
        yield nodes[at : at + step][some], stored_nodes[first[some]]
        rows, others = near.nonzero()
        firsts = first[rows]
        while True:
            a, b = label[firsts], label[others]
            differ = a != b
            if not differ.any():
                break
            high, low = np.maximum(a, b)[differ], np.minimum(a, b)[differ]
            parent = np.arange(len(stored))
            np.minimum.at(parent, high, low)
            moved = np.flatnonzero(parent != np.arange(len(stored)))
            yield stored_nodes[moved], stored_nodes[parent[moved]]
            while (parent[parent] != parent).any():
                parent = parent[parent]
            label = parent[label]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each anchor of a sorted partition; residents come before visitors.

    Only the residents of the anchor at hand are kept between batches.
    """
    kept = None
    for batch in batches:
        columns = [batch[k].to_numpy(zero_copy_only=False) for k in ("place", "part", "visits", "fingerprint", "node")]
        if kept:
            columns = [np.concatenate(pair) for pair in zip(kept, columns, strict=True)]
        place, part, visits, prints, nodes = columns
        prints = prints.view(np.uint64)  # bits are counted in unsigned numbers
        if not len(place):
            continue
        starts = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (part[1:] != part[:-1])]))
        sizes = np.diff(np.append(starts, len(place)))
        residents = np.add.reduceat(~visits, starts, dtype=np.int64)
        found = []
        # One resident: all visitors are compared with it at once.
        single = np.repeat(residents == 1, sizes) & visits
        resident = np.repeat(starts, sizes)[single]
        near = np.bitwise_count(prints[single] ^ prints[resident]) <= MAX_BITS
        found.append((nodes[single][near], nodes[resident][near]))
        for group in np.flatnonzero((residents > 1) & (sizes > residents)):
            at, middle, end = starts[group], starts[group] + residents[group], starts[group] + sizes[group]
            found += _links_of(prints[at:middle], nodes[at:middle], prints[middle:end], nodes[middle:end])
        a, b = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        links = np.unique(np.stack([a, b], axis=1)[a != b], axis=0)
        yield pa.record_batch([pa.array(links[:, 0], pa.int64()), pa.array(links[:, 1], pa.int64())], ["a", "b"])
        last = slice(starts[-1], starts[-1] + residents[-1])
        kept = [c[last] for c in columns]


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between nodes that connect all fingerprints differing in at most `MAX_BITS` bits.

    `prints` has one row per distinct fingerprint with its node. The links
    are enough to connect whatever is near, not every near pair. An anchor
    with very many residents is split: its residents are dealt over parts
    and its visitors go to each.
    """
    halves = _anchored(prints)
    place = lambda anchor: (F.col(anchor) + F.col("side") * F.lit(1 << 32)).alias("place")
    stored = halves.select(place("home"), F.lit(False).alias("visits"), "fingerprint", "node")
    visitors = halves.select("side", "fingerprint", "node", F.explode(_visited()).alias("anchor")).select(place("anchor"), F.lit(True).alias("visits"), "fingerprint", "node")
    crowded = stored.groupBy("place").count().where(F.col("count") > ANCHOR_RESIDENTS).select("place", F.ceil(F.col("count") / ANCHOR_RESIDENTS).cast("int").alias("parts")).checkpoint()
    if crowded.isEmpty():
        rows = stored.unionAll(visitors).withColumn("part", F.lit(0))
    else:
        parts = F.coalesce("parts", F.lit(1))
        dealt = stored.join(crowded, "place", "left").withColumn("part", F.pmod(F.xxhash64("fingerprint"), parts).cast("int"))
        everywhere = visitors.join(crowded, "place", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        rows = dealt.drop("parts").unionByName(everywhere.drop("parts"))
    rows = rows.repartition("place", "part").sortWithinPartitions("place", "part", "visits")
    return rows.select("place", "part", "visits", "fingerprint", "node").mapInArrow(_compare, LINKS)


def _grouped(docs: DataFrame) -> DataFrame:
    """(doc_id, version, fingerprint, group, component) of every document; `version` is a hash of its text.

    Fingerprints are written once to the session's checkpoint folder; equal
    ones are reduced to one before anything is compared. They are the nodes
    that links join, as they are never null. A group is named by its least
    fingerprint; its component is its least doc_id, null if it has none.
    """
    prints = fingerprints(docs.select("doc_id", "text")).select("doc_id", F.xxhash64("text").alias("version"), "fingerprint").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    groups = connected_components(links(distinct.select("fingerprint", F.col("fingerprint").alias("node"))))
    groups = groups.select(F.col("node").alias("fingerprint"), F.col("component").alias("group"))
    named = distinct.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    # Written, so that a group with very many fingerprints can be split in the join.
    components = named.groupBy("group").agg(F.min("least").alias("component")).checkpoint()
    return prints.join(named.join(components, "group").select("fingerprint", "group", "component"), "fingerprint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint and component: the least doc_id that links lead to, null if none has an id.

    Documents without words have fingerprint zero and are linked like others.
    """
    return _grouped(docs).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the least id stays; null ids come first.

    Rows that repeat both id and text of the one that stays are the same
    document and stay too.
    """
    kept = _grouped(docs).groupBy("group").agg(F.min(F.struct("doc_id", "version")).alias("kept")).select("kept.*").distinct()
    whole = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    return whole.join(kept, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("version")), "left_semi").select("doc.*")
