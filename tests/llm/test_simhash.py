"""Fingerprints against a plain count of bits; links and components against all pairs."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from eventide.llm import simhash
from eventide.llm.components import connected_components


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes)) if hashes else 0


def least_reachable(nodes: dict[int, int]) -> dict[int, int]:
    """Component of each node by comparing all pairs of fingerprints."""
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if (nodes[a] ^ nodes[b]).bit_count() <= 3 and found[a] > found[b]:
                    found[a], changed = found[b], True
    return found


def test_fingerprints():
    texts = ["", " \n", "One", "One two", "A b\tC d É", "x " * 200, "the cat sat on the mat and the cat sat"]
    assert [int(simhash.fingerprint(t)) for t in texts] == [plain_fingerprint(t) for t in texts]
    assert int(simhash.fingerprint(None)) == 0


def near_values(seed: int, centres: int, around: int) -> list[int]:
    draw = random.Random(seed)
    values = []
    for _ in range(centres):
        value = draw.getrandbits(64)
        for _ in range(around):
            values.append(value)
            for bit in draw.sample(range(64), draw.choice([1, 2, 3, 4])):
                value ^= 1 << bit
    return sorted(set(values))


def check_links(spark, values):
    nodes = dict(enumerate(values))
    signed = [(v - (1 << 64) if v >> 63 else v, n) for n, v in nodes.items()]
    found = connected_components(simhash.links(spark.createDataFrame(signed, "fingerprint long, node long")))
    components = {r.node: r.component for r in found.collect()}
    assert {n: components.get(n, n) for n in nodes} == least_reachable(nodes)


def test_links_connect_all_near_fingerprints(spark):
    check_links(spark, near_values(1, 40, 5) + [0])


def test_crowded_anchors_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "ANCHOR_RESIDENTS", 4)
    monkeypatch.setattr(simhash, "COMPARED", 8)
    base = 0x0123456789ABCDEF
    check_links(spark, sorted({base ^ 1 << a ^ 1 << b for a in range(32, 40) for b in range(40, 50)}) + near_values(2, 5, 4))


def test_long_paths(spark):
    edges = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert connected_components(edges).agg(F.max("component"), F.count("*"), F.countDistinct("node")).first() == (0, 300, 300)


def test_documents(spark):
    rows = [(5, "same text here now", "x"), (3, "Same text  here now", "y"), (9, None, None), (8, "", None), (7, "another one entirely " * 5, None), (2, "long text " * 200_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {d: r.component_id for d, r in found.items()} == {5: 3, 3: 3, 9: 8, 8: 8, 7: 7, 2: 2}
    for doc_id, text, _ in rows[:-1]:
        assert found[doc_id].fingerprint == f"{plain_fingerprint(text or ''):016x}"
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_documents_without_id(spark):
    large = (1 << 53) + 1
    rows = [(None, "no other text is like this one"), (None, "nor is any like that"), (large, "a text of its own"), (large + 2, "A text of  its own"), (4, "the last of them")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert [(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).orderBy("doc_id").collect()] == [(None, None), (None, None), (4, 4), (large, large), (large + 2, large)]
    assert {tuple(r) for r in simhash.one_of_each(docs).collect()} == {rows[i] for i in (0, 1, 2, 4)}
