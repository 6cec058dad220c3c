"""Text measures against a plain count, and the shrinking of host rates."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.llm import host_rules


def plain_measure(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    dups = sum(1 for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i])
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dups, len(repeated)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", " ", "\n", "\x0b", "\xa0", "#", "é", "\u2028", "\x1c"]), max_size=40).map("".join))
def test_measures_equal_a_plain_count(text):
    assert host_rules.measure(text) == plain_measure(text)


def words(n: int, start: int = 0) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n))


def test_a_failing_host_loses_its_documents(spark):
    rows = [(i, "bad", "too short", 1) for i in range(40)] + [(100, "bad", words(60), 1)]
    rows += [(200 + i, "good", words(60, i), 1) for i in range(40)] + [(300, "good", None, 1), (301, None, words(60), 1), (302, "new", "short", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_words int")
    found = {r.doc_id: r for r in host_rules.document_verdicts(docs).collect()}
    assert len(found) == len(rows)
    assert not found[100].kept and not found[100].base_failed
    assert found[200].kept and found[301].kept and not found[300].kept and found[300].n_words == 0


def cluttered(n: int) -> str:
    return f"{words(100)} {'#' * n}"


@pytest.mark.parametrize("large_hosts", [1, 1000])
def test_hosts_decide_how_much_clutter_passes(spark, monkeypatch, large_hosts):
    monkeypatch.setattr(host_rules, "LARGE_HOSTS", large_hosts)
    hosts = {"clean": 0, "mixed": 30, "poor": 60}
    rows = [(i, host, "short" if i % 100 < share else words(60, i)) for host, share in hosts.items() for i in range(300)]
    rows += [(1000 + n, host, cluttered(n)) for host in [*hosts, None] for n in (0, 6, 50)]
    found = host_rules.document_verdicts(spark.createDataFrame(rows, "doc_id long, source string, text string")).select("doc_id", "kept", "host_rate", "n_symbols").where("doc_id >= 1000").collect()
    rates = sorted({r.host_rate for r in found})
    assert len(found) == 12 and rates[0] == 0 and rates[1] < 0.05 and 0.25 < rates[2] < 0.35 and rates[3] > 0.5
    kept = {(rates.index(r.host_rate), r.n_symbols) for r in found if r.kept}
    assert kept == {(0, 0), (0, 6), (1, 0), (1, 6), (2, 0)}


def test_empty_table(spark):
    assert host_rules.document_verdicts(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []


def test_small_hosts_shrink_towards_all(spark):
    judged = spark.createDataFrame([("big", i % 10 == 0) for i in range(500)] + [("mid", i % 8 == 0) for i in range(400)] + [("one", True)], "host string, failed boolean")
    rates = {r.host: r.rate for r in host_rules.host_rates(judged, "host", "failed").collect()}
    assert 0.09 < rates["big"] < 0.12 and rates["one"] < 0.9
