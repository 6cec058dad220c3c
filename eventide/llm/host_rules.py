"""Document quality rules, judged per document and per host.

Each text's measures fail or pass the rules. Failures are summed by host, and
each host's failure rate is shrunk towards the rate of all hosts by a beta
prior fitted to them, so that a host with few documents is not condemned by
one. The shrunk rate decides how many symbols and repeated lines a host's
documents may hold: the more of them fail, the fewer, and none at all pass on a
host that mostly fails.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import text_udf

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Symbols or repeated lines for each word, on a host without failures.
MAX_CLUTTER = 0.1
# At this failure rate nothing is allowed any more.
MAX_HOST_RATE = 0.5
# Hosts with the most documents, whose verdicts are sent to all tasks.
LARGE_HOSTS = 1000
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(text: str | None) -> tuple[int, ...]:
    """One text's `MEASURES`; a null text measures zero throughout.

    Words are runs of anything but ASCII white space. A word counts as repeated
    if it lies in a three-word window that the text holds twice or more.
    """
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()
    lines = Counter(line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c"))
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(counts := Counter(windows)) < len(windows):
        covered = 0  # words before this position are counted or passed
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    chars = len(text) - sum(map(text.count, " \t\n\r\x0b\x0c"))
    return len(words), chars, sum(map(text.count, SYMBOLS)), sum(lines.values()) - len(lines), repeated


def _measures():
    def run(texts: list[str | None]) -> pa.Array:
        columns = list(zip(*map(measure, texts), strict=True)) or [()] * len(MEASURES)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))

    return run


def measured(docs: DataFrame, text: str = "text", output: str = "measures") -> DataFrame:
    """Add a struct column with the `MEASURES` of each whole text; all other columns stay."""
    return docs.withColumn(output, text_udf(_measures, f"struct<{','.join(f'{m}:bigint' for m in MEASURES)}>")(F.col(text)))


def fails_base(measures: str = "measures") -> Column:
    """True for texts that are too short or repeat most of their words."""
    n = F.col(f"{measures}.n_words")
    return (n < MIN_WORDS) | (100 * F.col(f"{measures}.n_repeat_words") > MAX_REPEATED_PERCENT * n)


def is_cluttered(rate: Column) -> Column:
    """True for texts with more symbols or repeated lines than a host with this failure rate may have."""
    return F.greatest("n_symbols", "n_dup_lines") >= (1 - rate / MAX_HOST_RATE) * MAX_CLUTTER * F.col("n_words")


def host_rates(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """Per host: documents, failures and the shrunk failure rate.

    The prior's mean and strength come from the hosts' own rates by the method
    of moments. Rows without a host are left out. Hosts that all fail alike
    give the strongest prior, a single host the weakest.
    """
    hosts = judged.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(F.count("*").alias("n"), F.sum(F.col(failed).cast("bigint")).alias("failures"))
    rate = F.col("failures") / F.col("n")
    found = hosts.agg(F.sum("failures") / F.sum("n"), F.var_samp(rate), F.avg(1 / F.col("n"))).first()
    mean, spread, noise = (x if x is not None else default for x, default in zip(found, (0.0, 0.25, 0.0), strict=True))
    variance = mean * (1 - mean)
    # Part of the spread between hosts is chance; the rest is the prior's variance.
    between = max(spread - variance * noise, variance * 1e-3, 1e-9)
    strength = max(variance / between - 1, 1.0)
    return hosts.withColumn("rate", (F.col("failures") + mean * strength) / (F.col("n") + strength))


def _with_rates(judged: DataFrame, rates: DataFrame) -> DataFrame:
    """Add each document's host's `rate`, 0 without a host; no large host's documents meet in one task."""
    large = rates.orderBy(F.desc("n"), "host").limit(LARGE_HOSTS).select("host", "rate")
    known = judged.join(F.broadcast(large), "host", "left")
    settled = F.col("rate").isNotNull() | F.col("host").isNull()
    others = known.where(~settled).drop("rate").join(rates.select("host", "rate"), "host")
    return known.where(settled).fillna(0.0, ["rate"]).unionByName(others)


def document_verdicts(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measure every document, and keep those that pass the base rules and are not too cluttered for their host.

    Documents without a host are judged as if on one without failures. Null
    and empty texts fail; repeated rows are each judged and counted. The
    measures are written to the session's checkpoint folder once, so texts are
    read once.
    """
    judged = measured(docs.select("doc_id", F.col(host).alias("host"), "text")).select("doc_id", "host", "measures.*", fails_base().alias("base_failed")).checkpoint()
    rates = host_rates(judged.withColumn("failed", F.col("base_failed") | is_cluttered(F.lit(0.0))), "host", "failed")
    return _with_rates(judged, rates).select(
        "doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & ~is_cluttered(F.col("rate"))).alias("kept"), F.col("rate").alias("host_rate")
    )
