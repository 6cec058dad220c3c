"""Allow and block rules for URLs, matched through a trie.

The trie's edges are host labels from the right (`net`, `example`), then whole
path segments; what follows a rule's last slash is kept as a prefix. The
longest rule that fits decides: more host labels first, then the longer path.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import text_udf

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The trie goes to every task, so a list of rules must stay within this many characters.
MAX_RULE_CHARS = 64_000_000

# (verdict, host, path)
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


class RuleTrie:
    """Rules by reversed host labels, then path segments."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root: dict = {}
        size = 0
        for verdict, host, path in rules:
            size += len(host) + len(path)
            if size > MAX_RULE_CHARS:
                raise ValueError(f"the rules hold more than {MAX_RULE_CHARS} characters; filter in several passes")
            node = self.root
            for label in reversed(host.split(".")):
                node = node.setdefault(("host", label), {})
            *segments, prefix = path.split("/")
            for segment in segments:
                node = node.setdefault(("path", segment), {})
            # Of two verdicts for the same rule, block stands.
            known = node.setdefault("rules", {}).get(prefix)
            if known is None or known[1] != "block":
                node["rules"][prefix] = (host + path, verdict)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest fitting rule and its verdict."""
        found, node = None, self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            found = self._by_path(node, segments) or found
        return found

    @staticmethod
    def _by_path(node: dict, segments: list[str]) -> tuple[str, str] | None:
        found = None
        for segment in segments:
            fits = [p for p in node.get("rules", ()) if segment.startswith(p)]
            if fits:
                found = node["rules"][max(fits, key=len)]
            node = node.get(("path", segment))
            if node is None:
                break
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty without `://` or for a null."""
    tail = F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://((?s:.*))$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(tail, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(tail, r"^[^/?#]*([^?#]*)", 1)


def judge(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES, default: str = "allow", url: str = "url", output: str = "judged") -> DataFrame:
    """Add a struct column: host, path, the rule that decided (null if none) and the verdict.

    URLs that no rule fits get the `default` verdict, null and malformed ones
    too. Every column of `pages` stays; one named like `output` is replaced.
    """
    trie = RuleTrie(rules)

    def make():
        def run(rows: list[dict]) -> pa.Array:
            found = [trie.match(r["host"], r["path"]) or (None, default) for r in rows]
            return pa.StructArray.from_arrays([pa.array([f[k] for f in found], pa.string()) for k in (0, 1)], ["rule", "verdict"])

        return run

    host, path = host_and_path(F.col(url))
    parts = F.struct(host.alias("host"), path.alias("path"))
    match = text_udf(make, "struct<rule:string,verdict:string>")
    split = pages.withColumn(output, parts)
    return split.withColumn(output, F.struct(f"{output}.host", f"{output}.path", match(F.col(output)).alias("by"))).withColumn(
        output, F.struct(f"{output}.host", f"{output}.path", f"{output}.by.rule", f"{output}.by.verdict")
    )


def page_verdicts(pages: DataFrame) -> DataFrame:
    """Judge every page's URL by the crawl's rules."""
    return judge(pages.select("page_id", "url")).select("page_id", "judged.*")
