"""URL filtering with allow and block rules for hosts and their subdomains.

The rules form a trie: first the host's labels from the last to the first, then the path cut after each slash.
A URL follows the trie as far as it goes; the deepest rule met decides, whether it allows or blocks.  A rule
whose path ends inside a segment covers every path that begins with it.

The trie is as large as the list of rules that the caller holds in memory; beyond ``RULES_PER_TRIE`` rules it is
split into several tries, each broadcast on its own, and the longest of their answers counts.

Null URLs and URLs without ``://`` have an empty host and path and fit no rule.  URLs that fit no rule are
allowed.  Each row gives one result; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodwise.session import ship_package

RULES_PER_TRIE = 500_000


@dataclass(frozen=True)
class Rule:
    verdict: str  #: allow or block
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def rank(self) -> tuple[int, bool]:
        """The longest rule wins; of two equally long ones, the block."""
        return len(self.text), self.verdict == "block"


def build_trie(rules: list[Rule]) -> dict:
    """Nested dictionaries; under the key None, a node holds the rules that end there by the rest of their path."""
    root: dict = {}
    for rule in rules:
        *segments, rest = rule.path.split("/")
        node = root
        for step in [*reversed(rule.host.split(".")), *(part + "/" for part in segments)]:
            node = node.setdefault(step, {})
        ends = node.setdefault(None, {})
        ends[rest] = max(rule, ends.get(rest, rule), key=lambda r: r.rank)
    return root


def _fitting(trie: dict, host: str, path: str) -> Iterator[Rule]:
    """Every rule for the host or a domain above it that the path starts with."""
    segments = path.split("/")
    domain = trie
    for label in reversed(host.split(".")):
        domain = domain.get(label)
        if domain is None:
            return
        node = domain
        for i, segment in enumerate(segments):
            if None in node:
                rest = "/".join(segments[i:])
                yield from (rule for end, rule in node[None].items() if rest.startswith(end))
            node = node.get(segment + "/") if i < len(segments) - 1 else None
            if node is None:
                break


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """page_id, host, path, the deciding rule as text (or null) and the verdict for each row of ``pages``."""
    ship_package(pages.sparkSession)
    rest = F.get(F.split(F.coalesce("url", F.lit("")), "://", 2), 1)
    parts = pages.select(
        "page_id",
        F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase).alias("host"),
        F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1).alias("path"),
    ).fillna("", ["host", "path"])

    def lookup(block: list[Rule]):
        trie = pages.sparkSession.sparkContext.broadcast(build_trie(block))

        @F.pandas_udf("length int, rule string, verdict string")
        def deciding_rule(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
            found = [
                max(_fitting(trie.value, host, path), key=lambda r: r.rank, default=None)
                for host, path in zip(hosts, paths, strict=True)
            ]
            rows = [(len(r.text), r.text, r.verdict) if r else (0, None, "allow") for r in found]
            return pd.DataFrame(rows, columns=["length", "rule", "verdict"])

        return deciding_rule("host", "path")

    blocks = [rules[i : i + RULES_PER_TRIE] for i in range(0, max(len(rules), 1), RULES_PER_TRIE)]
    answers = parts.withColumn("best", F.array_max(F.array(*[lookup(block) for block in blocks])))
    return answers.select("page_id", "host", "path", "best.rule", "best.verdict")
