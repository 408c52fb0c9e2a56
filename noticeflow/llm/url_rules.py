"""Allow and block lists for web addresses.

The rules form one trie: host labels from the right (`net`, `example`), then
path segments (`/`, `en/`). An address walks down the trie once and takes the
longest rule it meets, so a narrow allow rule can open part of a blocked host
and the other way round.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RULES = 1_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEGMENT = re.compile(r"[^/]*/|[^/]+$")


@dataclass(frozen=True)
class Rule:
    """verdict is `allow` or `block`; the rule holds for host and all its
    subdomains where the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass
class _Node:
    hosts: dict[str, _Node] = field(default_factory=dict)
    segments: dict[str, _Node] = field(default_factory=dict)
    openings: dict[str, Rule] = field(default_factory=dict)  # beginnings of a segment
    rule: Rule | None = None


def _stronger(a: Rule | None, b: Rule | None) -> Rule | None:
    """The longer rule; of equally long ones the one for the longer host, then the block."""
    if a is None or b is None:
        return a or b
    return max(a, b, key=lambda r: (len(r.text), len(r.host), r.verdict == "block"))


class RuleTrie:
    def __init__(self, rules: Iterable[Rule]):
        self.root = _Node()
        for rule in rules:
            if rule.verdict not in ("allow", "block"):
                raise ValueError(f"verdict of {rule.text!r} must be allow or block, not {rule.verdict!r}")
            node = self.root
            for label in reversed(rule.host.translate(str.maketrans(_UPPER, _LOWER)).split(".")):
                node = node.hosts.setdefault(label, _Node())
            for part in _SEGMENT.findall(rule.path):
                if part.endswith("/"):
                    node = node.segments.setdefault(part, _Node())
                else:
                    node.openings[part] = _stronger(node.openings.get(part), rule)
                    break
            else:
                node.rule = _stronger(node.rule, rule)

    def match(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits, or None."""
        best, node, parts = None, self.root, _SEGMENT.findall(path)
        for label in reversed(host.split(".")):
            node = node.hosts.get(label)
            if node is None:
                break
            best = _stronger(best, self._match_path(node, parts))
        return best

    @staticmethod
    def _match_path(node: _Node, parts: list[str]) -> Rule | None:
        best = node.rule
        for part in parts:
            for end in range(1, len(part) + 1) if node.openings else ():
                best = _stronger(best, node.openings.get(part[:end]))
            node = node.segments.get(part)
            if node is None:
                break
            best = _stronger(best, node.rule)
        return best


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without `://`."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], *, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """pages -> id, host, path, rule, verdict.

    One row per row of pages, repeated rows included; other columns are left
    out. `rule` is the longest rule that fits (host and path put together) or
    null, and `verdict` its verdict or else `default`. A null url, or one
    without `://`, has an empty host and path, which no rule fits. The trie
    goes to every task; more than MAX_RULES rules are refused.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be sent to every task")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [trie.value.match(h, p) for h, p in zip(host, path, strict=True)]
        return pd.DataFrame({"rule": [r and r.text for r in found], "verdict": [r.verdict if r else default for r in found]},
                            dtype=object)

    host, path = host_and_path(pages[url_col])
    return (pages.select(pages[id_col].alias("id"), host.alias("host"), path.alias("path"))
            .withColumn("judged", judge("host", "path"))
            .select(F.col("id").alias(id_col), "host", "path", "judged.rule", "judged.verdict"))
