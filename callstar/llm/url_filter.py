"""Judging page addresses by host rules and a weighted vocabulary.

Rules name a host and a path and settle every address under them.  What no
rule settles is searched for terms (Aho-Corasick, all terms in one pass):
one strict term rejects an address, soft terms only if several different
ones occur.  A term counts only as a word of its own, between characters
that are not letters or digits.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from callstar.sources.tables import read_table

MIN_SOFT_TERMS = 2

# Terms that mark adult, gambling, drug or spam sites on their own.
STRICT_TERMS = ("adult", "bdsm", "casino", "escort", "escorts", "hentai", "malware", "phishing", "pills", "porn",
                "porno", "sex", "slots", "spam", "viagra", "warez", "xxx")
# Terms that such sites combine, each harmless alone.
SOFT_TERMS = ("ads", "bet", "bets", "bonus", "cheap", "click", "crack", "deal", "deals", "download", "farm", "free",
              "loan", "loans", "lottery", "nude", "pharmacy", "poker", "prize", "torrent", "track", "win", "winner")


class Rule(NamedTuple):
    """``host/path`` and whether addresses under it are allowed or blocked."""

    text: str
    verdict: str


HOST_RULES = (
    Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow"),
)

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host in lower case (A-Z only) and the path; both empty for null or an address without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


class UrlFilter:
    """Host rules and a vocabulary, ready to judge addresses."""

    def __init__(self, rules: Iterable[Rule] = HOST_RULES, strict: Iterable[str] = STRICT_TERMS,
                 soft: Iterable[str] = SOFT_TERMS, min_soft: int = MIN_SOFT_TERMS):
        import ahocorasick

        self.min_soft = min_soft
        self.rules: dict[str, list[tuple[str, Rule]]] = {}
        for rule in rules:
            host, slash, path = rule.text.partition("/")
            self.rules.setdefault(host, []).append((slash + path, rule))
        self.terms = ahocorasick.Automaton()
        for weight, terms in ((1, soft), (min_soft, strict)):
            for term in terms:
                self.terms.add_word(term, (term, weight))
        self.terms.make_automaton()

    def rule(self, host: str, path: str) -> Rule | None:
        """The longest rule for the host or a domain above it whose path begins this path."""
        fitting = []
        while host:
            fitting += [rule for start, rule in self.rules.get(host, ()) if path.startswith(start)]
            host = host.partition(".")[2]
        return max(fitting, key=lambda rule: len(rule.text), default=None)

    def weight(self, url: str) -> int:
        """Weights of the different terms in the address: 1 for a soft term, ``min_soft`` for a strict one."""
        url = url.translate(_LOWER)
        found = set()
        for last, (term, weight) in self.terms.iter(url):
            first = last - len(term) + 1
            if not url[max(0, first - 1):first].isalnum() and not url[last + 1:last + 2].isalnum():
                found.add((term, weight))
        return sum(weight for _, weight in found)

    def judge(self, url: str | None) -> tuple[str, str, str | None, str]:
        """Host, path, the rule that settled the address (if one did) and ``allow`` or ``block``."""
        host, path = host_and_path(url)
        rule = self.rule(host, path)
        if rule:
            return host, path, rule.text, rule.verdict
        return host, path, None, "block" if self.weight(url or "") >= self.min_soft else "allow"


def judged_urls(pages: DataFrame, **settings) -> DataFrame:
    """page_id, host, path, rule and verdict of every row; ``settings`` are those of :class:`UrlFilter`."""

    def judge(batches):
        urls = UrlFilter(**settings)
        for batch in batches:
            columns = list(zip(*map(urls.judge, batch.column("url").to_pylist()))) or [[]] * 4
            arrays = [batch.column("page_id"), *(pa.array(c, pa.string()) for c in columns)]
            yield pa.RecordBatch.from_arrays(arrays, names=["page_id", "host", "path", "rule", "verdict"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url").mapInArrow(
        judge, f"page_id {kind}, host string, path string, rule string, verdict string"
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, settling rule and verdict of every page."""
    return judged_urls(read_table(spark, tables_dir, "pages"))
