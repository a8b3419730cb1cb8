"""URL allow and block rules, matched by one bit-parallel wildcard automaton.

A rule is a host and a path, such as ``example.net/en/``. It fits that host, its
subdomains and every path that starts with the rule's; ``*`` inside a rule stands for
any run of characters within the host, or within the path. All rules are packed
into the bits of a few 64-bit words. One step per character (shift, then mask) moves
every rule forward at once, for all URLs of a batch. Of the rules that fit, the longest wins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.sources.tables import table_path


class Rule(NamedTuple):
    pattern: str
    verdict: str


RULES = (
    Rule("net/", "block"),
    Rule("example.net/en/", "allow"),
    Rule("example.com/de/", "block"),
    Rule("org/fr/", "allow"),
)

_SPLIT = 256  # the symbol between host and path; no byte equals it
_END = 257  # fills up URLs shorter than the longest of a batch
_ONE = np.uint64(1)


class Automaton:
    """Shift-And masks of all rules; bit ``i`` says that a rule matched up to its item ``i``."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = list(rules)
        items: list[tuple[int, bool, bool]] = []  # symbol, may any host byte precede, may any path byte precede
        first, last = [], []
        for rule in self.rules:
            host, slash, path = rule.pattern.partition("/")
            first.append(len(items))
            # A host fits whole or after a dot, so each canonical URL starts with a dot.
            loose, in_path = True, False
            for symbol in [*f".{host}".encode(), _SPLIT, *(slash + path).encode()]:
                if symbol == ord("*"):
                    loose = True
                    continue
                items.append((symbol, loose and not in_path, loose and in_path))
                loose, in_path = False, in_path or symbol == _SPLIT
            last.append(len(items) - 1)
        self.n_words = len(items) // 64 + 1
        self.step = self._masks(258)
        self.stay = self._masks(258)
        self.start = np.zeros(self.n_words, np.uint64)
        self.final = np.zeros((len(self.rules), self.n_words), np.uint64)
        for i, (symbol, host_gap, path_gap) in enumerate(items):
            word, bit = i // 64, _ONE << np.uint64(i % 64)
            self.step[symbol, word] |= bit
            if host_gap or path_gap:  # the item before stays reached while the gap grows
                self.stay[:256, word] |= bit
        for i in first:
            self.start[i // 64] |= _ONE << np.uint64(i % 64)
        for r, i in enumerate(last):
            self.final[r, i // 64] |= _ONE << np.uint64(i % 64)
        self.done = np.bitwise_or.reduce(self.final, axis=0) if self.rules else self.start

    def _masks(self, n: int) -> np.ndarray:
        return np.zeros((n, self.n_words), np.uint64)

    def best(self, hosts: Sequence[str], paths: Sequence[str]) -> np.ndarray:
        """Index of the longest rule that fits each URL (the first of equals), or -1."""
        urls = [[*f".{h}".encode(), _SPLIT, *p.encode()] for h, p in zip(hosts, paths, strict=True)]
        order = np.argsort([-len(u) for u in urls], kind="stable")
        lengths = np.array([len(urls[i]) for i in order])
        flat = np.concatenate([np.asarray(urls[i], np.int16) for i in order]) if len(urls) else np.zeros(0, np.int16)
        begin = np.concatenate(([0], np.cumsum(lengths)))[:-1]
        # ``ready`` holds the items that may be matched next.
        ready = np.tile(self.start, (len(urls), 1))
        matched = np.zeros_like(ready)
        live = np.arange(len(urls))
        at = 0
        while len(live := live[lengths[live] > at]):
            symbol = flat[begin[live] + at]
            hit = ready[live] & self.step[symbol]
            matched[live] |= hit & self.done
            hit &= ~self.done
            moved = hit << _ONE
            moved[:, 1:] |= hit[:, :-1] >> np.uint64(63)
            ready[live] = moved | (ready[live] & self.stay[symbol])
            live = live[ready[live].any(axis=1)]
            at += 1
        best = np.full(len(urls), -1)
        for r in sorted(range(len(self.rules)), key=lambda r: (len(self.rules[r].pattern), -r)):
            best[order[(matched & self.final[r]).any(axis=1)]] = r
        return best


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule] = RULES, default: str = "allow", key: str = "page_id", url: str = "url"
) -> DataFrame:
    """``key, host, path, rule, verdict`` for every row of ``pages``.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; the path from there to ``?``, ``#`` or the end. A null URL, or one
    without ``://``, has an empty host and path. Where no rule fits, ``rule`` is null and
    the verdict is ``default``. Repeated rows each get a row; other columns are ignored.
    """
    automaton = Automaton(rules)
    names = [r.pattern for r in automaton.rules]

    @F.pandas_udf("string")
    def longest(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for host, path in parts:
            found = automaton.best(host.tolist(), path.tolist())
            yield pd.Series([names[i] if i >= 0 else None for i in found], dtype=object)

    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = pages.select(
        key,
        F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, lower).alias("host"),
        F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    verdicts = F.lit(default)
    for r in automaton.rules:
        verdicts = F.when(F.col("rule") == r.pattern, r.verdict).otherwise(verdicts)
    return split.withColumn("rule", longest("host", "path")).withColumn("verdict", verdicts)


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(spark.read.parquet(table_path(base_dir, "pages")))
