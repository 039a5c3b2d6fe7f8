"""Finds licences and notices in texts by ordered signature rules.

A text's words decide which rules are tried at all. Of the detections, one that lies
within another of higher priority, or within a longer one of equal priority, is dropped:
"Licensed under the Apache License 2.0" is one detection, not three.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm import license_rules, words
from ledgerline.llm.license_rules import Rule, standard_rules

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(license_rules)

_TABLE = words.byte_table(words.NOT_ALPHANUMERIC, lower=True)
_RESULT = "n_words bigint, labels array<string>, fixed array<boolean>, first_words array<bigint>, " \
          "last_words array<bigint>, scores array<double>"


class Scanner:
    """Applies rules to texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules: list[tuple[Rule, re.Pattern]] = []
        self.by_keyword: dict[bytes, list[int]] = defaultdict(list)
        for number, rule in enumerate(rules):
            pattern = re.compile(rb"(?<= )(?:" + rule.pattern.encode() + rb")(?= )")
            self.rules.append((rule, pattern))
            for keyword in rule.keywords.encode().split():
                self.by_keyword[keyword].append(number)

    def scan(self, text: str | None) -> tuple[int, list[tuple[Rule, int, int]]]:
        """Number of words and the detections that count: rule, first and last word, in order."""
        found = (text or "").encode("utf-8", "replace").translate(_TABLE).split()
        present = self.by_keyword.keys() & set(found)
        if not present:
            return len(found), []
        line = b" " + b" ".join(found) + b" "
        tried = {number for word in present for number in self.by_keyword[word]}
        hits = [(rule, m.start(), m.end()) for rule, pattern in map(self.rules.__getitem__, tried) for m in pattern.finditer(line)]
        kept = sorted(_not_within(hits), key=lambda x: (x[1], x[2], x[0].label))
        result, at, n = [], 0, 0
        for rule, start, end in kept:
            n += line.count(b" ", at, start)  # words before the detection
            at = start
            result.append((rule, n - 1, n - 1 + line.count(b" ", start, end)))
        return len(found), result


def _not_within(hits: list[tuple[Rule, int, int]]) -> list[tuple[Rule, int, int]]:
    """Drops hits that lie within a stronger one; fixed rules' hits stay."""
    kept, starts, ends = [], [], []  # ranges of which none lies in another, so both lists ascend
    for hit in sorted(hits, key=lambda h: (-h[0].priority, h[1] - h[2], h[1], h[0].label)):
        rule, start, end = hit
        before = bisect_right(starts, start) - 1
        within = before >= 0 and ends[before] >= end
        if rule.fixed or not within:
            kept.append(hit)
        if not within:
            a, b = bisect_left(starts, start), bisect_right(ends, end)
            starts[a:max(a, b)], ends[a:max(a, b)] = [start], [end]
    return kept


def detections(text: Column | str, rules: tuple[Rule, ...] | None = None) -> Column:
    """Struct of ``n_words`` and parallel arrays, one entry a detection in order of place.

    ``first_words`` and ``last_words`` count words from 0. A null text counts as empty and
    has empty arrays.
    """
    rules = standard_rules() if rules is None else rules
    scanners: list[Scanner] = []

    @F.pandas_udf(_RESULT)
    def scan(texts: pd.Series) -> pd.DataFrame:
        if not scanners:
            scanners.append(Scanner(rules))
        rows = []
        for text in texts:
            n, found = scanners[0].scan(text)
            rows.append((n, [r.label for r, _, _ in found], [r.fixed for r, _, _ in found], [a for _, a, _ in found],
                         [b for _, _, b in found], [r.score for r, _, _ in found]))
        return pd.DataFrame(rows, columns=["n_words", "labels", "fixed", "first_words", "last_words", "scores"])

    return scan(text)
