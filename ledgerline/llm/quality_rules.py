"""Document quality by weak supervision.

Each rule votes good (1), bad (-1) or abstains (0). How reliable the rules are is not set
by hand: expectation-maximisation estimates, from the votes of the whole corpus, how often
each rule votes each way on good and on bad documents. A document is kept if the
posterior probability that it is good reaches a threshold.

There are three votes a rule, so the corpus is summed up by at most 3^rules vote
patterns. Only these counts reach the driver, whatever the number of documents.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words
from ledgerline.llm.frames import small_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\v\f\r"
_TABLE = words.byte_table(words.WHITE_SPACE, lower=False)
_MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, " \
            "n_repeat_words bigint, n_capitals bigint, n_stops bigint"


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds for a text's measures, else good where ``good`` holds, else abstains."""

    name: str
    bad: Callable[[Column], Column] | None = None
    good: Callable[[Column], Column] | None = None


RULES = (
    Rule("symbols", bad=lambda m: m["n_symbols"] > 0.1 * m["n_words"]),
    Rule("repeated words", bad=lambda m: m["n_repeat_words"] > 0.4 * m["n_words"],
         good=lambda m: m["n_repeat_words"] <= 0.2 * m["n_words"]),
    Rule("repeated lines", bad=lambda m: m["n_dup_lines"] > 0.4 * m["n_lines"]),
    Rule("capitals", bad=lambda m: m["n_capitals"] > 0.3 * m["word_chars"]),
    Rule("no sentences", bad=lambda m: (m["n_words"] >= 50) & (m["n_stops"] < 0.004 * m["n_words"])),
    Rule("word length", bad=lambda m: ~m["word_chars"].between(2 * m["n_words"], 14 * m["n_words"])),
    Rule("plain prose", good=lambda m: (m["n_symbols"] <= 0.05 * m["n_words"]) & (m["n_repeat_words"] <= 0.4 * m["n_words"])
         & ((m["n_stops"] > 0) | (m["n_words"] < 50)) & (m["n_capitals"] <= 0.2 * m["word_chars"])),
)


def measure_texts(texts: list[str | None]) -> pd.DataFrame:
    """Counts of every text: words, their characters, symbols, lines, repeats, capitals and sentence ends."""
    parts = []
    for raw in words.chunks(texts):
        found = words.split(raw, _TABLE)
        parts.append(pd.DataFrame({"n_words": found.counts(), "n_repeat_words": _repeated(found)}))
    frame = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"n_words": [], "n_repeat_words": []}, dtype="int64")
    rows = []
    for text in texts:
        text = text if isinstance(text, str) else ""
        lines = [x for x in text.split("\n") if x.strip(_BLANKS)]
        raw = text.encode("utf-8", "replace")
        rows.append((len(text) - sum(map(text.count, _BLANKS)), sum(map(text.count, SYMBOLS)), len(lines),
                     len(lines) - len(set(lines)), len(raw) - len(raw.translate(None, _CAPITALS)),
                     text.count(".") + text.count("?")))
    names = ["word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_capitals", "n_stops"]
    more = pd.DataFrame(rows, columns=names, dtype="int64")
    return pd.concat([frame, more], axis=1)[[x.split()[0] for x in _MEASURES.split(", ")]]


_CAPITALS = bytes(range(65, 91))


def _repeated(found: words.Words, window: int = 3) -> np.ndarray:
    """Per text, its words in windows that occur in it at least twice."""
    n = len(found.start) - window + 1
    covered = np.zeros(len(found.start) + 1, np.int64)
    if n > 0:
        hashes = words.xxh64(found.buffer, found.start, found.end)
        at = np.flatnonzero(found.text[:n] == found.text[window - 1:])
        key = words.windows(hashes, window)[at] ^ words.mix(found.text[at].astype(np.uint64) + np.uint64(1))
        order = np.argsort(key)
        ranked = key[order]
        same = ranked[1:] == ranked[:-1]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        np.add.at(covered, at[twice], 1)
        np.add.at(covered, at[twice] + window, -1)
    inside = np.cumsum(covered[:-1]) > 0
    return np.bincount(found.text[inside], minlength=found.n_texts)


def measures(text: Column | str) -> Column:
    """Column of the structs that ``measure_texts`` gives."""
    @F.pandas_udf(_MEASURES)
    def measure(texts: pd.Series) -> pd.DataFrame:
        return measure_texts(texts.tolist())

    return measure(text)


def votes(of: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Array of the rules' votes on a struct of measures."""
    def vote(rule: Rule) -> Column:
        never = F.lit(False)
        return (F.when(rule.bad(of) if rule.bad else never, -1)
                .when(rule.good(of) if rule.good else never, 1).otherwise(0).cast("int"))

    return F.array(*map(vote, rules))


def posterior(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Probability that documents of each vote pattern are good, by expectation-maximisation.

    It starts from each pattern's balance of votes. Rules count as independent given the
    class; one observation is added to every count, so no rule becomes certain.
    """
    if not len(patterns):
        return np.zeros(0)
    good = 1 / (1 + np.exp(-2.0 * np.where(patterns < 0, 4 * patterns, patterns).sum(1)))
    for _ in range(steps):
        logs = []
        for weight in (good * counts, (1 - good) * counts):
            total = weight.sum()
            log = np.full(len(patterns), np.log((total + 1) / (counts.sum() + 2)))
            for value in (-1, 0, 1):
                share = ((patterns == value) * weight[:, None]).sum(0)
                log += np.where(patterns == value, np.log((share + 1) / (total + 3)), 0).sum(1)
            logs.append(log)
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return good


def score_quality(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``quality``: a struct of the measures, the ``votes`` and the posterior ``good``.

    A null or empty text has no words, so only rules on counts vote on it. All other
    columns pass through unchanged, but for one named ``quality``, which is replaced.
    """
    spark = docs.sparkSession
    small_batches(spark)
    voted = docs.select(votes(measures(text_column), rules).alias("votes"))
    seen = voted.groupBy("votes").agg(F.count("*").alias("n")).collect()  # at most 3^rules rows
    patterns = np.array([r["votes"] for r in seen], int).reshape(len(seen), len(rules))
    good = posterior(patterns, np.array([r["n"] for r in seen], float))
    known = {tuple(p): float(g) for p, g in zip(patterns.tolist(), good)}
    table = F.create_map(*(F.lit(x) for p, g in known.items() for x in (",".join(map(str, p)), g))) if known else None
    scored = docs.withColumn("quality", measures(text_column))
    scored = scored.withColumn("quality", F.col("quality").withField("votes", votes(F.col("quality"), rules)))
    key = F.concat_ws(",", F.transform(F.col("quality.votes"), lambda v: v.cast("string")))
    return scored.withColumn("quality", F.col("quality").withField("good", table[key] if known else F.lit(None).cast("double")))


def keep_good(docs: DataFrame, threshold: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose probability of being good reaches ``threshold``."""
    packed = docs.select(F.struct("*").alias("document"), F.col(text_column).alias("text"))
    return score_quality(packed).where(F.col("quality.good") >= threshold).select("document.*")
