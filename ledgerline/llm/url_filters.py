"""URL filtering by host and path rules and by mined combinations of URL tokens.

Written rules decide first. For other URLs, FP-growth finds combinations of host and path
tokens that labelled pages share, and those that mostly come with bad pages block a URL
that has them all. Each combination is indexed under its rarest token, so a URL is
compared only with combinations that it shares such a token with.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import keep

@dataclass(frozen=True)
class HostRule:
    """``verdict`` for URLs on a host or below it whose path starts as the rule's: "example.org/es/"."""

    text: str
    verdict: str


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def host_of(url: Column) -> Column:
    """What lies between "://" and the next "/", "?" or "#", with A-Z in lower case; empty if there is no "://"."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to "?" or "#"."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[HostRule, ...]) -> Column:
    """Struct ``rule``, ``verdict`` of the longest rule that fits, else null."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        of_host, _, of_path = rule.text.partition("/")
        fits = ((host == of_host) | F.endswith(host, F.lit(f".{of_host}"))) & F.startswith(path, F.lit(f"/{of_path}"))
        choice = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(choice)
    return choice


def tokens(url: Column) -> Column:
    """Distinct tokens of a URL: parts of its host as "h:", and letters and digits of its path as "p:"."""
    def parts(of: Column, mark: str) -> Column:
        return F.transform(F.regexp_extract_all(of, F.lit(r"[^./_=&+%-]+"), F.lit(0)), lambda t: F.concat(F.lit(mark), t))

    return F.array_distinct(F.concat(parts(host_of(url), "h:"), parts(F.lower(path_of(url)), "p:")))


def _baskets(rows: DataFrame, items: DataFrame) -> DataFrame:
    """For each row of ``rows`` (``row``, ``token``) the ``items`` of its tokens."""
    return rows.join(items, "token").groupBy("row").agg(F.collect_set("item").alias("items"))


def mine_combinations(labelled: DataFrame, least_bad: int = 20, min_confidence: float = 0.5) -> DataFrame:
    """Token combinations of bad URLs: ``combination``, ``choices``, ``rarest`` and ``confidence``.

    ``labelled`` has ``url`` and a boolean ``bad``. A combination occurs in at least
    ``least_bad`` bad rows, however many rows there are, and at least ``min_confidence`` of
    the rows that have it are bad. Rows without a URL or a label are left out.

    Tokens that labelled URLs only have together tell the same, so they are mined as one item, named after the first
    of them; otherwise every subset of a long URL's tokens would be a combination. ``choices`` holds each
    item's tokens, of which a URL needs one. A token that suffices alone is in no longer combination.
    There is one row for each token of the combination's rarest item.
    """
    rows = keep(labelled.where("url is not null and bad is not null").select(
        F.monotonically_increasing_id().alias("row"), "url", "bad", F.explode(tokens(F.col("url"))).alias("token")))
    same_rows = rows.groupBy("token").agg(F.count_if("bad").alias("n_bad"), F.count("*").alias("n"),
                                          F.sum(F.xxhash64("url").cast("decimal(38,0)")).alias("urls")).where(F.col("n_bad") >= least_bad)
    items = keep(same_rows.groupBy("n_bad", "n", "urls").agg(F.array_sort(F.collect_list("token")).alias("choice"))
                 .select(F.col("choice")[0].alias("item"), "choice", "n", (F.col("n_bad") / F.col("n")).alias("confidence")))
    alone = F.col("confidence") >= min_confidence
    others = keep(items.where(~alone).select("item", F.explode("choice").alias("token")))
    bad, good = (keep(_baskets(rows.where(which), others)) for which in (F.col("bad"), ~F.col("bad")))
    # Half a row less, as the share times the number of rows is rounded up.
    support = min((least_bad - 0.5) / max(bad.count(), 1), 1.0)
    found = FPGrowth(itemsCol="items", minSupport=support).fit(bad).freqItemsets.where(F.size("items") > 1)
    found = keep(found.select(F.array_sort("items").alias("combination"), F.col("freq").alias("n_bad"), F.explode("items").alias("item"))
                 .join(items, "item").groupBy("combination", "n_bad")
                 .agg(F.min_by("item", F.struct("n", "item")).alias("rarest"), F.collect_list("choice").alias("choices")))
    n_good = (good.withColumn("rarest", F.explode("items")).join(found, "rarest")
              .where(F.size(F.array_except("combination", "items")) == 0).groupBy("combination").agg(F.count("*").alias("n_good")))
    confidence = F.col("n_bad") / (F.col("n_bad") + F.coalesce("n_good", F.lit(0)))
    together = (found.join(n_good, "combination", "left").withColumn("confidence", confidence).where(alone)
                .join(items.select(F.col("item").alias("rarest"), "choice"), "rarest"))
    columns = ["combination", "choices", F.explode("choice").alias("rarest"), "confidence"]
    single = items.where(alone).select(F.array("item").alias("combination"), F.array("choice").alias("choices"), "choice", "confidence")
    return keep(single.select(*columns).union(together.drop("rarest").select(*columns)))


def blocked_urls(urls: DataFrame, combinations: DataFrame) -> DataFrame:
    """The distinct values of ``url`` that have a token of every item of some combination."""
    known = urls.where("url is not null").select("url").distinct().withColumn("tokens", tokens(F.col("url")))
    candidates = known.withColumn("rarest", F.explode("tokens")).join(combinations, "rarest")
    return candidates.where(F.forall("choices", lambda choice: F.arrays_overlap(choice, F.col("tokens")))).select("url").distinct()


def judge(pages: DataFrame, labelled: DataFrame, rules: tuple[HostRule, ...], least_bad: int = 20,
          min_confidence: float = 0.5, url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` ("allow" or "block").

    ``rule`` is the written rule that decided, or null where the mined combinations did. A
    page without a URL has an empty host and path and is allowed.
    """
    combinations = mine_combinations(labelled, least_bad, min_confidence)
    url = F.col(url_column)
    ruled = pages.withColumn("host", host_of(url)).withColumn("path", path_of(url))
    ruled = ruled.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = blocked_urls(ruled.where("rule is null").select(url.alias("url")), combinations)
    blocked = blocked.select(F.col("url").alias("blocked_url"))
    mined = F.when(F.col("blocked_url").isNotNull(), "block").otherwise("allow")
    return (ruled.join(blocked, url == F.col("blocked_url"), "left")
            .withColumn("verdict", F.coalesce("rule.verdict", mined)).withColumn("rule", F.col("rule.rule"))
            .drop("blocked_url"))
