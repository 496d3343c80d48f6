"""Judging URLs by rules, and the rest by what the rules have taught.

Rules name hosts (with their subdomains) and path beginnings. URLs that a rule judges are
labelled examples: gradient-boosted trees learn from their lexical features how to judge
URLs that no rule fits.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


#: Examples of each verdict that the trees learn from at most.
EXAMPLES = 10_000
FEATURES = ["length", "host_length", "depth", "labels", "digits", "hyphens", "entropy", "parameters",
            "suffix_blocked", "suffix_share"]


def host_of(url: Column) -> Column:
    """From behind the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fits(rule: Rule, host: Column, path: Column) -> Column:
    return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)


def _features(urls: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    characters = F.split(url, "")

    def count(text: Column, pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    # Only so many characters differ, however long a URL is.
    def share(c: Column) -> Column:
        return (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size

    entropy = F.aggregate(F.filter(F.array_distinct(characters), lambda c: c != ""), F.lit(0.0),
                          lambda total, c: total - share(c) * F.log2(share(c)))
    return urls.withColumns({
        "length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "depth": count(F.col("path"), "/").cast("double"),
        "labels": F.size(F.split("host", r"\.")).cast("double"),
        "digits": count(url, "[0-9]") / size, "hyphens": count(F.col("host"), "-").cast("double"),
        "entropy": entropy, "parameters": count(F.regexp_extract(url, r"(?s)\?([^#]*)", 0), "[?&]").cast("double"),
        "suffix": F.substring_index("host", ".", -1)})


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
               examples: int = EXAMPLES, iterations: int = 12, depth: int = 4) -> DataFrame:
    """Allow or block each URL: ``id_col, host, path, rule, verdict``.

    Of the rules that fit, the longest (host and path together) wins; ``rule`` is its text.
    Other URLs are judged by trees fitted on at most ``examples`` different rule-judged URLs of each
    verdict; statistics of host suffixes cover all rule-judged URLs. If rules gave one
    verdict only, the rest get it too; if none fitted at all, the rest are allowed. URLs
    that are null or lack ``://`` have an empty host and path.
    """
    url = F.col(url_col)
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = _fits(r, F.col("host"), F.col("path"))
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    judged = (pages.select(F.col(id_col).alias("id"), url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
              .withColumns({"rule": rule, "verdict": verdict}))
    result = [F.col("id").alias(id_col), "host", "path", "rule"]
    given = [r[0] for r in judged.filter("verdict is not null").select("verdict").distinct().collect()]
    if len(given) < 2:
        return judged.select(*result, F.coalesce("verdict", F.lit(given[0] if given else "allow")).alias("verdict"))

    blocked = (F.col("verdict") == "block").cast("double")
    # Few suffixes have many URLs, so the counts are made before anything is moved.
    suffixes = _features(judged).filter("verdict is not null").groupBy("suffix").agg(
        F.sum(blocked).alias("bad"), F.count("*").alias("n")).select(
        "suffix", ((F.col("bad") + 1) / (F.col("n") + 2)).alias("suffix_blocked"),
        F.log1p("n").alias("suffix_share"))

    def described(urls: DataFrame) -> DataFrame:
        filled = _features(urls).join(suffixes, "suffix", "left").fillna({"suffix_blocked": 0.5, "suffix_share": 0.0})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(filled)

    # Copies of a URL are one example, so that none can fill the sample.
    order = Window.partitionBy("verdict").orderBy(F.xxhash64("url"), "url")
    sample = (judged.filter("verdict is not null").select("url", "host", "path", "verdict").distinct()
              .withColumn("n", F.row_number().over(order)).filter(F.col("n") <= examples))
    trees = GBTClassifier(maxIter=iterations, maxDepth=depth, seed=7, maxBins=32).fit(
        described(sample.drop("n")).select("features", blocked.alias("label")))
    return trees.transform(described(judged)).select(*result, F.coalesce(
        "verdict", F.when(F.col("prediction") == 1, "block").otherwise("allow")).alias("verdict"))
