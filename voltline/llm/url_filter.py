"""Allowing or blocking web addresses by rules and by a learned classifier.

Rules name a host and a path prefix and cover all subdomains; the longest fitting
rule decides.  Where none fits, a logistic regression on hashed character sequences
of host and path decides; it is trained from a small table of labelled addresses.
A null address, or one without ``://``, has an empty host and path.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.corpus import bounded_sample
from voltline.session import read_table

#: (host, path prefix) -> verdict.
RULES = {("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow",
         ("net", "/es/"): "block", ("net", "/fr/"): "block"}
BUCKETS = 1 << 16
SIZES = (3, 4, 5)
TRAINING_ROWS = 4_000


def url_host(url: Column) -> Column:
    """Lower-cased (A-Z) host, with port and user part if the address has them."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[tuple[str, str], str] = RULES) -> Column:
    """The longest rule that fits, written host + path, or null."""
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    fits = lambda h, p: ((host == h) | host.endswith("." + h)) & path.startswith(p)
    return F.coalesce(*(F.when(fits(h, p), h + p) for h, p in ordered), F.lit(None).cast("string"))


def rule_verdict(rule: Column, rules: dict[tuple[str, str], str] = RULES) -> Column:
    """The verdict of a rule written host + path; null without a rule."""
    return reduce(lambda out, r: out.when(rule == r[0] + r[1], rules[r]), rules, F.when(F.lit(False), ""))


def features(host: str, path: str) -> np.ndarray:
    """Buckets of the character sequences of host and path."""
    found = []
    for side, text in enumerate((host, path)):
        x = np.frombuffer(f"^{text}$".encode("utf-32-le"), dtype="<u4").astype(np.uint64)
        for n in SIZES:
            if len(x) >= n:
                h = np.full(len(x) - n + 1, 17 * n + side, dtype=np.uint64)
                for k in range(n):
                    h = (h ^ x[k:len(x) - n + 1 + k]) * np.uint64(0x100000001B3)
                found.append((h ^ (h >> np.uint64(29))) % np.uint64(BUCKETS))
    return np.unique(np.concatenate(found)).astype(np.int64) if found else np.empty(0, np.int64)


class UrlClassifier:
    """Logistic regression by AdaGrad over single rows; without rows it gives 0, so nothing is blocked."""

    def __init__(self, rows: list[tuple[str, str, bool]], passes: int = 8, rate: float = 0.3, seed: int = 3):
        self.weights, self.bias = np.zeros(BUCKETS), 0.0
        seen, order = np.full(BUCKETS, 1e-6), np.random.default_rng(seed)
        data = [(features(h or "", p or ""), float(y)) for h, p, y in rows if y is not None]
        if not data:
            self.bias = -np.inf
        for _ in range(passes):
            for i in order.permutation(len(data)):
                x, y = data[i]
                gap = y - self.probability(x)
                seen[x] += gap * gap
                self.weights[x] += rate * gap / np.sqrt(seen[x])
                self.bias += 0.01 * gap

    def probability(self, x: np.ndarray) -> float:
        sum_ = self.weights[x].sum() + self.bias
        return 0.0 if sum_ == -np.inf else float(1 / (1 + np.exp(-np.clip(sum_, -30, 30))))


def learn_urls(labelled: DataFrame, host: str = "host", path: str = "path", blocked: str = "blocked") -> UrlClassifier:
    """Train from a small labelled table, which is gathered in one place in a fixed order."""
    return UrlClassifier([tuple(r) for r in labelled.select(host, path, blocked).orderBy(host, path, blocked).collect()])


def score_urls(frame: DataFrame, model: UrlClassifier, host: str = "host", path: str = "path") -> Column:
    """The probability that an address is to be blocked."""
    shared = frame.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in batches:
            yield pd.Series([shared.value.probability(features(h or "", p or ""))
                             for h, p in zip(hosts, paths)], dtype=float)

    return score(host, path)


def judge_urls(pages: DataFrame, labelled: DataFrame | None = None, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Judge pages (``page_id``, ``url``): by the longest rule that fits, else by the classifier.

    The classifier learns from ``labelled`` (``url``, ``blocked``); without such a table from the pages that a
    rule decides.  It takes a sample of about ``training_rows`` of them, chosen by a hash.  Where there is
    nothing to learn from, pages without a rule are allowed.
    """
    split = lambda frame: frame.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    ruled = split(pages.select("page_id", "url")).withColumn("rule", matching_rule(F.col("host"), F.col("path")))
    if labelled is None:
        labelled = ruled.where(F.col("rule").isNotNull()).withColumn("blocked", rule_verdict(F.col("rule")) == "block")
    else:
        labelled = split(labelled.select("url", "blocked"))
    sample = bounded_sample(labelled, training_rows, "url")
    return ruled.withColumn("block_score", score_urls(ruled, learn_urls(sample))).select(
        "page_id", "host", "path", "rule",
        F.coalesce(rule_verdict(F.col("rule")), F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")).alias("verdict"),
        "block_score")


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Judge every page's address."""
    return judge_urls(read_table(spark, root, "pages"))
