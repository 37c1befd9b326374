"""URL filters: allow and block rules, and gradient-boosted trees on lexical features for all other URLs."""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most labelled URLs that the trees learn from: those whose text hashes lowest.
SAMPLE_URLS = 20_000
TREES, DEPTH = 12, 4
#: Characters of a URL whose entropy is measured one by one; all others count as one more.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789./:-_?=&%#+~"


class Rule(NamedTuple):
    """A verdict for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


#: The standing rules of the crawl.
RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as a-z; empty without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _best_rule(rules: tuple[Rule, ...]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits ``host`` and ``path``, else null."""
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        best = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(best)
    return best


def suffix_of(host: Column) -> Column:
    """The last label of a host."""
    return F.substring_index(host, ".", -1)


FEATURES = ["length", "depth", "digit_share", "entropy", "parameters", "host_labels", "hyphens", "path_digits", "suffix_blocked"]


def lexical_features(urls: DataFrame, suffixes: DataFrame, unseen: float) -> DataFrame:
    """``urls (url, host, path, ...)`` with the columns of ``FEATURES``; a null url counts as empty.

    ``suffixes (suffix, suffix_blocked)`` has the blocked share of each host
    suffix seen in training; others get ``unseen``.
    """
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    digits = lambda text: F.length(F.regexp_replace(text, "[^0-9]", ""))
    lower = _lower(url)
    shares = [(size - F.length(F.translate(lower, c, ""))) / size for c in SYMBOLS] + [F.length(F.translate(lower, SYMBOLS, "")) / size]
    entropy = sum((F.when(s > 0, -s * F.log2(s)).otherwise(0.0) for s in shares), F.lit(0.0))
    known = F.broadcast(suffixes)
    return (
        urls.withColumn("length", F.length(url).cast("double"))
        .withColumn("depth", F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double"))
        .withColumn("digit_share", digits(url) / size)
        .withColumn("entropy", entropy)
        .withColumn("parameters", F.size(F.filter(F.split(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), "&"), lambda p: p != "")).cast("double"))
        .withColumn("host_labels", F.size(F.split("host", r"\.")).cast("double"))
        .withColumn("hyphens", (F.length(url) - F.length(F.translate(url, "-", ""))).cast("double"))
        .withColumn("path_digits", digits(F.col("path")).cast("double"))
        .withColumn("suffix", suffix_of(F.col("host")))
        .join(known, "suffix", "left")
        .withColumn("suffix_blocked", F.coalesce("suffix_blocked", F.lit(unseen)))
    )


def _vectors(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)


def train(labelled: DataFrame) -> tuple[GBTClassificationModel | None, DataFrame, float]:
    """Trees for ``labelled (url, host, path, blocked)``, and the blocked share of each suffix and of all URLs.

    All come from at most ``SAMPLE_URLS`` rows, so the statistics have no more
    rows than that.  Without URLs of both kinds there are no trees.
    """
    sample = labelled.select("url", "host", "path", F.col("blocked").cast("double")).orderBy(F.xxhash64("url"), "url").limit(SAMPLE_URLS).persist()
    share = (F.sum("blocked") + 1) / (F.count(F.lit(1)) + 2)
    rows = sample.groupBy(suffix_of(F.col("host")).alias("suffix")).agg(share.alias("suffix_blocked")).collect()
    suffixes = labelled.sparkSession.createDataFrame(rows, "suffix string, suffix_blocked double")
    blocked = sample.agg(F.avg("blocked")).first()[0] or 0.0
    model = None
    if 0 < blocked < 1:
        trees = GBTClassifier(labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1)
        model = trees.fit(_vectors(lexical_features(sample, suffixes, blocked)).select("features", "blocked"))
    sample.unpersist()
    return model, suffixes, blocked


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, blocked`` for every row of ``pages (page_id, url)``.

    The longest rule that fits decides.  The URLs it decides are the labels of
    the trees, which judge all others; ``blocked`` is their estimate for each
    URL.  A null url has an empty host and path.  Where the rules give no URLs
    of both kinds, every other URL is allowed.
    """
    urls = pages.select("page_id", "url").withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    urls = urls.withColumn("best", _best_rule(rules)).select("page_id", "url", "host", "path", "best.rule", F.col("best.verdict").alias("ruled"))
    model, suffixes, unseen = train(urls.where("rule is not null").withColumn("blocked", F.col("ruled") == "block"))
    scored = lexical_features(urls, suffixes, unseen)
    if model:
        scored = model.transform(_vectors(scored)).withColumn("blocked", F.col("prediction") == 1)
    else:
        scored = scored.withColumn("blocked", F.lit(False))
    learned = F.when(F.col("blocked"), "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "blocked")


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(spark.read.parquet(os.path.join(folder, "pages.parquet")))
