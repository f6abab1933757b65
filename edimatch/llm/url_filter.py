"""Filtering of web pages by their address: rules first, a trained model for the rest.

A rule such as ``example.com/en/`` covers its host, all subdomains and every
path that starts with its own; the longest fitting rule decides. Addresses that
no rule covers are judged by a logistic regression on hashed character n-grams
of host and path, which learns from a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Labelled addresses that the model learns from, about.
SAMPLE_ADDRESSES = 20_000
FEATURES = 1 << 12
GRAM = 3


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that covers an address, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        covers = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, told apart by their first letter."""

    def of(text: Column, kind: str) -> Column:
        marked = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - GRAM + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(kind), F.substring(marked, i, F.lit(GRAM))))

    return F.concat(of(host, "h"), of(path, "p"))


def train(labelled: DataFrame, sample_addresses: int = SAMPLE_ADDRESSES) -> PipelineModel | None:
    """Learn from distinct ``host``, ``path`` and ``blocked`` (0 or 1); None without both kinds.

    About ``sample_addresses`` of them are used, chosen by their hash.
    """
    rows = labelled.select("host", "path", F.col("blocked").cast("double").alias("label")).where("label IS NOT NULL").distinct()
    count, blocked = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if blocked in (0, count):
        return None
    chosen = rows.where(F.pmod(F.xxhash64("host", "path"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample_addresses / count))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    # A small table in few partitions: the regression passes over it many times.
    chosen = chosen.repartition(8)
    features = hashing.transform(chosen.withColumn("grams", grams(F.col("host"), F.col("path")))).select("features", "label")
    return PipelineModel([hashing, LogisticRegression(maxIter=30, regParam=0.01).fit(features)])


def judge(pages: DataFrame, rules: Mapping[str, str], labelled: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, blocked_probability`` of every page.

    ``rules`` maps each rule to ``allow`` or ``block``. The model learns from
    ``labelled``, a table of ``url`` and ``blocked`` (0 or 1); without it, from
    the addresses that the rules cover. An address that is null or has
    no ``://`` has an empty host and path. Without addresses of both kinds to
    learn from, those that no rule covers are allowed. Rows may repeat or lack a
    ``page_id``; other columns are ignored.
    """
    url = F.col("url").cast("string")
    found = pages.select(F.col("page_id").cast("long"), host_of(url).alias("host"), path_of(url).alias("path"))
    found = found.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    decision = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decision = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(decision)
    found = found.withColumn("decided", decision)
    if labelled is None:
        known = found.where("rule IS NOT NULL").withColumn("blocked", (F.col("decided") == "block").cast("int"))
    else:
        address = F.col("url").cast("string")
        known = labelled.select(host_of(address).alias("host"), path_of(address).alias("path"), "blocked")
    model = train(known)
    if model is None:
        found = found.withColumn("blocked_probability", F.lit(0.0))
    else:
        found = model.transform(found.withColumn("grams", grams(F.col("host"), F.col("path"))))
        found = found.withColumn("blocked_probability", vector_to_array("probability")[1])
    learned = F.when(F.col("blocked_probability") >= 0.5, "block").otherwise("allow")
    return found.select("page_id", "host", "path", "rule", F.coalesce("decided", learned).alias("verdict"), "blocked_probability")
