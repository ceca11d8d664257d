"""Judging URLs by listed rules, and by rules mined from labelled URLs.

A listed rule names a host and the start of a path. URLs that none fits are
judged by mined rules: FP-growth finds combinations of URL tokens that go along
with a bad label, often enough (SUPPORT) and reliably enough (CONFIDENCE). An index
from tokens to mined rules tells which URLs hold all tokens of one. Only SQL and
Spark's own learner.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import materialize, read

#: A mined rule's tokens occur together in this share of the labelled URLs, and in so many of them.
SUPPORT, LEAST_URLS = 0.002, 20
CONFIDENCE = 0.8
BAD = "bad"


class UrlRule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (UrlRule("net", "/", "block"), UrlRule("example.net", "/en/", "allow"),
         UrlRule("example.com", "/de/", "block"), UrlRule("org", "/fr/", "allow"))

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first :// up to / ? # (A-Z lower-cased), and then up to ? #; else empty."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """struct(length, rule, verdict) of the longest rule for the host or a domain above it; null if none fits."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(
        F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length: int, rule: string, verdict: string>")


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: each label of the host, its last one and last two as domains, and each part of the path."""
    labels = F.filter(F.split(host, r"\."), lambda label: label != "")
    domain = lambda n: F.when(F.size(labels) >= n, F.concat(F.lit("domain "), F.array_join(F.slice(labels, -n, n), ".")))
    parts = F.filter(F.split(path, "/"), lambda part: part != "")
    named = lambda kind: lambda x: F.concat(F.lit(kind), x)
    return F.array_sort(F.array_distinct(F.filter(F.concat(
        F.array(domain(1), domain(2)), F.transform(labels, named("label ")), F.transform(parts, named("path "))), lambda t: t.isNotNull())))


def _telling_tokens(urls: DataFrame, least: float) -> DataFrame:
    """tokens and telling, those of them that rules are mined from, for each set of tokens in urls(tokens).

    A token counts if at least `least` URLs hold it. Of tokens that stand in the same
    URLs the first one speaks for all, since any combination of them says the same;
    so long paths that occur often don't multiply the combinations.
    """
    sets = urls.groupBy("tokens").agg(F.count("*").alias("n"))
    held = sets.select("tokens", "n", F.xxhash64("tokens").alias("mark"), F.explode("tokens").alias("token"))
    frequent = held.groupBy("token").agg(F.sum("n").alias("n"), F.count("*").alias("sets"), F.bit_xor("mark").alias("marks")).where(F.col("n") >= least)
    telling = materialize(frequent.groupBy("n", "sets", "marks").agg(F.min("token").alias("token")).select("token"))
    return held.join(telling, "token").groupBy("tokens").agg(F.collect_list("token").alias("telling"))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """rule_tokens of every combination that goes along with labelled(tokens, bad)."""
    urls = materialize(labelled.where("bad IS NOT NULL").select("tokens", "bad"))
    n = urls.count()
    if n < LEAST_URLS:
        return labelled.sparkSession.createDataFrame([], "rule_tokens array<string>")
    support = max(support, LEAST_URLS / n)
    label = F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))
    items = materialize(urls.join(_telling_tokens(urls, support * n), "tokens").select(F.concat("telling", label).alias("items")))
    # URLs without a telling token hold no combination; the support still refers to all.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, support * n / max(items.count(), 1)), minConfidence=confidence).fit(items)
    return model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD))).select(F.col("antecedent").alias("rule_tokens"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) for every row of pages(page_id, url).

    labels(page_id, bad) teach the mined rules. rule is the longest listed rule that
    fits, null if the mined rules decide; a URL that these don't know is allowed.
    A null URL, or one without ://, has an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = materialize(urls.withColumn("tokens", url_tokens(F.col("host"), F.col("path"))))
    mined = materialize(mine_rules(urls.join(labels.select("page_id", "bad"), "page_id")))
    index = mined.select("rule_tokens", F.explode("rule_tokens").alias("token"))
    # URLs share few sets of tokens, so each set is looked up once.
    sets = urls.select("tokens").distinct()
    blocked = (sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
               .groupBy("tokens", "rule_tokens").count().where(F.col("count") == F.size("rule_tokens"))
               .select("tokens").distinct().withColumn("blocked", F.lit(True)))
    judged = urls.join(materialize(blocked), "tokens", "left")
    fit = fitting_rule(F.col("host"), F.col("path"), rules)
    return judged.withColumn("fit", fit).select(
        "page_id", "host", "path", "fit.rule",
        F.coalesce("fit.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL.

    A page carries the label of the document with its number: bad if that is toxic
    or of low quality.
    """
    labels = read(spark, folder, "labels").where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("page_id")).agg(
        F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    return judge_urls(read(spark, folder, "pages"), labels)
