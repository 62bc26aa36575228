"""Allow or block URLs by host and path prefix, as a sort-merge range join.

A canonical key starts with the host's labels in reverse, then the path, so a
rule's prefix is an interval of keys: it opens at the rule's key and closes
after the last key that starts with it. One sorted sweep over the keys of
URLs and rules keeps the stack of open rules; its top is the longest rule
that fits. Rules on a domain also hold for its subdomains, whose keys lie
elsewhere, so a URL enters the sweep once for each domain above its host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plazas.sources.tables import TableFolder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Sorts after every character that can follow a prefix.
LAST = chr(0x10FFFF)
OPEN, URL, CLOSE = 0, 1, 2

EXAMPLE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z folded) and path; both empty without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1)).otherwise(url)
    rest = F.coalesce(F.substring(url, F.length(after) + 4, F.length(url)), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", salts: int = 32) -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``
    (host and path of the rule that decides, else NULL) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``; the longest that fits
    wins, ``default`` holds where none does, and of contradicting copies of a
    rule ``block`` holds. Rules with a NULL are ignored. A NULL or odd URL has
    an empty host and path. Distinct URLs are swept once, and the URLs of one
    domain are dealt over ``salts`` sweeps, each with all of its rules.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = (rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path")
             .agg(F.max("verdict").alias("verdict"))
             .select(F.array_join(reversed_labels(F.col("host")), ",").alias("domain"), "path",
                     F.struct((F.length("host") + F.length("path")).alias("length"),
                              F.concat("host", "path").alias("rule"), "verdict").alias("found")))
    deepest = rules.agg(F.max(F.size(F.split("domain", ",")))).first()[0] or 0

    labels = reversed_labels(F.col("host"))
    urls = (pages.select("host", "path").distinct()
            .withColumn("domain", F.explode(F.transform(
                F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.size(labels), F.lit(deepest)))),
                lambda depth: F.array_join(F.slice(labels, 1, depth), ","))))
            .join(rules.select("domain").distinct(), "domain", "left_semi")
            .select("domain", F.pmod(F.xxhash64("host", "path"), F.lit(salts)).alias("salt"),
                    F.col("path").alias("key"), F.lit(URL).alias("kind"), "host", "path"))
    bound = lambda key, kind: F.struct(key.alias("key"), F.lit(kind).alias("kind"))
    bounds = (rules.withColumn("salt", F.explode(F.expr(f"sequence(0L, {salts - 1}L)")))
              .withColumn("bound", F.explode(F.array(
                  bound(F.col("path"), OPEN), bound(F.concat("path", F.lit(LAST)), CLOSE))))
              .select("domain", "salt", "bound.*", "found"))
    sweep = Window.partitionBy("domain", "salt").orderBy("key", "kind")
    level = Window.partitionBy("domain", "salt", "height").orderBy("key", "kind")
    opened = F.when(F.col("kind") == OPEN, F.col("found"))
    decided = (urls.unionByName(bounds, allowMissingColumns=True)
               .withColumn("height", F.sum(F.lit(URL) - F.col("kind")).over(sweep))
               .withColumn("top", F.last(opened, ignorenulls=True).over(level))
               .filter((F.col("kind") == URL) & F.col("top").isNotNull())
               .groupBy("host", "path").agg(F.max("top").alias("top")))
    return pages.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("top.rule").alias("rule"),
        F.coalesce("top.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawled page judged by the example rules."""
    rules = spark.createDataFrame(EXAMPLE_RULES, "host string, path string, verdict string")
    return judge_urls(TableFolder(spark, folder)["pages"], rules)
