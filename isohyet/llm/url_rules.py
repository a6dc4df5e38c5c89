"""Allow and block rules for URLs.

A rule names a host, with all its subdomains, and a prefix of the path. Each URL is expanded
into the host suffixes and path prefixes that some rule could equal, joined with the rules on
a short hash, confirmed on the full digest, and judged by the longest rule that fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.functions.frames import with_scalars
from isohyet.llm.tables import text_table

# Rules of the registered job: verdict, host, path prefix.
PAGE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of ``url``; both empty without ``://``."""
    start = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` has ``verdict``, ``host`` and ``path``. Of the rules that fit, the longest text
    wins, then the one with the longer host, then ``block``. Where none fits, also for null URLs,
    ``rule`` is null and ``verdict`` is ``default``. Columns of ``urls`` with the names of
    the added ones are replaced. Rules with a null in any column are ignored.
    """
    # A space can't be part of a digest's text twice: host and path are joined by a line break.
    text = lambda host, path: F.concat_ws("\n", host, path)
    rules = rules.dropna().select(
        F.concat("host", "path").alias("rule"),
        F.col("verdict").alias("rule_verdict"),
        F.length("host").alias("host_length"),
        F.sha2(text(F.col("host"), F.col("path")), 256).alias("rule_digest"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
    )
    rules = rules.withColumn("short", F.substring("rule_digest", 1, 8))
    # The lengths that occur in rules are few: each is bounded by the longest rule.
    shapes = rules.agg(F.collect_set("labels").alias("_labels"), F.collect_set("path_length").alias("_lengths"))

    added = ["host", "path", "rule", "verdict"]
    host, path = url_parts(F.col(url))
    parted = urls.withColumns({"_host": host, "_path": path})
    places = with_scalars(parted.select("_host", "_path").distinct(), shapes).withColumn("_parts", F.split("_host", r"\."))
    fitting = F.filter("_labels", lambda n: n <= F.size("_parts"))
    suffix = lambda n: F.array_join(F.slice("_parts", F.size("_parts") - n + 1, n), ".")
    prefixes = F.filter("_lengths", lambda n: n <= F.length("_path"))
    expressions = F.flatten(
        F.transform(fitting, lambda n: F.transform(prefixes, lambda m: F.sha2(text(suffix(n), F.substring(F.col("_path"), F.lit(1), m)), 256)))
    )
    keys = places.select("_host", "_path", F.explode(expressions).alias("digest")).withColumn("short", F.substring("digest", 1, 8))
    found = keys.join(rules, "short").where("digest = rule_digest")
    rank = F.struct(F.length("rule").alias("a"), F.col("host_length").alias("b"), (F.col("rule_verdict") == "block").alias("c"))
    best = found.groupBy("_host", "_path").agg(F.max_by(F.struct("rule", "rule_verdict"), rank).alias("_best"))
    judged = parted.drop(*added).join(best, ["_host", "_path"], "left")
    return judged.select(
        *[F.col(f"`{c}`") for c in urls.columns if c not in added],
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.rule_verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by ``PAGE_RULES``."""
    pages = text_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
