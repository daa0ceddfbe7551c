"""Allowing and blocking web addresses by rules and, where none fits, by templates of their paths."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import saved
from tidewater.session import read_table

#: Rules as (verdict, host and path); each fits its host and all subdomains, from the start of the path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: A place in a host's paths is variable if it holds this many different segments or more,
#: and more than one in so many paths is new.
VARIED, REPEATS = 20, 10
#: Templates are blocked whose smoothed share of bad pages lies above this, or above the middle
#: between the share in all pages and 1 if that is lower.
IMPURE = 0.7
#: Of so many parts of the pages, dealt by a hash of page_id, one stays without a label; only its template judges it.
LABEL_PARTS = 4
#: Words of unwanted addresses: some count anywhere, the others only if no letter touches them.
UNWANTED = (r"(?i)casino|gambling|porn|viagra"
            r"|(?<![a-z])(?:ads|adult|bets?|betting|escorts?|pills|poker|sex|slots|spam|warez|xxx)(?![a-z])")


def host_of(url: Column) -> Column:
    """Host after the first ``://``, with A-Z in lower case; empty for null and where there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Path between the host and the first ``?`` or ``#``; empty for null and where there is no host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; both null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, place in sorted(rules, key=lambda rule: len(rule[1])):
        rule_host, slash, rule_path = place.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        rule, verdict = F.when(fits, place).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _merge_branches(counts: DataFrame) -> DataFrame:
    """``counts`` (host, _template, n, bad) with the sums of the branch that each template ends up in.

    One level at a time, from the last segment up, branches that differ there alone become
    one where their shares of bad pages are alike; those without labels follow the others. Levels where
    no host has a choice are skipped.
    """
    sums = [F.sum(name).alias(name) for name in ("n", "bad")]
    levels = (counts.select("host", F.size("_template").alias("size"), F.posexplode("_template").alias("level", "segment"))
              .where("level > 0").groupBy("host", "size", "level").agg((F.min("segment") < F.max("segment")).alias("varied"))
              .where("varied").select("level").distinct().collect())
    leaves = counts.withColumn("_branch", F.col("_template"))
    for level in sorted((row["level"] for row in levels), reverse=True):
        # "?" cannot be a segment, so a merged branch never meets one left apart
        wider = F.transform("_branch", lambda segment, place: F.when(place == level, "?").otherwise(segment))
        branches = leaves.groupBy("host", "_branch").agg(*sums).withColumn("_wider", wider)
        merged = branches.groupBy("host", "_wider").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
        share = F.col("all_bad") / F.nullif("all_n", F.lit(0))
        n = F.nullif("n", F.lit(0))
        alike = F.coalesce(F.abs(F.col("bad") / n - share) <= 2 * F.sqrt(share * (1 - share) / n), F.lit(True))
        moved = (branches.join(merged, ["host", "_wider"])
                 .select("host", "_branch", F.when(alike, F.col("_wider")).otherwise(F.col("_branch")).alias("_next")))
        leaves = saved(leaves.join(moved, ["host", "_branch"]).drop("_branch").withColumnRenamed("_next", "_branch"), "url-branches")
    return leaves.select("host", "_template", "_branch").join(leaves.groupBy("host", "_branch").agg(*sums), ["host", "_branch"])


def template_verdicts(pages: DataFrame) -> DataFrame:
    """Judge pages by the labels of others whose paths follow the same template on their host.

    ``pages`` has page_id, host, path and ``bad`` (1 bad, 0 good, null unlabelled) and any
    other columns but ``purity`` and ``verdict``, which are added: the smoothed share of bad pages in the
    template, and ``block`` where it is too high (see IMPURE), else ``allow``. Repeated pages count each time; pages
    without host share the empty one; templates without labels have the purity of their host, hosts without any 0.5.

    A template tree per host: segments with digits, and places with ever new segments, become
    wildcards. Branches that differ in one segment are merged, from the last segment up to the first,
    where their shares of bad pages agree within two standard errors. Hosts are only
    counted, never gathered, so a host with most pages is no task of its own.
    """
    pages = pages.withColumns({"_segments": F.split("path", "/"), "_depth": F.size(F.split("path", "/"))})
    variable = (pages.select("host", "_depth", F.posexplode("_segments").alias("place", "segment"))
                .groupBy("host", "_depth", "place").agg(F.approx_count_distinct("segment").alias("varied"), F.count("*").alias("n"))
                .where((F.col("varied") >= VARIED) & (F.col("varied") * REPEATS > F.col("n")))
                .groupBy("host", "_depth").agg(F.collect_list("place").alias("_variable")))

    def general(segment: Column, place: Column) -> Column:
        wild = segment.rlike("[0-9]") | F.coalesce(F.array_contains("_variable", place), F.lit(False))
        return F.when(wild, F.concat(F.lit("*"), F.regexp_extract(segment, r"(\.[A-Za-z]+)$", 1))).otherwise(segment)

    pages = saved(pages.join(variable, ["host", "_depth"], "left").withColumn("_template", F.transform("_segments", general))
                  .drop("_segments", "_depth", "_variable"), "url-templates")
    counts = saved(pages.groupBy("host", "_template").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")),
                   "url-template-counts")
    hosts = counts.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"))
    labelled = F.col("n") > 0
    n, bad = (F.when(labelled, F.col(name)).otherwise(F.col(f"host_{name}")) for name in ("n", "bad"))
    purity = _merge_branches(counts).join(hosts, "host").select("host", "_template", ((bad + 1) / (n + 2)).alias("purity"))
    limit = min(IMPURE, (1 + (pages.agg(F.avg("bad")).first()[0] or 0)) / 2)
    return (pages.join(purity, ["host", "_template"])
            .withColumn("verdict", F.when(F.col("purity") > limit, "block").otherwise("allow")).drop("_template"))


def looks_bad(host: Column, path: Column) -> Column:
    """1 if an address holds an unwanted word, else 0; null without an address."""
    address = F.concat(host, path)
    return F.when(address != "", address.rlike(UNWANTED).cast("int"))


def page_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether to allow or block every page: the longest rule that fits decides, else its template.

    Templates learn from the pages that have a label (see LABEL_PARTS) and judge all.
    """
    labelled = F.crc32(F.col("page_id").cast("string").cast("binary")) % LABEL_PARTS > 0
    pages = (read_table(spark, table_dir, "pages")
             .select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
             .withColumn("bad", F.when(labelled, looks_bad(F.col("host"), F.col("path")))))
    rule, decided = fitting_rule(F.col("host"), F.col("path"))
    return template_verdicts(pages).select("page_id", "host", "path", rule.alias("rule"), F.coalesce(decided, "verdict").alias("verdict"))
