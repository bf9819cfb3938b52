"""Allow and block rules for URLs, looked up by host suffixes and folders.

A URL is spelled out as every host it lies under with every folder it lies
in. These expressions meet the rules by short hash prefixes, which keeps the
join narrow; full digests and the rules' own text settle what really fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text import ascii_lower

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment,
    with A-Z in lower case. Empty without ``://``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def url_expressions(host: Column, path: Column, most_labels: int, most_folders: int) -> Column:
    """``host`` and the domains above it, of up to ``most_labels`` labels, each
    without a path and with the first folders of ``path``, up to ``most_folders``."""
    labels, parts = F.split(host, r"\."), F.split(path, "/")
    domains = F.transform(F.sequence(F.greatest(F.size(labels) - most_labels + 1, F.lit(1)), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.transform(F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(most_folders))),
                          lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))
    return F.flatten(F.transform(domains, lambda domain: F.transform(folders, lambda folder: F.concat(domain, folder))))


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Give each URL the verdict of the longest rule that fits it.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule fits
    its host and all subdomains where the URL's path starts with the rule's.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (host and path of the rule, null if none fits) and ``verdict``, which is
    ``default`` without a rule.

    A null URL or one without ``://`` has an empty host and path, which only a
    rule without host and path fits. Nulls in a rule's host or path count as
    empty. Of verdicts for the same host and path the last by name counts, so
    ``block`` beats ``allow``. Repeated rows stay; other columns are ignored.
    """
    listed = (rules.select(ascii_lower(F.coalesce("host", F.lit(""))).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict")
                   .groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))
                   .withColumn("folders", F.regexp_extract("rule_path", "(?s)^(.*/)?", 0)))
    # No URL needs more labels and folders than the longest rule has.
    most = listed.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("folders", "/")) - 1)).first()
    digests = listed.withColumn("digest", _digest(F.concat("rule_host", "folders"))).withColumn("short", F.substring("digest", 1, 4))

    addresses = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    asked = (addresses.select("host", "path").distinct()
                      .select("host", "path", F.explode(url_expressions(F.col("host"), F.col("path"), most[0] or 1, most[1] or 0)).alias("expression"))
                      .withColumn("short", F.substring(_digest(F.col("expression")), 1, 4)))
    fitting = asked.join(digests, "short").where((_digest(F.col("expression")) == F.col("digest")) & F.startswith("path", F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    longest = fitting.groupBy("host", "path").agg(F.max(F.struct(
        F.char_length(rule).alias("length"), F.char_length("rule_host").alias("of_host"), rule.alias("rule"), "verdict")).alias("found"))
    return addresses.join(longest, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
