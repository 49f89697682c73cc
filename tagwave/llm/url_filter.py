"""Judge urls by allow and block rules for hosts and paths.

A rule covers its host and all subdomains, for paths that start with the
rule's path. Each distinct url is expanded into the host suffixes and path
prefixes that a rule could name. These expressions meet the rules in an
equi-join on a short hash prefix; the full digest then confirms each match, and
the longest matching rule wins. Only DataFrame functions are used, so a list of
any length works: Spark broadcasts a short one and shuffles a long one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.llm.tables import literal_table

RULES_SCHEMA = "host string, path string, verdict string"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/ ? #``, with A-Z as a-z; '' for a null or relative url."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``? #``; '' for a null or relative url."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def _hashed(df: DataFrame) -> DataFrame:
    """Add the full digest of ``expression`` and its short prefix."""
    full = df.withColumn("digest", F.sha2("expression", 256))
    return full.withColumn("short", F.substring("digest", 1, 8))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict; one output row per input row.

    ``rules`` has host, path and verdict ('allow' or 'block'). Among the rules
    that fit, the one with the longest text wins; between equal rules, a block
    wins. A url that no rule fits gets a null rule and the ``default`` verdict.
    Rules with a null field are ignored. Columns of ``pages`` with the four
    output names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    parts = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    rules = rules.select("host", "path", "verdict").dropna()
    lengths = [row[0] for row in rules.select(F.length("path")).distinct().collect()]  # at most the longest path
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(lengths)])
                        if lengths else F.array().cast("array<string>"), lambda p: p.isNotNull())
    expressions = (parts.select("host", "path").distinct()
                   .withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes))
                   .select("host", "path", F.concat("suffix", "prefix").alias("expression"),
                           F.length("suffix").alias("host_length")))
    listed = _hashed(rules.select(F.concat("host", "path").alias("expression"), "verdict",
                                  F.length("host").alias("host_length"))).withColumnRenamed("expression", "rule")
    url_side, rule_side = _hashed(expressions).alias("u"), listed.alias("r")
    same = (F.col("u.short") == F.col("r.short")) & (F.col("u.digest") == F.col("r.digest")) & (
        F.col("u.host_length") == F.col("r.host_length"))
    best = F.max(F.struct(F.length("r.rule").alias("length"), (F.col("r.verdict") == "block").alias("blocks"),
                          F.col("r.rule").alias("rule"), F.col("r.verdict").alias("verdict")))
    hits = url_side.join(rule_side, same).groupBy("u.host", "u.path").agg(best.alias("best"))
    p, h = parts.alias("p"), hits.alias("h")
    return (p.join(h, (F.col("p.host") == F.col("h.host")) & (F.col("p.path") == F.col("h.path")), "left")
            .select("p.*", F.col("h.best.rule").alias("rule"), F.coalesce("h.best.verdict", F.lit(default)).alias("verdict")))


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A rule table from (host, path, verdict) tuples."""
    return literal_table(spark, rules, RULES_SCHEMA)
