"""URL filtering by host and path rules with one sorted sweep.

The labels of a host are reversed (``www.example.org`` becomes ``org.example.www.``), so a rule's host
and all its subdomains are one interval of the sorted keys, and intervals are nested or apart. A
sweep over rules and pages in key order keeps the rules that may still be open: one for each
depth, since a rule with as many labels replaces the one before it. A page looks through that
stack for the rules that hold its key and fit its path.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.arrow import without


def lower_ascii(text: F.Column) -> F.Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host after the first ``://`` in lower case, and path; both empty for a null or without ``://``."""
    pattern = "://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return lower_ascii(host), path


def host_key(host: F.Column) -> F.Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Every page with its ``host``, ``path``, the ``rule`` that decides and the ``verdict``.

    ``rules`` holds ``host``, ``path`` and ``verdict``. A rule fits the pages of its host and all subdomains whose
    path starts with the rule's; the one with the longest host and path wins, and of equal ones
    the verdict that comes last in the alphabet. Pages that no rule fits have a null rule and the
    ``default`` verdict. Rules with a null are ignored, repeated pages are judged one by one, and page
    columns with the name of a new one are replaced.

    Pages and rules meet by top-level domain. Its pages are spread over as many parts as there
    are shuffle partitions, each with a copy of the domain's rules, so that neither a common
    domain nor a common host lands in one task.
    """
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = without(pages, ["host", "path", "rule", "verdict"])
    host, path = host_and_path(F.col(url))
    page = pages.select(F.struct(*pages.columns).alias("page"), host.alias("host"), path.alias("path"),
                        F.pmod(F.xxhash64(url, F.monotonically_increasing_id()), F.lit(parts)).alias("part"))
    page = page.withColumn("key", host_key(F.col("host")))

    named = rules.dropna(subset=["host", "path", "verdict"]).withColumn("host", lower_ascii(F.col("host")))
    rule = F.struct(F.char_length(F.concat("host", "path")).alias("size"), "verdict", "path", F.concat("host", "path").alias("rule"))
    hosts = named.groupBy("host").agg(F.collect_set(rule).alias("rules")).withColumn("key", host_key(F.col("host")))
    hosts = hosts.withColumn("depth", F.size(F.split("host", r"\.")))
    deepest = hosts.agg(F.max("depth")).first()[0] or 0
    hosts = hosts.select("key", "rules", "depth", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"))

    rows = hosts.unionByName(page, allowMissingColumns=True).withColumn("domain", F.substring_index("key", ".", 1))
    sweep = (Window.partitionBy("domain", "part").orderBy("key", F.col("page").isNotNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    opened = F.struct("key", "rules")
    stack = [F.last(F.when(F.col("depth") == d, opened), ignorenulls=True).over(sweep).alias(f"open_{d}")
             for d in range(1, deepest + 1)]
    met = rows.select("page", "host", "path", "key", *stack).filter("page is not null")
    still = [F.when(F.startswith("key", F.col(f"open_{d}.key")), F.col(f"open_{d}.rules")) for d in range(1, deepest + 1)]
    fitting = F.filter(F.flatten(F.filter(F.array(*still), lambda r: r.isNotNull())),
                       lambda r: F.startswith(F.col("path"), r.path)) if still else F.lit(None)
    best = F.array_max(fitting) if still else F.lit(None).cast("struct<rule:string,verdict:string>")
    return met.withColumn("best", best).select(
        "page.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
