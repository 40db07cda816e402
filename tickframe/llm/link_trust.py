"""Allowing or blocking pages by rules, and hosts without a rule by the company they keep.

Rules name hosts and paths. Hosts whose pages are mostly allowed by rules are trusted,
those whose pages are mostly blocked are not. Trust follows the links between hosts:
personalised PageRank from the trusted ones. Distrust runs against them: a host answers
for the hosts that it links to, in proportion to its links.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.common import packed, unpacked
from tickframe.session import materialize

#: (host, start of the path, verdict)
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: An absolute link in a page's HTML; the host is the group.
LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to the path, query or fragment; empty without one."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """The part between the host and the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for site, start, verdict in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, host: Column, html: Column) -> DataFrame:
    """Links between different hosts, as (``source``, ``target``, ``links``)."""
    found = pages.select(host.alias("source"), F.explode(F.regexp_extract_all(html, F.lit(LINK), F.lit(1))).alias("target"))
    return (found.select("source", lower_ascii(F.col("target")).alias("target")).filter("source <> '' and source <> target")
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))


def spread_trust(seeds: DataFrame, links: DataFrame, follow: float = 0.85, steps: int = 10) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` of every host that either reaches within ``steps`` links.

    ``seeds`` holds ``host`` and ``trusted``. A seed has 1 of its own. A host passes ``follow`` of its
    trust on, shared among the hosts that it links to; and it takes on ``follow`` of their mean
    distrust, weighted by its links.
    """
    leaving = links.groupBy(F.col("source").alias("_source")).agg(F.sum("links").alias("all"))
    shared = links.join(leaving, F.col("source") == F.col("_source")).withColumn("share", F.col("links") / F.col("all"))
    # One table of flows for both: trust from source to target, distrust from target to source.
    flows = materialize(shared.select(F.explode(F.array(
        F.struct(F.lit(True).alias("good"), F.col("source").alias("giver"), F.col("target").alias("taker"), "share"),
        F.struct(F.lit(False).alias("good"), F.col("target").alias("giver"), F.col("source").alias("taker"), "share"))).alias("flow"))
        .select("flow.*"), "host-flows")
    own = materialize(seeds.select(F.col("trusted").alias("good"), "host", F.lit(1.0).alias("amount")), "host-seeds")
    held = own
    for _ in range(steps if flows.take(1) else 0):
        passed = flows.join(held.toDF("_good", "_host", "amount"), (F.col("good") == F.col("_good")) & (F.col("giver") == F.col("_host")))
        passed = passed.select("good", F.col("taker").alias("host"), (F.col("amount") * F.col("share") * follow).alias("amount"))
        held = materialize(own.unionByName(passed).groupBy("good", "host").agg(F.sum("amount").alias("amount")), "host-trust")
    of = lambda good: F.coalesce(F.sum(F.when(F.col("good") == good, F.col("amount"))), F.lit(0.0))
    return held.groupBy("host").agg(of(True).alias("trust"), of(False).alias("distrust"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, url: str = "url", html: str = "html",
                threshold: float = 0.4) -> DataFrame:
    """All pages with ``host``, ``path``, ``rule`` (the longest that fits, or null) and ``verdict``.

    Pages without a rule are blocked if their host's distrust exceeds its trust by more than
    ``threshold``: about half of its links lead to blocked hosts, or most of its own pages are
    blocked by rules. All others are allowed, also those without a host. The added columns,
    and ``trust`` and ``distrust``, replace input columns of the same names. Null URLs have an
    empty host and path; null HTML has no links. Repeated pages count each time.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    matched = matching_rule(F.col("host"), F.col("path"), rules)
    placed = pages.select(host.alias("host"), path.alias("path")).withColumn("rule", matched)
    share = lambda verdict: F.count_if(F.col("rule.verdict") == verdict) / F.count(F.lit(1))
    seeds = (placed.filter("host <> ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
             .filter("allowed > 0.5 or blocked > 0.5").select("host", (F.col("allowed") > 0.5).alias("trusted")))
    trust = spread_trust(seeds, host_links(pages, host, F.col(html)))

    judged = pages.select(packed(pages), host.alias("host"), path.alias("path")).withColumn("found", matched)
    judged = judged.join(trust.withColumnRenamed("host", "_host"), F.col("host") == F.col("_host"), "left")
    amount = lambda name: F.coalesce(F.col(name), F.lit(0.0))
    by_links = F.when(amount("distrust") - amount("trust") > threshold, "block").otherwise("allow")
    return judged.select(*unpacked(pages.columns, {
        "host": F.col("host"), "path": F.col("path"), "rule": F.col("found.rule"), "verdict": F.coalesce("found.verdict", by_links),
        "trust": amount("trust"), "distrust": amount("distrust")}))
