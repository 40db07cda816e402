"""URL rules, and trust along links. All hosts and pages are made up."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tickframe.llm.link_trust import RULES, host_links, judge_pages, spread_trust

PAGE = "page_id long, url string, html string"


def plain_verdict(url):
    """(host, path, rule, verdict by rule) of a URL."""
    if not url or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(site + start, verdict) for site, start, verdict in RULES if (host == site or host.endswith("." + site)) and path.startswith(start)]
    return host, path, *max(fits, key=lambda f: len(f[0]), default=(None, None))


def test_longest_rule_wins(spark):
    urls = ["http://a.example.net/en/1", "http://A.Example.NET/de/", "http://example.net", "http://example.net?x=/en/", "https://example.com/de/x#y",
            "https://notexample.com/de/", "http://w.org/fr/?a", "http://org/fr/", "http://x.org/en/fr/", "no scheme", "", None, "http://", "x://y://z/en/",
            "http://É.ORG/fr/é", "http://net/\n/a", "http://u:p@b.net:80/q"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], PAGE).withColumn("rule", F.lit("mine")).withColumn("found", F.lit(0))
    judged = judge_pages(pages)
    assert judged.columns == ["page_id", "url", "html", "found", "host", "path", "rule", "verdict", "trust", "distrust"]
    rows = judged.orderBy("page_id").collect()
    assert len(rows) == len(urls)
    for row, url in zip(rows, urls, strict=True):
        host, path, rule, verdict = plain_verdict(url)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert verdict in (None, row.verdict)
    assert judge_pages(pages.limit(0)).count() == 0


def link(*urls):
    return "".join(f'<a href="{u}">x</a>' for u in urls)


def test_hosts_answer_for_their_links(spark):
    pages = spark.createDataFrame([
        (1, "http://bad.net/x", ""), (2, "http://good.org/fr/1", link("http://friend.com/a", "/own")),
        (3, "http://farm.com/", link("http://bad.net/1", "//BAD.net/2", "http://friend.com/")),
        (4, "http://friend.com/", link("http://bad.net/")), (5, "http://quiet.com/", None),
        (6, "http://reader.com/", link(*["http://quiet.com/"] * 9, "http://bad.net/"))], PAGE)
    verdicts = {r.host: r.verdict for r in judge_pages(pages).collect()}
    assert verdicts == {"bad.net": "block", "good.org": "allow", "farm.com": "block", "friend.com": "allow", "quiet.com": "allow", "reader.com": "allow"}


def test_trust_equals_a_plain_walk(spark):
    edges = {("a", "b"): 3, ("b", "c"): 1, ("c", "a"): 2, ("b", "d"): 1, ("d", "b"): 4, ("e", "d"): 1}
    pages = spark.createDataFrame([(1, s, link(*[f"http://{t}/"] * n)) for (s, t), n in edges.items()], PAGE)
    links = host_links(pages, F.col("url"), F.col("html"))
    assert {(r.source, r.target): r.links for r in links.collect()} == edges
    seeds = {"a": True, "d": False}
    found = {r.host: (r.trust, r.distrust) for r in spread_trust(spark.createDataFrame(list(seeds.items()), "host string, trusted boolean"), links).collect()}
    share = {(s, t): n / sum(m for (o, _), m in edges.items() if o == s) for (s, t), n in edges.items()}
    for good, place in ((True, 0), (False, 1)):
        own = {h: float(seeds.get(h) is good) for h in "abcde"}
        held = own
        for _ in range(10):
            held = {h: own[h] + 0.85 * sum(w * held[s if good else t] for (s, t), w in share.items() if (t if good else s) == h) for h in "abcde"}
        for h in "abcde":
            assert found.get(h, (0, 0))[place] == pytest.approx(held[h])
