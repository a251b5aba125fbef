"""URL parts, rules, and verdicts learned from labelled URLs."""

from __future__ import annotations

from pyspark.sql import functions as F

from paymetrics.llm.url_filter import Rule, judge_urls

RULES = [Rule("allow", "com", "/"), Rule("block", "shop.com", "/en/"), Rule("allow", "www.shop.com", "/en/")]


def test_rules_and_learned_verdicts(spark):
    labels = [(f"https://{'casino-bets' if n % 2 else 'garden-news'}{n}.org/{n}", "block" if n % 2 else "allow") for n in range(80)]
    labelled = spark.createDataFrame([*labels, (None, "block"), ("https://x.org", None)], "url string, verdict string")
    urls = {
        "HTTPS://News.COM/a?b#c": ("news.com", "/a", "com/", "allow"),
        "http://m.shop.com/en/1": ("m.shop.com", "/en/1", "shop.com/en/", "block"),
        "http://www.shop.com/en/1": ("www.shop.com", "/en/1", "www.shop.com/en/", "allow"),
        "http://myshop.com/en/1": ("myshop.com", "/en/1", "com/", "allow"),
        "http://best.casino-bets.org/7://x": ("best.casino-bets.org", "/7://x", None, "block"),
        "http://garden-news.org#://": ("garden-news.org", "", None, "allow"),
        "http://news.com": ("news.com", "", None, None),
        "no scheme": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
        "http://" + "a" * 50_000: ("a" * 50_000, "", None, None),
    }
    pages = spark.createDataFrame([(url, "kept") for url in [*urls, None]], "url string, features string").withColumn("verdict", F.lit(0))
    found = judge_urls(pages, labelled, RULES).collect()
    assert len(found) == len(urls) + 1
    for row in found:
        host, path, rule, verdict = urls[row.url]
        assert (row.host, row.path, row.rule, row.features) == (host, path, rule, "kept")
        assert row.verdict == verdict or verdict is None and row.verdict in ("allow", "block")


def test_without_labels_of_both_kinds(spark):
    pages = spark.createDataFrame([("http://a.org/",)], "url string")
    for labels, verdict in (([], "allow"), ([("http://b.org", "block")], "block")):
        labelled = spark.createDataFrame(labels, "url string, verdict string")
        assert judge_urls(pages, labelled, []).first().verdict == verdict
    assert judge_urls(pages.limit(0), labelled, []).count() == 0
