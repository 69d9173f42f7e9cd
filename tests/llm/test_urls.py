"""URL rules against trying every rule on every URL. All URLs are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from opskpi.llm.urls import UNWANTED_PAGES, UrlRule, judge_urls, site_rule

SITES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
URLS = [
    None, "", "no scheme.net/", "://", "http://net/", "http://a.NET/x", "http://xnet/", "http://a.net", "http://a.net?x=/en/", "http://a.net:80/",
    "https://example.net/en/1", "https://m.Example.net/EN/", "https://notexample.net/en/", "http://b.example.com/de/", "http://example.com/de",
    "http://example.org/fr/?q=1", "http://o.org/en/http://x.net/", "http:///fr/", "http://ads.example.com/de/", "http://ads.example.com/en/",
    "http://x.com/a/login/b", "http://x.com/login", "http://é.org/fr/é", "http://x.com/a\nb/ads/", "http://x.com/" + "de/" * 5_000 + "cart/",
]


def by_trying_all(url, rules):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    best = None
    for rule in rules:
        text = rule.text.removeprefix("||")
        pattern = re.compile(".*".join(map(re.escape, text.split("*"))), re.S)
        starts = [0, *(i + 1 for i, c in enumerate(host) if c == ".")]
        fits = any(pattern.match(host + path, i) for i in starts) if rule.text != text else pattern.search(host + path)
        if fits and (best is None or (not rule.sites, -len(rule.text), rule.text) < (not best.sites, -len(best.text), best.text)):
            best = rule
    return host, path, best and (best.text.removeprefix("||") if best.sites else best.text), best.verdict if best else "allow"


@pytest.fixture(scope="module")
def pages(spark):
    """Odd URLs, repeated rows, and further columns named like those of the result."""
    rng = random.Random(1)
    parts = ["net", "example.", "ads", "a", ".", "/", "en/", "-", "com/", "de/", "://", "*", "x9"]
    urls = URLS + URLS[:5] + ["http://" + "".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(300)]
    rows = [(i % 300 or None, url, "host", "rule", "word") for i, url in enumerate(urls)]
    return spark.createDataFrame(rows, "page_id long, url string, host string, rule string, word string").repartition(3)


@pytest.mark.parametrize(
    "rules",
    [
        [*(site_rule(s, v) for s, v in SITES.items()), *UNWANTED_PAGES],
        [UrlRule("e*ads", "block"), UrlRule("n", "block"), UrlRule("||a*/en/", "allow"), UrlRule("-ads-", "block")],
        [],
    ],
)
def test_every_url_gets_the_verdict_of_trying_all_rules(pages, rules):
    got = judge_urls(pages, rules).collect()
    assert len(got) == pages.count()
    for row in got:
        assert tuple(row.judged) == by_trying_all(row.url, rules), row.url
        assert (row.host, row.rule, row.word) == ("host", "rule", "word")


def test_empty_table(pages):
    assert judge_urls(pages.limit(0), UNWANTED_PAGES).count() == 0


def test_rules_stand_under_words_that_a_url_must_hold():
    assert UrlRule("||example.com/de/", "block").words == {"example", "com", "de"}
    assert UrlRule("/Ads/ban*ner/x", "block").words == {"ads"}
    assert UrlRule("ads", "block").words == set()
