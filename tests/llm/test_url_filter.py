import re

import pytest
from pyspark.sql import functions as F

from offerscope.llm.bloom import bloom_filter, might_contain
from offerscope.llm.url_filter import Rule, canonical_url, filter_urls

RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("a.org", "", "block")]
URLS = ["http://X.Example.NET/en/1?q#f", "https://example.net/de", "http://badexample.net/en/", "http://net", "ftp://a.org?x", "http://ba.org/",
        "http://www.shop.com/p/?utm_source=1&b=2&a=1", "http://shop.com/p", "http://shop.com/q", None, "", "no scheme", "x://y://z/", "HTTP://É.com/\nline"]


def expected(url):
    m = re.match(r"[\s\S]*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.host + r.path), default=None)


def test_rules_and_list(frame):
    pages = frame([(i, u, "x") for i, u in enumerate(URLS + URLS)], "page_id int, url string, rule string")
    listed = frame([("https://m.shop.com/p?b=2&a=1",), ("http://a.org/z",), (None,), ("",), ("//",)] * 2, "url string")
    got = filter_urls(pages, listed, RULES).collect()
    assert len(got) == len(pages.collect())
    for r in got:
        host, path, rule = expected(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule.host + rule.path)
        assert r.verdict == (rule.verdict if rule else "block" if "utm_source" in (r.url or "") else "allow")
    assert sorted(map(str, filter_urls(pages, listed, RULES, list_size=1_000_000).collect())) == sorted(map(str, got))
    assert filter_urls(pages.where("false"), listed, []).count() == 0
    assert {r.verdict for r in filter_urls(pages, listed.where("false"), []).collect()} == {"allow"}


@pytest.mark.parametrize("url, canonical", [
    ("https://www.Shop.com:443/A/?ref=z#top", "shop.com/A"), ("http://m.shop.com/?b=1&&a=2", "shop.com?a=2&b=1")])
def test_canonical_url(spark, url, canonical):
    assert spark.range(1).select(canonical_url(F.lit(url))).first()[0] == canonical


def test_bloom_filter_misses_nothing(spark):
    keys = spark.range(0, 40000, 2).select(F.xxhash64("id"))
    found = spark.range(40000).where(might_contain(bloom_filter(keys, 10), F.xxhash64("id"), 10)).toPandas().id
    assert (found % 2 == 0).sum() == 20000
    assert len(found) < 24000
