"""URL filtering by host rules and by a list of pages.

Rules on hosts and paths decide first. For other URLs, a blocked Bloom filter
of the listed URLs passes possible hits on to a join with the list, which
removes the false ones; all others never leave their partition. Everything is
a built-in SQL function.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.llm.bloom import bloom_filter, might_contain

_KEYS_PER_BLOCK = 25
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Block or allow a host with its subdomains, from a path on."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """What follows the first "://", up to "/", "?" or "#", in lower case; else empty."""
    return F.translate(_part(url, r"^[\s\S]*?://([^/?#]*)"), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to "?" or "#"; else empty."""
    return _part(url, r"^[\s\S]*?://[^/?#]*([^?#]*)")


def _part(url: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)


def canonical_url(url: Column) -> Column:
    """One form for the addresses of a page: host without "www." or "m.", path
    without a last slash, and the query without tracking parameters."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref|gclid|fbclid)="))
    host = F.regexp_replace(url_host(url), r"^(www|m)\.|:(80|443)$", "")
    return F.concat_ws("?", F.concat(host, F.regexp_replace(url_path(url), "/+$", "")),
                       F.when(F.size(kept) > 0, F.array_join(F.array_sort(kept), "&")))


def filter_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule], url: str = "url", list_size: int = 400_000) -> DataFrame:
    """Add host, path, rule and verdict ("allow" or "block") to every page.

    The longest rule that fits decides. Without one, `rule` is NULL and a page
    is blocked if its canonical URL is that of a row in `listed`, which has a
    column `url`. URLs that are NULL or have no "://" have an empty host, fit
    no rule and are on no list. Columns with the names added are replaced;
    repeated pages are all judged, repeated list entries count once. The filter
    is made for a list of about `list_size` URLs and takes 1.3 to 2.6 bytes for each; a
    longer list gives the same verdicts, but sends more pages through the join.
    """
    bits = max(14, math.ceil(math.log2(list_size / _KEYS_PER_BLOCK)))
    pages = pages.drop("rule", "verdict").withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    rule = decided = F
    for r in sorted(rules, key=lambda r: len(r.host + r.path), reverse=True):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, decided = rule.when(fits, r.host + r.path), decided.when(fits, r.verdict)
    nothing = F.lit(None).cast("string")
    pages = pages.withColumns({"rule": nothing if rule is F else rule, "verdict": nothing if decided is F else decided})
    canonical = (listed.where(url_host(F.col("url")) != "").select(canonical_url(F.col("url")).alias("_canonical")))
    pages = pages.withColumn("_canonical", canonical_url(F.col(url)))
    possible = (F.col("rule").isNull() & (F.col("host") != "")
                & might_contain(bloom_filter(canonical.select(F.xxhash64("_canonical")), bits), F.xxhash64("_canonical"), bits))
    hits = (pages.where(possible).join(canonical.distinct().withColumn("_listed", F.lit(True)), "_canonical", "left")
            .withColumn("verdict", F.when(F.col("_listed"), "block").otherwise("allow")).drop("_listed"))
    others = pages.where(~possible).withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    return others.unionByName(hits).drop("_canonical")
