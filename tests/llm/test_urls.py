"""URL verdicts against a plain version of the rules and an exact list lookup."""

import random
import re

from rowsmith.llm.urls import filter_urls

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(r), r, a) for a, r in RULES for h, _, p in [r.partition("/")] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return host, path, max(fits)[1:] if fits else None


def test_rules_and_list(spark):
    rng = random.Random(6)
    hosts = ["example.org", "A.Example.ORG", "notexample.org", "org", "b.com", "com", "www.shop.net", "shop.net:80", "É.net", ""]
    urls = [f"{rng.choice(['http', 'HTTPS', ''])}://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/es/', '/fr/', '/de/', '//'])}{rng.choice(['', '1', '12', '2/'])}{rng.choice(['', '?a=1&utm_source=x', '#top', '?x#y'])}" for _ in range(500)]
    urls += [None, "", "no host", "a?b://example.org/en/1", "line\nbreak://example.org/es/x", "http://x.net/a://b.org/"]
    rows = list(enumerate(urls))
    listed = ["https://shop.net/en/1/#x", "http://www.shop.net/en/12", None, "bad", "https://shop.net/en/1"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in [*rows, rows[0]]], "page_id long, url string, host string").repartition(3)
    got = filter_urls(pages, spark.createDataFrame([(u,) for u in listed], "url string"), RULES).collect()
    assert sorted(r.page_id for r in got) == sorted([0, *range(len(urls))])
    for r in got:
        host, path, rule = plain(urls[r.page_id])
        bare = re.sub(r"^www\.|:80$", "", host) + path.rstrip("/")
        is_listed = bare in ("shop.net/en/1", "shop.net/en/12") and "a=1" not in (urls[r.page_id] or "") and "?x" not in (urls[r.page_id] or "")
        verdict = rule[1] if rule else "block" if is_listed else "allow"
        assert (r.host, r.path, r.rule, r.listed, r.verdict) == (host, path, rule and rule[0], is_listed, verdict), urls[r.page_id]
    assert any(r.listed for r in got)


def test_empty_list_and_pages(spark):
    nothing = spark.createDataFrame([], "page_id long, url string")
    assert filter_urls(nothing, nothing).collect() == []
    one = spark.createDataFrame([(1, "http://a.b/")], "page_id long, url string")
    assert [r.verdict for r in filter_urls(one, nothing).collect()] == ["allow"]


def test_many_keys_pass_the_filter_exactly(spark):
    pages = spark.range(20_000).selectExpr("id as page_id", "concat('http://h.net/', id) as url")
    listed = pages.where("page_id % 3 = 0")
    got = filter_urls(pages, listed).where("listed").select("page_id").collect()
    assert sorted(r[0] for r in got) == list(range(0, 20_000, 3))
