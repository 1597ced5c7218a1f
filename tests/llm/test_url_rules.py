"""URL rules against a plain reading of the same rules, row by row."""

import itertools

import pytest

from pipelens.llm.url_rules import judge_urls

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
    ("a.com", "", "block"),
    ("b.a.com", "/x", "allow"),
]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = next((k for k, c in enumerate(rest) if c in "/?#"), len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    if not fits:
        return host, path, None, "allow"
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2] == "block"))
    return host, path, best[0] + best[1], best[2]


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def test_matches_plain_reading(spark, rules):
    hosts = ["example.org", "WWW.Example.org", "notexample.org", "a.com", "b.a.com", "x.b.a.com", "org", "ÄB.com", ""]
    tails = ["", "/", "/es/1", "/en/12#x", "/en", "/fr/?q=/de/", "/de/a", "?x=/es/", "/xy", "#/de/"]
    urls = [f"http://{h}{t}" for h, t in itertools.product(hosts, tails)]
    urls += [None, "", "example.org/es/", "http://a.com/://b", "http://" + "a." * 3000 + "com/de/" + "x" * 50_000]
    urls += urls[:5]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules, "page_id", "url").collect()}
    assert found == {k: plain(u) for k, u in enumerate(urls)}


def test_clashing_columns_and_empty_tables(spark, rules):
    pages = spark.sql("select 1L page_id, 'http://x.org/' url, 'own' host, 'own' rule, 'own' digest")
    assert judge_urls(pages, rules, "page_id", "url").first().rule == "org/"
    assert judge_urls(pages.limit(0), rules, "page_id", "url").count() == 0
    assert judge_urls(pages, rules.limit(0), "page_id", "url").first().verdict == "allow"
