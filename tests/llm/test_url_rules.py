"""URL verdicts against a plain search through all rules."""

import pytest

from ordermart.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.Example.com", "/en/", "allow"), ("net", "/fr/", "block"),
         ("net", "/fr/old", "allow"), ("x.net", "", "block"), ("x.net", "", "allow"), ("a.b.c.d.org", "/1/2/3/4", "block"), (None, "/", "block")]
URLS = [None, "", "no address", "://", "http://", "https://example.com", "https://EXAMPLE.com/", "http://www.example.com/en/1?q=/fr/",
        "http://m.example.com/en/1", "http://example.com/en", "http://notexample.com/en/", "http://a.net/fr/older/x", "http://a.net/fr/ol",
        "http://a.net?x=/fr/", "http://a.net#/fr/", "http://x.net", "http://www.x.net:80/", "http://ww.x.net/fr/old", "ftp://u@a.net/fr/",
        "http://z.a.b.c.d.org/1/2/3/45/6", "http://b.c.d.org/1/2/3/4", "http://net/fr/http://com/", "http://a..net//fr/", "x\ny://com/\n",
        "http://" + "a." * 300 + "com" + "/d" * 3000, "http://example.com/é/ü"]


def _expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:]
        path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [(len(h + p), len(h), h + p, verdict) for h, p, verdict in ((((h or "").lower()), p, v) for h, p, v in RULES)
            if (host == h or (h and host.endswith("." + h))) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def test_verdicts_equal_a_search_through_all_rules(spark, rules):
    rows = [(i, url, "h", "p", "r", "v") for i, url in enumerate(URLS)] + [(None, URLS[7], "h", "p", "r", "v")] + [(3, URLS[3], "h", "p", "r", "v")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, path string, rule string, verdict string")
    got = judge_urls(pages, rules).collect()
    key = lambda row: str(tuple(row))
    assert sorted(map(tuple, got), key=key) == sorted([(i, *_expected(url)) for i, url, *_ in rows], key=key)


def test_no_pages_and_no_rules(spark, rules):
    pages = spark.createDataFrame([(1, "http://a.net/fr/")], "page_id long, url string")
    assert judge_urls(pages.where("false"), rules).collect() == []
    assert [tuple(r) for r in judge_urls(pages, rules.where("false"), default="block").collect()] == [(1, "a.net", "/fr/", None, "block")]
