"""URL rules against a plain search over all rules (URLs are made up for the tests)."""

from __future__ import annotations

import os
import random
from collections import Counter

import duckdb

from lamina.llm import url_filters


def plain_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host, tail = rest[:cut], rest[cut:]
        path = tail[:min([tail.index(c) for c in "?#" if c in tail], default=len(tail))]
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h) + len(p), len(h), v == "block", h + p, v) for v, h, p in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, 0, None, "allow"))
    return host, path, best[3], best[4]


URLS = [None, "", "no scheme", "://", "http://", "http://org", "http://ORG/", "https://a.example.org/es/1", "x://example.org/en/12?a",
        "http://badexample.org/es/", "http://example.org/es", "https://com/de/#x", "https://a.com/de/", "http://a.com:80/de/",
        "http://É.com/fr/", "a://b://c.org/x", "http://example.org?x=/es/", "http://\nexample.org/es/\n", "http://..org/", "http://a.org./"]


def check(spark, rows, rules):
    pages = spark.createDataFrame([(i, u, "x") for i, u in rows], "page_id long, url string, host string").repartition(3)
    got = Counter(map(tuple, url_filters.judge(pages, url_filters.rule_table(spark, rules)).collect()))
    assert got == Counter((i, *plain_verdict(u, rules)) for i, u in rows)


def test_odd_urls_and_repeated_rows(spark):
    check(spark, [*enumerate(URLS), (7, URLS[7]), (7, URLS[7]), (None, URLS[8]), (None, None)], url_filters.RULES)


def test_many_rules_of_equal_length(spark):
    draw = random.Random(5)
    hosts = ["a", "b.a", "c.b.a", "b", "a.b"]
    rules = tuple({(draw.choice(["allow", "block"]), draw.choice(hosts), draw.choice(["", "/", "/x", "/x/y", "/yy"])) for _ in range(25)})
    urls = [f"s://{'.'.join(draw.choices('abc', k=draw.randint(1, 4)))}{draw.choice(['', '/', '/x', '/xy', '/x/y/z', '/yyy'])}"
            for _ in range(200)]
    check(spark, list(enumerate(urls)), rules)


def test_unusable_rules_and_empty_tables(spark):
    rules = (("block", None, "/"), ("block", "", "/"), ("block", "org", None), ("block", "org", "x"), (None, "org", "/"))
    pages = spark.createDataFrame([(1, "http://org/x")], "page_id long, url string")
    got = url_filters.judge(pages, url_filters.rule_table(spark, rules).where("verdict IS NOT NULL OR host = 'org'"))
    assert [tuple(r) for r in got.collect()] == [(1, "org", "/x", None, "allow")]
    assert url_filters.judge(pages.limit(0), url_filters.rule_table(spark)).count() == 0


def test_pages_match_reference_sql(spark):
    for name in ("sf0.01", "odd"):
        root = os.path.join(os.environ["TEST_DATA_DIR"], name)
        want = duckdb.connect().execute(url_filters.JUDGED_PAGES_SQL.replace("FROM pages", f"FROM '{root}/pages.parquet'")).fetchall()
        assert Counter(map(tuple, url_filters.judged_pages(spark, root).collect())) == Counter(want)
