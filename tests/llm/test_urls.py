"""URL verdicts against a search through all rules."""

import random

import pytest

from goldleaf.llm.urls import build_cascade, judge_urls

RULE = "host string, path string, verdict string"


def brute_force(url, rules):
    rest = (url or "").partition("://")[2].partition("?")[0].partition("#")[0]
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules if h and p is not None and v and ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_verdicts_are_those_of_all_rules(spark):
    rng = random.Random(2)
    part = lambda: rng.choice("abcdefgh")
    rules = [(".".join(part() for _ in range(rng.randint(1, 3))), rng.choice(["", "/", "/" + part(), f"/{part()}/{part()}"]), rng.choice(["allow", "block"])) for _ in range(250)]
    rules += [(None, "/", "block"), ("a", None, "block"), ("b", "/", None), ("", "/", "block")]
    urls = [f"http://{'.'.join(part() for _ in range(rng.randint(1, 5)))}{rng.choice(['', '/', '?q=/a', '#/a'])}{'/'.join(part() for _ in range(rng.randint(0, 3)))}" for _ in range(3000)]
    urls += [None, "", "a.b/c", "://", "http://", "x://A.B/C?d", "http://Ä.a/b", "http://" + "a." * 5000 + "b/" + "c" * 50_000, "http://a\n.b/c\nd", urls[0], urls[0]]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id bigint, url string, Verdict string").repartition(3)
    found = judge_urls(pages, spark.createDataFrame(rules, RULE)).select("page_id", "host", "path", "rule", "verdict").collect()
    assert {tuple(r) for r in found} == {(i, *brute_force(u, rules)) for i, u in enumerate(urls)}
    assert len(found) == len(urls)


@pytest.mark.parametrize("listed", [1, 700])
def test_cascade_is_exact_for_all_known_keys(spark, listed):
    keys = spark.range(20_000).selectExpr("concat('k', id) AS key", "id")
    # A size far too small lets many keys pass the first level.
    cascade = build_cascade(keys.filter(f"id < {listed}"), keys, 10)
    assert len(cascade.levels) > 1
    assert keys.filter(cascade.lists(keys.key)).agg({"id": "max", "key": "count"}).first()[:] == (listed - 1, listed)


def test_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id bigint, url string")
    none = spark.createDataFrame([], RULE)
    assert judge_urls(pages, none, "block").collect()[0][2:] == ("a.b", "/c", None, "block")
    assert judge_urls(pages.limit(0), spark.createDataFrame([("b", "/", "block")], RULE)).isEmpty()
