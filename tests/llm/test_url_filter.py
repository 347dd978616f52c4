"""URL verdicts against a plain loop over all rules."""

import random

import pytest

from forumlens.llm.url_filter import build_filter, judge_urls

RULES = "host string, path string, verdict string"


def judged(url, rules, default="allow"):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (url, host, path, *(max(fits)[2:] if fits else (None, default)))


@pytest.fixture(scope="module")
def lists():
    rng = random.Random(3)
    name = lambda n: ".".join(rng.choice("abc") for _ in range(rng.randint(1, n)))
    path = lambda n: "/" + "/".join(rng.choice(("x", "xy", "é")) for _ in range(rng.randint(0, n)))
    rules = sorted({(name(3), path(2)) for _ in range(60)})
    rules = [(h, p, rng.choice(("allow", "block"))) for h, p in rules]
    urls = [f"http{rng.choice(('', 's'))}://{name(5).upper()}{path(4)}{rng.choice(('', '?q=/x', '#x'))}" for _ in range(500)]
    # Made-up addresses that are none, or hardly any.
    return rules, urls + [None, "", "a/x", "://", "http://", "http://a", "http://a?/x", "x://a://b/x", "http://a/x\n/y", urls[0]]


def test_verdicts_match_a_loop_over_all_rules(spark, lists):
    rules, urls = lists
    pages = spark.createDataFrame([(u, "old", 1) for u in urls], "url string, verdict string, more int")
    got = judge_urls(pages, spark.createDataFrame(rules, RULES))
    assert got.columns == ["url", "more", "host", "path", "rule", "verdict"]
    key = lambda row: tuple(map(str, row))
    assert sorted([tuple(r) for r in got.drop("more").collect()], key=key) == sorted([judged(u, rules) for u in urls], key=key)


def test_filter_misses_no_entry_and_passes_few_others(spark):
    listed = spark.range(20_000).selectExpr("concat('h', id, '.org') AS host", "'/' AS path")
    bloom = build_filter(listed)
    assert bloom.possible([f"h{i}.org /" for i in range(20_000)]).all()
    assert bloom.possible([f"other{i}.org /" for i in range(20_000)]).mean() < 0.02


def test_empty_lists_and_tables(spark):
    pages = spark.createDataFrame([("http://a.org/",)], "url string")
    none = spark.createDataFrame([(None, "/", "block"), ("", "", "block"), ("org", None, "block")], RULES)
    assert [r.verdict for r in judge_urls(pages, none, default="block").collect()] == ["block"]
    repeated = spark.createDataFrame([("org", "/", "allow"), ("org", "/", "block")] * 2, RULES)
    assert [r.verdict for r in judge_urls(pages, repeated).collect()] == ["block"]
    assert judge_urls(pages.where("false"), repeated).collect() == []
