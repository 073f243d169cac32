"""Url rules against a plain search of all rules.  All urls are made up for the test."""

import random

import numpy as np

from barlab.llm import url_rules
from barlab.llm.url_rules import Rule

RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("example.com", "", "block"),
    Rule("net", "/es/", "block"),
    Rule("org", "/é", "block"),
    Rule("a.org", "/", "allow"),
]
URLS = [
    None, "", "example.com/en/", "http://", "http:///en/", "HTTP://WWW.Example.COM/en/1?q=/en/", "https://example.com",
    "https://example.com?x#/en/", "https://example.com#y", "https://notexample.com/en/", "https://b.example.com/EN/", "x://y://z/",
    "https://shop.net/es/", "https://net/es/1", "https://net/es", "https://com.net/", "https://ÉX.com/", "https://a.org/é", "https://b.org/é/2",
    "https://a.com:80/", "https://x.com/" + "a/" * 50_000, "https://" + "a." * 2_000 + "net/es/", "https://a.com/\n/b", "https://.com/",
]


def plain(url):
    _, sign, rest = (url or "").partition("://")
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].partition("?")[0].partition("#")[0]
    fits = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host + r.path), len(r.host)), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_verdicts_equal_those_of_a_plain_search(spark):
    rng = random.Random(3)
    labels = ["www", "example", "com", "net", "org", "a", "b"]
    made = [f"http://{'.'.join(rng.choices(labels, k=rng.randint(1, 4)))}/{rng.choice(['', 'en/', 'es/x', 'éa', 'fr'])}" for _ in range(300)]
    rows = [(i, url, "h", "r") for i, url in enumerate(URLS + made)] + [(None, URLS[5], None, None), (0, URLS[5], None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    found = url_rules.judge_urls(pages, RULES)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str((i, *plain(url))) for i, url, *_ in rows)


def test_an_empty_table_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert url_rules.judge_urls(pages.limit(0), RULES).collect() == []
    assert url_rules.judge_urls(pages, [], "block").first()[3:] == (None, "block")


def test_equal_hashes_are_told_apart_by_the_stored_rule(monkeypatch):
    monkeypatch.setattr(url_rules, "_digests", lambda texts: np.array([len(t) % 2 for t in texts], np.uint64))
    rules = url_rules.RuleFile(url_rules.rule_table(RULES))
    texts = [r.host + r.path for r in RULES]
    entries = rules.find([*texts, "unknown", "none"])
    assert rules.of("text", entries) == [*texts, None, None]
