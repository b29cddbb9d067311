"""The address filter against plain Python versions; all addresses are made up for the tests."""

import math
from collections import Counter

import pytest

from paylens.llm.url_filter import (
    LONGEST,
    PRIOR,
    judge_urls,
    learn_weights,
    score_addresses,
)

COLUMNS = "page_id bigint, url string, host string, rule int, score int, address int"
RULES = {"shop/": "block", "good.shop/en/": "allow", "news/": "allow", "news/ads": "block"}


def pages(spark, urls):
    return spark.createDataFrame([(i, url, "own", 1, 2, 3) for i, url in enumerate(urls)], COLUMNS)


def test_longest_fitting_rule_decides(spark):
    cases = {
        "http://A.Shop/x?q#f": ("a.shop", "/x", "shop/", "block"),
        "https://www.good.shop/en/1": ("www.good.shop", "/en/1", "good.shop/en/", "allow"),
        "https://good.shop/EN/1": ("good.shop", "/EN/1", "shop/", "block"),
        "x://news/ads/2": ("news", "/ads/2", "news/ads", "block"),
        "x://a.news/b://c": ("a.news", "/b://c", "news/", "allow"),
        "http://fakenews/": ("fakenews", "/", None, None),
        "http://news?/": ("news", "", None, None),
        "http://ÄB.de#/x": ("Äb.de", "", None, None),
        "news/1": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    got = {r.page_id: r for r in judge_urls(pages(spark, cases), RULES).collect()}
    assert len(got) == len(cases)
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")


def brute_force(good, bad, address):
    """The difference of both smoothed log-likelihoods, per character."""

    def mark(text):
        return f"\x02{text}\x03"

    def runs(texts):
        texts = list(map(mark, texts))
        return Counter(t[i : i + n] for t in texts for n in range(1, LONGEST + 1) for i in range(len(t) - n + 1))

    sides = [runs(good), runs(bad)]
    characters = len({run for side in sides for run in side if len(run) == 1}) + 1

    def share(side, run):
        if not run:
            return 1 / characters
        after = sum(n for other, n in side.items() if len(other) == len(run) and other[:-1] == run[:-1])
        return (side[run] + PRIOR * share(side, run[1:])) / (after + PRIOR)

    text = mark(address)
    longest = [text[max(0, i - LONGEST + 1) : i + 1] for i in range(len(text))]
    return sum(math.log(share(sides[0], run) / share(sides[1], run)) for run in longest) / len(text)


def test_difference_equals_brute_force(spark):
    good, bad = ["a.de/news/1", "b.de/news/12", "a.de/"], ["x.com/win-win", "win.com/a", ""]
    rows = [(text, True) for text in good] + [(text, False) for text in bad]
    model = learn_weights(spark.createDataFrame(rows, "address string, accepted boolean"))
    texts = ["a.de/news/2", "win.de/a", "ÄÖ", "", "", "z" * 3000]
    scored = score_addresses(spark.createDataFrame([(text,) for text in texts], "address string"), *model)
    assert scored.count() == len(texts)
    for text, score in scored.collect():
        assert score == pytest.approx(brute_force(good, bad, text), abs=1e-5)


def test_unruled_addresses_follow_their_kind(spark):
    urls = [f"http://{w}-daily{i}.news/{w}/{i}" for i in range(60) for w in ("politics", "weather")]
    urls += [f"http://{w}-pills{i}.shop/{w}/{i}" for i in range(60) for w in ("cheap", "casino")]
    unruled = ["http://weather-daily.org/politics/7"] * 2 + ["http://cheap-pills.org/casino/7"] * 2
    got = {r.page_id: r.verdict for r in judge_urls(pages(spark, urls + unruled), RULES).collect()}
    assert [got[len(urls) + i] for i in range(4)] == ["allow", "allow", "block", "block"]


def test_tables_without_rules_or_rows(spark):
    assert judge_urls(pages(spark, []), RULES).count() == 0
    assert [r.verdict for r in judge_urls(pages(spark, ["http://a/b", None]), {}).collect()] == ["allow", "allow"]
