"""Hosts, rules and the flow of trust over links."""

import pytest

from monthpanel.llm.url_filter import host_links, judge_urls, propagate


def page(i, url, *links):
    return i, url, "".join(f'<a class="x" href="{x}">t</a>' for x in links) or None


def test_hosts_paths_and_rules(spark):
    rows = [
        page(1, "http://A.Example.NET/en/x?q=://b#f"),
        page(2, "https://example.net/de/"),
        page(3, "x://example.com/de/1.html#t"),
        page(4, "//example.com/de/"),
        page(5, None),
        page(6, "http://myexample.com/de/"),
        page(7, "http://w.org?x=/fr/"),
        page(7, "http://w.org?x=/fr/"),
        page(8, "http://a.org/fr/é\nb"),
    ]
    got = judge_urls(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got) == [
        (1, "a.example.net", "/en/x", "example.net/en/", "allow"),
        (2, "example.net", "/de/", "net/", "block"),
        (3, "example.com", "/de/1.html", "example.com/de/", "block"),
        (4, "", "", None, "allow"),
        (5, "", "", None, "allow"),
        (6, "myexample.com", "/de/", None, "allow"),
        (7, "w.org", "", None, "allow"),
        (7, "w.org", "", None, "allow"),
        (8, "a.org", "/fr/é\nb", "org/fr/", "allow"),
    ]


def test_links_carry_trust_forward_and_distrust_back(spark):
    rows = [
        page(1, "http://good.org/fr/", "http://friend.io/a", "/local"),
        page(2, "http://farm.io/", "http://bad.net/", "//bad.net/2"),
        page(3, "http://bad.net/"),
        page(4, "http://friend.io/"),
        page(5, "http://alone.io/"),
    ]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert {i: r.verdict for i, r in got.items()} == {1: "allow", 2: "block", 3: "block", 4: "allow", 5: "allow"}
    assert got[4].trust > 0 and got[2].distrust > 0 and got[5].trust is None


def test_reversed_links_share_out_what_a_host_receives(spark):
    rows = [("a", '<a href="http://bad.net/1">'), ("b", '<a href="http://bad.net/2"> <a href="//bad.net/3">'), ("b", '<a href="http://bad.net/"><a href="http://c.io/">')]
    links = host_links(spark.createDataFrame(rows, "host string, html string"), "host", "html", reverse=True)
    assert {tuple(r) for r in links.collect()} == {("bad.net", "a", 0.25), ("bad.net", "b", 0.75), ("c.io", "b", 1.0)}


def test_scores_match_a_plain_power_iteration(spark):
    links = [("a", "b", 0.5), ("a", "c", 0.5), ("b", "a", 1.0), ("c", "b", 1.0)]
    score = {"a": 1.0}
    for _ in range(5):
        new = {"a": 0.15}
        for s, t, w in links:
            new[t] = new.get(t, 0) + 0.85 * w * score.get(s, 0)
        score = new
    seeds = spark.createDataFrame([("k", "a", 1.0)], "kind string, host string, seed double")
    table = spark.createDataFrame([("k", *x) for x in links], "kind string, source string, target string, weight double")
    assert {r.host: r.score for r in propagate(seeds, table, rounds=5).collect()} == pytest.approx(score)


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
