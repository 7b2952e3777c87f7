"""Hosts judged by rules, by links and by default, on a small made-up web."""

import random

import numpy as np
import pytest

from fieldbook.llm.url_filter import DAMPING, Rule, judge_pages, propagate

RULES = [Rule("allow", "good.org", "/"), Rule("block", "bad.org", "/"), Rule("allow", "bad.org", "/help/")]


def test_distrust_flows_back_to_hosts_that_link_to_blocked_ones(spark):
    link = '<a href="https://{}/x">'.format
    pages = [
        (1, "http://good.org/a", link("friend.net")),
        (2, "http://friend.net/", None),
        (3, "http://farm.net/p?q#r", 2 * link("www.bad.org") + "a"),
        (4, "HTTP://WWW.BAD.org/", ""),
        (5, "http://bad.org/help/me", "see www.bad.org"),
        (6, "http://quiet.net", "no links"),
        (7, "http://m.farm.net/", None),
        (8, "not a url", link("bad.org")),
        (9, None, None),
        (10, "http://notbad.org/", None),
        (11, "http://bad.org/spam", None),
    ]
    df = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, verdict string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_pages(df, RULES).collect()}
    assert got == {
        1: ("good.org", "/a", "good.org/", "allow"),
        2: ("friend.net", "/", None, "allow"),
        3: ("farm.net", "/p", None, "block"),
        4: ("www.bad.org", "/", "bad.org/", "block"),
        5: ("bad.org", "/help/me", "bad.org/help/", "allow"),
        6: ("quiet.net", "", None, "allow"),
        7: ("m.farm.net", "/", None, "block"),
        8: ("", "", None, "allow"),
        9: ("", "", None, "allow"),
        10: ("notbad.org", "/", None, "allow"),
        11: ("bad.org", "/spam", "bad.org/", "block"),
    }


def test_distrust_reaches_the_far_end_of_a_chain(spark):
    """Twelve made-up hosts, each of which links only to the next; the last one to a blocked host."""
    hosts = [f"h{i}.net" for i in range(12)] + ["bad.org"]
    pages = [(i, f"http://{host}/", f"http://{after}/") for i, (host, after) in enumerate(zip(hosts, hosts[1:] + ["bad.org"]))]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r["verdict"] for r in judge_pages(df, RULES).collect()} == {"block"}


def test_empty_table(spark):
    assert judge_pages(spark.createDataFrame([], "page_id long, url string, html string"), RULES).collect() == []


def test_ranks_equal_plain_pagerank(spark):
    rng = random.Random(3)
    n = 30
    links = {(rng.randrange(n), rng.randrange(n)): rng.randrange(1, 5) for _ in range(70)}
    seeds = [(kind, site, rng.random()) for kind in ("allow", "block") for site in rng.sample(range(n), 6)]
    got = propagate(
        spark.createDataFrame([(str(a), str(b), w) for (a, b), w in links.items()], "src string, dst string, links long"),
        spark.createDataFrame([(k, str(s), w) for k, s, w in seeds], "kind string, site string, weight double"),
    ).collect()
    for kind in ("allow", "block"):
        flow, start = np.zeros((n, n)), np.zeros(n)
        for (a, b), w in links.items():
            flow[(b, a) if kind == "allow" else (a, b)] = w
        flow /= np.maximum(flow.sum(axis=0), 1)
        for k, s, w in seeds:
            start[s] += w * (k == kind)
        expected = np.linalg.solve(np.eye(n) - DAMPING * flow, (1 - DAMPING) * start / start.sum())
        ranks = np.zeros(n)
        for r in got:
            ranks[int(r["site"])] += r["score"] * (r["kind"] == kind)
        assert ranks == pytest.approx(expected, abs=1e-5)


def test_partly_blocked_hosts_keep_their_other_pages_but_pass_on_distrust(spark):
    """Made-up hosts: a third of mixed.net is blocked; ally.net links there, and worse.net is like mixed.net but links to a blocked host."""
    link = '<a href="https://{}/x">'.format
    pages = [
        (1, "http://mixed.net/ads/", None),
        (2, "http://mixed.net/a", None),
        (3, "http://mixed.net/b", None),
        (4, "http://ally.net/", link("mixed.net")),
        (5, "http://worse.net/ads/", None),
        (6, "http://worse.net/a", link("bad.org")),
        (7, "http://worse.net/b", None),
        (8, "http://bad.org/", None),
    ]
    rules = [Rule("block", "net", "/ads/"), Rule("block", "bad.org", "/")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in judge_pages(df, rules).collect()}
    assert [i for i, v in sorted(got.items()) if v == "block"] == [1, 4, 5, 6, 7, 8]
