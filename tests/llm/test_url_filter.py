"""Host, path, rules and link-graph verdicts."""

import random
from collections import Counter

import pytest

from nearfield.llm import url_filter
from nearfield.llm.url_filter import Rule

SCHEMA = "page_id bigint, url string, html string, host string"


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    tail = rest[cut:]
    end = min([tail.find(c) for c in "?#" if c in tail] or [len(tail)])
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut]), tail[:end]


URLS = ["http://A.Example.NET/en/1", "https://example.net/en", "https://notexample.net/en/2?x=/fr/",
        "ftp://x.example.com/de/#a", "http://example.com",
        "http://É.Org/fr/é\n/x", "no scheme", "", None, "http://a.b/c?u=http://net/", "x://host?query/path",
        "://org/fr/", "http://user@net/"]


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u, None, "other") for i, u in enumerate(URLS)], SCHEMA)
    got = {r.page_id: r for r in url_filter.judge_pages(pages).collect()}
    for i, url in enumerate(URLS):
        host, path = plain_parts(url)
        assert (got[i].host, got[i].path) == (host, path)
        fitting = [r for r in url_filter.RULES if (host == r.host or host.endswith("." + r.host))
                   and path.startswith(r.path)]
        rule = max(fitting, key=lambda r: len(r.name), default=None)
        assert got[i].rule == (rule and rule.name)
        if rule:
            assert got[i].verdict == rule.verdict
    assert url_filter.judge_pages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_trust_and_distrust_follow_links(spark):
    # Made-up sites: "ring" links only to a blocked site, "blog" is linked to by a trusted one.
    link = '<a class="x" href="http://{}/p">x</a>'.format
    pages = [(1, "http://bad.test/1", link("bad.test"), ""), (2, "http://ring.test2/1", link("bad.test") * 3, ""),
             (3, "http://good.test3/1", link("blog.test4"), ""), (4, "http://blog.test4/1", "<p>", ""),
             (5, "http://alone.test5/", None, "")]
    rules = (Rule("bad.test", "/", "block"), Rule("good.test3", "/", "allow"))
    got = {r.page_id: r for r in url_filter.judge_pages(spark.createDataFrame(pages, SCHEMA), rules, threshold=0.1)
           .collect()}
    assert [got[k].verdict for k in range(1, 6)] == ["block", "block", "allow", "allow", "allow"]
    assert got[2].distrust == pytest.approx(0.15 * 0.85) and got[4].trust == pytest.approx(0.15 * 0.85)


def test_default_threshold_blocks_by_links(spark):
    # Made-up sites: three link only to a blocked site, one of them from a subdomain; "news" links there and elsewhere;
    # "shop" has one blocked page of four, and "fan" links only to it.
    link = '<a href="http://{}/p">x</a>'.format
    pages = [("http://bad.test/1", ""), ("http://ring.test2/1", link("bad.test")),
             ("http://ring.test3/1", link("bad.test")), ("http://www.ring.test4/1", link("bad.test")),
             ("http://news.test5/1", link("bad.test") + link("shop.test6") * 2), ("http://shop.test6/de/1", ""),
             ("http://shop.test6/1", ""), ("http://shop.test6/2", ""), ("http://shop.test6/3", ""),
             ("http://fan.test7/1", link("shop.test6"))]
    rules = (Rule("bad.test", "/", "block"), Rule("shop.test6", "/de/", "block"))
    table = spark.createDataFrame([(i, url, html, "") for i, (url, html) in enumerate(pages)], SCHEMA)
    got = {r.page_id: r.verdict for r in url_filter.judge_pages(table, rules).collect()}
    assert [i for i in sorted(got) if got[i] == "block"] == [0, 1, 2, 3, 5]


def test_sites_under_a_public_suffix_stand_alone(spark):
    # Made-up sites: nine of ten are blocked, and none links to another.
    pages = [(k, f"http://site{k}.co.uk/", "", "") for k in range(10)]
    rules = tuple(Rule(f"site{k}.co.uk", "/", "block") for k in range(9))
    got = {r.page_id: r.verdict for r in url_filter.judge_pages(spark.createDataFrame(pages, SCHEMA), rules).collect()}
    assert [k for k in sorted(got) if got[k] == "allow"] == [9]


def test_random_host_graph(spark):
    # Made-up hosts: the first are allowed, the next blocked, and all link at random.
    rng = random.Random(3)
    hosts = [f"h{k}.test" for k in range(25)] + ["www.h3.test", "blog.h20.test"]
    links = {h: rng.choices(hosts, k=rng.randrange(5)) for h in hosts}
    rules = tuple(Rule(h, "/", "allow" if k < 3 else "block") for k, h in enumerate(hosts[:7]))
    pages = [(k, f"http://{h}/", "".join(f'<a href="http://{to}/">' for to in links[h]), "") for k, h in enumerate(hosts)]

    ruled = {h: next((r.verdict for r in rules if h == r.host or h.endswith("." + r.host)), None) for h in hosts}
    edges = Counter((h, to) for h in hosts for to in links[h] if h != to)
    for h in hosts[25:]:
        parent = h.split(".", 1)[1]
        edges[h, parent] += 1
        edges[parent, h] += 1
    leaving = Counter()
    for (h, _), n in edges.items():
        leaving[h] += n
    start = {v: {h: 0.15 * (ruled[h] == v) for h in hosts} for v in ("allow", "block")}
    trust, distrust = dict(start["allow"]), dict(start["block"])
    for _ in range(url_filter.ROUNDS):
        given, caught = dict(start["allow"]), {h: 0.0 for h in hosts}
        for (h, to), n in edges.items():
            given[to] += 0.85 * trust[h] * n / leaving[h]
            caught[h] += 0.85 * distrust[to] * n / leaving[h]
        trust, distrust = given, {h: start["block"][h] or caught[h] for h in hosts}
    for r in url_filter.judge_pages(spark.createDataFrame(pages, SCHEMA), rules).collect():
        assert (r.trust, r.distrust) == (pytest.approx(trust[r.host]), pytest.approx(distrust[r.host]))
        assert r.verdict == (ruled[r.host] or ("block" if distrust[r.host] - trust[r.host] > url_filter.THRESHOLD else "allow"))
