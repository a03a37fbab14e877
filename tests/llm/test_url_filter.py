"""URL rules and host ranks against plain Python."""

from __future__ import annotations

import re

import pytest

from lapsekit.llm import url_filter as uf

ALLOW, BLOCK = ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/", "net/fr/"]


def plain_place(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = re.split(r"[?#]", url.split("://", 1)[1])[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def plain_rule(host: str, path: str) -> str | None:
    fits = [r for r in ALLOW + BLOCK for h, p in [r.split("/", 1)] if f".{host}".endswith(f".{h}") and path.startswith(f"/{p}")]
    return max(fits, key=len, default=None)


URLS = [
    None, "", "example.com/en/", "://", "http://", "HTTP://WWW.Example.COM/en/x?y#z", "https://m.example.com/en/1", "https://example.com/en",
    "https://com/", "https://telecom/", "http://a.net/es/://b.org/", "http://a.net?/es/", "http://a.net/de/", "http://É.NET/fr/#", "x\ny://a.net/es/\n2", "http://b.org/a", "http://b.org/a",
]


def test_places_and_rules_equal_plain_ones(spark):
    pages = spark.createDataFrame([(k, u, "<a href='/x'>", "mine", 1) for k, u in enumerate(URLS)], "page_id int, url string, html string, host string, extra int")
    found = uf.judge(pages.unionByName(pages.limit(1)), ALLOW, BLOCK)
    assert found.columns == ["page_id", "url", "extra", "host", "path", "rule", "verdict"] and found.count() == len(URLS) + 1
    for row in found.collect():
        host, path = plain_place(row["url"])
        assert (row["host"], row["path"], row["rule"]) == (host, path, plain_rule(host, path)), row["url"]
        assert row["rule"] is None or row["verdict"] == ("allow" if row["rule"] in ALLOW else "block")
    assert uf.judge(pages.limit(0), ALLOW, BLOCK).count() == 0


def plain_ranks(links: set[tuple[str, str]], seeds: set[str], rounds: int) -> dict[str, float]:
    ranks = {h: 0.15 for h in seeds}
    for _ in range(rounds):
        new = {h: 0.15 for h in seeds}
        for source, target in links:
            if source in ranks:
                new[target] = new.get(target, 0) + 0.85 * ranks[source] / sum(s == source for s, _ in links)
        ranks = new
    return ranks


@pytest.fixture(scope="module")
def web() -> set[tuple[str, str]]:
    """A made-up web: a ring of good hosts, a farm that links to bad ones, and a hub that all link to."""
    ring = {(f"good{k}.org", f"good{(k + 1) % 5}.org") for k in range(5)} | {("shop.com", f"good{k}.org") for k in range(5)}
    farm = {(f"farm{k}.org", f"bad{j}.net") for k in range(3) for j in range(3)} | {(f"farm{k}.org", "hub.org") for k in range(3)}
    return ring | farm | {(f"good{k}.org", "hub.org") for k in range(5)} | {("hub.org", "bad0.net")}


def test_ranks_equal_plain_ones(spark, web):
    seeds = [("shop.com", "trust"), ("bad0.net", "distrust"), ("bad1.net", "distrust"), ("alone.net", "distrust")]
    found = uf.propagated(spark.createDataFrame(sorted(web), "source string, target string"), spark.createDataFrame(seeds, "host string, kind string"), 7)
    trust = plain_ranks(web, {"shop.com"}, 7)
    distrust = plain_ranks({(b, a) for a, b in web}, {"bad0.net", "bad1.net", "alone.net"}, 7)
    rows = {r["host"]: r for r in found.collect()}
    assert set(rows) == set(trust) | set(distrust)
    for host, r in rows.items():
        assert (r["trust"], r["distrust"]) == pytest.approx((trust.get(host, 0), distrust.get(host, 0)), abs=1e-9)


def test_hosts_that_link_to_blocked_ones_are_blocked(spark, web):
    hosts = {h for pair in web for h in pair}
    rows = [(f"https://{h}/es/{k}", "".join(f'<p><A class="x" HREF = "{"//" if k else "http://"}{t}/page">' for s, t in sorted(web) if s == h)) for h in hosts for k in range(2)]
    found = uf.judge(spark.createDataFrame(rows, "url string, html string"), ALLOW, BLOCK)
    verdicts = {r["host"]: r["verdict"] for r in found.collect()}
    assert {h for h, v in verdicts.items() if v == "block"} == {h for h in hosts if h.startswith(("bad", "farm"))}
