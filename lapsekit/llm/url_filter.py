"""Which pages to crawl or keep: rules for hosts and paths, and what links between hosts say about the rest.

Hosts that the rules mostly allow are trusted, those that they mostly block are
not.  Trust flows along links, as good sites link to good ones; distrust flows
against them, to those who link to bad sites.  Both are personalised PageRanks
over one table of host links.  A host whose distrust is high and exceeds its trust is
blocked where no rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.session import written_copy

UNIT = 10**12  # ranks are whole numbers of this fraction, so that their sums don't depend on the order of rows
DAMPING = 0.85
ROUNDS_PER_TABLE = 5
LINK = r"""(?i)<a\s[^<>]*?href\s*=\s*["']?\s*((?:[a-z]+:)?//[^"'\s<>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; empty if there is no ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The path with its leading slash, without query and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule ``host/path`` whose host is ``host`` or a parent domain and whose path begins ``path``."""

    def fits(rule: str) -> Column:
        domain, slash, begin = rule.partition("/")
        return F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(slash + begin)

    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in longest_first], F.lit(None).cast("string"))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``source`` and ``target`` of every pair of different hosts with a link from one to the other."""
    link = F.explode(F.regexp_extract_all(html_col, F.lit(LINK), 1))
    found = pages.select(url_host(F.col(url_col)).alias("source"), link.alias("link"))
    absolute = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    return found.select("source", url_host(absolute).alias("target")).where("source != target AND source != '' AND target != ''").distinct()


def propagated(links: DataFrame, seeds: DataFrame, rounds: int = 20) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` of every host that a seed reaches.

    ``seeds`` has a ``host`` and ``kind``, trust or distrust; each seed starts with
    ``1 - DAMPING``.  After r rounds a rank is short of its limit by at most a share of
    ``DAMPING ** r``.  A host hands its rank on in equal parts.  Ranks are
    added up before they are shuffled, so a host with very many links is no
    burden, and are written to the shared checkpoint folder every few rounds.
    """
    ways = written_copy(links.select(F.lit("trust").alias("kind"), F.col("source").alias("giver"), F.col("target").alias("host")).unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("giver"), F.col("source").alias("host"))), "host-links")
    shares = ways.groupBy("kind", "giver").agg((F.lit(DAMPING) / F.count("*")).alias("share"))
    start = written_copy(seeds.select("kind", "host", F.lit(round((1 - DAMPING) * UNIT)).cast("long").alias("rank")), "host-seeds")
    ranks = start
    for done in range(1, rounds + 1 if ways.take(1) else 1):
        given = ranks.join(shares, (F.col("host") == F.col("giver")) & (ranks["kind"] == shares["kind"])).select(
            ranks["kind"], "giver", F.floor(F.col("rank") * F.col("share")).alias("rank"))
        received = ways.join(given, ["kind", "giver"]).select("kind", "host", "rank")
        ranks = start.unionByName(received).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if done % ROUNDS_PER_TABLE == 0 or done == rounds:
            ranks = written_copy(ranks, "host-ranks")

    def total(kind: str) -> Column:
        return (F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0)) / UNIT).alias(kind)

    return ranks.groupBy("host").agg(total("trust"), total("distrust"))


def judge(pages: DataFrame, allow: Sequence[str], block: Sequence[str], threshold: float = 0.05, rounds: int = 20,
          url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` without their HTML, with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest matching rule decides, for example ``example.com/en/``; the rules are a short list.
    Other pages are blocked if the distrust of their host reaches
    ``threshold`` and exceeds its trust.  A host is a seed if rules treat more
    than half of its pages alike.  A page without a host (null, or no ``://``)
    is allowed.  Rows may repeat or lack an id; columns with the names of the
    new ones are replaced.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    kept = [c for c in pages.columns if c not in (html_col, "host", "path", "rule", "verdict")]
    placed = pages.select(*kept, host.alias("host"), path.alias("path"))
    judged = placed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))

    def mostly(rules: Sequence[str]) -> Column:
        return 2 * F.count_if(F.coalesce(F.col("rule").isin(*rules), F.lit(False))) > F.count("*")

    seeds = judged.where("host != ''").groupBy("host").agg(
        F.when(mostly(allow), "trust").when(mostly(block), "distrust").alias("kind")).where("kind IS NOT NULL")
    scores = propagated(host_links(pages, url_col, html_col), seeds, rounds)
    bad = scores.where((F.col("distrust") >= threshold) & (F.col("distrust") > F.col("trust"))).select(F.col("host").alias("_bad"))
    by_rule = F.when(F.col("rule").isin(*allow), "allow").when(F.col("rule").isin(*block), "block")
    return judged.join(bad, F.col("host") == F.col("_bad"), "left").withColumn(
        "verdict", F.coalesce(by_rule, F.when(F.col("_bad").isNotNull(), "block"), F.lit("allow"))).drop("_bad")
