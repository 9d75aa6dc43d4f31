"""Judge URLs by rules and, where no rule fits, by their host's place in the link graph.

A rule names a host and the start of a path and fits that host and all its subdomains;
the longest fitting rule decides.  Hosts with allowed pages are trusted, hosts whose pages
are mostly blocked are distrusted.  Trust flows along links, as in personalised PageRank: who is
linked to by trusted hosts gains trust.  Distrust flows against them: a host gains distrust
by the share of its links that lead to distrusted hosts, however many others link there.
A host whose distrust exceeds its trust by the threshold
is blocked.

Host edges are the links between pages of different hosts, and edges both ways between a
host and its parent domain, as both are run by one owner.  A parent counts only if it has pages
itself: under a suffix like co.uk every site has its own owner.  Repeated links between two
hosts are summed before anything is joined, so a host with very many pages costs no more
than others.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfield.session import Scratch


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"),
         Rule("org", "/fr/", "allow"))
DAMPING = 0.85
ROUNDS = 20
# A host that links only to distrusted hosts has a distrust of (1 - DAMPING) * DAMPING, about 0.13.
THRESHOLD = 0.09
# Links with a scheme and a host; relative links stay on their own host.
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(\w+://[^\s"'>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased;
    empty for null and for a URL without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty like the host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """Name and verdict of the longest fitting rule, or nulls."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def host_edges(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """``src, dst, trust_share, distrust_share``: what part of its trust and of its distrust
    host ``src`` passes on to ``dst``.  Trust is dealt over the links that leave ``src``;
    of distrust ``dst`` takes the share of its own links that lead to ``src``.

    ``pages`` has ``host`` and ``html``, ``hosts`` one row per ``host``.
    """
    links = (pages.filter(F.col("html").contains("://"))
             .select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("url"))
             .select(F.col("host").alias("src"), host_of(F.col("url")).alias("dst")))
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    owned = (hosts.select("host", parent.alias("parent")).filter("parent != ''")
             .join(hosts.select(F.col("host").alias("parent")), "parent", "left_semi"))
    links = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links")).unionByName(
        owned.select(F.col("host").alias("src"), F.col("parent").alias("dst"), F.lit(1).alias("links"))).unionByName(
        owned.select(F.col("parent").alias("src"), F.col("host").alias("dst"), F.lit(1).alias("links")))
    edges = links.filter("src != dst and src != '' and dst != ''").groupBy("src", "dst").agg(F.sum("links")
                                                                                             .alias("links"))
    leaving = edges.groupBy("src").agg(F.sum("links").alias("leaving"))
    shares = edges.join(leaving, "src").select("src", "dst", (F.col("links") / F.col("leaving")).alias("share"))
    along = shares.select("src", "dst", F.col("share").alias("trust_share"), F.lit(0.0).alias("distrust_share"))
    against = shares.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(0.0).alias("trust_share"),
                            F.col("share").alias("distrust_share"))
    return along.unionByName(against).groupBy("src", "dst").agg(F.sum("trust_share").alias("trust_share"),
                                                                F.sum("distrust_share").alias("distrust_share"))


def host_trust(seeds: DataFrame, edges: DataFrame, scratch: Scratch, damping: float = DAMPING,
               rounds: int = ROUNDS) -> DataFrame:
    """``host, trust, distrust`` after ``rounds`` steps from ``seeds`` (``host`` and the shares
    ``allowed`` and ``blocked`` of its pages).  Hosts with more than half their pages blocked
    keep the distrust they start with, so it does not build up between a host and its parent
    domain.  Every step is written, so plans stay small and a lost executor repeats one step."""
    start = seeds.select("host", (F.col("allowed") * (1 - damping)).alias("trust"),
                         F.when(F.col("blocked") > 0.5, 1 - damping).otherwise(0.0).alias("distrust"))
    start = start.withColumn("fixed", F.col("distrust"))
    ranks, path = scratch.write(start.drop("fixed"))
    for _ in range(rounds):
        passed = edges.join(ranks, edges.src == ranks.host).select(
            F.col("dst").alias("host"), (F.col("trust_share") * F.col("trust") * damping).alias("trust"),
            (F.col("distrust_share") * F.col("distrust") * damping).alias("distrust"), F.lit(0.0).alias("fixed"))
        before, (ranks, path) = path, scratch.write(
            start.unionByName(passed).groupBy("host").agg(
                F.sum("trust").alias("trust"),
                F.when(F.max("fixed") > 0, F.max("fixed")).otherwise(F.sum("distrust")).alias("distrust")))
        scratch.remove(before)
    return ranks


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = THRESHOLD,
                id_col: str = "page_id",
                url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``<id_col>, host, path, rule, verdict, trust, distrust`` for every row of ``pages``.

    ``rule`` is null where no rule fits; then the host's trust and distrust decide.  Pages
    without a host have none and are allowed.
    """
    scratch = Scratch(pages.sparkSession, "url-filter")
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = (pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
              .withColumn("rule", rule).withColumn("ruled", verdict))
    seeds = scratch.keep(judged.filter("host != ''").groupBy("host").agg(
        F.avg(F.when(F.col("ruled") == "allow", 1.0).otherwise(0.0)).alias("allowed"),
        F.avg(F.when(F.col("ruled") == "block", 1.0).otherwise(0.0)).alias("blocked")))
    edges = scratch.keep(host_edges(pages.select(host.alias("host"), F.col(html_col).alias("html")),
                                    seeds.select("host")))
    trust = host_trust(seeds, edges, scratch)
    by_method = F.when(F.coalesce(F.col("distrust") - F.col("trust"), F.lit(0.0)) > threshold,
                       "block").otherwise("allow")
    return judged.join(trust, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", by_method).alias("verdict"), "trust",
                                                     "distrust")
