"""Allow or block web pages by rules and by what their hosts link to.

Rules name a host, with all its subdomains, and the beginning of a path; the longest
that fits a url decides.  Pages without a rule are judged by their host: trust
flows from hosts that rules allow along links (personalised PageRank), distrust
flows from blocked hosts back along links to the hosts that point at them.  Every host on
which rules decide some pages is a source of both, by the share of its pages that they allow and
block.  A host whose distrust exceeds its own threshold is blocked: its trust, plus, where rules decide
some of its pages, the share that they leave alone.  So a host with a few blocked
pages keeps its other ones, unless it also links to blocked hosts; a host that no distrust reaches is allowed.

Hosts are linked when a page of one names the other, in a link or in its text, and when
one is a subdomain of the other; a leading ``www.`` makes no difference there.  All of this is DataFrame work on counted
host pairs, so the graph is as small as the number of linked hosts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.line_runs import ascii_lower
from fieldbook.session import cut_lineage

#: Host names behind ``://`` or with a leading www.
NAMED_HOST = r"(?:://|\b[wW]{3}\.)((?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})"
DAMPING = 0.85
#: Ranks are final when they change by less than this, summed over all sites, between two stored tables.
TOLERANCE = 1e-6
#: Iterations between two stored rank tables.
STEPS_PER_PLAN = 4


class Rule(NamedTuple):
    """``allow`` or ``block`` for a host, its subdomains, and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """The host of a url, A-Z in lower case; empty without one."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """The path of a url without query and fragment; empty without one."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or NULL."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def site(host: Column) -> Column:
    """The name under which a host stands in the link graph."""
    return F.regexp_replace(host, r"^www\.", "")


def host_links(pages: DataFrame) -> DataFrame:
    """How many times pages of site ``src`` name site ``dst``, for different sites."""
    named = F.explode(F.regexp_extract_all("html", F.lit(NAMED_HOST), F.lit(1)))
    return (
        pages.select(site(F.col("host")).alias("src"), named.alias("dst"))
        .select("src", site(ascii_lower(F.col("dst"))).alias("dst"))
        .where((F.col("src") != "") & (F.col("src") != F.col("dst")))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("links"))
    )


def subdomain_links(hosts: DataFrame) -> DataFrame:
    """One link each way between a site and the site of the next higher domain, if both are in ``hosts`` (site)."""
    above = hosts.select(F.col("site").alias("src"), F.regexp_replace("site", r"^[^.]+\.", "").alias("dst")).where("src != dst")
    up = above.join(hosts.withColumnRenamed("site", "dst"), "dst").select("src", "dst", F.lit(1).cast("bigint").alias("links"))
    return up.union(up.select("dst", "src", "links"))


def propagate(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank for both kinds of seed at once: rows (kind, site, score).

    ``seeds`` has kind ``allow`` or ``block``, site and a weight; the weights of a kind
    are scaled to one.  The kind ``block`` follows links backwards.  What reaches a
    site without further links ends there.  The iteration goes on until the ranks have
    settled and no further site is reached, however long the chains of links are.
    """
    ways = links.select(F.lit("allow").alias("kind"), "src", "dst", "links").union(
        links.select(F.lit("block"), F.col("dst"), F.col("src"), "links")
    )
    out = ways.groupBy("kind", "src").agg(F.sum("links").alias("all"))
    edges = cut_lineage(ways.join(out, ["kind", "src"]).select("kind", "src", "dst", (F.col("links") / F.col("all")).alias("part")), "host-links")
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = cut_lineage(seeds.join(F.broadcast(total), "kind").select("kind", "site", (F.col("weight") / F.col("total")).alias("score")), "host-seeds")
    back = start.select("kind", "site", (F.col("score") * (1 - damping)).alias("score"))
    stored = start
    while True:
        ranks = stored
        for _ in range(STEPS_PER_PLAN):
            moved = ranks.withColumnRenamed("site", "src").join(edges, ["kind", "src"])
            moved = moved.select("kind", F.col("dst").alias("site"), (F.col("score") * F.col("part") * damping).alias("score"))
            ranks = moved.union(back).groupBy("kind", "site").agg(F.sum("score").alias("score"))
        # A site keeps its rank once it has one, so every site of the stored table is in the new one.
        old = stored.select("kind", "site", F.col("score").alias("old"))
        ranks = cut_lineage(ranks.join(old, ["kind", "site"], "left"), "host-ranks")
        change = F.sum(F.abs(F.col("score") - F.coalesce("old", F.lit(0.0))))
        changed, reached = ranks.agg(F.coalesce(change, F.lit(0.0)), F.count_if(F.col("old").isNull())).first()
        stored = ranks.drop("old")
        if changed < tolerance and not reached:
            return stored


def blocked_sites(links: DataFrame, counts: DataFrame) -> DataFrame:
    """The sites whose distrust exceeds their threshold; ``counts`` has site, pages, and how many rules ``allow`` and ``block``."""
    shares = counts.select("site", *[(F.col(v) / F.col("pages")).alias(v) for v in ("allow", "block")]).where("allow + block > 0")
    shares = cut_lineage(shares, "site-shares")
    seeds = shares.select("site", F.expr("stack(2, 'allow', allow, 'block', block) as (kind, weight)")).where("weight > 0")
    # In these units a site without links has its own share as its score, however many seeds there are.
    total = shares.agg(*[F.coalesce(F.sum(v), F.lit(0.0)).alias(v) for v in ("allow", "block")]).first()
    ranks = propagate(links, seeds.select("kind", "site", "weight"))
    score = lambda v: F.sum(F.when(F.col("kind") == v, F.col("score") * total[v] / (1 - DAMPING)).otherwise(0))
    scores = ranks.groupBy("site").agg(score("allow").alias("trust"), score("block").alias("distrust"))
    left_alone = F.coalesce(1 - F.col("allow") - F.col("block"), F.lit(0.0))
    return scores.join(shares, "site", "left").where(F.col("distrust") > F.col("trust") + left_alone + TOLERANCE).select("site")


def judge_pages(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """page_id, host, path, the rule that decided (or NULL) and the verdict of every page.

    A NULL url, or one without ``://``, has neither host nor path and is allowed.
    Repeated rows are pages of their own.
    """
    named = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = named.withColumn("ruled", longest_rule(F.col("host"), F.col("path"), rules))
    counts = ruled.groupBy(site(F.col("host")).alias("site")).agg(
        F.count("*").alias("pages"), *[F.count_if(F.col("ruled.verdict") == v).alias(v) for v in ("allow", "block")]
    )
    counts = cut_lineage(counts.where("site != ''"), "site-pages")
    links = host_links(named).union(subdomain_links(counts.select("site")))
    blocked = cut_lineage(blocked_sites(links, counts).withColumnRenamed("site", "_site"), "blocked-sites")
    verdict = F.coalesce("ruled.verdict", F.when(F.col("_site").isNotNull(), "block").otherwise("allow"))
    return (
        ruled.drop("html")
        .join(blocked, site(F.col("host")) == F.col("_site"), "left")
        .select("page_id", "host", "path", F.col("ruled.rule").alias("rule"), verdict.alias("verdict"))
    )
