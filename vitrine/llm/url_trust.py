"""URL filter: fixed rules, and trust that spreads over the host graph where no rule speaks.

Hosts with pages that a rule allows are trusted seeds, hosts with blocked pages distrusted ones.
Trust follows links (personalised PageRank from the trusted seeds); distrust follows them backwards,
because who links to a bad host is suspect, not who is linked from one. Besides the links on pages
to other hosts, each host is linked with the domain it belongs to, both ways. A host whose distrust
outweighs its trust is blocked. DataFrame functions only."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.store import if_small, stored

DAMPING = 0.85
ROUNDS = 12
DISTRUST_SHARE = 0.5
LONGEST_HOST = 253  # DNS has no longer names
_LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_host(pages: DataFrame) -> DataFrame:
    """``pages`` with host (after the first ``://``, A-Z lower-cased) and path (up to ``?`` or
    ``#``) of url; both empty for a null url or one without ``://``."""
    url = F.coalesce("url", F.lit(""))
    return (pages.withColumn("host", _lower(F.regexp_extract(url, "://([^/?#]*)", 1)))
            .withColumn("path", F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)))


def _rule(rules: tuple[Rule, ...]) -> Column:
    """The longest rule for host and path as (rule, verdict), else null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r.host)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))) & \
            F.startswith("path", F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight) of the host graph; weight is the number of links."""
    linked = (pages.select("host", F.explode(F.regexp_extract_all(
        F.coalesce("html", F.lit("")), F.lit(_LINK), 1)).alias("target"))
        .select(F.col("host").alias("source"), _lower(F.col("target")).alias("target"),
                F.lit(1).alias("weight")))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda first: F.array_join(
        F.slice(labels, first, F.size(labels)), "."))  # a.b.example.com, b.example.com, ...
    parent = F.regexp_extract("child", r"^[^.]+\.([^.]+\..+)$", 1)
    member = (pages.select("host").distinct().filter(F.length("host") <= LONGEST_HOST)
              .select(F.explode(domains).alias("child")).distinct()
              .select("child", parent.alias("parent")).filter("parent != ''"))
    linked = (linked.union(member.select("child", "parent", F.lit(1)))
              .union(member.select("parent", "child", F.lit(1))))
    return (linked.filter("source != target and source != ''").groupBy("source", "target")
            .agg(F.sum("weight").alias("weight")))


def _shares(links: DataFrame, giver: str, taker: str) -> DataFrame:
    """(giver, taker, share): what part of the giver's score the taker gets."""
    total = links.groupBy(giver).agg(F.sum("weight").alias("total"))
    return links.join(total, giver).select(F.col(giver).alias("giver"), F.col(taker).alias("taker"),
                                           (F.col("weight") / F.col("total")).alias("share"))


def host_scores(links: DataFrame, seeds: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(host, trust, distrust) from ``seeds`` (host, trust, distrust: shares of all seeds)."""
    forward = stored(_shares(links, "source", "target"), "trust-shares")
    backward = stored(_shares(links, "target", "source"), "distrust-shares")
    none = F.lit(0.0)
    scores = seeds
    for done in range(1, rounds + 1):
        passed = (forward.join(scores, F.col("giver") == F.col("host"))
                  .select("taker", (F.col("trust") * F.col("share") * DAMPING).alias("trust"),
                          none.alias("distrust"))
                  .union(backward.join(scores, F.col("giver") == F.col("host"))
                         .select("taker", none, F.col("distrust") * F.col("share") * DAMPING))
                  .union(seeds.select("host", F.col("trust") * (1 - DAMPING),
                                      F.col("distrust") * (1 - DAMPING))))
        scores = (passed.groupBy(F.col("taker").alias("host"))
                  .agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")))
        if done % 3 == 0:  # keeps the plan short
            scores = stored(scores, "host-scores")
    return scores


def _part(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def url_verdicts(pages: DataFrame, rules: tuple[Rule, ...] = RULES,
                 distrust_share: float = DISTRUST_SHARE) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, host, path, rule, verdict, trust
    and distrust of the host.

    A rule fits its host and all subdomains when the path starts with the rule's; the longest one
    decides. Other pages are blocked when distrust is more than ``distrust_share`` of what their
    host has of both, and allowed otherwise, as are hosts that no seed reaches and pages without a
    host. Null html has no links."""
    judged = with_host(pages).withColumn("found", _rule(rules))
    narrow = stored(judged.select("page_id", "host", "path", "found.rule", "found.verdict"),
                    "page-rules")
    allowed, blocked = (F.sum((F.col("verdict") == v).cast("double")) for v in ("allow", "block"))
    counts = (narrow.filter("verdict is not null and host != ''").groupBy("host")
              .agg(allowed.alias("allowed"), blocked.alias("blocked")))
    total = counts.agg(F.sum("allowed").alias("all_allowed"), F.sum("blocked").alias("all_blocked"))
    seeds = stored(counts.join(F.broadcast(total)).select(  # one row
        "host", _part("allowed", "all_allowed").alias("trust"),
        _part("blocked", "all_blocked").alias("distrust")), "seeds")
    scores = stored(host_scores(host_links(judged.select("host", "html")), seeds), "host-scores")
    bad = F.col("distrust") > distrust_share * (F.col("trust") + F.col("distrust"))
    return (narrow.join(if_small(scores), "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"),
                    F.coalesce("distrust", F.lit(0.0)).alias("distrust")))
