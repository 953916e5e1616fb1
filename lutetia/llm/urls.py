"""URL filters: host and path rules, and trust that spreads over links between hosts."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lutetia.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINKED_HOST = r"""(?i)\shref\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^"'/?#\s>]+)"""


def host_of(url: Column) -> Column:
    """Host after the first ``://``, with A-Z in lower case; empty for null or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path between host and ``?``, ``#`` or end; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that covers the host or a parent domain of it, and starts the path."""
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)

    longest = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in longest], F.lit(None).cast("string"))


def spread_trust(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Personalised PageRank of ``host, trust, distrust`` seeds over links ``source, target``.

    Trust follows links; distrust follows them backwards, to the hosts that link to a blocked one.
    Each host shares its score equally among its links. There are as many rounds as damping needs to
    shrink a seed to ``tolerance``, whatever other hosts there are; they end early only when no score moves at all.
    """
    forward = links.select(F.lit("trust").alias("kind"), F.col("source").alias("giver"), F.col("target").alias("host"))
    back = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("giver"), F.col("source").alias("host"))
    edges = forward.union(back)
    shares = stored(edges.join(edges.groupBy("kind", "giver").agg((F.lit(damping) / F.count("*")).alias("share")),
                               ["kind", "giver"]), "host-links")
    base = stored(seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust"))
                               .alias("kind", "seed")).filter("seed > 0")
                  .select("host", "kind", (F.col("seed") * (1 - damping)).alias("score")), "host-seeds")
    scores = base.withColumn("before", F.col("score"))
    for _ in range(math.ceil(math.log(tolerance) / math.log(damping))):
        given = (scores.select(F.col("host").alias("giver"), "kind", "score").join(shares, ["kind", "giver"])
                 .select("host", "kind", (F.col("score") * F.col("share")).alias("score"), F.lit(0.0).alias("before")))
        seen = Observation()
        scores = stored(base.withColumn("before", F.lit(0.0)).unionByName(given)
                        .unionByName(scores.select("host", "kind", F.lit(0.0).alias("score"), F.col("score").alias("before")))
                        .groupBy("host", "kind").agg(F.sum("score").alias("score"), F.sum("before").alias("before"))
                        .observe(seen, F.sum(F.abs(F.col("score") - F.col("before"))).alias("moved")), "host-scores")
        if not seen.get["moved"]:
            break
    return scores.groupBy("host").agg(*[F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
                                        for kind in ("trust", "distrust")])


def filter_urls(pages: DataFrame, rules: dict[str, str], margin: float = 2.0) -> DataFrame:
    """Allow or block each row of ``page_id, url, html``.

    ``rules`` map ``host/path`` to ``allow`` or ``block``. A url without a rule goes by its host:
    hosts are trusted by their share of allowed pages and distrusted by their share of blocked ones,
    both spread over the links between hosts, and a host is blocked if its distrust exceeds
    ``margin`` times its trust. A host without any score is allowed.

    Null urls have an empty host and path, null html has no links, and repeated rows are judged each.
    Other columns are ignored.
    """
    judged = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = reduce(lambda found, rule: found.when(F.col("rule") == rule, rules[rule]), rules, F.when(F.lit(False), ""))
    judged = judged.withColumn("ruled", ruled)
    seeds = judged.groupBy("host").agg(
        F.avg(F.when(F.col("ruled") == "allow", 1.0).otherwise(0.0)).alias("trust"),
        F.avg(F.when(F.col("ruled") == "block", 1.0).otherwise(0.0)).alias("distrust"))
    linked = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1))))
    links = (judged.select(F.col("host").alias("source"), linked.alias("target"))
             .withColumn("target", F.translate("target", UPPER, LOWER)).filter("source <> target").distinct())
    scores = spread_trust(seeds, stored(links, "links"))
    bad = scores.filter(F.col("distrust") > margin * F.col("trust")).select("host", F.lit("block").alias("spread"))
    return judged.join(bad, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "spread", F.lit("allow")).alias("verdict"))
