"""Judge web pages by rules on their addresses and by the company their hosts keep.

Trust starts at hosts that rules allow and follows links; distrust starts at blocked hosts
and follows links backwards, since linking to a bad host speaks against the one that links.
Both are personalised PageRanks over one table of host links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import maybe_broadcast, stored

DAMPING = 0.85
# Ranks are settled once no host's grows by more than this part of itself.
SETTLED = 1e-6
# Links between hosts that one task holds in memory.
BLOCK_LINKS = 100_000
RANKS = ("trust", "distrust")
# A rule's host and path, as in ``example.org/es/``, and its verdict.
Rules = dict[str, str]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Rules) -> Column:
    """The longest rule whose host is the page's or a parent of it and whose path starts the page's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + domain) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts: ``source``, ``target`` and their number ``n``.

    Counts hyperlinks to other hosts. A host and the domain above it belong together, so
    they link to each other once, up to the registered domain.
    """
    target = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?\s*((?:https?:)?//[^/?#"'>\s]+)"""), F.lit(1)))
    found = pages.where("html IS NOT NULL AND host <> ''").select(F.col("host").alias("source"), target.alias("link"))
    links = found.select("source", host_of(F.concat(F.lit("x:"), F.regexp_extract("link", "//.*", 0))).alias("target"))
    hosts = pages.where("host <> ''").groupBy("host").count()
    names = hosts.select(F.split("host", "[.]").alias("p")).select("p", F.explode(F.when(F.size("p") > 2, F.sequence(
        F.lit(1), F.size("p") - 2))).alias("i"))
    above = names.selectExpr("array_join(slice(p, i, size(p)), '.') AS source",
                             "array_join(slice(p, i + 1, size(p)), '.') AS target").distinct()
    return (links.union(above).union(above.select("target", "source")).where("source <> target AND target <> ''")
            .groupBy("source", "target").agg(F.count("*").alias("n")))


def _settle(waiting: pa.Table, links: pa.Table) -> pa.Table:
    """Pass on what waits at the hosts of one block along its inner links until all have settled."""
    kind = waiting.schema.field("host").type
    parts = [waiting["host"], links["host"], links["next"]]
    names = pa.chunked_array([c for p in parts for c in p.chunks], kind).combine_chunks().dictionary_encode()
    own, before, after = np.split(names.indices.to_numpy(), [len(waiting), len(waiting) + len(links)])
    found = {"host": names.dictionary}
    for rank in ("trust", "distrust"):
        share = DAMPING * links[f"{rank}_share"].to_numpy()
        moving = np.bincount(own, waiting[rank].to_numpy(), len(names.dictionary))
        total = moving.copy()
        while (moving > SETTLED * total).any():
            moving = np.bincount(after, moving[before] * share, len(total))
            total += moving
        found[rank] = pa.array(total)
    return pa.table(found)


def _flows(links: DataFrame) -> DataFrame:
    """What part of its trust and distrust each ``host`` passes on to each ``next`` one."""
    links = stored(links)
    given = links.groupBy("source").agg(F.sum("n").alias("out"))
    got = links.groupBy("target").agg(F.sum("n").alias("into"))
    shares = links.join(given, "source").join(got, "target")
    return stored(shares.selectExpr("source AS host", "target AS next", "n / out AS trust_share", "0D AS distrust_share")
                  .union(shares.selectExpr("target", "source", "0D", "n / into"))
                  .groupBy("host", "next").agg(F.sum("trust_share").alias("trust_share"),
                                               F.sum("distrust_share").alias("distrust_share")))


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``trust`` and ``distrust`` of every host that a seed leads to, seeds included.

    ``seeds`` gives each host's start values, which are scaled to add up to 1. A host passes on
    its trust to those it links to and its distrust to those that link to it, in proportion
    to the links.

    Most links stay within a registered domain. Hosts are therefore dealt into blocks by
    domain, and those of domains with more than ``BLOCK_LINKS`` links by their own names, so
    that no block grows with the data. Each block passes ranks on along its inner links until
    they settle; then a join carries what leaves the blocks to the next ones. This goes on until
    nothing that arrives would change a rank, so every host that a seed leads to is reached.
    """
    flows = _flows(links)
    blocks = 1 + flows.count() // BLOCK_LINKS
    large = stored(flows.groupBy(F.substring_index("host", ".", -2).alias("_domain")).agg(F.count("*").alias("_links"))
                   .where(F.col("_links") > BLOCK_LINKS))
    n_large = large.count()

    def placed(df: DataFrame, host: str, block: str) -> DataFrame:
        named = df.withColumn("_domain", F.substring_index(host, ".", -2)).join(maybe_broadcast(large, n_large), "_domain", "left")
        group = F.when(F.col("_links").isNull(), F.col("_domain")).otherwise(F.col(host))
        return named.withColumn(block, F.pmod(F.xxhash64(group), F.lit(blocks))).drop("_domain", "_links")

    flows = stored(placed(placed(flows, "host", "block"), "next", "next_block"))
    inner = flows.where("block = next_block").select("block", "host", "next", "trust_share", "distrust_share")
    outer = flows.where("block <> next_block")
    total = seeds.agg(*(F.greatest(F.coalesce(F.sum(c), F.lit(0)), F.lit(1)).alias(c) for c in RANKS)).first()
    waiting = stored(placed(seeds.select("host", *((1 - DAMPING) * F.col(c) / total[c] for c in RANKS)).toDF("host", *RANKS),
                            "host", "block"))
    sums = [F.sum(c).alias(c) for c in RANKS]
    ranks = None
    while True:
        settled = stored(waiting.groupBy("block").cogroup(inner.groupBy("block")).applyInArrow(
            _settle, "host string, trust double, distrust double"))
        ranks = stored(ranks.union(settled).groupBy("host").agg(*sums)) if ranks else settled
        leaving = outer.join(settled, "host").select(
            F.col("next").alias("host"), F.col("next_block").alias("block"),
            *((DAMPING * F.col(c) * F.col(f"{c}_share")).alias(c) for c in RANKS))
        waiting = stored(leaving.groupBy("host", "block").agg(*sums))
        known = ranks.select("host", *(F.col(c).alias(f"_{c}") for c in RANKS))
        if waiting.join(known, "host", "left").where(" OR ".join(
                f"{c} > {SETTLED} * coalesce(_{c}, 0)" for c in RANKS)).isEmpty():
            return ranks


def judge(pages: DataFrame, rules: Rules, margin: float = 1.0) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages and drop their html.

    A rule decides where one fits; elsewhere a page is blocked if its host's distrust is above
    ``margin`` times its trust. A url that is null or has no ``://`` has no host and is allowed.
    ``rules`` are few and written by hand; they become part of the expression.
    """
    blocked = [r for r, verdict in rules.items() if verdict == "block"]
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    placed = placed.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    judged = stored(placed.drop("html"))
    is_blocked = F.col("rule").isin(blocked)
    seeds = judged.where("rule IS NOT NULL").groupBy("host").agg(
        F.count_if(~is_blocked).alias("trust"), F.count_if(is_blocked).alias("distrust"))
    ranks = propagate(host_links(placed), seeds)
    bad = stored(ranks.where(F.col("distrust") > margin * F.col("trust")).select("host", F.lit(True).alias("_bad")))
    verdict = F.when(is_blocked | (F.col("rule").isNull() & F.coalesce("_bad", F.lit(False))), "block").otherwise("allow")
    return judged.join(maybe_broadcast(bad, bad.count()), "host", "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"))
