"""URL verdicts from rules, and from trust that spreads over the link graph.

Rules allow or block a host, with its subdomains, from a path on.  Pages that
no rule fits are judged by their host.  Trust starts at hosts with allowed pages
and follows links (personalised PageRank); distrust starts at hosts with
blocked pages and follows links backwards, to hosts that link to them.  A host
whose distrust outweighs its trust by far is blocked.

Edges join hosts: links in the pages, and a host with the one it is a
subdomain of.  Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.session import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Links to other hosts, with or without a scheme.
LINK = r"""(?i)<a\s[^>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
#: Share of trust and distrust that an edge passes on.
PASSED_ON = 0.7
#: Trust and distrust have settled once no host gains more than this share of what it has.
SETTLED = 0.001
#: A host is blocked if this share of what reaches it is distrust.
BLOCK_SHARE = 0.75
#: Blocked hosts that are broadcast at most, about 100 bytes each.
BROADCAST_HOSTS = 500_000


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty if there is none."""
    return F.translate(_part(url, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From the host's end up to ``?`` or ``#``."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def matched_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule (``host/path``) that fits, or null."""
    fits = []
    for rule in sorted(set(rules), key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        own = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(own & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_edges(pages: DataFrame, html: str = "html") -> DataFrame:
    """Edges (source, target, links) between different hosts; ``pages`` has a ``host`` column."""
    targets = F.transform(F.regexp_extract_all(F.col(html), F.lit(LINK), F.lit(1)), lambda h: F.translate(h, UPPER, LOWER))
    links = (pages.select(F.col("host").alias("source"), F.explode(targets).alias("target"))
             .groupBy("source", "target").agg(F.count("*").alias("links")))
    hosts = pages.select("host").distinct()
    parents = hosts.select(F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]*\.(.+)$", 1).alias("target")).join(
        hosts.withColumnRenamed("host", "target"), "target", "left_semi").select("source", "target", F.lit(1).alias("links"))
    both = links.unionByName(parents).unionByName(parents.select(F.col("target").alias("source"), F.col("source").alias("target"), "links"))
    return both.where("source != '' and target != '' and source != target").groupBy("source", "target").agg(F.sum("links").alias("links"))


def spread(seeds: DataFrame, edges: DataFrame, passed_on: float = PASSED_ON, settled: float = SETTLED) -> DataFrame:
    """Trust and distrust of each host that they reach: (host, trust, distrust).

    ``seeds`` has the same columns.  One walk serves both: each edge carries
    trust forwards and distrust backwards, split by the number of links.  A host
    reached for the first time gains all that it has, so the walk goes on until it
    has reached every host that it can.
    """
    ensure_checkpoint_dir(seeds.sparkSession)
    ways = edges.select(F.lit("trust").alias("kind"), "source", "target", "links").union(
        edges.select(F.lit("distrust"), "target", "source", "links"))
    total = ways.groupBy("kind", "source").agg(F.sum("links").alias("total"))
    ways = ways.join(total, ["kind", "source"]).select(
        "kind", "source", "target", (F.lit(passed_on) * F.col("links") / F.col("total")).alias("share")).checkpoint()
    now = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust"))
                       .alias("kind", "mass")).where("mass > 0").withColumn("gain", F.col("mass")).checkpoint()
    while not ways.isEmpty() and not now.where(F.col("gain") > settled * F.col("mass")).isEmpty():
        moved = now.join(ways, (now["kind"] == ways["kind"]) & (now["host"] == ways["source"])).select(
            ways["target"].alias("host"), ways["kind"], (F.col("gain") * F.col("share")).alias("gain")).where("gain > 0")
        now = (now.select("host", "kind", "mass", F.lit(0.0).alias("gain"))
               .unionByName(moved.withColumn("mass", F.col("gain")))
               .groupBy("host", "kind").agg(F.sum("mass").alias("mass"), F.sum("gain").alias("gain")).checkpoint())
    mass = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("mass"))), F.lit(0.0)).alias(kind)
    return now.groupBy("host").agg(mass("trust"), mass("distrust"))


def judged(pages: DataFrame, allow: list[str], block: list[str], url: str = "url", html: str = "html",
           keep: list[str] | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to each page.

    ``keep`` names the columns to carry along; those with names of added columns
    are replaced.  Pages without a rule and without a host, or with one that
    neither trust nor distrust reaches, are allowed.  Null html has no links.
    A rule in both lists blocks.  Rules are settings, a few hundred at most.
    """
    added = ["host", "path", "rule", "verdict"]
    kept = [c for c in (pages.columns if keep is None else keep) if c not in added]
    own = pages.select(*[F.col(c).alias(f"given_{c}") for c in kept], F.col(html).alias("_html"),
                       host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    own = own.withColumn("rule", matched_rule(F.col("host"), F.col("path"), allow + block)).withColumn(
        "verdict", F.when(F.col("rule").isin(block), "block").when(F.col("rule").isNotNull(), "allow"))
    seeds = own.where("host != ''").groupBy("host").agg(
        F.count_if(F.col("verdict") == "allow").cast("double").alias("trust"),
        F.count_if(F.col("verdict") == "block").cast("double").alias("distrust"))
    hosts = spread(seeds, host_edges(own, "_html"))
    blocked = hosts.where(F.col("distrust") > BLOCK_SHARE * (F.col("trust") + F.col("distrust"))).select(
        "host", F.lit("block").alias("_host_verdict"))
    blocked = blocked.checkpoint()
    # A page table can be mostly one host: with a small list of hosts, its pages stay where they are.
    if blocked.count() <= BROADCAST_HOSTS:
        blocked = F.broadcast(blocked)
    return own.drop("_html").join(blocked, "host", "left").select(
        *[F.col(f"given_{c}").alias(c) for c in kept], "host", "path", "rule",
        F.coalesce("verdict", "_host_verdict", F.lit("allow")).alias("verdict"))
