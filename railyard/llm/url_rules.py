"""URL verdicts from host rules and from the company a host keeps.

Rules decide first. Other pages are judged by their host's place in the link
graph: trust flows along links from hosts whose pages the rules allow, and
distrust flows backwards from hosts whose pages they block, to those that link
to them. Both are personalised PageRank over host edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.tables import read_table, save_table

#: (host, path, verdict): a rule fits its host, all subdomains, and paths that start with its own.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Share of a host's weight that its links pass on, and how far from its final value any host may stay.
DAMPING, SETTLED = 0.85, 1e-4
#: Distrust a host must have gathered from others to be blocked, where a fully blocked host starts with 1.
BLOCK_FROM = 0.25


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: str) -> Column:
    """From the first :// up to a slash, question mark or hash; empty without one."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[tuple[str, str, str]], part: int | None) -> Column:
    """Of the longest rule that fits host and path, its text (None) or one of its parts."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[0] + r[1])):
        host, path = F.col("host"), F.col("path")
        fits = ((host == rule[0]) | host.endswith("." + rule[0])) & path.startswith(rule[1])
        found = F.when(fits, rule[0] + rule[1] if part is None else rule[part]).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """(a, b, share): host a links to another host b with this share of its links.

    ``pages`` has host and html. Links without a host of their own stay on
    their host and tell nothing.
    """
    target = F.explode(F.regexp_extract_all("html", F.lit(r"(?i)\bhref\s*=\s*[\"']?(?:https?:)?//([^/?#\"'\s>]+)"), F.lit(1)))
    links = pages.select(F.col("host").alias("a"), target.alias("b")).withColumn("b", _ascii_lower(F.col("b")))
    links = save_table(links.filter("a <> b and a <> ''").groupBy("a", "b").agg(F.count("*").alias("links")), "links")
    out = save_table(links.groupBy("a").agg(F.sum("links").alias("all_links")), "out")
    return save_table(links.join(out, "a").select("a", "b", (F.col("links") / F.col("all_links")).alias("share")), "edges")


def reversed_edges(edges: DataFrame) -> DataFrame:
    """The edges turned round, with shares that add up to one for each host again."""
    total = save_table(edges.groupBy("b").agg(F.sum("share").alias("all_shares")), "in")
    return save_table(edges.join(total, "b").select(
        F.col("b").alias("a"), F.col("a").alias("b"), (F.col("share") / F.col("all_shares")).alias("share")), "edges")


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, settled: float = SETTLED) -> DataFrame:
    """(host, received): what reaches each host from ``seeds`` (host, weight) over ``edges``.

    A host's own weight is what it passes on, not what it receives. Every round
    passes on what the last one brought, less the damping. Stops when all that
    later rounds could still bring, to all hosts together, is at most
    ``settled``: many hosts may link to one, so small changes can meet there.
    """
    reached = seeds.select("host", F.lit(0.0).alias("received"), F.col("weight").cast("double").alias("new"))
    left = None
    while left is None or left > settled:
        passed = edges.join(reached.filter("new > 0"), F.col("a") == F.col("host")).select(
            F.col("b").alias("host"), (damping * F.col("share") * F.col("new")).alias("new"))
        reached = save_table(reached.select("host", "received", F.lit(0.0).alias("new")).union(
            passed.select("host", F.col("new").alias("received"), "new")).groupBy("host").agg(
                F.sum("received").alias("received"), F.sum("new").alias("new")), "reached")
        left = (reached.agg(F.sum("new")).first()[0] or 0.0) * damping / (1 - damping)
    return reached.filter("received > 0").select("host", "received")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, block_from: float = BLOCK_FROM) -> DataFrame:
    """Host, path, rule and verdict of every page, with the trust and distrust of its host.

    ``pages`` has page_id, url and html. A seed host weighs as much as the
    share of its pages that a rule allows or blocks. Without a rule a page is
    blocked when its host has received at least ``block_from`` distrust and
    more distrust than trust; unlinked hosts, null and malformed addresses are
    allowed. Rows are judged one by one, repeated ones alike.
    """
    rows = pages.select("page_id", "html", url_host("url").alias("host"), url_path("url").alias("path"))
    rows = rows.withColumns({"rule": longest_rule(rules, None), "ruled": longest_rule(rules, 2)})
    seeds = save_table(rows.filter("host <> ''").groupBy("host").agg(
        F.avg((F.coalesce("ruled", F.lit("")) == "allow").cast("double")).alias("allow"),
        F.avg((F.coalesce("ruled", F.lit("")) == "block").cast("double")).alias("block")), "seeds")
    edges = host_edges(rows)
    trust = propagate(edges, seeds.select("host", F.col("allow").alias("weight")).filter("weight > 0"))
    distrust = propagate(reversed_edges(edges), seeds.select("host", F.col("block").alias("weight")).filter("weight > 0"))
    known = save_table(trust.withColumnRenamed("received", "trust").join(
        distrust.withColumnRenamed("received", "distrust"), "host", "full"), "known")
    judged = rows.drop("html").join(known, "host", "left").fillna(0.0, ["trust", "distrust"])
    company = F.when((F.col("distrust") >= block_from) & (F.col("distrust") > F.col("trust")), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", company).alias("verdict"), "trust", "distrust")


def run_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
