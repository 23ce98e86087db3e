"""URL filter: explicit rules first, then trust and distrust that spread over host links.

Hosts whose pages the rules allow are trusted seeds, and hosts whose pages the rules
block are distrusted ones, each by the share of its pages. Trust follows links
(personalised PageRank). Distrust follows them backwards: who links to a blocked host
is suspect. A host's remaining pages are blocked if its distrust reaches a threshold
and exceeds its trust.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bagdelta.llm.batches import read
from bagdelta.sources.catalog import stage

# Verdicts by host (and its subdomains) and beginning of the path.
RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
    ("block", "net/es/"), ("block", "net/fr/"),
)
# Share of a host's score that comes from its neighbours.
DAMPING = 0.85
STEPS = 12
# Distrust at which a host is blocked; a seed with all pages blocked has 1 of its own.
BLOCK_AT = 0.5
_LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path; both empty for NULL and for text without ``://``."""
    rest = F.when(url.contains("://"), F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(_lower(host), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """``verdict, rule`` of the longest rule that fits, else NULL."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + domain) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, links`` between different hosts, from ``pages`` (``host, html``).

    Besides hyperlinks, a host and the host above it (``blog.a.org`` and ``a.org``)
    count as linked both ways if both have pages.
    """
    linked = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("to"))
    linked = linked.select("source", _lower(F.col("to")).alias("target"))
    hosts = pages.select("host").distinct()
    above = hosts.select(F.col("host").alias("source"), F.regexp_replace("host", r"^[^.]*\.", "").alias("target"))
    family = above.join(hosts.withColumnRenamed("host", "target"), "target", "left_semi").select("source", "target")
    back = family.select(F.col("target").alias("source"), F.col("source").alias("target"))
    return (
        linked.unionByName(family).unionByName(back)
        .where("source <> target AND source <> '' AND target <> ''")
        .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))
    )


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``host, trust, distrust`` after some steps from ``seeds`` (``host, allowed, blocked``, shares from 0 to 1)."""
    out = links.groupBy("source").agg(F.sum("links").alias("out"))
    into = links.groupBy("target").agg(F.sum("links").alias("into"))
    weighted = links.join(out, "source").join(into, "target")
    edges = stage(
        weighted.select("source", "target", (F.col("links") / F.col("out")).alias("forth"), F.lit(0.0).alias("back"))
        .unionByName(weighted.select(
            F.col("target").alias("source"), F.col("source").alias("target"),
            F.lit(0.0).alias("forth"), (F.col("links") / F.col("into")).alias("back"),
        ))
        .groupBy("source", "target").agg(F.sum("forth").alias("forth"), F.sum("back").alias("back")),
        "host_links",
    )
    start = seeds.select("host", F.col("allowed").alias("trust"), F.col("blocked").alias("distrust"))
    score = start
    for step in range(1, STEPS + 1):
        moved = edges.join(score, F.col("source") == F.col("host")).select(
            F.col("target").alias("host"),
            (DAMPING * F.col("forth") * F.col("trust")).alias("trust"),
            (DAMPING * F.col("back") * F.col("distrust")).alias("distrust"),
        )
        score = start.unionByName(moved).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        if step % 4 == 0:
            score = stage(score, "host_trust")
    return score


def judge(pages: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url, html``).

    Pages without a host share the empty host, which has no links.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    ruled = split.select("*", matching_rule(F.col("host"), F.col("path")).alias("found"))
    share = lambda verdict: F.avg(F.coalesce(F.col("found.verdict") == verdict, F.lit(False)).cast("double"))
    seeds = stage(ruled.groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")), "host_seeds")
    score = spread(seeds, host_links(split.select("host", "html")))
    suspect = (F.col("distrust") >= BLOCK_AT) & (F.col("distrust") > F.col("trust"))
    return ruled.drop("html").join(score, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(suspect, "block").otherwise("allow")).alias("verdict"),
        "trust", "distrust",
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every row of ``pages``."""
    return judge(read(spark, folder, "pages", "page_id", "url", "html"))
