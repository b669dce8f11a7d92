"""URL verdicts from host rules and from trust that flows over links between hosts.

Hosts whose pages the rules mostly allow are trusted seeds, those mostly blocked
are distrusted seeds. Personalised PageRank carries trust along links (a host
that trusted hosts link to is likely good) and distrust against them (a host
that links to blocked hosts is likely bad). A page without a rule gets the
verdict of its host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthpanel.session import stored

#: (host, start of the path, verdict). A rule also holds for subdomains; the longest wins.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: Share of a score that flows on over links; the rest returns to the seeds.
DAMPING = 0.85
ROUNDS = 8
#: A host is blocked when distrust makes up more than this share of its two scores.
BLOCK_SHARE = 0.5

AUTHORITY = r"(?s)^.*?://([^/?#]*)"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: str | Column) -> Column:
    """What stands between the first ``://`` and the next ``/ ? #``; else empty."""
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(lower_ascii(F.regexp_extract(url, AUTHORITY, 1)), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, AUTHORITY + "([^?#]*)", 2), F.lit(""))


def matching_rule(host: str, path: str, rules=RULES) -> Column:
    """The longest rule (name, verdict) that fits, or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for domain, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col(host) == domain) | F.col(host).endswith("." + domain)) & F.col(path).startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("name"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, host: str, html: str, *, reverse: bool = False) -> DataFrame:
    """(source, target, weight): the share of a host's outgoing links that lead to another host.

    With ``reverse`` every link is turned round first, so that a host shares out among those that link to it.
    Links within a host, which relative ones are, carry nothing to other hosts.
    """
    links = (
        pages.select(F.col(host).alias("source"), F.explode(F.regexp_extract_all(html, F.lit(LINK), 1)).alias("url"))
        .where(F.col("url").contains("//"))
        .select("source", host_of(F.regexp_replace("url", "^//", "http://")).alias("target"))
        .where("source != '' and target != '' and source != target")
    )
    if reverse:
        links = links.select(F.col("target").alias("source"), F.col("source").alias("target"))
    counted = links.groupBy("source", "target").agg(F.count("*").alias("links"))
    totals = counted.groupBy("source").agg(F.sum("links").alias("all_links"))
    return counted.join(totals, "source").select("source", "target", (F.col("links") / F.col("all_links")).alias("weight"))


def propagate(seeds: DataFrame, links: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """(kind, host, score) after ``rounds`` of personalised PageRank.

    ``seeds`` (kind, host, seed) say where each kind of score starts and returns
    to; ``links`` (kind, source, target, weight) how it flows. Every round sends
    on partial sums, so a host with many links is no single task's work.
    """
    scores = seeds.withColumnRenamed("seed", "score")
    returned = seeds.select("kind", "host", (F.col("seed") * (1 - damping)).alias("score"))
    for _ in range(rounds if links.take(1) else 0):
        sent = scores.join(links, (scores["kind"] == links["kind"]) & (scores["host"] == links["source"])).select(
            scores["kind"], F.col("target").alias("host"), (F.col("score") * F.col("weight") * damping).alias("score")
        )
        scores = stored(sent.unionByName(returned).groupBy("kind", "host").agg(F.sum("score").alias("score")))
    return scores


def judge_urls(
    pages: DataFrame, *, key: str = "page_id", url: str = "url", html: str = "html", rules=RULES, rounds: int = ROUNDS, block_share: float = BLOCK_SHARE
) -> DataFrame:
    """One row per page: its key, host, path, rule, verdict, and its host's trust and distrust.

    The longest matching rule decides; else the host's scores do, and a host that
    no score reaches is allowed. A null URL or one without ``://`` has an empty
    host and path, no rule, and is allowed. Repeated pages stay repeated.
    """
    found = pages.select(F.col(key).alias(key), F.col(html).alias("html"), host_of(url).alias("host"), path_of(url).alias("path"))
    found = found.withColumn("found", matching_rule("host", "path", rules))
    share = F.count_if(F.col("found.verdict") == "block") / F.count("*")
    allowed = F.count_if(F.col("found.verdict") == "allow") / F.count("*")
    kind = F.when(F.col("allowed") > 0.5, "trust").when(F.col("blocked") > 0.5, "distrust")
    hosts = found.where("host != ''").groupBy("host").agg(allowed.alias("allowed"), share.alias("blocked")).select("host", kind.alias("kind")).where("kind is not null")
    hosts = stored(hosts)
    totals = hosts.groupBy("kind").agg(F.count("*").alias("n"))
    seeds = hosts.join(F.broadcast(totals), "kind").select("kind", "host", (1 / F.col("n")).alias("seed"))

    forward = host_links(found, "host", "html")
    backward = host_links(found, "host", "html", reverse=True)
    links = stored(forward.select(F.lit("trust").alias("kind"), "*").union(backward.select(F.lit("distrust").alias("kind"), "*")))
    scores = propagate(seeds, links, rounds)
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    hosts = stored(scores.groupBy("host").agg(of("trust"), of("distrust")))

    judged = found.drop("html").join(hosts, "host", "left")
    bad = F.col("distrust") > block_share * (F.col("trust") + F.col("distrust"))
    verdict = F.coalesce("found.verdict", F.when(bad, "block"), F.lit("allow"))
    return judged.select(key, "host", "path", F.col("found.name").alias("rule"), verdict.alias("verdict"), "trust", "distrust")
