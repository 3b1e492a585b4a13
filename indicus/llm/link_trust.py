"""URL filter: allow and block rules, and trust that spreads over links to hosts without a rule.

Hosts are seeds of trust by the share of their pages that rules allow, and of distrust by the share that
rules block. Personalised PageRank carries trust along links, since good hosts link to good ones,
and distrust against them, since a host that links to bad ones is suspect. A host with more distrust
than trust is blocked.
"""

import math
import string
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicus.session import work_dir, written

#: Parts that the pages of a host are dealt into for joins, as one host may have a third of all pages.
SALTS = 32

HREF = r"""(?i)\bhref\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z lower-cased, and the path; both are empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def _rules_by_host(hosts: DataFrame, rules: dict[str, str]) -> DataFrame:
    """The rules that name a host or one of its parent domains."""
    rows = [(rule.partition("/")[0], "/" + rule.partition("/")[2], rule, verdict) for rule, verdict in rules.items()]
    table = hosts.sparkSession.createDataFrame(rows, "domain string, start string, rule string, verdict string")
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    found = hosts.select("host", F.explode(domains).alias("domain")).join(table, "domain")
    rule = F.struct(F.length("rule").alias("length"), F.length("domain").alias("domain_length"), "start", "rule", "verdict")
    return found.groupBy("host").agg(F.collect_list(rule).alias("rules"))


def _join_hosts(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Left join of pages with a table of one row per host."""
    pages = pages.withColumn("_salt", F.pmod(F.xxhash64("path"), F.lit(SALTS)))
    hosts = hosts.withColumn("_salt", F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)")))
    return pages.join(hosts, ["host", "_salt"], "left").drop("_salt")


def spread(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """(kind, host, rank, received): personalised PageRank for every ``kind`` of ``seeds`` (kind, host, seed),
    and the part of it that came over links.

    ``edges`` (kind, source, target, share) hold the share of a source's links that go to a target.
    Every fifth round is written to shared storage. Rounds end once nothing moves on, or at most the share
    ``tolerance`` of every single seed, so that how far a seed reaches doesn't depend on the others.
    """
    spark, path = edges.sparkSession, work_dir(edges.sparkSession, "link_trust")
    start = F.col("seed") * (1 - damping)
    rank = seeds.select("kind", "host", start.alias("rank"), F.lit(0.0).alias("received"), start.alias("moved"))
    rounds = math.log(tolerance, damping)
    for k in count():
        if k % 5 == 0:
            rank.write.parquet(f"{path}/{k}")
            rank = spark.read.parquet(f"{path}/{k}")
            moving = rank.withColumnRenamed("host", "source").join(edges, ["kind", "source"], "left_semi")
            if k >= rounds or moving.where("moved > 0").isEmpty():
                break
        # only what a host gained in the last round moves on
        sent = rank.withColumnRenamed("host", "source").join(edges, ["kind", "source"]).select(
            "kind", F.col("target").alias("host"), F.lit(0.0).alias("rank"), F.lit(0.0).alias("received"), (damping * F.col("moved") * F.col("share")).alias("moved"))
        rank = rank.withColumn("moved", F.lit(0.0)).unionAll(sent).groupBy("kind", "host").agg(
            *[(F.sum(c) + F.sum("moved")).alias(c) for c in ("rank", "received")], F.sum("moved").alias("moved"))
    return rank.drop("moved")


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``rules`` map ``host/path`` to a verdict. A rule fits its host and all subdomains if the url's path
    starts with the rule's; the longest rule wins, then the one with the longer host. A page without a
    rule gets its host's verdict from the link graph: ``block`` if the host has more distrust than
    trust, else ``allow``, also for null or malformed urls. Besides what links bring, a host has the distrust
    of its own blocked pages if they are the most of its pages, else the trust of its allowed ones. Links
    count once per page and host; null html has none. Repeated rows are judged alike. Columns named like
    the new ones are replaced.
    """
    host, path = host_and_path(F.col(url))
    pages = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    candidates = _rules_by_host(pages.select("host").distinct(), rules)

    def ruled(df: DataFrame) -> DataFrame:
        fits = F.filter("_rules", lambda r: F.col("path").startswith(r["start"]))
        return _join_hosts(df, candidates.withColumnRenamed("rules", "_rules")).withColumn("_rule", F.array_max(fits)).drop("_rules")

    verdict = F.col("_rule.verdict")
    shares = ruled(pages.select("host", "path")).groupBy("host").agg(
        *[F.avg(F.when(verdict == v, 1.0).otherwise(0.0)).alias(v) for v in ("allow", "block")])
    shares = written(shares.where("allow + block > 0"), "host_rules")
    seeds = shares.select("host", F.lit("trust").alias("kind"), F.col("allow").alias("seed")).unionAll(
        shares.select("host", F.lit("distrust"), "block")).where("seed > 0")
    target, _ = host_and_path(F.concat(F.lit("x:"), F.regexp_extract("link", "//.*", 0)))
    links = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all(html, F.lit(HREF), F.lit(1)))).alias("link"))
    links = links.select(F.col("host").alias("source"), target.alias("target")).where("source <> target and source <> '' and target <> ''")
    counts = links.groupBy("source", "target").count()
    counts.write.parquet(saved := work_dir(pages.sparkSession, "host_links"))
    counts = pages.sparkSession.read.parquet(saved)
    both = counts.select(F.lit("trust").alias("kind"), "source", "target", "count").unionAll(
        counts.select(F.lit("distrust"), F.col("target"), F.col("source"), "count"))
    totals = both.groupBy("kind", "source").agg(F.sum("count").alias("total"))
    edges = both.join(totals, ["kind", "source"]).select("kind", "source", "target", (F.col("count") / F.col("total")).alias("share"))
    own = F.when(F.coalesce(F.col("block") > 0.5, F.lit(False)), "distrust").otherwise("trust")
    rank = spread(edges, seeds).join(shares, "host", "left").withColumn("rank", F.when(F.col("kind") == own, F.col("rank")).otherwise(F.col("received")))
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0))
    bad = rank.groupBy("host").agg((of("distrust") > of("trust")).alias("_bad")).where("_bad")
    return _join_hosts(ruled(pages), bad).withColumns({
        "rule": F.col("_rule.rule"),
        "verdict": F.coalesce(verdict, F.when(F.col("_bad"), "block").otherwise("allow"))}).drop("_rule", "_bad")
