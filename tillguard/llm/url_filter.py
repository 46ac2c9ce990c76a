"""URL filtering by rules and by a host's place in the link graph.

Rules decide the urls they fit. For the others, trust flows from the hosts of
allowed urls along links, distrust flows from the hosts of blocked urls against
them, and a host whose distrust outweighs its trust is blocked."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .common import corpus_table, stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host with its subdomains below a path."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)
#: Share of its score that a host passes on.
DAMPING = 0.85
#: Scores are final when ``ROUNDS`` more rounds reach no other host and change them by
#: less than this in total; all scores of a kind sum to 1 at most.
TOLERANCE, ROUNDS = 1e-6, 8
#: Host links up to this number, a few megabytes, are followed in one task without a shuffle.
SMALL_GRAPH = 100_000
#: A host is blocked when its distrust exceeds its trust this many times.
DISTRUST_RATIO = 1.0
#: Weight of the tie between a host and its parent domain, in links.
PARENT_LINKS = 1.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path; both empty for null and for urls without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), CAPITALS, CAPITALS.lower()), part(2)


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...] = RULES) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits; null when none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        text, verdict = F.when(fits, rule.text).otherwise(text), F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted edges between hosts: absolute links in ``html``, and one tie in
    each direction between a host and its parent domain. Relative links stay on
    their host and say nothing about others."""
    target = F.explode(F.array_distinct(F.regexp_extract_all(
        F.coalesce("html", F.lit("")), F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:[a-z]+:)?//([^/?#"'\s>]+)"""), F.lit(1))))
    linked = pages.select("host", target.alias("to")).withColumn("to", F.translate("to", CAPITALS, CAPITALS.lower()))
    linked = linked.groupBy("host", "to").agg(F.count("*").cast("double").alias("links"))
    up = pages.select("host").distinct().select("host", F.regexp_replace("host", r"^[^.]*\.", "").alias("to"))
    up = up.where(F.contains("to", F.lit(".")) & (F.col("host") != F.col("to"))).withColumn("links", F.lit(PARENT_LINKS))
    both = linked.union(up).union(up.select("to", "host", "links"))
    return both.where("host <> to and host <> '' and to <> ''").groupBy("host", "to").agg(F.sum("links").alias("links"))


def host_scores(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``trust`` and ``distrust`` per host: personalised PageRank from seeds
    (``host``, ``kind``, ``weight``), distrust over reversed links.

    Both flow in one job per ``ROUNDS`` rounds, whose rows are hosts and host links."""
    flows = links.select(F.lit("trust").alias("kind"), "host", "to", "links").union(
        links.select(F.lit("distrust"), F.col("to").alias("host"), F.col("host").alias("to"), "links"))
    total = flows.groupBy("kind", "host").agg(F.sum("links").alias("all_links"))
    flows = reliable_checkpoint(flows.join(total, ["kind", "host"]).select(
        "kind", "host", "to", (DAMPING * F.col("links") / F.col("all_links")).alias("share")))
    sums = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    seeds = reliable_checkpoint(seeds.join(F.broadcast(sums), "kind").select(  # one row per kind
        "kind", "host", (F.col("weight") / F.col("total")).alias("score")))
    # tables of one partition are joined and grouped where they are
    small = flows.count() + seeds.count() <= SMALL_GRAPH
    placed = (lambda df: df.coalesce(1)) if small else (lambda df: df)
    flows, seeds = placed(flows), placed(seeds)
    start = seeds.withColumn("score", (1 - DAMPING) * F.col("score"))
    scores = seeds
    final = False
    while not final:
        before = scores
        for _ in range(ROUNDS):
            passed = scores.join(flows, ["kind", "host"]).select(
                "kind", F.col("to").alias("host"), (F.col("score") * F.col("share")).alias("score"))
            scores = placed(passed.union(start)).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = placed(reliable_checkpoint(scores))
        change = placed(scores.union(before.withColumn("score", -F.col("score")))).groupBy("kind", "host").agg(
            F.abs(F.sum("score")).alias("change"), (F.count("*") == 1).alias("reached"))
        total = change.agg(F.sum("change").alias("change"), F.max("reached").alias("reached")).first()
        final = not total["reached"] and (total["change"] or 0.0) < tolerance
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judged_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Verdict for every row of ``pages`` (``page_id``, ``url``, ``html``).

    The rule that fits decides; else the host's scores do. Hosts that neither
    trust nor distrust reaches, and urls without a host, are allowed."""
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    urls = stored(rows.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("ruled")))
    kind = F.when(F.col("ruled") == "allow", "trust").otherwise("distrust")
    seeds = (urls.where("ruled is not null and host <> ''").groupBy(kind.alias("kind"), "host")
             .agg(F.count("*").cast("double").alias("weight")))
    scores = host_scores(host_links(rows), seeds)
    blocked = F.coalesce(F.col("distrust") > DISTRUST_RATIO * F.col("trust"), F.lit(False))
    return urls.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, and why."""
    return judged_urls(corpus_table(spark, data_dir, "pages"))
