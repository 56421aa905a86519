"""URL filtering by rules and by trust that spreads over links between hosts.

Rules decide the pages that they fit. Every other page gets the verdict of
its host: trust starts at hosts whose pages the rules allow and follows links
forwards; distrust starts at blocked hosts and follows links backwards, to
those who link there. Trust is a personalised PageRank over host-to-host edges,
divided among the hosts linked to. Distrust is not divided among those who link to
a blocked host: each takes it by the share of its own links that lead there.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host of an absolute or protocol-relative link in an anchor.
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """Allow or block the urls of a host, and of its subdomains, whose path starts so."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def lower_ascii(text: Column) -> Column:
    """Lower-case the letters A-Z alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """Lower-cased host after the first ``://``; empty without one or for null."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Path between the host and a ``?`` or ``#``; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct of ``text`` and ``verdict`` of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<text:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        on_host = (host == rule.host) | host.endswith(f".{rule.host}")
        found = F.when(
            on_host & path.startswith(rule.path),
            F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict")),
        ).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and the ``links`` counted."""
    return (
        pages.select(
            url_host(F.col("url")).alias("source"),
            F.explode(F.regexp_extract_all(F.col("html"), F.lit(LINK), F.lit(1))).alias("target"),
        )
        .select("source", lower_ascii(F.col("target")).alias("target"))
        .where((F.col("source") != "") & (F.col("source") != F.col("target")))
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def spread(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, most_steps: int = 40) -> DataFrame:
    """Scores of several kinds at once that spread from seeds over links.

    ``edges`` has ``kind``, ``source``, ``target`` and ``share``, the part of
    the source's score that goes to the target; ``seeds`` has ``kind``,
    ``host`` and ``score``. Returns ``kind``, ``host``, ``score``. Every fourth
    step the scores are checkpointed and the loop ends once they have settled and reach no more hosts;
    after ``n`` steps what is left to move is at most ``damping`` to the power
    of ``n``.
    """
    edges = edges.checkpoint()
    base = seeds.withColumn("score", F.col("score") * (1 - damping)).checkpoint()
    scores, total, hosts = base, None, 0
    for step in range(1, most_steps + 1):
        moved = scores.withColumnRenamed("host", "source").join(edges, ["kind", "source"])
        moved = moved.select("kind", F.col("target").alias("host"), (damping * F.col("score") * F.col("share")).alias("score"))
        scores = base.unionByName(moved).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if step % 4 == 0:
            scores = scores.checkpoint()
            now, reached = scores.agg(F.coalesce(F.sum("score"), F.lit(0.0)), F.count(F.lit(1))).first()
            if total is not None and reached == hosts and abs(now - total) <= tolerance * max(now, 1e-12):
                break
            total, hosts = now, reached
    return scores


def host_verdicts(pages: DataFrame, rules: list[Rule], seed_share: float = 0.5, least_distrust: float = 0.01) -> DataFrame:
    """Trust, distrust and verdict of every host of the pages or of their links.

    A host is a seed when rules give one verdict to at least ``seed_share`` of
    its pages. It is blocked when its distrust reaches ``least_distrust``, as a
    share of a blocked seed's own, and exceeds its trust.
    """
    url = F.col("url")
    verdict = matching_rule(F.col("host"), F.col("path"), rules)["verdict"]
    shares = (
        pages.select(url_host(url).alias("host"), url_path(url).alias("path"))
        .where(F.col("host") != "")
        .groupBy("host")
        .agg(*[F.avg(F.coalesce((verdict == v).cast("int"), F.lit(0))).alias(v) for v in ("allow", "block")])
    )
    seeds = shares.select(
        "host", F.explode(F.create_map(F.lit("trust"), "allow", F.lit("distrust"), "block")).alias("kind", "score")
    ).where(F.col("score") >= seed_share)
    links = host_edges(pages).checkpoint()
    forward = links.select(F.lit("trust").alias("kind"), "source", "target", "links")
    backward = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "links")
    both = forward.unionByName(backward)
    linking = F.when(F.col("kind") == "trust", F.col("source")).otherwise(F.col("target"))
    totals = links.groupBy(F.col("source").alias("linking")).agg(F.sum("links").alias("all_links"))
    edges = both.withColumn("linking", linking).join(totals, "linking").select("kind", "source", "target", (F.col("links") / F.col("all_links")).alias("share"))
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    scores = spread(edges, seeds).groupBy("host").agg(of("trust").alias("trust"), of("distrust").alias("distrust"))
    blocked = (F.col("distrust") >= 0.15 * least_distrust) & (F.col("distrust") > F.col("trust"))
    return scores.withColumn("verdict", F.when(blocked, "block").otherwise("allow"))


def filter_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every page: its columns with ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    Expects ``url`` and ``html``; either may be null. Input columns named like
    the new ones are replaced, all others stay. A page that no rule fits takes
    its host's verdict; one whose host neither trust nor distrust has reached
    is allowed. Repeated pages are judged alike, and count each in the links.
    """
    verdicts = host_verdicts(pages.select("url", "html"), rules)
    new = ("host", "path", "rule", "verdict", "trust", "distrust")
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in new]).alias("page"),
        host.alias("host"), path.alias("path"), matching_rule(host, path, rules).alias("rule"),
    )
    return judged.join(verdicts, "host", "left").select(
        "page.*", "host", "path", F.col("rule.text").alias("rule"),
        F.coalesce(F.col("rule.verdict"), F.col("verdict"), F.lit("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
