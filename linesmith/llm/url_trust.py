"""Verdicts on web addresses: rules first, then what the links between hosts say.

Hosts whose pages a rule allows pass trust on along their links, each in equal shares to all that
it links to, as in a personalised PageRank. Distrust runs the other way: a host takes on the
distrust of the hosts it links to, in the shares of its links. It is thus the chance that a reader
who follows links from there comes to a page that a rule blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.llm.graph import discard, stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#\s"'<>]+)"""


class Rule(NamedTuple):
    """``allow`` or ``block`` for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """What stands after the first ``://``, up to the path, in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def host_links(pages: DataFrame) -> DataFrame:
    """How the links of each host (``source``) are shared out among other hosts (``target``).

    ``pages`` has ``host`` and ``html``. Links within a host say nothing and are left out.
    """
    linked = F.explode(F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1)).alias("target")
    links = pages.where("host != ''").select(F.col("host").alias("source"), linked)
    links = links.withColumn("target", F.translate("target", _UPPER, _LOWER)).where("source != target")
    links = links.groupBy("source", "target").agg(F.count("*").alias("n"))
    out = links.groupBy("source").agg(F.sum("n").alias("all"))
    return links.join(out, "source").select("source", "target", (F.col("n") / F.col("all")).alias("share"))


def spread_trust(
    seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3, rounds: int = 100
) -> DataFrame:
    """``host`` with the ``trust`` and ``distrust`` that links bring to it, its own seed aside.

    ``seeds`` has ``host``, ``trust`` and ``distrust`` (0 to 1), ``links`` the columns of ``host_links``. Rounds
    end once both totals grow by no more than the share ``tolerance``. Hosts that nothing reaches have no row.
    """
    spark, made = seeds.sparkSession, []
    along = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "share")
    against = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "share")
    edges = stored(along.union(against), "host-links", made)
    kinds = F.stack(F.lit(2), F.lit("trust"), F.col("trust"), F.lit("distrust"), F.col("distrust")).alias("kind", "score")
    start = stored(seeds.select("host", kinds).where("score > 0"), "seeds", made)
    empty = start.where("false")
    received, old, total = empty, [], 0.0
    for _ in range(rounds):
        given = start.union(received)
        new: list[str] = []
        received = stored(
            given.join(edges, ["kind", "host"]).groupBy(F.col("to").alias("host"), "kind")
            .agg((F.sum(F.col("score") * F.col("share")) * damping).alias("score")), "trust", new,
        )
        discard(spark, old)
        before, total, old = total, received.agg(F.sum("score")).first()[0] or 0.0, new
        if total - before <= tolerance * total:
            break
    discard(spark, made)
    one = [F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")]
    return received.groupBy("host").agg(*one)


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], threshold: float = 0.3,
    id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
) -> DataFrame:
    """``id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` of every page.

    The longest rule that fits decides. Where none does, ``rule`` is null and a page is blocked if the
    distrust that links bring to its host exceeds both ``threshold`` and the trust they bring. A rule for
    some paths of a host doesn't touch its others, so a host's own pages never speak against it. Pages without
    a usable address have an empty host and are allowed. Every row gives one row, also repeated ones.
    """
    host, path = F.col("host"), F.col("path")
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))

    def chosen(value) -> Column:
        return F.coalesce(*(F.when(r.fits(host, path), F.lit(value(r))) for r in longest_first), F.lit(None).cast("string"))

    url = F.col(url_column)
    judged = pages.select(
        F.col(id_column).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"), F.col(html_column).alias("html")
    ).select("*", chosen(lambda r: r.host + r.path).alias("rule"), chosen(lambda r: r.verdict).alias("ruled"))
    seeds = judged.where("host != ''").groupBy("host").agg(
        *(F.avg(F.when(F.col("ruled") == v, 1.0).otherwise(0.0)).alias(k) for v, k in (("allow", "trust"), ("block", "distrust")))
    )
    scores = spread_trust(seeds, host_links(judged))
    found = judged.drop("html").join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    suspect = F.col("distrust") > F.greatest(F.lit(threshold), F.col("trust"))
    verdict = F.coalesce("ruled", F.when(suspect, "block").otherwise("allow"))
    return found.select("id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")
