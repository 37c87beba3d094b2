"""URL filtering by host and path rules that also reaches the aliases of blocked pages.

A rule names a host, with all its subdomains, and the start of a path; the longest fitting rule
decides.  URLs that redirect to each other or name each other as canonical are one page under
several addresses: they form the connected components of the link graph.  A URL without a rule
is blocked if any address of its component is, unless a rule explicitly allows one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.llm.components import components
from coinlake.llm.words import stored
from coinlake.session import new_work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``, ``rule`` and ``verdict`` of every distinct URL that a rule fits.

    Each URL looks up its host and every parent domain, so the work does not grow with the
    number of rules.
    """
    labels = F.split("host", "[.]")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = urls.select("url").distinct().withColumn("host", url_host(F.col("url"))).withColumn("domain", F.explode(parents))
    named = rules.select(F.col("host").alias("domain"), F.col("path").alias("start"), "verdict")
    fits = asked.join(named, "domain").filter(F.startswith(url_path(F.col("url")), F.col("start")))
    rule = F.concat("domain", "start")
    best = F.max(F.struct(F.length(rule).alias("length"), F.col("verdict") == "allow", rule.alias("rule"), "verdict"))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    ``links`` has ``source`` and ``target`` URLs of redirects and canonical links; ``rules`` has
    ``host``, ``path`` (not null, may be empty) and ``verdict``.  If two rules of one length fit,
    an allowing one wins.

    A null URL, or one without ``://``, has an empty host and path and is allowed.  Repeated rows
    are judged one by one.  Links with a null end are ignored, as are other columns; an empty
    table of pages gives an empty result.
    """
    folder = new_work_dir(pages.sparkSession, "url-rules")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    aliases = stored(components(links, "source", "target"), folder, "aliases")
    urls = rows.select("url").union(aliases.select("node")).filter("url is not null")
    ruled = stored(match_rules(urls, rules), folder, "ruled")

    allows = F.max(F.col("verdict") == "allow")
    judged = aliases.join(ruled, aliases["node"] == ruled["url"]).groupBy("component").agg(allows.alias("allowed")).filter("not allowed")
    blocked = stored(judged.select("component"), folder, "blocked-components")
    tainted = stored(aliases.join(blocked, "component").select(F.col("node").alias("url"), F.lit("block").alias("inherited")), folder, "tainted")

    out = rows.join(ruled, "url", "left").join(tainted, "url", "left")
    return out.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict"),
    )
