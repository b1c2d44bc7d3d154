"""URL allow and block rules that follow redirects and canonical links.

A page gets the decision of the longest rule that fits its host and path.  A page that no rule
fits shares the decisions of its aliases: pages joined to it by redirects or canonical links,
or whose addresses differ only in scheme, fragment, tracking parameters or a closing slash.
The rules also judge linked addresses that are not among the pages.  An allowed alias outweighs
blocked ones; pages without any decided alias are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrecon.llm.common import persisted
from payrecon.llm.graph import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_VALUE = r"""\s*=\s*["']?"""
CANONICAL_LINK = rf"""(?is)<link\b(?=[^>]*\brel{_VALUE}canonical\b)[^>]*?\bhref{_VALUE}([^"'\s>]+)"""
REFRESH_TARGET = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*'?([^"'\s>]+)"""
TRACKING_PARAMETER = r"(?<=[?&])(?:utm_[^=&]*|ref|fbclid|gclid)=[^&]*&?"


@dataclass(frozen=True)
class UrlRule:
    """``action`` is allow or block; ``host`` covers its subdomains, ``path`` all paths it begins."""

    action: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host(url: Column) -> Column:
    """From the first ``://`` to the path, query or fragment, ASCII letters in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to the query or fragment; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """What aliases of one page have in common; null without a host."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.rtrim(F.regexp_replace(F.concat(F.lit("?"), query), TRACKING_PARAMETER, ""), F.lit("&?"))
    return F.when(host(url) != "", F.concat(host(url), F.rtrim(path(url), F.lit("/")), kept))


def resolved(target: Column, url: Column) -> Column:
    """A link's target as an absolute address, seen from the page it stands on."""
    site = F.concat(F.lit("http://"), host(url))
    folder = F.regexp_extract(path(url), r"^(.*/)", 1)
    return (
        F.when(target == "", F.lit(None))
        .when(target.contains("://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target))
    )


def matching_rule(rules: Sequence[UrlRule], field: str) -> Column:
    """``name`` or ``action`` of the longest rule that fits columns ``host`` and ``path``; else null."""
    fits = lambda r: ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.action, r.name))
    return F.coalesce(F.lit(None).cast("string"), *[F.when(fits(r), F.lit(getattr(r, field))) for r in ordered])


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target): the url of each page and that of its canonical link or immediate redirect."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    targets = F.array(F.regexp_extract(html, CANONICAL_LINK, 1), F.regexp_extract(html, REFRESH_TARGET, 1))
    found = pages.select("url", F.explode(F.array_distinct(targets)).alias("target")).where("target <> ''")
    return found.select(F.col("url").alias("source"), resolved(F.col("target"), F.col("url")).alias("target"))


def judged(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """``urls`` with the host, path, node (address), rule and action of column ``url``."""
    url = F.col("url")
    placed = urls.select("*", host(url).alias("host"), path(url).alias("path"), address(url).alias("node"))
    return placed.select("*", matching_rule(rules, "name").alias("rule"), matching_rule(rules, "action").alias("action"))


def decide(pages: DataFrame, rules: Sequence[UrlRule], redirects: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every page.

    ``redirects`` holds further links as a pair of urls, source and target, such as those of a crawl log.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    links = persisted(links)
    known = connected_components(links.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b")))

    def in_components(nodes: DataFrame) -> DataFrame:
        return nodes.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))

    placed = in_components(judged(pages.select("page_id", "url"), rules))
    ends = judged(links.select(F.explode(F.array("source", "target")).alias("url")), rules)
    ends = in_components(ends.where("action IS NOT NULL").select("node", "action").distinct())
    decisions = placed.select("component", "action").unionByName(ends.select("component", "action"))
    allowed = F.max(F.col("action") == "allow").alias("any_allowed")
    decided = decisions.where("action IS NOT NULL AND component IS NOT NULL").groupBy("component").agg(allowed)
    inherited = F.when(F.col("any_allowed"), "allow").when(~F.col("any_allowed"), "block").otherwise("allow")
    return placed.join(decided, "component", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("action", inherited).alias("verdict")
    )
