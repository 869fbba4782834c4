"""Block decisions for URLs that also reach the aliases of a blocked page.

A rule names a host and a path prefix. What a rule says of a page holds for
that page; a page without a rule takes part in the decision of the pages that
redirect to it, or that name it as canonical, directly or over others.
"""

from __future__ import annotations

import html as references
import re
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.batches import map_column
from tablelens.llm.components import connected_components

TAG = re.compile(r"<(link|meta)\b([^>]*)>", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([a-z-]+)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
REFRESH = re.compile(r"""^\s*[\d.]*\s*[;,]\s*url\s*=\s*['"]?\s*([^'"\s]+)""", re.IGNORECASE)


def host_of(url: str | Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, lower)


def path_of(url: str | Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_links(url: str | None, page: str | None) -> list[str]:
    """The addresses that a page names as its canonical address or sends its readers on to."""
    found = []
    for tag, rest in TAG.findall(page or ""):
        given = {name.lower(): references.unescape(value.strip("\"'")) for name, value in ATTRIBUTE.findall(rest)}
        if tag.lower() == "link" and "canonical" in given.get("rel", "").lower().split():
            found.append(given.get("href", ""))
        elif tag.lower() == "meta" and given.get("http-equiv", "").lower() == "refresh":
            found += REFRESH.findall(given.get("content", ""))
    targets = []
    for target in filter(None, found):
        try:
            targets.append(urljoin(url or "", target))
        except ValueError:  # an address with a malformed host leads nowhere
            continue
    return targets


def alias_links(pages: DataFrame) -> DataFrame:
    """``source`` and ``target`` for every canonical link and redirect in ``pages`` (url, html)."""
    named = pages.filter(F.col("url").isNotNull() & F.col("html").rlike(r"(?i)canonical|refresh")).select(
        "url", F.struct("url", "html").alias("page")
    )
    read = lambda rows: ([page_links(row["url"], row["html"]) for row in rows],)
    found = map_column(named, "page", lambda: read, "targets array<string>", ["url"])
    return found.select(F.col("url").alias("source"), F.explode("targets").alias("target"))


def rule_table(rules: list[tuple[str, str, str]]) -> list[tuple[str, str, str]]:
    """Rules as (verdict, host, path), longest first, so that the first that fits is the one that holds."""
    return sorted(rules, key=lambda rule: (-len(rule[1]) - len(rule[2]), rule[0] != "allow", rule))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The verdict and text of the longest rule for a host or a domain above it whose path starts the page's."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, domain, prefix in reversed(rule_table(rules)):
        inside = (host == domain) | F.endswith(host, F.lit(f".{domain}"))
        says = F.struct(F.lit(verdict).alias("verdict"), F.lit(domain + prefix).alias("rule"))
        found = F.when(inside & F.startswith(path, F.lit(prefix)), says).otherwise(found)
    return found


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A verdict for every page.

    ``pages`` has ``page_id`` and ``url``, ``links`` two columns of addresses that lead to the same page, and
    ``rules`` lists (allow or block, host, path). Returns ``page_id``, ``host``, ``path``, ``rule`` (null where
    none fits), ``verdict`` and ``by_alias``. A page's own rule always holds. Any other page is blocked if an
    address in its group of aliases is blocked by a rule and none is allowed by one; else it is allowed. A null
    address, or one without ``://``, has an empty host and path and no aliases. Repeated rows each give a row.
    """
    groups = connected_components(links).toDF("address", "alias_group")
    said = groups.select("alias_group", fitting_rule(host_of("address"), path_of("address"), rules)["verdict"].alias("said"))
    blocked = (
        said.groupBy("alias_group")
        .agg(F.coalesce(F.bool_or(F.col("said") == "block"), F.lit(False)).alias("blocks"), F.coalesce(F.bool_or(F.col("said") == "allow"), F.lit(False)).alias("allows"))
        .filter("blocks and not allows").select("alias_group")
    )
    aliases = groups.join(blocked, "alias_group").select("address").distinct()
    own = pages.select("page_id", "url", host_of("url").alias("host"), path_of("url").alias("path"))
    own = own.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
    by_alias = F.col("fits").isNull() & F.col("address").isNotNull()
    return own.join(aliases, own["url"] == aliases["address"], "left").select(
        "page_id", "host", "path", F.col("fits.rule").alias("rule"),
        F.coalesce("fits.verdict", F.when(by_alias, "block").otherwise("allow")).alias("verdict"), by_alias.alias("by_alias"),
    )
