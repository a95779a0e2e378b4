"""URL filters whose decisions follow redirects and canonical links. DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polestat.llm.graph import connected_components
from polestat.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
CANONICAL_TAG = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH_TAG = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
HREF = r"(?i)\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))"
REFRESH_URL = r"(?i)\burl\s*=\s*[\"']?([^\"'>\s]+)"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, all its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def url_part(url: Column, part: int) -> Column:
    """Host (1, lower case), path (2) or query (3) of a url; empty for null and for texts without ``://``."""
    found = F.coalesce(F.regexp_extract(url, URL_PARTS, part), F.lit(""))
    return ascii_lower(found) if part == 1 else found


def matched_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as (rule, verdict), or null; of two that are equally long, allow wins."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict, r))
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def absolute(target: Column, url: Column) -> Column:
    """A link's target as a full url, resolved against the page's own."""
    host = F.concat(F.lit("http://"), url_part(url, 1))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.startswith("/"), F.concat(host, target))
            .otherwise(F.concat(host, F.regexp_replace(url_part(url, 2), r"[^/]*$", ""), F.when(url_part(url, 2) == "", "/").otherwise(""), target)))


def page_name(url: Column) -> Column:
    """What names a page: host, path and query. Scheme and fragment lead to the same page."""
    return F.when(url.contains("://"), F.concat(url_part(url, 1), *(url_part(url, i) for i in (2, 3))))


def declared_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(src, dst) urls of the canonical links and redirects that pages declare in their HTML."""
    url, html = F.col(url_col), F.col(html_col)
    canonical = F.regexp_extract(html, CANONICAL_TAG, 0)
    href = F.concat(*(F.regexp_extract(canonical, HREF, i) for i in (1, 2, 3)))
    refresh = F.regexp_extract(F.regexp_extract(html, REFRESH_TAG, 0), REFRESH_URL, 1)
    return (pages.select(url.alias("src"), F.explode(F.array(href, refresh)).alias("target")).where("target <> ''")
            .select("src", absolute(F.replace("target", F.lit("&amp;"), F.lit("&")), F.col("src")).alias("dst")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], redirects: DataFrame | None = None, url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    A page's own rule decides. Pages without one follow their aliases: the urls
    that redirects and canonical links connect with them, in any number of
    steps. One allowed alias allows them, else one blocked alias blocks them;
    without either they are allowed. ``redirects`` (src, dst) adds redirects
    seen by a crawler to those declared in the pages. A null url has an empty
    host and path, no aliases and no rule. Every row is returned, repeated ones
    too. ``rules`` is a list that is part of the plan, for up to some hundreds.
    """
    links = declared_links(pages, url_col, html_col)
    if redirects is not None:
        links = links.unionByName(redirects.select("src", "dst"))
    aliases = connected_components(links.select(*(page_name(F.col(c)).alias(c) for c in ("src", "dst"))))
    address = F.concat(F.lit("http://"), F.col("node"))
    own = matched_rule(url_part(address, 1), url_part(address, 2), rules)["verdict"]
    decided = (aliases.groupBy("component").agg(F.min(own).alias("alias_verdict")).where("alias_verdict is not null"))
    decided = stored(aliases.join(decided, "component").select(F.col("node").alias("_page_name"), F.col("alias_verdict").alias("_alias_verdict")),
                     "aliases")
    url = F.col(url_col)
    judged = pages.withColumns({"_page_name": page_name(url), "host": url_part(url, 1), "path": url_part(url, 2)})
    judged = judged.withColumn("_rule", matched_rule(F.col("host"), F.col("path"), rules)).join(decided, "_page_name", "left")
    return (judged.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", "_alias_verdict", F.lit("allow"))})
            .drop("_page_name", "_alias_verdict", "_rule"))
