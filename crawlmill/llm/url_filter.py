"""URL filtering with allow and block rules, where blocks propagate to a page's aliases.

Alias groups are the connected components of the graph of redirects and canonical links. A URL that
matches a rule gets that rule's verdict, so an explicit allow overrides an inherited block. Any other
URL is blocked if a rule blocks one of its aliases, crawled or not, and is allowed otherwise.
"""

import re
import string
from collections.abc import Iterator
from contextlib import suppress
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.urls import CANONICAL, REDIRECT
from crawlmill.graph.adjacency import with_endpoint_values
from crawlmill.graph.components import connected_components
from crawlmill.operators.pages import select_pages as crawled_pages
from crawlmill.relational import skew_aware_join
from crawlmill.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Group 2 captures tags that may declare an alias. Comments and scripts are matched only to skip them.
_ALIAS_TAGS = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|textarea)\b.*?(?:</\1|\z)"
    r"|(<(?:base\s|(?:link|meta)\s(?=[^<>]*?(?:canonical|refresh)))[^<>]*+>)"
)
_REFRESH = re.compile(
    r"""\s*[0-9.]+[\s;,]+(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def extract_html_aliases(pages: DataFrame) -> DataFrame:
    """Extract ``(src, dst)`` edges for canonical links and meta refreshes from ``(url, html)`` rows.

    Relative targets are resolved. Pages missing url or html and malformed targets are skipped.
    """
    tags = F.array_join(F.regexp_extract_all("html", F.lit(_ALIAS_TAGS), 2), "")
    return pages.select("url", tags.alias("tags")).mapInArrow(
        _resolve_aliases, "src string, dst string"
    )


def extract_crawl_aliases(urlids: DataFrame, links: DataFrame) -> DataFrame:
    """Extract ``(src, dst)`` edges for redirects and canonical links from the crawl tables."""
    urls = crawled_pages(
        urlids, F.concat("protocol", F.lit("://"), "host", "path").alias("url")
    )
    edges = links.filter(F.col("link_type").isin(REDIRECT, CANONICAL))
    edges = edges.selectExpr("src_id AS src", "dst_id AS dst", "external_url")
    url_edges = with_endpoint_values(edges, urls, "left")
    return url_edges.selectExpr(
        "src_value AS src", "coalesce(external_url, dst_value) AS dst"
    ).dropna()


def filter_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, blocked_alias)`` per ``(page_id, url)`` row.

    ``rules`` has ``(action, host, path)``. A rule matches by path prefix on its host and all
    subdomains. The longest match takes precedence, with ties resolved to allow. Rules containing a
    null are ignored. ``aliases`` has ``(src, dst)`` URLs from `extract_html_aliases`,
    `extract_crawl_aliases` or both. Edge direction, self-loops, duplicate edges, URL fragments and
    host case are ignored. ``blocked_alias`` is the URL from which a page with no matching rule
    inherits its block.

    A URL that is null or lacks ``://`` has an empty host and path, no rule and no aliases. Duplicate
    page rows are preserved. Other columns are ignored, and empty ``pages`` returns no rows.
    """
    pages = pages.select("page_id", _normalize_url(F.col("url")).alias("node"))
    endpoints = [_normalize_url(F.col(name)).alias(name) for name in ("src", "dst")]
    edges = materialize(aliases.select(*endpoints).filter("src != dst").distinct())
    alias_nodes = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    rule_matches = materialize(
        _find_best_matching_rules(pages.select("node").union(alias_nodes), rules)
    )

    components = connected_components(alias_nodes.distinct(), edges).select(
        "node", "group_id"
    )
    blocked_groups = (
        components.join(rule_matches.filter(F.col("action") == BLOCK), "node")
        .groupBy("group_id")
        .agg(F.min("node").alias("blocked_alias"))
    )
    inherited = skew_aware_join(components, blocked_groups, "group_id").join(
        rule_matches, "node", "left_anti"
    )
    verdicts = rule_matches.unionByName(
        inherited.select("node", F.lit(BLOCK).alias("action"), "blocked_alias"),
        allowMissingColumns=True,
    )
    return skew_aware_join(pages, verdicts, "node", "left").select(
        "page_id",
        *_host_and_path(F.col("node")),
        "rule",
        F.coalesce("action", F.lit(ALLOW)).alias("verdict"),
        "blocked_alias",
    )


def _normalize_url(url: Column) -> Column:
    """Strip the fragment and lower-case A-Z before the path. Return null if ``://`` is missing."""
    origin, rest = (
        F.regexp_extract(url, r"(?s)\A(.*?://[^/?#]*)([^#]*)", group)
        for group in (1, 2)
    )
    lower_origin = F.translate(origin, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(url.contains("://"), F.concat(lower_origin, rest))


def _host_and_path(url: Column) -> list[Column]:
    return [
        F.regexp_extract(
            F.ifnull(url, F.lit("")), r"://([^/?#]*)([^?#]*)", group
        ).alias(name)
        for group, name in enumerate(("host", "path"), 1)
    ]


def _find_best_matching_rules(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``(node, rule, action)`` for each matching URL by joining on host suffixes."""
    rules = rules.select(
        "action",
        F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias(
            "suffix"
        ),
        F.col("path").alias("prefix"),
    ).dropna()
    max_labels, unknown_action = rules.agg(
        F.max(F.size(F.split("suffix", r"\."))),
        F.max(F.when(~F.col("action").isin(ALLOW, BLOCK), F.col("action"))),
    ).first()
    if unknown_action is not None:
        raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {unknown_action!r}")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.lit(max_labels or 1)),
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    node_suffixes = nodes.select("node", *_host_and_path(F.col("node"))).select(
        "node", "path", F.explode(F.array_distinct(suffixes)).alias("suffix")
    )
    rule = F.concat("suffix", "prefix")
    precedence = F.struct(
        F.length(rule), F.col("action") == ALLOW, rule.alias("rule"), "action"
    )
    return (
        skew_aware_join(node_suffixes, rules, "suffix")
        .filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("node")
        .agg(F.max(precedence).alias("winner"))
        .select("node", "winner.rule", "winner.action")
    )


class _AliasTagParser(HTMLParser):
    """Collects a page's base URL and its canonical link and meta refresh targets."""

    def __init__(self, tags: str):
        super().__init__()
        self.base, self.targets = "", []
        self.feed(tags)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        values = {name: (value or "").strip() for name, value in reversed(attrs)}
        if tag == "base":
            self.base = self.base or values.get("href", "")
        elif tag == "link" and "canonical" in values.get("rel", "").lower().split():
            self.targets.append(values.get("href", ""))
        elif tag == "meta" and values.get("http-equiv", "").lower() == "refresh":
            redirect = _REFRESH.match(values.get("content", ""))
            self.targets.append(redirect[1].strip() if redirect else "")


def _resolve_aliases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"src": pa.string(), "dst": pa.string()})
    for batch in batches:
        edges = []
        for url, tags in zip(batch["url"].to_pylist(), batch["tags"].to_pylist()):
            if url and tags:
                parser = _AliasTagParser(tags)
                for target in filter(None, parser.targets):
                    with suppress(ValueError):
                        edges.append(
                            {
                                "src": url,
                                "dst": urljoin(urljoin(url, parser.base), target),
                            }
                        )
        yield pa.RecordBatch.from_pylist(edges, schema)
