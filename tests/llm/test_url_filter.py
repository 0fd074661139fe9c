"""Test rule matching against a linear scan, and block propagation to aliases. URLs are synthetic."""

import re
from itertools import pairwise

import pytest

from crawlmill.llm.queries import URL_RULES, url_verdicts
from crawlmill.llm.url_filter import (
    extract_crawl_aliases,
    extract_html_aliases,
    filter_urls,
)
from tests import support
from tests.llm.corpus import make_pages_df, read_stored_rows
from tests.support import assert_rows_equal, make_df

RULES = "action string, host string, path string"
ALIASES = "src string, dst string"


def reference_filter_result(page_id, url):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (suffix + prefix, action)
        for action, suffix, prefix in URL_RULES
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    longest_match = max(
        matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
    )
    return page_id, host, path, *longest_match, None


def test_sample_verdicts_match_reference(spark, sample):
    expected = [
        reference_filter_result(*row)
        for row in read_stored_rows(sample, "pages", "page_id", "url")
    ]
    assert_rows_equal(url_verdicts(spark, sample), expected)


def test_edge_case_url_verdicts_match_reference(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://COM/de/",
        "http://a.com/DE/",
        "http://a.org",
    ]
    urls += [
        "http://É.Example.ORG/en/12?x#y",
        "http://badexample.org/es/",
        "http://a.org:80/",
    ]
    urls += [
        "http://a.com?/de/",
        "http://a.com#/de/",
        "a#b://c.org/\n://d",
        "http://a.com/fr/#x",
    ]
    urls += ["http://" + "a." * 20_000 + "example.org/es/" + "x" * 50_000]
    rows = [*enumerate(urls), (7, urls[7]), (None, urls[4])]
    pages = make_pages_df(spark, [(*row, None) for row in rows])
    verdicts = filter_urls(
        pages, make_df(spark, RULES, URL_RULES), extract_html_aliases(pages)
    )
    assert_rows_equal(verdicts, [reference_filter_result(*row) for row in rows])


def test_extracts_html_aliases_from_canonical_links_and_meta_refresh(spark):
    html_snippets = [
        "<LINK href='/a?x=1&amp;y' REL=\"alternate Canonical\">",
        '<base href="http://b.test/dir/"><meta content="0; URL=\'new\'" http-equiv=Refresh>',
        "<!-- <link rel=canonical href=/no> --><script>'<link rel=canonical href=/no>'</script>",
        "<link rel=stylesheet href=canonical.css><meta http-equiv=refresh content=30>",
        "<link rel=canonical><link rel=canonical href='http://[broken'>"
        + "<link " * 50_000,
    ]
    pages = make_pages_df(
        spark, [(n, f"http://a.test/{n}", html) for n, html in enumerate(html_snippets)]
    )
    targets = ["http://a.test/a?x=1&y", "http://b.test/dir/new"]
    assert_rows_equal(
        extract_html_aliases(pages),
        zip(["http://a.test/0", "http://a.test/1"], targets),
    )


def test_extracts_crawl_aliases_from_redirects_and_canonical_links(spark):
    urls = [(1, "http", "a.test", "/old"), (2, "https", "a.test", "/new")]
    links = [
        ("redirect", 1, 2, None),
        ("canonical", 2, -1, "http://b.test/"),
        ("a", 2, 1, None),
    ]
    actual = extract_crawl_aliases(
        support.table(spark, "urlids", "url_id protocol host path", urls),
        support.table(spark, "links", "link_type src_id dst_id external_url", links),
    )
    assert_rows_equal(
        actual, pairwise(["http://a.test/old", "https://a.test/new", "http://b.test/"])
    )


def test_verdicts_follow_redirects_when_crawl_tables_exist(spark, tmp_path):
    rows = [(1, "http://a.test/old", None), (2, "http://a.test/other", None)]
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    assert_rows_equal(url_verdicts(spark, tmp_path).select("verdict"), [("allow",)] * 2)

    urls = [(1, "http", "a.test", "/old"), (2, "http", "example.org", "/es/new")]
    urlids = support.table(spark, "urlids", "url_id protocol host path", urls)
    links = support.table(
        spark, "links", "link_type src_id dst_id", [("redirect", 1, 2)]
    )
    urlids.write.parquet(str(tmp_path / "urlids.parquet"))
    links.write.parquet(str(tmp_path / "links.parquet"))
    assert_rows_equal(
        url_verdicts(spark, tmp_path).select("page_id", "verdict", "blocked_alias"),
        [(1, "block", "http://example.org/es/new"), (2, "allow", None)],
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    rules = [
        ("block", "bad.test", "/"),
        ("allow", "bad.test", "/ok"),
        ("block", None, "/"),
    ]
    rules += [("block", "tie.test", "/"), ("allow", "TIE.test", "/")]
    alias_chain = [f"http://hop.test/{n}" for n in range(20)]
    uncrawled_url = "http://www.bad.test/x"
    edges = [
        *pairwise([*alias_chain, uncrawled_url + "#top"]),
        (alias_chain[9], alias_chain[0]),
        (alias_chain[0], alias_chain[0]),
    ]
    edges += [
        ("http://bad.test/ok", alias_chain[3]),
        ("http://tie.test/", "http://free.test/"),
    ]
    edges += [
        (None, uncrawled_url),
        ("no url", uncrawled_url),
        ("no url", "http://free.test/"),
    ]
    blocked = [*alias_chain, "HTTP://HOP.test/0#part"]
    allowed = [
        "http://bad.test/ok",
        "http://tie.test/",
        "http://free.test/",
        None,
        "no url",
    ]
    pages = make_pages_df(
        spark, [(n, url, None) for n, url in enumerate(blocked + allowed)]
    )
    verdicts = filter_urls(
        pages, make_df(spark, RULES, rules), make_df(spark, ALIASES, edges)
    )
    expected = [("block", uncrawled_url)] * len(blocked) + [("allow", None)] * len(
        allowed
    )
    assert_rows_equal(
        verdicts.select("page_id", "verdict", "blocked_alias"),
        [(page_id, *verdict) for page_id, verdict in enumerate(expected)],
    )


def test_handles_empty_tables_and_rejects_invalid_action(spark):
    empty_pages = make_pages_df(spark, [])
    empty_aliases = make_df(spark, ALIASES, [])
    assert_rows_equal(
        filter_urls(
            empty_pages, make_df(spark, RULES, []), extract_html_aliases(empty_pages)
        ),
        [],
    )
    with pytest.raises(ValueError, match="not 'deny'"):
        filter_urls(
            empty_pages, make_df(spark, RULES, [("deny", "a.test", "/")]), empty_aliases
        )
