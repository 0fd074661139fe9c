"""Check sitemaps, redirects, the recrawl schedule and the term index against plain Python."""

import math
import re
from collections import Counter, defaultdict
from itertools import pairwise
from os.path import commonprefix
from urllib.parse import quote
from xml.etree import ElementTree

import regex

from crawlmill.cli import main
from crawlmill.plans import publishing
from crawlmill.plans.sql_terms import FETCHES_CTE
from tests.support import assert_rows_equal, collect_rows, settings, sql_rows
from tests.test_scaling import LARGE_SCALE_SETTINGS


def read_fetched_pages(tables_dir):
    """Return ``(url_id, protocol, host, path, http_code)`` tuples ordered by ``url_id``."""
    rows = sql_rows(
        tables_dir,
        f"""WITH {FETCHES_CTE}
        SELECT url_id, protocol, coalesce(host, ''), path, http_code
        FROM urlids u LEFT JOIN fetches USING (url_id) WHERE url_id IS NOT NULL AND path LIKE '/%'
        QUALIFY u.line_no = max(u.line_no) OVER (PARTITION BY url_id) ORDER BY url_id""",
    )
    return [
        (url_id, protocol, host.lower(), *rest)
        for url_id, protocol, host, *rest in rows
    ]


def read_sitemap_locs(path, root_tag):
    root = ElementTree.parse(path).getroot()
    prefix = f"{{{publishing.SITEMAP_NAMESPACE}}}"
    assert root.tag == prefix + root_tag
    return [loc.text for loc in root.iter(f"{prefix}loc")]


def test_sitemaps_contain_all_eligible_urls_and_are_listed_in_indexes(
    spark, tables_dir, tmp_path
):
    is_alias = "link_type = 'redirect' OR link_type = 'canonical' AND src_id <> dst_id"
    alias_ids = {
        row[0]
        for row in sql_rows(tables_dir, f"SELECT src_id FROM links WHERE {is_alias}")
    }
    expected = {}
    for url_id, protocol, host, path, code in read_fetched_pages(tables_dir):
        loc = quote(
            f"{protocol}://{host}{path.partition('#')[0]}", safe="-._~:/?@!$&'()*+,;=%"
        )
        is_eligible = (
            protocol in ("http", "https") and host and code == "200" and len(loc) < 2048
        )
        if is_eligible and url_id not in alias_ids:
            expected.setdefault((f"{protocol}://{host}", loc), url_id)
    urls_per_file = len(expected) // 7 + 1
    result = publishing.sitemap_export(spark, tables_dir, tmp_path, urls_per_file)
    assert_rows_equal(
        result.drop("file_no"), [(*key, url_id) for key, url_id in expected.items()]
    )

    locs_by_file = defaultdict(list)
    for site, loc, _, file_no in sorted(collect_rows(result)):
        locs_by_file[site, file_no].append(loc)
    url_counts = Counter(site for site, _ in expected)
    assert set(locs_by_file) == {
        (s, n // urls_per_file + 1) for s in url_counts for n in range(url_counts[s])
    }
    assert max(map(len, locs_by_file.values())) <= urls_per_file
    indexed_locs = [
        read_sitemap_locs(
            tmp_path.joinpath("sitemaps", index.parent.name, *loc.split("/")[3:]),
            "urlset",
        )
        for index in tmp_path.glob("indexes/*/*.xml")
        for loc in read_sitemap_locs(index, "sitemapindex")
    ]
    assert sorted(indexed_locs) == sorted(locs_by_file.values())
    assert len(list(tmp_path.glob("indexes/*/*.xml"))) == len(url_counts)


def test_gone_pages_redirect_to_live_page_with_longest_common_prefix(
    spark, tables_dir, tmp_path
):
    pages = [
        (
            url_id,
            host,
            path,
            code,
            re.findall("[^/]+", re.split("[?#]", path)[0].lower()),
        )
        for url_id, _, host, path, code in read_fetched_pages(tables_dir)
    ]
    expected = []
    for *gone_page, _, gone_segments in (
        page for page in pages if page[3] in ("404", "410")
    ):
        candidates = [
            (-len(commonprefix([gone_segments, segments])), len(segments), url_id, path)
            for url_id, host, path, code, segments in pages
            if code == "200"
            and host == gone_page[1]
            and gone_segments[:1] == segments[:1] != []
        ]
        target = (
            (*min(candidates)[2:], -min(candidates)[0])
            if candidates
            else (None, None, None)
        )
        expected.append((*gone_page, *target))
    assert_rows_equal(
        publishing.gone_page_redirects(spark, tables_dir, tmp_path), expected
    )
    redirects = [
        (host, path, target) for _, host, path, _, target, _ in expected if target
    ]
    assert_rows_equal(publishing.stored_redirect_map(spark, tmp_path), redirects)


def test_recrawl_schedule_keeps_one_queue_per_host_across_range_partitions(
    spark, tables_dir, tmp_path
):
    fetches = defaultdict(dict)
    for name in ("urlinfos", "refetches"):
        query = f"SELECT url_id, crawl_mark, http_code FROM {name} WHERE crawl_mark IS NOT NULL"
        for url_id, mark, code in sql_rows(tables_dir, f"{query} ORDER BY line_no"):
            fetches[url_id][mark] = code
    now = max(max(marks) for marks in fetches.values())
    queue = []
    for url_id, protocol, host, _, _ in read_fetched_pages(tables_dir):
        marks = sorted(fetches[url_id])
        n_changes = sum(
            fetches[url_id][a] != fetches[url_id][b] for a, b in pairwise(marks)
        )
        due = (
            marks[-1] + (marks[-1] - marks[0] + 1440) // (n_changes + 1)
            if marks
            else None
        )
        if protocol in ("http", "https"):
            queue.append((due if marks else -math.inf, url_id, host, n_changes, due))
    expected, last_slot = [], {}
    for sort_key, url_id, host, *rest in sorted(queue):
        last_slot[host] = max(last_slot.get(host, -1) + 1, 60 * (sort_key - now))
        expected.append((url_id, host, *rest, last_slot[host]))
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert_rows_equal(
            publishing.recrawl_schedule(spark, tables_dir, tmp_path), expected
        )


def test_term_index_and_search_match_bm25_scores(spark, tables_dir, tmp_path, capsys):
    tags_sql = "SELECT DISTINCT url_id, tag_type, text FROM page_tags WHERE tag_type BETWEEN 1 AND 4"
    term_freqs = Counter(
        (term, url_id)
        for url_id, _, text in sql_rows(
            tables_dir, f"{tags_sql} AND url_id IS NOT NULL"
        )
        for term in regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    )
    doc_freqs = Counter(term for term, _ in term_freqs)
    doc_lengths = Counter(url_id for _, url_id in term_freqs.elements())
    avg_doc_length = doc_lengths.total() / len(doc_lengths)
    expected = []
    for (term, url_id), tf in term_freqs.items():
        idf = math.log(
            1 + (len(doc_lengths) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        score = (
            idf
            * 2.2
            * tf
            / (tf + 1.2 * (0.25 + 0.75 * doc_lengths[url_id] / avg_doc_length))
        )
        expected.append((term, url_id, tf, doc_freqs[term], score))
    assert_rows_equal(publishing.page_term_index(spark, tables_dir, tmp_path), expected)

    query_terms = [term for term, _ in doc_freqs.most_common(3)]
    page_scores = Counter()
    for term, url_id, *_, score in expected:
        page_scores[url_id] += score * (term in query_terms)
    main(
        ["search", str(tmp_path), *query_terms, query_terms[0].upper(), "--limit", "2"]
    )
    output_rows = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [score for _, score in output_rows] == [
        f"{total:.3f}" for _, total in page_scores.most_common(2)
    ]
    assert all(
        score == f"{page_scores[int(url_id)]:.3f}" for url_id, score in output_rows
    )
