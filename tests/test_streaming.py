"""Tests for streaming jobs with out-of-order input, restarts and batch replays."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from crawlmill.plans.links import DIR_OUTBOUND_LINKS_SQL
from crawlmill.plans.pair_table import PAIRS
from crawlmill.plans.sql_terms import SITE_PAGES_CTE
from crawlmill.sources import files
from crawlmill.sources.store import Store
from crawlmill.sources.tables import SCHEMAS, read_table
from crawlmill.streaming import error_bursts, fetches, item_pairs, links
from crawlmill.streaming.runner import STATE_SETTINGS, read_feed
from tests import brute_force
from tests.odd_crawl import generate_edge_case_crawl
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    count_scanned_rows,
    sql_rows,
    table,
    write_parquet,
)

CRAWL = generate_edge_case_crawl()


class Feed:
    def __init__(self, spark, tmp_path, name):
        self.name, self.folder = name, tmp_path / name
        self.folder.mkdir()
        self.stream = read_feed(spark, name, self.folder, files_per_batch=1)

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        write_parquet(self.folder / f"{file_index}.parquet", SCHEMAS[self.name], rows)


def run_with_restart(spark, tmp_path, start_query, table_names, *static_dfs):
    """Stream a third of each shuffled table, then restart the query and stream the rest."""
    feeds = [Feed(spark, tmp_path, name) for name in table_names]
    for parts in ([0], [1, 2]):
        for feed in feeds:
            rows = random.Random(5).sample(CRAWL[feed.name], len(CRAWL[feed.name]))
            for part in parts:
                feed.deliver(rows[part::3])
        start_query(
            *[feed.stream for feed in feeds], *static_dfs, tmp_path / "out"
        ).awaitTermination()
    return tmp_path / "out"


def make_refetch_row(url_id, crawl_mark, http_code="503"):
    return (0, url_id, 0, crawl_mark, http_code, 0, 1, 1, 0, datetime(2000, 1, 1))


def track_keyed_reads(monkeypatch):
    """Patch `Store.read_keys` and return a list that records each call's scanned row count."""
    scan_counts = []
    original_read_keys = Store.read_keys

    def tracked_read_keys(*args):
        df = original_read_keys(*args)
        scan_counts.append(count_scanned_rows(df))
        return df

    monkeypatch.setattr(Store, "read_keys", tracked_read_keys)
    return scan_counts


def test_fetches_are_deduplicated_across_restart(spark, tmp_path):
    output_dir = run_with_restart(
        spark, tmp_path, fetches.start_fetch_dedup, ["refetches"]
    )
    assert_rows_equal(
        fetches.distinct_fetches(spark, output_dir),
        {row[1:-1] for row in CRAWL["refetches"]},
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_hourly_counts_include_late_rows(spark, tmp_path):
    output_dir = run_with_restart(
        spark, tmp_path, fetches.start_hourly_fetch_counts, ["refetches"]
    )
    flags = defaultdict(list)
    for _, _, _, crawl_mark, http_code, _, delay_a, delay_b, _, delivered_at in CRAWL[
        "refetches"
    ]:
        delay = int((delay_a + delay_b) / 2)
        has_event_time = crawl_mark is not None
        is_late = has_event_time and delivered_at > datetime(2000, 1, 1) + timedelta(
            minutes=crawl_mark + 60
        )
        hour = crawl_mark // 60 * 60 if has_event_time else -1
        flags[hour, http_code].append(
            (1, delay >= 1000, 500 < delay < 1000, delay <= 500, is_late)
        )
    expected = [(*key, *map(sum, zip(*rows))) for key, rows in flags.items()]
    assert_rows_equal(fetches.hourly_fetch_counts(spark, output_dir), expected)


def test_dir_latency_averages_rows_not_batch_means(spark, odd, tmp_path):
    urlids = read_table(spark, odd, "urlids")
    output_dir = run_with_restart(
        spark, tmp_path, fetches.start_dir_latency, ["refetches"], urlids
    )
    dir_by_url_id = dict(
        sql_rows(odd, f"WITH {SITE_PAGES_CTE} SELECT url_id, first_dir FROM site_pages")
    )
    delays = defaultdict(list)
    for _, url_id, _, _, _, _, delay_a, delay_b, _, _ in CRAWL["refetches"]:
        delays[dir_by_url_id.get(url_id, "unknown")].append(
            int((delay_a + delay_b) / 2)
        )
    expected = [
        (name, len(ms), int(sum(ms) / len(ms)), max(ms)) for name, ms in delays.items()
    ]
    assert_rows_equal(fetches.dir_latency(spark, output_dir), expected)


def test_dir_outbound_links_match_batch_report(spark, odd, tmp_path):
    urlids = read_table(spark, odd, "urlids")
    output_dir = run_with_restart(
        spark, tmp_path, links.start_dir_outbound_links, ["links"], urlids
    )
    assert_matches_sql(
        links.dir_outbound_links(spark, output_dir), odd, DIR_OUTBOUND_LINKS_SQL
    )


def test_broken_link_alerts_once_regardless_of_arrival_order(spark, tmp_path):
    output_dir = run_with_restart(
        spark, tmp_path, links.start_broken_links, ["links", "urlinfos"]
    )
    expected = {
        (src_id, dst_id, http_code)
        for _, _, src_id, dst_id, _ in CRAWL["links"]
        for _, url_id, _, _, http_code, *_ in CRAWL["urlinfos"]
        if src_id != dst_id == url_id and http_code in ("404", "500", "503", "599")
    }
    assert_rows_equal(links.broken_links(spark, output_dir), expected)


def test_items_with_same_key_are_paired_across_batches(spark, tmp_path):
    output_dir = run_with_restart(
        spark, tmp_path, item_pairs.start_item_pairs, ["incidence"]
    )
    assert_rows_equal(
        item_pairs.item_pairs(spark, output_dir),
        brute_force.item_pairs(CRAWL["incidence"], 2),
    )


def test_small_batch_avoids_full_history_scan(spark, tmp_path, monkeypatch):
    def make_link_row(src_id, dst_id):
        return ("a", 1, src_id, dst_id, None)

    feeds = [Feed(spark, tmp_path, name) for name in ("links", "urlinfos")]
    for batch_index in range(12):
        feeds[0].deliver(
            [make_link_row(-n - 1, n // 2) for n in range(batch_index, 240_000, 12)]
        )
        feeds[1].deliver([make_refetch_row(batch_index, 0)[:-1]])
    links.start_broken_links(
        *[feed.stream for feed in feeds], tmp_path / "out"
    ).awaitTermination()

    scan_counts = track_keyed_reads(monkeypatch)
    feeds[0].deliver([make_link_row(-1, 0), make_link_row(77, 0)])
    feeds[1].deliver([make_refetch_row(50_000, 0)[:-1]])
    links.start_broken_links(
        *[feed.stream for feed in feeds], tmp_path / "out"
    ).awaitTermination()
    expected = [(-n - 1, n // 2, "503") for n in (*range(24), 100_000, 100_001)]
    assert_rows_equal(
        links.broken_links(spark, tmp_path / "out"), [*expected, (77, 0, "503")]
    )
    assert 0 < sum(scan_counts) < 240_000 / 20


def test_pair_stream_omits_low_weight_pairs_and_reads_only_affected_keys(
    spark, tmp_path, monkeypatch
):
    feed = Feed(spark, tmp_path, "incidence")
    output_dir = tmp_path / "out"
    feed.deliver(
        [("a", 1), ("a", 99_999), ("b", -1), *(("hot", n) for n in range(50_000))]
    )
    feed.deliver([("b", -2), *(("hot", n) for n in range(50_000, 100_000))])
    item_pairs.start_item_pairs(feed.stream, output_dir).awaitTermination()

    scan_counts = track_keyed_reads(monkeypatch)
    feed.deliver([("c", -1), ("c", -2)])
    item_pairs.start_item_pairs(feed.stream, output_dir).awaitTermination()
    assert_rows_equal(
        Store(spark, output_dir).read_parts(PAIRS), [(1, 99_999, 2), (-2, -1, 2)]
    )
    assert 0 < sum(scan_counts) < 100_000 / 10


def test_batch_with_popular_items_avoids_scanning_all_their_keys(
    spark, tmp_path, monkeypatch
):
    feed = Feed(spark, tmp_path, "incidence")
    output_dir = tmp_path / "out"
    history = [
        (f"key {n}", item) for n in range(60_000) for item in (1, 2, 10 + n // 2)
    ]
    feed.deliver(history)
    item_pairs.start_item_pairs(feed.stream, output_dir).awaitTermination()

    scan_counts = track_keyed_reads(monkeypatch)
    new_rows = [("new", 1), ("new", 2), ("new", 10), ("key 7", 1)]
    feed.deliver(new_rows)
    item_pairs.start_item_pairs(feed.stream, output_dir).awaitTermination()
    assert_rows_equal(
        item_pairs.item_pairs(spark, output_dir),
        brute_force.item_pairs(history + new_rows, 2),
    )
    assert 0 < sum(scan_counts) < len(history) / 20


def test_hub_promotion_in_any_batch_preserves_pair_weights(spark, tmp_path):
    feed = Feed(spark, tmp_path, "incidence")
    output_dir = tmp_path / "out"
    rng, rows, hub_counts = random.Random(5), [], []
    for n_rows, max_hubs in ((60, 2), (80, 5), (120, 12), (3, 4)):
        batch = [
            (f"key {rng.randrange(40)}", int(rng.gauss(0, 6))) for _ in range(n_rows)
        ]
        feed.deliver(batch)
        rows += batch
        query = item_pairs.start_item_pairs(
            feed.stream, output_dir, hub_keys=4, max_hubs=max_hubs
        )
        query.awaitTermination()
        assert_rows_equal(
            item_pairs.item_pairs(spark, output_dir), brute_force.item_pairs(rows, 2)
        )
        hub_counts.append(Store(spark, output_dir).read(item_pairs.HUBS).count())
    assert hub_counts == [2, 5, 12, 12]


def test_late_error_merges_adjacent_bursts(spark, tmp_path):
    pages = [(1, "A.test", "/"), (2, "a.test", "/x"), (3, None, "/y")]
    urlids = table(spark, "urlids", "url_id host path", pages)
    feed = Feed(spark, tmp_path, "refetches")
    output_dir = tmp_path / "out"

    def run_batch(rows):
        feed.deliver(rows)
        error_bursts.start_host_error_bursts(
            feed.stream, urlids, output_dir
        ).awaitTermination()
        return error_bursts.host_error_bursts(spark, output_dir)

    ignored_rows = [
        make_refetch_row(1, None),
        make_refetch_row(9, 90),
        make_refetch_row(1, 90, "404"),
        make_refetch_row(1, 90, "0500"),
    ]
    initial_errors = [
        make_refetch_row(1, crawl_mark)
        for crawl_mark in (0, 30, 60, 120, 121, 150, 181)
    ]
    assert_rows_equal(
        run_batch(
            [
                *initial_errors,
                make_refetch_row(3, 5),
                make_refetch_row(3, 6),
                *ignored_rows,
            ]
        ),
        [("a.test", 0, 60, 3, 1), ("a.test", 120, 150, 3, 1)],
    )
    assert_rows_equal(
        run_batch([make_refetch_row(2, 90), make_refetch_row(3, 5, "500")]),
        [("a.test", 0, 150, 7, 2)],
    )
    assert_rows_equal(
        run_batch([make_refetch_row(3, -25), make_refetch_row(1, 30)]),
        [("a.test", 0, 150, 7, 2), ("", -25, 6, 3, 1)],
    )


@pytest.mark.parametrize("committed", [False, True])
def test_batch_replay_is_idempotent_after_crash_before_or_after_commit(
    spark, tmp_path, monkeypatch, committed
):
    feed = Feed(spark, tmp_path, "refetches")
    original_move = files.move
    feed.deliver([make_refetch_row(1, 0)])

    def failing_move(*args):
        if committed:
            original_move(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(files, "move", failing_move)
        fetches.start_hourly_fetch_counts(
            feed.stream, tmp_path / "out"
        ).awaitTermination()
    fetches.start_hourly_fetch_counts(feed.stream, tmp_path / "out").awaitTermination()
    assert_rows_equal(
        fetches.hourly_fetch_counts(spark, tmp_path / "out"),
        [(0, "503", 1, 0, 0, 1, 0)],
    )
