"""Tests for versioned tables and the jobs that merge incremental batches into them."""

import random
from functools import partial
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from crawlmill.operators.projection_updates import added_weights
from crawlmill.plans import history, pages, pair_table
from crawlmill.sources import clustered, files
from crawlmill.sources.store import Store, Table
from crawlmill.sources.tables import read_tables
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    count_scanned_rows,
    table,
)

TOTALS = Table(
    "totals",
    "key string, n bigint",
    lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
)


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


def test_repeated_merges_trigger_compaction(spark, tmp_path):
    store = Store(spark, tmp_path, fan_in=2)
    assert_rows_equal(store.read(TOTALS), [])
    part_counts = []
    for batch_no in range(5):
        assert store.merge(
            {TOTALS: make_df(spark, TOTALS.schema, [("a", 1)])}, "feed", batch_no
        )
        part_counts.append(store.read_parts(TOTALS).count())
    assert part_counts == [1, 1, 2, 1, 2]
    assert not store.merge(
        {TOTALS: make_df(spark, TOTALS.schema, [("a", 1)])}, "feed", 4
    )
    assert_rows_equal(store.read(TOTALS), [("a", 5)])


def test_reads_have_snapshot_isolation(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace({TOTALS: make_df(spark, TOTALS.schema, [("old", 1)])})
    snapshot = store.read(TOTALS)
    store.replace({TOTALS: make_df(spark, TOTALS.schema, [("new", 2)])})
    assert_rows_equal(snapshot, [("old", 1)])
    assert_rows_equal(store.read(TOTALS), [("new", 2)])


def test_rerun_replaces_page_facts(spark, odd, tmp_path):
    for _ in range(2):
        pages.page_facts(spark, odd, tmp_path)
    assert_matches_sql(
        Store(spark, tmp_path).read(pages.PAGE_FACTS), odd, pages.PAGE_FACTS_SQL
    )


def test_fetch_state_handles_out_of_order_overlapping_and_duplicate_batches(
    spark, tables_dir, tmp_path
):
    urlinfos, refetches = read_tables(spark, tables_dir, "urlinfos", "refetches")
    later_batch = refetches.filter("line_no >= 1000")
    earlier_batch = refetches.filter("line_no < 2000")
    assert history.merge_fetches(later_batch, "refetches", tmp_path, "late")
    assert history.merge_fetches(urlinfos, "urlinfos", tmp_path, "crawl")
    assert history.merge_fetches(earlier_batch, "refetches", tmp_path, "early")
    assert not history.merge_fetches(later_batch, "refetches", tmp_path, "late")
    assert_matches_sql(
        history.fetch_state(spark, tmp_path), tables_dir, history.FETCH_STATE_SQL
    )


def test_pair_table_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    first_rows = [("a", 1), ("a", 2), ("b", 2), ("b", 3)]
    second_rows = [("a", 2), ("a", 3), ("c", 7), ("c", 8)]
    batch = table(spark, "incidence", "group_key item", second_rows)
    pair_table.merge_incidence(
        table(spark, "incidence", "group_key item", first_rows), tmp_path, "1"
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(files, "move", stop)
        pair_table.merge_incidence(batch, tmp_path, "2")
    assert_rows_equal(
        pair_table.stored_pairs(spark, tmp_path), brute_force.item_pairs(first_rows, 1)
    )

    updated_pairs = pair_table.merge_and_compare(batch, tmp_path, "2")
    assert_rows_equal(
        updated_pairs, [(1, 2, 1, 2), (1, 3, 0, 1), (2, 3, 1, 3), (7, 8, 0, 1)]
    )
    assert_rows_equal(pair_table.merge_and_compare(batch, tmp_path, "2"), [])
    assert_rows_equal(
        pair_table.stored_pairs(spark, tmp_path),
        brute_force.item_pairs(first_rows + second_rows, 1),
    )


def test_pair_table_stays_exact_with_tiled_keys_and_compacted_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        pair_table, "added_weights", partial(added_weights, block_size=4)
    )
    rng = random.Random(8)
    keys = ["a"] * 200 + ["b"] * 120 + [f"small{n // 5}" for n in range(300)]
    rows = [(key, rng.randrange(150)) for key in rng.sample(keys, len(keys))]
    for start, end in pairwise([0, 60, 300, 618, 620]):
        batch = table(spark, "incidence", "group_key item", rows[start:end])
        updated_pairs = pair_table.merge_and_compare(
            batch, tmp_path, str(start), fan_in=3
        )
        old_weights, new_weights = brute_force.pair_weights(
            rows[:start]
        ), brute_force.pair_weights(rows[:end])
        assert_rows_equal(
            updated_pairs,
            [
                (*pair, old_weights[pair], new_weights[pair])
                for pair in new_weights - old_weights
            ],
        )
    for min_support in (1, 2):
        stored_pairs = pair_table.stored_pairs(spark, tmp_path, min_support)
        assert_rows_equal(stored_pairs, brute_force.item_pairs(rows, min_support))


@pytest.mark.parametrize("n_items", [2890, 2900])
def test_all_hot_key_pairs_are_materialized_with_exact_weights(
    spark, tmp_path, n_items
):
    hot_key_df = spark.range(n_items).selectExpr("'hot' AS group_key", "id AS item")
    small_key_df = table(spark, "incidence", "group_key item", [("a", 1), ("a", 2)])
    updated_pairs = pair_table.merge_and_compare(
        hot_key_df.union(small_key_df), tmp_path, "first"
    )
    expected = [(1, n_items * (n_items - 1) // 2 - 1), (2, 1)]
    assert_rows_equal(updated_pairs.groupBy("new_weight").count(), expected)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/data/*/pairs").groupBy("weight").count(),
        expected,
    )


def test_lookup_is_pruned_to_batch_keys_for_any_batch_size(spark, monkeypatch):
    monkeypatch.setattr(clustered, "MAX_BROADCAST_SLOTS", 1000)
    lookup = clustered.LookupTable(
        spark.range(150_000).selectExpr("id", "-id AS value"), "id"
    )
    for n_keys in (0, 3, 200, 201, 1001):
        batch = spark.range(n_keys).selectExpr("int(7 * id) AS id")
        assert_rows_equal(
            lookup.covering(batch), [(7 * n, -7 * n) for n in range(n_keys)]
        )
    assert count_scanned_rows(lookup.covering(spark.range(3))) < 15_000
