"""Test no-random-access (NRA) top-k aggregation against SQL and brute force."""

import math
from pathlib import Path

import duckdb
import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from crawlmill.llm import top_k
from crawlmill.llm.queries import BEST_SCORING_EMBEDDINGS_SQL, best_scoring_embeddings
from tests.llm.corpus import make_embeddings_df
from tests.support import assert_rows_equal


def search_until_converged(vectors, n_queries, k):
    ids = np.arange(len(vectors))
    sorted_lists = {"ids": ids, **top_k.sort_lists(vectors, 1)}
    return list(
        top_k.scan_with_early_stopping(
            sorted_lists, ids[:n_queries], vectors[:n_queries], k
        )
    )


def test_sample_matches_reference_sql(spark, sample):
    table = duckdb.read_parquet(str(Path(sample, "embeddings.parquet")))
    expected = table.query("embeddings", BEST_SCORING_EMBEDDINGS_SQL).fetchall()
    result_df = best_scoring_embeddings(spark, sample)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_rows_equal(result_df, expected)


@settings(deadline=None, database=None)
@given(
    arrays(
        int,
        array_shapes(min_dims=2, max_dims=2, max_side=25),
        elements=st.integers(-3, 3),
    ),
    st.integers(1, 6),
    st.sampled_from([1, 2**24, 2**40]),
)
def test_sorted_list_scan_finds_exact_top_k_at_any_magnitude(vectors, k, scale):
    results = search_until_converged(vectors * float(scale), len(vectors), k)
    assert sorted(query_id for query_id, _, _ in results) == list(range(len(vectors)))
    for query_id, top_ids, _ in results:
        ranking = np.argsort(-vectors @ vectors[query_id], kind="stable")
        assert set(top_ids) == set(ranking[ranking != query_id][:k])


def test_scan_stops_early_on_skewed_scores():
    vectors = np.random.default_rng(3).integers(1, 10, (4000, 4)).astype(float)
    vectors[100:110] *= 1000
    assert max(depth for _, _, depth in search_until_converged(vectors, 20, 10)) < 200


def test_edge_case_rows_and_ties_across_multiple_blocks(spark):
    invalid_vectors = [None, [], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    tied_rows = [(vec_id, [0.5, -0.0001]) for vec_id in range(60, 10, -1)]
    other_rows = [
        (7, [0.0, 0.0]),
        (7, [0.0, 0.0]),
        (8, [1e30]),
        (9, [-1e30]),
        (None, [1.0, 2.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*enumerate(invalid_vectors), *tied_rows, *other_rows]
    )
    sorted_lists = top_k.build_sorted_lists(embeddings_df, block_values=400)
    assert_rows_equal(
        top_k.top_inner_products(
            sorted_lists, embeddings_df.filter("vec_id <= 11"), k=2, block_values=50
        ),
        [(7, 1, 11, 0), (7, 2, 12, 0), (8, 1, 9, -(2**63)), (9, 1, 8, -(2**63))]
        + [(11, 1, 12, 512 * 512 + 1), (11, 2, 13, 512 * 512 + 1)],
    )


def test_empty_table(spark):
    empty_df = make_embeddings_df(spark, [])
    assert_rows_equal(
        top_k.top_inner_products(top_k.build_sorted_lists(empty_df), empty_df), []
    )
