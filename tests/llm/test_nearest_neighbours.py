"""Test nearest-neighbour search with one-bit quantization against brute force."""

import math

import numpy as np
import pytest

from crawlmill.llm import nearest_neighbours as bits
from crawlmill.llm.queries import nearest_embeddings
from tests.llm.corpus import make_embeddings_df, read_stored_rows
from tests.support import assert_rows_equal, collect_rows, sample_tables_dir


def test_sample_search_has_high_recall_and_exact_distances(spark):
    sample_dir = sample_tables_dir("sf0.1")
    ids, vectors = map(
        np.array,
        zip(*read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding")),
    )
    result_df = nearest_embeddings(spark, sample_dir)
    assert result_df.schema.simpleString() == (
        "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    rows = sorted(collect_rows(result_df))
    recalls = []
    for query_id, query in zip(ids[ids % 100 == 0], vectors[ids % 100 == 0]):
        distances = dict(zip(ids, np.linalg.norm(vectors - query, axis=1)))
        del distances[query_id]
        _, ranks, hits, scores = zip(*(row for row in rows if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx([distances[hit] for hit in hits], rel=1e-12)
        recalls.append(
            len(set(hits) & set(sorted(distances, key=distances.get)[:10])) / 10
        )
    assert np.mean(recalls) >= 0.98


def test_distance_estimates_are_unbiased_and_within_error_bounds():
    vectors, queries = np.split(
        np.random.default_rng(1).normal(3, 2, (1050, 100)), [1000]
    )
    codes = bits.encode(vectors, min_bits=0, seed=0)
    assert codes["codes"].shape == (1000, 13)
    estimates, errors = bits.DistanceEstimator(codes, seed=0).squared_distances(queries)
    deviations = (
        estimates - np.square(queries[:, None] - vectors).sum(axis=2)
    ) / errors
    assert abs(deviations.mean()) < 0.02
    assert (np.abs(deviations) > 2.5).mean() < 0.02


def test_error_bounds_prune_most_exact_distance_computations(monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(8000, 64))
    block = {"ids": np.arange(8000), "vectors": vectors, **bits.encode(vectors, 256, 0)}
    batch_sizes, distance_fn = [], bits._distances
    monkeypatch.setattr(
        bits,
        "_distances",
        lambda *args: batch_sizes.append(len(args[0])) or distance_fn(*args),
    )
    list(
        bits._search_block(
            block, {"ids": np.arange(50), "vectors": vectors[:50]}, 10, 2.5, 0
        )
    )
    assert sum(batch_sizes) < 0.06 * 50 * 8000


def test_edge_case_rows_and_ties_across_multiple_blocks(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    tied_rows = [(vec_id, [1.0, 0.0]) for vec_id in range(60, 10, -1)]
    other_rows = [
        (7, [1.0, 2.0]),
        (7, [1.0, 2.0]),
        (8, [4.0, 6.0]),
        (9, [5.0]),
        (None, [1.0, 2.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*enumerate(invalid_vectors), *tied_rows, *other_rows]
    )
    index = bits.build_index(embeddings_df, block_values=400)
    result_df = bits.nearest_neighbours(
        index, embeddings_df.filter("vec_id <= 11"), k=2, block_values=50
    )
    assert_rows_equal(
        result_df,
        [(7, 1, 11, 2.0), (7, 2, 12, 2.0), (8, 1, 7, 5.0), (8, 2, 11, 45**0.5)]
        + [(11, 1, 12, 0.0), (11, 2, 13, 0.0)],
    )


def test_empty_table(spark):
    empty_df = make_embeddings_df(spark, [])
    assert_rows_equal(bits.nearest_neighbours(bits.build_index(empty_df), empty_df), [])
