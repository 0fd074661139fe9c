"""Exact top-k inner product search with the No Random Access algorithm (Fagin, Lotem and Naor 2001).

Each block of rows stores one list per dimension, sorted by descending magnitude. The lists are
scanned sequentially. The magnitude of an unseen component is at most that of the next entry in its
list, which gives every score a lower and an upper bound. A query stops scanning once no row outside
the top k has an upper bound that reaches the k-th best lower bound. Only then are the top-k vectors
looked up to compute their exact scores.

Rows are excluded, as both queries and candidates, if their id is null or their vector is null,
empty or contains a null or non-finite component. Exact duplicate rows count once, and only vectors
of the same dimension are compared. Other columns are ignored, and empty input returns no rows.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.llm.vector_blocks import (
    BLOCK_VALUES,
    Arrays,
    Blocks,
    Hits,
    filter_finite_vectors,
    index_blocks,
    split_query_batches,
    search_blocks,
)


class SortedLists(NamedTuple):
    """Materialized blocks of sorted lists, and the scale used to quantize their components."""

    blocks: Blocks
    scale: int


def build_sorted_lists(
    vectors: DataFrame, scale: int = 1024, block_values: int = BLOCK_VALUES
) -> SortedLists:
    """Index ``(vec_id, embedding)`` rows, quantizing each component to ``floor(scale * x)``."""
    index_fn = partial(sort_lists, scale=scale)
    return SortedLists(
        index_blocks(filter_finite_vectors(vectors), index_fn, block_values), scale
    )


def top_inner_products(
    index: SortedLists,
    queries: DataFrame,
    k: int = 10,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` integer inner products.

    Ties are broken by the smaller id, and a query never matches its own id. Scores are clamped to
    the signed 64-bit range.
    """
    search_fn = partial(_search_block, k=k, scale=index.scale)
    valid_queries = filter_finite_vectors(queries)
    return search_blocks(
        index.blocks, valid_queries, search_fn, "bigint", F.desc, k, block_values
    )


def sort_lists(vectors: np.ndarray, scale: int) -> Arrays:
    """Return each dimension's row indices and quantized values, sorted by descending magnitude."""
    values = np.floor(scale * vectors)
    rows = np.argsort(-np.abs(values), axis=0, kind="stable").astype(np.int32)
    return {"list_rows": rows, "list_values": np.take_along_axis(values, rows, axis=0)}


def scan_with_early_stopping(
    block: Arrays, query_ids: np.ndarray, weights: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, int]]:
    """Yield ``(query index, top-k row indices, stopping depth)`` using only the sorted lists.

    All queries share a single scan. Bounds are computed on ``score * n_rows - row``, which breaks
    ties by id, and only for rows that are still candidates for some query in the batch.
    """
    n_rows, dim = block["list_values"].shape
    limit = (_score_upper_bound(weights, block["list_values"]) + 2) * n_rows
    weights, values = _cast_to_exact_dtype(
        weights, limit
    ) * n_rows, _cast_to_exact_dtype(block["list_values"], limit)
    seen_values = np.zeros_like(values)
    unseen_mask = np.ones(values.shape, bool)
    pending = [
        (batch, np.arange(n_rows))
        for batch in split_query_batches(len(weights), n_rows)
    ]
    depth = 0
    while pending:
        scan_range = slice(depth, depth := _next_depth(depth, n_rows))
        indices = block["list_rows"][scan_range], np.arange(dim)
        seen_values[indices], unseen_mask[indices] = values[scan_range], False
        unseen_bounds = unseen_mask * (
            np.abs(values[depth]) if depth < n_rows else values[0] * 0
        )
        active, pending = pending, []
        for batch, rows in active:
            partial_scores = weights[batch] @ seen_values[rows].T - rows
            max_error = np.abs(weights[batch]) @ unseen_bounds[rows].T
            eligible = query_ids[batch, None] != block["ids"][rows]
            lower = np.where(eligible, partial_scores - max_error, -limit)
            kth_index = max(len(rows) - k, 0)
            kth_lower = np.partition(lower, kth_index, axis=1)[:, kth_index, None]
            is_candidate = eligible & (partial_scores + max_error >= kth_lower)
            is_done = is_candidate.sum(axis=1) <= k
            for query, top_k_mask in zip(batch[is_done], is_candidate[is_done]):
                yield query, rows[top_k_mask], depth
            if not is_done.all():
                pending.append(
                    (batch[~is_done], rows[is_candidate[~is_done].any(axis=0)])
                )


def _search_block(block: Arrays, queries: Arrays, k: int, scale: int) -> Iterator[Hits]:
    weights = np.floor(scale * queries["vectors"])
    limit = _score_upper_bound(weights, block["list_values"])
    for query, rows, _ in scan_with_early_stopping(block, queries["ids"], weights, k):
        top_vectors = np.floor(scale * block["vectors"][rows])
        scores = _cast_to_exact_dtype(top_vectors, limit) @ _cast_to_exact_dtype(
            weights[query], limit
        )
        clamped = [min(max(int(score), -(2**63)), 2**63 - 1) for score in scores]
        yield queries["ids"][query], block["ids"][rows], np.array(clamped, np.int64)


def _next_depth(depth: int, n_rows: int) -> int:
    """Return the next scan depth at which to check the bounds.

    Checks are frequent at both ends: scans stop early on skewed lists and late on uniform ones.
    """
    return min(max(4 * depth, n_rows // 32, 1), (depth + n_rows + 1) // 2)


def _score_upper_bound(weights: np.ndarray, list_values: np.ndarray) -> int:
    """Return an upper bound on the magnitude of every component, partial sum and score."""
    max_magnitudes = zip(np.abs(weights).max(axis=0), np.abs(list_values[0]))
    return sum((int(weight) + 1) * (int(value) + 1) for weight, value in max_magnitudes)


def _cast_to_exact_dtype(values: np.ndarray, limit: int) -> np.ndarray:
    """Cast integral values to the fastest dtype whose arithmetic is exact up to ``limit``."""
    if limit < 2**53:
        return values
    if limit < 2**63:
        return values.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(values)
