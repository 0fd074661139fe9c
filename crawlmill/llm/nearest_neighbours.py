"""Approximate nearest neighbour search using one-bit quantization (RaBitQ; Gao and Long 2024).

Each vector's direction from its block centroid is randomly rotated and stored as packed sign bits.
Two scalars correct for the quantization error: the distance to the centroid, and the *alignment*,
the inner product of the direction with its code. Together they give an unbiased estimate of any
inner product, with a known error bound. Only candidates that could be among the nearest, given that
bound, are re-ranked by exact distance on their original vectors.

Query and candidate rows are skipped if their id is null or their vector is null, empty, zero or has
a null or non-finite component. Identical rows are deduplicated, and only vectors of the same
dimension are compared. Other columns are ignored, and empty input returns no rows.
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


class BitIndex(NamedTuple):
    """Stored blocks of binary codes and the seed of their random rotation."""

    blocks: Blocks
    seed: int


def build_index(
    vectors: DataFrame,
    min_bits: int = 256,
    seed: int = 0,
    block_values: int = BLOCK_VALUES,
) -> BitIndex:
    """Build a quantized index from ``(vec_id, embedding)`` rows.

    A code has one bit per dimension. Vectors shorter than ``min_bits`` are zero-padded before
    rotation, because the error decreases with the square root of the number of bits.
    """
    encode_block = partial(encode, min_bits=min_bits, seed=seed)
    return BitIndex(
        index_blocks(_filter_nonzero_vectors(vectors), encode_block, block_values), seed
    )


def nearest_neighbours(
    index: BitIndex,
    queries: DataFrame,
    k: int = 10,
    deviations: float = 2.5,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the ``k`` nearest neighbours found per query.

    ``score`` is the exact Euclidean distance, ties are broken by the smaller id, and the query's own
    id is excluded. The error bound is ``deviations`` standard errors wide: a neighbour is missed
    only if its distance is overestimated by more than that.
    """
    search = partial(_search_block, k=k, deviations=deviations, seed=index.seed)
    return search_blocks(
        index.blocks,
        _filter_nonzero_vectors(queries),
        search,
        "double",
        F.asc,
        k,
        block_values,
    )


def encode(vectors: np.ndarray, min_bits: int, seed: int) -> Arrays:
    """Return the block centroid and each vector's packed code, radius and alignment."""
    n_bits = -(-max(vectors.shape[1], min_bits) // 8) * 8
    centroid = vectors.mean(axis=0)
    directions, radii = _normalize_vectors(vectors - centroid)
    rotated = directions @ _rotation(vectors.shape[1], n_bits, seed)
    alignments = np.where(radii > 0, np.abs(rotated).sum(axis=1) / np.sqrt(n_bits), 1.0)
    codes = np.packbits(rotated > 0, axis=1)
    return {
        "centre": centroid,
        "codes": codes,
        "radii": radii,
        "alignments": alignments,
    }


class DistanceEstimator:
    """Estimate distances to the vectors in a block from the output of `encode`."""

    def __init__(self, block: Arrays, seed: int):
        bits = np.unpackbits(block["codes"], axis=1)
        n_bits = bits.shape[1]
        alignments = block["alignments"]
        self._centre = block["centre"]
        self._radii = block["radii"]
        self._rotation = _rotation(len(self._centre), n_bits, seed)
        self._signs = bits.T.astype(np.float32) * 2 - 1
        self._gain = self._radii / alignments / np.sqrt(n_bits)
        self._spread = self._radii * np.sqrt(
            np.maximum(alignments**-2 - 1, 0) / (n_bits - 1)
        )

    def squared_distances(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated squared distances and their standard error bounds, one row per query."""
        directions, radii = _normalize_vectors(queries - self._centre)
        inner_products = (directions @ self._rotation @ self._signs) * self._gain
        radii = radii[:, None]
        return (
            self._radii**2 + radii**2 - 2 * radii * inner_products,
            2 * radii * self._spread,
        )


def _search_block(
    block: Arrays, queries: Arrays, k: int, deviations: float, seed: int
) -> Iterator[Hits]:
    ids = block["ids"]
    vectors = block["vectors"]
    estimator = DistanceEstimator(block, seed)
    for batch_slice in split_query_batches(len(queries["ids"]), len(ids)):
        query_vectors = queries["vectors"][batch_slice]
        estimates, errors = estimator.squared_distances(query_vectors)
        lower_bounds = estimates - deviations * errors
        for query_id, query, lower_bound in zip(
            queries["ids"][batch_slice], query_vectors, lower_bounds
        ):
            candidates = np.flatnonzero(ids != query_id)
            if len(candidates) > 2 * k:
                # Prune candidates whose lower bound exceeds the shortlist's k-th exact distance.
                shortlist = candidates[
                    np.argpartition(lower_bound[candidates], 2 * k)[: 2 * k]
                ]
                cutoff = np.sort(_distances(vectors[shortlist], query))[k - 1] ** 2
                lower_bound[shortlist] = 0
                candidates = candidates[lower_bound[candidates] <= cutoff * (1 + 1e-9)]
            distances = _distances(vectors[candidates], query)
            nearest = np.argsort(distances, kind="stable")[:k]
            yield query_id, ids[candidates[nearest]], distances[nearest]


def _filter_nonzero_vectors(rows: DataFrame) -> DataFrame:
    return filter_finite_vectors(rows).filter(F.exists("embedding", lambda x: x != 0))


def _rotation(dim: int, n_bits: int, seed: int) -> np.ndarray:
    """Return the first ``dim`` rows of a random orthogonal matrix.

    The remaining rows are omitted because they would only multiply zero padding.
    """
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((n_bits, dim)))
    return basis.T.astype(np.float32)


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return (vectors / np.where(norms > 0, norms, 1)[:, None]).astype(np.float32), norms


def _distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - query).sum(axis=1))
