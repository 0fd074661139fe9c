"""Compute MinHash bands and exact Jaccard similarities of word n-gram sets within a task."""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from crawlmill.llm.arrays import GOLDEN_RATIO, mix64, counts_to_offsets, group_indices
from crawlmill.llm.words import WHITE_SPACE, split_words

# Number of shared n-grams processed per batch when computing intersection sizes.
NGRAM_BATCH_SIZE = 4096


class Banding(NamedTuple):
    """LSH parameters. Two sets are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Return the most selective banding that achieves ``recall`` for pairs at the threshold."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all word n-grams in order, and the n-gram count per text.

    A text with fewer than ``n`` words, including an empty one, is padded to a single n-gram.
    """
    words = split_words(texts, WHITE_SPACE)
    pad_lengths = np.maximum(n - words.counts, 0)
    padded = np.insert(
        words.hashes, np.repeat(counts_to_offsets(words.counts)[1:], pad_lengths), 0
    )
    rolling_hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for shift in range(n):
        rolling_hashes *= GOLDEN_RATIO
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = words.counts + pad_lengths - n + 1
    return (
        mix64(
            rolling_hashes[np.arange(counts.sum()) + (n - 1) * group_indices(counts)]
        ),
        counts,
    )


def band_hashes(
    ngram_hashes: np.ndarray, counts: np.ndarray, banding: Banding
) -> np.ndarray:
    """Return one row per text with one hash per band. Bands are hashed independently."""
    multipliers = mix64(np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64))
    hashes32 = ngram_hashes.astype(np.uint32) | 1
    offsets = counts_to_offsets(counts)[:-1]
    permuted = np.empty_like(hashes32)
    minhashes = [
        np.minimum.reduceat(np.multiply(hashes32, multiplier, out=permuted), offsets)
        for multiplier in multipliers.astype(np.uint32) | 1
    ]
    hashes = mix64(np.arange(banding.bands, dtype=np.uint64))[:, None]
    for row in np.reshape(minhashes, (banding.rows, banding.bands, -1)):
        hashes = mix64(hashes + row)
    return hashes.T.astype(np.int64)


def jaccard_similarities(
    ngram_hashes: np.ndarray, counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact Jaccard similarity matrix for text indices ``left`` and ``right``."""
    n_texts = len(counts)
    flat_indices = np.sort(
        np.unique(ngram_hashes, return_inverse=True)[1] * n_texts
        + group_indices(counts)
    )
    ngram_ids, text_ids = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], n_texts
    )
    set_sizes = np.bincount(text_ids, minlength=n_texts)

    is_shared = np.bincount(ngram_ids) > 1
    columns = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]
    text_ids = text_ids[is_shared[ngram_ids]]
    batch_size = int(np.clip(is_shared.sum(), 1, NGRAM_BATCH_SIZE))
    batch_offsets = np.searchsorted(
        columns, batch_size * np.arange(math.ceil(is_shared.sum() / batch_size) + 1)
    )
    intersections = np.zeros((len(left), len(right)))
    for start, stop in pairwise(batch_offsets):
        incidence = np.zeros((n_texts, batch_size), np.float32)
        incidence[text_ids[start:stop], columns[start:stop] % batch_size] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)
