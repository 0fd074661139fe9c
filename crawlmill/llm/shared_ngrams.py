"""Summarise the n-grams each text shares with any other text, at a cost linear in input size."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.llm.arrays import slice_by_bytes, mix64, counts_to_offsets
from crawlmill.llm.minhash import ngrams

NGRAMS_PER_SHARD = 500_000

# Sentinel owner for an n-gram that appears in more than one text.
_MULTIPLE_OWNERS = -1

_DIGEST_SCHEMA = "node bigint, n bigint, low bigint, high bigint"


def summarise_shared_ngrams(texts: DataFrame, n: int, total_ngrams: int) -> DataFrame:
    """Return ``(node, n_shared, n_private, shared)`` for ``(node, text)`` rows.

    ``total_ngrams`` is the n-gram count across all texts. An n-gram is *private* if it appears in
    only one of them. ``shared`` is a 128-bit digest of a text's non-private n-grams: the XOR of its
    full n-gram set and its private n-grams, which cancel out.
    """
    sharded_ngrams = texts.mapInArrow(
        partial(
            _shard_ngrams, n=n, n_shards=math.ceil(total_ngrams / NGRAMS_PER_SHARD)
        ),
        "shard bigint, grams array<bigint>, holders array<bigint>",
    )
    private_digests = sharded_ngrams.groupBy("shard").applyInArrow(
        _private_digests, _DIGEST_SCHEMA
    )
    full_digests = texts.mapInArrow(partial(_full_text_digests, n=n), _DIGEST_SCHEMA)
    return (
        full_digests.selectExpr(
            "node", "n AS n_shared", "0 AS n_private", "low", "high"
        )
        .union(private_digests.selectExpr("node", "-n", "n", "low", "high"))
        .groupBy("node")
        .agg(
            F.sum("n_shared").alias("n_shared"),
            F.sum("n_private").alias("n_private"),
            F.array(F.bit_xor("low"), F.bit_xor("high")).alias("shared"),
        )
    )


def _shard_ngrams(
    batches: Iterator[pa.RecordBatch], n: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            hashes, counts = ngrams(batch["text"][row_slice], n)
            hashes, owners = _find_unique_owners(
                hashes, np.repeat(batch["node"][row_slice].to_numpy(), counts)
            )
            shard_ids, shard_sizes = np.unique(
                (hashes >> 32) * n_shards >> 32, return_counts=True
            )
            group_by_shard = partial(
                pa.ListArray.from_arrays, counts_to_offsets(shard_sizes)
            )
            columns = [
                shard_ids.view("i8"),
                group_by_shard(hashes.view("i8")),
                group_by_shard(owners),
            ]
            yield pa.record_batch(columns, ["shard", "grams", "holders"])


def _private_digests(parcels: pa.Table) -> pa.Table:
    flat_columns = (
        parcels[name].combine_chunks().flatten().to_numpy()
        for name in ("grams", "holders")
    )
    hashes, owners = _find_unique_owners(*flat_columns)
    private_indices = np.flatnonzero(owners != _MULTIPLE_OWNERS)
    private_indices = private_indices[np.argsort(owners[private_indices])]
    return pa.table(
        _build_digest_batch(
            *np.unique(owners[private_indices], return_counts=True),
            hashes[private_indices],
        )
    )


def _full_text_digests(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            hashes, counts = ngrams(batch["text"][row_slice], n)
            ngram_sets = [
                np.unique(text_hashes)
                for text_hashes in np.split(hashes, counts_to_offsets(counts)[1:-1])
            ]
            yield _build_digest_batch(
                batch["node"][row_slice],
                [*map(len, ngram_sets)],
                np.concatenate(ngram_sets),
            )


def _find_unique_owners(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-gram hashes, each with its sole owner or `_MULTIPLE_OWNERS`."""
    distinct_hashes, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    unique_owners = owners[first_indices]
    unique_owners[inverse[owners != unique_owners[inverse]]] = _MULTIPLE_OWNERS
    return distinct_hashes, unique_owners


def _build_digest_batch(
    nodes: np.ndarray, counts: np.ndarray, hashes: np.ndarray
) -> pa.RecordBatch:
    halves = (hashes.view("i8"), mix64(hashes.view("u8")).view("i8"))
    low, high = (
        np.bitwise_xor.reduceat(half, counts_to_offsets(counts)[:-1]) for half in halves
    )
    return pa.record_batch({"node": nodes, "n": counts, "low": low, "high": high})
