"""Blockwise search of query vectors against all indexed vectors.

Both sides are hash-partitioned into blocks of bounded size, each stored as one row of numpy arrays.
Each pair of a query block and an index block forms a tile, which is searched independently and
emits only its top rows per query. No vector is broadcast or collected.
"""

import io
import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.numbers import explode_buckets, hash_bucket
from crawlmill.relational import top_per_group
from crawlmill.workspace import HUGE_ROWS, materialize

# Vector components per block: 8,192 vectors of 64 dimensions, or 4 MB.
BLOCK_VALUES = 1 << 19

# Number of query-row pairs whose bounds a task keeps in memory at once.
PAIRS_PER_BATCH = 1 << 19

Arrays = dict[str, np.ndarray]
Hits = tuple[int, np.ndarray, np.ndarray]


class Blocks(NamedTuple):
    """A table of ``(dim, block, arrays)`` whose block numbers are all below ``n_blocks``."""

    table: DataFrame
    n_blocks: int


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``(vec_id, embedding)`` for rows with a non-null id and a non-empty, finite vector."""
    vectors = df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return vectors.filter(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & is_finite
    )


def index_blocks(
    vectors: DataFrame, index_fn: Callable[[np.ndarray], Arrays], block_values: int
) -> Blocks:
    """Materialize distinct rows in blocks, each with the arrays ``index_fn`` builds from its matrix."""
    table, n_blocks = _pack_blocks(
        vectors.distinct(), _count_blocks(vectors, block_values), index_fn
    )
    return Blocks(materialize(table, HUGE_ROWS), n_blocks)


def search_blocks(
    index: Blocks,
    queries: DataFrame,
    search_fn: Callable[[Arrays, Arrays], Iterable[Hits]],
    score_type: str,
    sort_order: Callable[[str], Column],
    k: int,
    block_values: int,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` hits.

    ``search_fn`` takes an index block and a query block, each with ascending ``ids`` and their
    ``vectors``, and yields ``(query id, ids, scores)``. Ties are broken by the smaller id. Queries
    are deduplicated by id, keeping the vector that sorts first.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_tile(index_block: pa.Table, query_block: pa.Table) -> pa.Table:
        hits = (
            list(search_fn(_load_arrays(index_block), _load_arrays(query_block)))
            if len(index_block) and len(query_block)
            else []
        )
        dtypes = [pa.int64(), pa.list_(pa.int64()), pa.list_(_ARROW_TYPES[score_type])]
        columns = [
            pa.array([hit[i] for hit in hits], dtype) for i, dtype in enumerate(dtypes)
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    unique_queries = queries.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    query_blocks = _pack_blocks(
        unique_queries, _count_blocks(queries, block_values), lambda vectors: {}
    )
    tile_keys = ["dim", "index_block", "query_block"]
    hits = (
        _replicate_blocks(index, "index_block", "query_block", query_blocks.n_blocks)
        .groupBy(*tile_keys)
        .cogroup(
            _replicate_blocks(
                query_blocks, "query_block", "index_block", index.n_blocks
            ).groupBy(*tile_keys)
        )
        .applyInArrow(
            search_tile,
            f"query_id bigint, vec_id array<bigint>, score array<{score_type}>",
        )
        .select("query_id", F.inline(F.arrays_zip("vec_id", "score")))
    )
    top_hits = top_per_group(hits, "query_id", [sort_order("score"), "vec_id"], k)
    return top_hits.select(
        "query_id", F.col("rank_no").alias("rank"), "vec_id", "score"
    )


def split_query_batches(n_queries: int, n_rows: int) -> list[np.ndarray]:
    """Split a tile's query indices into batches of about `PAIRS_PER_BATCH` query-row pairs."""
    n_batches = min(n_queries, math.ceil(n_queries * n_rows / PAIRS_PER_BATCH))
    return np.array_split(np.arange(n_queries), n_batches)


_ARROW_TYPES = {"double": pa.float64(), "bigint": pa.int64()}


def _count_blocks(vectors: DataFrame, block_values: int) -> int:
    # Count at least 16 components per vector to account for per-vector index overhead.
    n_values = vectors.agg(F.sum(F.greatest(F.size("embedding"), F.lit(16)))).first()[0]
    return math.ceil((n_values or 1) / block_values)


def _pack_blocks(
    vectors: DataFrame, n_blocks: int, index_fn: Callable[[np.ndarray], Arrays]
) -> Blocks:
    def serialize_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        matrix = (
            rows["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(rows), -1)
        )
        buffer = io.BytesIO()
        np.savez(
            buffer, ids=rows["vec_id"].to_numpy(), vectors=matrix, **index_fn(matrix)
        )
        return rows.select(["dim", "block"])[:1].append_column(
            "arrays", [[buffer.getvalue()]]
        )

    block = hash_bucket(F.struct("vec_id", "embedding"), n_blocks)
    bucketed = vectors.withColumns({"dim": F.size("embedding"), "block": block})
    schema = "dim int, block int, arrays binary"
    return Blocks(
        bucketed.groupBy("dim", "block").applyInArrow(serialize_block, schema), n_blocks
    )


def _replicate_blocks(
    blocks: Blocks, block_col: str, replica_col: str, n_replicas: int
) -> DataFrame:
    replica_ids = explode_buckets(n_replicas).alias(replica_col)
    return blocks.table.select(
        "dim", F.col("block").alias(block_col), replica_ids, "arrays"
    )


def _load_arrays(block: pa.Table) -> Arrays:
    return dict(np.load(io.BytesIO(block["arrays"][0].as_py())))
