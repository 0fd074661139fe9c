"""Pack documents into training sequences, splitting only those that exceed the capacity.

Use ``assemble_sequences(pack_pieces(split_into_pieces(docs, tokenizer_path)))`` to build the
sequences. Best-fit-decreasing bin packing is applied to the whole corpus at once, so no space is
wasted at partition boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.numbers import hash_bucket
from crawlmill.llm.arrays import (
    from_buffers,
    counts_to_offsets,
    group_indices,
    positions_in_group,
    to_buffers,
)
from crawlmill.llm.best_fit import SlotAssignment, best_fit_decreasing
from crawlmill.llm.chunks import TOKEN_ID
from crawlmill.llm.rows import lookup_join
from crawlmill.llm.tokenizer_file import TokenizerFile
from crawlmill.relational import with_running_totals
from crawlmill.workspace import materialize, estimate_num_partitions


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into ``(doc_id, piece, start, length, ids)``.

    Only documents longer than ``capacity`` are split. The first piece holds the remainder and all
    others are full. A null or empty text yields just ``end_id``. Rows with duplicate or null ids are
    treated as ordinary documents. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = TokenizerFile(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, encoded in tokenizer.encode(batches):
            data, offsets = to_buffers(encoded)
            token_ids = np.insert(
                data.view(TOKEN_ID), offsets[1:] // TOKEN_ID.itemsize, end_id
            )
            n_tokens = np.diff(offsets) // TOKEN_ID.itemsize + 1
            n_pieces = -(-n_tokens // capacity)
            doc_index = group_indices(n_pieces)
            piece_index = positions_in_group(n_pieces)
            stop = n_tokens[doc_index] - capacity * (
                n_pieces[doc_index] - 1 - piece_index
            )
            length = np.minimum(stop, capacity)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": stop - length,
                    "length": length,
                    "ids": from_buffers(token_ids, counts_to_offsets(length)),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_and_split, schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, whose ``length`` must be 1 to ``capacity``.

    The packing is planned on the driver from a length histogram of at most ``capacity`` entries.
    Pieces are then numbered within each length, salted to avoid skew, and assigned to slots by that
    row number. Slot assignment among pieces of equal length depends on the input order. Other
    columns are preserved, and existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    spark = pieces.sparkSession
    length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("bigint")
    )
    materialized = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"),
            length.alias("length"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    histogram = dict(materialized.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = np.array(list(best_fit_decreasing(histogram, capacity)), np.int64)
    slots = spark.createDataFrame(
        pa.table(list(plan.reshape(-1, 6).T), SlotAssignment._fields)
    )

    # Salt so that even the most common length (usually capacity) has buckets of 1/8 of a partition.
    n_pieces = max(sum(histogram.values()), 1)
    max_count = max(histogram.values(), default=0)
    salt = hash_bucket(
        "serial",
        1 + 8 * estimate_num_partitions(spark, n_pieces, 1) * max_count // n_pieces,
    )
    with_ones = materialized.withColumn("one", F.lit(1))
    numbered = with_running_totals(with_ones, ["length"], salt, ["serial"], nth="one")
    return (
        lookup_join(numbered, slots, len(plan), "length")
        .filter("nth > first AND nth <= stop")
        .selectExpr(
            "piece.*",
            "first_sequence + (nth - 1 - first) div each AS sequence_id",
            "first_offset + (nth - 1 - first) % each * length AS `offset`",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, doc_ids, offsets)`` per sequence, with each piece's start offset."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", token_ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )
