"""SentencePiece encoding and decoding, using a cache of the corpus's distinct chunks to encode.

In a typical model, no piece extends from a word into the next whitespace marker. A *chunk*
(consecutive markers and the following word) therefore gets the same token ids in any context.

1. Each block of documents is dictionary-encoded as its distinct chunks and their positions.
2. Chunks are hash-partitioned, with one payload per block and shard, so even the most frequent word
   is shuffled only once per block. A shard encodes each distinct chunk once and returns the token
   ids for each payload.
3. The token ids are shuffled back to their blocks, which are not reshuffled, and joined by position.
"""

from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from crawlmill.llm.arrays import (
    slice_by_bytes,
    from_buffers,
    counts_to_offsets,
    slice_by_size,
    to_buffers,
)
from crawlmill.llm.chunks import TOKEN_ID, split_into_chunks, concat_chunk_ids
from crawlmill.llm.words import hash_spans
from crawlmill.workspace import HUGE_ROWS, materialize_bucketed, get_shuffle_partitions

MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Bytes of text per block. Larger blocks reduce the number of shuffled chunks.
BLOCK_BYTES = 1 << 25

# A shard clears its chunk cache above this size, which costs time but does not affect results.
MAX_TABLE_CHUNKS = 1_000_000

# The chunk delimiter is never valid UTF-8, and the end-of-chunk sentinel is never a valid token id.
_BETWEEN_CHUNKS = b"\xff"
_END_OF_CHUNK = 2**32 - 1

_CHUNKS_PER_RUN = 100_000

_BLOCK = (
    "doc_ids array<bigint>, bounds binary, positions binary, shards binary, "
    "parcels array<struct<shard: int, chunks: binary>>"
)


def encode(
    docs: DataFrame,
    model_path: str,
    add_bos: bool = True,
    add_eos: bool = True,
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Encode ``(doc_id, text)`` rows as ``(doc_id, ids)``, matching SentencePiece's output exactly.

    ``ids`` is binary; see `crawlmill.llm.chunks`. Null or empty text gets only the BOS and EOS ids,
    and there is no length limit. Rows with a duplicate or null id are each encoded. Other columns
    are ignored, and empty input produces no rows. Models whose pieces cross markers are rejected.

    ``round_trip`` adds the output of `decode` as ``decoded``, without a second Python worker.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(Path(model_path).read_bytes())
    processor = _load_processor(model)
    pieces = processor.id_to_piece(list(range(len(processor))))
    if processor.normalize("a") != f"{MARKER}a" or any(
        MARKER in p.lstrip(MARKER) for p in pieces
    ):
        raise ValueError(
            "the model must mark the start of each word and merge no two words"
        )

    split_blocks = partial(
        _split_into_blocks,
        model=model,
        n_shards=get_shuffle_partitions(spark),
        block_bytes=block_bytes,
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    blocks = texts.mapInArrow(split_blocks, _BLOCK).withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks = materialize_bucketed(blocks, "block", HUGE_ROWS)
    encoded_chunks = (
        blocks.select(F.col("block").alias("asker"), F.inline("parcels"))
        .repartition(get_shuffle_partitions(spark), "shard")
        .mapInArrow(
            partial(_encode_chunks, model=model), "asker bigint, shard int, ids binary"
        )
    )
    bos_bytes, eos_bytes = (
        np.array([token_id] * (enabled and token_id >= 0), TOKEN_ID).tobytes()
        for enabled, token_id in (
            (add_bos, processor.bos_id()),
            (add_eos, processor.eos_id()),
        )
    )

    def assemble_documents(block: pa.Table, block_encodings: pa.Table) -> pa.Table:
        id_batches = _reassemble_token_ids(block, block_encodings)
        ids = [
            pc.binary_join_element_wise(bos_bytes, batch, eos_bytes, b"")
            for batch in id_batches
        ]
        rows = pa.table(
            {"doc_id": block["doc_ids"][0].values, "ids": pa.chunked_array(ids)}
        )
        if not round_trip:
            return rows
        return rows.append_column("decoded", pa.chunked_array(_decode(ids, model)))

    cogrouped = (
        blocks.drop("parcels").groupBy("block").cogroup(encoded_chunks.groupBy("asker"))
    )
    schema = "doc_id bigint, ids binary" + ", decoded string" * round_trip
    return cogrouped.applyInArrow(assemble_documents, schema)


def decode(spark: SparkSession, ids: Column | str, model_path: str) -> Column:
    """Decode a binary column of token ids to text with SentencePiece, preserving nulls."""
    model = spark.sparkContext.broadcast(Path(model_path).read_bytes())

    def decode_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _decode(batches, model)

    return F.arrow_udf(decode_all, "string")(ids)


def _decode(batches: Iterable[pa.Array], model: Broadcast) -> Iterator[pa.Array]:
    processor = _load_processor(model)

    def decode_ids(ids: pa.BinaryScalar) -> str:
        return processor.decode(np.frombuffer(ids.as_py(), TOKEN_ID).tolist())

    for batch in batches:
        texts = (decode_ids(ids) if ids.is_valid else None for ids in batch)
        yield pa.array(texts, pa.string(), size=len(batch))


def _load_processor(model: Broadcast) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.value)


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], model: Broadcast, n_shards: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    processor = _load_processor(model)

    def normalize_texts(texts: pa.Array) -> pa.Array:
        # Normalized text has no spaces, so a space is a safe single-byte substitute for the marker.
        normalized = [processor.normalize(text or "") for text in texts.to_pylist()]
        return pa.array([text.replace(MARKER, " ") for text in normalized], pa.string())

    for batch in batches:
        for block in slice_by_bytes(batch["text"], block_bytes):
            texts = batch["text"][block]
            chunks, positions, bounds = split_into_chunks(
                pa.concat_arrays(
                    [
                        normalize_texts(texts[row_slice])
                        for row_slice in slice_by_bytes(texts)
                    ]
                ),
                lambda data, space_positions: data[space_positions - 1] != ord(" "),
            )
            data, offsets = to_buffers(chunks)
            shards = (
                hash_spans(data, offsets[:-1], np.diff(offsets)) % n_shards
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_ids": _to_singleton_list(batch["doc_id"][block]),
                    "bounds": [_compress_int32(bounds)],
                    "positions": [_compress_int32(positions)],
                    "shards": [_compress_int32(shards)],
                    "parcels": _to_singleton_list(
                        _pack_chunks_by_shard(chunks, shards)
                    ),
                }
            )


def _pack_chunks_by_shard(chunks: pa.BinaryArray, shards: np.ndarray) -> pa.StructArray:
    shard_ids, shard_sizes = np.unique(shards, return_counts=True)
    sorted_chunks = chunks.take(np.argsort(shards, kind="stable"))
    payloads = pc.binary_join(
        pa.ListArray.from_arrays(counts_to_offsets(shard_sizes), sorted_chunks),
        _BETWEEN_CHUNKS,
    )
    compressed = pa.array(
        map(zstandard.ZstdCompressor().compress, payloads.to_pylist()), pa.binary()
    )
    return pa.StructArray.from_arrays([shard_ids, compressed], ["shard", "chunks"])


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    processor = _load_processor(model)
    compress = zstandard.ZstdCompressor().compress
    marker_only_ids = [processor.piece_to_id(MARKER)]
    cache: dict[bytes, bytes] = {}

    def encode_payload(payload: pa.BinaryScalar) -> bytes:
        if len(cache) > MAX_TABLE_CHUNKS:
            cache.clear()
        chunks = zstandard.decompress(payload.as_py()).split(_BETWEEN_CHUNKS)
        uncached = [chunk for chunk in chunks if chunk not in cache]
        # SentencePiece restores the leading marker automatically, unless nothing follows it.
        encoded = processor.encode(
            [chunk[1:].decode() for chunk in uncached], num_threads=1
        )
        for chunk, ids in zip(uncached, encoded):
            cache[chunk] = array(
                "I", [*(ids or marker_only_ids), _END_OF_CHUNK]
            ).tobytes()
        return compress(b"".join(map(cache.get, chunks)))

    for batch in batches:
        encoded_payloads = pa.array(map(encode_payload, batch["chunks"]), pa.binary())
        yield batch.drop_columns("chunks").append_column("ids", encoded_payloads)


def _reassemble_token_ids(
    block: pa.Table, block_encodings: pa.Table
) -> Iterator[pa.BinaryArray]:
    """Yield the token ids of the block's documents in small batches."""
    payloads = block_encodings.sort_by("shard")["ids"].to_pylist()
    flat_ids = np.frombuffer(b"".join(map(zstandard.decompress, payloads)), np.uint32)
    is_sentinel = flat_ids == _END_OF_CHUNK
    n_ids = np.diff(np.flatnonzero(is_sentinel), prepend=-1) - 1
    ids_by_shard = from_buffers(
        flat_ids[~is_sentinel].astype(TOKEN_ID), counts_to_offsets(n_ids)
    )
    ids = ids_by_shard.take(
        np.argsort(np.argsort(_decompress_int32(block["shards"]), kind="stable"))
    )
    positions = _decompress_int32(block["positions"])
    bounds = _decompress_int32(block["bounds"])
    for row_slice in slice_by_size(np.diff(bounds), _CHUNKS_PER_RUN):
        yield concat_chunk_ids(
            ids, positions, bounds[row_slice.start : row_slice.stop + 1]
        )


def _to_singleton_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _compress_int32(values: np.ndarray) -> bytes:
    """Compress int32 values after a byte shuffle, which improves compression of small values."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_int32(column: pa.ChunkedArray) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(column[0].as_py()), np.uint8)
    return np.frombuffer(byte_planes.reshape(4, -1).T.tobytes(), "<i4")
