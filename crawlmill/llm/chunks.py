"""Dictionary encoding of texts as distinct chunks and indices into them.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers, so a training job
can read them directly with ``numpy.frombuffer(ids, TOKEN_ID)``.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from crawlmill.llm.arrays import (
    SLICE_BYTES,
    from_buffers,
    release_memory,
    slice_by_size,
    to_buffers,
)

TOKEN_ID = np.dtype("<u4")


class ChunkedTexts(NamedTuple):
    """Dictionary-encoded texts: text ``i`` is ``distinct[positions[bounds[i] : bounds[i + 1]]]``."""

    distinct: pa.BinaryArray
    positions: np.ndarray
    bounds: np.ndarray


def split_into_chunks(
    texts: pa.Array, is_chunk_start: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> ChunkedTexts:
    """Split texts before each space selected by ``is_chunk_start(data, space_offsets)``."""
    data, offsets = to_buffers(texts)

    def find_chunk_starts(rows: slice) -> np.ndarray:
        start = offsets[rows.start]
        stop = offsets[rows.stop]
        is_boundary = np.append(data[start:stop] == ord(" "), False)
        is_boundary[is_boundary] = is_chunk_start(
            data, start + np.flatnonzero(is_boundary)
        )
        is_boundary[offsets[rows] - start] = True
        return start + np.flatnonzero(is_boundary[:-1]).astype(np.int32)

    chunk_offsets = np.concatenate(
        [
            *map(find_chunk_starts, slice_by_size(np.diff(offsets), SLICE_BYTES)),
            offsets[-1:],
        ]
    )
    release_memory()
    chunks = from_buffers(data, chunk_offsets).dictionary_encode()
    release_memory()
    return ChunkedTexts(
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.searchsorted(chunk_offsets, offsets),
    )


def concat_chunk_ids(
    token_ids: pa.Array, positions: np.ndarray, bounds: np.ndarray
) -> pa.BinaryArray:
    """Concatenate the ``token_ids`` of distinct chunks into one value per text in ``bounds``."""
    data, offsets = to_buffers(token_ids.take(positions[bounds[0] : bounds[-1]]))
    return from_buffers(data, offsets[bounds - bounds[0]])
