"""Tokenize texts into 64-bit hashes of lower-cased words, without a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crawlmill.llm.arrays import (
    GOLDEN_RATIO,
    mix64,
    counts_to_offsets,
    positions_in_group,
    to_buffers,
)


class Separators(NamedTuple):
    """Word delimiters: a regex for non-ASCII characters and a byte translation table for ASCII."""

    wide: str
    narrow: bytes


WHITE_SPACE = Separators(
    r"[^\PZ ]|\x{85}",
    bytes(32 if code < 128 and chr(code).isspace() else code for code in range(256)),
)
NON_ALPHANUMERIC = Separators(
    r"[^\pL\pN\pM\x00-\x7f]",
    bytes(code if code >= 128 or chr(code).isalnum() else 32 for code in range(256)),
)

LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """The hash of each word and the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array, separators: Separators) -> Words:
    """Split texts into hashed words, truncating neither texts nor words. A null text has no words."""
    lowered = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    data, offsets = to_buffers(
        pc.replace_substring_regex(lowered, separators.wide, " ")
    )
    data = np.frombuffer(data.tobytes().translate(separators.narrow), np.uint8)
    boundaries = np.flatnonzero(np.diff(data != ord(" "), prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    return Words(
        hash_spans(data, starts, lengths), np.diff(np.searchsorted(starts, offsets))
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span in eight-byte chunks."""
    uint64_view = np.ndarray(len(data), "<u8", data.tobytes() + bytes(8), strides=(1,))
    prefixes = uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes + lengths.astype(np.uint64) * GOLDEN_RATIO)
    long_spans = np.flatnonzero(lengths > 8)
    n_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_chunks)
    offsets = 8 * positions_in_group(n_chunks) + 8
    masks = LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    chunk_hashes = mix64(
        (uint64_view[starts[span_indices] + offsets] & masks)
        + mix64(offsets.astype(np.uint64))
    )
    hashes[long_spans] += np.add.reduceat(
        chunk_hashes, counts_to_offsets(n_chunks)[:-1]
    )
    return hashes
