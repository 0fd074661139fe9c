"""Encode texts in Spark tasks, without truncation, using a Hugging Face ``tokenizers`` file."""

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from crawlmill.llm.arrays import (
    slice_by_bytes,
    from_buffers,
    counts_to_offsets,
    release_memory,
    to_buffers,
)
from crawlmill.llm.chunks import TOKEN_ID, split_into_chunks, concat_chunk_ids

# Bytes of text encoded per block. Larger blocks are faster but use more worker memory.
BLOCK_BYTES = 1 << 24

# Lookup table of the bytes that cannot start a UTF-8 whitespace character.
_IS_NON_SPACE_LEAD_BYTE = np.array(
    [byte > 32 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)

# Words concatenated per input string, to amortize the tokenizer's per-call overhead.
_WORDS_PER_STRING = 64


class TokenizerFile:
    """A tokenizer that is read once on the driver and broadcast to the executors.

    ``version`` combines the file name with a hash of its contents.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_bytes()
        self.version = (
            f"{Path(path).stem}@{hashlib.sha256(definition).hexdigest()[:12]}"
        )
        self._by_word = _never_merges_words(json.loads(definition))
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.BinaryArray]]:
        """Yield small row batches with the token ids of their ``text``, adding no special tokens.

        Null text is treated as empty. Byte-level tokenizers encode each distinct word once per block.
        """
        yield from self._encode(batches)
        release_memory()

    def _encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.BinaryArray]]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode_block = _encode_by_word if self._by_word else _encode_whole
        for batch in batches:
            for block in slice_by_bytes(batch["text"], BLOCK_BYTES):
                for row_slice, ids in encode_block(tokenizer, batch["text"][block]):
                    yield batch[block][row_slice], ids


def _never_merges_words(definition: dict) -> bool:
    """Return whether tokens preserve the input bytes and a space before a word always starts one."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("end_of_word_suffix")
        and not definition["model"].get("continuing_subword_prefix")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in definition["added_tokens"]
        )
    )


def _encode_whole(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[slice, pa.BinaryArray]]:
    for row_slice in slice_by_bytes(texts, 1 << 17):
        strings = texts[row_slice].cast(pa.string()).fill_null("").to_pylist()
        ids_per_text = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        ids = np.fromiter(chain.from_iterable(ids_per_text), TOKEN_ID)
        yield row_slice, from_buffers(ids, counts_to_offsets([*map(len, ids_per_text)]))


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[slice, pa.Array]]:
    words, positions, bounds = split_into_chunks(texts, _starts_word)
    data, offsets = to_buffers(words)
    is_string_start = np.append(~_starts_word(data, offsets[:-1]), True)
    is_string_start[::_WORDS_PER_STRING] = True
    encoded = _encode_whole(tokenizer, from_buffers(data, offsets[is_string_start]))
    ids = np.frombuffer(
        b"".join(to_buffers(batch_ids)[0] for _, batch_ids in encoded), TOKEN_ID
    )
    word_ids = from_buffers(
        ids, np.searchsorted(counts_to_offsets(_token_sizes(tokenizer)[ids]), offsets)
    )
    for row_slice in slice_by_bytes(texts):
        yield row_slice, concat_chunk_ids(
            word_ids, positions, bounds[row_slice.start : row_slice.stop + 1]
        )


def _starts_word(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (data[at] == ord(" ")) & _IS_NON_SPACE_LEAD_BYTE[
        data.take(at + 1, mode="clip")
    ]


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, by id. Byte-level tokens use one character per byte."""
    sizes = [
        len(tokenizer.id_to_token(token_id))
        for token_id in range(tokenizer.get_vocab_size())
    ]
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return np.array(sizes, np.int32)
