"""Test sequence packing against the tokenizer library and a naive best-fit-decreasing reference."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crawlmill.llm.best_fit import best_fit_decreasing
from crawlmill.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from crawlmill.llm.queries import BYTE_BPE, packed_pieces, tokenizer_path
from crawlmill.llm.tokenizer_file import TokenizerFile
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_stored_rows
from tests.support import assert_rows_equal, make_df, collect_rows


def reference_sequence_fills(lengths, capacity):
    """Return the sorted sequence lengths produced by naive best-fit-decreasing packing."""
    fills = []
    for length in sorted(lengths, reverse=True):
        candidates = [n for n, fill in enumerate(fills) if fill + length <= capacity]
        if candidates:
            fills[max(candidates, key=fills.__getitem__)] += length
        else:
            fills.append(length)
    return sorted(fills)


def validate_and_get_fills(placements):
    """Return the sorted sequence lengths for ``(sequence, offset, length)`` placements.

    Asserts that the placements have no gaps or overlaps.
    """
    fills = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == fills[sequence]
        fills[sequence] += length
    return sorted(fills.values())


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        pieces = np.split(
            ids, range(len(ids) % capacity or capacity, len(ids), capacity)
        )
        starts = accumulate(map(len, pieces), initial=0)
        for index, (start, piece) in enumerate(zip(starts, pieces)):
            yield doc_id, index, start, len(piece), piece.tobytes()


def test_sample_is_split_correctly_and_packed_globally(spark, sample):
    result_df = packed_pieces(spark, sample)
    assert (
        result_df.columns
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint", "int"] + [
        "bigint"
    ] * 5
    rows = collect_rows(result_df)
    docs = read_stored_rows(sample, "documents", "doc_id", "text")
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(docs, 1024)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    fills = validate_and_get_fills((*row[5:], row[3]) for row in rows)
    assert fills == reference_sequence_fills([row[3] for row in rows], 1024)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    pieces_df = split_into_pieces(
        make_documents_df(spark, EDGE_CASE_ROWS), tokenizer_path(BYTE_BPE), capacity=71
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'old' AS `offset`", "'kept' AS serial"), capacity=71
    )
    rows = packed_df.collect()
    assert Counter(row[:5] for row in rows) == Counter(
        expected_pieces(EDGE_CASE_ROWS, 71)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert (
            sequence.ids[4 * row.offset :].startswith(row.ids)
            and len(sequence.ids) <= 4 * 71
        )
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)
        assert row.serial == "kept"


def test_encoding_distinct_words_matches_full_text_encoding(spark):
    rng = np.random.default_rng(4)
    parts = [
        *"    \n\tab'sté1.",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x1c",
        "\x85",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choice(parts, rng.integers(30))) for _ in range(3000)]
    batch = pa.record_batch({"text": texts})
    encoded = TokenizerFile(spark, tokenizer_path(BYTE_BPE)).encode([batch])
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for _, batch_ids in encoded
        for ids in batch_ids.to_pylist()
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.data(), st.integers(1, 40))
def test_packing_plan_matches_naive_best_fit_decreasing(data, capacity):
    histogram = data.draw(st.dictionaries(st.integers(1, capacity), st.integers(1, 30)))
    placements = [
        (
            slots.first_sequence + sequence,
            slots.first_offset + position * slots.length,
            slots.length,
        )
        for slots in best_fit_decreasing(histogram, capacity)
        for sequence, position in (
            divmod(n, slots.each) for n in range(slots.stop - slots.first)
        )
    ]
    assert validate_and_get_fills(placements) == reference_sequence_fills(
        Counter(histogram).elements(), capacity
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    counts = np.random.default_rng(5).integers(1, 10**9, 1024).tolist()
    assert len(list(best_fit_decreasing(dict(enumerate(counts, 1)), 1024))) < 10_000


def test_empty_table(spark):
    assert_rows_equal(
        pack_pieces(
            split_into_pieces(make_documents_df(spark, []), tokenizer_path(BYTE_BPE))
        ),
        [],
    )


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="3 pieces have no length from 1 to 8"):
        pack_pieces(
            make_df(spark, "length int", [(0,), (8,), (9,), (None,)]), capacity=8
        )
