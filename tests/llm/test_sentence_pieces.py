"""Test encoding via the distinct-chunk lookup table against full-text SentencePiece encoding."""

import random
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from crawlmill.llm import sentence_pieces
from crawlmill.llm.queries import PIECE_BPE, sentence_piece_digests, tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_stored_rows
from tests.support import assert_rows_equal, make_df


@pytest.fixture(scope="module")
def model():
    return tokenizer_path(PIECE_BPE)


def reference_tokenize(model, rows, add_bos_eos=True):
    processor = SentencePieceProcessor(model_file=model)
    for doc_id, text in rows:
        ids = processor.encode(text or "", add_bos=add_bos_eos, add_eos=add_bos_eos)
        yield doc_id, np.array(ids, "<u4").tobytes(), processor.decode(ids)


def test_sample_matches_sentencepiece_library(spark, sample, model):
    rows = read_stored_rows(sample, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids, text in reference_tokenize(model, rows)
    ]
    assert_rows_equal(sentence_piece_digests(spark, sample), expected)


@pytest.mark.parametrize("with_ends, table_size", [(True, 10**6), (False, 3)])
def test_edge_case_rows_across_multiple_blocks(
    spark, model, monkeypatch, with_ends, table_size
):
    monkeypatch.setattr(sentence_pieces, "MAX_TABLE_CHUNKS", table_size)
    rng = random.Random(6)
    random_texts = (
        "".join(rng.choices("    \u2581\n\tthe1é漢", k=n % 40)) for n in range(1500)
    )
    rows = EDGE_CASE_ROWS + list(enumerate(random_texts, 100))
    docs_df = make_documents_df(spark, rows)
    encoded_df = sentence_pieces.encode(
        docs_df, model, with_ends, with_ends, block_bytes=4000
    )
    result_df = encoded_df.select("*", sentence_pieces.decode(spark, "ids", model))
    assert_rows_equal(result_df, reference_tokenize(model, rows, with_ends))


def test_shuffles_only_chunks_and_their_ids(spark, model, capsys):
    encoded_df = sentence_pieces.encode(
        make_documents_df(spark, [(1, None), (2, "")]), model
    )
    encoded_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert_rows_equal(encoded_df, [(doc_id, b"\1\0\0\0\2\0\0\0") for doc_id in (1, 2)])
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_empty_table_and_null_ids(spark, model):
    assert_rows_equal(sentence_pieces.encode(make_documents_df(spark, []), model), [])
    ids_df = make_df(spark, "ids binary", [(None,), (b"",)])
    assert_rows_equal(
        ids_df.select(sentence_pieces.decode(spark, "ids", model)), [(None,), ("",)]
    )
