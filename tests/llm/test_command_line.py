"""Tests for the corpus job CLI. The email address is fictitious."""

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crawlmill.llm.__main__ import main
from crawlmill.llm.queries import BYTE_BPE, PIECE_BPE, tokenizer_path
from tests.llm.corpus import DOCUMENTS_SCHEMA
from tests.support import assert_rows_equal, write_parquet


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    rows = [(1, "to a@mail.test"), (2, None)]
    write_parquet(tmp_path / "documents.parquet", "doc_id bigint, text string", rows)
    command = ["personal_data_spans", str(tmp_path), str(tmp_path / "out")]
    main(command)
    with pytest.raises(SystemExit, match="already exists"):
        main(command)
    output_df = spark.read.parquet(command[-1])
    assert_rows_equal(output_df.select("doc_id", "spans"), [(1, "email:3:14"), (2, "")])


def test_jobs_chain_from_raw_documents_to_token_ids(spark, tmp_path):
    rows = [(doc_id, "to a@mail.test", "en", None, 14) for doc_id in (2, 1)]
    write_parquet(tmp_path / "raw" / "documents.parquet", DOCUMENTS_SCHEMA, rows)

    def run_job(job, input_dir, output_dir):
        main([job, str(tmp_path / input_dir), str(tmp_path / output_dir)])
        return spark.read.parquet(str(tmp_path / output_dir))

    assert_rows_equal(
        run_job("distinct_documents", "raw", "distinct/documents.parquet"), rows[1:]
    )
    masked_df = run_job("masked_documents", "distinct", "masked/documents.parquet")
    assert_rows_equal(masked_df, [(1, "to [EMAIL]", "en", None, 10)])

    piece_ids = [
        1,
        *SentencePieceProcessor(tokenizer_path(PIECE_BPE)).encode("to [EMAIL]"),
        2,
    ]
    token_ids = [
        *Tokenizer.from_file(tokenizer_path(BYTE_BPE)).encode("to [EMAIL]").ids,
        2,
    ]
    piece_ids, token_ids = (
        np.array(ids, "<u4").tobytes() for ids in (piece_ids, token_ids)
    )
    assert_rows_equal(run_job("sentence_piece_ids", "masked", "ids"), [(1, piece_ids)])
    assert_rows_equal(
        run_job("training_sequences", "masked", "sequences").select("ids"),
        [(token_ids,)],
    )


def test_missing_table_is_reported_and_no_output_is_written(spark, tmp_path):
    with pytest.raises(SystemExit, match="pages.parquet"):
        main(["url_verdicts", str(tmp_path), str(tmp_path / "out")])
    assert not list(tmp_path.iterdir())
