"""Test the corpus pipeline stages on synthetic data. The insults and addresses are fictitious."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from crawlmill.llm.queries import BYTE_BPE, tokenizer_path
from crawlmill.sources.files import publish
from crawlmill.workspace import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_documents_df, generate_text
from tests.llm.test_toxicity import LABELS_SCHEMA, make_labelled_texts
from tests.support import assert_rows_equal, write_parquet


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path):
    texts, labels = make_labelled_texts()
    write_parquet(tmp_path / "labels.parquet", LABELS_SCHEMA, labels)
    non_toxic = [row for row, (_, toxic) in zip(texts, labels) if not toxic]
    retained = non_toxic + [(1, None), (None, "no id"), (2, generate_text(500, 20_000))]
    duplicates = [
        (3, ""),
        non_toxic[0],
        (5000, non_toxic[1][1]),
        (5001, retained[-1][1] + " and more"),
    ]
    pii_row = (4, "write to a.b@mail.test today")
    masked_row = (4, "write to [EMAIL] today")
    unlabelled_toxic_row = (
        5,
        generate_text(501, 50, 300) + " grobnik snarf you grobnik",
    )
    rows = (
        texts
        + retained[len(non_toxic) :]
        + duplicates
        + [pii_row, unlabelled_toxic_row]
    )

    docs_df = make_documents_df(spark, rows)
    expected_by_stage = [
        [*retained, *duplicates, pii_row],
        [*retained, pii_row],
        [*retained, masked_row],
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, tmp_path))
        assert docs_df.dtypes == input_df.dtypes
        assert_rows_equal(docs_df.select("doc_id", "text"), expected)
    assert_rows_equal(docs_df.filter("NOT n_chars <=> length(text)"), [])

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, tmp_path).collect()
    assert {piece.doc_id for piece in pieces} == {
        doc_id for doc_id, _ in expected_by_stage[-1]
    }
    ids = Tokenizer.from_file(tokenizer_path(BYTE_BPE)).encode(masked_row[1]).ids
    checksum = zlib.crc32(np.array([*ids, 2], "<u4").tobytes())
    assert [piece.ids_crc32 for piece in pieces if piece.doc_id == 4] == [checksum]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    write_parquet(tmp_path / "labels.parquet", LABELS_SCHEMA, [])
    assert_rows_equal(corpus_pipeline.run(spark, tmp_path), [])


def test_rerun_resumes_from_failed_stage(spark, tmp_path, monkeypatch, capsys):
    texts = {1: "to a@mail.test", 2: generate_text(1, 900), 3: "dropped"}
    rows = [(*text, None, None, None) for text in texts.items()]
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    command = [str(tmp_path), str(tmp_path / "out")]
    final_stages = corpus_pipeline.STAGES[2:]

    def keep_first_two_docs(spark, docs_df, sf_dir):
        return docs_df.filter("doc_id < 3")

    def fail_stage(spark, docs_df, sf_dir):
        return docs_df.selectExpr("string(raise_error('stopped')) AS text")

    first_run_stages = [
        ("two", keep_first_two_docs),
        ("personal_data", fail_stage),
        final_stages[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", first_run_stages)
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(command)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("two", fail_stage), *final_stages])
    corpus_pipeline.main(command)

    sequences = spark.read.parquet(f"{command[1]}/sequences").collect()
    expected_report = ["two\t2", "personal_data\t2", f"sequences\t{len(sequences)}"]
    assert capsys.readouterr().out.splitlines() == expected_report
    pieces = [
        (doc_id, piece.tolist())
        for _, ids, doc_ids, offsets in sequences
        for doc_id, piece in zip(
            doc_ids, np.split(np.frombuffer(ids, "<u4"), offsets[1:])
        )
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    for doc_id, text in ((1, "to [EMAIL]"), (2, texts[2])):
        ids = np.array([*tokenizer.encode(text).ids, 2])
        expected = np.split(ids, range(len(ids) % 1024, len(ids), 1024))
        actual = sorted(
            token_ids for piece_doc_id, token_ids in pieces if piece_doc_id == doc_id
        )
        assert actual == sorted(piece.tolist() for piece in expected)


def test_rejects_stage_output_when_upstream_output_is_missing(spark, tmp_path):
    publish(make_documents_df(spark, [(1, "stale")]), str(tmp_path / "personal_data"))
    with pytest.raises(SystemExit, match="not that of its input"):
        corpus_pipeline.main([str(tmp_path)] * 2)
