"""Test the token ledger's incremental totals against a recount after all changes are applied."""

import pytest
from tokenizers import Tokenizer

from crawlmill.llm.queries import BYTE_BPE, tokenizer_path
from crawlmill.llm.token_counts import (
    TokenLedger,
    count_tokens,
    build_delete_changes,
    build_insert_changes,
    build_update_changes,
)
from crawlmill.sources import files
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df, write_parquet


def counts(spark, rows):
    df = make_df(
        spark, "source string, lang string, tokenizer string, tokens bigint", rows
    )
    return with_clashing_columns(df).withColumn("n_tokens", df.tokens)


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_token_counts_match_tokenizers_library(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    result_df = count_tokens(
        make_documents_df(spark, EDGE_CASE_ROWS), tokenizer_path(name)
    )
    expected = [
        (doc_id, name[:-5], len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        result_df.selectExpr("doc_id", "split(tokenizer, '@')[0]", "n_tokens"), expected
    )


def test_inserts_deletes_and_updates_are_order_independent_and_idempotent(
    spark, tmp_path
):
    web_row = ("web", "en", "v1", 2**40)
    book_row = ("book", "fr", "v1", 7)
    null_row = (None, None, "v1", None)
    updated_rows = [("web", "de", "v1", 5), ("web", "en", "v2", 9)]
    batches = {
        "gone": build_delete_changes(counts(spark, [book_row])),
        "first": build_insert_changes(
            counts(spark, [web_row, web_row, web_row, book_row, null_row])
        ),
        "recount": build_update_changes(
            counts(spark, [web_row, web_row]), counts(spark, updated_rows)
        ),
    }
    assert all(TokenLedger(spark, tmp_path).commit(*batch) for batch in batches.items())
    assert not any(
        TokenLedger(spark, tmp_path).commit(*batch) for batch in batches.items()
    )
    expected = [
        (*group, 1, n_tokens or 0)
        for *group, n_tokens in (web_row, null_row, *updated_rows)
    ]
    assert_rows_equal(TokenLedger(spark, tmp_path).totals(), expected)


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def fail_move(*_):
        raise OSError("stopped")

    ledger = TokenLedger(spark, tmp_path)
    batch = build_insert_changes(counts(spark, [("a", "en", "v1", 3)]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "move", fail_move)
        ledger.commit("0", batch)
    assert_rows_equal(ledger.totals(), [])
    assert all(ledger.commit(str(batch_id), batch) for batch_id in range(9))
    assert_rows_equal(ledger.totals(), [("a", "en", "v1", 9, 27)])


def test_stream_is_counted_exactly_once_across_restarts_and_batch_commits(
    spark, tmp_path
):
    ledger = TokenLedger(spark, tmp_path / "ledger")
    input_dir = tmp_path / "feed"
    ledger.commit(
        "stream", build_insert_changes(counts(spark, [("book", "fr", "v1", 7)]))
    )
    for doc_id, text in enumerate(["one two", "three four five"]):
        write_parquet(
            input_dir / f"{doc_id}.parquet",
            DOCUMENTS_SCHEMA,
            [(doc_id, text, "en", "web", None)],
        )
        stream_df = spark.readStream.schema(DOCUMENTS_SCHEMA).parquet(str(input_dir))
        ledger.follow(
            build_insert_changes(count_tokens(stream_df, tokenizer_path(BYTE_BPE)))
        ).awaitTermination()
    assert_rows_equal(
        ledger.totals().drop("tokenizer"), [("book", "fr", 1, 7), ("web", "en", 2, 5)]
    )


def test_empty_table(spark, tmp_path):
    ledger = TokenLedger(spark, tmp_path)
    empty_df = count_tokens(make_documents_df(spark, []), tokenizer_path(BYTE_BPE))
    assert ledger.commit("nothing", build_insert_changes(empty_df))
    assert_rows_equal(ledger.totals(), [])
