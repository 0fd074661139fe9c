"""Incrementally maintained token totals by source, language and tokenizer version.

A *count* is a row ``(doc_id, source, lang, tokenizer, n_tokens)``, and a *change* is a count with a
``sign``. Totals are additive, so the cost of a batch depends only on its size and batches can be
applied in any order.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlmill.llm.chunks import TOKEN_ID
from crawlmill.llm.tokenizer_file import TokenizerFile
from crawlmill.sources.store import Store, Table
from crawlmill.streaming.runner import FAN_IN, start_merge_stream

GROUP_COLUMNS = ("source", "lang", "tokenizer")


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the tokens in each ``(doc_id, text, source, lang)`` row, without truncation.

    Null or empty text has zero tokens. Duplicate rows are each counted; other columns are ignored.
    """
    tokenizer = TokenizerFile(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, ids in tokenizer.encode(batches):
            n_tokens = pc.divide(
                pc.binary_length(ids).cast(pa.int64()), TOKEN_ID.itemsize
            )
            yield rows.drop_columns("text").append_column("n_tokens", n_tokens)

    return (
        docs.selectExpr("bigint(doc_id)", "string(source)", "string(lang)", "text")
        .mapInArrow(
            count_batch_tokens,
            "doc_id bigint, source string, lang string, n_tokens bigint",
        )
        .select(
            "doc_id",
            "source",
            "lang",
            F.lit(tokenizer.version).alias("tokenizer"),
            "n_tokens",
        )
    )


def build_insert_changes(counts: DataFrame) -> DataFrame:
    """Build change records for documents inserted into the corpus."""
    return counts.select(*GROUP_COLUMNS, "n_tokens", F.lit(1).alias("sign"))


def build_delete_changes(counts: DataFrame) -> DataFrame:
    """Build change records for deleted documents from their most recent counts."""
    return counts.select(*GROUP_COLUMNS, "n_tokens", F.lit(-1).alias("sign"))


def build_update_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build change records for documents whose count, source, language or tokenizer changed."""
    return build_delete_changes(before).union(build_insert_changes(after))


def _aggregate_totals(rows: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_documents", "n_tokens")]
    return (
        rows.groupBy(*GROUP_COLUMNS)
        .agg(*sums)
        .filter("n_documents != 0 OR n_tokens != 0")
    )


_TOTALS_TABLE = Table(
    "token_totals",
    "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint",
    _aggregate_totals,
)


def _compute_deltas(changes: DataFrame) -> dict[Table, DataFrame]:
    deltas = changes.select(
        *GROUP_COLUMNS,
        F.col("sign").alias("n_documents"),
        F.expr("sign * bigint(coalesce(n_tokens, 0)) AS n_tokens"),
    )
    return {_TOTALS_TABLE: _aggregate_totals(deltas)}


class TokenLedger:
    """Token totals persisted in a directory. Batch commits are atomic and idempotent.

    A null source or language forms its own group, and a null count adds a document but no tokens.
    Groups whose totals return to zero are dropped. If deletes arrive first, a group's totals are
    negative until the matching inserts arrive. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = Store(spark, path, FAN_IN)

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply a batch, which may be empty; return False if its id was already committed."""
        return self._store.merge(_compute_deltas(changes), f"batch {batch_id}")

    def follow(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Commit each micro-batch of a single change stream, resuming where it left off on restart.

        Without an ``interval``, the query processes all available data and then stops.
        """
        return start_merge_stream(
            changes, lambda batch, _: _compute_deltas(batch), self._store.path, interval
        )

    def totals(self) -> DataFrame:
        """Return ``(source, lang, tokenizer, n_documents, n_tokens)`` as of the last commit."""
        return self._store.read(_TOTALS_TABLE)
