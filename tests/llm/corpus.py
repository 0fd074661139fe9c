"""Small test datasets for the corpus operators. All text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Column names that the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = "row doc spans score label ids block node length piece rank host dim n n_tokens".split()


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(f"w{word_id}".translate(_DIGITS_AS_LETTERS) for word_id in word_ids)


_DIGITS_AS_LETTERS = str.maketrans("0123456789", "aeioulnrst")

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "\n\t ",
        "a",
        " lead",
        "trail ",
        "a  b   c  ",
        "x\n y \n\nz",
        " " * 70,
    ],
    *[
        "it's 12 345",
        "\u2581x\u2581\u2581y \u2581",
        "<s> </s> <unk>",
        "a <|endoftext|> b",
        "\0 a",
    ],
    *["É ü 漢字 \U0001f600", "a \u00a0b\u00a0 c \u2003 d\u3000"],
    *["\ufb01 \u0301e \u00a9 \u20ac", "x" * 30_000, generate_text(0, 60_000)],
]

# One row per edge-case text, plus two duplicate rows, a duplicate id with new text, and a null id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, "a"),
    (4, "a"),
    (5, "another text"),
    (None, "no id"),
]


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("clash") for name in CLASHING_COLUMNS})


def make_documents_df(spark, rows):
    """Build documents from ``(doc_id, text)`` rows, with null metadata and `CLASHING_COLUMNS`."""
    padded_rows = [(doc_id, text, None, None, None) for doc_id, text in rows]
    return with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, padded_rows))


def make_embeddings_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id bigint, embedding array<float>", rows)
    )


def make_pages_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def read_stored_rows(tables_dir, table_name, *columns):
    table = pq.read_table(
        Path(tables_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))
