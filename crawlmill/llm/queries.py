"""Queries that run each operator with its production settings on a full table in ``tables_dir``."""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlmill.llm import sentence_pieces
from crawlmill.llm.chunks import TOKEN_ID
from crawlmill.llm.identifiers import IDENTIFIER_KINDS
from crawlmill.llm.jaccard_join import JaccardJoin
from crawlmill.llm.main_text import extract_main_text, train_labeller
from crawlmill.llm.nearest_neighbours import build_index, nearest_neighbours
from crawlmill.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from crawlmill.llm.personal_data import PersonalData
from crawlmill.llm.top_k import build_sorted_lists, top_inner_products
from crawlmill.llm.toxicity import ToxicityModel, train_toxicity
from crawlmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    extract_crawl_aliases,
    extract_html_aliases,
    filter_urls,
)
from crawlmill.sources.files import exists
from crawlmill.sources.tables import read_tables, table_path

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"

# Default URL rules, as (action, host, path prefix).
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 100 = 0")
    )


def best_scoring_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten integer inner products for each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    return top_inner_products(
        build_sorted_lists(embeddings), embeddings.filter("vec_id % 100 = 0")
    )


BEST_SCORING_EMBEDDINGS_SQL = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, unnest(embedding)::DOUBLE AS x
    FROM embeddings),
whole AS (
    SELECT vec_id, place, try_cast(floor(1024 * x) AS BIGINT) AS x FROM components
    QUALIFY bool_and(coalesce(isfinite(components.x), false)) OVER (PARTITION BY vec_id)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
    FROM whole q JOIN whole c USING (place)
    WHERE q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id GROUP BY 1, 2)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's cluster and link count (Jaccard threshold 0.8, five-word shingles)."""
    return JaccardJoin(read_corpus_table(spark, tables_dir, "documents")).classes()


def distinct_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the documents, keeping the lowest id in each near-duplicate cluster."""
    return JaccardJoin(read_corpus_table(spark, tables_dir, "documents")).deduplicated()


def masked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the documents with personal data replaced by tags."""
    return redact_personal_data(read_corpus_table(spark, tables_dir, "documents"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Redact every row of ``docs`` and recompute ``n_chars`` where the text is not null."""
    n_chars = F.coalesce(F.length("text").cast("bigint"), "n_chars")
    return PersonalData(docs).redacted().withColumn("n_chars", n_chars)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's known-format span counts and digest, and all its spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    detector = PersonalData(read_corpus_table(spark, tables_dir, "documents"))
    return detector.spans().select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate every page against the default URL rules, using the aliases declared in the HTML.

    If the ``urlids`` and ``links`` tables exist, their redirects and canonical links are also used.
    """
    pages = read_corpus_table(spark, tables_dir, "pages")
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["action", "host", "path"])
    )
    aliases = extract_html_aliases(pages)
    crawl_tables = ("urlids", "links")
    if all(exists(spark, table_path(tables_dir, name)) for name in crawl_tables):
        aliases = aliases.union(
            extract_crawl_aliases(*read_tables(spark, tables_dir, *crawl_tables))
        )
    return filter_urls(pages, rules, aliases)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a block labeller and use it to extract the main text of every page."""
    pages = read_corpus_table(spark, tables_dir, "pages").select(
        "page_id", "url", "html"
    )
    texts = extract_main_text(pages, train_labeller(pages))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def sentence_piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document as SentencePiece token ids, including BOS and EOS."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return sentence_pieces.encode(docs, tokenizer_path(PIECE_BPE))


def sentence_piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    model_path = tokenizer_path(PIECE_BPE)
    return sentence_pieces.encode(docs, model_path, round_trip=True).select(
        "doc_id",
        (F.length("ids") / TOKEN_ID.itemsize).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 1,024-token sequences."""
    return build_packing_manifest(read_corpus_table(spark, tables_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed pieces of ``docs``, with their token ids replaced by a checksum."""
    pieces = split_into_pieces(docs, tokenizer_path(BYTE_BPE))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 token ids, with each piece's offset."""
    return build_packed_sequences(read_corpus_table(spark, tables_dir, "documents"))


def build_packed_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs`` into ``(sequence_id, ids, doc_ids, offsets)`` rows."""
    return assemble_sequences(
        pack_pieces(split_into_pieces(docs, tokenizer_path(BYTE_BPE)))
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    scored = fit_toxicity_model(docs, tables_dir).scored(docs)
    scored = scored.select("doc_id", is_held_out().alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_toxicity_model(docs: DataFrame, tables_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs``, excluding the holdout set."""
    labels = read_corpus_table(docs.sparkSession, tables_dir, "labels")
    return train_toxicity(docs, labels.filter(~is_held_out()))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
