"""Test the language models against the Kneser-Ney formula and toxicity scores on held-out data."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlmill.llm import kneser_ney
from crawlmill.llm.queries import toxicity_scores
from crawlmill.llm.toxicity import train_toxicity
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_stored_rows,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    collect_rows,
    sample_tables_dir,
    settings,
    write_parquet,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_labelled_texts():
    """Return texts and their labels. Every fourth text contains synthetic insults."""
    insults = [" Grobnik snarf, you grobnik!" * (n % 4 == 0) for n in range(120)]
    texts = [
        (1000 + n, generate_text(n, 60, 300) + insult)
        for n, insult in enumerate(insults)
    ]
    return texts, [(1000 + n, int(bool(insult))) for n, insult in enumerate(insults)]


def test_held_out_precision_and_recall_on_sample(spark):
    tables_dir = sample_tables_dir("sf0.1")
    labels = dict(read_stored_rows(tables_dir, "labels", "doc_id", "toxic"))
    rows = collect_rows(toxicity_scores(spark, tables_dir))
    assert len(rows) == len(read_stored_rows(tables_dir, "documents", "doc_id"))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    confusion_matrix = Counter(
        (labels[row[0]], row[3]) for row in rows if row[1] and row[0] in labels
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] > 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path):
    texts, labels = make_labelled_texts()
    flipped_labels = [
        (doc_id, toxic ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, toxic in labels
    ]
    for name, label_rows in (("one", labels), ("other", flipped_labels)):
        rows = [
            (*text, name, str(toxic), toxic)
            for text, (_, toxic) in zip(texts, label_rows)
        ]
        write_parquet(tmp_path / name / "documents.parquet", DOCUMENTS_SCHEMA, rows)
        write_parquet(tmp_path / name / "labels.parquet", LABELS_SCHEMA, label_rows)
    expected = collect_rows(toxicity_scores(spark, tmp_path / "one"))
    assert_rows_equal(toxicity_scores(spark, tmp_path / "other"), expected)


def test_handles_edge_case_rows_noisy_labels_and_duplicate_toxic_texts(spark):
    texts, labels = make_labelled_texts()
    duplicates = [
        (2000 + n, "grobnik snarf said the rare heron by the lake") for n in range(60)
    ]
    labels += [(doc_id, 1) for doc_id, _ in duplicates] + [
        (0, 1),
        (1, 0),
        (None, 1),
        (1001, None),
    ]
    docs = make_documents_df(spark, texts + duplicates + EDGE_CASE_ROWS)
    model = train_toxicity(
        docs,
        make_df(spark, LABELS_SCHEMA, labels + labels[:5] + [(1000, 0), (1002, 7)]),
    )
    toxic_text = generate_text(999, 40, 300) + " GROBNIK... snarf? you, grobnik"
    eval_rows = [(-1, "the rare heron by the lake"), (-2, toxic_text)]
    scores = collect_rows(
        model.scored(make_documents_df(spark, EDGE_CASE_ROWS + eval_rows)).select(
            "doc_id", "score"
        )
    )
    assert len(scores) == len(EDGE_CASE_ROWS) + 2
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [-2]
    assert {doc_id for doc_id, score in scores if score == 0} == {0, 1, 2, 3, 9}


@pytest.mark.parametrize("n_rows, labels", [(0, []), (8, [(1000, 1), (1004, 1)])])
def test_scores_are_zero_when_a_training_class_is_missing(spark, n_rows, labels):
    docs = make_documents_df(spark, make_labelled_texts()[0][:n_rows])
    model = train_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert_rows_equal(model.scored(docs).select("score"), [(0.0,)] * n_rows)


def test_detects_rare_insult_in_large_corpus(spark, tmp_path):
    # The insults are synthetic. "zorvak" occurs only 12 times in 7 million words of toxic text.
    train_ids = [n for n in range(18_000) if zlib.crc32(str(n).encode()) % 5][:14_000]
    insults = ["zorvak"] * 12 + ["grobnik"] * 6988 + [""] * 7000
    prefixes = [
        (n, f"{generate_text(n, 4, 1000)} {insult}")
        for n, insult in zip(train_ids, insults)
    ]
    filler = F.lit("".join(f" f{n}" for n in range(1000)))
    docs = (
        make_documents_df(spark, prefixes)
        .repartition(8)
        .withColumn("text", F.concat("text", filler))
    )
    eval_docs = make_documents_df(
        spark, [(-1, "f1 f2 zorvak f3 f4"), (-2, "f1 f2 heron f3 f4")]
    )
    docs.union(eval_docs).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(n, int(bool(insult))) for n, insult in zip(train_ids, insults)]
    write_parquet(tmp_path / "labels.parquet", LABELS_SCHEMA, labels)
    actual = toxicity_scores(spark, tmp_path).filter("doc_id < 0")
    assert_rows_equal(actual.select("doc_id", "predicted"), [(-1, 1), (-2, 0)])


def test_scores_are_unchanged_when_vocabulary_exceeds_broadcast_limit(
    spark, monkeypatch
):
    texts, labels = make_labelled_texts()
    docs = make_documents_df(spark, texts + texts[:2] + EDGE_CASE_ROWS)
    labels = make_df(spark, LABELS_SCHEMA, labels)
    expected = collect_rows(
        train_toxicity(docs, labels).scored(docs).select("doc_id", "score")
    )
    monkeypatch.setattr("crawlmill.llm.toxicity.MAX_BROADCAST_ENTRIES", 0)
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert_rows_equal(
            train_toxicity(docs, labels).scored(docs).select("doc_id", "score"),
            expected,
        )


def test_kneser_ney_probabilities_match_reference_and_sum_to_one(spark):
    rng, vocab_size = random.Random(7), 6
    counts_by_class = [
        Counter(tuple(rng.choices(range(5), weights, k=3)) for _ in range(150))
        for weights in ([9, 3, 1, 1, 0], [2, 1, 1, 5, 5])
    ]

    def count_continuations(counts):
        return Counter(ngram[1:] for ngram in counts)

    def reference_probability(counts, ngram):
        if not ngram[1:]:
            pooled_counts = count_continuations(
                count_continuations(counts_by_class[0])
            ) + count_continuations(count_continuations(counts_by_class[1]))
            lower_order_prob = (pooled_counts[ngram] + 1) / (
                pooled_counts.total() + vocab_size
            )
        else:
            lower_order_prob = reference_probability(
                count_continuations(counts), ngram[1:]
            )
        context_counts = [n for other, n in counts.items() if other[:-1] == ngram[:-1]]
        smoothed_count = (
            max(counts[ngram] - 0.75, 0) + 0.75 * len(context_counts) * lower_order_prob
        )
        return (
            smoothed_count / sum(context_counts) if context_counts else lower_order_prob
        )

    ngrams = list(np.ndindex(vocab_size, vocab_size, vocab_size))
    rows = [
        (*ngram, counts_by_class[0][ngram], counts_by_class[1][ngram])
        for ngram in ngrams
    ]
    columns = (*kneser_ney.NGRAM_COLUMNS, *kneser_ney.CLASSES)
    counts_df = make_df(spark, ", ".join(f"{name} bigint" for name in columns), rows)
    models = kneser_ney.fit_language_models(
        counts_df.filter("ordinary + toxic > 0"), vocab_size
    )
    actual = np.array(sorted(collect_rows(models.probabilities(counts_df))))[:, 3:]
    assert actual.reshape(-1, vocab_size, 2).sum(axis=1) == pytest.approx(1)
    expected = np.array(
        [
            [reference_probability(counts, ngram) for counts in counts_by_class]
            for ngram in ngrams
        ]
    )
    assert np.allclose(actual, expected)
