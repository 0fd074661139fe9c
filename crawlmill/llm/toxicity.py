"""Toxicity scoring with two Kneser-Ney language models, one for toxic and one for ordinary text.

The models share a vocabulary of words that are significantly more frequent in toxic texts. All
other words map to a single out-of-vocabulary token, so their probabilities are shared between the
classes and cancel out. This keeps noise from thousands of ordinary words from masking a few toxic
ones. A text's score is the difference of its two length-normalised log-likelihoods, calibrated to a
probability. The vocabulary and counts are Spark tables that grow with the input, with no size limit.

Words are lower-cased sequences of letters and digits. Texts are not truncated, and a score depends
only on the text. A null text or one without words scores 0. All texts score 0 if no word
discriminates between the classes, for example when one class or all labels are missing.
"""

from collections.abc import Iterator
from functools import partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlmill.llm.arrays import (
    slice_by_bytes,
    find_sorted_indices,
    group_indices,
    positions_in_group,
    release_memory,
    slice_by_size,
    sigmoid,
)
from crawlmill.llm.kneser_ney import (
    CLASSES,
    NGRAM_COLUMNS,
    LanguageModels,
    fit_language_models,
)
from crawlmill.llm.rows import MAX_BROADCAST_ENTRIES, lookup_join, row_key
from crawlmill.llm.words import NON_ALPHANUMERIC, Words, split_words
from crawlmill.relational import skew_aware_join
from crawlmill.workspace import materialize, save_with_metrics

# Lengths are padded by this many words, so that one unusual word cannot dominate a short text.
LENGTH_PADDING = 100

# Differences beyond this many nats per word are scaled logarithmically for calibration.
SOFT_MARGIN = 0.02

# Bytes of text that a task aggregates before emitting partial counts to Spark.
COUNT_BYTES = 1 << 22


class Vocabulary(NamedTuple):
    """A table of word hashes and its row count."""

    words: DataFrame
    size: int

    def ngrams(self, texts: DataFrame) -> DataFrame:
        """Expand ``(row, text, ...)`` into one row per distinct n-gram in each text.

        The text column is replaced by ``(*NGRAM_COLUMNS, n, n_words)``. A small vocabulary is sent
        to every task. A large one is joined, so each text gets only the entries it contains.
        """
        passthrough_ddl = texts.drop("text").schema.toDDL()
        schema = ", ".join(
            [
                passthrough_ddl,
                *[f"{name} bigint" for name in (*NGRAM_COLUMNS, "n", "n_words")],
            ]
        )
        if self.size <= MAX_BROADCAST_ENTRIES:
            sorted_vocab = np.sort(self.words.toArrow()["word"].to_numpy())
            return texts.mapInArrow(
                partial(_count_ngrams, vocabulary=sorted_vocab), schema
            )
        texts = texts.withColumn("hash", F.col("row.hash"))
        doc_words = texts.select("hash", "text").mapInArrow(
            _list_words, "hash bigint, word bigint"
        )
        matched_words = skew_aware_join(doc_words, self.words, "word", "left_semi")
        vocab_by_doc = matched_words.groupBy("hash").agg(
            F.collect_set("word").alias("words")
        )
        texts = skew_aware_join(texts, vocab_by_doc, "hash", "left").drop("hash")
        return texts.mapInArrow(_count_ngrams, schema)


class ToxicityModel(NamedTuple):
    """The vocabulary, the two language models, and their calibration parameters."""

    vocabulary: Vocabulary
    models: LanguageModels
    slope: float = 0.0
    intercept: float = -np.inf

    def scored(self, docs: DataFrame) -> DataFrame:
        """Add the toxicity probability as ``score`` to every ``(doc_id, text, ...)`` row."""
        joined = skew_aware_join(_with_row_key(docs), self._scores(docs), "row", "left")
        doc_cols = [
            F.col("doc")[name].alias(name) for name in docs.columns if name != "score"
        ]
        return joined.select(
            *doc_cols, F.ifnull(F.col("score"), F.lit(0.0)).alias("score")
        )

    def below(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the ``(doc_id, text, ...)`` rows scoring below a positive threshold, unchanged."""
        toxic_keys = (
            self._scores(docs).filter(F.col("score") >= threshold).select("row")
        )
        toxic_keys, metrics = save_with_metrics(materialize, toxic_keys, n=F.count("*"))
        return lookup_join(
            _with_row_key(docs), toxic_keys, metrics["n"], "row", "left_anti"
        ).select("doc.*")

    def _scores(self, docs: DataFrame) -> DataFrame:
        """Return ``(row, score)`` for each distinct document with at least one word."""
        ngrams = materialize(self.vocabulary.ngrams(docs.select(row_key(), "text")))
        log_odds = self.slope * F.col("margin") + self.intercept
        return _compute_margins(self.models, ngrams).select(
            "row", (1 / (1 + F.exp(-log_odds))).alias("score")
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, min_lift: float = 4.0
) -> ToxicityModel:
    """Train on every ``(doc_id, text)`` row labelled 0 or 1 in ``(doc_id, toxic)``.

    An id with both labels is treated as toxic. A vocabulary word must be at least ``min_lift`` times
    as frequent in toxic texts and pass a significance test, however small its share of the corpus.
    """
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS label").filter(
        "label IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    doc_labels, metrics = save_with_metrics(materialize, doc_labels, n=F.count("*"))
    labelled = lookup_join(
        docs.select("doc_id", "text"), doc_labels, metrics["n"], "doc_id"
    )
    labelled = materialize(labelled.select(row_key(), "label", "text"))

    vocabulary = _select_vocabulary(labelled.drop("row"), min_lift)
    ngrams = materialize(vocabulary.ngrams(labelled))
    counts = ngrams.groupBy(*NGRAM_COLUMNS).agg(
        *[F.sum(_value_for_class(name, "n")).alias(name) for name in CLASSES]
    )
    models = fit_language_models(counts, vocabulary.size + 1)
    if not vocabulary.size:
        return ToxicityModel(vocabulary, models)

    histogram = (
        _compute_margins(models, ngrams, "label")
        .groupBy(F.round("margin", 2), "label")
        .count()
    )
    coefficients = _calibrate(*np.array(sorted(histogram.collect())).T)
    return ToxicityModel(vocabulary, models, *coefficients.tolist())


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), F.struct("*").alias("doc"))


def _compute_margins(
    models: LanguageModels, ngrams: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return ``(row, *extra_cols, margin)``, each text's scaled toxic/ordinary log-likelihood ratio."""
    log_ratios = models.probabilities(ngrams.select(*NGRAM_COLUMNS).distinct())
    log_ratios = materialize(
        log_ratios.select(*NGRAM_COLUMNS, F.expr("ln(toxic / ordinary)").alias("odds"))
    )
    # The per-word mean is unaffected by duplicate rows.
    mean = F.sum(F.col("n") * F.col("odds")) / F.sum("n")
    n_words = F.max("n_words")
    margin = F.asinh(mean * n_words / (n_words + LENGTH_PADDING) / SOFT_MARGIN)
    return (
        skew_aware_join(ngrams, log_ratios, NGRAM_COLUMNS)
        .groupBy("row", *extra_cols)
        .agg(margin.alias("margin"))
    )


def _select_vocabulary(labelled: DataFrame, min_lift: float) -> Vocabulary:
    """Select words by testing their document frequencies, discounting duplicate and quoted text."""

    def effective_count(class_name: str) -> Column:
        n_bits = F.bit_count(F.bit_or(_value_for_class(class_name, "settings")))
        n_contexts = F.when(n_bits < 48, -64 * F.log1p(-n_bits / 64))
        return F.least(F.sum(_value_for_class(class_name, "n")), n_contexts).alias(
            class_name
        )

    words = labelled.mapInArrow(
        _count_words, "word bigint, n bigint, settings bigint, label int"
    )
    doc_freqs = [
        F.sum(_value_for_class(name, "n")).alias(f"n_{name}") for name in CLASSES
    ]
    candidates, totals = save_with_metrics(
        lambda df: materialize(df.filter("n_toxic > 1")),
        words.groupBy("word").agg(*map(effective_count, CLASSES), *doc_freqs),
        n_tested=F.count_if(F.col("n_toxic") > 1),
        **{name: F.sum(f"n_{name}") for name in CLASSES},
    )
    if not all(totals.values()):
        return Vocabulary(candidates.select("word").limit(0), 0)
    ordinary_rate, toxic_rate = (F.col(name) / totals[name] for name in CLASSES)
    pooled_rate = (F.col("ordinary") + F.col("toxic")) / (
        totals["ordinary"] + totals["toxic"]
    )
    log_likelihood_ratio = sum(
        F.ifnull(F.col(name) * F.log(rate / pooled_rate), F.lit(0))
        for name, rate in zip(CLASSES, (ordinary_rate, toxic_rate))
    )
    # Correct for multiple testing: raise the threshold so that about one word passes by chance.
    threshold = NormalDist().inv_cdf(1 / (totals["n_tested"] + 20)) ** 2 / 2
    selected = candidates.filter(
        (toxic_rate >= min_lift * ordinary_rate) & (log_likelihood_ratio >= threshold)
    )
    words, metrics = save_with_metrics(
        materialize, selected.select("word"), n=F.count("*")
    )
    return Vocabulary(words, metrics["n"])


def _value_for_class(class_name: str, column: str) -> Column:
    return F.when(F.col("label") == CLASSES.index(class_name), F.col(column)).otherwise(
        0
    )


def _split_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.int32, pa.Array]]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for label in np.arange(len(CLASSES), dtype=np.int32):
            rows = np.flatnonzero(batch["label"].to_numpy() == label)
            for chunk in slice_by_size(sizes[rows], COUNT_BYTES):
                yield label, batch["text"].take(rows[chunk])
                release_memory()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document count and a 64-bit sketch of the words four positions before it."""
    for label, texts in _split_by_class(batches):
        hashes, counts = _split_words_batched(texts)
        doc_indices = group_indices(counts)
        positions = positions_in_group(counts)
        context_hashes = hashes[
            np.arange(len(hashes)) - positions + (positions - 4) % counts[doc_indices]
        ]
        words, word_indices = np.unique(hashes, return_inverse=True)
        sketches = np.zeros(len(words), np.uint64)
        np.bitwise_or.at(sketches, word_indices, np.uint64(1) << (context_hashes >> 58))
        word_doc_keys = np.sort(word_indices * len(counts) + doc_indices)
        doc_freqs = np.bincount(
            word_doc_keys[np.diff(word_doc_keys, prepend=-1) > 0] // len(counts)
        )
        columns = [
            words.view("i8"),
            doc_freqs,
            sketches.view("i8"),
            np.full(len(words), label),
        ]
        yield pa.record_batch(columns, ["word", "n", "settings", "label"])


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch[chunk] for chunk in slice_by_bytes(batch["text"]))
        release_memory()


def _list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        hashes, counts = _split_words_batched(batch["text"])
        doc_words = pa.table(
            {
                "hash": batch["hash"].take(group_indices(counts)),
                "word": hashes.view("i8"),
            }
        )
        yield from doc_words.group_by(
            doc_words.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in each text, using word hashes as tokens.

    Token 0 represents both out-of-vocabulary words and padding at the start of a text.
    """
    for batch in _slice_batches(batches):
        sorted_vocab = (
            np.unique(batch["words"].flatten().to_numpy())
            if vocabulary is None
            else vocabulary
        )
        hashes, counts = _split_words_batched(batch["text"])
        words, positions = hashes.view("i8"), positions_in_group(counts)
        tokens = np.where(
            find_sorted_indices(sorted_vocab, words) < len(sorted_vocab), words, 0
        )
        ngrams = {
            name: np.roll(tokens, n) * (positions >= n)
            for n, name in enumerate(reversed(NGRAM_COLUMNS))
        }
        doc_ngrams = pa.table({"owner": group_indices(counts), **ngrams})
        doc_ngrams = doc_ngrams.group_by(
            doc_ngrams.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        doc_indices = doc_ngrams["owner"].to_numpy()
        passthrough_cols = [
            name for name in batch.column_names if name not in ("text", "words")
        ]
        yield pa.record_batch(
            {name: batch[name].take(doc_indices) for name in passthrough_cols}
            | {name: doc_ngrams[name].to_numpy() for name in NGRAM_COLUMNS}
            | {"n": doc_ngrams["count_all"].to_numpy(), "n_words": counts[doc_indices]}
        )


def _split_words_batched(texts: pa.Array) -> Words:
    """Tokenize in small chunks, because peak memory is many times the size of the output."""
    parts = [
        split_words(texts[chunk], NON_ALPHANUMERIC)
        for chunk in [*slice_by_bytes(texts)] or [slice(0)]
    ]
    return Words(*map(np.concatenate, zip(*parts)))


def _calibrate(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit the Platt scaling slope and intercept to a histogram, running Newton's method to convergence."""
    n_toxic = counts @ labels
    n_ordinary = counts @ (1 - labels)
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    features = np.column_stack([margins, np.ones(len(margins))])

    def loss(coefficients: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ coefficients)
            - targets * (features @ coefficients)
        )

    coefficients = np.zeros(2)
    while True:
        fitted = sigmoid(features @ coefficients)
        hessian = features.T * counts * fitted * (1 - fitted) @ features
        step = np.linalg.lstsq(hessian, features.T @ (counts * (targets - fitted)))[0]
        best = min(
            (coefficients + step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(best) > loss(coefficients) * (1 - 1e-12):
            return coefficients
        coefficients = best
