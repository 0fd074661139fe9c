"""Two interpolated Kneser-Ney trigram models that back off to one shared distribution.

N-gram counts are not pruned. They are stored in Spark tables and looked up with joins.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlmill.relational import skew_aware_join
from crawlmill.workspace import materialize, save_with_metrics

CLASSES = ("ordinary", "toxic")

# Token columns of an n-gram. Lower-order n-grams use the trailing columns.
NGRAM_COLUMNS = ("first", "second", "third")

DISCOUNT = 0.75


class LanguageModels(NamedTuple):
    """Count tables per n-gram order (unigrams first), unigram totals and the vocabulary size."""

    orders: list[DataFrame]
    totals: dict[str, int]
    n_tokens: int

    def probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return ``(*NGRAM_COLUMNS, *CLASSES)`` with P(last token | context) for each class."""
        rows = ngrams.select(*NGRAM_COLUMNS)
        for n, counts in enumerate(self.orders, 1):
            observed_counts = counts.withColumnsRenamed(
                {name: f"seen_{name}" for name in CLASSES}
            )
            rows = skew_aware_join(rows, observed_counts, NGRAM_COLUMNS[-n:], "left")
            if context := NGRAM_COLUMNS[-n:-1]:
                context_aggs = [
                    total.alias(name) for name, total in _context_totals().items()
                ]
                rows = skew_aware_join(
                    rows, counts.groupBy(*context).agg(*context_aggs), context, "left"
                )
            else:
                pooled_total = self.n_tokens + sum(
                    self.totals[f"all_{name}"] for name in CLASSES
                )
                base_probability = (
                    1 + sum(map(_observed_count, CLASSES))
                ) / pooled_total
                totals = {name: F.lit(total) for name, total in self.totals.items()}
                rows = rows.withColumns(
                    totals | dict.fromkeys(CLASSES, base_probability)
                )
            rows = rows.select(*NGRAM_COLUMNS, *map(_interpolated_probability, CLASSES))
        return rows


def fit_language_models(counts: DataFrame, n_tokens: int) -> LanguageModels:
    """Fit both models from counts with one ``(*NGRAM_COLUMNS, *CLASSES)`` row per trigram."""
    continuations = [F.count_if(F.col(name) > 0).alias(name) for name in CLASSES]
    trigrams = materialize(counts)
    bigrams = materialize(trigrams.groupBy(*NGRAM_COLUMNS[1:]).agg(*continuations))
    unigrams = bigrams.groupBy(NGRAM_COLUMNS[-1]).agg(*continuations)
    unigrams, totals = save_with_metrics(materialize, unigrams, **_context_totals())
    totals = {name: total or 0 for name, total in totals.items()}
    return LanguageModels([unigrams, bigrams, trigrams], totals, n_tokens)


def _context_totals() -> dict[str, Column]:
    """Return per-class aggregates for a context's frequency and number of distinct next tokens."""
    distinct_counts = {f"kinds_{name}": F.count_if(F.col(name) > 0) for name in CLASSES}
    return {f"all_{name}": F.sum(name) for name in CLASSES} | distinct_counts


def _observed_count(name: str) -> Column:
    return F.ifnull(F.col(f"seen_{name}"), F.lit(0))


def _interpolated_probability(name: str) -> Column:
    """Return the class's next-order probability. Unseen contexts keep the lower-order value."""
    total = F.col(f"all_{name}")
    discounted = F.try_divide(
        F.greatest(_observed_count(name) - DISCOUNT, F.lit(0.0)), total
    )
    backoff = F.try_divide(DISCOUNT * F.col(f"kinds_{name}"), total)
    return (
        F.ifnull(discounted, F.lit(0.0)) + F.ifnull(backoff, F.lit(1.0)) * F.col(name)
    ).alias(name)
