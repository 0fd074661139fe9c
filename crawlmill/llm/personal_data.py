"""PII detection by bootstrapped contextual extraction (after Agichtein and Gravano 2000).

Identifiers of a known format are the seeds. The context words around a candidate identifier are its
*patterns*, and the distinct (pattern, instance) pairs of the corpus form a bipartite graph. A
pattern's confidence increases with instances of one kind and decreases with other kinds, plain
numbers and, slightly, unlabelled instances. High-confidence patterns label their unlabelled
instances, which then support further patterns. This repeats until no new instances are found.

Pairs are deduplicated, so duplicate passages add no evidence. Null or empty text has no spans, and
text is never truncated. Rows with a duplicate or null id each get their own result. Other columns
are ignored, and empty input produces no rows.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.llm.arrays import slice_by_bytes, to_buffers
from crawlmill.llm.identifiers import (
    IDENTIFIER_KINDS,
    PLAIN,
    Mention,
    Span,
    find_known_spans,
    mask_spans,
    find_mentions,
)
from crawlmill.llm.rows import ROW_KEY_SCHEMA, lookup_join, row_key
from crawlmill.relational import skew_aware_join
from crawlmill.workspace import materialize, save_with_metrics, estimate_num_partitions

# Span kind for identifiers discovered from context rather than by format.
DISCOVERED_KIND = "identifier"

# Confidence penalties, in instances: per conflicting instance, per unlabelled one, and smoothing.
RIVAL_WEIGHT = 2.0
UNKNOWN_WEIGHT = 0.1
DOUBT = 1.0

_MENTION_SCHEMA = "struct<kind: string, start: int, end: int, instance: string, patterns: array<string>>"
_MENTION_TYPES = [
    pa.string(),
    pa.int32(),
    pa.int32(),
    pa.string(),
    pa.list_(pa.string()),
]


class PersonalData:
    """Detects and redacts personal data in ``(doc_id, text)`` rows by bootstrapping.

    ``patterns`` holds the trusted ``(pattern, kind, confidence)`` rows, and ``discoveries`` the
    lower-cased ``(instance, kind, confidence, generation)`` rows they matched. With the default
    ``min_confidence``, a pattern needs five distinct seeds and no conflicts to discover anything.
    """

    def __init__(self, docs: DataFrame, min_confidence: float = 0.8):
        self._docs = docs
        texts = docs.select(row_key(), "text")
        self._scanned, metrics = save_with_metrics(
            materialize,
            texts.mapInArrow(
                _scan, f"{ROW_KEY_SCHEMA}, mentions array<{_MENTION_SCHEMA}>"
            ),
            n_mentions=F.sum(F.size("mentions")),
        )
        n_partitions = estimate_num_partitions(
            docs.sparkSession, 3 * (metrics["n_mentions"] or 0)
        )
        edges = self._scanned.select(F.inline("mentions")).select(
            F.explode("patterns").alias("pattern"), "instance", "kind"
        )
        edges = materialize(edges.distinct().coalesce(n_partitions))
        self.patterns, self.discoveries = _bootstrap(
            edges, min_confidence, n_partitions
        )

    def spans(self) -> DataFrame:
        """Return ``(doc_id, spans)`` per row; a span is ``(kind, start, end)`` in code points.

        Known-format spans come first, ordered by kind and start. They are followed by every
        occurrence of a discovered instance, regardless of context, labelled `DISCOVERED_KIND`.
        """
        known_spans = F.transform(
            F.filter("mentions", lambda mention: mention.kind.isin(*IDENTIFIER_KINDS)),
            lambda mention: mention.dropFields("instance", "patterns"),
        )
        rows = self._scanned.select("row", known_spans.alias("known"))
        spans = F.concat("known", F.coalesce("added", F.array())).alias("spans")
        return skew_aware_join(rows, self._added(), "row", "left").select(
            "row.doc_id", spans
        )

    def redacted(self) -> DataFrame:
        """Return all input columns, with each span replaced by a tag such as ``[EMAIL]``.

        Known formats are re-detected during masking, so only discovered spans need to be joined.
        """
        discovered_spans, metrics = save_with_metrics(
            materialize, self._added(), n_spans=F.sum(F.size("added"))
        )
        rows = self._docs.select(row_key(), F.struct("*").alias("doc"))
        rows = lookup_join(
            rows, discovered_spans, metrics["n_spans"] or 0, "row", "left"
        )
        candidate_text = F.when(F.col("doc.text").rlike("[0-9@]"), F.col("doc.text"))
        redacted_text = F.coalesce(
            F.arrow_udf(_mask_texts, "string")(candidate_text, "added"), "doc.text"
        )
        return rows.select(
            F.col("doc").withField("text", redacted_text).alias("doc")
        ).select("doc.*")

    def _added(self) -> DataFrame:
        """Return the discovered spans as ``(row, added)``, omitting rows that have none."""
        unlabelled = self._scanned.select("row", F.inline("mentions")).filter(
            "kind IS NULL"
        )
        span = F.struct(F.lit(DISCOVERED_KIND).alias("kind"), "start", "end")
        return (
            skew_aware_join(
                unlabelled, self.discoveries.select("instance"), "instance", "left_semi"
            )
            .groupBy("row")
            .agg(F.sort_array(F.collect_set(span)).alias("added"))
        )


def _bootstrap(
    edges: DataFrame, min_confidence: float, n_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Alternately score patterns and instances. Converges because discoveries are never removed."""
    seeds = edges.filter("kind IS NOT NULL").selectExpr(
        "pattern", "kind", "1D AS confidence"
    )
    candidates = edges.filter("kind IS NULL").select("pattern", "instance")
    discoveries = edges.limit(0).selectExpr(
        "instance", "kind", "1D AS confidence", "0 AS generation"
    )
    for generation in count(1):
        scored_candidates = skew_aware_join(candidates, discoveries, "instance", "left")
        patterns = _score_patterns(
            seeds.union(scored_candidates.select(*seeds.columns))
        )
        trusted_patterns = patterns.filter(F.col("confidence") >= min_confidence)
        unlabelled = scored_candidates.filter("kind IS NULL").select(
            "pattern", "instance"
        )
        new_discoveries = (
            skew_aware_join(unlabelled, trusted_patterns, "pattern")
            .groupBy("instance")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
            .select("instance", "best.kind", "best.confidence", F.lit(generation))
        )
        n_new = F.count_if(F.col("generation") == generation)
        discoveries, metrics = save_with_metrics(
            materialize,
            discoveries.union(new_discoveries).coalesce(n_partitions),
            n_new=n_new,
        )
        if not metrics["n_new"]:
            return trusted_patterns, discoveries


def _score_patterns(votes: DataFrame) -> DataFrame:
    """Aggregate per-instance ``(pattern, kind, confidence)`` votes into one row per pattern."""
    vote_totals = votes.groupBy("pattern").agg(
        F.count_if(F.col("kind").isNull()).alias("unknown"),
        *[
            F.sum(
                F.when(F.col("kind") == kind, F.col("confidence")).otherwise(0)
            ).alias(kind)
            for kind in (*IDENTIFIER_KINDS, PLAIN)
        ],
    )
    support = F.greatest(*IDENTIFIER_KINDS)
    conflicts = sum(map(F.col, (*IDENTIFIER_KINDS, PLAIN))) - support
    penalty = RIVAL_WEIGHT * conflicts + UNKNOWN_WEIGHT * F.col("unknown") + DOUBT
    kind = F.coalesce(
        *[F.when(F.col(kind) == support, kind) for kind in IDENTIFIER_KINDS]
    )
    confidence = support / (support + penalty)
    return vote_totals.select(
        "pattern", kind.alias("kind"), confidence.alias("confidence")
    )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    mentions_type = pa.list_(pa.struct(zip(Mention._fields, _MENTION_TYPES)))
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            texts = batch["text"][row_slice]
            data, offsets = to_buffers(texts)
            digit_or_at_positions = np.flatnonzero(
                (data - ord("0") < 10) | (data == ord("@"))
            )
            candidate_mask = (
                np.diff(np.searchsorted(digit_or_at_positions, offsets)) > 0
            )
            mentions = [
                find_mentions(text.as_py()) if is_candidate else []
                for text, is_candidate in zip(texts, candidate_mask)
            ]
            yield pa.record_batch(
                {
                    "row": batch["row"][row_slice],
                    "mentions": pa.array(mentions, mentions_type),
                }
            )


def _mask_texts(texts: pa.Array, added: pa.Array) -> pa.Array:
    """Mask each text, returning null for those without spans to avoid serializing them back."""

    def mask_text(text: str | None, discovered: list[dict] | None) -> str | None:
        spans = find_known_spans(text or "") + [
            Span(**span) for span in discovered or ()
        ]
        return mask_spans(text, spans) if spans else None

    masked_texts = (
        mask_text(text.as_py(), row_spans.as_py())
        for text, row_spans in zip(texts, added)
    )
    return pa.array(masked_texts, pa.string(), size=len(texts))
