"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Exact duplicates (the same words in the same order) are collapsed into one *text*.
2. Texts are shuffled on their band hashes. The lowest node id in a bucket is its *anchor*.
3. Buckets with the same anchor form a group, so two texts that collide in twenty bands are
   shuffled only once.
4. Large groups are pruned using the n-grams each text shares with any other candidate. A text that
   shares too little, such as only a licence, cannot match. *Equivalent* texts have the same shared
   n-grams and the same number of unique ones, like copies that differ in a date; they have the same
   matches, so one represents them all.
5. The remaining texts are split into blocks, and each pair of blocks in a group forms a *tile*.
6. Each tile verifies its candidates on their full n-gram sets. A pair is assigned to the first band
   in which it collides, so it is verified once, and candidate pairs are never materialized as rows.

Bucket sizes are not capped. Listing or counting the matches among n non-equivalent near-duplicates
takes O(n^2) comparisons, one per pair, spread over tiles of bounded size. Deduplicating them takes
O(n), because texts already known to be in the same cluster need not be compared.

Words are lower-cased and split on whitespace. A text of fewer than n words matches only its exact
duplicates; null, empty and blank texts are duplicates of each other. Rows with duplicate or null
ids are treated as ordinary documents. Other columns are ignored, and empty input returns no rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from crawlmill.functions.numbers import explode_buckets, hash_bucket
from crawlmill.graph.components import connected_components
from crawlmill.llm.arrays import slice_by_bytes, counts_to_offsets
from crawlmill.llm.minhash import (
    Banding,
    band_hashes,
    choose_banding,
    ngrams,
    jaccard_similarities,
)
from crawlmill.llm.rows import ROW_KEY_SCHEMA, lookup_join, row_key
from crawlmill.llm.shared_ngrams import summarise_shared_ngrams
from crawlmill.relational import skew_aware_join, with_group_size
from crawlmill.workspace import materialize, save_with_metrics

# N-gram budget per block. Blocks get fewer than block_texts texts if they would exceed it.
BLOCK_GRAMS = 400_000

# Approximate number of pivots sampled from a large group, as a fraction of the block size.
PIVOT_SHARE = 1 / 8


class JaccardJoin:
    """Find pairs of ``(doc_id, text)`` rows with a Jaccard similarity of at least ``threshold``.

    Bands and rows are chosen, within ``max_hashes`` hash functions, so that a pair exactly at the
    threshold is found with probability ``recall``. Pairs below the threshold never match.
    """

    def __init__(
        self,
        docs: DataFrame,
        n: int = 5,
        threshold: float = 0.8,
        recall: float = 0.9999,
        max_hashes: int = 192,
        block_texts: int = 384,
    ):
        self.banding = choose_banding(threshold, recall, max_hashes)
        self._docs, self._block_texts = docs, block_texts
        self._verify = partial(_verify, n=n, threshold=threshold)
        self._rows = materialize(
            docs.select(row_key(), "text").mapInArrow(
                partial(_compute_signatures, n=n, banding=self.banding),
                f"{ROW_KEY_SCHEMA}, content binary, n_grams bigint, buckets array<bigint>",
            )
        )
        texts = materialize(
            self._rows.groupBy("content")
            .agg(
                F.min("row").alias("row"),
                F.count("*").alias("copies"),
                F.first("n_grams").alias("n_grams"),
                F.first("buckets").alias("buckets"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        candidates = _with_text(_find_lsh_candidates(texts, self.banding.bands), docs)
        self._texts, self._candidates = _prune_candidates(
            texts, candidates, n, threshold, block_texts
        )

    def representatives(self) -> DataFrame:
        """Return ``(doc_id, representative_id)`` for every row.

        The representative is the lowest id among a row's exact duplicates and equivalent texts.
        Rows with the same representative match each other and the same other rows.
        """
        representative_ids = self._texts.select(
            "content", F.col("row.doc_id").alias("representative_id")
        )
        return skew_aware_join(self._rows, representative_ids, "content")[
            "row.doc_id", "representative_id"
        ]

    def pairs(self) -> DataFrame:
        """Return ``(doc_a, doc_b, similarity)`` for each matching pair of `representatives`."""
        verify = self._verify

        def list_pairs(tile: pa.Table) -> pa.Table:
            a, b, similarity = verify(tile)
            ids = tile["doc_id"]
            return pa.table(
                {"a": ids.take(a), "b": ids.take(b), "similarity": similarity}
            )

        return (
            self._tiles(_explode_groups(self._candidates), F.lit(True))
            .applyInArrow(list_pairs, "a bigint, b bigint, similarity double")
            .selectExpr("least(a, b) AS doc_a", "greatest(a, b) AS doc_b", "similarity")
        )

    def classes(self) -> DataFrame:
        """Return ``(doc_id, class_id, n_links)`` for every row.

        ``class_id`` is the lowest ``doc_id`` in the row's cluster (connected component of matches).
        ``n_links`` counts the other rows that this one matches, including exact duplicates.
        """
        rows = self._classes(
            self._links(_explode_groups(self._candidates), F.lit(True))
        )
        return rows.select(
            "row.doc_id", F.col("first.doc_id").alias("class_id"), "n_links"
        )

    def deduplicated(self) -> DataFrame:
        """Return the input row with the lowest id in each cluster, preserving all columns."""
        clustered = self._classes(self._connecting_links())
        keep_flags = clustered.groupBy("row", F.expr("row = first AS stays")).count()
        duplicates, metrics = save_with_metrics(
            materialize,
            keep_flags.filter("NOT stays OR count > 1"),
            n=F.count("*"),
            n_repeated=F.count_if("stays"),
        )
        rows = self._docs.select(row_key(), F.struct("*").alias("doc"))
        deduped = lookup_join(
            rows, duplicates.select("row"), metrics["n"], "row", "left_anti"
        )
        if metrics["n_repeated"]:
            repeated_keys = duplicates.filter("stays").select("row")
            repeated_rows = lookup_join(
                rows, repeated_keys, metrics["n_repeated"], "row", "left_semi"
            )
            deduped = deduped.union(repeated_rows.dropDuplicates(["row"]))
        return deduped.select("doc.*")

    def _classes(self, edges: DataFrame) -> DataFrame:
        """Return each ``row`` with its ``n_links`` in ``edges`` and its cluster's ``first`` row."""
        texts = self._texts.select("node", "content", "row", "copies")
        members = materialize(skew_aware_join(texts, _components(edges), "node"))
        first_rows = members.groupBy("group_id").agg(F.min("row").alias("first"))
        clusters = skew_aware_join(members, first_rows, "group_id").select(
            "content", "n", "first"
        )
        clusters = texts.join(clusters, "content", "left").selectExpr(
            "content",
            "copies - 1 + coalesce(n, 0) AS n_links",
            "coalesce(first, row) AS first",
        )
        return skew_aware_join(self._rows.select("row", "content"), clusters, "content")

    def _connecting_links(self) -> DataFrame:
        """Return a subset of edges sufficient to connect every cluster.

        In a large group, all texts are first compared with a few sampled *pivots*. Texts left
        outside the group's most common cluster are then compared with all others, so no pair that
        could merge two clusters is missed.
        """
        is_large = F.col("n_seats") > self._block_texts
        memberships = with_group_size(
            _explode_groups(self._candidates), "anchor", "n_seats"
        )
        memberships, metrics = save_with_metrics(
            materialize, memberships, n_crowded=F.count_if(is_large)
        )
        is_pivot = (
            hash_bucket("node", F.col("n_seats")) < PIVOT_SHARE * self._block_texts
        )
        edges = self._links(memberships, ~is_large | is_pivot)
        if not metrics["n_crowded"]:
            return edges
        large_groups = materialize(
            memberships.filter(is_large).join(_components(edges), "node", "left")
        )
        cluster_sizes = (
            large_groups.filter("group_id IS NOT NULL")
            .groupBy("anchor", "group_id")
            .count()
        )
        largest_clusters = cluster_sizes.groupBy("anchor").agg(
            F.max_by("group_id", F.struct("count", "group_id")).alias("commonest")
        )
        large_groups = skew_aware_join(large_groups, largest_clusters, "anchor", "left")
        return edges.union(
            self._links(large_groups, F.expr("(group_id = commonest) IS NOT TRUE"))
        )

    def _links(self, memberships: DataFrame, is_active: Column) -> DataFrame:
        """Verify the candidates in `_tiles` and materialize the edges from `_summarise_tile`."""
        verify = self._verify
        return materialize(
            self._tiles(memberships, is_active).applyInArrow(
                lambda tile: _summarise_tile(tile, *verify(tile)[:2]),
                "src bigint, dst bigint, n bigint",
            )
        )

    def _tiles(self, memberships: DataFrame, is_active: Column) -> GroupedData:
        """Build tiles covering every pair within a group that has at least one active member."""
        memberships = memberships.select(
            "anchor", "node", "n_grams", is_active.alias("active")
        )
        active, n_active, n_passive = map(F.col, ("active", "n_active", "n_passive"))

        def count_blocks(condition: Column) -> Column:
            by_grams = F.sum(F.when(condition, F.col("n_grams"))) / BLOCK_GRAMS
            return F.ceil(
                F.greatest(F.count_if(condition) / self._block_texts, by_grams)
            )

        block_counts = memberships.groupBy("anchor").agg(
            count_blocks(active).alias("n_active"),
            count_blocks(~active).alias("n_passive"),
        )
        # The active blocks of a group are numbered first.
        first_block = F.when(active, 0).otherwise(n_active)
        stop_block = F.when(active, n_active).otherwise(n_active + n_passive)
        n_tiles = F.when(active, n_active + n_passive).otherwise(n_active)
        return (
            skew_aware_join(memberships, block_counts.filter(n_active > 0), "anchor")
            .join(self._candidates, "node")
            .select(
                *("anchor", "node", "row.doc_id", "copies", "anchors", "text"),
                (first_block + hash_bucket("node", stop_block - first_block)).alias(
                    "block"
                ),
                explode_buckets(n_tiles).alias("other"),
            )
            .withColumns(
                {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
            )
            .groupBy("anchor", "low", "high")
        )


def _explode_groups(candidates: DataFrame) -> DataFrame:
    """Return one row per (text, group) membership."""
    return candidates.select("node", "n_grams", F.explode("groups").alias("anchor"))


def _components(edges: DataFrame) -> DataFrame:
    """Return each matched ``node`` with its component's ``group_id`` and its match count ``n``."""
    match_counts = edges.groupBy(F.col("src").alias("node")).agg(F.sum("n").alias("n"))
    return connected_components(match_counts, edges.select("src", "dst")).join(
        match_counts, "node"
    )


def _find_lsh_candidates(texts: DataFrame, n_bands: int) -> DataFrame:
    """Return the texts that share an LSH bucket, with their per-band anchors and their groups."""
    entries = texts.select("node", F.posexplode("buckets").alias("band", "bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("anchor"), F.count("*").alias("n_texts"))
        .filter("n_texts > 1")
    )
    by_band = F.map_from_entries(F.collect_list(F.struct("band", "anchor"))).alias(
        "by_band"
    )
    node_anchors = (
        skew_aware_join(entries, shared_buckets, "bucket").groupBy("node").agg(by_band)
    )
    anchors = F.transform(
        F.sequence(F.lit(0), F.lit(n_bands - 1)),
        lambda band: F.coalesce(F.try_element_at("by_band", band), "node"),
    )
    return texts.join(node_anchors, "node").select(
        *("node", "row", "copies", "n_grams"),
        anchors.alias("anchors"),
        F.array_distinct(F.map_values("by_band")).alias("groups"),
    )


def _with_text(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    candidates, metrics = save_with_metrics(materialize, candidates, n=F.count("*"))
    texts = lookup_join(
        docs.select(row_key(), "text"), candidates["row", "node"], metrics["n"], "row"
    )
    return materialize(
        candidates.join(texts.drop("row").dropDuplicates(["node"]), "node")
    )


def _prune_candidates(
    texts: DataFrame, candidates: DataFrame, n: int, threshold: float, block_texts: int
) -> tuple[DataFrame, DataFrame]:
    """Prune large groups and return the updated ``(texts, candidates)``.

    Equivalent texts are merged into one node, and candidates that cannot match are dropped.
    """
    memberships = _explode_groups(candidates)

    def semi_join_memberships(keys: DataFrame, on: str, column: str) -> DataFrame:
        return (
            skew_aware_join(memberships, keys, on, "left_semi")
            .select(column)
            .distinct()
        )

    large_groups = (
        memberships.groupBy("anchor").count().filter(F.col("count") > block_texts)
    )
    large_group_nodes, metrics = save_with_metrics(
        materialize,
        semi_join_memberships(large_groups, "anchor", "node"),
        n=F.count("*"),
    )
    if not metrics["n"]:
        return texts, candidates
    neighbours = semi_join_memberships(
        semi_join_memberships(large_group_nodes, "node", "anchor"), "anchor", "node"
    )
    neighbour_texts = candidates.join(neighbours, "node").select(
        "node", "n_grams", "text"
    )
    neighbour_texts, metrics = save_with_metrics(
        materialize, neighbour_texts, n_grams=F.sum("n_grams")
    )
    overlap_stats = materialize(
        summarise_shared_ngrams(neighbour_texts, n, metrics["n_grams"])
        .join(large_group_nodes, "node")
        .join(candidates.select("node", "row", "copies"), "node")
    )

    n_shared = F.col("n_shared")
    n_private = F.col("n_private")
    below_threshold = overlap_stats.filter(
        n_shared / (n_shared + n_private) < threshold
    ).select("node")
    equivalent_texts = overlap_stats.filter(
        n_shared / (n_shared + 2 * n_private) >= threshold
    )
    merge_aggs = {
        "node": F.min_by("node", "row"),
        "row": F.min("row"),
        "copies": F.sum("copies"),
    }
    representative = F.struct(
        *[value.alias(name) for name, value in merge_aggs.items()]
    ).alias("family")
    representatives = equivalent_texts.groupBy("shared", "n_private").agg(
        representative
    )
    node_mapping = skew_aware_join(
        equivalent_texts, representatives, ["shared", "n_private"]
    ).select("node", "family")
    node_mapping = materialize(node_mapping)

    merged_columns = {name: F.coalesce(f"family.{name}", name) for name in merge_aggs}
    remaining = candidates.join(below_threshold, "node", "left_anti").join(
        node_mapping, "node", "left"
    )
    return (
        texts.join(node_mapping, "node", "left").withColumns(merged_columns),
        remaining.filter("family IS NULL OR family.node = node").withColumns(
            merged_columns
        ),
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], n: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in slice_by_bytes(batch["text"]):
            ngram_hashes, counts = ngrams(batch["text"][batch_slice], n)
            hashes_per_text = np.split(ngram_hashes, counts_to_offsets(counts)[1:-1])
            yield pa.record_batch(
                {
                    "row": batch["row"][batch_slice],
                    "content": [
                        xxhash.xxh3_128_digest(hashes) for hashes in hashes_per_text
                    ],
                    "n_grams": counts,
                    "buckets": list(band_hashes(ngram_hashes, counts, banding)),
                }
            )


def _verify(
    tile: pa.Table, n: int, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the matches assigned to this tile as two row index arrays and their similarities."""
    anchor, low, high = (tile[name][0].as_py() for name in ("anchor", "low", "high"))
    blocks = tile["block"].to_numpy()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    anchors = (
        tile["anchors"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    collisions = anchors[left, None] == anchors[right]
    is_assigned = collisions.any(axis=2) & (
        anchors[left[:, None], collisions.argmax(axis=2)] == anchor
    )
    a, b = np.nonzero(np.triu(is_assigned, 1) if low == high else is_assigned)
    if not len(a):
        return a, b, np.zeros(0)
    similarity = jaccard_similarities(
        *ngrams(tile["text"].combine_chunks(), n), left, right
    )[a, b]
    is_match = similarity >= threshold
    return left[a[is_match]], right[b[is_match]], similarity[is_match]


def _summarise_tile(tile: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Return each matched text's lowest connected node in this tile and its matching row count."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    src = np.concatenate([a, b])
    dst = np.concatenate([b, a])
    match_counts = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
    component_ids = nodes.copy()
    while (component_ids[a] != component_ids[b]).any():
        np.minimum.at(component_ids, src, component_ids[dst])
    return pa.table({"src": nodes, "dst": component_ids, "n": match_counts}).filter(
        match_counts > 0
    )
