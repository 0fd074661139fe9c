"""Test the MinHash LSH similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlmill.llm.jaccard_join import JaccardJoin
from crawlmill.llm.minhash import Banding, band_hashes, choose_banding, ngrams
from crawlmill.llm.queries import near_duplicate_classes
from crawlmill.llm.words import NON_ALPHANUMERIC, WHITE_SPACE, split_words
from tests import brute_force
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_rows_equal, collect_rows
from tests.support import settings as spark_settings


def shingles(text):
    words = (text or "").lower().split()
    return frozenset(zip(*(words[shift:] for shift in range(5)))) or frozenset(
        [tuple(words)]
    )


def links(texts):
    for (a, left), (b, right) in combinations(enumerate(map(shingles, texts)), 2):
        if 4 * max(len(left), len(right)) <= 5 * min(len(left), len(right)):
            if 5 * len(left & right) >= 4 * len(left | right):
                yield a, b, len(left & right) / len(left | right)


def classes(rows):
    edges = [link[:2] for link in links(text for _, text in rows)]
    degrees = Counter(vertex for edge in edges for vertex in edge)
    components = {
        row: label for row, label, _ in brute_force.components(range(len(rows)), edges)
    }
    ids_by_component = brute_force.successors(
        (components[row], rows[row][0]) for row in components
    )
    return [
        (
            doc_id,
            min(ids_by_component[components[row]] - {None}, default=None),
            degrees[row],
        )
        for row, (doc_id, _) in enumerate(rows)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_sample_matches_brute_force(spark, sample):
    expected = classes(read_stored_rows(sample, "documents", "doc_id", "text"))
    assert_rows_equal(near_duplicate_classes(spark, sample), expected)


def test_tiling_large_group_finds_each_pair_exactly_once(spark):
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(1, 150), rng.randint(1, 4), rng)
        for _ in range(90)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    rows = list(enumerate(texts + texts[:3] * 20))
    with spark_settings(spark, NO_BROADCAST_SETTINGS):
        join = JaccardJoin(make_documents_df(spark, rows), block_texts=16)
        assert_rows_equal(join.classes(), classes(rows))
        representatives = dict(collect_rows(join.representatives()))
        pairs = {
            (*sorted([representatives[a], representatives[b]]), j)
            for a, b, j in links(texts)
        }
        assert_rows_equal(join.pairs(), [(a, b, j) for a, b, j in pairs if a != b])


def test_templated_texts_and_shared_passages_avoid_all_pairs_comparison(spark):
    templated = [
        f"{generate_text(1, 60)} {n} {generate_text(2, 60)}" for n in range(6000)
    ]
    shared_prefix = [
        f"{generate_text(3, 70)} {generate_text(n, 25)}" for n in range(100, 6100)
    ]
    texts = [
        *templated,
        *shared_prefix,
        templated[7] + " more",
        shared_prefix[7] + " more",
    ]
    join = JaccardJoin(make_documents_df(spark, enumerate(texts)))
    assert join._candidates.count() < 1000
    expected = {n: (0, 6000) if n < 6000 else (n, 0) for n in range(12_000)}
    expected |= {12_000: (0, 6000), 6007: (6007, 1), 12_001: (6007, 1)}
    assert_rows_equal(
        join.classes(), [(doc_id, *values) for doc_id, values in expected.items()]
    )


def test_deduplication_finds_transitive_matches_missed_by_pivots(spark):
    rng = random.Random(2)
    texts = [
        apply_random_edits(generate_text(1, 150), rng.randint(1, 5), rng)
        for _ in range(200)
    ]
    for start in range(8):
        texts.append(apply_random_edits(texts[start], 3, rng))
        for _ in range(4):
            texts.append(apply_random_edits(texts[-1], 3, rng))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    with spark_settings(spark, NO_BROADCAST_SETTINGS):
        deduped_df = JaccardJoin(
            make_documents_df(spark, rows), block_texts=16
        ).deduplicated()
        assert_rows_equal(
            deduped_df.select("doc_id"),
            {(class_id,) for _, class_id, _ in classes(rows)},
        )


def test_deduplicating_large_group_limits_replication_across_tiles(spark, monkeypatch):
    rng = random.Random(3)
    original = generate_text(1, 400)
    texts = [apply_random_edits(original, 3, rng) for _ in range(3000)]
    join = JaccardJoin(
        make_documents_df(spark, enumerate([*texts, generate_text(2, 400)])),
        block_texts=64,
    )
    shuffle_counts = []
    original_tiles = JaccardJoin._tiles

    def spy_tiles(*args):
        shuffle_counts.append(
            original_tiles(*args).count().groupBy().sum("count").first()[0] or 0
        )
        return original_tiles(*args)

    monkeypatch.setattr(JaccardJoin, "_tiles", spy_tiles)
    assert_rows_equal(join.deduplicated().select("doc_id"), [(0,), (3000,)])
    join.pairs()
    *dedup_shuffle_counts, pairs_shuffle_count = shuffle_counts
    assert 5 * sum(dedup_shuffle_counts) < pairs_shuffle_count


def test_edge_case_rows_and_pair_at_exact_threshold(spark):
    exact = generate_text(2, 14)
    below = generate_text(3, 13)
    rows = EDGE_CASE_ROWS + [
        (-1, EDGE_CASE_TEXTS[-1].upper() + " more"),
        (None, "lead"),
    ]
    rows += enumerate(
        [exact, exact.rsplit(" ", 2)[0], below, below.rsplit(" ", 2)[0]], 100
    )
    docs_df = make_documents_df(spark, rows)
    expected = classes(rows)
    assert {(101, 100, 1), (103, 103, 0), (3, 0, 4)} <= set(expected)
    join = JaccardJoin(docs_df)
    assert_rows_equal(join.classes(), expected)
    with spark_settings(spark, NO_BROADCAST_SETTINGS):
        deduped_df = join.deduplicated()
    assert deduped_df.columns == docs_df.columns
    canonical_rows = {
        row for row, (doc_id, class_id, _) in zip(rows, expected) if doc_id == class_id
    }
    assert_rows_equal(deduped_df.select("doc_id", "text"), canonical_rows)


def test_empty_table(spark):
    assert_rows_equal(JaccardJoin(make_documents_df(spark, [])).classes(), [])


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert choose_banding(0.8, 0.9999, 192) == Banding(bands=31, rows=6)
    assert choose_banding(1, 0.99, 8) == Banding(bands=1, rows=8)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.999, 16)


def test_band_collision_rate_matches_theoretical_probability():
    texts = [generate_text(seed, 54) for seed in range(600)]
    full_hashes, truncated_hashes = (
        band_hashes(*ngrams(pa.array(batch), 5), Banding(31, 6))
        for batch in (texts, [text.rsplit(" ", 10)[0] for text in texts])
    )
    assert (full_hashes == truncated_hashes).mean() == pytest.approx(0.8**6, abs=0.01)
    assert (full_hashes == truncated_hashes).any(axis=1).all()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from("aaaaaaAbé漢1 \n\u00a0\u2003-\u201c\0"), max_size=40)
    )
)
def test_word_hashes_match_iff_words_match(texts):
    for separators, pattern in ((WHITE_SPACE, r"\S+"), (NON_ALPHANUMERIC, r"\w+")):
        words_per_text = [re.findall(pattern, text.lower()) for text in texts]
        hashes, counts = split_words(pa.array(["skipped", *texts])[1:], separators)
        words = [word for text_words in words_per_text for word in text_words]
        assert counts.tolist() == [len(text_words) for text_words in words_per_text]
        assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
