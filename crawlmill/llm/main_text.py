"""Extract the main text of web pages by sequence labelling (based on Leonhardt et al. 2020).

A bidirectional LSTM labels each leaf block using the whole page as context. Blocks are represented
by their tag path, shape features and hashed words. No manual labels are needed: the model trains on
crawled pages weakly labelled from their semantic markup, and on synthetic pages.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.llm.arrays import slice_by_bytes, counts_to_offsets, group_indices
from crawlmill.llm.html_blocks import (
    BOILERPLATE,
    HEADERS,
    PATH_STEPS,
    Block,
    leaf_blocks,
    path_of,
)
from crawlmill.llm.lstm import UNLABELLED, Weights, fit, logits
from crawlmill.llm.practice_pages import SyntheticPage
from crawlmill.llm.words import NON_ALPHANUMERIC, split_words

WORD_BUCKETS = 128

# One feature per path step and per category of steps, so that rare steps share training signal.
CONTENT = path_of("article main .content")
PATH_FEATURE_MASKS = np.array(
    [*map(path_of, PATH_STEPS), CONTENT, HEADERS, BOILERPLATE & ~HEADERS]
)


def train_labeller(
    pages: DataFrame,
    sample_pages: int = 400,
    sample_blocks: int = 64,
    synthetic_pages: int = 1200,
    epochs: int = 12,
) -> Weights:
    """Fit the labeller on a bounded sample of ``(page_id, url, html)`` rows.

    Up to ``sample_pages`` pages are sampled by hash from the whole table, each contributing up to
    ``sample_blocks`` consecutive blocks. If the table is empty, only synthetic pages are used.
    """
    sample_key = F.pmod(F.xxhash64("page_id", "url"), F.lit(max(pages.count(), 1)))
    sample = (
        pages.select(sample_key.alias("lot"), "html")
        .filter(F.col("lot") < sample_pages)
        .orderBy("lot", "html")
        .limit(sample_pages)
        .mapInArrow(
            partial(_generate_weak_labels, n_blocks=sample_blocks),
            "inputs binary, labels binary",
        )
    )
    examples = [
        (
            np.frombuffer(inputs, np.float32).reshape(len(labels), -1),
            np.frombuffer(labels, np.int8),
        )
        for inputs, labels in sample.collect()
    ]
    return fit([*examples, *_generate_synthetic_examples(synthetic_pages)], epochs)


def extract_main_text(pages: DataFrame, labeller: Weights) -> DataFrame:
    """Replace ``html`` with a ``text`` column containing its main blocks, one per line.

    Long or malformed pages are processed in full. Pages that are null, empty or have no main block
    yield an empty string. Duplicate rows are preserved, and any existing ``text`` is overwritten.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            predictions = (
                predict_main_texts(batch[batch_slice].to_pylist(), labeller)
                for batch_slice in slice_by_bytes(batch)
            )
            yield pa.array(
                chain.from_iterable(predictions), pa.string(), size=len(batch)
            )

    text = F.arrow_udf(extract, "string")("html")
    return pages.drop("text").withColumn("text", text).drop("html")


def predict_main_texts(pages: Sequence[str | None], labeller: Weights) -> list[str]:
    """Return the main text of each page, labelling all pages in one batch."""
    blocks_per_page = [leaf_blocks(html) for html in pages]
    lengths = np.array([len(blocks) for blocks in blocks_per_page])
    is_main = (
        logits(
            labeller, featurize_blocks([*chain.from_iterable(blocks_per_page)]), lengths
        )
        > 0
    )
    return [
        "\n".join(block.text for block in compress(blocks, mask))
        for blocks, mask in zip(
            blocks_per_page, np.split(is_main, counts_to_offsets(lengths)[1:])
        )
    ]


def featurize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Return one row per block: tag path indicators, shape features and hashed word frequencies."""
    texts, paths, link_shares, parent_shares, rises, falls = (
        zip(*blocks) if blocks else [()] * 6
    )
    words = split_words(pa.array(texts, pa.string()), NON_ALPHANUMERIC)
    flat_indices = group_indices(words.counts) * WORD_BUCKETS + (
        words.hashes % WORD_BUCKETS
    ).astype(np.int64)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    columns = [
        np.array(paths, np.int64)[:, None] & PATH_FEATURE_MASKS > 0,
        np.log1p([len(text) for text in texts]) / 2 - 2,
        [text[-1] in ".!?。" for text in texts],
        link_shares,
        parent_shares,
        np.array(rises)[:, None] > np.arange(3),
        np.array(falls)[:, None] > np.arange(3),
        bucket_counts / (words.counts[:, None] + 8),
    ]
    return np.column_stack([np.asarray(column, np.float32) for column in columns])


def labels_from_markup(blocks: Sequence[Block]) -> np.ndarray:
    """Return 1 for main text, 0 for boilerplate and `UNLABELLED` where the markup is ambiguous."""
    paths = np.array([block.path for block in blocks], np.int64)
    in_article = paths & path_of("article") > 0
    is_title = (paths & path_of("h1") > 0) & (paths & CONTENT > 0)
    is_candidate = paths & np.where(is_title, BOILERPLATE & ~HEADERS, BOILERPLATE) == 0
    for in_container in (
        in_article,
        paths & path_of("main") > 0,
        paths & path_of(".content") > 0,
    ):
        if (in_container & is_candidate).any():
            return (in_container & is_candidate).astype(np.int8)
    return np.where(is_candidate, UNLABELLED, 0).astype(np.int8)


def _generate_weak_labels(
    batches: Iterator[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        windows, labels = [], []
        for sample_key, html in zip(batch["lot"], batch["html"]):
            if blocks := leaf_blocks(html.as_py()):
                start = sample_key.as_py() % max(len(blocks) - n_blocks + 1, 1)
                windows.append(blocks[start : start + n_blocks])
                labels.append(
                    labels_from_markup(blocks)[start : start + n_blocks].tobytes()
                )
        if windows:
            inputs = [features.tobytes() for features in _featurize_pages(windows)]
            yield pa.record_batch({"inputs": inputs, "labels": labels})


def _generate_synthetic_examples(
    n_pages: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    pages = [SyntheticPage(index) for index in range(n_pages)]
    blocks_per_page = [leaf_blocks(page.html) for page in pages]
    for page, blocks, features in zip(
        pages, blocks_per_page, _featurize_pages(blocks_per_page)
    ):
        yield features, np.array([block.text in page.main for block in blocks], np.int8)


def _featurize_pages(blocks_per_page: Sequence[Sequence[Block]]) -> list[np.ndarray]:
    features = featurize_blocks([*chain.from_iterable(blocks_per_page)])
    return np.split(features, counts_to_offsets([*map(len, blocks_per_page)])[1:-1])
