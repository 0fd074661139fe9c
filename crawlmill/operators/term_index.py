"""An inverted index over titles, headings and descriptions, scored with BM25."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.tags import DESCRIPTION, TITLE, words
from crawlmill.relational import skew_aware_join, with_group_size
from crawlmill.workspace import materialize, save_with_metrics

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def page_term_index(page_tags: DataFrame) -> DataFrame:
    """Return ``(term, url_id, n_hits, n_pages, score)`` for each term in a page's distinct tags."""
    tags = page_tags.filter(F.col("tag_type").between(TITLE, DESCRIPTION))
    texts = tags.select("url_id", "tag_type", "text").dropna().distinct()
    term_counts = materialize(
        texts.select(F.explode(words()).alias("term"), "url_id")
        .groupBy("term", "url_id")
        .agg(F.count("*").alias("n_hits"))
    )
    doc_lengths, metrics = save_with_metrics(
        materialize,
        term_counts.groupBy("url_id").agg(F.sum("n_hits").alias("length")),
        n_ids=F.count("*"),
        mean_length=F.avg("length"),
    )
    term_freq = F.col("n_hits")
    doc_freq = F.col("n_pages")
    idf = F.log1p((metrics["n_ids"] - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = (
        1
        - LENGTH_WEIGHT
        + LENGTH_WEIGHT * F.col("length") / F.lit(metrics["mean_length"])
    )
    score = idf * (SATURATION + 1) * term_freq / (term_freq + SATURATION * length_norm)
    return skew_aware_join(
        with_group_size(term_counts, "term", "n_pages"), doc_lengths, "url_id"
    ).select("term", "url_id", "n_hits", "n_pages", score.alias("score"))
