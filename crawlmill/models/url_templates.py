"""URL templates such as ``/blog/{n}/{name}.html?page``, learned from paths and tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.fetches import is_failed, status_class
from crawlmill.functions.numbers import truncated_mean
from crawlmill.functions.tags import DESCRIPTION, H1, H2, TITLE, words
from crawlmill.functions.urls import (
    strip_query_and_fragment,
    file_extension,
    lower_case,
    query_string,
)
from crawlmill.operators.pages import get_latest_fetches, select_pages
from crawlmill.relational import skew_aware_join
from crawlmill.workspace import materialize

TAG_FLAGS = {
    "has_title": TITLE,
    "has_h1": H1,
    "has_h2": H2,
    "has_description": DESCRIPTION,
}

# Minimum share of a slot's pages for a word to count as frequent. The threshold for first
# directories is lower because a site has more sections than page types.
MIN_SECTION_SHARE, MIN_WORD_SHARE = 0.002, 0.05

# A slot is low-cardinality if its frequent words cover at least this share of its pages.
MIN_COVERAGE = 0.8

# A word indicates a distinct page type if, for any tag, coverage on its pages differs from the
# rest of the slot by at least this much.
MIN_TAG_CONTRAST = 0.6

# Minimum share of valid hex strings for a slot to be classified as hexadecimal.
MIN_HEX_SHARE = 0.95


def page_templates(
    urlids: DataFrame, page_tags: DataFrame, min_pages: int = 10
) -> DataFrame:
    """Return ``(url_id, path, template)`` and the `TAG_FLAGS` for every page.

    Paths with the same depth, extension and set of query parameters share a *shape*, and a *slot*
    is a segment position in a shape; all first directories share one slot. A segment value (*word*)
    that occurs in a slot on at least ``min_pages`` pages is kept as a literal if

    * it is a frequent first directory, or dominates its slot within one first directory,
    * it is frequent in a low-cardinality slot, unless its pages repeat it in their tags, which
      suggests that it is the page topic, or
    * its pages differ in tag coverage from the rest of the slot.

    Any other word becomes ``{hex}`` if the slot is classified as hexadecimal, otherwise ``{n}`` or
    ``{name}``.
    """
    tag_flags = page_tags.groupBy("url_id").agg(
        *[
            F.max((F.col("tag_type") == tag).cast("int")).alias(f)
            for f, tag in TAG_FLAGS.items()
        ]
    )
    pages = materialize(
        select_pages(urlids, "path")
        .join(tag_flags, "url_id", "left")
        .fillna(0, list(TAG_FLAGS))
    )
    segments = path_words = materialize(_path_words(pages, page_tags))
    slot_keys = ["shape", "position"]
    word = F.col("word")
    scopes = [
        ("site", slot_keys, _find_site_literals),
        ("dir", [*slot_keys, "dir"], _find_dir_literals),
    ]
    for scope, keys, find_literals in scopes:
        word_stats, slot_stats = _count_slot_words(path_words, keys)
        hex_slots = slot_stats.filter("is_hex").select(
            *keys, F.lit(True).alias(f"hex_in_{scope}")
        )
        candidates = word_stats.filter((F.col("n") >= min_pages) & ~_is_decimal(word))
        literals = skew_aware_join(candidates, slot_stats.filter("NOT is_hex"), keys)
        literals = find_literals(literals).select(
            *keys, "word", F.lit(True).alias(f"fixed_in_{scope}")
        )
        segments = skew_aware_join(segments, hex_slots, keys, "left")
        segments = skew_aware_join(segments, literals, [*keys, "word"], "left")
    template_part = (
        F.when((word == "") | F.col("fixed_in_site") | F.col("fixed_in_dir"), word)
        .when(
            (F.col("hex_in_site") | F.col("hex_in_dir")) & _could_be_hex(word), "{hex}"
        )
        .when(_is_decimal(word), "{n}")
        .otherwise("{name}")
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("position", template_part.alias("part")))
    )
    stems = segments.groupBy("url_id").agg(
        F.array_join(sorted_parts["part"], "/").alias("stem")
    )
    template = F.concat("stem", _path_suffix()).alias("template")
    return pages.join(stems, "url_id").select(*pages.columns, template)


def _path_suffix() -> Column:
    """Return the file extension followed by the sorted query parameter names."""
    params = F.split(lower_case(query_string()), "&")
    names = F.array_remove(
        F.transform(params, lambda p: F.substring_index(p, "=", 1)), ""
    )
    joined_names = F.array_join(F.array_sort(F.array_distinct(names)), "&")
    return F.concat_ws("?", file_extension(), F.nullif(joined_names, F.lit("")))


def _path_words(pages: DataFrame, page_tags: DataFrame) -> DataFrame:
    """Explode paths to one row per segment; ``echoed`` is 1 if the page's tags contain the word."""
    path = strip_query_and_fragment()
    segments = F.split(
        lower_case(F.left(path, F.length(path) - F.length(file_extension()))), "/"
    )
    exploded = pages.select(
        "*", segments.alias("segments"), _path_suffix().alias("ending")
    ).select(
        *("url_id", *TAG_FLAGS),
        F.size("segments").alias("depth"),
        F.xxhash64(F.size("segments"), "ending").alias("shape"),
        F.xxhash64(F.get("segments", 1)).alias("dir"),
        F.posexplode("segments").alias("position", "word"),
    )
    is_first_dir = (F.col("position") == 1) & (F.col("depth") > 2)
    tag_words = page_tags.select(
        "url_id", F.explode(words()).alias("word"), F.lit(1).alias("echoed")
    )
    return (
        exploded.withColumn("shape", F.when(is_first_dir, 0).otherwise(F.col("shape")))
        .join(tag_words.distinct(), ["url_id", "word"], "left")
        .fillna({"echoed": 0})
    )


def _count_slot_words(
    path_words: DataFrame, slot_keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return page counts aggregated by slot and word, and by slot."""
    word_stats = materialize(
        path_words.groupBy(*slot_keys, "word").agg(
            F.count("*").alias("n"),
            *[F.sum(name).alias(name) for name in ("echoed", *TAG_FLAGS)],
        )
    )
    word = F.col("word")
    is_hex = (
        (
            F.sum(F.col("n") * _could_be_hex(word).cast("int"))
            >= MIN_HEX_SHARE * F.sum("n")
        )
        & F.bool_or(_could_be_hex(word) & word.rlike("[0-9]"))
        & F.bool_or(_could_be_hex(word) & ~_is_decimal(word))
        & (F.count("*") > 1)
    )
    totals = [F.sum(name).alias(f"slot_{name}") for name in ("n", *TAG_FLAGS)]
    return word_stats, materialize(
        word_stats.groupBy(*slot_keys).agg(is_hex.alias("is_hex"), *totals)
    )


def _find_site_literals(common: DataFrame) -> DataFrame:
    n = F.col("n")
    share = F.col("n") / F.col("slot_n")
    frequent_words = common.filter(share >= MIN_WORD_SHARE).groupBy("shape", "position")
    coverage = frequent_words.agg(F.sum(share).alias("coverage"))
    is_frequent_category = (share >= MIN_WORD_SHARE) & (
        F.col("coverage") >= MIN_COVERAGE
    )
    tag_contrasts = [
        F.abs(F.col(flag) / n - F.expr(f"try_divide(slot_{flag} - {flag}, slot_n - n)"))
        for flag in TAG_FLAGS
    ]
    return skew_aware_join(common, coverage, ["shape", "position"], "left").filter(
        (F.col("shape") == 0) & (share >= MIN_SECTION_SHARE)
        | is_frequent_category & (2 * F.col("echoed") < n)
        | (F.greatest(*tag_contrasts) >= MIN_TAG_CONTRAST) & (share >= MIN_WORD_SHARE)
    )


def _find_dir_literals(common: DataFrame) -> DataFrame:
    return common.filter(
        (F.col("position") > 1) & (F.col("n") >= MIN_COVERAGE * F.col("slot_n"))
    )


def _is_decimal(word: Column) -> Column:
    return word.rlike(r"\A[0-9]+\z")


def _could_be_hex(word: Column) -> Column:
    return word.rlike(r"\A[0-9a-f]+\z")


def url_template_discovery(
    urlids: DataFrame, urlinfos: DataFrame, page_tags: DataFrame, min_pages: int = 10
) -> DataFrame:
    """Aggregate page counts, HTTP status, latency and tag coverage per template.

    Every page belongs to exactly one template.
    """
    return (
        page_templates(urlids, page_tags, min_pages)
        .join(get_latest_fetches(urlinfos, "http_code", "delay_ms"), "url_id", "left")
        .groupBy("template")
        .agg(
            F.min_by("path", "url_id").alias("example_path"),
            F.count("*").alias("n_pages"),
            F.count("http_code").alias("n_fetched"),
            F.count_if(status_class() == "2xx").alias("n_ok"),
            F.count_if(status_class() == "3xx").alias("n_redirected"),
            F.count_if(is_failed()).alias("n_failed"),
            truncated_mean("delay_ms").alias("avg_delay_ms"),
            F.percentile_approx("delay_ms", 0.5).alias("median_delay_ms"),
            F.avg("has_title").alias("title_ratio"),
            F.avg("has_h1").alias("h1_ratio"),
        )
    )
