"""Registry of analyses by name. Each reads a directory of tables and returns one DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crawlmill.plans import (
    directories,
    history,
    items,
    learning,
    links,
    pages,
    publishing,
)

ANALYSES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    analysis.__name__: analysis
    for analysis in (
        directories.status_counts,
        directories.latency_buckets,
        directories.first_dirs,
        directories.dir_page_counts,
        directories.dir_latency,
        directories.dir_h1_coverage,
        directories.dir_scorecard,
        directories.host_dir_status_rollup,
        directories.path_tree_rollup,
        directories.depth_profile,
        directories.dir_latency_percentiles,
        directories.approx_host_latency_quantiles,
        directories.slowest_pages_per_dir,
        pages.page_delays,
        pages.h1_pages,
        pages.page_facts,
        pages.crawl_integrity_audit,
        pages.tag_audit,
        pages.duplicate_tag_texts,
        pages.duplicate_urls,
        pages.query_parameter_usage,
        links.dir_outbound_links,
        links.dir_inbound_links,
        links.dir_internal_links,
        links.dir_link_reciprocity,
        links.dir_external_hosts,
        links.approx_dir_linking_pages,
        links.approx_heavy_link_targets,
        links.broken_link_targets,
        links.canonical_audit,
        links.orphan_pages,
        links.top_linked_pages,
        links.cocited_pages,
        links.page_rank,
        links.click_depth,
        links.redirect_chains,
        links.redirected_links,
        links.link_components,
        links.link_strong_components,
        history.status_history,
        history.dir_recrawl_changes,
        history.dir_latency_trend,
        items.key_profile,
        items.projection_cost_profile,
        items.support_sweep,
        items.approx_item_pair_count,
        items.item_pair_scores,
        items.similar_keys,
        items.similar_items,
        items.item_top_neighbors,
        items.key_recommendations,
        items.frequent_item_sets,
        items.item_triangles,
        items.item_core_numbers,
        items.item_components,
        items.item_communities,
        learning.page_delay_model,
        learning.page_failure_risk,
        learning.page_profile_clusters,
        learning.url_template_discovery,
        learning.internal_link_suggestions,
        learning.learned_key_recommendations,
        publishing.sitemap_export,
        publishing.gone_page_redirects,
        publishing.recrawl_schedule,
        publishing.page_term_index,
    )
}

# These analyses write their own output: sitemap files, or a store that is overwritten on each run.
STORED_ANALYSES = (
    pages.page_facts,
    history.status_history,
    publishing.sitemap_export,
    publishing.gone_page_redirects,
    publishing.recrawl_schedule,
    publishing.page_term_index,
)
