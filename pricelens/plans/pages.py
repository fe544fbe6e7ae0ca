"""Jobs over the stored page table: URL forms and the page extractors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import urls
from pricelens.operators import extract
from pricelens.sources.tables import Tables


def stored_urls(fetched_pages: DataFrame) -> DataFrame:
    """Distinct stored URLs (exact strings)."""
    return fetched_pages.select("url").filter(F.col("url").isNotNull()).distinct()


def canonical_urls(fetched_pages: DataFrame, base: str | None = None) -> DataFrame:
    return stored_urls(fetched_pages).select("url", urls.canonical_url("url", base)
                                             .alias("canonical"))


def allowlist_params(fetched_pages: DataFrame) -> DataFrame:
    return stored_urls(fetched_pages).select(
        "url", urls.allowlist_query(urls.url_query("url")).alias("kept_query"))


def strip_tracking(fetched_pages: DataFrame) -> DataFrame:
    return stored_urls(fetched_pages).select("url", urls.strip_tracking("url").alias("stripped"))


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).fetched_pages


def canonical_urls_job(spark, tables_dir):
    return canonical_urls(_pages(spark, tables_dir))


def allowlist_params_job(spark, tables_dir):
    return allowlist_params(_pages(spark, tables_dir))


def strip_tracking_job(spark, tables_dir):
    return strip_tracking(_pages(spark, tables_dir))


def extract_listings_job(spark, tables_dir):
    return extract.extract_listings(_pages(spark, tables_dir))


def extract_offers_job(spark, tables_dir):
    return extract.extract_offers(_pages(spark, tables_dir))


def extract_search_hits_job(spark, tables_dir):
    return extract.extract_search_hits(_pages(spark, tables_dir))


def top_search_hit_job(spark, tables_dir):
    return extract.top_search_hit(_pages(spark, tables_dir))


def extract_categories_job(spark, tables_dir):
    return extract.extract_categories(_pages(spark, tables_dir))


def category_edges_job(spark, tables_dir):
    return extract.category_edges(extract.extract_categories(_pages(spark, tables_dir)))


def pagination_links_job(spark, tables_dir):
    return extract.pagination_links(_pages(spark, tables_dir))


def listings_per_page_job(spark, tables_dir):
    return extract.listings_per_page(_pages(spark, tables_dir))
