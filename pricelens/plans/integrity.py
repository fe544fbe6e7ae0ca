"""Warehouse integrity and identity jobs: schema rules, keys, references, clusters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import quality
from pricelens.operators.components import connected_components, star_edges
from pricelens.sources.tables import Tables

# NOT NULL columns and varchar lengths of the tracker's relational schema.
NOT_NULL = {
    "staged_products": ["id"],
    "staged_links": [],
    "staged_prices": ["id", "url", "price_text"],
    "products": ["id", "title", "isbn"],
    "product_urls": ["id", "product_id", "currency_id", "url"],
    "currencies": ["id", "code"],
    "fx_rates": ["id", "from_currency_id", "to_currency_id", "rate"],
    "prices": ["id", "product_id", "currency_id", "amount", "observed_date", "observed_at"],
}
MAX_LENGTH = {
    "staged_products": {"title": 2056, "product_url": 2056, "isbn": 2056, "authors": 2056},
    "staged_links": {"isbn": 1024, "url": 1024},
    "staged_prices": {"url": 255, "price_text": 255},
    "products": {"isbn": 255, "authors": 1024, "category": 1024},
    "product_urls": {"url": 2048},
    "currencies": {"code": 1024, "country": 1024},
    "fx_rates": {},
    "prices": {},
}
# (child table, column, parent table) of the six foreign keys.
FOREIGN_KEYS = [
    ("prices", "product_id", "products"),
    ("product_urls", "product_id", "products"),
    ("prices", "currency_id", "currencies"),
    ("product_urls", "currency_id", "currencies"),
    ("fx_rates", "from_currency_id", "currencies"),
    ("fx_rates", "to_currency_id", "currencies"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def column_violations(tables: Tables) -> DataFrame:
    return _union([quality.column_violations(tables.read(name), name, NOT_NULL[name],
                                             MAX_LENGTH[name]) for name in NOT_NULL])


def duplicate_keys(tables: Tables) -> DataFrame:
    return _union([quality.duplicate_keys(tables.read(name), name) for name in NOT_NULL])


def orphan_rows(tables: Tables) -> DataFrame:
    return _union([quality.orphan_rows(tables.read(child), child, column, tables.read(parent))
                   for child, column, parent in FOREIGN_KEYS])


def product_identity_clusters(products: DataFrame, product_urls: DataFrame) -> DataFrame:
    """Products linked by a shared ISBN or a shared store URL, transitively."""
    ids = products.select("id").filter(F.col("id").isNotNull()).distinct()
    by_isbn = star_edges(products.select("id", "isbn"), "isbn")
    tracked = product_urls.select(F.col("product_id").alias("id"), "url").join(ids, "id", "left_semi")
    by_url = star_edges(tracked.distinct(), "url")
    labels = connected_components(ids, by_isbn.unionByName(by_url))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("product_id"), F.col("component").alias("cluster_id"), "cluster_size")


def approx_top_staged_urls(staged_prices: DataFrame, share: float = 0.005) -> DataFrame:
    """URLs holding at least ``share`` of all staged offers, with their counts.

    Counts are exact: a grouped count runs partially on the map side, so it
    costs about what a sketch would while never misreporting a URL.
    """
    total = staged_prices.count()
    counts = staged_prices.groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    return (counts.filter(F.col("n") >= F.lit(share * total))
            .select("url", F.col("n").cast("double").alias("approx_count")))


def column_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_violations(Tables(spark, tables_dir))


def duplicate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_keys(Tables(spark, tables_dir))


def orphan_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_rows(Tables(spark, tables_dir))


def product_identity_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return product_identity_clusters(t.products, t.product_urls)


def approx_top_staged_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_staged_urls(Tables(spark, tables_dir).staged_prices)
