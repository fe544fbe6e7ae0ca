"""Catalogue jobs: new books, their store URLs, the watchlist and the batch load.

Staged product rows come from weekly crawls and repeat books freely; the
catalogue keeps one product per new ISBN (the lowest staged id wins) and each
product's store URLs are replaced by product and currency with the
highest-id staged URL.  Every choice of "one row per key" is a partial
aggregate, so a book listed in many categories costs one row per task
before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.lookups import currency_by_code
from pricelens.operators.relational import assign_ids, top_per_key
from pricelens.plans.batches import archive_batches, log_batches, pending_batch_ids, quarantine
from pricelens.profile import DEFAULT_PROFILE
from pricelens.sources.tables import Tables
from pricelens.sources.warehouse import Warehouse, open_warehouse

MAX_TEXT = 2056
CATALOG_LOADER = "load_catalog"


def new_products(staged_products: DataFrame, products: DataFrame) -> DataFrame:
    """Staged ISBNs not yet in the catalogue, with the lowest staged id's record."""
    staged = staged_products.filter(F.col("isbn").isNotNull())
    known = products.select("isbn").filter(F.col("isbn").isNotNull())
    fresh = staged.join(known, "isbn", "left_anti")
    first = top_per_key(fresh, ["isbn"], ["id"], ["id", "title", "authors"], lowest=True)
    return first.select("isbn", F.col("id").alias("staged_id"), "title", "authors")


def _latest_url_per_isbn(staged: DataFrame, url_col: str) -> DataFrame:
    usable = staged.filter(F.col("isbn").isNotNull() & F.col(url_col).isNotNull())
    return top_per_key(usable, ["isbn"], ["id"], [url_col]).withColumnRenamed(url_col, "url")


def _urls_for_products(per_isbn: DataFrame, products: DataFrame,
                       currency_id: int | None) -> DataFrame:
    return (products.select(F.col("id").alias("product_id"), "isbn")
            .join(per_isbn, "isbn")
            .select("product_id", F.lit(currency_id).cast("long").alias("currency_id"), "url"))


def home_urls(staged_products: DataFrame, products: DataFrame, currencies: DataFrame,
              home: str = DEFAULT_PROFILE.home_currency) -> DataFrame:
    """One home-store URL per catalogue product: that of its ISBN's highest-id staged row."""
    per_isbn = _latest_url_per_isbn(staged_products, "product_url")
    return _urls_for_products(per_isbn, products, currency_by_code(currencies, home))


def foreign_urls(staged_links: DataFrame, products: DataFrame, currencies: DataFrame,
                 foreign: str = DEFAULT_PROFILE.foreign_currency) -> DataFrame:
    """One foreign-store URL per catalogue product: its ISBN's highest-id staged link."""
    per_isbn = _latest_url_per_isbn(staged_links, "url")
    return _urls_for_products(per_isbn, products, currency_by_code(currencies, foreign))


def replace_urls(product_urls: DataFrame, incoming: DataFrame) -> DataFrame:
    """Existing URL rows whose (product, currency) gets no incoming row, plus the incoming rows.

    Output keeps ``id`` (NULL for incoming rows) so a caller can number them.
    """
    keys = ["product_id", "currency_id"]
    kept = product_urls.join(incoming.select(*keys).distinct(), keys, "left_anti")
    return kept.select("id", *keys, "url").unionByName(
        incoming.select(F.lit(None).cast("long").alias("id"), *keys, "url"))


def watchlist(products: DataFrame, product_urls: DataFrame) -> DataFrame:
    """Every tracked URL of a known product with the product's ISBN, by ISBN."""
    return (product_urls.join(products.select(F.col("id").alias("product_id"), "isbn"),
                              "product_id")
            .select("isbn", "url").orderBy("isbn"))


def reject_reason(max_len: int = MAX_TEXT) -> Column:
    """First check that a staged product row fails; NULL if it can be loaded."""
    too_long = F.lit(False)
    for c in ("title", "product_url", "isbn", "authors"):
        too_long = too_long | F.coalesce(F.length(c) > max_len, F.lit(False))
    return (F.when(F.col("isbn").isNull(), F.lit("null_isbn"))
            .when(too_long, F.lit("too_long")))


def staged_product_rejects(staged_products: DataFrame, max_len: int = MAX_TEXT) -> DataFrame:
    """Staged product rows a catalogue load quarantines, with the first failing check."""
    return (staged_products.select("id", "batch_id", reject_reason(max_len).alias("reason"))
            .filter(F.col("reason").isNotNull()))


def number_new_urls(warehouse: Warehouse, urls: DataFrame) -> DataFrame:
    """Give URL rows without an id new ids above every existing URL id."""
    existing = urls.filter(F.col("id").isNotNull())
    fresh = urls.filter(F.col("id").isNull()).drop("id")
    numbered = assign_ids(fresh, ["product_id", "currency_id", "url"], warehouse.top_id("product_urls"))
    return existing.unionByName(numbered.select(*existing.columns))


def load_catalog(warehouse: Warehouse, as_of: _dt.datetime | None = None) -> DataFrame:
    """Load every staged crawl batch not yet loaded into the catalogue, once.

    Returns the added products (id, title, isbn, authors).
    """
    w = warehouse
    as_of = as_of or _dt.datetime.now()
    staged = w.read("staged_products")
    batch_ids = pending_batch_ids(staged, w.read("load_log"), [CATALOG_LOADER])
    return load_catalog_batches(w, {b: as_of for b in batch_ids}, staged, w.read("staged_links"))


def load_catalog_batches(warehouse: Warehouse, as_of: dict[int, _dt.datetime], staged_products: DataFrame,
                         staged_links: DataFrame) -> DataFrame:
    """Load the batches that ``as_of`` names, each with its load time, into the catalogue.

    Steps, over all these batches together:
      1. quarantine staged rows without an ISBN or with too long a text;
      2. append one product per new ISBN (lowest staged id), ids above the max;
      3. replace the home URL (and, when linked, the foreign URL) of every staged
         ISBN's products, writing only the buckets of product_urls they are in;
      4. archive the loaded staging batches;
      5. only then log each batch complete, so a failed run is retried whole.
    A batch loaded again adds only the books it did not have before.
    Returns the added products (id, title, isbn, authors).
    """
    w, batch_ids = warehouse, sorted(as_of)
    if not batch_ids:
        return w.spark.createDataFrame([], "id bigint, title string, isbn string, authors string")
    staged = (staged_products.filter(F.col("batch_id").isin(*batch_ids))
              .withColumn("reason", reject_reason()).checkpoint(eager=True))
    links = staged_links.filter(F.col("batch_id").isin(*batch_ids))
    quarantine(w, "staged_products", staged.filter(F.col("reason").isNotNull()), "reason", batch_ids=batch_ids)
    usable = staged.filter(F.col("reason").isNull())
    products = w.read("products")
    fresh = new_products(usable, products)
    added = assign_ids(fresh.select("staged_id", "isbn", "title", "authors"),
                       ["staged_id"], w.top_id("products")).drop("staged_id")
    added = added.select("id", "title", "isbn", "authors",
                         F.lit(None).cast("date").alias("published_on"),
                         F.lit(None).cast("string").alias("category"))
    new_rows = w.append("products", added)
    catalogue = w.read("products")
    currencies = w.read("currencies")
    # A link replaces a URL only where its book was staged too; other books keep theirs.
    matched = links.join(usable.select("isbn").distinct(), "isbn", "left_semi")
    incoming = home_urls(usable, catalogue, currencies).unionByName(
        foreign_urls(matched, catalogue, currencies)).checkpoint()
    buckets = incoming.select(w.batch("product_urls").alias("bucket")).distinct().collect()
    if buckets:
        touched = [row["bucket"] for row in buckets]
        urls = replace_urls(w.read_batches("product_urls", touched), incoming)
        w.write_batches("product_urls", number_new_urls(w, urls), touched)
    archive_batches(w, "staged_products", staged)
    archive_batches(w, "staged_links", links)
    log_batches(w, CATALOG_LOADER, as_of, complete=True)
    return new_rows.select("id", "title", "isbn", "authors")


# -- jobs over a folder of tables -----------------------------------------

def new_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return new_products(t.staged_products, t.products)


def home_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return home_urls(t.staged_products, t.products, t.currencies)


def foreign_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return foreign_urls(t.staged_links, t.products, t.currencies)


def replace_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = open_warehouse(spark, tables_dir)
    incoming = home_urls(w.read("staged_products"), w.read("products"), w.read("currencies"))
    incoming = incoming.unionByName(
        foreign_urls(w.read("staged_links"), w.read("products"), w.read("currencies")))
    urls = replace_urls(w.read("product_urls"), incoming)
    stored = w.replace("product_urls", number_new_urls(w, urls))
    return stored.select("product_id", "currency_id", "url")


def watchlist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return watchlist(t.products, t.product_urls)


def staged_product_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_product_rejects(Tables(spark, tables_dir).staged_products)


def load_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_catalog(open_warehouse(spark, tables_dir))
