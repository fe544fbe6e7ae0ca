"""Whole updates of a warehouse, and what crawled categories tell about its books.

The update loads every pending batch and stores the new comparison.  A new
warehouse can also be built from the seeds and stored pages alone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import urls
from pricelens.functions.price_text import parse_price
from pricelens.operators import extract
from pricelens.operators.lookups import currency_pair
from pricelens.operators.relational import assign_ids, top_per_key
from pricelens.plans import compare
from pricelens.plans.batches import quarantine
from pricelens.plans.catalog import load_catalog
from pricelens.plans.discovery import (CategoryCrawl, crawl_retry_list, leaf_names, listed_books, listing_pages,
                                       match_foreign)
from pricelens.plans.loads import load_prices
from pricelens.profile import DEFAULT_PROFILE
from pricelens.session import new_run_dir
from pricelens.sources.tables import Tables
from pricelens.sources.warehouse import Warehouse, open_warehouse


def full_update(warehouse: Warehouse, as_of: _dt.datetime | None = None) -> DataFrame:
    """Load all pending catalogue batches, then all pending prices; return the new comparison.

    ``as_of`` must not be earlier than any stored observation.  The comparison
    is stored for later reads.  Without new batches nothing is loaded.
    """
    load_catalog(warehouse, as_of)
    load_prices(warehouse, as_of)
    return compare.rank_by_gap(compare.materialize_comparison(warehouse))


def comparison_changes(warehouse: Warehouse, as_of: _dt.datetime | None = None) -> DataFrame:
    """Run a full update and return the books that entered or left the comparison or changed in price."""
    w = warehouse
    compared = ["home_price", "foreign_price", "gap_pct"]

    def side(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.select("isbn", F.col("title").alias(f"{prefix}_title"), F.lit(True).alias(f"in_{prefix}"),
                           *[F.col(c).alias(f"{prefix}_{c}") for c in compared])

    tables = [w.read(name) for name in ("products", "prices", "product_urls", "currencies", "fx_rates")]
    old = side(compare.price_comparison(*tables), "old").checkpoint()
    new = side(full_update(w, as_of), "new")
    change = (F.when(F.col("in_old").isNull(), "entered").when(F.col("in_new").isNull(), "left").otherwise("changed"))
    same = (F.col("old_home_price").eqNullSafe(F.col("new_home_price"))
            & F.col("old_foreign_price").eqNullSafe(F.col("new_foreign_price")))
    return (old.join(new, "isbn", "full").filter(F.col("in_old").isNull() | F.col("in_new").isNull() | ~same)
            .select("isbn", F.when(F.col("in_new"), F.col("new_title")).otherwise(F.col("old_title")).alias("title"),
                    change.alias("change"), *[f"{p}_{c}" for c in compared for p in ("old", "new")]))


def category_price_gaps(crawl: CategoryCrawl, comparison: DataFrame) -> DataFrame:
    """How much dearer the books of each leaf category are at home than abroad, on average."""
    books = listed_books(crawl).join(comparison.select("isbn", "gap_pct"), "isbn", "left")
    per_leaf = books.groupBy("leaf_url").agg(F.count("*").alias("books"), F.count("gap_pct").alias("compared_books"),
                                             F.avg("gap_pct").alias("mean_gap_pct"))
    return leaf_names(crawl).join(per_leaf, "leaf_url", "left").select(
        "leaf_url", "name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("books", "compared_books")],
        "mean_gap_pct")


def fill_catalog_details(warehouse: Warehouse) -> DataFrame:
    """Fill in missing titles, authors and categories of catalogue books from the pages that list them.

    Titles and authors come from the first listing that has them, categories
    from the named leaf category with the smallest URL.  Returns the products.
    """
    w, profile = warehouse, DEFAULT_PROFILE
    products, pages = w.read("products"), w.read("fetched_pages")
    missing = {"title": F.col("title") == profile.title_placeholder,
               "authors": F.col("authors").isNull() | (F.col("authors") == profile.author_placeholder),
               "category": F.col("category").isNull()}
    wanted = products.filter(missing["title"] | missing["authors"] | missing["category"]).select("isbn").distinct()
    listings = extract.extract_listings(pages).filter(F.col("isbn").isNotNull())
    first = listings.groupBy("isbn").agg(*[
        F.min(F.when(~missing[c], F.struct("page_url", "pos", c))).getField(c).alias(f"listed_{c}")
        for c in ("title", "authors")])
    crawl = CategoryCrawl(w.read("seed_lines"), pages)
    leaves = (listed_books(crawl).join(leaf_names(crawl).filter(F.col("name").isNotNull()), "leaf_url")
              .groupBy("isbn").agg(F.min(F.struct("leaf_url", "name")).getField("name").alias("listed_category")))
    found = wanted.join(first, "isbn", "left").join(leaves, "isbn", "left")
    filled = products.join(found, "isbn", "left")
    return w.replace("products", filled.select(*[
        F.when(missing[c], F.coalesce(f"listed_{c}", c)).otherwise(F.col(c)).alias(c) if c in missing else F.col(c)
        for c in products.columns]))


def warehouse_from_pages(source: Warehouse, target: Warehouse, as_of: _dt.datetime | None = None) -> DataFrame:
    """Build products, URLs and prices in ``target`` from seeds and stored pages; return their comparison.

    Nothing of the catalogue and prices in ``source`` is used or changed.
    Offers that cannot be read are quarantined in ``target``, and URLs without
    a stored page are listed in its table ``missing_pages``.
    """
    pages, profile = source.read("fetched_pages"), DEFAULT_PROFILE
    currencies, rates = source.read("currencies"), source.read("fx_rates")
    codes = (profile.home_currency, profile.foreign_currency)
    home, foreign = currency_pair(currencies, *codes)
    crawl = CategoryCrawl(source.read("seed_lines"), pages)

    listings = extract.extract_listings(extract.pages_at(pages, listing_pages(crawl))).filter(F.col("isbn").isNotNull())
    first = top_per_key(listings, ["isbn"], ["page_url", "pos"], ["title", "authors", "url"], lowest=True)
    books = assign_ids(first, ["isbn"], 0).checkpoint()
    target.replace("products", books.select("id", "title", "isbn", "authors", F.lit(None).cast("date").alias("published_on"),
                                            F.lit(None).cast("string").alias("category")))
    abroad = match_foreign(books, pages).join(books.select("id", "isbn"), "isbn")
    tracked = (books.select(F.col("id").alias("product_id"), F.lit(home).cast("long").alias("currency_id"), "url")
               .unionByName(abroad.select(F.col("id").alias("product_id"), F.lit(foreign).cast("long").alias("currency_id"),
                                          "url"))
               .filter(F.col("url").isNotNull()))
    tracked = target.replace("product_urls", assign_ids(tracked, ["product_id", "currency_id"], 0))

    requests = urls.skip_redirects(tracked)
    stored = extract.pages_at(pages, requests.select("url").distinct())
    offers = requests.join(extract.extract_offers(stored), "url").withColumn("p", parse_price("price_text")).checkpoint()
    reason = (F.when(F.col("error").isNotNull(), F.col("error"))
              .when(F.col("p.status").isin("unknown_currency", "bad_amount"), F.col("p.status")))
    unread = offers.select(F.col("url").alias("id"), reason.alias("reason"), F.lit(1).cast("long").alias("batch_id"))
    quarantine(target, "staged_prices", unread.filter(F.col("reason").isNotNull()).distinct(), "reason", "unread", [1])
    code = F.when(F.col("currency_id") == home, codes[0]).otherwise(codes[1])
    at = F.lit((as_of or _dt.datetime.now()).isoformat(sep=" ")).cast("timestamp_ntz")
    prices = (offers.filter((F.col("p.status") == "ok") & (F.col("p.currency_code") == code))
              .select("product_id", "currency_id", F.col("p.amount").alias("amount"), F.to_date(at).alias("observed_date"),
                      at.alias("observed_at"), "sales_rank", F.lit(1).cast("long").alias("batch_id")))
    prices = target.replace("prices", assign_ids(prices, ["product_id", "currency_id"], 0))

    unstored = requests.select("url").distinct().join(extract.stored_urls(stored), "url", "left_anti")
    missing = crawl_retry_list(crawl).unionByName(unstored.withColumn("kind", F.lit("product")))
    target.replace("missing_pages", missing.groupBy("url").agg(F.min("kind").alias("kind")))
    return compare.price_comparison(target.read("products"), prices, tracked, currencies, rates)


# -- jobs over a folder of tables -----------------------------------------

def full_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_update(open_warehouse(spark, tables_dir))


def comparison_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparison_changes(open_warehouse(spark, tables_dir))


def category_price_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return category_price_gaps(CategoryCrawl(t.seed_lines, t.fetched_pages),
                               compare.price_comparison(t.products, t.prices, t.product_urls, t.currencies, t.fx_rates))


def fill_catalog_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_catalog_details(open_warehouse(spark, tables_dir))


def warehouse_from_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = open_warehouse(spark, tables_dir)
    return warehouse_from_pages(source, open_warehouse(spark, tables_dir, new_run_dir(spark, "rebuilt")))
