"""Jobs that read every stored fetch again: price histories and checks of tracked pages.

Other jobs read the newest page of a URL.  These also read older fetches, each
stamped with the time it was made, so a history can be derived anew after an
extraction rule has changed.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions import urls
from pricelens.functions.price_text import parse_price
from pricelens.operators import extract
from pricelens.operators.lookups import currency_by_code, currency_ids, currency_pair
from pricelens.operators.relational import top_per_key
from pricelens.profile import DEFAULT_PROFILE
from pricelens.sources.tables import Tables
from pricelens.sources.warehouse import Warehouse, open_warehouse


def listing_price_history(fetched_pages: DataFrame, prices: DataFrame, products: DataFrame,
                          currencies: DataFrame) -> DataFrame:
    """A book's price on listing pages per day, beside the product-page offer known that day.

    Of a day's listings the last fetch counts, and its lowest price on a tie.
    The listed days of each product stand among its observations, reduced to
    the last one of each day, so a very busy product takes part with one row
    per day.  Only the listed days go on to be gathered by ISBN.
    """
    parsed = extract.listing_prices(fetched_pages).withColumn("p", parse_price("price_text"))
    shown = (parsed.filter(F.col("isbn").isNotNull() & (F.col("p.status") == "ok"))
             .select("isbn", "p.currency_code", "p.amount", "fetched_at", F.to_date("fetched_at").alias("day")))
    keys = ["isbn", "currency_code", "day"]
    listed = top_per_key(shown, keys, ["fetched_at", -F.col("amount")], ["amount"]).checkpoint()

    codes = (DEFAULT_PROFILE.home_currency, DEFAULT_PROFILE.foreign_currency)
    home, foreign = currency_pair(currencies, *codes)
    currency = F.when(F.col("currency_id") == home, codes[0]).when(F.col("currency_id") == foreign, codes[1])
    series = ["product_id", "currency_code"]
    asked = listed.select(*keys).join(products.select(F.col("id").alias("product_id"), "isbn"), "isbn")
    observed = prices.select("product_id", currency.alias("currency_code"), F.col("observed_date").alias("day"),
                             "observed_at", "id", "amount")
    daily = (observed.unionByName(asked.drop("isbn"), allowMissingColumns=True)
             .filter(F.col("product_id").isNotNull() & F.col("currency_code").isNotNull())
             .groupBy(*series, "day").agg(F.max(F.struct("observed_at", "id", "amount")).alias("seen"),
                                          F.max(F.col("id").isNull()).alias("asked")))
    # One row per product, currency and day: the calendar bounds each window.
    upto = Window.partitionBy(*series).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    known = daily.withColumn("seen", F.max("seen").over(upto)).filter("asked").drop("asked")
    offers = asked.join(known, [*series, "day"]).groupBy(*keys).agg(F.max("seen").alias("seen"))
    return (listed.join(offers, keys, "left")
            .select(*keys, F.col("amount").alias("listing_price"), F.col("seen.amount").alias("offer_price")))


def rebuild_price_history(warehouse: Warehouse) -> DataFrame:
    """Derive the price history anew from every stored page of the tracked URLs.

    The rows go to the table ``rebuilt_prices``; ``prices`` stays as it is.
    Offers that cannot be read are kept with their reason in
    ``rebuilt_prices_rejects``.  Returns the rebuilt table.
    """
    w = warehouse
    tracked = (urls.skip_redirects(w.read("product_urls"))
               .select(urls.canonical_url("url").alias("url"), "product_id").distinct())
    pages = extract.pages_at(w.read("fetched_pages"), tracked.select("url").distinct())
    code = F.col("p.currency_code")
    offers = (extract.offers_of_each_fetch(pages).withColumn("p", parse_price("price_text"))
              .withColumn("currency_id", currency_ids(w.read("currencies"), code))
              .filter(F.coalesce(F.col("p.status") != "no_offer", F.lit(True)))
              .withColumn("reason", F.when(F.col("error").isNotNull(), F.col("error"))
                          .when(F.col("p.status") != "ok", F.col("p.status"))
                          .when(F.col("currency_id").isNull(), F.lit("unknown_currency")))
              .checkpoint())
    w.replace("rebuilt_prices_rejects", offers.filter(F.col("reason").isNotNull()).select(
        F.lit("fetched_pages").alias("source"), F.col("url").alias("row_key"), "reason",
        F.lit(None).cast("long").alias("batch_id")).distinct())
    good = offers.filter(F.col("reason").isNull()).join(tracked, "url")
    return w.replace("rebuilt_prices", good.select(
        "product_id", "currency_id", F.col("p.amount").alias("amount"), F.col("fetched_at").alias("observed_at"),
        "sales_rank").distinct())


@F.pandas_udf(T.StringType())
def _plain_title(titles: pd.Series) -> pd.Series:
    """Titles without regard to case, white space and the composition of accents."""
    def plain(title: str | None) -> str | None:
        if title is None:
            return None
        folded = unicodedata.normalize("NFD", title).casefold()
        return " ".join(unicodedata.normalize("NFC", folded).split())

    return titles.map(plain)


def foreign_match_check(products: DataFrame, product_urls: DataFrame, currencies: DataFrame,
                        fetched_pages: DataFrame, foreign: str = DEFAULT_PROFILE.foreign_currency) -> DataFrame:
    """Does each tracked foreign URL show the catalogue's book?

    The ISBN in the URL decides first, then the title on its newest page.
    """
    tracked = (product_urls.filter(F.col("currency_id") == F.lit(currency_by_code(currencies, foreign)))
               .join(products.select(F.col("id").alias("product_id"), "isbn", "title"), "product_id")
               .withColumn("page", urls.canonical_url("url")))
    pages = extract.pages_at(fetched_pages, tracked.select(F.col("page").alias("url")).distinct())
    titles = extract.product_titles(pages).withColumnRenamed("url", "page")
    same_isbn = F.coalesce(extract.listing_isbn(F.col("url")) == F.col("isbn"), F.lit(False))
    verdict: Column = (F.when(same_isbn, "same_isbn").when(F.col("page_title").isNull(), "unknown")
                       .when(F.col("plain") == F.col("plain_page"), "same_title").otherwise("different"))
    return (tracked.join(titles, "page", "left")
            .withColumn("plain", _plain_title("title")).withColumn("plain_page", _plain_title("page_title"))
            .select(F.col("id").alias("url_id"), "product_id", "url", "page_title", verdict.alias("verdict")))


# -- jobs over a folder of tables -----------------------------------------

def listing_price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return listing_price_history(t.fetched_pages, t.prices, t.products, t.currencies)


def rebuild_price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebuild_price_history(open_warehouse(spark, tables_dir))


def foreign_match_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return foreign_match_check(t.products, t.product_urls, t.currencies, t.fetched_pages)
