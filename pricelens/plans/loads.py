"""Price staging and loading: parse offers, reject bad rows, append observations.

Staged offers carry raw text such as ``R$ 1.234,56`` or ``$12.34`` under the
URL they were requested at.  A load maps each offer to the products tracked
at exactly that URL, parses the amount, stamps the whole batch with one load
time and appends the observations to the price history, once per batch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.price_text import NO_OFFER, parse_price
from pricelens.operators.lookups import currency_by_country, currency_pair
from pricelens.operators.relational import assign_ids
from pricelens.plans.batches import (PRICE_LOADERS, archive_batches, completed_batches,
                                     log_batches, pending_batch_ids, quarantine)
from pricelens.profile import DEFAULT_PROFILE
from pricelens.sources.tables import Tables
from pricelens.sources.warehouse import Warehouse, open_warehouse


def parse_price_text(staged_prices: DataFrame) -> DataFrame:
    """Status, currency and amount of every staged price text."""
    parsed = staged_prices.select("id", parse_price(F.col("price_text")).alias("p"))
    return parsed.select("id", "p.currency_code", "p.amount", "p.status")


def tracked_urls(product_urls: DataFrame) -> DataFrame:
    """Distinct (url, product_id) pairs: duplicate URL rows must not multiply prices."""
    return product_urls.select("url", "product_id").distinct()


def attach_products(staged_prices: DataFrame, product_urls: DataFrame) -> DataFrame:
    """Pairs of a staged offer and each product tracked at exactly its URL."""
    return (staged_prices.select("id", "url").join(tracked_urls(product_urls), "url")
            .select("id", "product_id"))


def priced_only(staged_prices: DataFrame) -> DataFrame:
    """Drop rows whose price text is exactly '0' (the page had no offer); '$0.00' stays."""
    return staged_prices.filter(F.col("price_text") != NO_OFFER)


def classify_offers(staged_prices: DataFrame, product_urls: DataFrame) -> DataFrame:
    """Staged rows with parse result and rejection reason (NULL when loadable).

    '0' rows are dropped (no offer).  Checks in order: currency, amount, URL.
    """
    known = product_urls.select("url").distinct().withColumn("_known", F.lit(True))
    parsed = (priced_only(staged_prices)
              .withColumn("p", parse_price(F.col("price_text")))
              .join(known, "url", "left"))
    reason = (F.when(F.col("p.status") == "unknown_currency", F.lit("unknown_currency"))
              .when(F.col("p.status") == "bad_amount", F.lit("bad_amount"))
              .when(F.col("_known").isNull(), F.lit("unknown_url")))
    return parsed.withColumn("reason", reason).drop("_known")


def staged_price_rejects(staged_prices: DataFrame, product_urls: DataFrame) -> DataFrame:
    """Staged price rows a load would reject, with the first failing reason."""
    return (classify_offers(staged_prices, product_urls)
            .filter(F.col("reason").isNotNull()).select("id", "batch_id", "reason"))


def price_rows(classified: DataFrame, product_urls: DataFrame, stamps: DataFrame,
               currency_ids: dict[str, int | None] | None = None,
               fixed_currency: int | None = None) -> DataFrame:
    """Observation rows (without id) for the loadable classified offers.

    ``stamps`` maps each batch_id to its load time (one row per batch, so it
    is broadcast).
    """
    good = classified.filter(F.col("reason").isNull())
    if fixed_currency is not None:
        currency = F.lit(fixed_currency).cast("long")
    else:
        ids = currency_ids or {}
        currency = F.when(F.col("p.currency_code") == "BRL", F.lit(ids.get("BRL"))) \
            .when(F.col("p.currency_code") == "USD", F.lit(ids.get("USD"))).cast("long")
    stamped = stamp_observations(good, stamps)
    return (stamped.join(tracked_urls(product_urls), "url")
            .select(F.col("id").alias("staged_id"), "product_id",
                    currency.alias("currency_id"), F.col("p.amount").alias("amount"),
                    "observed_date", "observed_at", "sales_rank", "batch_id"))


def stamp_observations(rows: DataFrame, stamps: DataFrame) -> DataFrame:
    """Give every row its batch's load time (``observed_at``) and date.

    The time is the load's, not the scrape's: all rows of one batch share it.
    ``stamps`` has one row per batch, so it is broadcast.
    """
    return (rows.join(F.broadcast(stamps), "batch_id")
            .withColumn("observed_date", F.to_date("observed_at")))


def batch_stamps(spark: SparkSession, as_of: dict[int, _dt.datetime]) -> DataFrame:
    return spark.createDataFrame([(int(b), t) for b, t in as_of.items()],
                                 "batch_id bigint, observed_at timestamp_ntz")


def load_price_batches(warehouse: Warehouse, batch_ids: list[int],
                       as_of: dict[int, _dt.datetime], loader: str,
                       fixed_currency: int | None = None, clear_staging: bool = False,
                       staging: DataFrame | None = None) -> DataFrame:
    """Load whole staged batches into the price history and log them complete.

    Rejects are quarantined, observations appended by batch (so a replayed
    batch replaces its own rows), staging batches archived, optionally removed
    from staging, and only then is each batch logged complete.  Staged rows
    come from ``staging``, by default the warehouse's own table.
    """
    w = warehouse
    if not batch_ids:
        return w.spark.createDataFrame([], w.schema("prices"))
    staged_all = w.read("staged_prices") if staging is None else staging
    staged = staged_all.filter(F.col("batch_id").isin(*batch_ids)).checkpoint(eager=True)
    urls = w.read("product_urls")
    classified = classify_offers(staged, urls).checkpoint(eager=True)
    quarantine(w, "staged_prices", classified.filter(F.col("reason").isNotNull()), "reason",
               batch_ids=batch_ids)
    currencies = w.read("currencies")
    ids = dict(zip(("BRL", "USD"), currency_pair(currencies, "BRL", "USD")))
    rows = price_rows(classified, urls, batch_stamps(w.spark, as_of), ids, fixed_currency)
    numbered = assign_ids(rows, ["staged_id", "batch_id", "product_id"],
                          w.top_id("prices")).drop("staged_id")
    w.write_batches("prices", numbered, batch_ids)
    archive_batches(w, "staged_prices", staged)
    if clear_staging:
        w.replace("staged_prices", staged_all.filter(~F.col("batch_id").isin(*batch_ids)))
    log_batches(w, loader, {b: as_of[b] for b in batch_ids}, complete=True)
    return w.read_batches("prices", batch_ids)


def _load(warehouse: Warehouse, loader: str, as_of: _dt.datetime | None,
          fixed_currency: int | None, clear_staging: bool) -> DataFrame:
    as_of = as_of or _dt.datetime.now()
    w = warehouse
    batch_ids = pending_batch_ids(w.read("staged_prices"), w.read("load_log"), PRICE_LOADERS)
    return load_price_batches(w, batch_ids, {b: as_of for b in batch_ids}, loader,
                              fixed_currency, clear_staging)


def load_prices(warehouse: Warehouse, as_of: _dt.datetime | None = None) -> DataFrame:
    """Append pending staged batches to the price history, currency from the symbol."""
    return _load(warehouse, "load_prices", as_of, None, clear_staging=False)


def load_prices_for_country(warehouse: Warehouse, country: str = DEFAULT_PROFILE.default_country,
                            as_of: _dt.datetime | None = None) -> DataFrame:
    """Append pending batches in the one currency of ``country``, then clear them from staging.

    The symbol still decides how the number is written; every row gets the
    country's currency.  Fails before writing anything unless exactly one
    currency belongs to the country.
    """
    currency = currency_by_country(warehouse.read("currencies"), country)
    if currency is None:
        raise ValueError(f"no currency for country {country!r}")
    return _load(warehouse, "load_prices_for_country", as_of, currency, clear_staging=True)


def archive_staging(warehouse: Warehouse) -> DataFrame:
    """Snapshot every loaded staged price batch; return the whole archive afterwards."""
    w = warehouse
    done = completed_batches(w.read("load_log"), PRICE_LOADERS)
    loaded = w.read("staged_prices").join(done, "batch_id", "left_semi")
    archive_batches(w, "staged_prices", loaded)
    return w.read("staged_prices_archive")


def reset_staging(warehouse: Warehouse) -> DataFrame:
    """Write staging without its loaded batches as a new version; return that version."""
    w = warehouse
    done = completed_batches(w.read("load_log"), PRICE_LOADERS)
    keep = w.read("staged_prices").join(done, "batch_id", "left_anti")
    return w.replace("staged_prices", keep)


def load_report(staged_products: DataFrame, staged_prices: DataFrame,
                load_log: DataFrame) -> DataFrame:
    """Every staged batch with its size, load status and number of attempts."""
    def per_source(staged: DataFrame, source: str, loaders: tuple[str, ...]) -> DataFrame:
        sizes = staged.groupBy("batch_id").agg(F.count(F.lit(1)).alias("staged_rows"))
        attempts = (load_log.filter(F.col("loader").isin(*loaders)).groupBy("batch_id")
                    .agg(F.count(F.lit(1)).alias("attempts"),
                         F.max(F.col("complete").cast("int")).alias("ok"),
                         F.max("as_of").alias("last_attempt")))
        joined = sizes.join(attempts, "batch_id", "left")
        status = (F.when(F.col("ok") == 1, F.lit("loaded"))
                  .when(F.col("attempts") > 0, F.lit("failed")).otherwise(F.lit("pending")))
        return joined.select(F.lit(source).alias("source"), "batch_id", "staged_rows",
                             F.coalesce(F.col("attempts"), F.lit(0)).cast("long")
                             .alias("attempts"), status.alias("status"), "last_attempt")

    return per_source(staged_products, "staged_products", ("load_catalog",)).unionByName(
        per_source(staged_prices, "staged_prices", PRICE_LOADERS))


# -- jobs over a folder of tables -----------------------------------------

def parse_price_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_price_text(Tables(spark, tables_dir).staged_prices)


def attach_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return attach_products(t.staged_prices, t.product_urls)


def staged_price_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return staged_price_rejects(t.staged_prices, t.product_urls)


def load_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_prices(open_warehouse(spark, tables_dir))


def load_prices_for_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_prices_for_country(open_warehouse(spark, tables_dir))


def archive_staging_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_staging(open_warehouse(spark, tables_dir))


def reset_staging_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reset_staging(open_warehouse(spark, tables_dir))


def load_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return load_report(t.staged_products, t.staged_prices, t.load_log)
