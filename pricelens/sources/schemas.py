"""Spark schemas of the input, staging and warehouse tables.

The column sets mirror the tracker's relational schema: staging tables hold
raw crawled strings, the warehouse holds products, their store URLs,
currencies, undated exchange rates and the append-only price history.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _I, _D = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType()
_TS, _DT, _B = T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SEED_LINES = _schema(("value", _S))
FETCHED_PAGES = _schema(("url", _S), ("html", _S), ("fetched_at", _TS))
IMAGE_RESPONSES = _schema(("url", _S), ("status", _I), ("content", T.BinaryType()))
STAGED_PRODUCTS = _schema(("id", _L), ("title", _S), ("product_url", _S), ("isbn", _S),
                          ("authors", _S), ("crawled_at", _TS), ("batch_id", _L))
STAGED_LINKS = _schema(("id", _L), ("isbn", _S), ("url", _S), ("batch_id", _L))
STAGED_PRICES = _schema(("id", _L), ("url", _S), ("price_text", _S), ("sales_rank", _I),
                        ("batch_id", _L))
PRODUCTS = _schema(("id", _L), ("title", _S), ("isbn", _S), ("authors", _S),
                   ("published_on", _DT), ("category", _S))
PRODUCT_URLS = _schema(("id", _L), ("product_id", _L), ("currency_id", _L), ("url", _S))
CURRENCIES = _schema(("id", _L), ("code", _S), ("country", _S))
FX_RATES = _schema(("id", _L), ("from_currency_id", _L), ("to_currency_id", _L), ("rate", _D))
PRICES = _schema(("id", _L), ("product_id", _L), ("currency_id", _L), ("amount", _D),
                 ("observed_date", _DT), ("observed_at", _TS), ("sales_rank", _I),
                 ("batch_id", _L))
LOAD_LOG = _schema(("loader", _S), ("batch_id", _L), ("as_of", _TS), ("complete", _B))
REJECTS = _schema(("source", _S), ("row_key", _S), ("reason", _S), ("batch_id", _L))

TABLES: dict[str, T.StructType] = {
    "seed_lines": SEED_LINES,
    "fetched_pages": FETCHED_PAGES,
    "image_responses": IMAGE_RESPONSES,
    "staged_products": STAGED_PRODUCTS,
    "staged_links": STAGED_LINKS,
    "staged_prices": STAGED_PRICES,
    "products": PRODUCTS,
    "product_urls": PRODUCT_URLS,
    "currencies": CURRENCIES,
    "fx_rates": FX_RATES,
    "prices": PRICES,
    "load_log": LOAD_LOG,
    "rejects": REJECTS,
}

PRICE_COMPARISON = _schema(("title", _S), ("isbn", _S), ("authors", _S), ("sales_rank", _I),
                           ("home_price", _D), ("foreign_price", _D), ("converted_price", _D),
                           ("home_url", _S), ("foreign_url", _S), ("gap_pct", _D))
TABLES["price_comparison"] = PRICE_COMPARISON

# Quarantined staged rows, snapshots of loaded staging batches, and the files that brought them.
for _source in ("staged_products", "staged_links", "staged_prices"):
    TABLES[f"{_source}_rejects"] = REJECTS
    TABLES[f"{_source}_unread"] = REJECTS
    TABLES[f"{_source}_archive"] = TABLES[_source]
    TABLES[f"{_source}_files"] = _schema(("batch_id", _L), ("path", _S))
IMAGE_ASSETS = _schema(("isbn", _S), ("file_name", _S), ("content", T.BinaryType()))
TABLES["image_assets"] = IMAGE_ASSETS
TABLES["newest_pages"] = FETCHED_PAGES

# Tables kept by the streaming jobs.
TABLES["stream_offers"] = _schema(("url", _S), ("price_text", _S), ("sales_rank", _I),
                                  ("error", _S), ("fetched_at", _TS), ("html", _S))
for _stream in ("stream_price_attempts", "stream_catalog_attempts"):
    TABLES[_stream] = _schema(("batch_id", _L), ("as_of", _TS))
TABLES["stream_latest_prices"] = _schema(("product_id", _L), ("currency_id", _L), ("id", _L),
                                         ("amount", _D), ("observed_at", _TS),
                                         ("sales_rank", _I))

# Tables derived anew from stored pages, and rows taken out of the price history.
TABLES["rebuilt_prices"] = _schema(("product_id", _L), ("currency_id", _L), ("amount", _D),
                                   ("observed_at", _TS), ("sales_rank", _I))
TABLES["rebuilt_prices_rejects"] = REJECTS
TABLES["repeated_prices"] = PRICES
TABLES["missing_pages"] = _schema(("url", _S), ("kind", _S))
