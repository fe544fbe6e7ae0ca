"""Batch loads: rejects, ids, idempotent reruns, staging removal, archives and versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import data_dir
from pricelens.plans import catalog, compare, loads
from pricelens.sources.warehouse import Warehouse

AS_OF = dt.datetime(2026, 7, 5, 3, 0, 0)


def _warehouse(spark, tmp_path, scale="sf0.01"):
    return Warehouse(spark, data_dir(scale), str(tmp_path / "wh"))


def test_load_prices_once_per_batch(spark, tmp_path):
    w = _warehouse(spark, tmp_path)
    before = w.read("prices").count()
    max_before = w.read("prices").agg(F.max("id")).collect()[0][0]
    staged = w.read("staged_prices")
    rejects = loads.staged_price_rejects(staged, w.read("product_urls"))
    done = [r["batch_id"] for r in w.read("load_log")
            .filter(F.col("complete") & F.col("loader").startswith("load_prices")).collect()]
    pending = staged.filter(~F.col("batch_id").isin(*done))
    expected = (pending.filter(F.col("price_text") != "0")
                .join(rejects, "id", "left_anti")
                .join(w.read("product_urls").select("url", "product_id").distinct(), "url")
                .count())
    first = loads.load_prices(w, as_of=AS_OF).cache()
    assert first.count() == expected > 0
    assert first.select("id").distinct().count() == expected
    assert first.agg(F.min("id")).collect()[0][0] > max_before
    assert first.filter(F.col("observed_at") != F.lit(AS_OF)).count() == 0
    assert w.read("prices").count() == before + expected
    again = loads.load_prices(w, as_of=AS_OF + dt.timedelta(days=1))
    assert again.count() == 0
    assert w.read("prices").count() == before + expected
    quarantined = w.read("staged_prices_rejects").count()
    assert quarantined == rejects.join(pending.select("id"), "id", "left_semi").count()


def test_load_prices_for_country_clears_staging(spark, tmp_path):
    w = _warehouse(spark, tmp_path)
    rows = loads.load_prices_for_country(w, "Brasil", AS_OF)
    brl = w.read("currencies").filter(F.col("country") == "Brasil").collect()[0]["id"]
    assert rows.filter(F.col("currency_id") != brl).count() == 0
    loaded = [r["batch_id"] for r in rows.select("batch_id").distinct().collect()]
    assert loaded
    assert w.read("staged_prices").filter(F.col("batch_id").isin(*loaded)).count() == 0
    assert loads.reset_staging(w).count() == w.read("staged_prices").count()


def test_archive_is_replaced_not_duplicated(spark, tmp_path):
    w = _warehouse(spark, tmp_path)
    first = loads.archive_staging(w).count()
    second = loads.archive_staging(w).count()
    assert first == second > 0


def test_load_catalog_adds_new_isbns_once(spark, tmp_path):
    w = _warehouse(spark, tmp_path)
    products_before = w.read("products")
    done = [r["batch_id"] for r in w.read("load_log")
            .filter(F.col("complete") & (F.col("loader") == "load_catalog")).collect()]
    pending = w.read("staged_products").filter(~F.col("batch_id").isin(*done))
    expected = catalog.new_products(pending, products_before).count()
    max_id = products_before.agg(F.max("id")).collect()[0][0]
    added = catalog.load_catalog(w, AS_OF).cache()
    assert added.count() == expected
    assert added.agg(F.min("id")).collect()[0][0] > max_id
    assert catalog.load_catalog(w, AS_OF).count() == 0
    urls = w.read("product_urls")
    assert urls.select("id").distinct().count() == urls.count()
    home = catalog.home_urls(pending, w.read("products"), w.read("currencies"))
    assert home.join(urls, ["product_id", "currency_id", "url"], "left_anti").count() == 0


def test_materialized_versions_stay_readable(spark, tmp_path):
    w = _warehouse(spark, tmp_path)
    v1 = compare.materialize_comparison(w)
    rows1 = sorted(map(tuple, v1.collect()))
    version = w.version("price_comparison")
    compare.materialize_comparison(w)
    assert w.version("price_comparison") == version + 1
    assert sorted(map(tuple, w.read("price_comparison", version).collect())) == rows1
