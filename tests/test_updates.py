"""Whole updates on small warehouses, with their results written out."""

from __future__ import annotations

import datetime as dt

import pytest

from pricelens.plans import compare, updates
from pricelens.plans.discovery import CategoryCrawl
from pricelens.sources import schemas
from pricelens.sources.warehouse import Warehouse
from test_crawl import FAR, HOME, PAGES, T0

CURRENCIES = [(1, "BRL", "Brasil"), (2, "USD", "EUA")]
RATES = [(1, 2, 1, 4.0)]
A, B = "1111111111", "2222222222"


@pytest.fixture
def make(spark, tmp_path):
    """A warehouse over tables given as rows, with currencies and a rate."""
    def build(**tables):
        for name, rows in {"currencies": CURRENCIES, "fx_rates": RATES, **tables}.items():
            spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
        return Warehouse(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    return build


def test_update_loads_everything_pending(make):
    def price(n, product, currency, amount):
        return (n, product, currency, amount, T0.date(), T0, 5, None)

    w = make(products=[(1, "Old", "a", None, None, None), (2, "Gone", "b", None, None, None)],
             product_urls=[(1, 1, 1, "home/a"), (2, 1, 2, "far/a"), (3, 2, 1, "home/b")],
             prices=[price(1, 1, 1, 20.0), price(2, 1, 2, 5.0), price(3, 2, 1, 20.0), price(4, 2, 2, 5.0)],
             staged_products=[(10, "New", "home/c", "c", "x", T0, 7)], staged_links=[(20, "c", "far/c", 7)],
             staged_prices=[(1, "home/c", "R$ 30,00", 9, 3), (2, "far/c", "$5.00", None, 3), (3, "home/b", "R$ 99,00", 1, 4),
                            (4, "home/a", "??", 1, 4)], load_log=[])
    changes = updates.comparison_changes(w, T0 + dt.timedelta(1))
    assert sorted(tuple(r) for r in changes.select("isbn", "title", "change", "old_home_price", "new_home_price").collect()) == [
        ("b", "Gone", "left", 20.0, None), ("c", "New", "entered", None, 30.0)]
    again = updates.full_update(w, T0 + dt.timedelta(2))
    assert [(r.isbn, r.home_price, r.foreign_price, r.sales_rank) for r in again.collect()] == [("c", 30.0, 5.0, 9), ("a", 20.0, 5.0, 5)]
    assert w.read("prices").count() == 7
    assert updates.comparison_changes(w, T0 + dt.timedelta(3)).count() == 0


@pytest.fixture
def crawled(make):
    """Stored pages of one leaf category with two books, one of them priced in both stores."""
    return make(seed_lines=[(HOME + "root",)], fetched_pages=[(u, h, T0) for u, h in PAGES],
                products=[(1, "<missing product title>", A, None, None, None), (2, "Own", B, "<missing author>", None, "c")],
                product_urls=[(1, 1, 1, HOME + "A")],
                prices=[(1, 1, 1, 6.0, T0.date(), T0, 1, None), (2, 1, 2, 1.0, T0.date(), T0, 1, None)])


def test_category_gaps(crawled):
    tables = [crawled.read(n) for n in ("products", "prices", "product_urls", "currencies", "fx_rates")]
    crawl = CategoryCrawl(crawled.read("seed_lines"), crawled.read("fetched_pages"))
    got = updates.category_price_gaps(crawl, compare.price_comparison(*tables)).collect()
    assert [tuple(r) for r in got] == [(HOME + "a", "a", 2, 1, 50.0)]


def test_missing_details_are_filled_in(crawled):
    got = sorted((r.id, r.title, r.authors, r.category) for r in updates.fill_catalog_details(crawled).collect())
    assert got == [(1, "Book A", "Ann", "a"), (2, "Own", "<missing author>", "c")]


def test_a_warehouse_from_pages_alone(spark, crawled, tmp_path):
    target = Warehouse(spark, str(tmp_path / "in"), str(tmp_path / "new"))
    got = updates.warehouse_from_pages(crawled, target).collect()
    assert [(r.title, r.isbn, r.sales_rank, r.home_price, r.foreign_price, r.converted_price, r.home_url, r.foreign_url)
            for r in got] == [("Book A", A, 1234, 10.0, 3.5, 14.0, f"{HOME}A/dp/{A}", f"{FAR}A/dp/{A}")]
    assert sorted(r.isbn for r in target.read("products").collect()) == [A, B]
    assert [(r.url, r.kind) for r in target.read("missing_pages").collect()] == [(f"{HOME}B/dp/{B}", "product")]
    assert crawled.version("products") == crawled.version("prices") == 0
