"""Crawls, price refreshes and comparisons on hand-made rows with their results written out."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import shuffled
from pricelens.plans import compare, discovery, history
from pricelens.sources.warehouse import Warehouse

T0 = dt.datetime(2026, 1, 1)
HOME, FAR = "https://home.example/", "https://foreign.example/"
SEARCH = (FAR + "s?i=stripbooks&rh=p_66%3A1111111111&s=relevanceexprank&Adv-Srch-Books-Submit.x=16"
          "&Adv-Srch-Books-Submit.y=15&unfiltered=1&ref=sr_adv_b")
BOOK = ('<li class="zg-item-immersion"><a class="a-link-normal" href="/A/dp/1111111111/ref=x">'
        '<div class="p13n-sc-truncated" title="Book A">Book</div><img src="https://img.example/a.jpg"></a>'
        '<div><span>Ann</span></div></li>')
# Neither title nor author nor cover.
BARE = '<li class="zg-item-immersion"><a class="a-link-normal" href="/B/dp/2222222222"></a></li>'
PAGES = [
    (HOME + "root", f'<ul><li><span class="zg_selected">r</span></li><ul><li><a href="{HOME}a">a</a></li></ul></ul>'),
    (HOME + "a", f'<ul><li><span class="zg_selected">a</span></li></ul>{BOOK}<ul class="a-pagination">'
                 f'<li class="a-normal"><a href="{HOME}a?pg=2">2</a></li></ul>'),
    (HOME + "a?pg=2", BARE),
    (HOME + "unlinked", BARE.replace("2", "3")),
    (SEARCH, '<div class="s-result-item"><a class="a-link-normal" href="/A/dp/1111111111/ref=sr?x=1">A</a></div>'),
    (HOME + "A/dp/1111111111", '<span class="offer-price">R$ 10,00</span><li id="SalesRank">no. 1.234</li>'),
    (FAR + "A/dp/1111111111", '<span class="offer-price">$3.50</span>'),
]
PRODUCTS = "id bigint, title string, isbn string, authors string, published_on date, category string"
URLS = "id bigint, product_id bigint, currency_id bigint, url string"
PRICES = ("id bigint, product_id bigint, currency_id bigint, amount double, observed_date date, "
          "observed_at timestamp_ntz, sales_rank int, batch_id bigint")


@pytest.fixture
def warehouse(spark, tmp_path):
    tables = {
        "seed_lines": ([(HOME + "root",)], "value string"),
        "fetched_pages": ([(u, h, T0) for u, h in PAGES], "url string, html string, fetched_at timestamp_ntz"),
        "products": ([(1, "A", "1111111111", None, None, None)], PRODUCTS),
        "product_urls": ([(1, 1, 1, HOME + "A/dp/1111111111"), (2, 1, 1, HOME + "gone")], URLS),
    }
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    return Warehouse(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_crawl_catalog(spark, warehouse):
    rows = sorted(tuple(r) for r in discovery.crawl_catalog(warehouse).select(
        "id", "title", "product_url", "isbn", "authors", "crawled_at", "batch_id").collect())
    assert rows == [
        (1, "Book A", HOME + "A/dp/1111111111", "1111111111", "Ann", T0, 1),
        (2, "<missing product title>", HOME + "B/dp/2222222222", "2222222222", "<missing author>", T0, 1)]
    assert [tuple(r) for r in warehouse.read("staged_links").select("id", "isbn", "url", "batch_id").collect()] == [
        (1, "1111111111", FAR + "A/dp/1111111111", 1)]
    covers = spark.read.parquet(f"{warehouse.table_path('image_manifest')}/run=1")
    assert [(r.isbn, r.image_url) for r in covers.collect()] == [("1111111111", "https://img.example/a.jpg")]


def test_a_crawl_without_listings_replaces_its_batch(spark, warehouse):
    discovery.crawl_catalog(warehouse, 4)
    assert warehouse.read("staged_links").count() == 1
    warehouse.replace("fetched_pages", warehouse.read("fetched_pages").limit(0))
    assert discovery.crawl_catalog(warehouse, 4).count() == 0
    assert warehouse.read("staged_products").count() == warehouse.read("staged_links").count() == 0


def test_refresh_prices(spark, warehouse):
    rows = {(r.url, r.price_text, r.sales_rank) for r in discovery.refresh_prices(warehouse).collect()}
    assert rows == {(HOME + "A/dp/1111111111", "R$ 10,00", 1234), (FAR + "A/dp/1111111111", "$3.50", None)}
    retry = spark.read.parquet(f"{warehouse.table_path('price_retry')}/batch_id=1")
    assert [r.url for r in retry.collect()] == [HOME + "gone"]


def _prices(spark, rows):
    """Prices from (product, currency, amount, day, rank), with ids in order."""
    return spark.createDataFrame(
        [(n, p, c, a, (T0 + dt.timedelta(d)).date(), T0 + dt.timedelta(d), r, None)
         for n, (p, c, a, d, r) in enumerate(rows, 1)], PRICES)


def _rates(spark):
    return (spark.createDataFrame([(1, "BRL", "Brasil"), (2, "USD", "EUA")], "id bigint, code string, country string"),
            spark.createDataFrame([(1, 2, 1, 4.0), (4, 2, 1, 5.0)],
                                  "id bigint, from_currency_id bigint, to_currency_id bigint, rate double"))


def test_price_comparison(spark):
    products = spark.createDataFrame([(n, t, t.lower(), None, None, None) for n, t in enumerate("ABCD", 1)], PRODUCTS)
    links = spark.createDataFrame([(1, 1, 1, "old"), (2, 1, 1, "new"), (3, 2, 2, "far")], URLS)
    prices = _prices(spark, [
        (1, 1, 10.0, 0, 1), (1, 1, 60.0, 1, 7), (1, 2, 10.0, 0, None),   # 60 against 50
        (2, 1, 99.0, 1, 3), (2, 1, 40.0, 1, None), (2, 2, 10.0, 3, 9),   # a tie in time: the greater id counts
        (3, 1, 100.0, 0, 1), (3, 2, 10.0, 0, 1),                         # exactly twice as dear: left out
        (4, 1, 5.0, 0, 1)])                                              # never priced abroad
    got = compare.price_comparison(products, prices, links, *_rates(spark)).collect()
    assert [(r.isbn, r.sales_rank, r.home_price, r.converted_price, r.home_url, r.foreign_url) for r in got] == [
        ("a", 7, 60.0, 50.0, "new", None), ("b", None, 40.0, 50.0, None, "far")]
    assert [r.gap_pct for r in got] == pytest.approx([20.0, -20.0])


def test_daily_gaps_carry_prices_forward(spark):
    prices = _prices(spark, [(1, 1, 60.0, 0, 1), (1, 2, 10.0, 1, 1), (1, 1, 500.0, 3, 1), (2, 1, 1.0, 4, 1)])
    got = compare.daily_gap_history(prices, *_rates(spark)).orderBy("day").collect()
    assert [(r.product_id, r.day.day, r.home_price) for r in got] == [(1, 2, 60.0), (1, 3, 60.0), (1, 4, 500.0), (1, 5, 500.0)]
    days = {r.day.day: (r.books, r.plausible_books, r.dearer_at_home_share)
            for r in compare.daily_gap_summary(prices, *_rates(spark)).collect()}
    assert days == {2: (1, 1, 1.0), 3: (1, 1, 1.0), 4: (1, 0, None), 5: (1, 0, None)}


def test_daily_gaps_of_odd_observations(spark):
    """Observations dated by another day than their time, without a price, a time, a date or a product."""
    def at(day):
        return T0 + dt.timedelta(day)

    rows = [(1, 1, 1, 60.0, 0, 5), (2, 1, 1, 70.0, 2, 2), (3, 1, 2, 10.0, 0, 0),  # 60 stays the latest price
            (4, 2, 1, 5.0, 0, 0), (5, 2, 1, None, 1, 1), (6, 2, 2, 10.0, 0, 0),
            (7, 3, 1, 8.0, 1, None), (8, 3, 1, 9.0, 1, 1), (9, 3, 2, 10.0, 1, None),
            (10, None, 1, 1.0, 0, 0), (11, None, 2, 1.0, 0, 0), (12, 1, 2, 99.0, None, 9)]
    prices = spark.createDataFrame(
        [(n, p, c, a, None if d is None else at(d).date(), None if t is None else at(t), 1, None)
         for n, p, c, a, d, t in rows], PRICES)
    got = compare.daily_gap_history(prices, *_rates(spark)).orderBy("product_id", "day").collect()
    assert [(r.product_id, r.day.day, r.home_price, r.foreign_price) for r in got] == [
        (1, 1, 60.0, 10.0), (1, 2, 60.0, 10.0), (1, 3, 60.0, 10.0), (2, 1, 5.0, 10.0), (2, 2, None, 10.0),
        (2, 3, None, 10.0), (3, 2, 9.0, 10.0), (3, 3, 9.0, 10.0)]


def test_daily_gaps_shuffle_bare_prices_to_their_product(spark):
    """Of well-dated observations, times and ids move once, to find the last one of a day."""
    rows = [(p, c, 10.0 * c, d, 1) for p in range(20) for d in range(30) for c in (1, 2)]
    gaps = compare.daily_gap_history(_prices(spark, rows), *_rates(spark))
    assert gaps.count() == 600
    first = 8 * (5 + 2 * 4)  # bytes of a product's day with two observations of three fields each
    assert shuffled(gaps, "dataSize") < 1.5 * 600 * first


def test_rank_movers(spark):
    # Product 1 has two observations in one load; product 2 has none seven days back.
    prices = _prices(spark, [(1, 1, 1.0, 0, 50), (1, 1, 1.0, 3, 30), (1, 1, 1.0, 3, 20), (1, 1, 1.0, 4, 9),
                             (1, 1, 1.0, 10, 5), (1, 1, 1.0, 11, None), (2, 1, 1.0, 4, 1), (2, 1, 1.0, 10, 2)])
    assert [tuple(r) for r in history.rank_movers(prices, _rates(spark)[0]).collect()] == [(1, 5, 20, 15)]
