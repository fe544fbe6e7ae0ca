"""Histories read from every stored fetch against plain loops, and the check of tracked titles."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import data_dir, shuffled
from jobs import job
from pricelens.functions import urls
from pricelens.functions.html_tree import parse
from pricelens.functions.price_text import parse_price
from pricelens.operators.extract import sales_rank
from pricelens.plans.fetches import foreign_match_check
from pricelens.sources import schemas
from pricelens.sources.tables import Tables
from pricelens.sources.warehouse import Warehouse
from pricelens.plans import fetches
from pyspark.sql import functions as F

FOLDER = "odd"


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir(FOLDER))


@pytest.fixture(scope="module")
def pages(tables):
    """Every stored fetch with html: (url, parsed page, time)."""
    return [(r.url, parse(r.html), r.fetched_at) for r in tables.fetched_pages.collect() if r.html]


def read_texts(spark, texts):
    """Parsed price of each distinct text."""
    rows = spark.createDataFrame([(t,) for t in set(texts) if t is not None], "t string")
    return {r.t: r.p for r in rows.select("t", parse_price("t").alias("p")).collect()}


def test_listing_price_history(spark, tables, pages):
    items = []
    for _, root, at in pages:
        for item in root.find_all("li", "zg-item-immersion"):
            link, price = item.find("a", "a-link-normal"), item.find("span", "p13n-sc-price")
            href = link.attrs.get("href") if link else None
            if href and "/dp/" in href and price and price.sole_text():
                isbn = href.split("/dp/", 1)[1].split("/")[0].split("?")[0].split("#")[0]
                items.append((isbn or None, price.sole_text(), at))
    parsed = read_texts(spark, [text for _, text, _ in items])
    shown = {}
    for isbn, text, at in items:
        p = parsed[text]
        if isbn and p.status == "ok":
            key = isbn, p.currency_code, at.date()
            shown[key] = min(shown.get(key, (0, 0)), (-at.timestamp(), p.amount))
    isbns = {r.id: r.isbn for r in tables.products.collect()}
    codes = {r.id: r.code for r in tables.currencies.collect()}
    offers = {}
    for r in tables.prices.collect():
        offers.setdefault((isbns.get(r.product_id), codes[r.currency_id]), []).append(
            (r.observed_date, r.observed_at, r.id, r.amount))
    want = set()
    for (isbn, code, day), (_, amount) in shown.items():
        known = [o[1:] for o in offers.get((isbn, code), []) if o[0] <= day]
        want.add((isbn, code, day, amount, max(known)[2] if known else None))
    got = [tuple(r) for r in job("listing_price_history")(spark, data_dir(FOLDER)).collect()]
    assert len(got) == len(want) > 100 and set(got) == want


DAY = dt.datetime(2026, 1, 1, 12)


def listing_history(spark, listed, prices, products):
    """The history of made-up listings (isbn, fetch time), each priced R$ 10,00."""
    item = ('<li class="zg-item-immersion"><a class="a-link-normal" href="/x/dp/{}/"></a>'
            '<span class="p13n-sc-price">R$ 10,00</span></li>')
    pages = spark.createDataFrame([(f"p{i}", item.format(isbn), at) for i, (isbn, at) in enumerate(listed)],
                                  schemas.FETCHED_PAGES)
    return fetches.listing_price_history(
        pages, spark.createDataFrame([(*row, None, None) for row in prices], schemas.PRICES),
        spark.createDataFrame([(i, None, isbn, None, None, None) for i, isbn in products], schemas.PRODUCTS),
        spark.createDataFrame([(1, "BRL", None), (2, "USD", None)], schemas.CURRENCIES))


def test_listing_history_of_odd_rows(spark):
    """Missing keys and dates, products that share an ISBN or an id, and days without an offer."""
    late = DAY + dt.timedelta(days=3)
    listed = [("a", DAY), ("a", late), ("b", DAY), ("b", DAY), ("c", late), ("d", late), ("outside", DAY), ("e", None)]
    products = [(1, "a"), (2, "a"), (3, "b"), (3, "c"), (3, "c"), (None, "d"), (4, None), (5, "e")]
    prices = [(1, 1, 1, 5.0, DAY.date(), DAY), (2, 2, 1, 6.0, DAY.date(), DAY), (3, 1, 1, 7.0, late.date(), DAY),
              (4, 1, 2, 1.0, DAY.date(), late), (5, 3, 1, 8.0, None, DAY), (6, 3, 1, None, late.date(), late),
              (7, None, 1, 9.0, DAY.date(), DAY), (8, 5, None, 2.0, DAY.date(), DAY), (9, 4, 1, 3.0, DAY.date(), DAY)]
    got = [(r.isbn, r.day, r.offer_price) for r in listing_history(spark, listed, prices, products).collect()]
    assert sorted(got, key=str) == sorted([
        ("a", DAY.date(), 6.0), ("a", late.date(), 7.0), ("b", DAY.date(), 8.0), ("c", late.date(), None),
        ("d", late.date(), None), ("outside", DAY.date(), None), ("e", None, None)], key=str)


def test_listing_history_gathers_only_listed_days_by_isbn(spark):
    """Books priced on many days and listed on one."""
    books, days = range(30), range(40)
    prices = [(100 * b + d, b, 1, float(d), (DAY + dt.timedelta(days=d)).date(), DAY + dt.timedelta(days=d))
              for b in books for d in days]
    history = listing_history(spark, [(f"i{b}", DAY + dt.timedelta(days=9)) for b in books], prices,
                              [(b, f"i{b}") for b in books])
    assert {r.offer_price for r in history.collect()} == {9.0}
    assert shuffled(history) < 3 * len(prices)


def test_rebuilt_history(spark, tables, pages, tmp_path):
    w = Warehouse(spark, data_dir(FOLDER), str(tmp_path))
    got = [tuple(r) for r in fetches.rebuild_price_history(w).collect()]
    tracked = {}
    for r in (urls.skip_redirects(tables.product_urls)
              .select("product_id", urls.canonical_url("url").alias("url")).collect()):
        tracked.setdefault(r.url, set()).add(r.product_id)
    read = []
    for url, root, at in pages:
        price, rank = root.find("span", "offer-price"), root.find(id_="SalesRank")
        if url in tracked and price is not None:
            read.append((url, at, price.sole_text(), rank.text() if rank else None))
    parsed = read_texts(spark, [text for _, _, text, _ in read])
    texts = spark.createDataFrame([(r,) for *_, r in read], "t string").distinct()
    ranks = {r.t: r.rank for r in texts.select("t", sales_rank(F.col("t")).alias("rank")).collect()}
    want, bad = set(), set()
    for url, at, text, rank in read:
        p = parsed.get(text)
        if p is None or p.status in ("unknown_currency", "bad_amount"):
            bad.add(url)
        elif p.status == "ok":
            want |= {(product, {"BRL": 1, "USD": 2}[p.currency_code], p.amount, at, ranks[rank])
                     for product in tracked[url]}
    assert len(got) == len(want) > 100 and set(got) == want
    assert {r.row_key for r in w.read("rebuilt_prices_rejects").collect()} == bad
    assert w.version("prices") == 0


def test_titles_of_tracked_pages(spark):
    base = "https://foreign.example/"
    books = {1: ("Café  Noir", "a"), 2: ("Straße", "b"), 3: ("Other", "c"), 4: ("None", "d"), 5: ("Gone", "e")}
    shown = {1: " CAFÉ noir\n", 2: "STRASSE", 3: "Other!", 4: None, 5: "x"}
    products = spark.createDataFrame([(i, *b) for i, b in books.items()], "id bigint, title string, isbn string")
    tracked = spark.createDataFrame(
        [(i, i, 2, f"{base}x/dp/{'e' if i == 5 else 'z' + str(i)}/ref=1") for i in books] + [(9, 1, 1, "home"), (8, 77, 2, "u")],
        "id bigint, product_id bigint, currency_id bigint, url string")
    pages = spark.createDataFrame(
        [(f"{base}x/dp/z{i}", f'<h1 id="productTitle"><b>{t}</b></h1>' if t else "<p></p>") for i, t in shown.items()],
        "url string, html string").withColumn("fetched_at", F.lit("2026-01-01").cast("timestamp_ntz"))
    currencies = spark.createDataFrame([(2, "USD"), (1, "BRL")], "id bigint, code string")
    got = {r.url_id: r.verdict for r in foreign_match_check(products, tracked, currencies, pages).collect()}
    assert got == {1: "same_title", 2: "same_title", 3: "different", 4: "unknown", 5: "same_isbn"}
