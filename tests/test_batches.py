"""Batches replace their earlier rows, links stay with staged books, and odd pages keep their rows."""

from __future__ import annotations

import random

import pytest

from pricelens.functions.html_tree import parse
from pricelens.operators.components import connected_components
from pricelens.operators.extract import may_contain
from pricelens.plans import catalog
from pricelens.sources import schemas
from pricelens.sources.warehouse import Warehouse
from pricelens.streaming import jobs

STAGED = "id bigint, title string, product_url string, isbn string, authors string, crawled_at timestamp_ntz, batch_id bigint"
LINKS = "id bigint, isbn string, url string, batch_id bigint"


@pytest.fixture
def warehouse(spark, tmp_path):
    """Two catalogue books with a URL in each store, and one staged crawl batch."""
    inputs = tmp_path / "in"
    tables = {
        "products": ([(1, "A", "a", None, None, None), (2, "B", "b", None, None, None)],
                     "id bigint, title string, isbn string, authors string, published_on date, category string"),
        "product_urls": ([(1, 1, 1, "home/a"), (2, 1, 2, "far/a"), (3, 2, 1, "home/b"), (4, 2, 2, "far/b")],
                         "id bigint, product_id bigint, currency_id bigint, url string"),
        "currencies": ([(1, "BRL", "Brasil"), (2, "USD", "EUA")], "id bigint, code string, country string"),
        "staged_products": ([(10, "A", "home/a2", "a", "x", None, 7)], STAGED),
        "staged_links": ([(20, "a", "far/a2", 7), (21, "b", "far/b2", 7)], LINKS),
        "load_log": ([], "loader string, batch_id bigint, as_of timestamp_ntz, complete boolean"),
    }
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).write.parquet(str(inputs / f"{name}.parquet"))
    return Warehouse(spark, str(inputs), str(tmp_path / "out"))


def test_only_staged_books_get_new_urls(warehouse):
    catalog.load_catalog(warehouse)
    urls = {(r.product_id, r.currency_id): r.url for r in warehouse.read("product_urls").collect()}
    assert urls == {(1, 1): "home/a2", (1, 2): "far/a2", (2, 1): "home/b", (2, 2): "far/b"}


def test_a_small_load_writes_few_urls(spark, warehouse):
    """Only buckets of the loaded book are written; all others stay where they are."""
    many = [(n, n, 1, f"home/{n}") for n in range(1, 2001)]
    warehouse.replace("product_urls", spark.createDataFrame(many, schemas.PRODUCT_URLS))
    catalog.load_catalog(warehouse)
    first, second = warehouse._parts("product_urls")
    assert first["rows"] == 2000 and len(first["hidden"]) == 1 and second["rows"] < 50
    urls = {(r.product_id, r.currency_id): r.url for r in warehouse.read("product_urls").collect()}
    assert urls == {(n, 1): u for n, _, _, u in many} | {(1, 1): "home/a2", (1, 2): "far/a2"}


def test_a_batch_replaces_its_earlier_rows(spark, warehouse):
    def links():
        return sorted((r.id, r.batch_id) for r in warehouse.read("staged_links").collect())

    warehouse.write_batches("staged_links", spark.createDataFrame([(30, "a", "u", 7), (31, "a", "u", 8)], LINKS))
    assert links() == [(30, 7), (31, 8)]
    warehouse.replace("staged_links", warehouse.read("staged_links"))
    warehouse.write_batches("staged_links", spark.createDataFrame([(40, "a", "u", 7)], LINKS))
    assert links() == [(31, 8), (40, 7)]
    warehouse.write_batches("staged_links", spark.createDataFrame([], LINKS), [7])
    assert links() == [(31, 8)]


def test_too_long_rows_are_not_loaded(spark, warehouse):
    rows = [(11, "C" * 2057, "home/c", "c", "x", None, 9), (12, "D", "home/d", "d", "x", None, 9)]
    warehouse.write_batches("staged_products", spark.createDataFrame(rows, STAGED))
    assert [r.isbn for r in catalog.load_catalog(warehouse).collect()] == ["d"]
    assert [(r.row_key, r.reason) for r in warehouse.read("staged_products_rejects").collect()] == [("11", "too_long")]


def test_a_batch_in_two_files_is_loaded_whole(spark, warehouse, tmp_path):
    folder, seen = str(tmp_path / "prices"), set()
    for n, row in enumerate([(1, "home/a", "R$ 10,00", 5, 3), (2, "far/b", "$2.50", None, 3)], 1):
        spark.createDataFrame([row], schemas.STAGED_PRICES).coalesce(1).write.mode("append").parquet(folder)
        rows = jobs.incremental_price_load(warehouse, folder, str(tmp_path / "ck")).collect()
        seen |= {r.observed_at for r in rows}
        assert len(rows) == n
    assert {(r.product_id, r.currency_id, r.amount) for r in rows} == {(1, 1, 10.0), (2, 2, 2.5)}
    assert len(seen) == 1 and warehouse.read("prices").count() == 2


def test_late_links_and_products_reach_the_catalogue(spark, warehouse, tmp_path):
    products, links = str(tmp_path / "products"), str(tmp_path / "links")

    def arrive(folder, rows, ddl):
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(folder)

    def load():
        added = jobs.streaming_catalog_load(warehouse, products, links, str(tmp_path / "ck")).collect()
        urls = {(r.product_id, r.currency_id): r.url for r in warehouse.read("product_urls").collect()}
        return [r.isbn for r in added], urls

    arrive(products, [(10, "A", "home/a3", "a", "x", None, 7)], STAGED)
    arrive(links, [(20, "b", "far/b3", 7)], LINKS)
    assert load() == ([], {(1, 1): "home/a3", (1, 2): "far/a", (2, 1): "home/b", (2, 2): "far/b"})
    arrive(products, [(30, "A", "home/a4", "a", "x", None, 8)], STAGED)
    arrive(links, [(21, "a", "far/a3", 7)], LINKS)
    assert load() == ([], {(1, 1): "home/a4", (1, 2): "far/a3", (2, 1): "home/b", (2, 2): "far/b"})
    arrive(products, [(11, "C", "home/c", "c", "x", None, 7), (12, "A", "home/old", "a", "x", None, 7)], STAGED)
    assert load() == (["c"], {(1, 1): "home/a4", (1, 2): "far/a3", (2, 1): "home/b", (2, 2): "far/b", (3, 1): "home/c"})


def test_long_paths_are_one_component(spark):
    ids = random.Random(1).sample(range(10_000), 1000)
    edges = spark.createDataFrame(list(zip(ids, ids[1:], strict=False)), "src bigint, dst bigint")
    vertices = spark.createDataFrame([(i,) for i in [*ids, 20_000]], "id bigint")
    got = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert got == {i: min(ids) for i in ids} | {20_000: 20_000}


def test_markup_spelled_with_references(spark):
    rows = [("zg&lowbar;selected",), ("zg&#95;selected",), ("zg_selected",), ("zg selected &amp;",)]
    pages = spark.createDataFrame(rows, "html string")
    assert pages.filter(may_contain("zg_selected")).count() == 3


def test_odd_sections_and_comments():
    root = parse("<![x[ a ]]><p><!-- x --></p><b>text</b>")
    assert root.find("p").sole_text() is None and root.find("b").sole_text() == "text"
