"""Page extraction on hand-written pages, and a round trip through rendered listings.

All pages here are made up for the tests; they only follow the store's markup.
"""

from __future__ import annotations

import datetime as dt
import html as htmllib

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import data_dir
from pricelens.operators import extract
from pricelens.sources.tables import Tables

T0 = dt.datetime(2026, 1, 1)

LISTING = """<ol>
<li class="zg-item-immersion x"><a class="a-link-normal" href="/small-ring/dp/0000000007/ref=zg_1?psc=1">
<img src="https://img.example/7.jpg"><div class="p13n-sc-truncated" title="small ring 7">small ri...</div></a><div><span>Brand#2</span></div></li>
<li class="zg-item-immersion"><a class="a-link-normal" href="https://home.example/dp/012345678X?psc=1"><div class="p13n-sc-truncated" title="">Visible &amp; text</div></a><div><span>A <b>B</b></span></div></li>
<li class="zg-item-immersion"><span>no link here</span></li>
<li class="zg-item-immersion"><a class="a-link-normal" href="/no-isbn/ref=x"><div class="p13n-sc-truncated">Caf&eacute;</div></a></li>
</ol>"""

CATEGORY = """<ul><li><span class="zg_selected">Books </span></li>
<ul><li><a href="https://home.example/c/A">A</a></li><li><a href="https://home.example/c/B">B</a></li>
<li><div><a href="https://home.example/c/A">again</a></div></li><li><a>no href</a></li></ul></ul>
<ul class="a-pagination"><li class="a-selected"><a href="/p1">1</a></li>
<li class="a-normal"><a href="/c/books/ref=pg_2?pg=2">2</a></li><li class="a-normal"><a href="/p3">3</a></li>
<li class="a-last"><a href="/next">next</a></li></ul>
<ul class="a-pagination"><li class="a-normal"><a href="/other">x</a></li></ul>"""

SEARCH = """<div class="s-result-item"><a class="a-link-normal" href="/dp/1/ref=sr_1">early</a></div>
<div class="s-search-results"><div class="s-result-item"><span>none</span></div>
<div class="s-result-item"><a class="a-link-normal x" href="/dp/2?a=1&amp;b=2">hit</a></div></div>"""

PRODUCT = """<span class="a-size-medium offer-price">R$ 59,90</span>
<ul><li id="SalesRank"><b>Rank:</b> Nº 1.234 em Livros</li></ul>"""

SPLIT_PRICE = """<span class="offer-price">R$ <b>59</b>,90</span>"""


def _pages(spark, rows):
    return spark.createDataFrame(rows, "url string, html string, fetched_at timestamp_ntz")


def test_listings(spark):
    pages = _pages(spark, [("https://home.example/c/books", LISTING, T0),
                           ("https://home.example/c/books", "<p>older</p>", dt.datetime(2025, 1, 1))])
    rows = {r["pos"]: r for r in extract.extract_listings(pages).collect()}
    assert len(rows) == 4
    assert rows[0]["title"] == "small ring 7"
    assert rows[0]["url"] == "https://home.example/small-ring/dp/0000000007"
    assert rows[0]["isbn"] == "0000000007"
    assert rows[0]["authors"] == "Brand#2"
    assert rows[0]["image_url"] == "https://img.example/7.jpg"
    assert rows[1]["title"] == "<missing product title>"
    assert rows[1]["isbn"] == "012345678X"
    assert rows[1]["authors"] == "<missing author>"
    assert rows[1]["image_url"] is None
    assert rows[2]["error"] == "no_link" and rows[2]["title"] is None and rows[2]["isbn"] is None
    assert rows[3]["title"] == "Café" and rows[3]["isbn"] is None
    counts = extract.listings_per_page(pages).collect()
    assert [(r["page_url"], r["listings"]) for r in counts] == [("https://home.example/c/books", 4)]


def test_categories_and_pager(spark):
    pages = _pages(spark, [("https://home.example/c/books", CATEGORY, T0),
                           ("https://home.example/leaf", "<ul><li><span class='zg_selected'>L</span></li></ul>", T0),
                           ("https://home.example/empty", "", T0)])
    cats = {r["url"]: r for r in extract.extract_categories(pages).collect()}
    books = cats["https://home.example/c/books"]
    assert books["name"] == "Books "
    assert books["has_child_list"] is True
    assert books["children"] == ["https://home.example/c/A", "https://home.example/c/B",
                                 "https://home.example/c/A"]
    assert books["subpages"] == ["/c/books/ref=pg_2?pg=2", "/p3"]
    assert cats["https://home.example/leaf"]["has_child_list"] is False
    assert "https://home.example/empty" not in cats
    edges = extract.category_edges(extract.extract_categories(pages)).orderBy("pos").collect()
    assert [(e["pos"], e["child_url"]) for e in edges] == [
        (0, "https://home.example/c/A"), (1, "https://home.example/c/B"), (2, "https://home.example/c/A")]
    pager = extract.pagination_links(pages).orderBy("pos").collect()
    assert [r["subpage_url"] for r in pager] == ["/c/books/ref=pg_2?pg=2", "/p3"]


def test_search_hits(spark):
    pages = _pages(spark, [("https://foreign.example/s?x", SEARCH, T0)])
    hits = extract.extract_search_hits(pages).orderBy("pos").collect()
    assert [(h["pos"], h["href"], h["error"]) for h in hits] == [
        (0, "/dp/1/ref=sr_1", None), (1, None, "no_link"), (2, "/dp/2?a=1&b=2", None)]
    top = extract.top_search_hit(pages).collect()
    assert [(t["page_url"], t["href"]) for t in top] == [("https://foreign.example/s?x", "/dp/1/ref=sr_1")]


def test_offers(spark):
    pages = _pages(spark, [("https://home.example/dp/1", PRODUCT, T0),
                           ("https://home.example/dp/2", SPLIT_PRICE, T0),
                           ("https://home.example/dp/3", "<p>nothing</p>", T0),
                           ("https://home.example/dp/4", None, T0)])
    offers = {r["url"]: r for r in extract.extract_offers(pages).collect()}
    assert offers["https://home.example/dp/1"]["price_text"] == "R$ 59,90"
    assert offers["https://home.example/dp/1"]["sales_rank"] == 1234
    assert offers["https://home.example/dp/2"]["price_text"] is None
    assert offers["https://home.example/dp/2"]["error"] == "no_price_text"
    assert offers["https://home.example/dp/3"]["price_text"] == "0"
    assert offers["https://home.example/dp/3"]["sales_rank"] is None
    assert "https://home.example/dp/4" not in offers


def _render(rows) -> str:
    items = []
    for r in rows:
        title = htmllib.escape(r["title"] or "", quote=True)
        author = htmllib.escape(r["authors"] or "")
        href = htmllib.escape(f"/book/dp/{r['isbn']}/ref=zg_{r['id']}?psc=1", quote=True)
        items.append(f'<li class="zg-item-immersion"><a class="a-link-normal" href="{href}">'
                     f'<div class="p13n-sc-truncated" title="{title}">x</div></a>'
                     f'<div><span>{author}</span></div></li>')
    return "<ol>" + "".join(items) + "</ol>"


def test_round_trip_from_staged_rows(spark):
    """Render staged products into listing pages, extract them, and get the rows back."""
    staged = Tables(spark, data_dir("sf0.01")).staged_products
    rows = (staged.filter(F.col("isbn").isNotNull() & ~F.col("isbn").contains("?")
                          & ~F.col("isbn").contains("/") & F.col("title").isNotNull()
                          & (F.col("title") != "") & F.col("authors").isNotNull()
                          & (F.col("authors") != ""))
            .orderBy("id").limit(300).collect())
    pages = [(f"https://home.example/c/{i}", _render(rows[i:i + 10]), T0)
             for i in range(0, len(rows), 10)]
    got = extract.extract_listings(_pages(spark, pages)).collect()
    by_key = {(r["page_url"], r["pos"]): r for r in got}
    assert len(by_key) == len(rows)
    for i, row in enumerate(rows):
        out = by_key[(f"https://home.example/c/{i - i % 10}", i % 10)]
        assert (out["isbn"], out["title"], out["authors"]) == (row["isbn"], row["title"], row["authors"])
        assert out["url"] == f"https://home.example/book/dp/{row['isbn']}"


def test_found_rows_are_handed_on_in_small_batches():
    """A batch of many pages must not be held parsed, nor all rows found on it."""
    parsed = []

    def links(url, html):
        parsed.append(url)
        return [(url, pos, html) for pos in range(30)]

    schema = T._parse_datatype_string("url string, pos int, href string")
    pages = pa.RecordBatch.from_pydict({"url": [f"u{i}" for i in range(500)], "html": ["x"] * 500})
    found = extract._arrow_job(links, schema, many=True)(iter([pages]))
    first = next(found)
    assert first.num_rows < 2000 and len(parsed) < 70
    rows = [row for batch in (first, *found) for row in batch.to_pylist()]
    assert rows == [{"url": f"u{i}", "pos": pos, "href": "x"} for i in range(500) for pos in range(30)]
