"""Page extraction jobs: listings, offers, search hits and category structure.

Each job parses the newest stored page of every URL once, inside
``mapInArrow`` (Arrow batches in, flat rows out), and emits only raw fields;
canonicalisation, ISBN extraction and number parsing then run as native
column expressions.  Pages that cannot contain the markup a job looks for
are filtered out on the JVM before any Python runs: a marker such as
``zg-item-immersion`` can only be hidden from a substring test by a numeric
character reference, so a page is parsed if it contains the marker or
``&#``.
"""

from __future__ import annotations

from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions import urls
from pricelens.functions.html_tree import parse
from pricelens.operators.relational import top_per_key
from pricelens.profile import DEFAULT_PROFILE

LISTING_ITEM = "zg-item-immersion"
OFFER_PRICE = "offer-price"
SALES_RANK_ID = "SalesRank"
SEARCH_HIT = "s-result-item"
CATEGORY_NAME = "zg_selected"
PAGER = "a-pagination"
PAGER_ITEM = "a-normal"
LINK_CLASS = "a-link-normal"
TITLE_CLASS = "p13n-sc-truncated"
LISTING_PRICE = "p13n-sc-price"
PRODUCT_TITLE_ID = "productTitle"
#: The longest list of URLs, in bytes, that is sent to every task.
BROADCAST_BYTES = 32 << 20
#: Rows found on pages that a task collects before it hands them on.
ROWS_AT_ONCE = 1000
#: Pages that a task hands on together, where they are kept beside what they show.
PAGES_AT_ONCE = 100


def newest_pages(fetched_pages: DataFrame) -> DataFrame:
    """Newest stored row per URL: greatest fetched_at, then greatest html (NULL lowest).

    A partial aggregate, so a URL fetched many times is reduced before the
    shuffle.
    """
    return top_per_key(fetched_pages, ["url"], ["fetched_at", "html"], ["html", "fetched_at"])


def parseable(pages: DataFrame) -> DataFrame:
    """Newest pages with non-empty html."""
    return newest_pages(pages).filter(F.col("html").isNotNull() & (F.col("html") != ""))


def stored_urls(fetched_pages: DataFrame) -> DataFrame:
    """URLs whose newest stored row has html.  The html is tested, not shuffled."""
    live = F.coalesce(F.col("html") != "", F.lit(False)).alias("live")
    return (fetched_pages.groupBy("url").agg(F.max(F.struct("fetched_at", live)).alias("newest"))
            .filter("newest.live").select("url"))


def pages_at(fetched_pages: DataFrame, wanted: DataFrame) -> DataFrame:
    """Stored rows of the ``wanted`` URLs (column ``url``).

    The URLs are measured first.  Up to ``BROADCAST_BYTES`` of them go to every
    task, so that no html moves; beyond that both sides are shuffled.
    """
    size = wanted.agg(F.sum(F.octet_length("url"))).collect()[0][0] or 0
    return fetched_pages.join(F.broadcast(wanted) if size <= BROADCAST_BYTES else wanted, "url", "left_semi")


def may_contain(marker: str) -> Column:
    """Can the page hold ``marker``, as it stands or with characters spelled as references?"""
    spelled = {name.rstrip(";") for name, text in html5.items() if text in marker}
    found = F.instr("html", marker) > 0
    for start in ["&#", *(f"&{name}" for name in sorted(spelled))]:
        found |= F.instr("html", start) > 0
    return found


# -- per-page extractors (run inside tasks) --------------------------------

def _listing_rows(url: str, html: str):
    root = parse(html)
    for pos, item in enumerate(root.find_all("li", LISTING_ITEM)):
        link = item.find("a", LINK_CLASS)
        if link is None:
            yield (url, pos, None, None, None, None, "no_link")
            continue
        box = item.find("div", TITLE_CLASS)
        title = None
        if box is not None:
            title = box.attrs["title"] if "title" in box.attrs else box.sole_text()
        author = None
        sibling = link.next_sibling_element()
        if sibling is not None:
            span = sibling.find("span")
            if span is not None:
                author = span.sole_text()
        img = item.find("img")
        image = img.attrs.get("src") if img is not None else None
        yield (url, pos, link.attrs.get("href"), title, author, image, None)


def _offer_row(url: str, html: str):
    root = parse(html)
    span = root.find("span", OFFER_PRICE)
    if span is None:
        price, error = "0", None
    else:
        price = span.sole_text()
        error = "no_price_text" if price is None else None
    rank = root.find(id_=SALES_RANK_ID)
    return (url, price, rank.text() if rank is not None else None, error)


def _offers_beside_pages(batches):
    """The pages of each batch as they came in, with the raw offers of the ``marked`` ones."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            pages = batch.slice(start, PAGES_AT_ONCE)
            offers = [_offer_row("", html.as_py())[1:] if marked.as_py() else (None, None, None)
                      for html, marked in zip(pages["html"], pages["marked"])]
            fields = [pa.array(field, pa.string()) for field in zip(*offers)]
            yield pa.RecordBatch.from_arrays([*pages.columns, *fields],
                                             [*pages.schema.names, "price_text", "rank_text", "error"])


def _search_rows(url: str, html: str):
    root = parse(html)
    for pos, hit in enumerate(root.find_all("div", SEARCH_HIT)):
        link = hit.find("a", LINK_CLASS)
        if link is None:
            yield (url, pos, None, "no_link")
        else:
            yield (url, pos, link.attrs.get("href"), None)


def _structure_row(url: str, html: str):
    root = parse(html)
    selected = root.find("span", CATEGORY_NAME)
    subpages = _pager_links(root)
    if selected is None:
        return (url, False, None, False, [], subpages) if subpages else None
    child_list = selected.parent.next_sibling_element("ul") if selected.parent else None
    children = []
    if child_list is not None:
        children = [a.attrs["href"] for a in child_list.find_all("a") if "href" in a.attrs]
    return (url, True, selected.sole_text(), child_list is not None, children, subpages)


def _pager_links(root) -> list[str]:
    pager = root.find("ul", PAGER)
    if pager is None:
        return []
    links = []
    for a in pager.find_all("a"):
        if "href" not in a.attrs:
            continue
        node = a.parent
        while node is not None and node is not pager:
            if node.tag == "li" and node.has_class(PAGER_ITEM):
                links.append(a.attrs["href"])
                break
            node = node.parent
    return links


def _pager_rows(url: str, html: str):
    for pos, href in enumerate(_pager_links(parse(html))):
        yield (url, pos, href)


def _listing_price_rows(url: str, html: str):
    for item in parse(html).find_all("li", LISTING_ITEM):
        link, price = item.find("a", LINK_CLASS), item.find("span", LISTING_PRICE)
        if link is not None and price is not None:
            yield (link.attrs.get("href"), price.sole_text())


def _product_title_row(url: str, html: str):
    title = parse(html).find(id_=PRODUCT_TITLE_ID)
    return None if title is None else (url, title.text())


def _arrow_job(per_page, schema: T.StructType, many: bool):
    """Rows that ``per_page`` finds, with the fetch time behind them where the pages carry one.

    Pages are taken out of a batch one at a time and rows handed on in small
    batches, so a task holds one parsed page, however many come in together.
    """
    names = [f.name for f in schema.fields]

    def run(batches):
        arrow_schema = _arrow_schema(schema)

        def packed(rows):
            return pa.RecordBatch.from_pydict(
                {n: list(c) for n, c in zip(names, zip(*rows))}, schema=arrow_schema)

        for batch in batches:
            rows = []
            stamps = batch["fetched_at"] if "fetched_at" in batch.schema.names else None
            for i, (url, html) in enumerate(zip(batch["url"], batch["html"])):
                stamp = () if stamps is None else (stamps[i].as_py(),)
                found = per_page(url.as_py(), html.as_py())
                for row in found if many else [found]:
                    if row is not None:
                        rows.append(row + stamp)
                    if len(rows) == ROWS_AT_ONCE:
                        yield packed(rows)
                        rows = []
            if rows:
                yield packed(rows)

    return run


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    mapping = {T.StringType: pa.string(), T.IntegerType: pa.int32(), T.LongType: pa.int64(),
               T.BooleanType: pa.bool_(), T.TimestampNTZType: pa.timestamp("us")}
    fields = []
    for f in schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            fields.append(pa.field(f.name, pa.list_(pa.string())))
        else:
            fields.append(pa.field(f.name, mapping[type(f.dataType)]))
    return pa.schema(fields)


def _run(pages: DataFrame, marker: str | tuple[str, ...], per_page, schema: str,
         many: bool) -> DataFrame:
    struct = T._parse_datatype_string(schema)
    markers = (marker,) if isinstance(marker, str) else marker
    wanted = F.lit(False)
    for m in markers:
        wanted = wanted | may_contain(m)
    candidates = parseable(pages).filter(wanted).select("url", "html")
    return candidates.mapInArrow(_arrow_job(per_page, struct, many), struct)


def _run_each(pages: DataFrame, marker: str, per_page, schema: str, many: bool) -> DataFrame:
    """As ``_run``, but over every stored fetch and with its time, ``fetched_at``."""
    struct = T._parse_datatype_string(f"{schema}, fetched_at timestamp_ntz")
    return (pages.filter(may_contain(marker)).select("url", "html", "fetched_at")
            .mapInArrow(_arrow_job(per_page, struct, many), struct))


# -- jobs -----------------------------------------------------------------

RAW_LISTINGS = ("page_url string, pos int, href string, title string, authors string, "
                "image_url string, error string")


def listing_items(pages: DataFrame) -> DataFrame:
    """Raw listing items: page, position, raw link href, title, author, image, error."""
    return _run(pages, LISTING_ITEM, _listing_rows, RAW_LISTINGS, many=True)


def listing_isbn(href: Column) -> Column:
    """Raw href text after the first '/dp/' up to '/', '?' or '#'; NULL if absent or empty."""
    return F.nullif(F.regexp_extract(href, r"/dp/([^/?#]*)", 1), F.lit(""))


def extract_listings(pages: DataFrame, base: str | None = None) -> DataFrame:
    """One record per best-seller listing item of the newest page of each URL."""
    profile = DEFAULT_PROFILE
    raw = listing_items(pages)
    ok = F.col("error").isNull()
    title = F.coalesce(F.nullif(F.col("title"), F.lit("")), F.lit(profile.title_placeholder))
    author = F.coalesce(F.nullif(F.col("authors"), F.lit("")), F.lit(profile.author_placeholder))
    return raw.select(
        "page_url", "pos",
        F.when(ok, title).alias("title"),
        F.when(ok, urls.canonical_url(F.col("href"), base or profile.home_base)).alias("url"),
        F.when(ok, listing_isbn(F.col("href"))).alias("isbn"),
        F.when(ok, author).alias("authors"),
        F.when(ok, F.col("image_url")).alias("image_url"),
        "error")


def listings_per_page(pages: DataFrame) -> DataFrame:
    """Listing items per page, pages without any omitted."""
    return (listing_items(pages).groupBy("page_url")
            .agg(F.count(F.lit(1)).alias("listings")))


RAW_OFFERS = "url string, price_text string, rank_text string, error string"


def sales_rank(text: Column) -> Column:
    """First digit run continued through single ',' or '.' marks, as an int (NULL if none)."""
    digits = F.regexp_replace(F.regexp_extract(text, r"[0-9]+(?:[.,][0-9]+)*", 0), r"[.,]", "")
    value = F.nullif(digits, F.lit("")).try_cast("long")
    return F.when(value <= F.lit(2147483647), value.cast("int"))


def extract_offers(pages: DataFrame, keep_pages: bool = False) -> DataFrame:
    """Offer price text and sales rank of the newest page of every URL.

    Pages that cannot hold a price span or a rank element skip the parser:
    their price text is '0' and their rank NULL.  With ``keep_pages`` each row
    also holds ``fetched_at`` and ``html`` of its page, and pages without html
    have a row with no offer.
    """
    marked = (F.instr(F.col("html"), OFFER_PRICE) > 0) | (F.instr(F.col("html"), SALES_RANK_ID) > 0) \
        | (F.instr(F.col("html"), "&#") > 0)
    if keep_pages:
        found = newest_pages(pages).withColumn("marked", marked).mapInArrow(
            _offers_beside_pages, "url string, html string, fetched_at timestamp_ntz, marked boolean, "
                                  "price_text string, rank_text string, error string")
        price_text = F.when(F.col("marked"), F.col("price_text")).when(F.col("html") != "", F.lit("0"))
        return found.select("url", price_text.alias("price_text"), sales_rank(F.col("rank_text")).alias("sales_rank"),
                            "error", "fetched_at", "html")
    live = parseable(pages)
    struct = T._parse_datatype_string(RAW_OFFERS)
    parsed = live.filter(marked).select("url", "html").mapInArrow(
        _arrow_job(_offer_row, struct, many=False), struct)
    plain = live.filter(~marked).select(
        "url", F.lit("0").alias("price_text"), F.lit(None).cast("string").alias("rank_text"),
        F.lit(None).cast("string").alias("error"))
    return parsed.unionByName(plain).select(
        "url", "price_text", sales_rank(F.col("rank_text")).alias("sales_rank"), "error")


def offers_of_each_fetch(pages: DataFrame) -> DataFrame:
    """Offer price text and sales rank of every stored fetch that can hold a price."""
    found = _run_each(pages, OFFER_PRICE, _offer_row, RAW_OFFERS, many=False)
    return found.select("url", "fetched_at", "price_text", sales_rank(F.col("rank_text")).alias("sales_rank"), "error")


def listing_prices(pages: DataFrame) -> DataFrame:
    """ISBN, price text and fetch time of the listing items on every stored fetch."""
    found = _run_each(pages, LISTING_PRICE, _listing_price_rows, "href string, price_text string", many=True)
    return found.select(listing_isbn(F.col("href")).alias("isbn"), "price_text", "fetched_at")


def product_titles(pages: DataFrame) -> DataFrame:
    """The title on the newest page of each URL that shows one."""
    return _run(pages, PRODUCT_TITLE_ID, _product_title_row, "url string, page_title string", many=False)


def extract_search_hits(pages: DataFrame) -> DataFrame:
    """Every search-result hit of every newest page, with its raw link href."""
    return _run(pages, SEARCH_HIT, _search_rows,
                "page_url string, pos int, href string, error string", many=True)


def top_search_hit(pages: DataFrame) -> DataFrame:
    """Each page's first hit, when that hit has a link (its href may be absent)."""
    hits = extract_search_hits(pages)
    return hits.filter((F.col("pos") == 0) & F.col("error").isNull()).select("page_url", "href")


def page_structure(pages: DataFrame) -> DataFrame:
    """Category facts and pager links of every page with a category name or a pager bar.

    ``is_category`` tells whether the page has a ``span.zg_selected``; the
    other category fields are only meaningful when it does.
    """
    return _run(pages, (CATEGORY_NAME, PAGER), _structure_row,
                "url string, is_category boolean, name string, has_child_list boolean, "
                "children array<string>, subpages array<string>", many=False)


def extract_categories(pages: DataFrame, structure: DataFrame | None = None) -> DataFrame:
    """Name, child list and further-page links of each stored category page."""
    structure = structure if structure is not None else page_structure(pages)
    return structure.filter(F.col("is_category")).drop("is_category")


def category_edges(categories: DataFrame) -> DataFrame:
    """Parent-to-child links of the category tree, one per child link."""
    return categories.select(F.col("url").alias("parent_url"),
                             F.posexplode("children").alias("pos", "child_url"))


def pagination_links(pages: DataFrame) -> DataFrame:
    """Links to further listing pages from each page's first pager bar."""
    return _run(pages, PAGER, _pager_rows, "url string, pos int, subpage_url string", many=True)
