"""Crawl discovery over stored pages: seeds, category walk, listings, matching, images.

The crawler's fetch loop is replaced by joins against the table of stored
pages: a request is answered by the newest stored page at exactly its URL,
and requests without one form a retry list.  Category pages, listing pages
and search pages are parsed by the extraction jobs of ``operators.extract``;
the walk itself is ``operators.traversal``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import urls
from pricelens.operators import extract, traversal
from pricelens.operators.ordered import global_positions
from pricelens.operators.relational import assign_ids, top_per_key
from pricelens.plans.batches import quarantine
from pricelens.profile import DEFAULT_PROFILE
from pricelens.sources.tables import Tables
from pricelens.sources.warehouse import Warehouse, open_warehouse

# Characters stripped from both ends of a seed line.
SEED_TRIM = r"^[ \t\r\n\f\u000b\u00a0]+|[ \t\r\n\f\u000b\u00a0]+$"


def seed_urls(seed_lines: DataFrame) -> DataFrame:
    """Seed file lines, stripped, without blank and '#' lines; repeats kept."""
    stripped = F.regexp_replace(F.col("value"), SEED_TRIM, "")
    return (seed_lines.select(stripped.alias("url"))
            .filter((F.col("url") != "") & ~F.col("url").startswith("#")))


def distinct_seeds(seed_lines: DataFrame) -> DataFrame:
    return seed_urls(seed_lines).select(F.col("url").alias("seed_url")).distinct()


def page_lookup(requests: DataFrame, fetched_pages: DataFrame) -> DataFrame:
    """Each distinct non-redirect request URL with its newest stored page, or found=false."""
    wanted = urls.skip_redirects(requests.select("url")).distinct()
    newest = extract.newest_pages(fetched_pages.join(wanted, "url", "left_semi"))
    return (wanted.join(newest, "url", "left")
            .select("url", "html", "fetched_at", F.col("fetched_at").isNotNull().alias("found")))


class CategoryCrawl:
    """The category walk from the seed file over stored pages, computed once per job."""

    def __init__(self, seed_lines: DataFrame, fetched_pages: DataFrame,
                 max_depth: int | None = DEFAULT_PROFILE.max_category_depth,
                 recursive: bool = True):
        self.pages = fetched_pages
        self.seeds = distinct_seeds(seed_lines)
        self.newest = extract.stored_urls(fetched_pages).checkpoint(eager=True)
        self.visited = traversal.walk(self.seeds, self._page_index, max_depth, recursive)
        self.leaves = traversal.leaves(self.visited, max_depth, recursive)

    def _page_index(self, wanted: DataFrame, expands: bool) -> DataFrame:
        found = self.newest.join(wanted, "url", "left_semi")
        if not expands:
            return found.select("url", F.lit(False).alias("has_child_list"),
                                F.array().cast("array<string>").alias("children"))
        return traversal.page_index(found, extract.extract_categories(extract.pages_at(self.pages, wanted)))

    @cached_property
    def _leaf_pages(self) -> DataFrame:
        leaf = self.leaves.select("seed_url", F.col("url").alias("leaf_url"))
        stored = extract.pages_at(self.pages, self.leaves.select("url").distinct())
        pager = extract.pagination_links(stored).select(F.col("url").alias("leaf_url"),
                                                        F.col("subpage_url").alias("page_url"))
        own = leaf.withColumn("page_url", F.col("leaf_url"))
        more = leaf.join(pager, "leaf_url")
        return (own.unionByName(more.select("seed_url", "leaf_url", "page_url")).distinct()
                .checkpoint(eager=True))

    def leaf_pages(self) -> DataFrame:
        """(seed_url, leaf_url, page_url): each leaf's own page and its pager links."""
        return self._leaf_pages

    def items(self) -> DataFrame:
        """Listing items (page_url, pos, isbn, title, error) of the stored listing pages."""
        pages = self.leaf_pages().select(F.col("page_url").alias("url")).distinct()
        raw = extract.listing_items(extract.pages_at(self.pages, pages))
        ok = F.col("error").isNull()
        title = F.coalesce(F.nullif(F.col("title"), F.lit("")),
                           F.lit(DEFAULT_PROFILE.title_placeholder))
        return raw.select("page_url", "pos", F.when(ok, extract.listing_isbn(F.col("href")))
                          .alias("isbn"), F.when(ok, title).alias("title"), "error")


def category_leaves(crawl: CategoryCrawl) -> DataFrame:
    return crawl.leaves


def category_reach(seed_lines: DataFrame, fetched_pages: DataFrame) -> DataFrame:
    """Every category reachable from each seed, at its least depth, without a depth limit."""
    crawl = CategoryCrawl(seed_lines, fetched_pages, max_depth=None)
    return crawl.visited.filter(F.col("has_page")).select(
        "seed_url", "url", "depth", F.size("children").cast("long").alias("children"),
        (~F.col("has_child_list")).alias("is_leaf"))


def leaves_per_seed(crawl: CategoryCrawl) -> DataFrame:
    """Distinct leaf count per distinct seed, zero included."""
    counts = crawl.leaves.groupBy("seed_url").agg(F.countDistinct("url").alias("leaves"))
    return (crawl.seeds.join(counts, "seed_url", "left")
            .select("seed_url", F.coalesce(F.col("leaves"), F.lit(0)).cast("long").alias("leaves")))


def listing_pages(crawl: CategoryCrawl) -> DataFrame:
    """Every leaf page and each of its further pages, once."""
    return crawl.leaf_pages().select(F.col("page_url").alias("url")).distinct()


def category_listings(crawl: CategoryCrawl) -> DataFrame:
    """Listing items of the leaf categories' pages, each page credited to its smallest leaf."""
    owner = crawl.leaf_pages().groupBy("page_url").agg(F.min("leaf_url").alias("leaf_url"))
    return (crawl.items().join(owner, "page_url")
            .select("leaf_url", "page_url", "pos", "isbn", "title"))


def books_per_category(crawl: CategoryCrawl) -> DataFrame:
    """Listings and distinct ISBNs per leaf over its own listing pages."""
    per_leaf = crawl.leaf_pages().select("leaf_url", "page_url").distinct()
    items = crawl.items().select("page_url", "isbn")
    counts = (per_leaf.join(items, "page_url")
              .groupBy("leaf_url")
              .agg(F.count(F.lit(1)).alias("listings"),
                   F.countDistinct("isbn").alias("distinct_isbns")))
    leaves = crawl.leaves.select(F.col("url").alias("leaf_url")).distinct()
    return leaves.join(counts, "leaf_url", "left").select(
        "leaf_url", F.coalesce(F.col("listings"), F.lit(0)).cast("long").alias("listings"),
        F.coalesce(F.col("distinct_isbns"), F.lit(0)).cast("long").alias("distinct_isbns"))


def listed_books(crawl: CategoryCrawl) -> DataFrame:
    """Each leaf category with the distinct ISBNs on its listing pages."""
    per_leaf = crawl.leaf_pages().select("leaf_url", "page_url").distinct()
    return per_leaf.join(crawl.items(), "page_url").filter(F.col("isbn").isNotNull()).select("leaf_url", "isbn").distinct()


def leaf_names(crawl: CategoryCrawl) -> DataFrame:
    """Each leaf category with the name on its own page, NULL where it has none."""
    leaves = crawl.leaves.select("url").distinct()
    named = extract.extract_categories(extract.pages_at(crawl.pages, leaves)).select("url", "name")
    return leaves.join(named, "url", "left").select(F.col("url").alias("leaf_url"), "name")


def distinct_books_per_seed(crawl: CategoryCrawl) -> DataFrame:
    """Distinct ISBNs listed under each seed's leaves (exact; 0 without leaves).

    Counting distinct (seed, ISBN) pairs is two partial aggregations, which
    scales like an estimate would and is always within any tolerance.
    """
    pairs = (crawl.leaf_pages().select("seed_url", "page_url")
             .join(crawl.items().filter(F.col("isbn").isNotNull()).select("page_url", "isbn"),
                   "page_url")
             .select("seed_url", "isbn").distinct())
    counts = pairs.groupBy("seed_url").agg(F.count(F.lit(1)).alias("n"))
    return crawl.seeds.join(counts, "seed_url", "left").select(
        "seed_url", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("approx_isbns"))


def seed_coverage(crawl: CategoryCrawl) -> DataFrame:
    """How completely each seed's leaf categories are stored.

    Per distinct seed: its leaves, its listing pages (leaf pages and their
    further pages), how many of those pages are stored, and how many leaves
    have every listing page stored.  ``covered_share`` is
    ``complete_leaves / leaves`` (NULL without leaves).  Seeds without leaves
    give zeros.
    """
    stored = crawl.newest.select(F.col("url").alias("page_url"), F.lit(True).alias("stored"))
    pages = (crawl.leaf_pages().join(stored, "page_url", "left")
             .withColumn("stored", F.coalesce(F.col("stored"), F.lit(False))))
    per_leaf = pages.groupBy("seed_url", "leaf_url").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.col("stored").cast("long")).alias("stored_pages"))
    per_seed = per_leaf.groupBy("seed_url").agg(
        F.count(F.lit(1)).alias("leaves"),
        F.sum("pages").alias("listing_pages"),
        F.sum("stored_pages").alias("stored_pages"),
        F.sum((F.col("pages") == F.col("stored_pages")).cast("long")).alias("complete_leaves"))
    out = crawl.seeds.join(per_seed, "seed_url", "left")
    counts = ["leaves", "listing_pages", "stored_pages", "complete_leaves"]
    out = out.select("seed_url", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in counts])
    return out.withColumn("covered_share", F.try_divide(F.col("complete_leaves").cast("double"),
                                                        F.col("leaves").cast("double")))


def crawl_retry_list(crawl: CategoryCrawl) -> DataFrame:
    """URLs the crawl needs whose page is not stored: seeds, categories, further pages."""
    seeds = crawl.seeds.select(F.col("seed_url").alias("url"), F.lit(0).alias("rank"))
    visited = crawl.visited.select("url", F.lit(1).alias("rank"))
    subpages = crawl.leaf_pages().filter(F.col("page_url") != F.col("leaf_url")).select(
        F.col("page_url").alias("url"), F.lit(2).alias("rank"))
    needed = (seeds.unionByName(visited).unionByName(subpages)
              .filter(~urls.is_redirect("url"))
              .groupBy("url").agg(F.min("rank").alias("rank")))
    missing = needed.join(crawl.newest.select("url"), "url", "left_anti")
    kind = (F.when(F.col("rank") == 0, F.lit("seed")).when(F.col("rank") == 1, F.lit("category"))
            .otherwise(F.lit("subpage")))
    return missing.select("url", kind.alias("kind"))


# -- foreign matching -------------------------------------------------------

def search_requests(isbns: DataFrame, base: str | None = None) -> DataFrame:
    """Foreign book-search URL for each distinct non-null ISBN."""
    distinct = isbns.select("isbn").filter(F.col("isbn").isNotNull()).distinct()
    return distinct.select("isbn", urls.search_url(F.col("isbn"), base).alias("search_url"))


def match_foreign(isbns: DataFrame, fetched_pages: DataFrame, base: str | None = None) -> DataFrame:
    """(isbn, canonical foreign URL) of the top hit on each ISBN's stored search page."""
    base = base or DEFAULT_PROFILE.foreign_base
    requests = search_requests(isbns, base)
    wanted = requests.select(F.col("search_url").alias("url"))
    pages = fetched_pages.join(wanted, "url", "left_semi")
    top = extract.top_search_hit(pages)
    return (requests.join(top, requests["search_url"] == top["page_url"])
            .select("isbn", urls.canonical_url(F.col("href"), base).alias("url")))


def refresh_worklist(products: DataFrame, product_urls: DataFrame,
                     fetched_pages: DataFrame) -> DataFrame:
    """Stored URLs plus freshly matched foreign URLs, one row per distinct (isbn, url)."""
    stored = product_urls.join(products.select(F.col("id").alias("product_id"), "isbn"),
                               "product_id").select("isbn", "url")
    matched = match_foreign(products, fetched_pages)
    return (stored.unionByName(matched).filter(~urls.is_redirect("url"))
            .distinct())


def request_budget(products: DataFrame, product_urls: DataFrame,
                   n: int = DEFAULT_PROFILE.max_requests) -> DataFrame:
    """Refresh requests in (isbn, url) order; the first ``n`` are admitted."""
    tracked = (product_urls.join(products.select(F.col("id").alias("product_id"), "isbn"),
                                 "product_id")
               .filter(~urls.is_redirect("url"))
               .groupBy("url").agg(F.min("isbn").alias("isbn")))
    ordered = global_positions(tracked, ["isbn", "url"])
    position = (F.col("_gpos") + 1).cast("long")
    return ordered.select("url", "isbn", position.alias("position"),
                          (position <= F.lit(int(n))).alias("admitted"))


# -- cover images -----------------------------------------------------------

def image_manifest(fetched_pages: DataFrame) -> DataFrame:
    """(isbn, image_url): per ISBN the image of its first listing item by (page_url, pos)."""
    items = extract.listing_items(fetched_pages).filter(F.col("error").isNull())
    items = items.select("page_url", "pos", extract.listing_isbn(F.col("href")).alias("isbn"),
                         "image_url")
    usable = items.filter(F.col("isbn").isNotNull() & F.col("image_url").isNotNull())
    return top_per_key(usable, ["isbn"], ["page_url", "pos"], ["image_url"], lowest=True)


def missing_images(fetched_pages: DataFrame, image_responses: DataFrame) -> DataFrame:
    """Covers still to fetch: manifest entries without a stored status-200 response."""
    ok = image_responses.filter(F.col("status") == 200).select(F.col("url").alias("image_url"))
    return (image_manifest(fetched_pages).join(ok, "image_url", "left_anti")
            .select("isbn", "image_url", F.concat(F.col("isbn"), F.lit(".jpg")).alias("file_name")))


def image_assets(fetched_pages: DataFrame, image_responses: DataFrame) -> DataFrame:
    """Cover bytes per ISBN from its image's status-200 response (longest, then greatest)."""
    ok = (image_responses.filter(F.col("status") == 200)
          .select(F.col("url").alias("image_url"), "content"))
    joined = image_manifest(fetched_pages).join(ok, "image_url")
    best = top_per_key(joined.withColumn("size", F.length("content")), ["isbn"],
                       ["size", "content"], ["content"])
    return best.select("isbn", F.concat(F.col("isbn"), F.lit(".jpg")).alias("file_name"),
                       "content")


# -- staging sinks ------------------------------------------------------------

def stage_products(warehouse: Warehouse, pages: DataFrame | None = None,
                   batch_id: int | None = None) -> DataFrame:
    """Stage every listing item of the newest pages as one batch (rerun replaces it)."""
    w = warehouse
    pages = pages if pages is not None else w.read("fetched_pages")
    batch_id = w.last_batch("staged_products") + 1 if batch_id is None else int(batch_id)
    listings = extract.extract_listings(pages)
    fetched = pages.groupBy(F.col("url").alias("page_url")).agg(F.max("fetched_at").alias("crawled_at"))
    listings = listings.join(fetched, "page_url").checkpoint(eager=True)
    bad = listings.filter(F.col("error").isNotNull()).select(
        F.concat(F.col("page_url"), F.lit("#"), F.col("pos").cast("string")).alias("id"),
        F.lit(batch_id).cast("long").alias("batch_id"), "error")
    quarantine(w, "staged_products", bad, "error", "unread")
    good = listings.filter(F.col("error").isNull()).select(
        "page_url", "pos", "title", F.col("url").alias("product_url"), "isbn", "authors",
        "crawled_at", F.lit(batch_id).cast("long").alias("batch_id"))
    rows = assign_ids(good, ["page_url", "pos"], w.top_id("staged_products")).drop("page_url", "pos")
    w.write_batches("staged_products", rows, [batch_id])
    return w.read_batches("staged_products", [batch_id])


def stage_links(warehouse: Warehouse, batch_id: int | None = None) -> DataFrame:
    """Stage the foreign match of every staged ISBN as one batch of links."""
    w = warehouse
    batch_id = w.last_batch("staged_links") + 1 if batch_id is None else int(batch_id)
    return stage_links_for(w, w.read("staged_products"), batch_id)


def price_requests(request_urls: DataFrame, base: str | None = None) -> DataFrame:
    """Distinct non-redirect request URLs with the canonical URL they are read at."""
    wanted = urls.skip_redirects(request_urls.select("url")).distinct()
    return wanted.select("url", urls.canonical_url(F.col("url"), base).alias("canonical"))


def stage_prices(warehouse: Warehouse, request_urls: DataFrame | None = None,
                 batch_id: int | None = None) -> DataFrame:
    """Stage the offer of every request's stored product page as one batch.

    The page is read at the canonical URL and staged under the URL as
    requested.  Pages without price text are quarantined; requests without a
    stored page are written to a retry list (``price_retry``).
    """
    w = warehouse
    pages = w.read("fetched_pages")
    request_urls = request_urls if request_urls is not None else w.read("product_urls")
    batch_id = w.last_batch("staged_prices") + 1 if batch_id is None else int(batch_id)
    requests = price_requests(request_urls).checkpoint(eager=True)
    wanted = requests.select(F.col("canonical").alias("url")).distinct()
    offers = extract.extract_offers(pages.join(wanted, "url", "left_semi")).checkpoint(eager=True)
    found = requests.join(offers.withColumnRenamed("url", "canonical"), "canonical")
    retry = requests.join(offers.select(F.col("url").alias("canonical")), "canonical", "left_anti")
    retry.write.mode("overwrite").parquet(f"{w.table_path('price_retry')}/batch_id={batch_id}")
    quarantine(w, "staged_prices",
               found.filter(F.col("error").isNotNull())
               .select(F.col("url").alias("id"), F.lit(batch_id).cast("long").alias("batch_id"),
                       "error"), "error", "unread")
    good = found.filter(F.col("error").isNull()).select(
        "url", "price_text", "sales_rank", F.lit(batch_id).cast("long").alias("batch_id"))
    rows = assign_ids(good, ["url"], w.top_id("staged_prices"))
    w.write_batches("staged_prices", rows, [batch_id])
    return w.read_batches("staged_prices", [batch_id])


def write_image_assets(warehouse: Warehouse) -> DataFrame:
    """Write the cover table (binary content) and return it read back."""
    w = warehouse
    assets = image_assets(w.read("fetched_pages"), w.read("image_responses"))
    return w.replace("image_assets", assets)


def crawl_catalog(warehouse: Warehouse, batch_id: int | None = None) -> DataFrame:
    """Seeds to staged products, staged foreign links and a cover manifest, as one batch.

    Listing pages are those the category walk reaches; their items are staged
    with the listing page's fetch time, each ISBN is matched abroad through
    its stored search page, and covers without a stored response are listed
    for fetching.  Returns the staged product rows of the batch.
    """
    w = warehouse
    batch_id = w.last_batch("staged_products") + 1 if batch_id is None else int(batch_id)
    pages = w.read("fetched_pages")
    crawl = CategoryCrawl(w.read("seed_lines"), pages)
    listing_urls = listing_pages(crawl)
    listing_source = extract.pages_at(pages, listing_urls)
    products = stage_products(w, listing_source, batch_id)
    stage_links_for(w, products, batch_id)
    manifest = missing_images(listing_source, w.read("image_responses"))
    manifest.write.mode("overwrite").parquet(f"{w.table_path('image_manifest')}/run={batch_id}")
    return products


def stage_links_for(warehouse: Warehouse, staged: DataFrame, batch_id: int) -> DataFrame:
    """Stage, as batch ``batch_id``, the foreign match of each distinct ISBN in ``staged``.

    A rerun replaces the batch, also where nothing is found any more.
    """
    w = warehouse
    matches = match_foreign(staged, w.read("fetched_pages"))
    rows = assign_ids(matches.withColumn("batch_id", F.lit(batch_id).cast("long")),
                      ["isbn"], w.top_id("staged_links"))
    w.write_batches("staged_links", rows, [batch_id])
    return w.read_batches("staged_links", [batch_id])


def refresh_prices(warehouse: Warehouse, batch_id: int | None = None) -> DataFrame:
    """Watchlist plus fresh foreign matches to one batch of staged offers."""
    w = warehouse
    worklist = refresh_worklist(w.read("products"), w.read("product_urls"), w.read("fetched_pages"))
    return stage_prices(w, worklist.select("url"), batch_id)


# -- jobs over a folder of tables -------------------------------------------

def _crawl(spark: SparkSession, tables_dir: str, **kw) -> CategoryCrawl:
    t = Tables(spark, tables_dir)
    return CategoryCrawl(t.seed_lines, t.fetched_pages, **kw)


def seed_urls_job(spark, tables_dir):
    return seed_urls(Tables(spark, tables_dir).seed_lines)


def page_lookup_job(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return page_lookup(seed_urls(t.seed_lines), t.fetched_pages)


def category_leaves_job(spark, tables_dir):
    return category_leaves(_crawl(spark, tables_dir))


def category_reach_job(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return category_reach(t.seed_lines, t.fetched_pages)


def leaves_per_seed_job(spark, tables_dir):
    return leaves_per_seed(_crawl(spark, tables_dir))


def listing_pages_job(spark, tables_dir):
    return listing_pages(_crawl(spark, tables_dir))


def category_listings_job(spark, tables_dir):
    return category_listings(_crawl(spark, tables_dir))


def books_per_category_job(spark, tables_dir):
    return books_per_category(_crawl(spark, tables_dir))


def approx_distinct_books_per_seed_job(spark, tables_dir):
    return distinct_books_per_seed(_crawl(spark, tables_dir))


def seed_coverage_job(spark, tables_dir):
    return seed_coverage(_crawl(spark, tables_dir))


def crawl_retry_list_job(spark, tables_dir):
    return crawl_retry_list(_crawl(spark, tables_dir))


def search_requests_job(spark, tables_dir):
    return search_requests(Tables(spark, tables_dir).products)


def match_foreign_job(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return match_foreign(t.products, t.fetched_pages)


def refresh_worklist_job(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return refresh_worklist(t.products, t.product_urls, t.fetched_pages)


def request_budget_job(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return request_budget(t.products, t.product_urls)


def missing_images_job(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return missing_images(t.fetched_pages, t.image_responses)


def image_assets_job(spark, tables_dir):
    return write_image_assets(open_warehouse(spark, tables_dir))


def stage_products_job(spark, tables_dir):
    return stage_products(open_warehouse(spark, tables_dir))


def stage_links_job(spark, tables_dir):
    return stage_links(open_warehouse(spark, tables_dir))


def stage_prices_job(spark, tables_dir):
    return stage_prices(open_warehouse(spark, tables_dir))


def crawl_catalog_job(spark, tables_dir):
    return crawl_catalog(open_warehouse(spark, tables_dir))


def refresh_prices_job(spark, tables_dir):
    return refresh_prices(open_warehouse(spark, tables_dir))
