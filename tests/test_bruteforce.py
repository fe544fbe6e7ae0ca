"""Spark jobs against plain-Python versions of the same rules, over the test tables."""

from __future__ import annotations

import math
from collections import deque
from urllib.parse import urlsplit

import pytest


from helpers import data_dir, duck
from jobs import job
from pricelens.operators import extract
from pricelens.sources.tables import Tables

ALLOWED = ("node", "rh", "page")


def py_kept_query(query: str | None) -> str | None:
    if not query:
        return None
    kept = []
    for piece in query.split("&"):
        if "=" not in piece:
            continue
        if piece.split("=", 1)[0] in ALLOWED:
            kept.append(piece)
    return "&".join(kept) or None


def py_strip(url: str) -> str:
    start = 0
    if "://" in url:
        scheme, rest = url.split("://", 1)
        if scheme and scheme[0].isalpha():
            host_end = len(rest)
            for ch in "/?#":
                i = rest.find(ch)
                if i >= 0:
                    host_end = min(host_end, i)
            start = len(scheme) + 3 + host_end
    i = url.find("/ref", start)
    if i >= 0 and i + 4 < len(url):
        return url[:i]
    return url


def py_canonical(url: str, base: str = "https://home.example") -> str:
    u, b = urlsplit(url), urlsplit(base)
    scheme = (u.scheme or b.scheme or "https").lower()
    host = u.netloc or b.netloc or "home.example"
    path = u.path or b.path
    slash = path.rfind("/")
    semi = path.find(";", slash + 1 if slash >= 0 else 0)
    if semi >= 0:
        path = path[:semi]
    if path and not path.startswith("/"):
        path = "/" + path
    kept = py_kept_query(u.query) if "?" in url.split("#", 1)[0] else None
    return py_strip(f"{scheme}://{host}{path}" + (f"?{kept}" if kept else ""))


def _plain(u: str) -> bool:
    # urlsplit also drops tabs and newlines and checks IPv6 brackets; skip such URLs.
    return not any(c in u for c in "\t\r\n[]") and u == u.strip()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_url_forms_match_python(spark, scale):
    folder = data_dir(scale)
    canon = {r["url"]: r["canonical"] for r in job("canonical_urls")(spark, folder).collect()}
    kept = {r["url"]: r["kept_query"] for r in job("allowlist_params")(spark, folder).collect()}
    stripped = {r["url"]: r["stripped"] for r in job("strip_tracking")(spark, folder).collect()}
    assert canon.keys() == kept.keys() == stripped.keys()
    checked = 0
    for url in canon:
        assert stripped[url] == py_strip(url), url
        query = url.split("#", 1)[0].split("?", 1)[1] if "?" in url.split("#", 1)[0] else None
        assert kept[url] == py_kept_query(query), url
        if _plain(url):
            assert canon[url] == py_canonical(url), url
            checked += 1
    assert checked > 0.9 * len(canon)


def _walk(seeds, pages, children, max_depth):
    rows = {}
    for seed in seeds:
        if "picassoRedirect" in seed:
            continue
        depth = {seed: 0}
        queue = deque([seed])
        while queue:
            url = queue.popleft()
            d = depth[url]
            if url not in pages:
                continue
            kids = children.get(url)
            rows[(seed, url)] = (d, kids)
            if kids is None or (max_depth is not None and d >= max_depth):
                continue
            for child in kids:
                if "picassoRedirect" not in child and child not in depth:
                    depth[child] = d + 1
                    queue.append(child)
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_category_walk_matches_python(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    pages = {r["url"] for r in extract.parseable(t.fetched_pages).select("url").collect()}
    children = {r["url"]: (list(r["children"]) if r["has_child_list"] else None)
                for r in extract.extract_categories(t.fetched_pages).collect()}
    seeds = {r["url"] for r in job("seed_urls")(spark, folder).collect()}
    limited = _walk(seeds, pages, children, 1)
    want_leaves = {(s, u, d) for (s, u), (d, kids) in limited.items() if kids is None or d >= 1}
    got_leaves = {(r["seed_url"], r["url"], r["depth"])
                  for r in job("category_leaves")(spark, folder).collect()}
    assert got_leaves == want_leaves
    reach = _walk(seeds, pages, children, None)
    want_reach = {(s, u, d, len(kids or []), kids is None) for (s, u), (d, kids) in reach.items()}
    got_reach = {(r["seed_url"], r["url"], r["depth"], r["children"], r["is_leaf"])
                 for r in job("category_reach")(spark, folder).collect()}
    assert got_reach == want_reach


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    products = [(r["id"], r["isbn"]) for r in t.products.select("id", "isbn").collect()]
    ids = {p for p, _ in products}
    parent = {p: p for p in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for pid, isbn in products:
        if isbn is not None:
            union(pid, first.setdefault(isbn, pid))
    by_url = {}
    for r in t.product_urls.select("product_id", "url").collect():
        if r["product_id"] in ids and r["url"] is not None:
            union(r["product_id"], by_url.setdefault(r["url"], r["product_id"]))
    sizes = {}
    for p in ids:
        sizes[find(p)] = sizes.get(find(p), 0) + 1
    want = {p: (find(p), sizes[find(p)]) for p in ids}
    got = {r["product_id"]: (r["cluster_id"], r["cluster_size"])
           for r in job("product_identity_clusters")(spark, folder).collect()}
    assert got == want


def test_quantiles_within_tolerance(spark):
    folder = data_dir("sf0.01")
    got = {(r["currency_id"], r["observed_date"]): r
           for r in job("approx_price_quantiles")(spark, folder).collect()}
    groups = duck(folder).execute(
        "SELECT currency_id, observed_date, list(amount ORDER BY amount) AS a "
        "FROM prices GROUP BY 1, 2").fetchall()
    assert len(groups) == len(got)
    for cur, day, amounts in groups:
        row = got[(cur, day)]
        n = len(amounts)
        assert row["observations"] == n

        def exact(q):
            return amounts[min(max(math.ceil(q * n), 1), n) - 1]

        for q, est in ((0.5, row["p50"]), (0.9, row["p90"])):
            lo, hi = exact(q - 0.01), exact(q + 0.01)
            assert lo <= est <= hi or abs(est - exact(q)) <= 0.02 * abs(exact(q))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_books_per_seed_and_leaf_match_python(spark, scale):
    folder = data_dir(scale)
    leaves = [(r["seed_url"], r["url"]) for r in job("category_leaves")(spark, folder).collect()]
    pager = {}
    for r in job("pagination_links")(spark, folder).collect():
        pager.setdefault(r["url"], []).append(r["subpage_url"])
    items = {}
    for r in job("extract_listings")(spark, folder).collect():
        items.setdefault(r["page_url"], []).append(r["isbn"])
    per_seed, per_leaf = {}, {}
    for seed, leaf in leaves:
        for page in {leaf, *pager.get(leaf, [])}:
            isbns = items.get(page, [])
            per_seed.setdefault(seed, set()).update(i for i in isbns if i is not None)
        per_leaf[leaf] = [i for page in {leaf, *pager.get(leaf, [])} for i in items.get(page, [])]
    got = {r["seed_url"]: r["approx_isbns"]
           for r in job("approx_distinct_books_per_seed")(spark, folder).collect()}
    seeds = {r["url"] for r in job("seed_urls")(spark, folder).collect()}
    assert set(got) == seeds
    assert got == {s: float(len(per_seed.get(s, ()))) for s in seeds}
    books = {r["leaf_url"]: (r["listings"], r["distinct_isbns"])
             for r in job("books_per_category")(spark, folder).collect()}
    assert books == {leaf: (len(v), len({i for i in v if i is not None}))
                     for leaf, v in per_leaf.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_images_match_python(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    items = sorted((r["page_url"], r["pos"], r["isbn"], r["image_url"])
                   for r in job("extract_listings")(spark, folder).collect()
                   if r["isbn"] is not None and r["image_url"] is not None)
    first = {}
    for page, pos, isbn, image in items:
        first.setdefault(isbn, image)
    ok = {}
    for r in t.image_responses.collect():
        if r["status"] == 200:
            ok.setdefault(r["url"], []).append(bytes(r["content"]) if r["content"] is not None else None)
    want_missing = {isbn: (image, isbn + ".jpg") for isbn, image in first.items() if image not in ok}
    got_missing = {r["isbn"]: (r["image_url"], r["file_name"])
                   for r in job("missing_images")(spark, folder).collect()}
    assert got_missing == want_missing
    want_assets = {}
    for isbn, image in first.items():
        contents = [c for c in ok.get(image, []) if c is not None]
        if image in ok and contents:
            want_assets[isbn] = max(contents, key=lambda c: (len(c), c))
    got_assets = {r["isbn"]: bytes(r["content"]) for r in job("image_assets")(spark, folder).collect()
                  if r["content"] is not None}
    assert got_assets == want_assets


def test_stage_prices_reads_canonical_pages(spark):
    folder = data_dir("sf0.01")
    offers = {r["url"]: (r["price_text"], r["sales_rank"], r["error"])
              for r in job("extract_offers")(spark, folder).collect()}
    requests = {r["url"] for r in Tables(spark, folder).product_urls.select("url").collect()
                if "picassoRedirect" not in r["url"]}
    want = {}
    for url in requests:
        found = offers.get(py_canonical(url))
        if found is not None and found[2] is None:
            want[url] = (found[0], found[1])
    staged = job("stage_prices")(spark, folder).collect()
    assert {r["url"]: (r["price_text"], r["sales_rank"]) for r in staged} == want
    assert len({r["id"] for r in staged}) == len(staged)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_seed_coverage_matches_python(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    stored = {r["url"] for r in extract.parseable(t.fetched_pages).select("url").collect()}
    pager = {}
    for r in job("pagination_links")(spark, folder).collect():
        pager.setdefault(r["url"], []).append(r["subpage_url"])
    per_seed = {}
    for r in job("category_leaves")(spark, folder).collect():
        pages = {r["url"], *pager.get(r["url"], [])}
        per_seed.setdefault(r["seed_url"], []).append(pages)
    seeds = {r["url"] for r in job("seed_urls")(spark, folder).collect()}
    want = {}
    for seed in seeds:
        leaves = per_seed.get(seed, [])
        n_pages = sum(len(p) for p in leaves)
        n_stored = sum(len(p & stored) for p in leaves)
        complete = sum(1 for p in leaves if p <= stored)
        want[seed] = (len(leaves), n_pages, n_stored, complete,
                      complete / len(leaves) if leaves else None)
    got = {r["seed_url"]: (r["leaves"], r["listing_pages"], r["stored_pages"],
                           r["complete_leaves"], r["covered_share"])
           for r in job("seed_coverage")(spark, folder).collect()}
    assert got == want


def _walk_all(seeds, pages, children, max_depth):
    """Every (seed, url) visited, with or without a stored page, and the leaves."""
    visited, leaves = set(), set()
    for seed in seeds:
        if "picassoRedirect" in seed:
            continue
        depth = {seed: 0}
        queue = deque([seed])
        while queue:
            url = queue.popleft()
            visited.add((seed, url))
            if url not in pages:
                continue
            kids = children.get(url)
            if kids is None or depth[url] >= max_depth:
                leaves.add((seed, url))
                continue
            for child in kids:
                if "picassoRedirect" not in child and child not in depth:
                    depth[child] = depth[url] + 1
                    queue.append(child)
    return visited, leaves


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_pages_listings_and_retry_match_python(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    pages = {r["url"] for r in extract.parseable(t.fetched_pages).select("url").collect()}
    children = {r["url"]: (list(r["children"]) if r["has_child_list"] else None)
                for r in extract.extract_categories(t.fetched_pages).collect()}
    pager = {}
    for r in job("pagination_links")(spark, folder).collect():
        pager.setdefault(r["url"], []).append(r["subpage_url"])
    seeds = {r["url"] for r in job("seed_urls")(spark, folder).collect()}
    visited, leaves = _walk_all(seeds, pages, children, 1)
    owner = {}
    for _, leaf in leaves:
        for page in {leaf, *pager.get(leaf, [])}:
            owner[page] = min(owner.get(page, leaf), leaf)
    got_pages = {r["url"] for r in job("listing_pages")(spark, folder).collect()}
    assert got_pages == set(owner)
    items = [(r["page_url"], r["pos"], r["isbn"], r["title"])
             for r in job("extract_listings")(spark, folder).collect()]
    want = [(owner[p], p, pos, isbn, title) for p, pos, isbn, title in items if p in owner]
    got = [(r["leaf_url"], r["page_url"], r["pos"], r["isbn"], r["title"])
           for r in job("category_listings")(spark, folder).collect()]
    assert sorted(got, key=_null_last) == sorted(want, key=_null_last)
    needed = {}
    for seed in seeds:
        needed.setdefault(seed, "seed")
    for _, url in visited:
        needed.setdefault(url, "category")
    for _, leaf in leaves:
        for page in pager.get(leaf, []):
            needed.setdefault(page, "subpage")
    want_retry = {u: k for u, k in needed.items() if u not in pages and "picassoRedirect" not in u}
    got_retry = {r["url"]: r["kind"] for r in job("crawl_retry_list")(spark, folder).collect()}
    assert got_retry == want_retry


SEARCH = ("https://foreign.example/s?i=stripbooks&rh=p_66%3A{}&s=relevanceexprank"
          "&Adv-Srch-Books-Submit.x=16&Adv-Srch-Books-Submit.y=15&unfiltered=1&ref=sr_adv_b")


def _py_matches(spark, folder, isbns):
    first = {}
    for r in job("extract_search_hits")(spark, folder).collect():
        if r["pos"] == 0:
            first[r["page_url"]] = r
    out = {}
    for isbn in isbns:
        hit = first.get(SEARCH.format(isbn))
        if hit is not None and hit["error"] is None:
            out[isbn] = py_canonical(hit["href"], "https://foreign.example")
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_foreign_matching_matches_python(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    products = t.products.select("id", "isbn").collect()
    isbns = {r["isbn"] for r in products if r["isbn"] is not None}
    want = _py_matches(spark, folder, isbns)
    got = {r["isbn"]: r["url"] for r in job("match_foreign")(spark, folder).collect()}
    assert got == want
    by_id = {r["id"]: r["isbn"] for r in products}
    pairs = {(by_id[r["product_id"]], r["url"]) for r in t.product_urls.collect()
             if r["product_id"] in by_id}
    pairs |= set(want.items())
    want_work = {(i, u) for i, u in pairs if u is not None and "picassoRedirect" not in u}
    got_work = {(r["isbn"], r["url"]) for r in job("refresh_worklist")(spark, folder).collect()}
    assert got_work == want_work
    staged_isbns = {r["isbn"] for r in t.staged_products.select("isbn").collect()
                    if r["isbn"] is not None}
    links = job("stage_links")(spark, folder).collect()
    assert {r["isbn"]: r["url"] for r in links} == _py_matches(spark, folder, staged_isbns)
    old_max = max(r["id"] for r in t.staged_links.select("id").collect())
    assert len({r["id"] for r in links}) == len(links) and min(r["id"] for r in links) > old_max


def _null_last(row: tuple) -> tuple:
    return tuple((v is None, v if v is not None else "") for v in row)


def test_stage_products_matches_listings(spark):
    folder = data_dir("sf0.01")
    t = Tables(spark, folder)
    fetched = {r["url"]: r["fetched_at"] for r in extract.newest_pages(t.fetched_pages).collect()}
    want = [(r["title"], r["url"], r["isbn"], r["authors"], fetched[r["page_url"]])
            for r in job("extract_listings")(spark, folder).collect() if r["error"] is None]
    staged = job("stage_products")(spark, folder).collect()
    got = [(r["title"], r["product_url"], r["isbn"], r["authors"], r["crawled_at"])
           for r in staged]
    assert sorted(got, key=_null_last) == sorted(want, key=_null_last)
    assert len({r["batch_id"] for r in staged}) == 1
    old_max = max(r["id"] for r in t.staged_products.select("id").collect())
    assert len({r["id"] for r in staged}) == len(staged) and min(r["id"] for r in staged) > old_max
