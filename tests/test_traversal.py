"""Category walk on hand-made pages: cycles, repeats, empty lists, redirects, missing pages."""

from __future__ import annotations

import datetime as dt
from pricelens.plans.discovery import CategoryCrawl, crawl_retry_list, leaves_per_seed

T0 = dt.datetime(2026, 1, 1)
H = "https://home.example/c/"


def _category(name: str, children: list[str] | None, pager: list[str] = ()) -> str:
    kids = "" if children is None else "<ul>" + "".join(
        f'<li><a href="{c}">{c}</a></li>' for c in children) + "</ul>"
    bar = ('<ul class="a-pagination">' + "".join(
        f'<li class="a-normal"><a href="{p}">p</a></li>' for p in pager) + "</ul>") if pager else ""
    return f'<ul><li><span class="zg_selected">{name}</span></li>{kids}</ul>{bar}'


PAGES = [
    (H + "root", _category("root", [H + "a", H + "b", H + "a", H + "gone",
                                    "https://home.example/x/picassoRedirect.html"])),
    (H + "a", _category("a", [H + "a1", H + "root"])),   # links back to the root
    (H + "b", _category("b", [])),                        # empty child list
    (H + "a1", _category("a1", None, [H + "a1?pg=2"])),  # a leaf with a pager
    (H + "a1?pg=2", "<ol></ol>"),
]


def _crawl(spark, max_depth, recursive=True):
    pages = spark.createDataFrame([(u, h, T0) for u, h in PAGES],
                                  "url string, html string, fetched_at timestamp_ntz")
    seeds = spark.createDataFrame([(f"  {H}root\t",), (H + "root",), (H + "unstored",),
                                   ("# comment",)], "value string")
    return CategoryCrawl(seeds, pages, max_depth=max_depth, recursive=recursive)


def _leaves(crawl):
    return sorted((r["seed_url"], r["url"], r["depth"]) for r in crawl.leaves.collect())


def test_depth_one(spark):
    crawl = _crawl(spark, 1)
    # a is at depth 1 = max_depth, so it is a leaf; b's empty list at depth 1 is a leaf too.
    assert _leaves(crawl) == [(H + "root", H + "a", 1), (H + "root", H + "b", 1)]
    counts = {r["seed_url"]: r["leaves"] for r in leaves_per_seed(crawl).collect()}
    assert counts == {H + "root": 2, H + "unstored": 0}
    retry = {r["url"]: r["kind"] for r in crawl_retry_list(crawl).collect()}
    assert retry == {H + "unstored": "seed", H + "gone": "category"}


def test_unlimited_walk_ends_at_cycles(spark):
    crawl = _crawl(spark, None)
    # The root is reached again from a but visited once; b's empty list gives no leaf.
    assert _leaves(crawl) == [(H + "root", H + "a1", 2)]
    visited = sorted((r["url"], r["depth"]) for r in crawl.visited.collect()
                     if r["seed_url"] == H + "root")
    assert visited == [(H + "a", 1), (H + "a1", 2), (H + "b", 1), (H + "gone", 1),
                       (H + "root", 0)]
    pages = sorted(r["page_url"] for r in crawl.leaf_pages().collect())
    assert pages == [H + "a1", H + "a1?pg=2"]


def test_not_recursive(spark):
    crawl = _crawl(spark, 5, recursive=False)
    assert _leaves(crawl) == [(H + "root", H + "root", 0)]
