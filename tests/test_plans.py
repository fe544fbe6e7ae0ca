"""Plan shape: no Cartesian products, Python only where pages are parsed."""

from __future__ import annotations

import pytest

from helpers import data_dir
from jobs import job

READ_ONLY = [
    "price_comparison", "latest_prices", "pair_prices", "converted_latest_prices",
    "daily_gap_history", "price_history_stats", "price_changes", "rank_movers",
    "price_anomalies", "stale_watchlist", "approx_price_quantiles", "new_products",
    "home_urls", "foreign_urls", "watchlist", "staged_product_rejects", "parse_price_text",
    "attach_products", "staged_price_rejects", "load_report", "canonical_urls",
    "allowlist_params", "strip_tracking", "search_requests", "column_violations",
    "duplicate_keys", "orphan_rows", "request_budget", "extract_listings", "extract_offers",
    "match_foreign", "category_leaves",
]
PARSES_PAGES = {"extract_listings", "extract_offers", "match_foreign", "category_leaves"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_shape(spark, name):
    plan = _plan(job(name)(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PARSES_PAGES:
        assert "PythonMapInArrow" not in plan and "ArrowEvalPython" not in plan
        assert "BatchEvalPython" not in plan


def test_filters_reach_the_scan(spark):
    """The currency filter of the comparison is pushed into the Parquet scan of prices."""
    plan = _plan(job("price_comparison")(spark, data_dir("sf0.001")))
    assert "PushedFilters: [In(currency_id" in plan
    assert "ReadSchema: struct<id:bigint,product_id:bigint,currency_id:bigint,amount:double," in plan
