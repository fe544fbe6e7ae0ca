"""Column expressions: URL forms, price text and seed lines, on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricelens.functions import urls
from pricelens.functions.price_text import parse_price
from pricelens.operators.extract import sales_rank
from pricelens.plans.discovery import seed_urls


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("raw, base, expected", [
    ("/t/dp/1/ref=zg?page=2", None, "https://home.example/t/dp/1"),
    ("http://h.example/a?page=2&ref=x#top", None, "http://h.example/a?page=2"),
    ("https://h.example/a?utm_source=feed", None, "https://h.example/a"),
    ("/dp/1", "https://foreign.example", "https://foreign.example/dp/1"),
    ("https://h.example/reference/x", None, "https://h.example"),
    ("https://h.example/a?flag&rh=a=b", None, "https://h.example/a?rh=a=b"),
    ("https://h.example", None, "https://h.example"),
    ("HTTPS://H.example:8080/a;p=1?node=7&node=8", None, "https://H.example:8080/a?node=7&node=8"),
    ("dp/9?psc=1", None, "https://home.example/dp/9"),
    ("https://ref.example/a", None, "https://ref.example/a"),
])
def test_canonical_url(spark, raw, base, expected):
    assert _one(spark, lambda c: urls.canonical_url(c, base), raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("https://h.example/a/ref=sr_1?x=1", "https://h.example/a"),
    ("https://h.example/reference/x", "https://h.example"),
    ("https://ref.example/a", "https://ref.example/a"),
    ("https://h.example/a/ref", "https://h.example/a/ref"),
    ("/x/ref=1", "/x"),
])
def test_strip_tracking(spark, raw, expected):
    assert _one(spark, urls.strip_tracking, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("https://h.example/a?flag&rh=a=b&page=2&ref=x", "rh=a=b&page=2"),
    ("https://h.example/a?ref=x", None),
    ("https://h.example/a", None),
    ("https://h.example/a?Node=1&node=%2F#page=3", "node=%2F"),
])
def test_allowlist(spark, raw, expected):
    assert _one(spark, lambda c: urls.allowlist_query(urls.url_query(c)), raw) == expected


@pytest.mark.parametrize("text, code, amount, status", [
    ("R$ 1.234,56", "BRL", 1234.56, "ok"),
    ("$1,234.56", "USD", 1234.56, "ok"),
    ("$1,234", "USD", 1234.0, "ok"),
    ("r$ 10,00", "BRL", 10.0, "ok"),
    ("R$ 59,90", "BRL", 59.9, "ok"),
    ("$0.00", "USD", 0.0, "ok"),
    ("R$ 1.234.567,89", "BRL", 1234567.89, "ok"),
    (" R$ 5,00", None, None, "unknown_currency"),
    ("US$ 3.00", None, None, "unknown_currency"),
    ("EUR 5", None, None, "unknown_currency"),
    ("€ 3,50", None, None, "unknown_currency"),
    ("R$ 50,90 - R$ 65,90", "BRL", None, "bad_amount"),
    ("R$ ", "BRL", None, "bad_amount"),
    ("0", None, None, "no_offer"),
])
def test_parse_price(spark, text, code, amount, status):
    got = _one(spark, parse_price, text)
    assert (got["currency_code"], got["amount"], got["status"]) == (code, amount, status)


@pytest.mark.parametrize("text, expected", [
    ("Rank: #1,234 in Books", 1234),
    ("Ranking dos mais vendidos: Nº 1.234 em Livros", 1234),
    ("Nº 2.372 em Livros (Veja os Top 100 na loja Livros)", 2372),
    ("no number here", None),
    ("#99999999999 in Books", None),
    (None, None),
])
def test_sales_rank(spark, text, expected):
    assert _one(spark, sales_rank, text) == expected


def test_seed_lines(spark):
    lines = ["# comment", "  https://a.example/x \t", "https://a.example/x\r", "", "   ",
             "#https://a.example/y", " https://a.example/z"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [r["url"] for r in seed_urls(df).collect()]
    assert sorted(got) == ["https://a.example/x", "https://a.example/x", "https://a.example/z"]
