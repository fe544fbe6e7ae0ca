"""Properties: price parsing equals a plain-Python rule; results ignore partitioning."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import data_dir
from jobs import job
from pricelens.functions.price_text import parse_price

DIGITS = "0123456789"


def py_parse(text: str):
    if text == "0":
        return (None, None, "no_offer")
    if text[:2].lower() == "r$":
        code, body, mark = "BRL", text[2:], "."
    elif text[:1] == "$":
        code, body, mark = "USD", text[1:], ","
    else:
        return (None, None, "unknown_currency")
    body = "".join(ch for ch in body if not ch.isspace())
    kept = []
    for i, ch in enumerate(body):
        group = body[i + 1:i + 4]
        if (ch == mark and len(group) == 3 and all(c in DIGITS for c in group)
                and (i + 4 == len(body) or body[i + 4] in ".,")):
            continue
        kept.append(ch)
    number = "".join(kept).replace(",", ".")
    if re.fullmatch(r"[0-9]+(\.[0-9]+)?", number):
        return (code, float(number), "ok")
    return (code, None, "bad_amount")


PIECES = st.sampled_from(["R$", "r$", "$", "US$", "EUR", " ", " ", "\t", ".", ",", "-",
                          "0", "1", "12", "234", "5678", "9", "x"])
TEXTS = st.lists(st.lists(PIECES, min_size=1, max_size=7).map("".join), min_size=50,
                 max_size=200)


@settings(max_examples=4, deadline=None)
@given(TEXTS)
def test_parse_price_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: (r["p"]["currency_code"], r["p"]["amount"], r["p"]["status"])
           for r in df.select("i", parse_price(F.col("t")).alias("p")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == py_parse(text), text


@pytest.mark.parametrize("name, drop", [("price_changes", []), ("price_anomalies", []),
                                         ("request_budget", []), ("daily_gap_history", []),
                                         ("product_identity_clusters", [])])
def test_results_do_not_depend_on_partitioning(spark, name, drop):
    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            df = job(name)(spark, folder)
            cols = [c for c in df.columns if c not in drop]
            rows = [tuple(r) for r in df.select(*cols).collect()]
            results.append(sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r)))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
