"""Repeated loads, undone loads and merged products, on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from pricelens.plans import corrections, loads
from pricelens.sources import schemas
from pricelens.sources.warehouse import Warehouse

DAY = [dt.datetime(2026, 1, d, 4) for d in range(1, 6)]


@pytest.fixture
def make(spark, tmp_path):
    """A warehouse over tables given as rows."""
    def build(**tables):
        for name, rows in tables.items():
            spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
        return Warehouse(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    return build


def test_only_repeats_are_removed(spark, make):
    """The second load holds the first again; in the third, prices stay the same but ranks move."""
    rows = []

    def load(day, offers):
        rows.extend([(len(rows) + n, p, 1, a, DAY[day].date(), DAY[day], r, None) for n, (p, a, r) in enumerate(offers, 1)])

    first = [(p, 10.0 + p % 3, 100 + p if p % 5 else None) for p in range(40)] + [(1, 5.0, 7)] * 3
    load(0, first)
    load(1, [(p, 10.0 + p % 3, 300 - p) for p in range(40)] + first)
    load(2, [(p, 10.0 + p % 3, 500 - p if p % 5 else None) for p in range(40)])
    w = make(prices=rows)
    kept = {r.id for r in corrections.remove_repeated_loads(w).collect()}
    assert kept == {r[0] for r in rows} - set(range(84, 127))
    assert w.read("repeated_prices").count() == 43
    before = w.version("prices")
    corrections.remove_repeated_loads(w)
    assert w.version("prices") == before


def test_an_undone_load_can_be_loaded_again(make):
    staged = [(1, "u", "R$ 10,00", 5, 7), (2, "u", "R$ 20,00", 5, 8)]
    w = make(staged_prices=staged, prices=[(1, 1, 1, 9.0, DAY[0].date(), DAY[0], None, None)], load_log=[],
             product_urls=[(1, 1, 1, "u")], currencies=[(1, "BRL", "Brasil"), (2, "USD", "EUA")])
    loads.load_prices_for_country(w, as_of=DAY[1])
    assert w.read("staged_prices").count() == 0
    undone = corrections.undo_price_load(w)
    assert [tuple(r) for r in undone.collect()] == [(1, 1, 1, 20.0, 10.0, DAY[1])]
    assert sorted(r.amount for r in w.read("prices").collect()) == [9.0, 10.0]
    assert [tuple(r) for r in w.read("staged_prices").collect()] == [staged[1]]
    assert [(r.amount, r.batch_id) for r in loads.load_prices(w, DAY[2]).collect()] == [(20.0, 8)]
    assert corrections.undo_price_load(w, 99).count() == 0


def test_merged_products_keep_their_history(make):
    w = make(products=[(1, "A", "a", None, None, None), (2, "A2", "a", None, None, None), (3, "B", "b", None, None, None)],
             product_urls=[(1, 1, 1, "u"), (2, 2, 1, "u"), (3, 2, 2, "v"), (4, 3, 1, "w"), (5, 3, 1, "w")],
             prices=[(n, p, 1, 1.0, DAY[0].date(), DAY[0], None, None) for n, p in enumerate([1, 2, 2, 3, 9], 1)])
    assert sorted(map(tuple, corrections.merge_duplicate_products(w).collect())) == [(1, "a", [2], 2, 3), (3, "b", [], 2, 1)]
    assert sorted((r.id, r.product_id) for r in w.read("product_urls").collect()) == [(1, 1), (3, 1), (4, 3), (5, 3)]
    assert sorted(r.product_id for r in w.read("prices").collect()) == [1, 1, 1, 3, 9]
    assert [r.merged_ids for r in corrections.merge_duplicate_products(w).collect()] == [[], []]
