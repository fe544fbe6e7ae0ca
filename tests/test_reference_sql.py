"""Each query that ships a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, data_dir, duck
from jobs import job
from pricelens.plans import reference_names, reference_sql

ORDERED = {"price_comparison"}


# Statements that state only some columns of a query: statement -> (query, columns).
PARTIAL = {"daily_gap_counts": ("daily_gap_summary",
                                ["day", "books", "plausible_books", "mean_gap_pct"])}
WHOLE = [n for n in reference_names() if n not in PARTIAL]


@pytest.mark.parametrize("statement", sorted(PARTIAL))
def test_partial_reference_sql(spark, statement):
    folder = data_dir("sf0.01")
    name, columns = PARTIAL[statement]
    expected = duck(folder).execute(reference_sql(statement)).df()
    assert_same_rows(job(name)(spark, folder), expected, columns=columns)


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("name", WHOLE)
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    expected = duck(folder).execute(reference_sql(name)).df()
    got = job(name)(spark, folder)
    assert list(got.columns) == list(expected.columns)
    assert_same_rows(got, expected, ordered=name in ORDERED)


@pytest.mark.parametrize("name", WHOLE)
def test_matches_reference_sql_on_odd_tables(spark, name):
    """The small tables with nulls, repeated rows and repeated keys."""
    folder = data_dir("odd")
    expected = duck(folder).execute(reference_sql(name)).df()
    assert_same_rows(job(name)(spark, folder), expected, ordered=name in ORDERED)
