"""Scalar lookups into the tiny currency and rate dimensions.

Currencies and rates are a handful of rows that change by hand, so a job
resolves the one id or rate it needs to a literal before planning.  The
literal then reaches the fact-table scan as a pushed-down filter, and no join
against the dimension is needed at all.  Each lookup reads at most two rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class AmbiguousLookup(ValueError):
    """More than one dimension row matched where the schema expects one."""


def _single_id(matches: DataFrame, what: str) -> int | None:
    rows = matches.select("id").limit(2).collect()
    if len(rows) > 1:
        raise AmbiguousLookup(f"several currencies match {what}")
    return int(rows[0]["id"]) if rows else None


def currency_by_code(currencies: DataFrame, code: str) -> int | None:
    """Id of the currency with exactly this code; None if there is none."""
    return _single_id(currencies.filter(F.col("code") == code), f"code {code!r}")


def currency_pair(currencies: DataFrame, home: str, foreign: str) -> tuple[int | None, int | None]:
    """Ids of the home and foreign currencies by exact code, in one small job.

    At most two rows per code reach the Spark driver; a code matching several rows
    is an error, as in ``currency_by_code``.
    """
    rows = (currencies.filter(F.col("code").isin(home, foreign)).select("code", "id")
            .limit(4).collect())
    ids: dict[str, list[int]] = {}
    for r in rows:
        ids.setdefault(r["code"], []).append(int(r["id"]))
    for code, found in ids.items():
        if len(found) > 1:
            raise AmbiguousLookup(f"several currencies match code {code!r}")
    return (ids.get(home, [None])[0], ids.get(foreign, [None])[0])


def currency_ids(currencies: DataFrame, code: Column, codes: tuple[str, ...] = ("BRL", "USD")) -> Column:
    """The currency id of a parsed ``code``, as literals; NULL for a code without a currency."""
    known = dict(zip(codes, currency_pair(currencies, *codes), strict=True))
    return F.coalesce(*[F.when(code == name, F.lit(number)) for name, number in known.items()]).cast("long")


def currency_by_country(currencies: DataFrame, country: str) -> int | None:
    """Id of the one currency of a country; None if there is none."""
    return _single_id(currencies.filter(F.col("country") == country), f"country {country!r}")


def latest_rate(fx_rates: DataFrame, from_id: int | None, to_id: int | None) -> float | None:
    """Rate of the greatest-id row converting ``from_id`` into ``to_id``."""
    if from_id is None or to_id is None:
        return None
    rows = (fx_rates.filter((F.col("from_currency_id") == from_id)
                            & (F.col("to_currency_id") == to_id))
            .orderBy(F.col("id").desc()).select("rate").limit(1).collect())
    return float(rows[0]["rate"]) if rows and rows[0]["rate"] is not None else None
