"""Parsing staged price text into a currency and an amount, as column expressions.

``'0'`` means the page had no offer.  ``R$`` (any case) marks a home price
written ``1.234,56``; ``$`` marks a foreign price written ``1,234.56``.  The
grouping mark of the currency is removed only where it separates a group of
exactly three digits, so ``$1,234`` is 1234 and ``R$ 1,5`` is 1.5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_OFFER = "0"
# White space, including the no-break and other Unicode spaces.
WHITE_SPACE = r"[\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\u0085\u001c-\u001f]"
_NUMBER = r"^[0-9]+(\.[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def currency_code(text: str | Column) -> Column:
    """'BRL' for text starting ``R$`` in any case, 'USD' for ``$``, else NULL."""
    t = _col(text)
    return (F.when(F.lower(F.substring(t, 1, 2)) == "r$", F.lit("BRL"))
            .when(F.substring(t, 1, 1) == "$", F.lit("USD")))


def normalized_amount(text: str | Column, code: Column) -> Column:
    """The amount text after removing symbol, spaces and grouping marks."""
    t = _col(text)
    body = F.when(code == "BRL", F.substring(t, 3, 2147483647)).otherwise(
        F.substring(t, 2, 2147483647))
    body = F.regexp_replace(body, WHITE_SPACE, "")
    body = F.when(code == "BRL", F.regexp_replace(body, r"\.(?=[0-9]{3}(?:$|[.,]))", "")) \
        .otherwise(F.regexp_replace(body, r",(?=[0-9]{3}(?:$|[.,]))", ""))
    return F.translate(body, ",", ".")


def parse_price(text: str | Column) -> Column:
    """Struct (currency_code, amount, status) for a staged price text.

    status is 'no_offer', 'unknown_currency', 'bad_amount' or 'ok'; amount is
    set only when status is 'ok'.
    """
    t = _col(text)
    code = currency_code(t)
    body = normalized_amount(t, code)
    numeric = body.rlike(_NUMBER)
    status = (F.when(t == NO_OFFER, F.lit("no_offer"))
              .when(code.isNull(), F.lit("unknown_currency"))
              .when(~numeric, F.lit("bad_amount"))
              .otherwise(F.lit("ok")))
    amount = F.when(status == "ok", body.try_cast("double"))
    shown_code = F.when(status.isin("ok", "bad_amount"), code)
    return F.struct(shown_code.alias("currency_code"), amount.alias("amount"),
                    status.alias("status"))
