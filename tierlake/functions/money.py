"""Exact money arithmetic.

Prices arrive as doubles with two decimals. Summing doubles gives results
that depend on the order of addition, so a rounded sum can differ between
runs and engines. Prices and discounts are therefore cast to decimals
(lossless for up to six and eight decimals), multiplied and
summed exactly, and cast to double only on output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(25,6)"
RATE_TYPE = "decimal(11,8)"
# Wide enough for any sum of line revenues: scale of price times rate.
AMOUNT_TYPE = "decimal(38,14)"


def line_revenue(extendedprice: Column | str, discount: Column | str) -> Column:
    """extendedprice * (1 - discount), exact; NULL when either input is NULL."""
    price = F.col(extendedprice) if isinstance(extendedprice, str) else extendedprice
    rate = F.col(discount) if isinstance(discount, str) else discount
    return (price.cast(PRICE_TYPE) * (F.lit(1) - rate.cast(RATE_TYPE))).cast(AMOUNT_TYPE)


def line_charge(extendedprice: str, discount: str, tax: str) -> Column:
    """extendedprice * (1 - discount) * (1 + tax), exact for prices with up to four decimals and rates with up to six."""
    less, more = F.lit(1) - F.col(discount).cast("decimal(9,6)"), F.lit(1) + F.col(tax).cast("decimal(9,6)")
    return F.col(extendedprice).cast("decimal(16,4)") * less * more


def exact_sum(c: Column | str) -> Column:
    """Sum as a decimal; NULLs skipped, NULL when nothing is left."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE)


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves away from zero, on the exact decimal value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c.cast(AMOUNT_TYPE), scale)


def to_double(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")
