"""Money arithmetic: exact decimals, half away from zero, no binary floats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketspark.functions.text import col_of, strip
from marketspark.schema import WIDE_MONEY

# The one coupon code the shop honours, and its rate.
COUPON_CODE = "SAVE10"
COUPON_RATE = "0.10"


def wide(c: Column | str) -> Column:
    """Sums and products of money are reported as decimal(38,2)."""
    return col_of(c).cast(WIDE_MONEY)


def line_value(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    return wide(col_of(price) * col_of(quantity))


def coupon_applies(coupon: Column | str) -> Column:
    """Case and surrounding white space of the typed code do not matter."""
    return F.coalesce(F.upper(strip(coupon)) == COUPON_CODE, F.lit(False))


def coupon_discount(subtotal: Column | str, coupon: Column | str) -> Column:
    """10% of the subtotal rounded to cents for the coupon code, else 0.00."""
    rate = F.lit(COUPON_RATE).cast("decimal(3,2)")
    return wide(F.when(coupon_applies(coupon), F.round(col_of(subtotal) * rate, 2)).otherwise(F.lit(0)))


def floored_total(subtotal: Column | str, discount: Column | str) -> Column:
    return wide(F.greatest(col_of(subtotal) - col_of(discount), F.lit(0)))
