"""Money arithmetic in decimal cents.

Amounts travel as binary doubles. Sums are taken over each amount rounded to cents as a
decimal, so they are exact and independent of summation order, and are returned as
double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(20,2)"
# Amounts that are averaged or summed before rounding. The next two together give a product with all ten decimals of the price.
AMOUNT = "decimal(38,10)"
PRICE, QUANTITY = "decimal(27,10)", "decimal(10,0)"


def cents(amount: Column) -> Column:
    """An amount rounded half-up to cents; null if it has more digits than any real amount."""
    return amount.try_cast(CENTS)


def exact_product(price: Column, quantity: Column) -> Column:
    """price × quantity without rounding; null if the price has more digits than any real one."""
    return price.try_cast(PRICE) * quantity.cast(QUANTITY)


def cents_sum(amount: Column) -> Column:
    """Exact sum of amounts rounded to cents, as double; 0 when every amount is null."""
    return F.coalesce(F.sum(cents(amount)), F.lit(0).cast(CENTS)).cast("double")


def half_up_cents(exact: Column) -> Column:
    """Round an exact decimal half-up to cents."""
    return F.round(exact, 2).try_cast(CENTS)
