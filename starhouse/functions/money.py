"""Exact money arithmetic.

Prices are stored as binary doubles.  Sums are taken in ``decimal`` after
rounding each value half up to the cent, so totals are exact and do not depend
on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def cents(c: Column | str) -> Column:
    """A double rounded half up to two places, as decimal(18,2)."""
    return (F.col(c) if isinstance(c, str) else c).cast(CENTS)


def money_sum(c: Column | str) -> Column:
    """Exact sum to the cent, returned as double."""
    return F.sum(cents(c)).cast("double")


def money_sum_exact(c: Column | str) -> Column:
    """Exact sum to the cent, kept as decimal for further arithmetic."""
    return F.sum(cents(c))


def line_total(price: Column | str, amount: Column | str, discount_pct: Column | str) -> Column:
    """price x amount x (1 - discount / 100), exact, rounded half up to the cent.

    A NULL discount counts as 0.  The result is decimal(18,2).
    """
    p = cents(price)
    d = F.coalesce(cents(discount_pct), F.lit(0).cast(CENTS))
    a = (F.col(amount) if isinstance(amount, str) else amount).cast("decimal(10,0)")
    exact = p * a * (F.lit(100).cast("decimal(5,0)") - d) / F.lit(100).cast("decimal(5,0)")
    return F.round(exact, 2).cast(CENTS)
