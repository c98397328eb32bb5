"""Cleaning of landed order rows.

Order rows land more than once: exact copies, or copies that differ only in a
later ``received_at``.  ``distinct_orders`` collapses such copies with one
aggregation whose partial (map-side) step already removes most copies before
the shuffle; grouping on every measure spreads even the hottest user or
product over many tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions import dates as fd
from starhouse.operators.calendar import DEFAULT_END, DEFAULT_START

ORDER_VALUES = ["user_id", "product_id", "amount", "discount", "price", "final_price", "date"]
ORDER_COLUMNS = ORDER_VALUES + ["received_at"]
SOURCE_KEY = ["user_id", "product_id", "date"]


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per group of copies, with its earliest ``received_at``.

    Two rows are copies when they are equal in every column but
    ``received_at``; NULL equals NULL here.
    """
    return (orders.groupBy(*ORDER_VALUES)
            .agg(F.min("received_at").alias("received_at"))
            .select(*ORDER_COLUMNS))


def day_in_range(column: str = "date", start: _dt.date = DEFAULT_START,
                 end: _dt.date = DEFAULT_END) -> Column:
    """The day of ``column`` lies within ``start`` to ``end``.

    Written as a timestamp range so that Parquet can skip row groups.
    """
    c = F.col(column)
    return (c >= fd.ts_literal(start)) & (c < fd.ts_literal(end + _dt.timedelta(days=1)))


def valid_orders(orders: DataFrame, start: _dt.date = DEFAULT_START,
                 end: _dt.date = DEFAULT_END) -> DataFrame:
    """Distinct order rows dated (by day) within the calendar range."""
    return distinct_orders(orders.where(day_in_range("date", start, end)))
