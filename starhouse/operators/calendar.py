"""The calendar dimension: one row per day with its parts and names."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions import dates as fd

DEFAULT_START = _dt.date(2020, 1, 1)
DEFAULT_END = _dt.date(2030, 12, 31)


def _as_date(value: str | _dt.date) -> _dt.date:
    return _dt.date.fromisoformat(value) if isinstance(value, str) else value


def date_series(spark: SparkSession, start: str | _dt.date, end: str | _dt.date,
                column: str = "date_actual") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty when reversed."""
    start, end = _as_date(start), _as_date(end)
    n_days = max((end - start).days + 1, 0)
    return (spark.range(n_days)
            .select(F.date_add(fd.date_literal(start), F.col("id").cast("int")).alias(column)))


def calendar_columns(days: DataFrame, column: str = "date_actual") -> DataFrame:
    """The eleven calendar columns for a DataFrame of distinct days."""
    d = F.col(column)
    return days.select(
        fd.date_key(d).alias("date_key"),
        fd.epoch_seconds(d).alias("epoch"),
        d.alias("date_actual"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        fd.iso_day_of_week(d).alias("day_of_week"),
        fd.day_name(d).alias("day_name"),
        fd.month_name(d).alias("month_name"),
        fd.is_weekend(d).alias("is_weekend"),
    )


def build_dim_date(spark: SparkSession, start: str | _dt.date = DEFAULT_START,
                   end: str | _dt.date = DEFAULT_END) -> DataFrame:
    """The calendar dimension for ``start`` to ``end`` (default 2020-01-01 to 2030-12-31).

    Its size is the number of days in the range, known before it is built, so
    joins may broadcast it.
    """
    return calendar_columns(date_series(spark, start, end))


def calendar_for_span(orders: DataFrame, column: str = "date") -> DataFrame:
    """The calendar from the first to the last order day, both included.

    Only the two bounds reach the driver.
    """
    bounds = orders.agg(F.min(F.to_date(column)).alias("lo"),
                        F.max(F.to_date(column)).alias("hi")).first()
    spark = orders.sparkSession
    if bounds["lo"] is None:
        return build_dim_date(spark, _dt.date(2000, 1, 2), _dt.date(2000, 1, 1))
    return build_dim_date(spark, bounds["lo"], bounds["hi"])


# The calendar as a SQL table function, for callers who work in SQL.
GENERATE_DATES_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(start_date DATE, end_date DATE)
RETURNS TABLE (date_key INT, epoch BIGINT, date_actual DATE, year INT, quarter INT, month INT,
               day INT, day_of_week INT, day_name STRING, month_name STRING, is_weekend BOOLEAN)
RETURN SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INT),
              CAST(unix_date(d) AS BIGINT) * 86400, d, year(d), quarter(d), month(d), day(d),
              weekday(d) + 1, date_format(d, 'EEE'), date_format(d, 'MMM'), weekday(d) IN (5, 6)
FROM (SELECT explode(sequence(start_date, end_date)) AS d) WHERE start_date <= end_date
"""


def register_generate_dates(spark: SparkSession, name: str = "generate_dates") -> None:
    """Register ``name(start_date, end_date)`` as a SQL table function of calendar rows.

    ``SELECT * FROM generate_dates(DATE'2020-01-01', DATE'2030-12-31')`` gives
    the rows of ``build_dim_date``; reversed bounds give no rows.
    """
    spark.sql(GENERATE_DATES_FUNCTION.format(name=name))
