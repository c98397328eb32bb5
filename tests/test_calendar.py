"""The calendar: known days, counts and the SQL table function."""

from __future__ import annotations

import datetime as dt

from starhouse.operators.calendar import build_dim_date, date_series, register_generate_dates


def test_known_days(spark):
    cal = {r.date_key: r for r in build_dim_date(spark).collect()}
    assert len(cal) == 4018 and sum(r.is_weekend for r in cal.values()) == 1148
    expected = {20200101: (1577836800, 1, 3, "Wed", "Jan", False),
                20240229: (1709164800, 1, 4, "Thu", "Feb", False),
                20241228: (1735344000, 4, 6, "Sat", "Dec", True),
                20241229: (1735430400, 4, 7, "Sun", "Dec", True),
                20241230: (1735516800, 4, 1, "Mon", "Dec", False),
                20301231: (1924905600, 4, 2, "Tue", "Dec", False)}
    for key, (epoch, quarter, dow, day, month, weekend) in expected.items():
        r = cal[key]
        assert (r.epoch, r.quarter, r.day_of_week, r.day_name, r.month_name, r.is_weekend) == (
            epoch, quarter, dow, day, month, weekend)


def test_series_bounds(spark):
    assert date_series(spark, "2024-02-29", "2024-02-29").count() == 1
    assert date_series(spark, "2024-03-01", "2024-02-29").count() == 0


def test_sql_table_function_equals_dataframe(spark):
    register_generate_dates(spark)
    sql = spark.sql("SELECT * FROM generate_dates(DATE'2023-12-25', DATE'2024-03-05')")
    df = build_dim_date(spark, dt.date(2023, 12, 25), dt.date(2024, 3, 5))
    assert sql.columns == df.columns
    assert sorted(map(tuple, sql.collect())) == sorted(map(tuple, df.collect()))
    assert spark.sql("SELECT * FROM generate_dates(DATE'2024-03-05', DATE'2024-03-01')").count() == 0


def test_load_dim_date_writes_the_calendar(spark):
    from starhouse.plans.warehouse import load_dim_date
    from starhouse.sources.store import WarehouseStore
    store = WarehouseStore(spark)
    written = load_dim_date(store)
    assert written.count() == 4018
    assert store.append_if_nonempty("pending_orders",
                                    spark.createDataFrame([], store.schema("pending_orders"))) == 0
    assert store.read("pending_orders").count() == 0
