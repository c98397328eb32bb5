"""Each sales report equals its SQL statement run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from starhouse.plans import reports as r
from tests.oracle import assert_matches

CASES = [
    (r.daily_sales_summary, r.DAILY_SALES_SUMMARY_SQL),
    (r.monthly_revenue_by_product, r.MONTHLY_REVENUE_BY_PRODUCT_SQL),
    (r.weekend_vs_weekday_revenue, r.WEEKEND_VS_WEEKDAY_REVENUE_SQL),
    (r.top_products_by_month, r.TOP_PRODUCTS_BY_MONTH_SQL),
    (r.top_customers_by_spend, r.TOP_CUSTOMERS_BY_SPEND_SQL),
    (r.running_daily_revenue, r.RUNNING_DAILY_REVENUE_SQL),
    (r.seven_day_moving_revenue, r.SEVEN_DAY_MOVING_REVENUE_SQL),
    (r.product_month_over_month_growth, r.PRODUCT_MONTH_OVER_MONTH_GROWTH_SQL),
    (r.walk_in_share_by_month, r.WALK_IN_SHARE_BY_MONTH_SQL),
    (r.discount_band_summary, r.DISCOUNT_BAND_SUMMARY_SQL),
    (r.customer_rfm, r.CUSTOMER_RFM_SQL),
    (r.first_purchase_cohort_retention, r.FIRST_PURCHASE_COHORT_RETENTION_SQL),
    (r.orders_per_hour, r.ORDERS_PER_HOUR_SQL),
    (r.late_arrival_profile, r.LATE_ARRIVAL_PROFILE_SQL),
    (r.orders_outside_calendar, r.ORDERS_OUTSIDE_CALENDAR_SQL),
    (r.recompute_final_price, r.RECOMPUTE_FINAL_PRICE_SQL),
    (r.customer_age_band_revenue, r.CUSTOMER_AGE_BAND_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_report_matches_sql(spark, request, folder, job, sql):
    source_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, source_dir), source_dir, sql)
