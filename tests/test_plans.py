"""Physical plans: filters reach the scan, the calendar is broadcast, no Python runs,
and no window gathers table-sized data in one task."""

from __future__ import annotations

from starhouse import sources
from starhouse.operators import facts
from starhouse.operators.calendar import build_dim_date
from starhouse.plans import history, quality, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_filters_reach_the_scan_and_calendar_is_broadcast(spark, small):
    orders = sources.read_shop_orders(spark, small)
    dim_user = spark.createDataFrame([], "user_id bigint, user_key bigint")
    keys = spark.createDataFrame([], "product_id bigint, product_key bigint")
    p = plan(facts.classify_orders(orders, build_dim_date(spark), dim_user, keys))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2020-01-01T00:00)" in p
    assert "BroadcastExchange" in p and "LeftSemi" in p


def test_reports_prune_columns_and_stay_in_the_jvm(spark, small):
    jobs = [reports.daily_sales_summary, reports.top_products_by_month, reports.customer_rfm,
            reports.first_purchase_cohort_retention, quality.check_order_key_unique,
            history.product_snapshot_diff, history.price_vs_list_price_drift]
    for job in jobs:
        p = plan(job(spark, small))
        assert "EvalPython" not in p and "PythonUDF" not in p, job.__name__
    p = plan(reports.daily_sales_summary(spark, small))
    assert "received_at" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_top_k_is_not_ranked_in_one_task(spark, small):
    p = plan(reports.top_products_by_month(spark, small))
    # The first ranking is partitioned by (month, product hash bucket).
    assert "SinglePartition" not in p
    assert p.count("Window [") >= 2
