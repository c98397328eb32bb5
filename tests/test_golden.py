"""A hand-sized scenario run through three scheduled refreshes, with exact expectations.

Made-up users, products and orders for the test: v1 exports at t1, v2 exports
at t2; the refresh runs as of t1, t2 and t2 again.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starhouse import schemas
from starhouse.operators import facts
from starhouse.plans import audits
from starhouse.plans import warehouse as wh

T1 = dt.datetime(2024, 2, 29, 12)
T2 = dt.datetime(2024, 3, 1, 12)
D = dt.datetime


def inputs(spark):
    users = spark.createDataFrame([
        (T1, 1, "Ada Lane", "555-010-0001", D(1990, 5, 17, 13, 45)),
        (T1, 2, "Bo Reed", "555-010-0002", D(1985, 12, 31, 23, 59, 59)),
        (T2, 1, "Ada Lane", "555-010-9999", D(1990, 5, 17, 13, 45)),
        (T2, 2, "Bo Reed", "555-010-0002", D(1985, 12, 31, 23, 59, 59)),
        (T2, 3, "Cy Moss", "555-010-0003", D(2000, 2, 29)),
    ], schemas.USER_SNAPSHOTS)
    products = spark.createDataFrame([
        (T1, 10, "Red kettle", 20.0), (T1, 20, "Blue mug", 5.5), (T1, 30, "Oak tray", 12.0),
        (T1, 40, "Tin cup", 3.0),
        (T2, 10, "Red kettle", 25.0), (T2, 20, "Blue mug", 5.5), (T2, 30, "Oak platter", 12.0),
        (T2, 50, "Steel pan", 30.0),
    ], schemas.PRODUCT_SNAPSHOTS)
    early, late = D(2024, 2, 29, 11, 30), D(2024, 3, 1, 9)
    orders = spark.createDataFrame([
        (1, 10, 2, 10.0, 20.0, 36.0, D(2024, 2, 29, 9), early),    # a
        (1, 10, 1, 0.0, 20.0, 20.0, D(2024, 2, 29, 11), early),    # b: same triple as a
        (2, 20, 4, 0.0, 5.5, 22.0, D(2024, 2, 29, 10), early),     # c
        (3, 20, 1, 0.0, 5.5, 5.5, D(2024, 2, 29, 11), early),      # d: user not exported yet
        (2, 30, 1, 0.0, 12.0, 12.0, D(2019, 12, 31, 23), early),   # e: before the calendar
        (2, 20, 2, 0.0, 5.5, 11.0, D(2024, 2, 29, 18), late),      # f: triple of c
        (2, 50, 1, 20.0, 30.0, 24.0, D(2024, 3, 1, 8), late),      # g: new product
    ], schemas.SHOP_ORDERS)
    prior = spark.createDataFrame([], schemas.DIM_PRODUCT)
    return users, products, orders, prior


def run(spark, match):
    users, products, orders, prior = inputs(spark)
    state = wh.open_warehouse(spark, prior, match=match)
    logs = [wh.refresh(state, users, products, orders, t, on_invalid="error")
            for t in (T1, T2, T2)]
    return state, logs


def test_scheduled_refreshes_surrogate(spark):
    state, logs = run(spark, "surrogate")
    dim_p = sorted(map(tuple, state.dim_product.collect()))
    assert dim_p == [
        (1, 10, "Red kettle", 20.0, T1, T2, False), (2, 20, "Blue mug", 5.5, T1, None, True),
        (3, 30, "Oak tray", 12.0, T1, T2, False), (4, 40, "Tin cup", 3.0, T1, None, True),
        (5, 10, "Red kettle", 25.0, T2, None, True), (6, 30, "Oak platter", 12.0, T2, None, True),
        (7, 50, "Steel pan", 30.0, T2, None, True)]
    dim_u = {r.user_id: (r.user_key, r.phone) for r in state.dim_user.collect()}
    assert dim_u == {1: (1, "555-010-0001"), 2: (2, "555-010-0002"), 3: (3, "555-010-0003")}
    f = state.fact_sales.collect()
    assert sorted(r.sale_key for r in f) == list(range(1, 8))
    assert sorted((r.date_key, r.product_key, r.user_key, r.final_price) for r in f) == sorted([
        (20240229, 1, 1, 36.0), (20240229, 1, 1, 20.0), (20240229, 2, 2, 22.0),
        (20240229, 2, 3, 5.5), (20240229, 5, 1, 36.0), (20240229, 5, 1, 20.0),
        (20240301, 7, 2, 24.0)])
    assert sum(r.final_price for r in f) == pytest.approx(163.5)
    run1 = {r.sale_key for r in f if r.product_key in (1, 2) and r.user_key in (1, 2)}
    assert run1 == {1, 2, 3}
    assert logs[2].counts["orders_added"] == 0
    assert logs[2].counts["versions_opened"] == 0 and logs[2].counts["users_added"] == 0
    assert logs[0].counts["orders_pending"] == 1


def test_scheduled_refreshes_source_key(spark):
    state, logs = run(spark, "source_key")
    f = state.fact_sales.collect()
    assert sorted((r.user_id, r.product_id, r.order_ts.hour) for r in f) == [
        (1, 10, 9), (1, 10, 11), (2, 20, 10), (2, 20, 18), (2, 50, 8), (3, 20, 11)]
    assert sum(r.final_price for r in f) == pytest.approx(118.5)
    assert logs[2].counts["orders_added"] == 0


def test_unknown_product_fails_in_error_mode(spark):
    users, products, orders, prior = inputs(spark)
    state = wh.open_warehouse(spark, prior)
    wh.refresh(state, users, products.where(F.col("snapshot_at") == T1),
               orders.where("user_id = 1"), T1, on_invalid="error")
    g = orders.where("product_id = 50").withColumn("user_id", F.lit(1).cast("long"))
    with pytest.raises(facts.InvalidFactsError):
        facts.load_fact_sales(g, state.dim_date, state.dim_user, state.dim_product,
                              state.fact_sales, on_invalid="error")


def test_audits_find_the_double_and_lost_orders(spark, tmp_path):
    state, _ = run(spark, "surrogate")
    inputs(spark)[2].write.parquet(f"{tmp_path}/shop_orders.parquet")
    double = audits.double_counted_revenue_audit(spark, str(tmp_path), state)
    assert sorted(map(tuple, double.collect())) == [(10, 2, 56.0, 4, 112.0), (20, 3, 38.5, 2, 27.5)]
    lost = audits.lost_orders_audit(spark, str(tmp_path), state)
    assert [tuple(r) for r in lost.collect()] == [(20240229, 20, 2, 2, 1)]
    days = audits.source_vs_warehouse_reconciliation(spark, str(tmp_path), state)
    assert sorted(map(tuple, days.collect())) == [(20240229, 5, 94.5, 6, 139.5), (20240301, 1, 24.0, 1, 24.0)]


def test_later_refreshes_take_up_only_open_orders(spark):
    """Facts, held back and quarantined rows are those of a refresh that matches every order again."""
    users, products, orders, prior = inputs(spark)
    early = D(2024, 2, 29, 11, 30)
    orders = orders.union(spark.createDataFrame([  # made up for the test
        (1, 50, 1, 0.0, 30.0, 30.0, D(2024, 2, 29, 8), early),     # product not exported yet
        (1, 20, 1, None, 5.5, 5.5, D(2024, 2, 29, 8), early),      # no discount, product unchanged
        (2, 10, 1, None, 20.0, 20.0, D(2024, 2, 29, 8), early),    # no discount, product changes
        (9, 10, 1, 0.0, 20.0, 20.0, D(2024, 2, 29, 8), early),     # user never exported, product changes
        (9, 20, 1, 0.0, 5.5, 5.5, D(2024, 2, 29, 8), early),       # user never exported
    ], schemas.SHOP_ORDERS))

    def outcome(state, seen_until):
        log = wh.refresh(state, users, products, orders, T2, seen_until=seen_until)
        return [sorted(map(str, t.select(sorted(set(t.columns) - {"sale_key"})).collect()))
                for t in (state.fact_sales, log.pending, log.quarantined)], log.counts

    states = [wh.open_warehouse(spark, prior) for _ in range(2)]
    versions = []
    for state in states:
        wh.refresh(state, users, products, orders, T1)
        versions.append(state.dim_product)
    (rows, counts), (expected, expected_counts) = outcome(states[0], T1), outcome(states[1], None)
    assert rows == expected and counts == expected_counts
    open_rows, _ = wh.open_orders(orders, states[0].logs[0], T1, versions[0], states[0].dim_product)
    assert open_rows.count() < orders.count()
