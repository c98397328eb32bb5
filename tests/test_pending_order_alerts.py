"""Alerts on orders that wait too long for their user; orders and users are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from starhouse import schemas
from starhouse.streaming import timeouts

D = dt.datetime
ORDERS = {  # user, amount, landed
    D(2024, 1, 1): [(1, 1), (2, 1), (3, 1)],
    D(2024, 1, 20): [(1, 1), (1, 2)],       # a copy and another order of the same moment
    D(2024, 3, 5): [(1, 1), (4, 1)],        # a copy after the alert; an order that is still waiting at the end
}
USERS = {D(2024, 1, 31): [2], D(2024, 2, 1): [3]}  # exactly 30 days later, and a day too late
ALERTS = {(1, 1, D(2024, 1, 1)), (1, 2, D(2024, 1, 20)), (3, 1, D(2024, 1, 1))}


@pytest.mark.parametrize("steps", [
    [D(2025, 1, 1)], [D(2024, 1, 2), D(2024, 2, 15), D(2025, 1, 1)], sorted({*ORDERS, *USERS})])
def test_each_overdue_order_raises_one_alert_however_it_lands(spark, tmp_path, steps):
    orders, users, out = (f"{tmp_path}/{name}" for name in ("orders", "users", "out"))
    after = D(2000, 1, 1)
    for upto in steps:
        landed = [dict(user_id=u, product_id=1, amount=a, discount=None, price=2.0, final_price=2.0,
                       date=D(2023, 12, 31), received_at=at)
                  for at, rows in ORDERS.items() if after < at <= upto for u, a in rows]
        exported = [dict(snapshot_at=at, id=u, name="Ann", phone="1", date_of_birth=D(1990, 1, 1))
                    for at, ids in USERS.items() if after < at <= upto for u in ids]
        for rows, schema, folder in ((landed, schemas.SHOP_ORDERS, orders), (exported, schemas.USER_SNAPSHOTS, users)):
            spark.createDataFrame([tuple(r[c] for c in schema.fieldNames()) for r in rows], schema).write.mode(
                "append").parquet(folder)
        timeouts.alert_on_pending_orders(spark, orders, users, out).awaitTermination()
        after = upto
    got = timeouts.pending_order_alerts(spark, out).collect()
    assert len(got) == len(ALERTS) and {(r.user_id, r.amount, r.landed_at) for r in got} == ALERTS
    assert all(r.alert_at == r.landed_at + dt.timedelta(days=30) for r in got)
