"""The tables that streams write: what a batch reads of the ones before it."""

from __future__ import annotations

import datetime as dt

from starhouse import schemas
from starhouse.operators.calendar import build_dim_date
from starhouse.streaming import batches, facts, orders, revenue

D = dt.datetime
BORN = dt.date(1990, 1, 1)


def _orders(spark, *rows):
    return spark.createDataFrame([(user, 10, 1, 0.0, 5.0, 5.0, at, at) for user, at in rows], schemas.SHOP_ORDERS)


def test_a_batch_with_old_pending_rows_reads_only_its_own_days(spark, tmp_path, monkeypatch):
    users = spark.createDataFrame([(1, 7, "Ada", "1", BORN)], schemas.DIM_USER)
    products = spark.createDataFrame([(1, 10, "Mug", 5.0, D(2024, 1, 1), None, True)], schemas.DIM_PRODUCT)
    dims = build_dim_date(spark), users, products
    tables = facts.FactStreamTables(spark, str(tmp_path))
    read, asked = batches.MonthBatchTable.read, []

    def watch(self, before=None, days=None):
        asked.append((days, read(self, before, days).count()))
        return read(self, before, days)

    facts.load_batch(_orders(spark, (7, D(2024, 3, 1, 9)), (7, D(2024, 3, 2, 9)), (8, D(2024, 3, 1, 9)),
                             (8, D(2024, 2, 1, 9))), 0, tables, *dims)
    monkeypatch.setattr(batches.MonthBatchTable, "read", watch)
    facts.load_batch(_orders(spark, (7, D(2024, 3, 2, 9)), (7, D(2024, 3, 2, 10))), 1, tables, *dims)
    assert asked == [([dt.date(2024, 3, 2)], 1)]
    monkeypatch.undo()
    assert sorted(r.order_ts for r in tables.facts.read().collect()) == [
        D(2024, 3, 1, 9), D(2024, 3, 2, 9), D(2024, 3, 2, 10)]
    assert tables.pending.latest().count() == 2


def test_day_ranges_hold_exactly_the_named_days(spark, tmp_path):
    table = batches.MonthBatchTable(spark, str(tmp_path), "rows", schemas.SHOP_ORDERS, "date")
    times = [D(2024, 1, 30, 23, 59), D(2024, 1, 31), D(2024, 2, 1, 12), D(2024, 2, 2), D(2024, 2, 5, 1), D(2024, 2, 6)]
    table.write(_orders(spark, *((1, t) for t in times)), 0)
    days = [dt.date(2024, 2, 1), dt.date(2024, 2, 5), dt.date(2024, 1, 31)]
    assert sorted(r.date for r in table.read(days=days).collect()) == [times[1], times[2], times[4]]
    assert table.read(days=[]).isEmpty() and table.read(before=0).isEmpty()


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_copies_within_and_across_batches_meet_in_one_shuffle(spark, tmp_path):
    seen = batches.MonthBatchTable(spark, str(tmp_path), "rows", schemas.SHOP_ORDERS, "date")
    first = spark.createDataFrame([(1, 10, 1, None, 5.0, 5.0, at, D(2024, 3, 2)) for at in (D(2024, 3, 1), None)],
                                  schemas.SHOP_ORDERS)
    seen.write(first, 0)
    later = spark.createDataFrame([(user, 10, 1, None, 5.0, 5.0, at, D(2024, 3, day)) for user, at, day in (
        (1, D(2024, 3, 1), 4), (1, None, 4), (2, D(2024, 3, 1), 5), (2, D(2024, 3, 1), 4))], schemas.SHOP_ORDERS)
    new = orders.new_distinct_rows(later, seen, 1)
    assert _shuffles(new) == 1
    assert [(r.user_id, r.received_at) for r in new.collect()] == [(2, D(2024, 3, 4))]


def test_monthly_changes_compare_orders_in_one_shuffle(spark):
    earlier = revenue.order_states(_orders(spark, (1, D(2024, 3, 1)), (2, D(2024, 3, 1))))
    landed = _orders(spark, (1, D(2024, 3, 1)), (3, D(2024, 3, 2)), (3, D(2024, 4, 2)))
    new = revenue.order_states(landed.withColumn("amount", landed.amount + 1))
    changes = revenue.monthly_changes(new.localCheckpoint(), earlier.localCheckpoint())
    assert _shuffles(changes) == 2  # by order, and the totals by month
    assert sorted((r.order_month, r.orders, r.corrected, r.units) for r in changes.collect()) == [
        (dt.date(2024, 3, 1), 1, 1, 3), (dt.date(2024, 4, 1), 1, 0, 2)]
