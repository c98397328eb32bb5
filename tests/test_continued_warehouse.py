"""A warehouse folder that several runs, each with a store of its own, read and continue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starhouse import schemas
from starhouse.operators import facts
from starhouse.plans import warehouse as wh
from starhouse.sources.store import WarehouseStore, existing_paths
from starhouse.streaming.batches import BatchTable, MonthBatchTable
from tests.test_golden import T1, T2, inputs

D = dt.datetime


def test_a_later_process_continues_the_stored_warehouse(spark, tmp_path):
    users, products, orders, prior = inputs(spark)
    root, states = str(tmp_path / "warehouse"), []
    for as_of in (T1, T2, T2):
        state = wh.open_warehouse(spark, prior, WarehouseStore(spark, root), match="source_key")
        wh.refresh(state, users, products, orders, as_of, on_invalid="error")
        states.append(state)
    at_once = wh.open_warehouse(spark, prior, match="source_key")
    for as_of in (T1, T2):
        wh.refresh(at_once, users, products, orders, as_of, on_invalid="error")
    for table in ("dim_user", "dim_product", "fact_sales"):
        assert sorted(getattr(states[-1], table).collect(), key=str) == sorted(getattr(at_once, table).collect(), key=str)
    last = states[-1].logs[0].counts
    assert (last["users_added"], last["versions_opened"], last["orders_added"]) == (0, 0, 0)
    assert len(existing_paths(spark, f"{root}/dim_product/v*")) == 2


def test_every_kind_of_table_is_found_again(spark, tmp_path):
    pending = spark.createDataFrame([(1, 2, 1, 0.0, 1.0, 1.0, T1, T1)], schemas.SHOP_ORDERS)
    first = WarehouseStore(spark, str(tmp_path))
    assert not first.holds("pending_orders") and first.read("pending_orders").isEmpty()
    first.write_version("pending_orders", pending)
    first.append("fact_quarantine", spark.createDataFrame([], schemas.FACT_QUARANTINE))
    second = WarehouseStore(spark, str(tmp_path))
    assert second.read("pending_orders").count() == 1 and second.holds("fact_quarantine")
    second.write_version("pending_orders", pending.limit(0))
    assert first.read("pending_orders").isEmpty()
    assert second.append("pending_orders", pending).count() == 1


def test_an_unfinished_version_is_passed_over(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path))
    row = spark.createDataFrame([(1, 2, 1, 0.0, 1.0, 1.0, T1, T1)], schemas.SHOP_ORDERS)
    store.write_version("pending_orders", row)
    (tmp_path / "pending_orders" / "v00002").mkdir()  # as a run leaves it that was ended while writing
    assert store.read("pending_orders").count() == 1
    assert store.write_version("pending_orders", row.union(row)).count() == 2
    assert (tmp_path / "pending_orders" / "v00003" / "_SUCCESS").exists()


def test_batches_open_only_the_months_they_touch(spark, tmp_path):
    table = MonthBatchTable(spark, str(tmp_path), "rows", schemas.SHOP_ORDERS, "date")
    times = [D(2024, m, 5, 10) for m in (1, 2, 3)]
    for batch, time in enumerate(times):
        table.write(spark.createDataFrame([(1, 2, 1, 0.0, 1.0, 1.0, t, t) for t in (time, D(2024, 6, 1))],
                                          schemas.SHOP_ORDERS), batch)
    opened = {f.split("month=")[1][:6] for f in table.read(days=[dt.date(2024, 2, 5)]).inputFiles()}
    assert opened == {"202402"}
    assert {f.split("batch=")[1][0] for f in table.read_batch(1).inputFiles()} == {"1"}
    assert table.read_batch(1).count() == 2 and table.read_batch(9).isEmpty() and table.read().count() == 6
    # A broken file elsewhere shows that the other months aren't even listed.
    (tmp_path / "rows" / "month=202401" / "unreadable=1").mkdir()
    assert table.read(days=[dt.date(2024, 2, 5)]).count() == 1


def test_state_is_taken_from_the_batch_before(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "state", schemas._schema(("n", schemas.L)))
    for batch in (0, 1, 4):
        table.write(spark.range(batch, batch + 1).withColumnRenamed("id", "n"), batch)
    assert [table.latest_before(b).first().n for b in (1, 2, 4, 5)] == [0, 1, 1, 4]
    assert table.latest_before(0) is None and table.latest().first().n == 4


def test_the_earliest_landed_row_of_a_key_wins(spark):
    def row(user, received, amount, final, discount=0.0):
        return (user, 5, T1, D(2024, 3, received), amount, discount, 2.0, final, 20240101, user * 10, 7)
    rows = [row(1, 1, 1, 2.0), row(2, 3, 1, 2.0), row(2, 2, 1, 2.0), row(3, 2, 1, 9.0), row(3, 1, 4, 8.0),
            row(4, 1, 3, 1.0), row(4, 1, 2, 5.0), row(4, 1, 2, 4.0), row(5, 1, None, 4.0), row(5, 2, 1, 4.0)]
    candidates = spark.createDataFrame(rows, "user_id long, product_id long, date timestamp_ntz, received_at timestamp_ntz, "
                                             "amount int, discount double, price double, final_price double, "
                                             "date_key int, user_key long, product_key long")
    best = facts.earliest_per_source_key(candidates)
    got = {r.user_id: (r.received_at.day, r.amount, r.final_price, r.user_key) for r in best.collect()}
    assert got == {1: (1, 1, 2.0, 10), 2: (2, 1, 2.0, 20), 3: (1, 4, 8.0, 30), 4: (1, 2, 4.0, 40), 5: (1, None, 4.0, 50)}
    whole = best.where(F.col("user_id") > 0)._jdf.queryExecution().executedPlan().toString()
    assert whole.count("HashAggregate") > whole.count("SortAggregate")


def test_rows_of_a_key_are_compared_where_facts_are_numbered(spark):
    rows = [(1, 5, T1, D(2024, 3, d), 1, 0.0, 2.0, 2.0, 20240101, 10, 7) for d in (2, 1, 1)]
    best = facts.earliest_per_source_key(spark.createDataFrame(
        rows, "user_id long, product_id long, date timestamp_ntz, received_at timestamp_ntz, amount int, discount double, "
              "price double, final_price double, date_key int, user_key long, product_key long"))
    assert [(r.received_at.day, r.copies) for r in best.collect()] == [(1, 3)]
    moved = best.where("copies > 0")._jdf.queryExecution().executedPlan().toString().count("Exchange ")
    assert moved == 1  # each order, once
