"""The audits of the scheduled loads agree with each other and with the replay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starhouse import sources
from starhouse.operators.orders import valid_orders
from starhouse.sources.store import WarehouseStore
from starhouse.plans import audits, warehouse


def test_audits_reconcile_with_the_replay(spark, odd):
    state = warehouse.replay_refreshes(spark, odd)
    facts = state.fact_sales
    source = valid_orders(sources.read_shop_orders(spark, odd))
    rec = audits.source_vs_warehouse_reconciliation(spark, odd, state)
    totals = rec.agg(F.sum("source_orders"), F.sum("fact_rows")).first()
    assert totals[0] == source.count() and totals[1] == facts.count()
    dbl = audits.double_counted_revenue_audit(spark, odd, state)
    assert dbl.where((F.col("fact_rows") == F.col("source_orders"))
                     & (F.col("fact_revenue") == F.col("source_revenue"))).count() == 0
    lost = audits.lost_orders_audit(spark, odd, state)
    assert lost.where(F.col("fact_rows") >= F.col("source_orders")).count() == 0
    assert lost.count() > 0 and dbl.count() > 0
    # One more catch-up run adds nothing.
    log = warehouse.refresh(state, sources.read_user_snapshots(spark, odd),
                            sources.read_product_snapshots(spark, odd),
                            sources.read_shop_orders(spark, odd), dt.datetime(2025, 7, 1))
    assert log.counts["orders_added"] == 0 and log.counts["users_added"] == 0
    assert log.counts["versions_opened"] == 0


def test_lost_orders_need_one_shuffle_of_the_source(spark, small, capsys):
    """Copies are dropped where orders are counted and compared with facts."""
    store = WarehouseStore(spark)
    state = warehouse.WarehouseState(store, *(store.empty(t) for t in ("dim_date", "dim_user", "dim_product", "fact_sales")))
    lost = audits.lost_orders_audit(spark, small, state)
    lost.explain()
    plan = capsys.readouterr().out
    source = plan[:plan.index("shop_orders")].rpartition("SortMergeJoin")[2]
    assert source.count("Exchange hashpartitioning") == 1
    assert lost.agg({"source_orders": "sum"}).first()[0] == audits._source_orders(spark, small).count()


def test_double_counting_joins_products_to_totals(spark, small):
    store = WarehouseStore(spark)
    products = spark.createDataFrame([(k, 7, "Mug", 5.0, None, None, k == 2) for k in (1, 2)], store.schema("dim_product"))
    sold = spark.createDataFrame([(n, 20240101, key, 1, 1, 5.0, 0.0, 5.25) for n, key in enumerate((1, 1, 2, 9))],
                                 store.schema("fact_sales"))
    state = warehouse.WarehouseState(store, store.empty("dim_date"), store.empty("dim_user"), products, sold)
    audit = audits.double_counted_revenue_audit(spark, small, state)
    assert "Aggregate [product_key" in audit._jdf.queryExecution().optimizedPlan().toString()
    counted = {r.product_id: (r.fact_rows, r.fact_revenue) for r in audit.where("fact_rows > 0").collect()}
    assert counted == {7: (3, 15.75), None: (1, 5.25)}
