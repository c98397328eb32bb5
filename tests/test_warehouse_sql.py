"""Warehouse loads equal their SQL statements, which are written without loops."""

from __future__ import annotations

import pytest

from starhouse.plans import audits as a
from starhouse.plans import landing as la
from starhouse.plans import warehouse as w
from tests.oracle import assert_matches

CASES = [
    (w.load_dim_user, w.LOAD_DIM_USER_SQL),
    (w.load_dim_product_scd2, w.LOAD_DIM_PRODUCT_SCD2_SQL),
    (w.replay_dim_product_history, w.REPLAY_DIM_PRODUCT_HISTORY_SQL),
    (w.pending_orders_unknown_user, w.PENDING_ORDERS_UNKNOWN_USER_SQL),
    (w.quarantine_invalid_facts, w.QUARANTINE_INVALID_FACTS_SQL),
    (w.load_fact_sales_source_key, w.LOAD_FACT_SALES_SOURCE_KEY_SQL),
    (a.quarterly_units_and_revenue, a.QUARTERLY_UNITS_AND_REVENUE_SQL),
    (a.deleted_source_rows, a.DELETED_SOURCE_ROWS_SQL),
    (a.user_changes_not_propagated, a.USER_CHANGES_NOT_PROPAGATED_SQL),
    (a.revenue_by_order_time_version, a.REVENUE_BY_ORDER_TIME_VERSION_SQL),
    (a.change_preview, a.CHANGE_PREVIEW_SQL),
    (a.json_to_rows, a.JSON_TO_ROWS_SQL),
    (a.calendar_for_order_span, a.CALENDAR_FOR_ORDER_SPAN_SQL),
    (a.write_fact_sales_partitioned, a.WRITE_FACT_SALES_PARTITIONED_SQL),
    (la.ingest_order_landing, la.INGEST_ORDER_LANDING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    source_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, source_dir), source_dir, sql)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_one_pass_rebuilds_equal_sequential_loads(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    cols_u = ["user_key", "user_id", "name", "phone", "date_of_birth"]
    seq_u = w.load_dim_user(spark, source_dir)
    one_u = w.dim_user_from_sources(spark, source_dir)
    assert sorted(seq_u.select(*cols_u).collect()) == sorted(one_u.select(*cols_u).collect())
    seq_p = w.replay_dim_product_history(spark, source_dir)
    one_p = w.dim_product_from_sources(spark, source_dir)
    assert sorted(map(tuple, seq_p.collect())) == sorted(map(tuple, one_p.collect()))


def test_incremental_load_equals_one_shot_load(spark, small):
    cols = ["date_key", "product_key", "user_key", "user_id", "product_id", "order_ts",
            "amount", "price", "discount", "final_price"]
    inc = w.load_fact_sales_incremental(spark, small)
    one = w.load_fact_sales_source_key(spark, small)
    assert sorted(inc.select(*cols).collect()) == sorted(one.select(*cols).collect())
    assert inc.select("sale_key").distinct().count() == inc.count()
