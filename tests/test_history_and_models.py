"""Type 2 users, facts by order-time version, forecasts, segments, and joins that split hot keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starhouse import schemas
from starhouse.functions.text import catalogue_name
from starhouse.operators import checks, dimensions, facts
from starhouse.operators.calendar import build_dim_date
from starhouse.plans import history, reports, warehouse
from starhouse.session import stage

D = dt.datetime
T = [D(2024, 4, 1), D(2024, 7, 1), D(2024, 10, 1)]


def test_user_history_keeps_changed_vanished_and_returning_users(spark):
    born = D(1990, 1, 2, 13)
    exports = spark.createDataFrame([
        (T[0], 1, "Ada", "1", born), (T[0], 1, "Ada", "1", born), (T[0], 2, "Bo", "2", born),
        (T[0], 3, "Cy", "3", born), (T[1], 1, "Ada ", "1", born), (T[1], 3, None, "3", born),
        (T[2], 1, "Ada ", "1", D(1990, 1, 2)), (T[2], 2, "Bo", "2", born), (T[2], 3, "Cy", "4", born)],
        schemas.USER_SNAPSHOTS)
    result = dimensions.rebuild_user_history(exports)
    got = sorted((r.user_id, r.name, r.phone, r.valid_from, r.valid_to, r.is_current) for r in result.table.collect())
    assert got == [(1, "Ada", "1", T[0], T[1], False), (1, "Ada ", "1", T[1], None, True),
                   (2, "Bo", "2", T[0], None, True), (3, "Cy", "3", T[0], T[2], False), (3, "Cy", "4", T[2], None, True)]
    assert [(r.id, r.reason) for r in result.rejected.collect()] == [(3, "null_name")]
    assert sorted(map(tuple, result.added.collect())) == [(T[0], 3, 0), (T[1], 1, 1), (T[2], 1, 1)]


def test_user_history_of_all_exports_has_one_current_version(spark, odd):
    table = warehouse.dim_user_history(spark, odd)
    per_user = table.groupBy("user_id").agg(F.count_if("is_current").alias("n"))
    assert per_user.where("n != 1").isEmpty()
    assert checks.scd2_integrity(table, "user_key", "user_id").isEmpty()


def test_a_price_change_adds_no_fact_for_an_earlier_order(spark):
    users = spark.createDataFrame([(1, 7, "Ada", "1", dt.date(1990, 1, 1))], schemas.DIM_USER)
    dim = spark.createDataFrame([(1, 10, "Mug", 5.0, T[0], None, True), (2, 20, "Cup", 5.0, T[1], None, True)],
                                schemas.DIM_PRODUCT)
    orders = spark.createDataFrame([
        (7, p, 1, 0.0, 5.0, 5.0, at, at) for p, at in ((10, D(2024, 5, 1)), (20, D(2024, 5, 1)), (10, D(2024, 8, 1)), (30, T[0]))],
        schemas.SHOP_ORDERS)
    empty = spark.createDataFrame([], schemas.FACT_SALES_SOURCE_KEY)
    calendar = build_dim_date(spark)
    first = facts.load_fact_sales_source_key(orders, calendar, users, dim, empty, by_order_time=True)
    assert {(r.product_id, r.order_ts.month): r.product_key for r in first.added.collect()} == {
        (10, 5): 1, (20, 5): 2, (10, 8): 1}
    assert [r.reason for r in first.quarantined.collect()] == ["no_product"]
    export = spark.createDataFrame([(T[2], 10, "Mug", 6.0)], schemas.PRODUCT_SNAPSHOTS)
    changed = dimensions.apply_product_export(dim, export, T[2]).table
    again = facts.load_fact_sales_source_key(orders, calendar, users, changed, first.facts, by_order_time=True)
    assert again.counts["added"] == 0 and again.counts["candidates"] == 0
    new = facts.load_fact_sales_source_key(orders, calendar, users, changed, empty, by_order_time=True)
    assert {(r.product_id, r.order_ts.month): r.product_key for r in new.added.collect()} == {
        (10, 5): 1, (20, 5): 2, (10, 8): 1}


@pytest.fixture()
def shop(spark, tmp_path):
    """A folder with one product sold on Mondays: 4 units ten weeks ago, 2 in the last week."""
    last = D(2024, 9, 30, 12)
    orders = [(1, 10, n, 0.0, 5.0, 5.0 * n, at, at) for n, at in ((4, last - dt.timedelta(weeks=10)), (2, last))]
    products = [(T[1], 99, "Old", 1.0), (D(2025, 6, 1), 10, "Mug", 5.0), (D(2025, 6, 1), 11, "New", 5.0)]
    spark.createDataFrame(orders, schemas.SHOP_ORDERS).write.parquet(f"{tmp_path}/shop_orders.parquet")
    spark.createDataFrame(products, schemas.PRODUCT_SNAPSHOTS).write.parquet(f"{tmp_path}/product_snapshots.parquet")
    return str(tmp_path)


def test_names_use_single_letter_case_mappings(spark):
    names = spark.createDataFrame([("aİb",), ("ᾳΣ",), ("ßA",), ("red MUG",)], "name string")
    assert [r[0] for r in names.select(catalogue_name(F.col("name"))).collect()] == ["Aib", "ᾼσ", "ßa", "Red mug"]


def test_null_keys_are_no_orphans_and_long_drafts_count_once(spark):
    child, parent = (spark.createDataFrame(rows, "k long") for rows in ([(1,), (2,), (None,)], [(1,), (None,)]))
    assert [tuple(r) for r in checks.check_foreign_key(child, parent, "k", "k").collect()] == [(2, 1)]
    drafts = spark.createDataFrame([(None, "x" * 5), (None, "x" * 7), (1, "x")], "id long, name string")
    found = checks.check_max_length(drafts, "t", {"name": 4}, F.col("id")).collect()
    assert [(r.column_name, r.row_id, r.length) for r in found] == [("name", None, 7)]


@pytest.fixture()
def hot_keys(spark):
    """Settings under which a small hot partition counts as skewed."""
    values = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2", "spark.sql.files.maxPartitionBytes": "64k"}
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_fact_load_splits_hot_products(spark, medium, hot_keys):
    orders, calendar, users, dim = warehouse._fact_inputs(spark, medium)
    versions = stage(facts.latest_current_version(dim))
    result = facts.classify_orders(orders.repartition(16), calendar, users, versions)
    result.collect()
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.customer_age_band_revenue, history.price_vs_list_price_drift])
def test_joins_split_hot_users_and_products(spark, medium, hot_keys, job):
    result = job(spark, medium)
    result.collect()
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
