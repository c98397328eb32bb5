"""Laws and edge cases of the loads, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starhouse import schemas
from starhouse.operators import dimensions as dims
from starhouse.operators import facts
from starhouse.operators.calendar import build_dim_date
from starhouse.operators.keys import assign_surrogate_keys
from starhouse.plans import audits
from starhouse.session import scratch_path

T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def products(spark, rows):
    return spark.createDataFrame(rows, schemas.PRODUCT_SNAPSHOTS)


def test_price_a_b_a_gives_three_versions(spark):
    dim = spark.createDataFrame([], schemas.DIM_PRODUCT)
    for t, price in ((T1, 10.0), (T2, 12.0), (T3, 10.0)):
        dim = dims.apply_product_export(dim, products(spark, [(t, 7, "Oak tray", price)]), t).table
    rows = sorted(dim.collect(), key=lambda r: r.product_key)
    assert [(r.product_key, r.current_price, r.is_current) for r in rows] == [
        (1, 10.0, False), (2, 12.0, False), (3, 10.0, True)]
    assert rows[0].valid_to == rows[1].valid_from and rows[1].valid_to == rows[2].valid_from


def test_reapplying_an_export_changes_nothing(spark):
    # Odd rows: a copy, a draft without id, an over-long name, a trailing space.
    export = products(spark, [(T1, 1, "Mug", 5.5), (T1, 1, "Mug", 5.5), (T1, None, "Draft", 1.0),
                              (T1, 2, "x" * 256, 3.0), (T1, 3, "Pan ", 9.0)])
    first = dims.apply_product_export(spark.createDataFrame([], schemas.DIM_PRODUCT), export, T1)
    assert first.counts["versions_opened"] == 2 and first.rejected.count() == 2
    again = dims.apply_product_export(first.table, export, T2)
    assert again.counts["versions_opened"] == 0 and again.counts["versions_closed"] == 0
    assert sorted(map(tuple, again.table.collect())) == sorted(map(tuple, first.table.collect()))


def test_two_current_rows_are_both_closed(spark):
    prior = spark.createDataFrame([(1, 5, "Cup", 3.0, T1, None, True),
                                   (2, 5, "Cup", 3.5, T1, None, True),
                                   (3, 6, "Bowl", 4.0, T1, T2, False)], schemas.DIM_PRODUCT)
    out = dims.apply_product_export(prior, products(spark, [(T3, 5, "Cup", 3.0),
                                                            (T3, 6, "Bowl", 4.0)]), T3)
    rows = {r.product_key: r for r in out.table.collect()}
    assert not rows[1].is_current and not rows[2].is_current and rows[1].valid_to == T3
    assert rows[4].product_id == 5 and rows[4].is_current
    assert rows[5].product_id == 6 and rows[5].is_current


def test_keyed_update(spark):
    target = spark.createDataFrame([(1, 5, "Cup", 3.0, T1, T2, False),
                                    (2, 5, "Cup", 3.5, T2, None, True)], schemas.DIM_PRODUCT)
    updates = spark.createDataFrame([(1, None, False), (2, T3, False), (99, T3, False)],
                                    "product_key bigint, valid_to timestamp_ntz, is_current boolean")
    out = dims.keyed_update(target, updates, "product_key")
    rows = {r.product_key: r for r in out.table.collect()}
    assert rows[1].valid_to is None and rows[2].valid_to == T3 and len(rows) == 2
    assert out.counts["rows_updated"] == 2
    twice = updates.unionByName(updates.limit(1))
    with pytest.raises(dims.DuplicateKeyError):
        dims.keyed_update(target, twice, "product_key")


def test_surrogate_keys_equal_row_number_under_skew(spark):
    # A third of the rows share the leading order column.
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")).alias("a"),
        F.col("id").alias("b")).repartition(7)
    keyed = assign_surrogate_keys(df, "k", order_by=["a", "b"], after=100, num_partitions=5)
    expected = df.select(
        (F.row_number().over(Window.orderBy("a", "b")) + 100).alias("k"), "a", "b")
    assert sorted(map(tuple, keyed.collect())) == sorted(map(tuple, expected.collect()))
    unordered = assign_surrogate_keys(df, "k")
    assert sorted(r.k for r in unordered.collect()) == list(range(1, 3001))


def _orders(spark, rows):
    return spark.createDataFrame(rows, schemas.SHOP_ORDERS)


def test_only_orders_of_days_with_facts_are_compared_with_facts(spark):
    cal = build_dim_date(spark)
    users = spark.createDataFrame([(1, 10, "Ada", "555-010-0001", dt.date(1990, 5, 17))], schemas.DIM_USER)
    keys = spark.createDataFrame([(100, 1)], "product_id long, product_key long")
    landed = _orders(spark, [(10, 100, 1, 0.0, 20.0, 20.0, at, at) for at in (T1, T2)] + [(11, 100, 1, 0.0, 20.0, 20.0, T1, T1)])
    facts_of_t1 = spark.createDataFrame([(1, 20240101, 1, 1, 1, 20.0, 0.0, 20.0)], schemas.FACT_SALES)
    triple = {c: c for c in facts.TRIPLE}

    def classified(loaded):
        rows = facts.classify_new_orders(landed, cal, users, keys, loaded, triple)
        return sorted((r.date, r.outcome) for r in rows.collect()), rows._jdf.queryExecution().optimizedPlan().toString()

    assert classified(facts_of_t1)[0] == [(T1, "pending"), (T2, "candidate")]
    rows, plan = classified(spark.createDataFrame([], schemas.FACT_SALES))
    assert rows == [(T1, "candidate"), (T1, "pending"), (T2, "candidate")] and "LeftAnti" not in plan


def test_fact_load_error_mode_and_rerun(spark):
    cal = build_dim_date(spark)
    users = spark.createDataFrame([(1, 10, "Ada", "555-010-0001", dt.date(1990, 5, 17))],
                                  schemas.DIM_USER)
    dim_p = spark.createDataFrame([(1, 100, "Kettle", 20.0, T1, None, True)], schemas.DIM_PRODUCT)
    at = dt.datetime(2024, 2, 29, 9)
    ok = _orders(spark, [(10, 100, 2, 10.0, 20.0, 36.0, at, at),
                         (10, 100, 1, 0.0, 20.0, 20.0, at.replace(hour=11), at),
                         (11, 100, 1, 0.0, 20.0, 20.0, at, at),
                         (10, 100, 1, 0.0, 20.0, 20.0, dt.datetime(2019, 12, 31, 23), at)])
    empty = spark.createDataFrame([], schemas.FACT_SALES)
    load = facts.load_fact_sales(ok, cal, users, dim_p, empty)
    # Same triple twice in one run: both load; the unknown user waits; 2019 drops.
    assert load.counts == {"candidates": 2, "pending": 1, "quarantined": 0, "added": 2,
                           "max_key": 2}
    again = facts.load_fact_sales(ok, cal, users, dim_p, load.facts)
    assert again.counts["added"] == 0
    bad = _orders(spark, [(10, 999, 1, None, 5.0, 5.0, at, at)])
    with pytest.raises(facts.InvalidFactsError):
        facts.load_fact_sales(bad, cal, users, dim_p, empty, on_invalid="error")
    q = facts.load_fact_sales(bad, cal, users, dim_p, empty, on_invalid="quarantine")
    assert [r.reason for r in q.quarantined.collect()] == ["no_product,null_discount"]


def test_source_key_load_keeps_earliest_landing(spark):
    cal = build_dim_date(spark)
    users = spark.createDataFrame([(1, 10, "Ada", "555-010-0001", dt.date(1990, 5, 17))],
                                  schemas.DIM_USER)
    dim_p = spark.createDataFrame([(1, 100, "Kettle", 20.0, T1, None, True),
                                   (2, 100, "Kettle", 21.0, T1, None, True)], schemas.DIM_PRODUCT)
    at = dt.datetime(2024, 2, 29, 9)
    rows = _orders(spark, [(10, 100, 2, 0.0, 20.0, 40.0, at, at.replace(minute=5)),
                           (10, 100, 3, 0.0, 20.0, 60.0, at, at.replace(minute=1)),
                           (10, 100, 3, 0.0, 20.0, 60.0, at, at.replace(minute=1))])
    load = facts.load_fact_sales_source_key(rows, cal, users, dim_p,
                                            spark.createDataFrame([], schemas.FACT_SALES_SOURCE_KEY))
    got = load.added.collect()
    assert len(got) == 1 and got[0].amount == 3 and got[0].product_key == 2


def test_month_partitions_overwrite_only_written_months(spark):
    f = spark.createDataFrame([(1, 20240105, 1, 1, 1, 1, T1, 1, 1.0, 0.0, 1.0),
                               (2, 20240205, 1, 1, 1, 1, T2, 1, 1.0, 0.0, 1.0)],
                              schemas.FACT_SALES_SOURCE_KEY)
    path = scratch_path(spark, "months")
    audits.write_partitioned_by_month(f, path)
    audits.write_partitioned_by_month(f.where("sale_key = 2").withColumn("amount", F.lit(9)), path)
    back = {r.sale_key: (r.amount, r.month) for r in spark.read.parquet(path).collect()}
    assert back == {1: (1, 202401), 2: (9, 202402)}


def test_fact_orphans_finds_planted_fact(spark):
    from starhouse.operators import checks
    cal = build_dim_date(spark)
    users = spark.createDataFrame([(1, 10, "Ada", "555-010-0001", dt.date(1990, 5, 17))],
                                  schemas.DIM_USER)
    dim_p = spark.createDataFrame([(1, 100, "Kettle", 20.0, T1, None, True)], schemas.DIM_PRODUCT)
    # Fact 2 is planted: its product key and user key exist nowhere; fact 3 has a NULL day.
    f = spark.createDataFrame([(1, 20240229, 1, 1, 1, 1.0, 0.0, 1.0),
                               (2, 20240229, 7, 9, 1, 1.0, 0.0, 1.0),
                               (3, None, 1, 1, 1, 1.0, 0.0, 1.0)], schemas.FACT_SALES)
    got = sorted(map(tuple, checks.fact_orphans(f, cal, dim_p, users).collect()))
    assert got == [(2, "product"), (2, "user"), (3, "date")]
