"""Seeded generation: repeatable at any partitioning and valid against the constraints."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starhouse import schemas
from starhouse.functions.money import line_total
from starhouse.operators import checks, generate


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_generated_tables_are_repeatable_and_valid(spark):
    users = generate.generate_users(spark, 300, seed=5)
    products = generate.generate_products(spark, 40, seed=5)
    orders = generate.generate_orders(spark, 500, users, products, seed=5)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = generate.generate_orders(spark, 500, users.repartition(7),
                                         products.repartition(2), seed=5)
        assert _rows(again) == _rows(orders)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    required = {"users": (users, ["id", "name", "phone", "date_of_birth"]),
                "products": (products, ["id", "name", "price"]),
                "orders": (orders, ["user_id", "product_id", "amount", "discount", "price",
                                    "final_price", "date"])}
    nulls = checks.check_not_null({k: v[0] for k, v in required.items()},
                                  {k: v[1] for k, v in required.items()})
    assert all(r.null_rows == 0 for r in nulls.collect())
    assert checks.check_unique(orders, ["user_id", "product_id", "date"]).count() == 0
    assert checks.check_foreign_key(orders, users, "user_id", "id").count() == 0
    assert checks.check_foreign_key(orders, products, "product_id", "id").count() == 0
    assert checks.check_max_length(users, "u", {"name": 255, "phone": 20}, F.col("id")).count() == 0
    o = orders.agg(F.min("amount"), F.max("amount"), F.min("discount"), F.max("discount"),
                   F.min("price"), F.max("price")).first()
    assert 1 <= o[0] <= o[1] <= 5 and 0 <= o[2] <= o[3] <= 20 and 10 <= o[4] <= o[5] <= 1000
    assert orders.where(F.minute("date") != 0).count() == 0
    assert 0 < orders.count() <= 500


def test_product_ids_continue_after_existing(spark):
    existing = spark.createDataFrame([(3,), (17,)], "id bigint")
    ids = [r.id for r in generate.generate_products(spark, 3, existing=existing).collect()]
    assert sorted(ids) == [18, 19, 20]


def test_foreign_keys_come_from_parent_with_gaps(spark):
    parent = spark.createDataFrame([(2,), (40,), (41,), (900,)], "id bigint")
    rows = spark.range(200).withColumnRenamed("id", "rid")
    drawn = generate.sample_foreign_keys(rows, "rid", parent, "id", "fk")
    assert {r.fk for r in drawn.collect()} <= {2, 40, 41, 900} and drawn.count() == 200
    with pytest.raises(generate.EmptyParentError):
        generate.sample_foreign_keys(rows, "rid", parent.limit(0), "id", "fk")


def test_line_total_rounds_half_up(spark):
    df = spark.createDataFrame([(5.35, 1, 50.0), (20.0, 2, 10.0), (5.5, 1, None)],
                               "price double, amount int, discount double")
    got = [float(r.t) for r in df.select(line_total("price", "amount", "discount")
                                         .alias("t")).collect()]
    assert got == [2.68, 36.0, 5.5]
    assert schemas.SHOP_ORDERS["discount"].nullable
