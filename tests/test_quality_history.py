"""Checks, text forms and export history equal their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starhouse.functions import text as ft
from starhouse.operators import checks
from starhouse.plans import history as h
from starhouse.plans import quality as q
from tests.oracle import assert_matches

CASES = [
    (q.check_not_null, q.CHECK_NOT_NULL_SQL),
    (q.check_order_key_unique, q.CHECK_ORDER_KEY_UNIQUE_SQL),
    (q.check_foreign_key, q.CHECK_FOREIGN_KEY_SQL),
    (q.check_max_length, q.CHECK_MAX_LENGTH_SQL),
    (q.normalize_phones, q.NORMALIZE_PHONES_SQL),
    (q.format_product_names, q.FORMAT_PRODUCT_NAMES_SQL),
    (q.scd2_integrity_report, q.SCD2_INTEGRITY_REPORT_SQL),
    (h.user_snapshot_diff, h.USER_SNAPSHOT_DIFF_SQL),
    (h.product_snapshot_diff, h.PRODUCT_SNAPSHOT_DIFF_SQL),
    (h.product_price_history, h.PRODUCT_PRICE_HISTORY_SQL),
    (h.price_vs_list_price_drift, h.PRICE_VS_LIST_PRICE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    source_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, source_dir), source_dir, sql)


def test_strict_not_null_raises(spark):
    df = spark.createDataFrame([(1, None), (2, "a")], "id bigint, name string")
    with pytest.raises(checks.IntegrityError):
        checks.check_not_null({"t": df}, {"t": ["id", "name"]}, strict=True)


def test_max_length_counts_characters(spark):
    # Made-up phones: 20 and 21 characters, one with a multi-byte character.
    df = spark.createDataFrame([(1, "555-010-0001 x12345é"), (2, "555-010-0001 x123456é")],
                               "id bigint, phone string")
    out = checks.check_max_length(df, "t", {"phone": 20}, F.col("id")).collect()
    assert [(r.row_id, r.length) for r in out] == [(2, 21)]


def test_apply_defaults_only_fills_missing_column(spark):
    with_col = spark.createDataFrame([(1, None), (2, 5.0)], "id bigint, discount double")
    kept = checks.apply_defaults(with_col, {"discount": 0.0})
    assert [r.discount for r in kept.orderBy("id").collect()] == [None, 5.0]
    without = spark.createDataFrame([(1,)], "id bigint")
    filled = checks.apply_defaults(without, {"discount": 0.0})
    assert filled.collect()[0].discount == 0.0


def test_catalogue_name_is_one_to_one_and_idempotent(spark):
    df = spark.createDataFrame([("ßIG mug",), (" oak TRAY",), ("İSTANBUL",), ("x" * 300,)],
                               "name string")
    once = df.select(ft.catalogue_name(F.col("name")).alias("n"))
    twice = once.select(ft.catalogue_name(F.col("n")).alias("n"))
    a = [r.n for r in once.collect()]
    assert a[0] == "ßig mug" and a[1] == " oak tray" and len(a[3]) == 255
    assert a[2][0] == "İ" and len(a[2]) == len("İSTANBUL")
    assert a == [r.n for r in twice.collect()]


def test_phone_forms(spark):
    # Made-up phone numbers in the forms the user table holds.
    df = spark.createDataFrame([("555-010-0001",), ("+1 555-010-0001",), ("(555) 010-0001",),
                                ("555-010-0001 ext 12",), (None,)], "phone string")
    out = df.select(ft.normalize_phone(F.col("phone")).alias("n")).collect()
    assert [r.n for r in out] == ["555-010-0001"] * 3 + [None, None]
