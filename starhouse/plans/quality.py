"""Data-quality jobs over the source folder: constraints, lengths, text forms."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import schemas, sources
from starhouse.functions import dates as fd
from starhouse.functions import text as ft
from starhouse.operators import checks
from starhouse.plans.warehouse import LATEST_EXPORT


def _tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: sources.read_table(spark, source_dir, name) for name in schemas.REQUIRED}


def check_not_null(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """NULL counts of every column the sources declare NOT NULL (strict mode raises)."""
    return checks.check_not_null(_tables(spark, source_dir), schemas.REQUIRED, strict=strict)


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) "
    f"AS null_rows FROM {t}" for t, cols in schemas.REQUIRED.items() for c in cols)


def check_order_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order keys (user, product, order time) on more than one row: copies or conflicts."""
    orders = sources.read_shop_orders(spark, source_dir)
    return checks.check_unique(orders, ["user_id", "product_id", "date"], ignore=["received_at"])


CHECK_ORDER_KEY_UNIQUE_SQL = """
SELECT user_id, product_id, date, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM (SELECT user_id, product_id, date, amount, discount, price, final_price, count(*) AS n
      FROM shop_orders GROUP BY user_id, product_id, date, amount, discount, price, final_price) g
GROUP BY user_id, product_id, date HAVING sum(n) > 1
"""


def check_foreign_key(spark: SparkSession, source_dir: str,
                      export: _dt.datetime = LATEST_EXPORT) -> DataFrame:
    """Users and products referenced by orders but missing from the given export."""
    orders = sources.read_shop_orders(spark, source_dir)
    at = fd.ts_literal(export)
    users = sources.read_user_snapshots(spark, source_dir).where(F.col("snapshot_at") == at)
    products = sources.read_product_snapshots(spark, source_dir).where(F.col("snapshot_at") == at)
    u = checks.check_foreign_key(orders, users, "user_id", "id")
    p = checks.check_foreign_key(orders, products, "product_id", "id")
    return (u.select(F.lit("user").alias("kind"), "id", "order_rows")
            .unionByName(p.select(F.lit("product").alias("kind"), "id", "order_rows")))


CHECK_FOREIGN_KEY_SQL = """
SELECT 'user' AS kind, user_id AS id, count(*) AS order_rows FROM shop_orders
WHERE user_id NOT IN (SELECT id FROM user_snapshots
                      WHERE snapshot_at = TIMESTAMP '2025-01-01 00:00:00' AND id IS NOT NULL)
GROUP BY user_id
UNION ALL
SELECT 'product', product_id, count(*) FROM shop_orders
WHERE product_id NOT IN (SELECT id FROM product_snapshots
                         WHERE snapshot_at = TIMESTAMP '2025-01-01 00:00:00' AND id IS NOT NULL)
GROUP BY product_id
"""


def check_max_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values longer than their declared lengths (characters, not bytes)."""
    users = sources.read_user_snapshots(spark, source_dir)
    products = sources.read_product_snapshots(spark, source_dir)
    dim = sources.read_prior_dim_product(spark, source_dir)
    parts = [
        checks.check_max_length(users, "user_snapshots",
                                {"name": schemas.NAME_MAX, "phone": schemas.SOURCE_PHONE_MAX},
                                F.col("id"), F.col("snapshot_at")),
        checks.check_max_length(products, "product_snapshots", {"name": schemas.NAME_MAX},
                                F.col("id"), F.col("snapshot_at")),
        checks.check_max_length(dim, "prior_dim_product", {"product_name": schemas.NAME_MAX},
                                F.col("product_key")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


CHECK_MAX_LENGTH_SQL = """
SELECT table_name, column_name, row_id, snapshot_at, max(length) AS length FROM (
  SELECT 'user_snapshots' AS table_name, 'name' AS column_name, id AS row_id, snapshot_at,
         CAST(length(name) AS INTEGER) AS length FROM user_snapshots WHERE length(name) > 255
  UNION ALL
  SELECT 'user_snapshots', 'phone', id, snapshot_at, CAST(length(phone) AS INTEGER)
  FROM user_snapshots WHERE length(phone) > 20
  UNION ALL
  SELECT 'product_snapshots', 'name', id, snapshot_at, CAST(length(name) AS INTEGER)
  FROM product_snapshots WHERE length(name) > 255
  UNION ALL
  SELECT 'prior_dim_product', 'product_name', product_key, CAST(NULL AS TIMESTAMP),
         CAST(length(product_name) AS INTEGER)
  FROM prior_dim_product WHERE length(product_name) > 255) t
GROUP BY table_name, column_name, row_id, snapshot_at
"""


def normalize_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user phone in ###-###-#### form where it has ten digits, with a status."""
    users = sources.read_user_snapshots(spark, source_dir)
    norm = ft.normalize_phone(F.col("phone"))
    return (users.select("snapshot_at", "id", "phone", norm.alias("normalized_phone"))
            .withColumn("status", ft.phone_status(F.col("phone"), F.col("normalized_phone"))))


NORMALIZE_PHONES_SQL = """
WITH d AS (SELECT snapshot_at, id, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
           FROM user_snapshots),
n AS (SELECT *, CASE WHEN starts_with(phone, '+1') AND length(digits) = 11
                     THEN substr(digits, 2) ELSE digits END AS nat FROM d),
f AS (SELECT snapshot_at, id, phone,
             CASE WHEN length(nat) = 10
                  THEN substr(nat, 1, 3) || '-' || substr(nat, 4, 3) || '-' || substr(nat, 7, 4)
             END AS normalized_phone FROM n)
SELECT *, CASE WHEN normalized_phone IS NULL THEN 'invalid'
               WHEN phone = normalized_phone THEN 'ok' ELSE 'fixed' END AS status
FROM f
"""


def format_product_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names in catalogue style: first character upper, the rest lower, 255 max."""
    products = sources.read_product_snapshots(spark, source_dir)
    return products.select("snapshot_at", "id", "name",
                           ft.catalogue_name(F.col("name")).alias("formatted_name"))


FORMAT_PRODUCT_NAMES_SQL = """
SELECT snapshot_at, id, name,
       substr(upper(substr(name, 1, 1)) || lower(substr(name, 2)), 1, 255) AS formatted_name
FROM product_snapshots
"""


def scd2_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products of the prior dimension whose version history breaks the type 2 rules."""
    return checks.scd2_integrity(sources.read_prior_dim_product(spark, source_dir))


SCD2_INTEGRITY_REPORT_SQL = """
WITH o AS (
  SELECT *, lag(valid_to) OVER w AS prev_to, lag(product_key) OVER w AS prev_key
  FROM prior_dim_product WINDOW w AS (PARTITION BY product_id ORDER BY valid_from, product_key)),
p AS (
  SELECT product_id,
         count(*) FILTER (WHERE is_current) AS cur,
         count(*) FILTER (WHERE prev_key IS NOT NULL AND prev_to IS NOT NULL
                          AND prev_to < valid_from) AS gap,
         count(*) FILTER (WHERE prev_key IS NOT NULL AND (prev_to IS NULL
                          OR prev_to > valid_from)) AS overlap,
         count(*) FILTER (WHERE (is_current AND valid_to IS NOT NULL)
                          OR (NOT is_current AND valid_to IS NULL)) AS flag_mismatch,
         count(*) FILTER (WHERE valid_to IS NOT NULL AND valid_to <= valid_from) AS bad_interval
  FROM o GROUP BY product_id)
SELECT product_id, 'no_current' AS issue, CAST(0 AS BIGINT) AS n FROM p WHERE cur = 0
UNION ALL SELECT product_id, 'many_current', cur FROM p WHERE cur > 1
UNION ALL SELECT product_id, 'gap', gap FROM p WHERE gap > 0
UNION ALL SELECT product_id, 'overlap', overlap FROM p WHERE overlap > 0
UNION ALL SELECT product_id, 'flag_mismatch', flag_mismatch FROM p WHERE flag_mismatch > 0
UNION ALL SELECT product_id, 'bad_interval', bad_interval FROM p WHERE bad_interval > 0
"""
