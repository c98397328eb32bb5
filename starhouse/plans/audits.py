"""Queries over the loaded warehouse: star-schema reports, audits, reconciliation.

The audits of the scheduled loads take a loaded warehouse, or else replay its
refreshes.  They quantify the known faults of matching facts on the surrogate
triple (revenue counted twice after product changes, orders lost behind an
earlier fact of the same user, product and day) and of loads that never
propagate updates or deletes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starhouse import schemas, sources
from starhouse.functions import dates as fd
from starhouse.functions.money import money_sum, money_sum_exact
from starhouse.operators import checks, dimensions as dims, facts
from starhouse.operators.calendar import calendar_for_span
from starhouse.operators.orders import ORDER_VALUES, day_in_range, valid_orders
from starhouse.plans import warehouse as wh
from starhouse.sources.store import WarehouseStore


def quarterly_units_and_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts, units and revenue per calendar quarter, joining the fact to the calendar."""
    load = wh.fact_load(spark, source_dir, "surrogate")
    dim_date = load.dims[0]
    j = load.facts.join(dim_date.select("date_key", "year", "quarter"),
                        "date_key")
    return (j.groupBy("year", "quarter")
            .agg(F.count(F.lit(1)).alias("facts"), F.sum("amount").cast("long").alias("units"),
                 money_sum("final_price").alias("revenue")))


def fact_orphan_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts whose day, product version or user has no row in the dimensions loaded against."""
    load = wh.fact_load(spark, source_dir, "surrogate")
    dim_date, dim_user, dim_product = load.dims
    return checks.fact_orphans(load.facts, dim_date, dim_product, dim_user)


def _source_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_orders(sources.read_shop_orders(spark, source_dir))


def _facts_with_ids(state: wh.WarehouseState) -> DataFrame:
    """Final facts with product_id and user_id mapped back through the dimensions."""
    prod = state.dim_product.select("product_key", "product_id")
    users = state.dim_user.select("user_key", "user_id")
    return state.fact_sales.join(prod, "product_key", "left").join(users, "user_key", "left")


def double_counted_revenue_audit(spark: SparkSession, source_dir: str,
                                 state: wh.WarehouseState | None = None) -> DataFrame:
    """Products whose facts after the scheduled refreshes disagree with the source orders."""
    state = state or wh.replay_refreshes(spark, source_dir)
    products = state.dim_product.select("product_key", "product_id")
    # Totals per version meet the products, not single facts.
    by_version = state.fact_sales.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("fact_rows"), money_sum_exact("final_price").alias("fact_rev"))
    f = by_version.join(products, "product_key", "left").groupBy("product_id").agg(
        F.sum("fact_rows").alias("fact_rows"), F.sum("fact_rev").cast("decimal(28,2)").alias("fact_rev"))
    s = _source_orders(spark, source_dir).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("source_orders"), money_sum_exact("final_price").alias("src_rev"))
    j = s.join(f, "product_id", "full")
    zero = F.lit(0).cast("decimal(28,2)")
    out = j.select("product_id",
                   F.coalesce("source_orders", F.lit(0).cast("long")).alias("source_orders"),
                   F.coalesce("src_rev", zero).alias("src_rev"),
                   F.coalesce("fact_rows", F.lit(0).cast("long")).alias("fact_rows"),
                   F.coalesce("fact_rev", zero).alias("fact_rev"))
    return (out.where((F.col("fact_rows") != F.col("source_orders"))
                      | (F.col("fact_rev") != F.col("src_rev")))
            .select("product_id", "source_orders",
                    F.col("src_rev").cast("double").alias("source_revenue"), "fact_rows",
                    F.col("fact_rev").cast("double").alias("fact_revenue")))


def lost_orders_audit(spark: SparkSession, source_dir: str,
                      state: wh.WarehouseState | None = None) -> DataFrame:
    """(day, product, user) groups with fewer facts than distinct source orders."""
    state = state or wh.replay_refreshes(spark, source_dir)
    keys = ["date_key", "product_id", "user_id"]
    f = _facts_with_ids(state).groupBy(*keys).agg(F.count(F.lit(1)).alias("fact_rows"))
    orders = sources.read_shop_orders(spark, source_dir).where(day_in_range("date"))
    # Copies share their group, so one shuffle serves to drop them, to count and to compare.
    s = (orders.select(*ORDER_VALUES, fd.date_key("date").alias("date_key")).repartition(*keys).distinct()
         .groupBy(*keys).agg(F.count(F.lit(1)).alias("source_orders")))
    j = s.join(f, keys, "left").withColumn(
        "fact_rows", F.coalesce("fact_rows", F.lit(0).cast("long")))
    return j.where(F.col("fact_rows") < F.col("source_orders")).select(
        *keys, "source_orders", "fact_rows")


def source_vs_warehouse_reconciliation(spark: SparkSession, source_dir: str,
                                       state: wh.WarehouseState | None = None) -> DataFrame:
    """Orders and revenue per day in the source beside the facts of the scheduled loads."""
    state = state or wh.replay_refreshes(spark, source_dir)
    f = state.fact_sales.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("fact_rows"), money_sum_exact("final_price").alias("fact_rev"))
    s = (_source_orders(spark, source_dir).groupBy(fd.date_key("date").alias("date_key"))
         .agg(F.count(F.lit(1)).alias("source_orders"),
              money_sum_exact("final_price").alias("src_rev")))
    zero = F.lit(0).cast("decimal(28,2)")
    return s.join(f, "date_key", "full").select(
        "date_key", F.coalesce("source_orders", F.lit(0).cast("long")).alias("source_orders"),
        F.coalesce("src_rev", zero).cast("double").alias("source_revenue"),
        F.coalesce("fact_rows", F.lit(0).cast("long")).alias("fact_rows"),
        F.coalesce("fact_rev", zero).cast("double").alias("fact_revenue"))


def deleted_source_rows(spark: SparkSession, source_dir: str,
                        export: _dt.datetime = wh.LATEST_EXPORT) -> DataFrame:
    """Dimension members whose business key is gone from the given export."""
    at = fd.ts_literal(export)
    users = sources.read_user_snapshots(spark, source_dir).where(F.col("snapshot_at") == at)
    products = sources.read_product_snapshots(spark, source_dir).where(F.col("snapshot_at") == at)
    dim_user = wh.dim_user_from_sources(spark, source_dir)
    dim_product = wh.dim_product_from_sources(spark, source_dir)
    gone_users = (dim_user.select(F.col("user_id").alias("id")).distinct()
                  .join(users.select("id"), "id", "left_anti"))
    gone_products = (dim_product.where("is_current").select(F.col("product_id").alias("id"))
                     .distinct()
                     .join(products.where(F.col("id").isNotNull()).select("id"), "id", "left_anti"))
    return (gone_users.select(F.lit("user").alias("kind"), "id")
            .unionByName(gone_products.select(F.lit("product").alias("kind"), "id")))


def user_changes_not_propagated(spark: SparkSession, source_dir: str,
                                export: _dt.datetime = wh.LATEST_EXPORT) -> DataFrame:
    """Users whose latest exported values differ from what the user dimension kept."""
    at = fd.ts_literal(export)
    src = (sources.read_user_snapshots(spark, source_dir).where(F.col("snapshot_at") == at)
           .dropDuplicates()
           .select(F.col("id").alias("user_id"), F.col("name").alias("source_name"),
                   F.col("phone").alias("source_phone"),
                   F.to_date("date_of_birth").alias("source_date_of_birth")))
    dim = wh.dim_user_from_sources(spark, source_dir).select(
        "user_id", F.col("name").alias("dim_name"), F.col("phone").alias("dim_phone"),
        F.col("date_of_birth").alias("dim_date_of_birth"))
    j = dim.join(src, "user_id")
    changed = (dims.differs(F.col("dim_name"), F.col("source_name"))
               | dims.differs(F.col("dim_phone"), F.col("source_phone"))
               | dims.differs(F.col("dim_date_of_birth"), F.col("source_date_of_birth")))
    return j.where(changed).select("user_id", "dim_name", "source_name", "dim_phone",
                                   "source_phone", "dim_date_of_birth", "source_date_of_birth")


def revenue_by_order_time_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per product version valid when each order was placed.

    Orders join the versions of their product on the validity interval (an
    equi-join on product_id with a range condition); unmatched orders form
    the row with a NULL product_key.
    """
    dim = wh.dim_product_from_sources(spark, source_dir).select(
        F.col("product_id").alias("_pid"), "product_key", "valid_from", "valid_to")
    o = _source_orders(spark, source_dir).select("product_id", "date", "final_price")
    cond = ((o["product_id"] == dim["_pid"]) & (dim["valid_from"] <= o["date"])
            & (dim["valid_to"].isNull() | (o["date"] < dim["valid_to"])))
    j = o.join(dim, cond, "left")
    return j.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders"),
                                        money_sum("final_price").alias("revenue"))


def change_preview(spark: SparkSession, source_dir: str, n: int = 1,
                   export: _dt.datetime = wh.FIRST_PRODUCT_EXPORT) -> DataFrame:
    """The first product whose current values differ from the first product export."""
    products = sources.read_product_snapshots(spark, source_dir)
    return dims.change_preview(sources.read_prior_dim_product(spark, source_dir),
                               wh.export_at(products, export), n)


def rows_to_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every prior product dimension row as one JSON object text."""
    return dims.rows_to_json(sources.read_prior_dim_product(spark, source_dir), "product_key")


def json_to_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The JSON texts of ``rows_to_json`` decoded back into typed dimension rows."""
    return dims.json_to_rows(rows_to_json(spark, source_dir), schemas.DIM_PRODUCT)


def write_partitioned_by_month(facts: DataFrame, path: str, by_day: bool = False) -> None:
    """Write facts partitioned by month (yyyymm of date_key); only written months change.

    Rebalancing splits a large month over several tasks, and so files.  Facts that come in ranges of
    days (``by_day``), as a load leaves them, are written without moving them.
    """
    months = facts.withColumn("month", (F.col("date_key") / 100).cast("int"))
    ((months if by_day else months.hint("rebalance", "month"))
     .sortWithinPartitions("month", "date_key", "product_key", "user_key")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def write_fact_sales_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source-keyed facts written as month-partitioned Parquet, read back."""
    facts = wh.fact_load(spark, source_dir, "source_key", store_facts=False).added
    path = WarehouseStore(spark).path("fact_sales_by_month")
    write_partitioned_by_month(facts, path, by_day=True)
    schema = StructType([*schemas.FACT_SALES_SOURCE_KEY.fields,
                         StructField("month", IntegerType(), True)])
    return spark.read.schema(schema).parquet(path)


def calendar_for_order_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension for the days the orders actually span, written out."""
    cal = calendar_for_span(sources.read_shop_orders(spark, source_dir))
    return WarehouseStore(spark).write_version("dim_date", cal)


# ----------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect) over the source tables.
# ----------------------------------------------------------------------------

QUARTERLY_UNITS_AND_REVENUE_SQL = "WITH " + wh.FACT_CANDIDATES_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       count(*) AS facts, CAST(sum(amount) AS BIGINT) AS units,
       CAST(sum(CAST(final_price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM o_all_versions WHERE product_key IS NOT NULL AND discount IS NOT NULL
GROUP BY 1, 2
"""

DELETED_SOURCE_ROWS_SQL = "WITH " + wh.DIM_USER_CTE + "," + wh.DIM_PRODUCT_HISTORY_CTE + """
SELECT DISTINCT 'user' AS kind, user_id AS id FROM dim_user
WHERE user_id NOT IN (SELECT id FROM user_snapshots
                      WHERE snapshot_at = TIMESTAMP '2025-01-01 00:00:00' AND id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'product', product_id FROM dim_product
WHERE is_current AND product_id NOT IN (
  SELECT id FROM product_snapshots
  WHERE snapshot_at = TIMESTAMP '2025-01-01 00:00:00' AND id IS NOT NULL)
"""

USER_CHANGES_NOT_PROPAGATED_SQL = "WITH " + wh.DIM_USER_CTE + """,
src AS (SELECT DISTINCT id, name, phone, CAST(date_of_birth AS DATE) AS dob FROM user_snapshots
        WHERE snapshot_at = TIMESTAMP '2025-01-01 00:00:00')
SELECT d.user_id, d.name AS dim_name, s.name AS source_name, d.phone AS dim_phone,
       s.phone AS source_phone, d.date_of_birth AS dim_date_of_birth,
       s.dob AS source_date_of_birth
FROM dim_user d JOIN src s ON s.id = d.user_id
WHERE d.name IS DISTINCT FROM s.name OR d.phone IS DISTINCT FROM s.phone
   OR d.date_of_birth IS DISTINCT FROM s.dob
"""

REVENUE_BY_ORDER_TIME_VERSION_SQL = "WITH " + wh.DIM_PRODUCT_HISTORY_CTE + """,
v AS (
  SELECT user_id, product_id, amount, discount, price, final_price, date
  FROM shop_orders
  WHERE date >= TIMESTAMP '2020-01-01 00:00:00' AND date < TIMESTAMP '2031-01-01 00:00:00'
  GROUP BY user_id, product_id, amount, discount, price, final_price, date)
SELECT d.product_key, count(*) AS orders,
       CAST(sum(CAST(v.final_price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM v LEFT JOIN dim_product d
  ON d.product_id = v.product_id AND d.valid_from <= v.date
 AND (d.valid_to IS NULL OR v.date < d.valid_to)
GROUP BY d.product_key
"""

CHANGE_PREVIEW_SQL = """
SELECT c.product_id, c.product_key, c.product_name AS old_name, s.name AS new_name,
       c.current_price AS old_price, s.price AS new_price
FROM prior_dim_product c
JOIN (SELECT DISTINCT id, name, price FROM product_snapshots
      WHERE snapshot_at = TIMESTAMP '2024-01-01 00:00:00' AND id IS NOT NULL) s
  ON s.id = c.product_id
WHERE c.is_current AND (c.product_name IS DISTINCT FROM s.name
                        OR c.current_price IS DISTINCT FROM s.price)
ORDER BY c.product_id, c.product_key LIMIT 1
"""

JSON_TO_ROWS_SQL = "SELECT * FROM prior_dim_product"

CALENDAR_FOR_ORDER_SPAN_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(epoch(d) AS BIGINT) AS epoch, CAST(d AS DATE) AS date_actual,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) AS INTEGER) AS day_of_week, strftime(d, '%a') AS day_name,
       strftime(d, '%b') AS month_name, isodow(d) IN (6, 7) AS is_weekend
FROM generate_series((SELECT CAST(CAST(min(date) AS DATE) AS TIMESTAMP) FROM shop_orders),
                     (SELECT CAST(CAST(max(date) AS DATE) AS TIMESTAMP) FROM shop_orders),
                     INTERVAL 1 DAY) t(d)
"""

WRITE_FACT_SALES_PARTITIONED_SQL = ("SELECT *, CAST(date_key // 100 AS INTEGER) AS month FROM ("
                                    + wh.LOAD_FACT_SALES_SOURCE_KEY_SQL + ") f")
