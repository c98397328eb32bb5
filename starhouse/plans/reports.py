"""Sales reports over the landed orders.

Most reports use the *valid orders*: distinct order rows (copies that differ
only in ``received_at`` count once) whose day lies in the 2020-2030 calendar.
Money is summed exactly to the cent in decimal and returned as double.

Each report is a DataFrame function plus a job over a source folder.  The
``*_SQL`` constants state the same result in plain SQL over the source tables
(DuckDB dialect); the tests compare each job with its SQL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse import sources
from starhouse.functions import dates as fd
from starhouse.functions.money import cents, line_total, money_sum, money_sum_exact
from starhouse.operators.calendar import date_series
from starhouse.operators.orders import distinct_orders, valid_orders
from starhouse.session import stage

WALK_IN_USER = 1
RFM_REFERENCE_DAY = _dt.date(2025, 1, 1)

# Valid orders in SQL: distinct rows apart from received_at, dated 2020-2030.
VALID_ORDERS_CTE = """
WITH v AS (
  SELECT user_id, product_id, amount, discount, price, final_price, date,
         min(received_at) AS received_at
  FROM shop_orders
  WHERE date >= TIMESTAMP '2020-01-01 00:00:00' AND date < TIMESTAMP '2031-01-01 00:00:00'
  GROUP BY user_id, product_id, amount, discount, price, final_price, date
)
"""

DISTINCT_ORDERS_CTE = """
WITH d AS (
  SELECT user_id, product_id, amount, discount, price, final_price, date,
         min(received_at) AS received_at
  FROM shop_orders
  GROUP BY user_id, product_id, amount, discount, price, final_price, date
)
"""


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return sources.read_shop_orders(spark, source_dir)


def _valid(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_orders(_orders(spark, source_dir))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank: str = "rank", salt_buckets: int = 64,
                    salt_column: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their rank 1..k.

    Ranking runs twice: first within (group, hash bucket of ``salt_column``),
    keeping k rows per bucket, then within the group over at most
    ``k x salt_buckets`` rows.  A group with millions of rows is thus ranked
    by many tasks instead of one.
    """
    if salt_column is not None:
        salt = F.pmod(F.xxhash64(salt_column), F.lit(salt_buckets))
        w1 = Window.partitionBy(*group, salt.alias("_salt")).orderBy(*order)
        df = df.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


# ----------------------------------------------------------------------------

def daily_sales_summary_df(valid: DataFrame) -> DataFrame:
    return (valid.groupBy(F.to_date("date").alias("order_day"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("long").alias("units"),
                 money_sum("final_price").alias("revenue"),
                 F.countDistinct("user_id").alias("buyers")))


def daily_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trading day: distinct orders, units, revenue and distinct buyers."""
    return daily_sales_summary_df(_valid(spark, source_dir))


DAILY_SALES_SUMMARY_SQL = VALID_ORDERS_CTE + """
SELECT CAST(date AS DATE) AS order_day, count(*) AS orders, CAST(sum(amount) AS BIGINT) AS units,
       CAST(sum(CAST(final_price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       count(DISTINCT user_id) AS buyers
FROM v GROUP BY 1
"""


def monthly_revenue_by_product_df(valid: DataFrame) -> DataFrame:
    return (valid.groupBy(fd.month_start("date").alias("order_month"), "product_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("long").alias("units"),
                 money_sum("final_price").alias("revenue")))


def monthly_revenue_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's orders, units and revenue per calendar month."""
    return monthly_revenue_by_product_df(_valid(spark, source_dir))


MONTHLY_REVENUE_BY_PRODUCT_SQL = VALID_ORDERS_CTE + """
SELECT CAST(date_trunc('month', date) AS DATE) AS order_month, product_id, count(*) AS orders,
       CAST(sum(amount) AS BIGINT) AS units,
       CAST(sum(CAST(final_price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM v GROUP BY 1, 2
"""


def weekend_vs_weekday_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per month, weekend days against weekdays."""
    v = _valid(spark, source_dir)
    return (v.groupBy(fd.month_start("date").alias("order_month"),
                      fd.is_weekend(F.to_date("date")).alias("is_weekend"))
            .agg(F.count(F.lit(1)).alias("orders"), money_sum("final_price").alias("revenue")))


WEEKEND_VS_WEEKDAY_REVENUE_SQL = VALID_ORDERS_CTE + """
SELECT CAST(date_trunc('month', date) AS DATE) AS order_month,
       isodow(date) IN (6, 7) AS is_weekend, count(*) AS orders,
       CAST(sum(CAST(final_price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM v GROUP BY 1, 2
"""


def top_products_by_month(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ten products with the highest revenue in each month, ranked."""
    v = _valid(spark, source_dir)
    per = (v.groupBy(fd.month_start("date").alias("order_month"), "product_id")
           .agg(money_sum_exact("final_price").alias("revenue")))
    top = top_k_per_group(per, ["order_month"], [F.desc("revenue"), F.asc("product_id")], k,
                          salt_column="product_id")
    return top.select("order_month", F.col("rank").cast("int").alias("rank"), "product_id",
                      F.col("revenue").cast("double").alias("revenue"))


TOP_PRODUCTS_BY_MONTH_SQL = VALID_ORDERS_CTE + """
SELECT order_month, CAST(rank AS INTEGER) AS rank, product_id, CAST(revenue AS DOUBLE) AS revenue
FROM (SELECT order_month, product_id, revenue,
             row_number() OVER (PARTITION BY order_month ORDER BY revenue DESC, product_id) AS rank
      FROM (SELECT CAST(date_trunc('month', date) AS DATE) AS order_month, product_id,
                   sum(CAST(final_price AS DECIMAL(18,2))) AS revenue
            FROM v GROUP BY 1, 2) p) r
WHERE rank <= 10
"""


def top_customers_by_spend(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """The hundred buyers with the highest total spend, ranked."""
    v = _valid(spark, source_dir)
    per = v.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"),
                                   money_sum_exact("final_price").alias("revenue"))
    # orderBy + limit plans a per-partition top-k and a merge of k rows per task.
    top = per.orderBy(F.desc("revenue"), F.asc("user_id")).limit(k)
    w = Window.orderBy(F.desc("revenue"), F.asc("user_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "orders",
                      F.col("revenue").cast("double").alias("revenue"))


TOP_CUSTOMERS_BY_SPEND_SQL = VALID_ORDERS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, user_id) AS INTEGER) AS rank, user_id,
       orders, CAST(revenue AS DOUBLE) AS revenue
FROM (SELECT user_id, count(*) AS orders, sum(CAST(final_price AS DECIMAL(18,2))) AS revenue
      FROM v GROUP BY user_id) p
ORDER BY revenue DESC, user_id LIMIT 100
"""


def _daily_revenue(v: DataFrame) -> DataFrame:
    return v.groupBy(F.to_date("date").alias("order_day")).agg(
        money_sum_exact("final_price").alias("revenue"))


def running_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's revenue and the cumulative revenue up to and including it.

    The running sum is a window over the daily totals: one row per calendar
    day, so the table is bounded by the calendar's length.
    """
    daily = _daily_revenue(_valid(spark, source_dir))
    w = Window.orderBy("order_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("order_day", F.col("revenue").cast("double").alias("revenue"),
                        F.sum("revenue").over(w).cast("double").alias("cumulative_revenue"))


RUNNING_DAILY_REVENUE_SQL = VALID_ORDERS_CTE + """
SELECT order_day, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(revenue) OVER (ORDER BY order_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DOUBLE) AS cumulative_revenue
FROM (SELECT CAST(date AS DATE) AS order_day, sum(CAST(final_price AS DECIMAL(18,2))) AS revenue
      FROM v GROUP BY 1) d
"""


def seven_day_moving_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue and its trailing seven-day average over every calendar day.

    Days without orders count 0; the day series spans the first to the last
    day with a valid order (bounded by the calendar range).
    """
    daily = _daily_revenue(_valid(spark, source_dir))
    b = daily.agg(F.min("order_day").alias("lo"), F.max("order_day").alias("hi")).first()
    if b["lo"] is None:
        return spark.createDataFrame([], "order_day date, revenue double, avg_7d double")
    days = date_series(spark, b["lo"], b["hi"], "order_day")
    full = days.join(daily, "order_day", "left").select(
        "order_day", F.coalesce("revenue", F.lit(0).cast("decimal(28,2)")).alias("revenue"),
        F.unix_date("order_day").alias("_n"))
    w = Window.orderBy("_n").rangeBetween(-6, 0)
    return full.select("order_day", F.col("revenue").cast("double").alias("revenue"),
                       (F.sum("revenue").over(w).cast("double") / 7).alias("avg_7d"))


SEVEN_DAY_MOVING_REVENUE_SQL = VALID_ORDERS_CTE + """
, d AS (SELECT CAST(date AS DATE) AS order_day, sum(CAST(final_price AS DECIMAL(18,2))) AS revenue
        FROM v GROUP BY 1),
days AS (SELECT CAST(g AS DATE) AS order_day
         FROM generate_series((SELECT min(order_day) FROM d)::TIMESTAMP,
                              (SELECT max(order_day) FROM d)::TIMESTAMP, INTERVAL 1 DAY) t(g)),
f AS (SELECT days.order_day, coalesce(d.revenue, 0) AS revenue
      FROM days LEFT JOIN d USING (order_day))
SELECT order_day, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(revenue) OVER (ORDER BY order_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING
                                AND CURRENT ROW) AS DOUBLE) / 7 AS avg_7d
FROM f
"""


def product_month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's monthly revenue against the calendar month before.

    The previous month is found by an equi-join on (product, month - 1), so a
    product's months are never gathered into one task.
    """
    v = _valid(spark, source_dir)
    per = (v.groupBy("product_id", fd.month_start("date").alias("order_month"))
           .agg(money_sum_exact("final_price").alias("revenue")))
    prev = per.select("product_id", F.add_months("order_month", 1).alias("order_month"),
                      F.col("revenue").alias("prev_revenue"))
    j = per.join(prev, ["product_id", "order_month"], "left")
    prev_rev = F.coalesce("prev_revenue", F.lit(0).cast("decimal(28,2)"))
    growth = F.when(prev_rev != 0, (F.col("revenue") - prev_rev).cast("double") / prev_rev.cast("double"))
    return j.select("product_id", "order_month", F.col("revenue").cast("double").alias("revenue"),
                    prev_rev.cast("double").alias("prev_revenue"), growth.alias("growth"))


PRODUCT_MONTH_OVER_MONTH_GROWTH_SQL = VALID_ORDERS_CTE + """
, p AS (SELECT product_id, CAST(date_trunc('month', date) AS DATE) AS order_month,
               sum(CAST(final_price AS DECIMAL(18,2))) AS revenue FROM v GROUP BY 1, 2)
SELECT a.product_id, a.order_month, CAST(a.revenue AS DOUBLE) AS revenue,
       CAST(coalesce(b.revenue, 0) AS DOUBLE) AS prev_revenue,
       CASE WHEN coalesce(b.revenue, 0) <> 0
            THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth
FROM p a LEFT JOIN p b
  ON a.product_id = b.product_id AND b.order_month = CAST(a.order_month - INTERVAL 1 MONTH AS DATE)
"""


def walk_in_share_by_month(spark: SparkSession, source_dir: str,
                           walk_in_user: int = WALK_IN_USER) -> DataFrame:
    """Monthly orders and revenue, and the share sold on the walk-in account."""
    v = _valid(spark, source_dir)
    is_walk_in = F.col("user_id") == walk_in_user
    wi_cents = F.when(is_walk_in, cents("final_price"))
    agg = (v.groupBy(fd.month_start("date").alias("order_month"))
           .agg(F.count(F.lit(1)).alias("orders"),
                F.sum(cents("final_price")).alias("revenue"),
                F.count(F.when(is_walk_in, 1)).alias("walk_in_orders"),
                F.coalesce(F.sum(wi_cents), F.lit(0).cast("decimal(28,2)")).alias("walk_in_revenue")))
    share = F.when(F.col("revenue") != 0,
                   (F.col("walk_in_revenue").cast("double") / F.col("revenue").cast("double")))
    return agg.select("order_month", "orders", F.col("revenue").cast("double").alias("revenue"),
                      "walk_in_orders",
                      F.col("walk_in_revenue").cast("double").alias("walk_in_revenue"),
                      share.alias("walk_in_share"))


WALK_IN_SHARE_BY_MONTH_SQL = VALID_ORDERS_CTE + """
, m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS order_month, count(*) AS orders,
               sum(CAST(final_price AS DECIMAL(18,2))) AS revenue,
               count(*) FILTER (WHERE user_id = 1) AS walk_in_orders,
               coalesce(sum(CAST(final_price AS DECIMAL(18,2))) FILTER (WHERE user_id = 1), 0)
                 AS walk_in_revenue
        FROM v GROUP BY 1)
SELECT order_month, orders, CAST(revenue AS DOUBLE) AS revenue, walk_in_orders,
       CAST(walk_in_revenue AS DOUBLE) AS walk_in_revenue,
       CASE WHEN revenue <> 0 THEN CAST(walk_in_revenue AS DOUBLE) / CAST(revenue AS DOUBLE) END
         AS walk_in_share
FROM m
"""


def discount_band(discount: Column) -> Column:
    """'missing', 'none', '0-5', '5-10', '10-15', '15-20' (upper bounds included), 'other'."""
    return (F.when(discount.isNull(), "missing").when(discount == 0, "none")
            .when((discount > 0) & (discount <= 5), "0-5")
            .when((discount > 5) & (discount <= 10), "5-10")
            .when((discount > 10) & (discount <= 15), "10-15")
            .when((discount > 15) & (discount <= 20), "15-20").otherwise("other"))


def discount_band_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, units, gross and net revenue per discount band."""
    v = _valid(spark, source_dir)
    gross = cents("price") * F.col("amount").cast("decimal(10,0)")
    return (v.groupBy(discount_band(F.col("discount")).alias("band"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("long").alias("units"),
                 F.sum(gross).cast("double").alias("gross"),
                 money_sum("final_price").alias("net")))


DISCOUNT_BAND_SUMMARY_SQL = VALID_ORDERS_CTE + """
SELECT CASE WHEN discount IS NULL THEN 'missing' WHEN discount = 0 THEN 'none'
            WHEN discount > 0 AND discount <= 5 THEN '0-5'
            WHEN discount > 5 AND discount <= 10 THEN '5-10'
            WHEN discount > 10 AND discount <= 15 THEN '10-15'
            WHEN discount > 15 AND discount <= 20 THEN '15-20' ELSE 'other' END AS band,
       count(*) AS orders, CAST(sum(amount) AS BIGINT) AS units,
       CAST(sum(CAST(price AS DECIMAL(18,2)) * amount) AS DOUBLE) AS gross,
       CAST(sum(CAST(final_price AS DECIMAL(18,2))) AS DOUBLE) AS net
FROM v GROUP BY 1
"""


def customer_rfm_df(valid: DataFrame, reference_day: _dt.date = RFM_REFERENCE_DAY) -> DataFrame:
    per = valid.groupBy("user_id").agg(F.max("date").alias("last_order"),
                                       F.count(F.lit(1)).alias("frequency"),
                                       money_sum("final_price").alias("monetary"))
    return per.select("user_id", "last_order",
                      F.datediff(fd.date_literal(reference_day), F.to_date("last_order"))
                      .cast("int").alias("recency_days"), "frequency", "monetary")


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per buyer, as of 2025-01-01."""
    return customer_rfm_df(_valid(spark, source_dir))


CUSTOMER_RFM_SQL = VALID_ORDERS_CTE + """
SELECT user_id, max(date) AS last_order,
       CAST(DATE '2025-01-01' - CAST(max(date) AS DATE) AS INTEGER) AS recency_days,
       count(*) AS frequency, CAST(sum(CAST(final_price AS DECIMAL(18,2))) AS DOUBLE) AS monetary
FROM v GROUP BY user_id
"""


def first_purchase_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers grouped by the month of their first order, active in each later month.

    Orders are first reduced to distinct (user, month) pairs, so a busy user
    (the walk-in account) contributes one row per month, not one per order.
    """
    v = _valid(spark, source_dir)
    um = v.select("user_id", fd.month_start("date").alias("m")).distinct()
    first = um.groupBy("user_id").agg(F.min("m").alias("cohort_month"))
    j = um.join(first, "user_id")
    since = (F.months_between("m", "cohort_month")).cast("int")
    active = j.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_users"))
    size = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    return active.join(size, "cohort_month").select(
        "cohort_month", "months_since", "active_users", "cohort_users")


FIRST_PURCHASE_COHORT_RETENTION_SQL = VALID_ORDERS_CTE + """
, um AS (SELECT DISTINCT user_id, CAST(date_trunc('month', date) AS DATE) AS m FROM v),
f AS (SELECT user_id, min(m) AS cohort_month FROM um GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS cohort_users FROM f GROUP BY 1)
SELECT f.cohort_month,
       CAST((year(um.m) - year(f.cohort_month)) * 12 + month(um.m) - month(f.cohort_month)
            AS INTEGER) AS months_since,
       count(*) AS active_users, any_value(s.cohort_users) AS cohort_users
FROM um JOIN f USING (user_id) JOIN s USING (cohort_month)
GROUP BY 1, 2
"""


def orders_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders, units and revenue per hour of order time (all dates)."""
    d = distinct_orders(_orders(spark, source_dir))
    return (d.groupBy(fd.truncate_to_hour("date").alias("order_hour"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("long").alias("units"),
                 money_sum("final_price").alias("revenue")))


ORDERS_PER_HOUR_SQL = DISTINCT_ORDERS_CTE + """
SELECT date_trunc('hour', date) AS order_hour, count(*) AS orders,
       CAST(sum(amount) AS BIGINT) AS units,
       CAST(sum(CAST(final_price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM d GROUP BY 1
"""


def lag_bucket(lag_micros: Column) -> Column:
    """'early', '<=5m', '<=1h', '<=1d', '<=30d' or '>30d' (upper bounds included)."""
    minute = 60 * 1_000_000
    return (F.when(lag_micros < 0, "early").when(lag_micros <= 5 * minute, "<=5m")
            .when(lag_micros <= 60 * minute, "<=1h").when(lag_micros <= 1440 * minute, "<=1d")
            .when(lag_micros <= 30 * 1440 * minute, "<=30d").otherwise(">30d"))


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late order rows land after their order time, per order month (all rows)."""
    o = _orders(spark, source_dir)
    lag = fd.micros_between("date", "received_at")
    return (o.groupBy(fd.month_start("date").alias("order_month"), lag_bucket(lag).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows")))


LATE_ARRIVAL_PROFILE_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS order_month,
       CASE WHEN lag < 0 THEN 'early' WHEN lag <= 300000000 THEN '<=5m'
            WHEN lag <= 3600000000 THEN '<=1h' WHEN lag <= 86400000000 THEN '<=1d'
            WHEN lag <= 2592000000000 THEN '<=30d' ELSE '>30d' END AS bucket,
       count(*) AS rows
FROM (SELECT date, date_diff('microsecond', date, received_at) AS lag FROM shop_orders) o
GROUP BY 1, 2
"""


def orders_outside_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order rows whose day lies outside the 2020-2030 calendar."""
    o = _orders(spark, source_dir)
    outside = (F.col("date") < fd.ts_literal("2020-01-01 00:00:00")) | (
        F.col("date") >= fd.ts_literal("2031-01-01 00:00:00"))
    return distinct_orders(o.where(outside))


ORDERS_OUTSIDE_CALENDAR_SQL = DISTINCT_ORDERS_CTE + """
SELECT * FROM d
WHERE CAST(date AS DATE) < DATE '2020-01-01' OR CAST(date AS DATE) > DATE '2030-12-31'
"""


def recompute_final_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose stored line total differs by more than a cent from the recomputed one."""
    o = _orders(spark, source_dir)
    expected = line_total("price", "amount", "discount")
    diff = cents("final_price") - expected
    return (o.select("user_id", "product_id", "date", "received_at", "amount", "price",
                     "discount", "final_price", expected.alias("_e"), diff.alias("_d"))
            .where(F.abs("_d") > F.lit(0.01).cast("decimal(3,2)"))
            .select("user_id", "product_id", "date", "received_at", "amount", "price",
                    "discount", "final_price", F.col("_e").cast("double").alias(
                        "expected_final_price"), F.col("_d").cast("double").alias("difference")))


RECOMPUTE_FINAL_PRICE_SQL = """
WITH r AS (
  SELECT *, round(CAST(price AS DECIMAL(18,2)) * amount
                  * (100 - coalesce(CAST(discount AS DECIMAL(18,2)), 0))
                  * CAST(0.01 AS DECIMAL(3,2)), 2) AS e
  FROM shop_orders)
SELECT user_id, product_id, date, received_at, amount, price, discount, final_price,
       CAST(e AS DOUBLE) AS expected_final_price,
       CAST(CAST(final_price AS DECIMAL(18,2)) - e AS DOUBLE) AS difference
FROM r WHERE abs(CAST(final_price AS DECIMAL(18,2)) - e) > 0.01
"""


def customer_age_band(age: Column) -> Column:
    return (F.when(age.isNull() | (age < 0), "unknown").when(age < 18, "under 18")
            .when(age <= 24, "18-24").when(age <= 34, "25-34").when(age <= 44, "35-44")
            .when(age <= 54, "45-54").when(age <= 64, "55-64").otherwise("65+"))


def customer_age_band_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per age band of the buyer on the order day.

    The birth date comes from the latest export that contains the user; the
    per-user lookup is one row per user, joined to the orders on user_id.
    """
    v = _valid(spark, source_dir)
    users = sources.read_user_snapshots(spark, source_dir)
    # Written first, so that the join can split the orders of a hot user.
    dob = stage(users.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("user_id")).agg(
        F.max_by(F.to_date("date_of_birth"), "snapshot_at").alias("born")), "birth-dates")
    j = v.join(dob, "user_id", "left")
    age = fd.whole_years_between(F.col("born"), F.to_date("date"))
    return (j.groupBy(customer_age_band(age).alias("band"))
            .agg(F.count(F.lit(1)).alias("orders"), money_sum("final_price").alias("revenue")))


CUSTOMER_AGE_BAND_REVENUE_SQL = VALID_ORDERS_CTE + """
, u AS (SELECT id AS user_id, CAST(arg_max(date_of_birth, snapshot_at) AS DATE) AS born
        FROM user_snapshots WHERE id IS NOT NULL GROUP BY id),
a AS (SELECT v.*, CASE WHEN born IS NULL THEN NULL
                       ELSE year(date) - year(born)
                            - CASE WHEN month(date) < month(born)
                                     OR (month(date) = month(born) AND day(date) < day(born))
                                   THEN 1 ELSE 0 END END AS age
      FROM v LEFT JOIN u USING (user_id))
SELECT CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 18 THEN 'under 18'
            WHEN age <= 24 THEN '18-24' WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44'
            WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64' ELSE '65+' END AS band,
       count(*) AS orders, CAST(sum(CAST(final_price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM a GROUP BY 1
"""
