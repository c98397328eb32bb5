"""Revenue at every level, as it was known over time, and days that stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse import sources
from starhouse.functions import dates as fd
from starhouse.functions.money import cents
from starhouse.operators.orders import SOURCE_KEY, day_in_range, valid_orders
from starhouse.plans.reports import VALID_ORDERS_CTE, discount_band

TIMES = [[], ["year"], ["year", "month"]]
BANDS = ["missing", "none", "0-5", "5-10", "10-15", "15-20", "other"]  # of discount_band
WEEKS = 4  # before and after a day that tell what is usual for it
UNUSUAL = 4  # times the typical deviation


def buyers_by_level(orders: DataFrame) -> DataFrame:
    """Distinct buyers at every level of ``year``, ``month``, ``weekday`` and ``band``; NULL means all values.

    A buyer's pairs of weekday and band in a month are the bits of one number.  Months add up to years and to
    the whole time by joining the bits of each buyer; buyers with the same bits are counted together.
    """
    def bits(weekdays: range, bands: range) -> int:
        return sum(1 << (day * len(BANDS) + band) for day in weekdays for band in bands)

    pair = (F.col("weekday") - 1) * len(BANDS) + F.array_position(F.array(*map(F.lit, BANDS)), F.col("band")) - 1
    monthly = orders.where(F.col("user_id").isNotNull()).groupBy("user_id", "year", "month").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), pair.cast("int"))).alias("pairs"))
    times = monthly.groupingSets([[F.col(c) for c in ["user_id", *time]] for time in TIMES], "user_id", "year", "month").agg(
        F.bit_or("pairs").alias("pairs"))
    alike = times.groupBy("year", "month", "pairs").agg(F.count(F.lit(1)).alias("buyers"))
    levels = [(day, band, bits(range(7) if day is None else range(day - 1, day),
                               range(len(BANDS)) if band is None else range(BANDS.index(band), BANDS.index(band) + 1)))
              for day in (None, *range(1, 8)) for band in (None, *BANDS)]
    every = F.array(*(F.struct(F.lit(day).cast("int").alias("weekday"), F.lit(band).cast("string").alias("band"),
                               F.lit(mask).cast("long").alias("mask")) for day, band, mask in levels))
    return (alike.select("year", "month", "buyers", F.inline(F.filter(every, lambda e: e["mask"].bitwiseAND(F.col("pairs")) != 0)))
            .groupBy("year", "month", "weekday", "band").agg(F.sum("buyers").alias("buyers")))


def revenue_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, buyers, units and revenue at every level of time, weekday and discount band.

    NULL in a level's column means all of its values.  Sums are added up from the finest level;
    only distinct buyers need the single orders (see ``buyers_by_level``).
    """
    levels = ["year", "month", "weekday", "band"]

    def placed(orders: DataFrame) -> DataFrame:
        return orders.select(F.year("date").alias("year"), F.month("date").alias("month"),
                             fd.iso_day_of_week(F.to_date("date")).alias("weekday"), discount_band(F.col("discount")).alias("band"),
                             "user_id", "amount", "final_price")

    landed = sources.read_shop_orders(spark, source_dir)
    finest = placed(valid_orders(landed)).groupBy(*levels).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("units"), F.sum(cents("final_price")).alias("revenue"))
    sets = [[F.col(c) for c in [*time, *weekday, *band]]
            for time in TIMES for weekday in ([], ["weekday"]) for band in ([], ["band"])]
    sums = finest.groupingSets(sets, *levels).agg(
        F.sum("orders").alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    buyers = buyers_by_level(placed(landed.where(day_in_range("date"))))  # copies change nothing here
    return sums.unionByName(buyers, allowMissingColumns=True).groupBy(*levels).agg(
        F.sum("orders").alias("orders"), F.coalesce(F.sum("buyers"), F.lit(0)).cast("long").alias("buyers"),
        F.sum("units").cast("long").alias("units"), F.sum("revenue").cast("double").alias("revenue")).where("orders > 0")


REVENUE_HIERARCHY_SQL = VALID_ORDERS_CTE + """
, x AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
               CAST(isodow(date) AS INTEGER) AS weekday, user_id, amount, final_price,
               CASE WHEN discount IS NULL THEN 'missing' WHEN discount = 0 THEN 'none'
                    WHEN discount > 0 AND discount <= 5 THEN '0-5' WHEN discount > 5 AND discount <= 10 THEN '5-10'
                    WHEN discount > 10 AND discount <= 15 THEN '10-15'
                    WHEN discount > 15 AND discount <= 20 THEN '15-20' ELSE 'other' END AS band FROM v)
SELECT year, month, weekday, band, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       CAST(sum(amount) AS BIGINT) AS units, CAST(sum(CAST(final_price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM x GROUP BY ROLLUP (year, month), CUBE (weekday), CUBE (band) HAVING count(*) > 0
"""


def _median(values: F.Column) -> F.Column:
    """The middle value of an array, or the mean of the middle two; NULL if it is empty."""
    ordered = F.sort_array(values)
    return (F.get(ordered, F.floor((F.size(values) - 1) / 2).cast("int"))
            + F.get(ordered, F.floor(F.size(values) / 2).cast("int"))) / 2


def unusual_sales_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose revenue is far from the median of the same weekday in the weeks around.

    Days without orders count as 0.  Only daily sums, one row per calendar day, meet in a window.
    """
    orders = valid_orders(sources.read_shop_orders(spark, source_dir))
    sums = orders.groupBy(F.to_date("date").alias("order_day")).agg(F.sum(cents("final_price")).alias("sum"))
    days = sums.agg(F.sequence(F.min("order_day"), F.max("order_day")).alias("days")).select(
        F.explode("days").alias("order_day"))
    daily = days.join(sums, "order_day", "left").select(
        "order_day", F.coalesce(F.col("sum").cast("double"), F.lit(0.0)).alias("revenue"))
    same_weekday = Window.partitionBy(F.weekday("order_day")).orderBy("order_day")
    around = F.concat(F.collect_list("revenue").over(same_weekday.rowsBetween(-WEEKS, -1)),
                      F.collect_list("revenue").over(same_weekday.rowsBetween(1, WEEKS)))
    judged = (daily.withColumn("around", around).withColumn("usual", _median(F.col("around"))).where("usual > 0")
              .select("order_day", "revenue", "usual", (F.col("revenue") / F.col("usual") - 1).alias("deviation")))
    return judged.where(F.abs("deviation") > UNUSUAL * judged.agg(F.median(F.abs("deviation"))).scalar())


UNUSUAL_SALES_DAYS_SQL = VALID_ORDERS_CTE + """
, s AS (SELECT CAST(date AS DATE) AS d, sum(CAST(final_price AS DECIMAL(18,2))) AS r FROM v GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series((SELECT min(d) FROM s), (SELECT max(d) FROM s), INTERVAL 1 DAY)) AS DATE) AS d),
f AS (SELECT d, CAST(coalesce(r, 0) AS DOUBLE) AS r FROM days LEFT JOIN s USING (d)),
u AS (SELECT a.d, a.r, median(b.r) AS usual FROM f a JOIN f b
      ON abs(date_diff('day', a.d, b.d)) IN (7, 14, 21, 28) GROUP BY a.d, a.r),
j AS (SELECT d, r, usual, r / usual - 1 AS deviation FROM u WHERE usual > 0)
SELECT d AS order_day, r AS revenue, usual, deviation FROM j
WHERE abs(deviation) > 4 * (SELECT median(abs(deviation)) FROM j)
"""


def revenue_as_known_on(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's orders and revenue as they were known at every later month end.

    An order counts from the month end after its first row landed, with the price of the
    row landed last by then.  Every order gives the changes it made at month ends; only their
    sums, one row per pair of months, are run up over time.
    """
    landed = sources.read_shop_orders(spark, source_dir)
    last_month = fd.month_start("received_at")
    rows = landed.where(day_in_range("date")).select(
        *SOURCE_KEY, fd.month_start("date").alias("order_month"), F.greatest(last_month, fd.month_start("date")).alias("known"),
        F.struct("received_at", cents("final_price").alias("price")).alias("row")).repartition(*SOURCE_KEY)
    by_order = Window.partitionBy(*SOURCE_KEY).orderBy("known")
    latest = rows.groupBy(*SOURCE_KEY, "order_month", "known").agg(F.max("row").alias("row")).withColumn(
        "row", F.max("row").over(by_order))
    before = F.lag("row.price").over(by_order)
    changes = latest.select("order_month", "known", before.isNull().cast("long").alias("orders"),
                            (F.col("row.price") - F.coalesce(before, F.lit(0).cast("decimal(18,2)"))).alias("change"))
    changes = changes.groupBy("order_month", "known").agg(F.sum("orders").alias("orders"), F.sum("change").alias("change"))
    end = landed.agg(F.max(last_month)).scalar()
    months = changes.select("order_month").distinct().select("order_month", F.explode(
        F.sequence("order_month", F.greatest("order_month", end), F.expr("interval 1 month"))).alias("known"))
    so_far = Window.partitionBy("order_month").orderBy("known")
    return months.join(changes, ["order_month", "known"], "left").select(
        "order_month", F.last_day("known").alias("known_on"),
        F.coalesce(F.sum("orders").over(so_far), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.sum("change").over(so_far).cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("change").cast("double"), F.lit(0.0)).alias("change"))


REVENUE_AS_KNOWN_ON_SQL = """
WITH o AS (SELECT user_id, product_id, date, received_at, CAST(final_price AS DECIMAL(18,2)) AS price,
                  CAST(date_trunc('month', date) AS DATE) AS order_month FROM shop_orders
           WHERE date >= TIMESTAMP '2020-01-01 00:00:00' AND date < TIMESTAMP '2031-01-01 00:00:00'),
m AS (SELECT order_month, CAST(unnest(generate_series(order_month, greatest(order_month,
        (SELECT CAST(date_trunc('month', max(received_at)) AS DATE) FROM shop_orders)), INTERVAL 1 MONTH)) AS DATE) AS known
      FROM (SELECT DISTINCT order_month FROM o) d),
k AS (SELECT m.order_month, m.known, o.user_id, o.product_id, o.date, max((o.received_at, o.price)) AS latest
      FROM m JOIN o ON o.order_month = m.order_month AND o.received_at < m.known + INTERVAL 1 MONTH
      GROUP BY ALL),
r AS (SELECT m.order_month, m.known, count(k.latest) AS orders, coalesce(sum(k.latest[2]), 0) AS revenue
      FROM m LEFT JOIN k ON k.order_month = m.order_month AND k.known = m.known GROUP BY ALL)
SELECT order_month, last_day(known) AS known_on, orders, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue - coalesce(lag(revenue) OVER (PARTITION BY order_month ORDER BY known), 0) AS DOUBLE) AS change
FROM r
"""
