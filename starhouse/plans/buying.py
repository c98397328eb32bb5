"""When buyers come back, what they buy next, and how many there are in any period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse import sources
from starhouse.functions import dates as fd
from starhouse.operators.orders import day_in_range
from starhouse.session import stage
from starhouse.sources.store import WarehouseStore

WALK_IN_USER = 1  # the shop-counter account stands for many people
LEAST_BUYERS = 25  # who follow a sequence
PAIRS_PER_TASK = 1_000_000  # of a sequence and a next product, so that a task counts them in memory
SKETCH_BITS = 14  # of a summary of buyers: a standard error of 0.8 % in 16 KB


def time_to_next_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of buyers who stay away longer than each number of days (Kaplan-Meier estimate).

    Every purchase day starts a wait for the next one.  Waits without an end last up to the
    final purchase day of all and count as long as they are known to last.
    """
    orders = sources.read_shop_orders(spark, source_dir).where(day_in_range("date") & (F.col("user_id") != WALK_IN_USER))
    visits = orders.select("user_id", F.to_date("date").alias("day")).distinct()
    last_day = visits.agg(F.max("day")).scalar()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    lengths = (visits.withColumn("next", following)
               .groupBy(F.date_diff(F.coalesce("next", last_day), "day").alias("days"))
               .agg(F.count(F.lit(1)).alias("all"), F.count("next").alias("returned")))
    # One row per length in days from here on.
    longer = Window.orderBy(F.desc("days"))
    rates = lengths.withColumn("waiting", F.sum("all").over(longer)).where("returned > 0")
    return rates.select("days", "waiting", "returned", F.product(1 - F.col("returned") / F.col("waiting")).over(
        Window.orderBy("days")).alias("still_away"))


TIME_TO_NEXT_PURCHASE_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(date AS DATE) AS day FROM shop_orders
           WHERE user_id <> 1 AND date >= TIMESTAMP '2020-01-01 00:00:00' AND date < TIMESTAMP '2031-01-01 00:00:00'),
w AS (SELECT day, lead(day) OVER (PARTITION BY user_id ORDER BY day) AS next FROM d),
l AS (SELECT CAST(date_diff('day', day, coalesce(next, (SELECT max(day) FROM d))) AS INTEGER) AS days, next FROM w),
e AS (SELECT days, count(*) AS returned FROM l WHERE next IS NOT NULL GROUP BY days),
r AS (SELECT e.days, (SELECT count(*) FROM l WHERE l.days >= e.days) AS waiting, e.returned FROM e)
SELECT days, waiting, returned, product(1 - returned / waiting) OVER (ORDER BY days) AS still_away FROM r
"""


def bought_later() -> Column:
    """Those products in ``bought`` that the buyer bought after the ``end`` of a sequence."""
    return F.filter("bought", lambda b: F.array_max(b["dates"]) > F.col("end"))


def next_products(current: DataFrame, tasks: int) -> DataFrame:
    """How many ``buyers`` follow each ``sequence`` by each ``product_id``.

    ``current`` has one row per buyer and sequence.  A sequence travels with the list of products that the buyer
    bought after it, so that longer sequences exist one by one only where they are counted.
    """
    return (current.select("sequence", bought_later()["product_id"].alias("next")).where(F.size("next") > 0)
            .repartition(tasks, "sequence").select("sequence", F.explode("next").alias("product_id"))
            .groupBy("sequence", "product_id").agg(F.count(F.lit(1)).alias("buyers")))


def frequent_sequences(purchases: DataFrame, least: int = LEAST_BUYERS) -> DataFrame:
    """Sequences of two or more products that at least ``least`` buyers follow.

    ``purchases`` has ``user_id``, ``product_id`` and ``date``.  Sequences grow by one product at a
    time.  For each buyer only the earliest end of a sequence is kept, as any later purchase
    that can follow it follows that too; and only frequent ones grow.
    Returns ``sequence``, ``buyers`` and ``share``, that of the buyers of all but the last product.
    """
    one = F.array("product_id")
    known = stage(purchases.select("user_id", "product_id").distinct().groupBy("product_id")
                  .agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= least), "frequent-products")
    baskets = stage(purchases.join(known, "product_id", "left_semi").repartition("user_id")
                    .groupBy("user_id", "product_id").agg(F.collect_set("date").alias("dates"))
                    .groupBy("user_id").agg(F.collect_list(F.struct("product_id", "dates")).alias("bought")), "baskets")
    pairs = baskets.agg(F.sum(F.size("bought").cast("long") * F.size("bought"))).first()[0] or 0
    tasks = 1 + pairs // PAIRS_PER_TASK
    known = known.select(one.alias("sequence"), "buyers")
    current = baskets.select("bought", "user_id", F.inline("bought")).select(
        "user_id", "bought", one.alias("sequence"), F.array_min("dates").alias("end"))
    out = purchases.sparkSession.createDataFrame([], "sequence array<bigint>, buyers bigint, share double")
    while True:
        counts = next_products(current, tasks).where(F.col("buyers") >= least)
        longer = stage(counts.join(known.withColumnRenamed("buyers", "before"), "sequence"), "sequences")
        if longer.isEmpty():
            return out
        grown = F.concat("sequence", one).alias("sequence")
        out = out.union(longer.select(grown, "buyers", (F.col("buyers") / F.col("before")).alias("share")))
        ends = (current.select("user_id", "sequence", "end", F.inline(bought_later())).join(longer, ["sequence", "product_id"])
                .select("user_id", grown, F.array_min(F.filter("dates", lambda d: d > F.col("end"))).alias("end")))
        known = longer.select(grown, "buyers")
        current = stage(ends, "sequence-ends").join(baskets, "user_id")


def purchase_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """What known buyers typically buy after what, over any length of time."""
    orders = sources.read_shop_orders(spark, source_dir)
    return frequent_sequences(orders.where(day_in_range("date") & (F.col("user_id") != WALK_IN_USER)))


def summarise_buyers(orders: DataFrame) -> DataFrame:
    """One mergeable summary of the distinct buyers of each order day; copies change nothing."""
    return orders.where(day_in_range("date")).groupBy(F.to_date("date").alias("order_day")).agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("buyers"))


def add_buyers(store: WarehouseStore, orders: DataFrame) -> DataFrame:
    """Add newly landed orders to the stored summaries, without reading any earlier order.

    Summaries of other days stay as they are.
    """
    stored, new = store.read("daily_buyers"), stage(summarise_buyers(orders), "new-buyers")
    changed = stored.join(new.select("order_day"), "order_day", "left_semi").unionByName(new)
    return store.write_version("daily_buyers", stored.join(new.select("order_day"), "order_day", "left_anti").unionByName(
        changed.groupBy("order_day").agg(F.hll_union_agg("buyers").alias("buyers"))))


def buyers_between_months(daily: DataFrame) -> DataFrame:
    """Estimated distinct buyers of every span of calendar months, from daily summaries alone.

    The summaries of a month are merged once; each span then adds one month to the span before.
    """
    monthly = daily.groupBy(fd.month_start("order_day").alias("last_month")).agg(F.hll_union_agg("buyers").alias("buyers"))
    step = F.expr("interval 1 month")
    ends = monthly.agg(F.min("last_month").alias("low"), F.max("last_month").alias("high"))
    spans = (ends.select(F.explode(F.sequence("low", "high", step)).alias("first_month"), "high")
             .select("first_month", F.explode(F.sequence("first_month", "high", step)).alias("last_month")))
    merged = F.hll_union_agg("buyers").over(Window.partitionBy("first_month").orderBy("last_month"))
    return spans.join(monthly, "last_month", "left").select(
        "first_month", "last_month", F.coalesce(F.hll_sketch_estimate(merged).cast("double"), F.lit(0.0)).alias("buyers"))


def buyers_in_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers of every span of months, from summaries stored per order day."""
    return buyers_between_months(add_buyers(WarehouseStore(spark), sources.read_shop_orders(spark, source_dir)))
