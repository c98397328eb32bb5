"""Cheap estimates over the valid orders with stated error bounds.

* distinct buyers per month: HyperLogLog++ (``approx_count_distinct``) with a
  1% relative standard deviation, far inside a 5% bound;
* order-value quantiles per month: Greenwald-Khanna summaries
  (``percentile_approx``) with accuracy 10,000, i.e. a rank error of 0.0001 x n;
* most ordered products: counted exactly with partial aggregation -- one row
  per product survives the map side, so the exact count costs no more than a
  sketch would and its error is zero.

All three are mergeable aggregates: each task summarises its rows and only
the summaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse import sources
from starhouse.functions import dates as fd
from starhouse.operators.orders import valid_orders

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def _valid(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_orders(sources.read_shop_orders(spark, source_dir))


def approx_distinct_buyers_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers per month estimated within 5% (exact order counts beside)."""
    v = _valid(spark, source_dir)
    return (v.groupBy(fd.month_start("date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double")
                 .alias("approx_buyers")))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of order value per month, within 1% in rank."""
    v = _valid(spark, source_dir)
    q = F.percentile_approx("final_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = (v.groupBy(fd.month_start("date").alias("order_month"))
           .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")))
    return agg.select("order_month", "orders", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_top_products(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The twenty most ordered products, ranked by order count then product_id."""
    v = _valid(spark, source_dir)
    counts = v.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("product_id")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("product_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id",
                      F.col("n").cast("double").alias("approx_orders"))
