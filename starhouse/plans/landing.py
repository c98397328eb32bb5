"""Landing of order files: declared schema, validation, copies, quarantine."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse import schemas, sources
from starhouse.operators.orders import ORDER_COLUMNS, SOURCE_KEY, distinct_orders
from starhouse.session import stage
from starhouse.sources.store import WarehouseStore

REQUIRED_ORDER_COLUMNS = schemas.REQUIRED["shop_orders"]


@dataclass
class Landing:
    clean: DataFrame
    quarantine: DataFrame
    counts: dict[str, int] = field(default_factory=dict)


def validate_orders(orders: DataFrame) -> Landing:
    """Collapse copies, then split valid rows from quarantined ones with a reason.

    Copies (equal in all columns but ``received_at``) become one row with the
    earliest ``received_at``.  A row with a NULL required column is
    ``null_column``; distinct rows sharing a source key are all
    ``duplicate_key``.  Clean rows and quarantined rows together hold every
    distinct row exactly once.
    """
    distinct = distinct_orders(orders)
    null_col = F.lit(False)
    for c in REQUIRED_ORDER_COLUMNS:
        null_col = null_col | F.col(c).isNull()
    per_key = F.count(F.lit(1)).over(Window.partitionBy(*SOURCE_KEY))
    tagged = stage(distinct.withColumn(
        "reason", F.when(null_col, "null_column").when(per_key > 1, "duplicate_key")), "landing")
    clean = tagged.where(F.col("reason").isNull()).select(*ORDER_COLUMNS)
    quarantine = tagged.where(F.col("reason").isNotNull())
    n_read = orders.count()
    n_distinct = tagged.count()
    counts = {"rows_read": n_read, "copies_dropped": n_read - n_distinct,
              "valid": clean.count(), "quarantined": quarantine.count()}
    return Landing(clean, quarantine, counts)


def ingest_order_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read landed orders with their declared schema and write the clean order table."""
    landing = validate_orders(sources.read_shop_orders(spark, source_dir))
    store = WarehouseStore(spark)
    landing.quarantine.write.parquet(store.path("order_quarantine"))
    landing.clean.write.parquet(store.path("clean_orders"))
    return spark.read.schema(schemas.SHOP_ORDERS).parquet(store.path("clean_orders"))


# The clean order table in SQL (DuckDB dialect).
INGEST_ORDER_LANDING_SQL = """
WITH d AS (
  SELECT user_id, product_id, amount, discount, price, final_price, date,
         min(received_at) AS received_at
  FROM shop_orders GROUP BY user_id, product_id, amount, discount, price, final_price, date),
k AS (SELECT *, count(*) OVER (PARTITION BY user_id, product_id, date) AS n FROM d)
SELECT user_id, product_id, amount, discount, price, final_price, date, received_at FROM k
WHERE n = 1 AND user_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
  AND price IS NOT NULL AND final_price IS NOT NULL AND date IS NOT NULL
"""
