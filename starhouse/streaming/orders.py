"""Streaming jobs over landed order rows.

The landed rows arrive as files in ``received_at`` order.  Each job reads them
with the declared order schema as a file stream; progress is kept in the
query's checkpoint, and every ``foreachBatch`` sink is idempotent
(``BatchTable``), so a restart resumes without losing or doubling rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from starhouse import schemas
from starhouse.functions.dates import micros_between
from starhouse.functions.money import cents
from starhouse.operators.orders import ORDER_COLUMNS, ORDER_VALUES
from starhouse.streaming.batches import BatchTable, MonthBatchTable

DAY_DELTA = StructType([StructField("order_day", schemas.DT, True),
                        StructField("orders", LongType(), True),
                        StructField("units", LongType(), True),
                        StructField("revenue", DecimalType(28, 2), True)])


def read_order_stream(spark: SparkSession, landing_dir: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Landed order files as a stream, oldest file first, with the declared schema."""
    reader = spark.readStream.schema(schemas.SHOP_ORDERS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _start(stream: DataFrame, checkpoint: str, fn=None, sink: str | None = None,
           trigger: dict | None = None) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if fn is not None:
        return writer.foreachBatch(fn).start()
    return writer.format("parquet").outputMode("append").start(sink)


def new_distinct_rows(batch: DataFrame, seen: MonthBatchTable, batch_id: int) -> DataFrame:
    """The batch's copy groups (earliest received_at) not seen in earlier batches.

    Copies share their order time, so only earlier rows on the days the
    batch touches can match; the seen table is read with those days only.
    NULL dates cannot be pruned and are always compared.  Copies within the batch and
    in earlier ones meet in one shuffle.
    """
    days = seen.days(batch)
    earlier = seen.read(before=batch_id, days=[d for d in days if d is not None])
    if None in days:
        earlier = earlier.unionByName(seen.read(before=batch_id).where(F.col("date").isNull()))
    both = batch.select(*ORDER_COLUMNS, F.lit(False).alias("seen")).unionByName(
        earlier.select(*ORDER_COLUMNS, F.lit(True).alias("seen")))
    return (both.groupBy(*ORDER_VALUES).agg(F.min("received_at").alias("received_at"), F.max("seen").alias("seen"))
            .where("NOT seen").select(*ORDER_COLUMNS))


def _seen_rows(spark: SparkSession, out_dir: str) -> MonthBatchTable:
    return MonthBatchTable(spark, out_dir, "rows", schemas.SHOP_ORDERS, "date")


def dedup_orders(spark: SparkSession, landing_dir: str, out_dir: str,
                 files_per_batch: int | None = 1, trigger: dict | None = None) -> StreamingQuery:
    """Write each landed order row once: the first landing of each copy group.

    Copies are rows equal in every column but ``received_at`` (NULL equals
    NULL).  The output is ``out_dir/rows``; the stream's checkpoint is
    ``out_dir/_checkpoint``.
    """
    table = _seen_rows(spark, out_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.write(new_distinct_rows(batch, table, batch_id), batch_id)

    return _start(read_order_stream(spark, landing_dir, files_per_batch),
                  f"{out_dir}/_checkpoint", apply, trigger=trigger)


def deduplicated_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    return _seen_rows(spark, out_dir).read()


def daily_revenue(spark: SparkSession, landing_dir: str, out_dir: str,
                  files_per_batch: int | None = 1, trigger: dict | None = None) -> StreamingQuery:
    """Keep a per-day table of orders, units and revenue up to date as order rows land.

    Each batch adds the totals of its new distinct rows to the days they fall
    on, however late a row lands, and writes the merged table (one row per
    day) as that batch's state.  A replayed batch starts again from the
    previous batch's table, so totals are never added twice.
    """
    seen = _seen_rows(spark, out_dir)
    totals = BatchTable(spark, out_dir, "daily", DAY_DELTA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        seen.write(new_distinct_rows(batch, seen, batch_id), batch_id)
        # Aggregate the rows just written, not a recomputation of the batch.
        new = seen.read_batch(batch_id).groupBy(F.to_date("date").alias("order_day")).agg(
            F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("long").alias("units"),
            F.sum(cents("final_price")).cast("decimal(28,2)").alias("revenue"))
        before = totals.latest_before(batch_id)
        merged = new if before is None else before.unionByName(new).groupBy("order_day").agg(
            F.sum("orders").cast("long").alias("orders"),
            F.sum("units").cast("long").alias("units"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
        totals.write(merged, batch_id)

    return _start(read_order_stream(spark, landing_dir, files_per_batch),
                  f"{out_dir}/_checkpoint", apply, trigger=trigger)


def daily_revenue_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current per-day totals (the state written by the last batch)."""
    latest = BatchTable(spark, out_dir, "daily", DAY_DELTA).latest()
    if latest is None:
        latest = spark.createDataFrame([], DAY_DELTA)
    return latest.select("order_day", "orders", "units",
                         F.col("revenue").cast("double").alias("revenue"))


LATE_AFTER_MICROS = 24 * 3600 * 1_000_000


def late_order_alerts(spark: SparkSession, landing_dir: str, out_dir: str,
                      files_per_batch: int | None = None,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append an alert for every landed row that arrives over 24 hours after its order time.

    A stateless filter, written by the exactly-once file sink.
    """
    orders = read_order_stream(spark, landing_dir, files_per_batch)
    lag = micros_between("date", "received_at")
    alerts = orders.where(lag > LATE_AFTER_MICROS).select(
        "user_id", "product_id", "date", "received_at", "final_price",
        (lag / F.lit(3_600_000_000.0)).alias("lateness_hours"))
    return _start(alerts, f"{out_dir}/_checkpoint", sink=f"{out_dir}/alerts", trigger=trigger)


def late_order_alert_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/alerts")

