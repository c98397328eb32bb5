"""Monthly revenue kept up to date as orders land, late and corrected ones included.

Rows of one source key are one order; the row landed last replaces what earlier ones
contributed.  Each batch stores its rows, one per order, and compares for these orders only
what all rows so far say with what the earlier ones said.  The differences are added to the
monthly totals of the batch before, so that a replayed batch adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from starhouse import schemas
from starhouse.functions.dates import month_start
from starhouse.functions.money import cents
from starhouse.operators.orders import SOURCE_KEY, day_in_range
from starhouse.streaming.batches import BatchTable, MonthBatchTable
from starhouse.streaming.orders import _start, read_order_stream

# What the rows of an order say together; every column merges with that of other batches.
ORDER_STATE = schemas._schema(
    ("user_id", schemas.L), ("product_id", schemas.L), ("date", schemas.TS), ("received_at", schemas.TS),
    ("price", DecimalType(18, 2)), ("amount", schemas.I), ("least_price", schemas.D), ("most_price", schemas.D),
    ("least_amount", schemas.I), ("most_amount", schemas.I))
MONTHS = schemas._schema(("order_month", schemas.DT), ("orders", schemas.L), ("corrected", schemas.L),
                         ("units", schemas.L), ("revenue", DecimalType(28, 2)))


def _merged(where: Column) -> list[Column]:
    """The latest row among those that fulfil ``where``, and whether they differ in price or amount."""
    def one(function, column: str) -> Column:
        return function(F.when(where, F.col(column)))
    latest = F.max(F.when(where, F.struct("received_at", "price", "amount")))
    differ = (one(F.min, "least_price") != one(F.max, "most_price")) | (
        one(F.min, "least_amount") != one(F.max, "most_amount"))
    return [latest.alias("latest"), F.coalesce(differ, F.lit(False)).cast("long").alias("corrected")]


def order_states(rows: DataFrame) -> DataFrame:
    """One row per order with its latest landed values and the range of all."""
    latest = F.max(F.struct("received_at", "final_price", "amount")).alias("latest")
    landed = rows.where(day_in_range("date")).select(*SOURCE_KEY, "received_at", "final_price", "amount")
    # Shuffled as they are: few orders have more than one row, and partial results are wider than rows.
    return (landed.repartition(*SOURCE_KEY).groupBy(*SOURCE_KEY)
            .agg(latest, F.min("final_price").alias("least_price"), F.max("final_price").alias("most_price"),
                 F.min("amount").alias("least_amount"), F.max("amount").alias("most_amount"))
            .select(*SOURCE_KEY, "latest.received_at", cents("latest.final_price").alias("price"), "latest.amount",
                    "least_price", "most_price", "least_amount", "most_amount"))


def monthly_changes(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """What the order states in ``new``, one per order, change in each month, given the ``earlier`` ones.

    Only orders of days that have earlier states are compared with these.
    """
    day = F.to_date("date")
    filled = day.isin([r[0] for r in earlier.select(day).distinct().collect()])
    both = new.where(filled).withColumn("new", F.lit(True)).unionByName(earlier.withColumn("new", F.lit(False)))
    after, before = _merged(F.lit(True)), _merged(~F.col("new"))
    compared = (both.repartition(*SOURCE_KEY).groupBy(*SOURCE_KEY)
                .agg(F.struct(*after).alias("after"), F.struct(*before).alias("before"), F.max("new").alias("new"))
                .where("new").select("date", "after", "before"))
    differ = (F.col("least_price") != F.col("most_price")) | (F.col("least_amount") != F.col("most_amount"))
    first = new.where(~filled).select(
        "date", F.struct(F.struct("received_at", "price", "amount").alias("latest"),
                         F.coalesce(differ, F.lit(False)).cast("long").alias("corrected")).alias("after"),
        F.lit(None).cast(compared.schema["before"].dataType).alias("before"))
    orders = compared.unionByName(first)

    def change(column: str) -> Column:
        value = F.col(f"after.{column}") - F.coalesce(f"before.{column}", F.lit(0))
        return F.sum(value)
    return orders.groupBy(month_start("date").alias("order_month")).agg(
        F.count_if(F.col("before.latest").isNull()).alias("orders"), change("corrected").alias("corrected"),
        change("latest.amount").alias("units"), change("latest.price").cast("decimal(28,2)").alias("revenue"))


def maintain_monthly_revenue(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int | None = None,
                             trigger: dict | None = None) -> StreamingQuery:
    """Start the stream; ``monthly_revenue_table`` is current after every batch."""
    states = MonthBatchTable(spark, out_dir, "orders", ORDER_STATE, "date")
    months = BatchTable(spark, out_dir, "months", MONTHS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        states.write(order_states(batch), batch_id)
        new = states.read_batch(batch_id)
        totals = monthly_changes(new, states.read(before=batch_id, days=states.days(new)))
        previous = months.latest_before(batch_id)
        if previous is not None:
            totals = totals.unionByName(previous).groupBy("order_month").agg(
                *(F.sum(c).cast(MONTHS[c].dataType).alias(c) for c in MONTHS.fieldNames()[1:]))
        months.write(totals, batch_id)

    return _start(read_order_stream(spark, landing_dir, files_per_batch), f"{out_dir}/_checkpoint", apply, trigger=trigger)


def monthly_revenue_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Orders, corrected orders, units and revenue of each month, as of the last batch."""
    latest = BatchTable(spark, out_dir, "months", MONTHS).latest()
    months = latest if latest is not None else spark.createDataFrame([], MONTHS)
    return months.withColumn("revenue", F.col("revenue").cast("double"))
