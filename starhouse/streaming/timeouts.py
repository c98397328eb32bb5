"""Alerts about orders whose user stays unknown for too long.

Orders and user exports are one stream.  A batch first takes up the users that arrive in
it, then lets time run to its latest landing or export: orders whose wait ends by then
raise an alert, the others go on waiting in the batch's own table.  Only orders of
unknown users are ever stored, so the state doesn't grow with the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starhouse import schemas
from starhouse.operators.dimensions import user_export_rows
from starhouse.operators.orders import ORDER_VALUES, day_in_range
from starhouse.session import stage
from starhouse.streaming.batches import BatchTable, null_safe_anti_join
from starhouse.streaming.orders import _start, read_order_stream

ALERTS = schemas._schema(
    ("user_id", schemas.L), ("product_id", schemas.L), ("amount", schemas.I), ("discount", schemas.D),
    ("price", schemas.D), ("final_price", schemas.D), ("date", schemas.TS), ("landed_at", schemas.TS),
    ("alert_at", schemas.TS))
ARRIVALS = schemas._schema(("user_id", schemas.L), ("arrived_at", schemas.TS))


def _landings_and_exports(spark: SparkSession, orders_dir: str, users_dir: str) -> DataFrame:
    """Both streams as one, each row with either ``order`` or ``user`` filled."""
    orders = read_order_stream(spark, orders_dir)
    users = spark.readStream.schema(schemas.USER_SNAPSHOTS).parquet(users_dir)
    return orders.select(F.struct(*orders.columns).alias("order")).unionByName(
        users.select(F.struct(*users.columns).alias("user")), allowMissingColumns=True)


def alert_on_pending_orders(spark: SparkSession, orders_dir: str, users_dir: str, out_dir: str, days: int = 30,
                            trigger: dict | None = None) -> StreamingQuery:
    """Alert once about each order whose user hasn't arrived ``days`` times 24 hours after it landed.

    A user arrives with the first export that the user load accepts them from.  Rows
    equal apart from ``received_at`` are one order, landed with the first of them.  Files
    must arrive in the order of their times: no later batch may hold a landing or an
    export from before the latest one of an earlier batch.
    """
    arrivals = BatchTable(spark, out_dir, "arrivals", ARRIVALS)
    waiting = BatchTable(spark, out_dir, "waiting", ALERTS)
    alerts = BatchTable(spark, out_dir, "alerts", ALERTS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = stage(batch, "landings")
        exports = batch.where("user is not null").select("user.*")
        orders = batch.where("order is not null").select("order.*")
        now = batch.agg(F.greatest(F.max("order.received_at"), F.max("user.snapshot_at")).alias("now"))
        known = arrivals.read_before(batch_id)
        valid, _ = user_export_rows(exports)
        arrivals.write(valid.groupBy(F.col("id").alias("user_id")).agg(F.min("snapshot_at").alias("arrived_at"))
                       .join(known, "user_id", "left_anti"), batch_id)
        landed = orders.where(day_in_range("date")).withColumnRenamed("received_at", "landed_at").withColumn(
            "alert_at", F.col("landed_at") + F.expr(f"INTERVAL {int(days)} DAYS"))
        before = waiting.latest_before(batch_id)
        unresolved = landed if before is None else landed.unionByName(before)
        unresolved = (unresolved.join(arrivals.read_before(batch_id + 1), "user_id", "left")
                      .where("arrived_at is null or arrived_at > alert_at")
                      .groupBy(*ORDER_VALUES).agg(F.min("landed_at").alias("landed_at"), F.min("alert_at").alias("alert_at")))
        unresolved = stage(null_safe_anti_join(unresolved, alerts.read_before(batch_id), ORDER_VALUES)
                           .join(F.broadcast(now))  # a single row
                           .withColumn("due", F.col("alert_at") <= F.col("now")), "unresolved")
        alerts.write(unresolved.where("due"), batch_id)
        waiting.write(unresolved.where("not due"), batch_id)

    return _start(_landings_and_exports(spark, orders_dir, users_dir), f"{out_dir}/_checkpoint", apply, trigger=trigger)


def pending_order_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts raised so far."""
    table = BatchTable(spark, out_dir, "alerts", ALERTS)
    return table.read_before(max(table.batch_ids(), default=-1) + 1)
