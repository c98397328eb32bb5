"""The sales fact loaded continuously from landed order files.

Each micro-batch, together with every order still pending from earlier
batches, is loaded with the source-key rules against fixed dimensions: rows
outside the calendar are dropped, orders of unknown users stay pending and are
retried in every later batch, rows without a current product version or with
a NULL discount are quarantined, and one fact is kept per source order key
(the earliest landed row).  A key already holding a fact is never loaded
again, so a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from starhouse import schemas
from starhouse.operators import facts
from starhouse.operators.keys import max_key
from starhouse.streaming.batches import BatchTable, MonthBatchTable
from starhouse.streaming.orders import _start, read_order_stream

KEY_MARK = StructType([StructField("sale_key", schemas.L, True)])
QUARANTINE = schemas.FACT_QUARANTINE


class FactStreamTables:
    """The fact stream's outputs below ``out_dir``: facts, pending rows, quarantine."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.facts = MonthBatchTable(spark, out_dir, "facts", schemas.FACT_SALES_SOURCE_KEY,
                                     "order_ts")
        self.pending = BatchTable(spark, out_dir, "pending", schemas.SHOP_ORDERS)
        self.quarantine = BatchTable(spark, out_dir, "quarantine", QUARANTINE)
        # One row per batch: the largest sale_key given out so far.
        self.key_marks = BatchTable(spark, out_dir, "key_marks", KEY_MARK)
        self.checkpoint = f"{out_dir.rstrip('/')}/_checkpoint"


def load_batch(batch: DataFrame, batch_id: int, tables: FactStreamTables, dim_date: DataFrame,
               dim_user: DataFrame, dim_product: DataFrame) -> None:
    """Load one micro-batch plus the pending rows into the fact batch tables.

    The pending table holds the whole pending set after each batch, so the
    next batch (or a restart) retries exactly the rows still unresolved.
    """
    previous = tables.pending.latest_before(batch_id)
    rows = known = batch.select(*facts.ORDER_COLUMNS)
    # A source key includes the order time, so earlier facts can only match
    # on the days of this batch's rows: read just those.
    # Pending rows of users still unknown stay pending, whatever has been loaded.
    if previous is not None:
        rows = rows.unionByName(previous)
        known = known.unionByName(previous.join(dim_user.select("user_id"), "user_id", "left_semi"))
    days = tables.facts.days(known.withColumnRenamed("date", "order_ts"))
    existing = tables.facts.read(before=batch_id, days=[d for d in days if d is not None])
    mark = tables.key_marks.latest_before(batch_id)
    after = 0 if mark is None else max_key(mark, "sale_key")
    load = facts.load_fact_sales_source_key(rows, dim_date, dim_user, dim_product, existing,
                                            key_after=after)
    tables.facts.write(load.added, batch_id)
    tables.key_marks.write(batch.sparkSession.createDataFrame([(load.counts["max_key"],)], KEY_MARK), batch_id)
    tables.pending.write(load.pending, batch_id)
    tables.quarantine.write(load.quarantined, batch_id)


def stream_fact_sales(spark: SparkSession, landing_dir: str, out_dir: str,
                      dim_date: DataFrame, dim_user: DataFrame, dim_product: DataFrame,
                      files_per_batch: int | None = 1, trigger: dict | None = None,
                      before_commit=None) -> StreamingQuery:
    """Start the fact stream; ``before_commit(batch_id)`` runs after a batch's writes.

    The dimensions are reread in each batch from the DataFrames given (pass
    DataFrames over written tables).  ``trigger`` defaults to processing all
    available files; a schedule passes e.g. ``{"processingTime": "5 minutes"}``.
    """
    tables = FactStreamTables(spark, out_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        load_batch(batch, batch_id, tables, dim_date, dim_user, dim_product)
        if before_commit is not None:
            before_commit(batch_id)

    return _start(read_order_stream(spark, landing_dir, files_per_batch), tables.checkpoint,
                  apply, trigger=trigger)


def fact_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return FactStreamTables(spark, out_dir).facts.read()
