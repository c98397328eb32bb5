"""Idempotent micro-batch output for ``foreachBatch`` sinks.

Structured Streaming replays a micro-batch whose commit did not complete,
with the same input.  Each batch therefore writes its output into its own
folder ``<table>/batch=<id>`` with overwrite: a replay replaces a partial or
complete earlier attempt instead of adding to it, and readers of earlier
state read only folders of smaller batch ids.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from starhouse.functions.dates import ts_literal
from starhouse.sources.store import existing_paths


class BatchTable:
    """A table written one folder per micro-batch below ``root/name``."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: StructType):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}"
        self.schema = schema

    def batch_ids(self) -> list[int]:
        """Ids of the batches that wrote a folder (a listing of folder names)."""
        return sorted(int(p.rsplit("=", 1)[1]) for p in existing_paths(self.spark, f"{self.path}/batch=*"))

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.select(*self.schema.fieldNames()).write.mode("overwrite")
         .parquet(f"{self.path}/batch={batch_id}"))

    def _read(self, ids: list[int]) -> DataFrame:
        if not ids:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/batch={i}" for i in ids])

    def read_before(self, batch_id: int) -> DataFrame:
        """Union of the folders of all batches before ``batch_id``."""
        return self._read([i for i in self.batch_ids() if i < batch_id])

    def latest_before(self, batch_id: int) -> DataFrame | None:
        """The folder of the last batch before ``batch_id``, for whole-state tables.

        That is nearly always the batch just before, so its folder is looked for first
        and the others are listed only if it is missing.
        """
        if existing_paths(self.spark, f"{self.path}/batch={batch_id - 1}"):
            return self._read([batch_id - 1])
        ids = [i for i in self.batch_ids() if i < batch_id]
        return self._read(ids[-1:]) if ids else None

    def latest(self) -> DataFrame | None:
        ids = self.batch_ids()
        return self._read(ids[-1:]) if ids else None


def null_safe_anti_join(df: DataFrame, seen: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``df`` with no row of ``seen`` equal on ``columns`` (NULL equals NULL)."""
    s = seen.select(*[F.col(c).alias(f"_s_{c}") for c in columns])
    cond = None
    for c in columns:
        term = df[c].eqNullSafe(s[f"_s_{c}"])
        cond = term if cond is None else cond & term
    return df.join(s, cond, "left_anti")


class MonthBatchTable:
    """A table written per micro-batch and laid out by (month, batch).

    Readers name the days a batch touches: other months are pruned, and as files
    are sorted by time, Parquet skips the other days of a month.  Each batch
    overwrites only its own (month, batch) folders, so a replay replaces an
    earlier attempt.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: StructType,
                 time_column: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}"
        self.schema = schema
        self.time_column = time_column
        self.stored = StructType([*schema.fields, StructField("month", IntegerType(), True),
                                  StructField("batch", LongType(), True)])

    def month_of(self, c: str) -> F.Column:
        return (F.year(c) * 100 + F.month(c)).cast("int")

    def days(self, df: DataFrame) -> list[_dt.date | None]:
        """Distinct days of ``df`` (at most one value per calendar day)."""
        return [r[0] for r in df.select(F.to_date(self.time_column)).distinct().collect()]

    def _on(self, days: list[_dt.date]) -> F.Column:
        """The time lies in one of ``days``; days in a row make one range."""
        ranges: list[list[_dt.date]] = []
        for day in sorted(days):
            if ranges and ranges[-1][1] == day:
                ranges[-1][1] += _dt.timedelta(days=1)
            else:
                ranges.append([day, day + _dt.timedelta(days=1)])
        time = F.col(self.time_column)
        inside = [(time >= ts_literal(low)) & (time < ts_literal(high)) for low, high in ranges]
        months = sorted({d.year * 100 + d.month for d in days})
        return F.col("month").isin(months) & reduce(F.Column.__or__, inside) if days else F.lit(False)

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.select(*self.schema.fieldNames())
         .withColumn("month", self.month_of(self.time_column))
         .withColumn("batch", F.lit(batch_id).cast("long"))
         .sortWithinPartitions("month", "batch", self.time_column)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month", "batch").parquet(self.path))

    def _open(self, folders: list[str]) -> DataFrame:
        """The rows in those of the given folder patterns that exist; no other folder is listed."""
        paths = [p for f in folders for p in existing_paths(self.spark, f"{self.path}/{f}")]
        if not paths:
            return self.spark.createDataFrame([], self.stored)
        return self.spark.read.schema(self.stored).option("basePath", self.path).parquet(*paths)

    def read(self, before: int | None = None, days: list[_dt.date] | None = None) -> DataFrame:
        """Rows of batches before ``before`` on the given days; only their months are opened."""
        df = self._open(["month=*"] if days is None else
                        [f"month={m}" for m in sorted({d.year * 100 + d.month for d in days})])
        if before is not None:
            df = df.where(F.col("batch") < before)
        if days is not None:
            df = df.where(self._on(days))
        return df.select(*self.schema.fieldNames())

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._open([f"month=*/batch={batch_id}"]).select(*self.schema.fieldNames())
