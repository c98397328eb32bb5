"""Relational databases over JDBC: parallel range reads and counted appends.

A plain ``spark.read.jdbc(url, table)`` reads the whole table in one task.
``read_jdbc_table`` splits the read into ranges of a numeric column; the
bounds only decide the split and never filter, so rows outside them are still
read (by the first and last range).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: Mapping[str, str] | None = None,
                    split_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int | None = None,
                    schema: StructType | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``split_column``.

    With ``schema`` the columns are cast to the declared types (64-bit ids,
    zone-free timestamps) whatever the database's own types are.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", fetch_size).option("preferTimestampNTZ", "true"))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if split_column is not None:
        reader = (reader.option("partitionColumn", split_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions or 1))
    df = reader.load()
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def write_jdbc_table(df: DataFrame, url: str, table: str,
                     properties: Mapping[str, str] | None = None,
                     mode: str = "append", batch_size: int = 10_000) -> int:
    """Write ``df`` to ``table`` and return the number of rows written.

    The count is observed during the write itself (no second pass over the
    data); an empty input writes nothing and returns 0.
    """
    if df.isEmpty():
        return 0
    obs = Observation("rows_written")
    counted = df.observe(obs, F.count(F.lit(1)).alias("n"))
    writer = (counted.write.format("jdbc").mode(mode).option("url", url)
              .option("dbtable", table).option("batchsize", batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
    return int(obs.get["n"])
