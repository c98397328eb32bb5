"""Surrogate keys: consecutive numbers above the existing maximum.

A global ``row_number()`` would sort every row in a single task, and
``monotonically_increasing_id`` leaves gaps that depend on partitioning.
``assign_surrogate_keys`` gives the same numbers as a global ``row_number``
but keeps the work distributed:

1. range-partition the rows on the order columns (Spark samples the keys, so
   partitions stay balanced even when the leading column is skewed) and sort
   within each partition;
2. tag each row with its partition number and its position in the partition,
   and stage the result once, so the tags are fixed values from then on;
3. count rows per partition (one row per partition, so the table is bounded
   by the partition count, not by the data) and turn the counts into start
   offsets;
4. join the offsets back as a small broadcast table and add
   ``offset + position + 1`` to the base.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.session import stage

_PID, _POS, _N, _START = "_sk_pid", "_sk_pos", "_sk_n", "_sk_start"


def max_key(df: DataFrame, column: str) -> int:
    """Largest value of ``column``, or 0 for an empty table."""
    return int(df.agg(F.coalesce(F.max(column), F.lit(0)).alias("m")).first()["m"])


def number_rows(df: DataFrame, key: str, order_by: Sequence[str | Column] | None = None,
                after: int = 0, num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """``assign_surrogate_keys`` that also returns the number of rows numbered."""
    keyed, totals = number_and_total(df, key, {}, order_by, after, num_partitions)
    return keyed, totals["rows"]


def number_and_total(df: DataFrame, key: str, totals: dict[str, Column],
                     order_by: Sequence[str | Column] | None = None, after: int = 0,
                     num_partitions: int | None = None,
                     numbered: Column | None = None) -> tuple[DataFrame, dict[str, int]]:
    """``assign_surrogate_keys`` that also returns ``rows``, their number, and the sums in ``totals``.

    Only rows that hold ``numbered`` (default: all) get a key and count as ``rows``; within each partition
    they have to come first.

    The per-partition counts and sums (one row per partition, so bounded by the
    partition count) are collected once; the counts' running sums become a small
    local table joined back by partition.
    """
    spark = df.sparkSession
    numbered = F.lit(True) if numbered is None else numbered
    if order_by:
        # Without a partition count, adaptive execution merges small partitions.
        count = [num_partitions] if num_partitions else []
        ordered = df.repartitionByRange(*count, *order_by).sortWithinPartitions(*order_by)
    else:
        ordered = df
    pid = F.spark_partition_id().cast("long")
    tagged = stage(ordered.select(
        "*", pid.alias(_PID),
        (F.monotonically_increasing_id() - F.shiftleft(pid, 33)).alias(_POS)), "keys")
    parts = sorted(tagged.groupBy(_PID).agg(F.count_if(numbered).alias("rows"),
                                            *(F.sum(c).alias(n) for n, c in totals.items())).collect())
    offsets, start = [], after
    for part in parts:
        offsets.append((part[_PID], start))
        start += part["rows"]
    table = spark.createDataFrame(offsets, f"{_PID} long, {_START} long")
    keyed = tagged.join(F.broadcast(table), _PID).withColumn(
        key, F.when(numbered, F.col(_START) + F.col(_POS) + F.lit(1)).cast("long"))
    return (keyed.select(key, *[c for c in df.columns if c != key]),
            {n: sum(int(p[n] or 0) for p in parts) for n in ("rows", *totals)})


def assign_surrogate_keys(df: DataFrame, key: str,
                          order_by: Sequence[str | Column] | None = None,
                          after: int = 0, num_partitions: int | None = None) -> DataFrame:
    """Add ``key`` numbering the rows ``after + 1, after + 2, ...``.

    With ``order_by`` the numbers follow that order (make it total for
    repeatable keys); without it the assignment follows the current
    partitioning and no shuffle is needed.  The key becomes the first column.
    """
    return number_rows(df, key, order_by, after, num_partitions)[0]
