"""File layouts that let lookups by either of two keys skip most files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starhouse import schemas
from starhouse.plans import warehouse as wh
from starhouse.sources.store import WarehouseStore


def _place(key: str, row: str) -> Column:
    """A key as a number, with a fraction by row that spreads the rows of a frequent key.

    Keys up to 2^40 leave over 8,000 different fractions.
    """
    return F.col(key) + F.pmod(F.xxhash64(row), F.lit(8192)) / 8192


def _part(place: str, cuts: str) -> Column:
    """How many of the ascending ``cuts`` lie below ``place``."""
    return F.size(F.filter(cuts, lambda cut: cut < F.col(place)))


def write_clustered(rows: DataFrame, path: str, first: str, second: str, row: str, parts: int = 8) -> None:
    """Write ``rows`` once, as ``parts`` times ``parts`` files of about equal size, for lookups by either key.

    The table is cut into ranges of ``first``, and each range into ranges of
    ``second``.  A value of ``first`` then lies in one range's files, and a value of
    ``second`` in about one file of each range; only frequent values spread further.
    Both steps need quantiles alone, which are summed up without moving the rows, so
    that these are shuffled once.  ``row`` tells rows of one key apart.  The folder
    ``file=N`` holds file N, counted from 1, with its rows ordered by both keys.
    """
    inner = [i / parts for i in range(1, parts)]
    placed = rows.withColumn("_first", _place(first, row)).withColumn("_second", _place(second, row))
    cuts = placed.agg(F.percentile_approx("_first", inner, 10_000)).first()[0] or []
    banded = placed.withColumn("_cuts", F.array(*map(F.lit, cuts)).cast("array<double>")).withColumn(
        "_band", _part("_first", "_cuts"))
    by_band = banded.groupBy("_band").agg(F.percentile_approx("_second", inner, 10_000).alias("c")).collect()
    inside = rows.sparkSession.createDataFrame([tuple(r) for r in by_band], "_band int, _inside array<double>")
    (banded.join(F.broadcast(inside), "_band")  # one row for each range of the first key
     .withColumn("file", F.col("_band") * parts + _part("_second", "_inside") + 1)
     .select(*rows.columns, "file")
     .repartitionById(parts * parts, F.col("file") - 1)
     .sortWithinPartitions("file", first, second)
     .write.mode("errorifexists").partitionBy("file").parquet(path))


def clustered_fact_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source-keyed facts in 64 files for lookups by product or by user, read back with their file."""
    facts = wh.fact_load(spark, source_dir, "source_key", store_facts=False).added
    path = WarehouseStore(spark).path("fact_sales_clustered")
    write_clustered(facts, path, "product_key", "user_key", "sale_key")
    schema = StructType([*schemas.FACT_SALES_SOURCE_KEY.fields, StructField("file", IntegerType())])
    return spark.read.schema(schema).parquet(path)
