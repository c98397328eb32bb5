"""Read the source tables of a folder with declared schemas.

Each table is one Parquet file or folder named ``<table>.parquet`` below the
source folder.  Declaring the schema avoids inference, fixes the types the
loads rely on (64-bit ids, zone-free timestamps) and lets Catalyst prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse import schemas


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    schema = schemas.SOURCES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def read_shop_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "shop_orders")


def read_user_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "user_snapshots")


def read_product_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "product_snapshots")


def read_prior_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "prior_dim_product")
