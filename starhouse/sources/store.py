"""A folder of warehouse tables in Parquet.

Insert-only tables (user dimension, sales fact) grow by appending new files.
The type 2 product dimension is rewritten on every change, each time into a
new numbered folder, because a plan must never overwrite the files it reads.
Every read returns a fresh DataFrame over the files, so each scheduled run
starts from written data and no lineage crosses runs.  The folder itself tells
which version is the latest, so that the next run, in another process, goes on
where this one ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starhouse import schemas
from starhouse.session import scratch_path

TABLE_SCHEMAS = {
    "dim_date": schemas.DIM_DATE,
    "dim_user": schemas.DIM_USER,
    "dim_user_history": schemas.DIM_USER_HISTORY,
    "dim_product": schemas.DIM_PRODUCT,
    "fact_sales": schemas.FACT_SALES,
    "fact_sales_source_key": schemas.FACT_SALES_SOURCE_KEY,
    "mended_fact_sales": schemas.MENDED_FACT_SALES,
    "removed_fact_sales": schemas.FACT_SALES,
    "pending_orders": schemas.SHOP_ORDERS,
    "fact_quarantine": schemas.FACT_QUARANTINE,
    "daily_buyers": schemas.DAILY_BUYERS,
}


def existing_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a path pattern, in any Hadoop-compatible storage."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or []]


class WarehouseStore:
    """Warehouse tables below ``root`` (any Hadoop-compatible path).

    One job at a time may write to a table; any number may read it.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or scratch_path(spark, "warehouse")).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str) -> StructType:
        return TABLE_SCHEMAS[name]

    def empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schema(name))

    def holds(self, name: str) -> bool:
        """Whether any run has written table ``name``."""
        return self._current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        """The latest written state of table ``name``, or an empty table."""
        path = self._current_path(name)
        if path is None:
            return self.empty(name)
        return self.spark.read.schema(self.schema(name)).parquet(path)

    def _versions(self, name: str, file: str = "") -> list[int]:
        """Numbers of the table's versions that hold ``file``."""
        found = existing_paths(self.spark, f"{self.path(name)}/v[0-9]*{file}")
        return sorted(int(p.removesuffix(file).rsplit("/v", 1)[1]) for p in found)

    def _current_path(self, name: str) -> str | None:
        # A version without this mark was never finished.
        if finished := self._versions(name, "/_SUCCESS"):
            return f"{self.path(name)}/v{finished[-1]:05d}"
        return self.path(name) if existing_paths(self.spark, f"{self.path(name)}/*.parquet") else None

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to an insert-only table and return the whole table."""
        target = self._current_path(name) or self.path(name)
        rows.select(*self.schema(name).fieldNames()).write.mode("append").option("compression", "zstd").parquet(target)
        return self.read(name)

    def append_if_nonempty(self, name: str, rows: DataFrame, count: int | None = None) -> int:
        """Append ``rows`` unless there are none; return the number appended.

        Pass ``count`` when the caller already knows it (no extra pass).
        """
        n = count if count is not None else (0 if rows.isEmpty() else rows.count())
        if n:
            self.append(name, rows)
        return n

    def write_version(self, name: str, table: DataFrame) -> DataFrame:
        """Write the whole table as a new version and return it read back."""
        version = max(self._versions(name), default=0) + 1
        target = f"{self.path(name)}/v{version:05d}"
        (table.select(*self.schema(name).fieldNames()).write.mode("errorifexists").option("compression", "zstd")
         .parquet(target))
        return self.read(name)
