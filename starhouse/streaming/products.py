"""The type 2 product dimension maintained as product exports arrive as files.

Each export (all rows of one ``snapshot_at``) is applied as of its own
instant with the batch rules of ``apply_product_export``.  The dimension after
each batch is written to that batch's folder; a replayed batch starts again
from the previous batch's dimension, so no export is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from starhouse import schemas
from starhouse.functions.dates import ts_literal
from starhouse.operators.dimensions import apply_product_export
from starhouse.session import stage
from starhouse.streaming.batches import BatchTable
from starhouse.streaming.orders import _start


def stream_dim_product(spark: SparkSession, landing_dir: str, out_dir: str,
                       prior_dim: DataFrame, trigger: dict | None = None) -> StreamingQuery:
    """Apply each arriving product export to the dimension, one file per batch."""
    dims = BatchTable(spark, out_dir, "dim_product", schemas.DIM_PRODUCT)
    rejected = BatchTable(spark, out_dir, "rejected", StructType(
        [*schemas.PRODUCT_SNAPSHOTS.fields, StructField("reason", StringType(), True)]))

    def apply(batch: DataFrame, batch_id: int) -> None:
        previous = dims.latest_before(batch_id)
        dim = previous if previous is not None else prior_dim
        # One file is one export; the loop covers a batch that holds more.
        instants = [r[0] for r in batch.select("snapshot_at").distinct()
                    .orderBy("snapshot_at").collect()]
        rejects = []
        for t in instants:
            result = apply_product_export(dim, batch.where(F.col("snapshot_at") == ts_literal(t)),
                                          t)
            dim = stage(result.table, "dim_product")
            rejects.append(result.rejected)
        dims.write(dim, batch_id)
        out = spark.createDataFrame([], rejected.schema)
        for r in rejects:
            out = out.unionByName(r)
        rejected.write(out, batch_id)

    stream = spark.readStream.schema(schemas.PRODUCT_SNAPSHOTS).option(
        "maxFilesPerTrigger", 1).parquet(landing_dir)
    return _start(stream, f"{out_dir.rstrip('/')}/_checkpoint", apply, trigger=trigger)


def dimension_table(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return BatchTable(spark, out_dir, "dim_product", schemas.DIM_PRODUCT).latest()
