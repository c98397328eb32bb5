"""Session helpers: scratch storage for cutting lineage and staging tables.

Intermediate tables (numbered deltas, warehouse versions between scheduled
runs) are written as Parquet under the folder that the cluster names in
``spark.checkpoint.dir``.  That folder is shared storage on a cluster, so a
lost executor never loses staged data, and reading the files back cuts the
lineage of long iterative jobs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are designed for; callers creating their own session can
# apply them with ``recommended_conf``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key also where the result is then grouped by it, at the cost of a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def recommended_conf() -> dict[str, str]:
    return dict(RECOMMENDED_CONF)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A missing setting is an error: a machine-local folder would not survive the
    loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jroot = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jroot.get() if jroot.isDefined() else None
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for staged tables")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one staged table.

    All those of one application lie below one folder named after it, which can be
    dropped once the application has ended and its results are stored elsewhere.
    """
    return f"{checkpoint_root(spark)}/starhouse/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` to a fresh scratch folder and read it back.

    The result has no lineage beyond the files, so it is computed once however
    often it is used, and it is deterministic from then on.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
