"""Erasure of personal data of users who were deleted at the source."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import sources
from starhouse.plans import warehouse as wh
from starhouse.session import stage
from starhouse.sources.store import WarehouseStore

# The warehouse allows no NULL in these columns.
ERASED = {"name": "", "phone": "", "date_of_birth": _dt.date(1900, 1, 1)}


@dataclass
class Erasure:
    """Both user dimensions without the data of deleted users, and how many users lost any."""
    dim_user: DataFrame
    dim_user_history: DataFrame
    users_erased: int


def erase_users(dim: DataFrame, deleted: DataFrame) -> DataFrame:
    """``dim`` with blank personal data in every row of the users in ``deleted``.

    Keys stay, so that facts still resolve, and as loads never change a
    known user, no later load brings a value back.
    """
    marked = dim.join(deleted.select("user_id", F.lit(True).alias("_deleted")), "user_id", "left")
    return marked.select(*(F.when(F.col("_deleted"), F.lit(ERASED[c])).otherwise(F.col(c)).alias(c) if c in ERASED
                           else F.col(c) for c in dim.columns))


def erase_deleted(store: WarehouseStore, dim_user: DataFrame, history: DataFrame, export: DataFrame) -> Erasure:
    """Erase the users that the full ``export`` no longer holds, into new versions of both tables."""
    users = dim_user.select("user_id").union(history.select("user_id")).distinct()
    deleted = stage(users.join(export.select(F.col("id").alias("user_id")), "user_id", "left_anti"), "deleted-users")
    holds_data = ~F.struct(*ERASED).eqNullSafe(F.struct(*(F.lit(v).alias(c) for c, v in ERASED.items())))
    data = dim_user.select("user_id", *ERASED).union(history.select("user_id", *ERASED)).where(holds_data)
    erased = deleted.join(data, "user_id", "left_semi").count()
    return Erasure(store.write_version("dim_user", erase_users(dim_user, deleted)),
                   store.write_version("dim_user_history", erase_users(history, deleted)), erased)


def erase_deleted_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user dimension after users missing from the latest export were erased; prints their number."""
    exports = sources.read_user_snapshots(spark, source_dir)
    latest = exports.agg(F.max("snapshot_at")).first()[0]
    result = erase_deleted(WarehouseStore(spark), wh.dim_user_from_sources(spark, source_dir),
                           wh.dim_user_history(spark, source_dir), exports.where(F.col("snapshot_at") == F.lit(latest)))
    print(f"users erased: {result.users_erased}")
    return result.dim_user


ERASE_DELETED_USERS_SQL = """
WITH kept AS (SELECT id FROM user_snapshots
              WHERE snapshot_at = (SELECT max(snapshot_at) FROM user_snapshots)),
d AS (""" + wh.LOAD_DIM_USER_SQL + """)
SELECT user_key, user_id, CASE WHEN here THEN name ELSE '' END AS name,
       CASE WHEN here THEN phone ELSE '' END AS phone,
       CASE WHEN here THEN date_of_birth ELSE DATE '1900-01-01' END AS date_of_birth
FROM (SELECT *, user_id IN (SELECT id FROM kept) AS here FROM d) x
"""
