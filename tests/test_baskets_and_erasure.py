"""Products that share buyers, recommendations, price changes and the erasure of deleted users."""

from __future__ import annotations

import datetime as dt

import pytest

from starhouse import schemas
from starhouse.operators import dimensions
from starhouse.plans import privacy
from starhouse.sources.store import WarehouseStore


def test_erased_values_stay_erased(spark, tmp_path):
    born, first = dt.datetime(1990, 1, 2), dt.datetime(2024, 4, 1)
    export = spark.createDataFrame([(first, 1, "Ada", "1", born), (first, 2, "Bo", "2", born)], schemas.USER_SNAPSHOTS)
    nobody = spark.createDataFrame([], schemas.DIM_USER)
    dim, past = dimensions.load_dim_user(export, nobody).table, dimensions.rebuild_user_history(export).table
    # A row that the load rejects still counts as present.
    later = spark.createDataFrame([(first, 1, None, None, born)], schemas.USER_SNAPSHOTS)
    once = privacy.erase_deleted(WarehouseStore(spark, f"{tmp_path}/a"), dim, past, later)
    blank = ("", "", dt.date(1900, 1, 1))
    assert once.users_erased == 1
    for table in (once.dim_user, once.dim_user_history):
        assert {r.user_id: (r.name, r.phone, r.date_of_birth) for r in table.collect()} == {
            1: ("Ada", "1", born.date()), 2: blank}
    again = privacy.erase_deleted(WarehouseStore(spark, f"{tmp_path}/b"), once.dim_user, once.dim_user_history, later)
    assert again.users_erased == 0 and sorted(again.dim_user.collect()) == sorted(once.dim_user.collect())
    reloaded = dimensions.load_dim_user(export, once.dim_user).table
    assert sorted(reloaded.collect()) == sorted(once.dim_user.collect())
