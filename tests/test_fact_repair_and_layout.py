"""Mended sales facts and fact files laid out for two keys."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starhouse import schemas
from starhouse.plans import audits, layout, warehouse
from starhouse.sources.store import WarehouseStore

KEYS = {"sale_key", "product_key"}


def _values(rows):
    return Counter(tuple(v for k, v in sorted(r.asDict().items()) if k not in KEYS | {"action"}) for r in rows.collect())


def _files_per_key(table, key):
    spans = table.groupBy("file").agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
    keys = table.select(key).distinct()
    return keys.join(spans, F.col(key).between(F.col("lo"), F.col("hi"))).count() / keys.count()


def test_clustered_files_are_even_and_few_hold_a_key(spark, small):
    table = layout.clustered_fact_files(spark, small)
    facts = warehouse.load_fact_sales_source_key(spark, small)
    assert table.drop("file").exceptAll(facts).isEmpty() and table.count() == facts.count()
    sizes = [r["count"] for r in table.groupBy("file").count().collect()]
    assert len(sizes) == 64 and max(sizes) <= 2 * table.count() / 64
    assert len(table.inputFiles()) == 64
    assert _files_per_key(table, "product_key") <= 16
    assert _files_per_key(table, "user_key") <= 16


@pytest.mark.parametrize("share", [0, 0.4, 1])
def test_a_frequent_key_spreads_over_files(spark, tmp_path, share):
    rows = spark.range(20_000).select(
        F.col("id").alias("sale_key"), F.pmod(F.xxhash64("id"), F.lit(300)).alias("product_key"),
        F.when(F.rand(1) < share, F.lit(5)).otherwise(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(900))).alias("user_key"))
    layout.write_clustered(rows, f"{tmp_path}/facts", "product_key", "user_key", "sale_key")
    table = spark.read.parquet(f"{tmp_path}/facts")
    assert table.count() == 20_000
    assert table.groupBy("file").count().agg(F.max("count")).first()[0] <= 2 * 20_000 / 64


def test_an_empty_fact_table_has_no_rows_in_files(spark, tmp_path):
    empty = WarehouseStore(spark, str(tmp_path)).empty("fact_sales_source_key")
    layout.write_clustered(empty, f"{tmp_path}/facts", "product_key", "user_key", "sale_key")
    assert spark.read.schema(schemas.FACT_SALES_SOURCE_KEY).parquet(f"{tmp_path}/facts").isEmpty()


@pytest.mark.parametrize("job", [audits.write_fact_sales_partitioned, layout.clustered_fact_files])
def test_facts_with_a_layout_of_their_own_are_stored_once(spark, small, monkeypatch, job):
    stored, append = [], WarehouseStore.append
    monkeypatch.setattr(WarehouseStore, "append", lambda self, name, rows: stored.append(name) or append(self, name, rows))
    assert job(spark, small).count() > 0
    assert "fact_sales_source_key" not in stored
