"""Properties: results do not depend on partitioning; keys equal a global row_number."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from starhouse.operators.keys import assign_surrogate_keys
from starhouse.plans import reports, warehouse


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_results_do_not_depend_on_shuffle_partitions(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = {}
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out[n] = (_rows(reports.top_products_by_month(spark, small)),
                      _rows(warehouse.load_fact_sales_source_key(spark, small)),
                      _rows(warehouse.load_dim_product_scd2(spark, small)))
        assert out["1"] == out["13"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.tuples(st.integers(0, 5), st.integers(-3, 3)), min_size=0,
                       max_size=60, unique=True),
       after=st.integers(0, 1000), parts=st.integers(1, 6))
def test_keys_equal_row_number(spark, values, after, parts):
    df = spark.createDataFrame(values, "a int, b int").repartition(3)
    keyed = assign_surrogate_keys(df, "k", order_by=["a", "b"], after=after,
                                  num_partitions=parts)
    expected = df.select((F.row_number().over(Window.orderBy("a", "b")) + after)
                         .cast("long").alias("k"), "a", "b")
    assert _rows(keyed) == _rows(expected)
