"""Dimension rows survive the JSON round trip: NULLs kept, microseconds kept, doubles exact."""

from __future__ import annotations

import datetime as dt
import json

from starhouse import schemas, sources
from starhouse.operators import dimensions as dims


def test_rows_to_json_keeps_every_field(spark, odd):
    prior = sources.read_prior_dim_product(spark, odd)
    encoded = {r.product_key: json.loads(r.json)
               for r in dims.rows_to_json(prior, "product_key").collect()}
    rows = prior.collect()
    assert len(encoded) == len(rows)
    for r in rows:
        obj = encoded[r.product_key]
        assert set(obj) == set(schemas.DIM_PRODUCT.fieldNames())
        assert obj["current_price"] == r.current_price and obj["product_name"] == r.product_name
        assert obj["is_current"] is r.is_current
        assert obj["valid_from"] == r.valid_from.strftime("%Y-%m-%dT%H:%M:%S.%f")
        assert obj["valid_to"] == (None if r.valid_to is None
                                   else r.valid_to.strftime("%Y-%m-%dT%H:%M:%S.%f"))


def test_round_trip_of_awkward_values(spark):
    # Made-up rows: a NULL end, microseconds, an awkward double and non-ASCII text.
    rows = [(1, 7, 'Tea "pot"\né中', 0.1 + 0.2, dt.datetime(2023, 5, 1, 10, 0, 0, 123456),
             None, True),
            (2, 7, "", 1e-300, dt.datetime(1970, 1, 1), dt.datetime(2023, 5, 1, 10), False)]
    df = spark.createDataFrame(rows, schemas.DIM_PRODUCT)
    back = dims.json_to_rows(dims.rows_to_json(df), schemas.DIM_PRODUCT)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    partial = spark.createDataFrame([('{"product_key": 3, "extra": 1}',)], "json string")
    got = dims.json_to_rows(partial, schemas.DIM_PRODUCT).collect()[0]
    assert got.product_key == 3 and got.product_name is None
