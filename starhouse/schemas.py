"""Declared schemas of the source tables and the warehouse tables.

Timestamps carry no zone (``timestamp_ntz``): they are wall-clock values in
UTC, so no session time zone can shift them.  Ids and surrogate keys are
64-bit, since the stated problem size (900 million facts) would already use
most of a 32-bit range.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS, DT, B = T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Operational sources.
USER_SNAPSHOTS = _schema(("snapshot_at", TS), ("id", L), ("name", S), ("phone", S),
                         ("date_of_birth", TS))
PRODUCT_SNAPSHOTS = _schema(("snapshot_at", TS), ("id", L), ("name", S), ("price", D))
SHOP_ORDERS = _schema(("user_id", L), ("product_id", L), ("amount", I), ("discount", D),
                      ("price", D), ("final_price", D), ("date", TS), ("received_at", TS))

# Warehouse tables.
DIM_DATE = _schema(("date_key", I), ("epoch", L), ("date_actual", DT), ("year", I),
                   ("quarter", I), ("month", I), ("day", I), ("day_of_week", I),
                   ("day_name", S), ("month_name", S), ("is_weekend", B))
DIM_PRODUCT = _schema(("product_key", L), ("product_id", L), ("product_name", S),
                      ("current_price", D), ("valid_from", TS), ("valid_to", TS),
                      ("is_current", B))
DIM_USER = _schema(("user_key", L), ("user_id", L), ("name", S), ("phone", S),
                   ("date_of_birth", DT))
# Users with every version of their name, phone and birth date.
DIM_USER_HISTORY = _schema(("user_key", L), ("user_id", L), ("name", S), ("phone", S),
                           ("date_of_birth", DT), ("valid_from", TS), ("valid_to", TS),
                           ("is_current", B))
FACT_SALES = _schema(("sale_key", L), ("date_key", I), ("product_key", L), ("user_key", L),
                     ("amount", I), ("price", D), ("discount", D), ("final_price", D))
# Fact table identified by the source order key (user, product, order time).
FACT_SALES_SOURCE_KEY = _schema(("sale_key", L), ("date_key", I), ("product_key", L),
                                ("user_key", L), ("user_id", L), ("product_id", L),
                                ("order_ts", TS), ("amount", I), ("price", D),
                                ("discount", D), ("final_price", D))
# The same after a repair, with what was done to each fact: kept or added.
MENDED_FACT_SALES = T.StructType([*FACT_SALES_SOURCE_KEY.fields, *_schema(("action", S)).fields])

# Order rows a fact load could not insert, with the reason.
FACT_QUARANTINE = _schema(("user_id", L), ("product_id", L), ("amount", I), ("discount", D),
                          ("price", D), ("final_price", D), ("order_ts", TS), ("received_at", TS),
                          ("date_key", I), ("user_key", L), ("reason", S))

# One mergeable summary of the distinct buyers of each order day.
DAILY_BUYERS = _schema(("order_day", DT), ("buyers", T.BinaryType()))

# Source tables by file name.
SOURCES = {
    "user_snapshots": USER_SNAPSHOTS,
    "product_snapshots": PRODUCT_SNAPSHOTS,
    "shop_orders": SHOP_ORDERS,
    "prior_dim_product": DIM_PRODUCT,
}

# Declared NOT NULL columns of the sources.
REQUIRED = {
    "user_snapshots": ["id", "name", "phone", "date_of_birth"],
    "product_snapshots": ["name", "price"],
    "shop_orders": ["user_id", "product_id", "amount", "price", "final_price", "date"],
    "prior_dim_product": ["product_key", "product_id", "product_name", "current_price",
                          "valid_from", "is_current"],
}

# Declared maximum lengths in characters: user and product names 255, source
# phone 20, dimension phone 50.
NAME_MAX = 255
SOURCE_PHONE_MAX = 20
DIM_PHONE_MAX = 50
