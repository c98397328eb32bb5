"""Seeded generation of retail source tables, distributed over ``spark.range``.

Every random value is a *draw*: the first 15 hex digits of
``md5('<seed>:<field>:<row id>')`` read as a number and reduced modulo the
range.  A draw depends only on the seed, the field and the row, never on
partitioning or task order, so the same arguments give the same tables on any
cluster.  These tables feed tests and demonstrations of the loads; the
registered jobs read real source tables instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import schemas
from starhouse.functions import dates as fd
from starhouse.functions.money import line_total
from starhouse.functions.text import catalogue_name
from starhouse.operators.keys import assign_surrogate_keys, max_key

# Our own short word lists for names.
FIRST_NAMES = ["Ada", "Bo", "Cy", "Dee", "Eli", "Fay", "Gus", "Hal", "Ivy", "Jo", "Kai", "Lu"]
LAST_NAMES = ["Lane", "Reed", "Moss", "Hart", "Vale", "Birch", "Stone", "Brook", "Frost", "Wells"]
PRODUCT_WORDS = ["oak", "steel", "blue", "red", "kettle", "mug", "tray", "pan", "lamp", "chair",
                 "glass", "linen", "copper", "stool", "bowl", "clock"]


def draw(seed: int, field: str, row_id: Column, modulus: int | Column) -> Column:
    """A repeatable pseudo-random integer in [0, modulus) for each row."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), row_id.cast("string")))
    value = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    return F.pmod(value, modulus if isinstance(modulus, Column) else F.lit(modulus))


def _pick(words: list[str], seed: int, field: str, row_id: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]),
                        (draw(seed, field, row_id, len(words)) + 1).cast("int"))


def generate_users(spark: SparkSession, n: int, seed: int = 1, first_id: int = 1,
                   today: _dt.date = _dt.date(2024, 12, 31)) -> DataFrame:
    """``n`` users: a name, a ###-###-#### phone and an age of 18 to 90 on ``today``."""
    rid = F.col("id")
    min_days, max_days = 18 * 365, 90 * 365
    age_days = draw(seed, "age", rid, max_days - min_days + 1) + min_days
    born = F.date_sub(fd.date_literal(today), age_days.cast("int"))
    phone = F.format_string("%03d-%03d-%04d", draw(seed, "p1", rid, 1000),
                            draw(seed, "p2", rid, 1000), draw(seed, "p3", rid, 10000))
    return spark.range(n).select(
        (rid + first_id).alias("id"),
        F.concat_ws(" ", _pick(FIRST_NAMES, seed, "first", rid),
                    _pick(LAST_NAMES, seed, "last", rid)).alias("name"),
        phone.alias("phone"),
        F.make_timestamp_ntz(F.year(born), F.month(born), F.dayofmonth(born), F.lit(0),
                             F.lit(0), F.lit(0)).alias("date_of_birth"))


def generate_products(spark: SparkSession, n: int, seed: int = 1,
                      existing: DataFrame | None = None) -> DataFrame:
    """``n`` products with ids after the largest existing id.

    Names are three words with only the first letter capitalised (at most 255
    characters); prices are uniform in 10.00 to 1000.00, drawn in cents.
    """
    first = max_key(existing, "id") + 1 if existing is not None else 1
    rid = F.col("id")
    words = F.concat_ws(" ", *[_pick(PRODUCT_WORDS, seed, f"w{i}", rid) for i in range(3)])
    cents = draw(seed, "price", rid, 100_000 - 1_000 + 1) + 1_000
    return spark.range(n).select((rid + first).alias("id"),
                                 catalogue_name(words).alias("name"),
                                 (cents.cast("decimal(12,0)") / 100).cast("double").alias("price"))


class EmptyParentError(ValueError):
    """Foreign keys cannot be drawn from an empty parent table."""


def sample_foreign_keys(rows: DataFrame, row_id: str, parent: DataFrame, parent_key: str,
                        out: str, seed: int = 1) -> DataFrame:
    """Add ``out``: a parent key drawn uniformly, with replacement, for every row.

    The parent's distinct keys are numbered 1..m (distributed surrogate
    keys), each row draws a position and an equi-join on the position fetches
    the key, so only existing keys are drawn, whatever the gaps between them.
    """
    keys = parent.select(F.col(parent_key).alias("_key")).where("_key IS NOT NULL").distinct()
    numbered = assign_surrogate_keys(keys, "_pos", order_by=["_key"])
    m = numbered.count()
    if m == 0:
        raise EmptyParentError(f"no values of {parent_key} to draw from")
    drawn = rows.withColumn("_pos", draw(seed, out, F.col(row_id), m) + 1)
    return drawn.join(numbered, "_pos").drop("_pos").withColumnRenamed("_key", out)


def generate_orders(spark: SparkSession, n: int, users: DataFrame, products: DataFrame,
                    seed: int = 1, now: _dt.datetime = _dt.datetime(2025, 1, 1)) -> DataFrame:
    """Up to ``n`` orders of existing users and products.

    Amount 1 to 5, unit price 10.00 to 1000.00 (independent of the product's
    list price), discount 0.00 to 20.00 percent, a whole hour within the year
    before ``now``, and the line total rounded half up to the cent.  Draws
    that repeat a (user, product, hour) key keep the lowest row id, so the
    source key stays unique.
    """
    rid = F.col("row_id")
    base = spark.range(n).withColumnRenamed("id", "row_id")
    base = sample_foreign_keys(base, "row_id", users, "id", "user_id", seed)
    base = sample_foreign_keys(base, "row_id", products, "id", "product_id", seed)
    hours_back = draw(seed, "hour", rid, 365 * 24) + 1
    when = fd.ts_literal(now) - F.make_dt_interval(F.lit(0), hours_back.cast("int"))
    orders = base.select(
        "row_id", "user_id", "product_id",
        (draw(seed, "amount", rid, 5) + 1).cast("int").alias("amount"),
        (draw(seed, "discount", rid, 2001).cast("decimal(12,0)") / 100).cast("double")
        .alias("discount"),
        ((draw(seed, "price", rid, 99_001) + 1_000).cast("decimal(12,0)") / 100).cast("double")
        .alias("price"),
        fd.truncate_to_hour(when).alias("date"))
    orders = orders.withColumn("final_price", line_total("price", "amount", "discount")
                               .cast("double"))
    first = orders.groupBy("user_id", "product_id", "date").agg(F.min("row_id").alias("row_id"))
    return (orders.join(first, ["user_id", "product_id", "date", "row_id"], "left_semi")
            .select(*[c for c in schemas.SHOP_ORDERS.fieldNames() if c != "received_at"]))
