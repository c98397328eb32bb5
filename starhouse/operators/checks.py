"""Integrity checks that the source declares but the files do not enforce.

Each check is a table-wide query returning the violating rows or counts, so it
can gate a load (strict mode raises) or feed a data-quality report.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class IntegrityError(ValueError):
    """A strict check found violations."""


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for each column; one scan of ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                      for c in columns])
    return counts.select(F.lit(table).alias("table_name"), F.inline(pairs))


def check_not_null(tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]],
                   strict: bool = False) -> DataFrame:
    """NULL counts of every required column of every table, zero counts included.

    With ``strict`` any count above zero raises ``IntegrityError``; only the
    small count table reaches the driver.
    """
    parts = [null_counts(tables[t], t, cols) for t, cols in required.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if strict:
        bad = out.where(F.col("null_rows") > 0).collect()
        if bad:
            raise IntegrityError("NULLs in required columns: " + ", ".join(
                f"{r.table_name}.{r.column_name}={r.null_rows}" for r in bad))
    return out


def check_unique(df: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """Keys held by more than one row: ``row_count`` and ``distinct_rows``.

    ``distinct_rows`` counts the rows that differ in some column other than
    the key and ``ignore`` (NULL equals NULL), so 1 means mere copies.  Two
    aggregations, both with partial aggregation before the shuffle.
    """
    values = [c for c in df.columns if c not in keys and c not in ignore]
    per_row = df.groupBy(*keys, *values).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(*keys)
            .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("row_count") > 1))


def check_foreign_key(child: DataFrame, parent: DataFrame, child_key: str,
                      parent_key: str) -> DataFrame:
    """Child key values without a parent, with the number of child rows using each.

    The child is reduced to one row per key value before the join, so the
    shuffle carries distinct keys only; NULL keys on either side don't count.
    """
    refs = child.where(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias("id")).agg(F.count(F.lit(1)).alias("order_rows"))
    parents = parent.select(F.col(parent_key).alias("id")).where(F.col("id").isNotNull()).distinct()
    return refs.join(parents, "id", "left_anti")


def check_max_length(df: DataFrame, table: str, limits: Mapping[str, int], row_id: Column,
                     snapshot_at: Column | None = None) -> DataFrame:
    """Values longer than their declared length, in characters (code points).

    One row per column, row id and export, with the longest value; one scan.
    """
    snap = snapshot_at if snapshot_at is not None else F.lit(None).cast("timestamp_ntz")
    found = F.array(*(F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length"),
                               F.lit(limit).alias("limit")) for c, limit in limits.items()))
    return (df.select(F.lit(table).alias("table_name"), row_id.cast("long").alias("row_id"),
                      snap.alias("snapshot_at"), F.inline(found)).where("length > `limit`")
            .groupBy("table_name", "column_name", "row_id", "snapshot_at")
            .agg(F.max("length").cast("int").alias("length")))


def apply_defaults(df: DataFrame, defaults: Mapping[str, object],
                   schema: StructType | None = None) -> DataFrame:
    """Add each *missing* column with its default; existing values, NULL included, stay.

    With ``schema`` the columns come out in its order and types.
    """
    out = df
    for column, value in defaults.items():
        if column not in out.columns:
            dtype = schema[column].dataType if schema is not None else None
            lit = F.lit(value)
            out = out.withColumn(column, lit.cast(dtype) if dtype is not None else lit)
    if schema is not None:
        out = out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return out


def scd2_integrity(dim: DataFrame, key: str = "product_key",
                   business_key: str = "product_id") -> DataFrame:
    """Products whose version history breaks the type 2 rules, per issue.

    Issues: ``no_current`` (n = 0), ``many_current`` (n = current rows),
    ``gap`` and ``overlap`` between consecutive versions ordered by
    valid_from then key, ``flag_mismatch`` (flag contradicts valid_to) and
    ``bad_interval`` (valid_to not after valid_from).  Versions are compared
    with their predecessor by a window per product, so each product's history
    is read once.
    """
    w = Window.partitionBy(business_key).orderBy("valid_from", key)
    prev_to = F.lag("valid_to").over(w)
    has_prev = F.lag(key).over(w).isNotNull()
    rows = dim.select(
        business_key, "is_current", "valid_from", "valid_to",
        (has_prev & prev_to.isNotNull() & (prev_to < F.col("valid_from"))).alias("gap"),
        (has_prev & (prev_to.isNull() | (prev_to > F.col("valid_from")))).alias("overlap"))
    flag = ((F.col("is_current") & F.col("valid_to").isNotNull())
            | (~F.col("is_current") & F.col("valid_to").isNull()))
    bad = F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))
    per = rows.groupBy(business_key).agg(
        F.count_if(F.col("is_current")).alias("current_rows"),
        F.count_if(F.col("gap")).alias("gap"), F.count_if(F.col("overlap")).alias("overlap"),
        F.count_if(flag).alias("flag_mismatch"), F.count_if(bad).alias("bad_interval"))

    def issue(name: str, n: Column, hit: Column) -> Column:
        return F.struct(F.lit(name).alias("issue"), n.cast("long").alias("n"), hit.alias("hit"))

    cur = F.col("current_rows")
    issues = F.array(
        issue("no_current", F.lit(0), cur == 0), issue("many_current", cur, cur > 1),
        *[issue(c, F.col(c), F.col(c) > 0)
          for c in ("gap", "overlap", "flag_mismatch", "bad_interval")])
    return (per.select(business_key, F.inline(issues)).where("hit")
            .select(business_key, "issue", F.col("n").cast("long").alias("n")))


def fact_orphans(facts: DataFrame, dim_date: DataFrame, dim_product: DataFrame,
                 dim_user: DataFrame) -> DataFrame:
    """(sale_key, missing) for every fact key without a dimension row; NULL keys miss."""
    def missing(fk: str, dim: DataFrame, name: str) -> DataFrame:
        keys = dim.select(F.col(fk).alias("_k"))
        return (facts.select("sale_key", F.col(fk).alias("_k"))
                .join(keys, "_k", "left_anti")
                .select("sale_key", F.lit(name).alias("missing")))
    return (missing("date_key", dim_date, "date")
            .unionByName(missing("product_key", dim_product, "product"))
            .unionByName(missing("user_key", dim_user, "user")))
