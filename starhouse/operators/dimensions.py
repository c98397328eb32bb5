"""Dimension loads: insert-only users and history-keeping (type 2) products.

Each load takes the previous dimension and one source export and returns the
whole new dimension plus the rows it added, the rows it rejected and counts.
Nothing is updated in place: the caller writes the new dimension to a new
location, never over the one being read.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse import schemas
from starhouse.functions import dates as fd
from starhouse.operators.keys import assign_surrogate_keys, max_key, number_and_total, number_rows
from starhouse.session import stage


@dataclass
class LoadResult:
    """Outcome of one load: the new table, its delta, rejected input and counts."""
    table: DataFrame
    added: DataFrame
    rejected: DataFrame
    counts: dict[str, int] = field(default_factory=dict)
    closed: DataFrame | None = None


def _reason(*checks: tuple[Column, str]) -> Column:
    """Comma-separated names of the failed checks, '' when all pass."""
    return F.concat_ws(",", *[F.when(cond, F.lit(name)) for cond, name in checks])


# ----------------------------------------------------------------------------
# Insert-only (type 0/1 without updates) user dimension
# ----------------------------------------------------------------------------

def user_export_rows(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split one user export into loadable rows and rejected rows with a reason.

    Copies count once.  A row is rejected when name or phone is NULL, the name
    is over 255 characters or the phone over 50 (characters, not bytes).
    """
    rows = export.dropDuplicates()
    reason = _reason((F.col("id").isNull(), "null_id"),
                     (F.col("name").isNull(), "null_name"),
                     (F.col("phone").isNull(), "null_phone"),
                     (F.length("name") > schemas.NAME_MAX, "name_too_long"),
                     (F.length("phone") > schemas.DIM_PHONE_MAX, "phone_too_long"))
    tagged = rows.withColumn("reason", reason)
    rejected = tagged.where(F.col("reason") != "")
    valid = tagged.where(F.col("reason") == "").drop("reason")
    return valid, rejected


def load_dim_user(export: DataFrame, dim_user: DataFrame,
                  key_after: int | None = None) -> LoadResult:
    """Add every valid user of ``export`` whose id is not yet in ``dim_user``.

    Existing rows are never updated or deleted, so later name or phone
    changes do not arrive.  Names and phones are kept exactly; the birth
    timestamp becomes a date.  New keys are consecutive in user_id order above
    the largest existing key (``key_after`` when the caller already knows it).
    """
    valid, rejected = user_export_rows(export)
    shaped = valid.select(F.col("id").alias("user_id"), "name", "phone",
                          F.to_date("date_of_birth").alias("date_of_birth"))
    new = shaped.join(dim_user.select("user_id"), "user_id", "left_anti")
    after = max_key(dim_user, "user_key") if key_after is None else key_after
    added, n_added = number_rows(new, "user_key", order_by=["user_id"], after=after)
    added = added.select(*schemas.DIM_USER.fieldNames())
    return LoadResult(table=dim_user.unionByName(added), added=added, rejected=rejected,
                      counts={"users_added": n_added, "max_key": after + n_added})


# ----------------------------------------------------------------------------
# Type 2 product dimension
# ----------------------------------------------------------------------------

def product_export_rows(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split one product export into loadable rows and rejected rows with a reason.

    Copies count once; a NULL id (a draft product) or a name over 255
    characters is rejected.
    """
    rows = export.dropDuplicates()
    reason = _reason((F.col("id").isNull(), "null_id"),
                     (F.col("name").isNull(), "null_name"),
                     (F.col("price").isNull(), "null_price"),
                     (F.length("name") > schemas.NAME_MAX, "name_too_long"))
    tagged = rows.withColumn("reason", reason)
    return (tagged.where(F.col("reason") == "").drop("reason"),
            tagged.where(F.col("reason") != ""))


def differs(a: Column, b: Column) -> Column:
    """Exact, NULL-safe inequality (case, spaces and every bit of a double count)."""
    return ~a.eqNullSafe(b)


def classify_products(current: DataFrame, source: DataFrame) -> DataFrame:
    """Per source product: whether it has a current version and whether any differs.

    ``source`` has (product_id, src_name, src_price); one left join to the
    current rows, then an aggregation that reuses the join's partitioning.
    """
    cur = current.select("product_id", "product_name", "current_price",
                         F.lit(True).alias("_cur"))
    j = source.join(cur, "product_id", "left")
    changed = F.col("_cur") & (differs(F.col("product_name"), F.col("src_name"))
                               | differs(F.col("current_price"), F.col("src_price")))
    return (j.groupBy("product_id", "src_name", "src_price")
            .agg(F.max(F.coalesce(F.col("_cur"), F.lit(False))).alias("has_current"),
                 F.max(F.coalesce(changed, F.lit(False))).alias("changed"),
                 F.count("_cur").alias("n_current")))


def close_versions(dim: DataFrame, product_ids: DataFrame, as_of: Column) -> DataFrame:
    """Close every current version of the given products at ``as_of``.

    Closed rows keep their key, attributes and ``valid_from``; all other rows
    pass unchanged.
    """
    marks = product_ids.select("product_id").distinct().withColumn("_close", F.lit(True))
    j = dim.join(marks, "product_id", "left")
    hit = F.coalesce(F.col("_close"), F.lit(False)) & F.col("is_current")
    return j.select(
        "product_key", "product_id", "product_name", "current_price", "valid_from",
        F.when(hit, as_of).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(hit, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"))


def apply_product_export(dim: DataFrame, export: DataFrame, as_of: str | _dt.datetime,
                         key_after: int | None = None) -> LoadResult:
    """Apply one product export to the type 2 dimension as of ``as_of``.

    * no current version: open one;
    * any current version differs in name or price: close all current
      versions at ``as_of`` and open one;
    * otherwise, and for products absent from the export: nothing.

    Opened versions have ``valid_from = as_of``, ``valid_to`` NULL and keys
    numbered consecutively in product_id order above the existing maximum
    (``key_after`` when the caller already knows it).
    One ``as_of`` per load keeps the history gapless: a closed version ends
    exactly where its successor starts.
    """
    at = fd.ts_literal(as_of)
    valid, rejected = product_export_rows(export)
    source = valid.select(F.col("id").alias("product_id"), F.col("name").alias("src_name"),
                          F.col("price").alias("src_price"))
    current = dim.where(F.col("is_current"))
    changed = F.col("has_current") & F.col("changed")
    opens = classify_products(current, source).where(~F.col("has_current") | changed)
    after = max_key(dim, "product_key") if key_after is None else key_after
    # One written table holds the products to open and to close, and their counts.
    numbered, n = number_and_total(
        opens.select("product_id", F.col("src_name").alias("product_name"),
                     F.col("src_price").alias("current_price"), at.alias("valid_from"),
                     F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                     F.lit(True).alias("is_current"), F.when(changed, F.col("n_current")).alias("closes")),
        "product_key", {"changed": F.col("closes").isNotNull().cast("int"), "closed": F.col("closes")},
        order_by=["product_id"], after=after)
    opened = numbered.select(*schemas.DIM_PRODUCT.fieldNames())
    to_close = numbered.where(F.col("closes").isNotNull()).select("product_id")
    if n["changed"]:
        kept = close_versions(dim, to_close, at)
        closed = current.join(to_close, "product_id", "left_semi")
    else:
        kept = dim
        closed = dim.limit(0)
    return LoadResult(
        table=kept.unionByName(opened), added=opened, rejected=rejected, closed=closed,
        counts={"versions_opened": n["rows"], "products_changed": n["changed"],
                "versions_closed": n["closed"], "max_key": after + n["rows"]})


def change_preview(current: DataFrame, export: DataFrame, n: int = 1) -> DataFrame:
    """The first ``n`` current versions whose export values differ, old beside new.

    Ordered by product_id, then product_key; pairs match on product_id and
    differ when name or price differ exactly and NULL-safely.
    """
    src = (export.where(F.col("id").isNotNull()).dropDuplicates()
           .select(F.col("id").alias("product_id"), F.col("name").alias("new_name"),
                   F.col("price").alias("new_price")))
    cur = current.where(F.col("is_current")).select(
        "product_id", "product_key", F.col("product_name").alias("old_name"),
        F.col("current_price").alias("old_price"))
    pairs = cur.join(src, "product_id")
    changed = pairs.where(differs(F.col("old_name"), F.col("new_name"))
                          | differs(F.col("old_price"), F.col("new_price")))
    return (changed.orderBy("product_id", "product_key").limit(n)
            .select("product_id", "product_key", "old_name", "new_name", "old_price",
                    "new_price"))


# ----------------------------------------------------------------------------
# Keyed update, as when closing versions
# ----------------------------------------------------------------------------

class DuplicateKeyError(ValueError):
    """An update set holds a key more than once."""


def keyed_update(target: DataFrame, updates: DataFrame, key: str) -> LoadResult:
    """Overwrite the update's columns of every target row whose key matches.

    Matched rows take the update's values, NULL included; unmatched updates
    are ignored and nothing is inserted.  An update set with a repeated key is
    rejected before anything is computed from it.
    """
    dupes = updates.groupBy(key).count().where(F.col("count") > 1)
    if not dupes.isEmpty():
        raise DuplicateKeyError(f"update set repeats values of {key}")
    cols = [c for c in updates.columns if c != key]
    upd = updates.select(key, *[F.col(c).alias(f"_u_{c}") for c in cols],
                         F.lit(True).alias("_u_hit"))
    j = target.join(upd, key, "left")
    hit = F.coalesce(F.col("_u_hit"), F.lit(False))
    out = j.select(*[F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).cast(
        target.schema[c].dataType).alias(c) if c in cols else F.col(c)
        for c in target.columns])
    n_updated = target.join(updates.select(key), key, "left_semi").count()
    return LoadResult(table=out, added=target.limit(0), rejected=updates.join(
        target.select(key), key, "left_anti"), counts={"rows_updated": n_updated})


# ----------------------------------------------------------------------------
# JSON codec for dimension rows
# ----------------------------------------------------------------------------

JSON_OPTIONS = {"ignoreNullFields": "false",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def rows_to_json(df: DataFrame, key: str | None = None) -> DataFrame:
    """Encode each row as one JSON object with every column, NULLs included.

    Timestamps are written with six fractional digits; doubles in their
    shortest round-tripping form.
    """
    js = F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias("json")
    return df.select(key, js) if key else df.select(js)


def json_to_rows(df: DataFrame, schema, column: str = "json") -> DataFrame:
    """Decode JSON object texts into typed columns; missing fields give NULL."""
    return (df.select(F.from_json(F.col(column), schema, JSON_OPTIONS).alias("_r"))
            .select("_r.*"))


# ----------------------------------------------------------------------------
# Whole histories in one pass
# ----------------------------------------------------------------------------

def rebuild_user_dimension(exports: DataFrame, dim_user: DataFrame | None = None) -> DataFrame:
    """The insert-only user dimension after loading every export in time order.

    Equal to one ``load_dim_user`` run per export, but a single pass: each
    user's row comes from the first export in which it is valid, and keys
    follow (that export, user_id) above the existing maximum.
    """
    # Partitioning by id serves the copy removal, the grouping and the join.
    valid, _ = user_export_rows(exports.repartition("id"))
    first = valid.groupBy("id").agg(F.min("snapshot_at").alias("snapshot_at"))
    rows = valid.join(first, ["id", "snapshot_at"]).select(
        F.col("id").alias("user_id"), "name", "phone",
        F.to_date("date_of_birth").alias("date_of_birth"), "snapshot_at")
    after = 0
    if dim_user is not None:
        rows = rows.join(dim_user.select("user_id"), "user_id", "left_anti")
        after = max_key(dim_user, "user_key")
    added = assign_surrogate_keys(rows, "user_key", order_by=["snapshot_at", "user_id"],
                                  after=after).select(*schemas.DIM_USER.fieldNames())
    return added if dim_user is None else dim_user.unionByName(added)


def rebuild_user_history(exports: DataFrame) -> LoadResult:
    """The type 2 user dimension after applying every export in time order.

    The first valid export of a user opens a version, and so does each later one
    whose name, phone or birth date differs from the valid one before; the older
    version ends there.  Absent users keep their version, and an export that
    rejects a user's row leaves the history as it is.  A window over each user's
    exports gives that in one pass.  Keys follow (valid_from, user_id).  ``added``
    counts opened and closed versions per export.
    """
    valid, rejected = user_export_rows(exports.repartition("id"))
    values = F.struct("name", "phone", F.to_date("date_of_birth").alias("date_of_birth"))
    rows = valid.groupBy(F.col("id").alias("user_id"), F.col("snapshot_at").alias("valid_from")).agg(
        F.min(values).alias("v"))
    by_time = Window.partitionBy("user_id").orderBy("valid_from")
    opened = (rows.withColumn("_before", F.lag("v").over(by_time)).where(differs(F.col("v"), F.col("_before")))
              .select("user_id", "v.*", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))
              .withColumn("is_current", F.col("valid_to").isNull()))
    table = assign_surrogate_keys(opened, "user_key", order_by=["valid_from", "user_id"])
    changes = (table.select(F.explode(F.array(
        F.struct(F.col("valid_from").alias("snapshot_at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("valid_to").alias("snapshot_at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("c")).select("c.*").where("snapshot_at is not null")
        .groupBy("snapshot_at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    return LoadResult(table=table, added=changes, rejected=rejected)


def rebuild_product_history(prior: DataFrame, exports: DataFrame) -> DataFrame:
    """The type 2 dimension after applying every export in time order, in one pass.

    Equal to one ``apply_product_export`` per export, each as of its own
    instant.  A product's state after an export is the values it was last
    opened with, so after its first valid export a new version opens exactly
    when its values differ from its previous valid export; at the first one,
    when it has no current version or any current version differs.  Each
    product's exports (at most one row per export) are compared with a window,
    new keys follow (export instant, product_id) above the prior maximum, and
    each version ends where the product's next one starts.
    """
    # Partitioning by id serves the copy removal and the per-product window.
    valid, _ = product_export_rows(exports.repartition("id"))
    w = Window.partitionBy("product_id").orderBy("valid_from")
    ev = valid.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                      F.col("price").alias("current_price"),
                      F.col("snapshot_at").alias("valid_from"))
    ev = ev.select("*", F.lag("product_name").over(w).alias("_prev_name"),
                   F.lag("current_price").over(w).alias("_prev_price"),
                   F.row_number().over(w).alias("_i"))
    first = ev.where(F.col("_i") == 1).select(
        "product_id", F.col("product_name").alias("src_name"),
        F.col("current_price").alias("src_price"))
    cls = classify_products(prior.where(F.col("is_current")), first).select(
        "product_id", "has_current", "changed")
    ev = ev.join(cls, "product_id", "left")
    opens = ev.where(
        ((F.col("_i") == 1) & (~F.col("has_current") | F.col("changed")))
        | ((F.col("_i") > 1) & (differs(F.col("product_name"), F.col("_prev_name"))
                                | differs(F.col("current_price"), F.col("_prev_price")))))
    keyed = assign_surrogate_keys(
        opens.select("product_id", "product_name", "current_price", "valid_from"),
        "product_key", order_by=["valid_from", "product_id"], after=max_key(prior, "product_key"))
    nxt = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    opened = keyed.select("product_key", "product_id", "product_name", "current_price",
                          "valid_from", nxt.alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull())
    first_open = opened.groupBy("product_id").agg(F.min("valid_from").alias("_t"))
    j = prior.join(first_open, "product_id", "left")
    hit = F.col("_t").isNotNull() & F.col("is_current")
    kept = j.select("product_key", "product_id", "product_name", "current_price", "valid_from",
                    F.when(hit, F.col("_t")).otherwise(F.col("valid_to")).alias("valid_to"),
                    F.when(hit, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"))
    return kept.unionByName(opened.select(*schemas.DIM_PRODUCT.fieldNames()))
