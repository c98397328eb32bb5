"""Sales fact loads: resolve surrogate keys and append unseen facts.

``classify_orders`` makes one pass over the order rows: the calendar is a
semi join, users and product versions are shuffle joins whose small side is a
written table, so that adaptive execution can split a hot user or product.
Rows that have a fact drop out before anything is written.  Each other row leaves with an
outcome -- ``pending`` (unknown user), ``quarantine`` (no current product
version or NULL discount) or ``candidate`` -- and the result is staged once,
so pending rows, quarantined rows and facts all come from the same data.

Two ways to decide which candidates are new:

* ``match="surrogate"`` -- the candidates' (date_key, product_key, user_key)
  triple must be absent from the fact table.  There is no deduplication
  within a run.  This match has two known faults, which the audits
  measure: a product change reloads that product's earlier orders under the
  new key (revenue counted twice), and a later order of the same user,
  product and day is lost once the first has a fact.
* ``match="source_key"`` -- facts also store the source order key
  (user_id, product_id, order_ts) and a candidate is new when that key is
  absent.  One fact per key, the earliest landed row winning.  Copies, late
  landings and product changes never double count and no order is lost.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse import schemas
from starhouse.functions import dates as fd
from starhouse.operators.keys import max_key, number_and_total
from starhouse.session import stage

ORDER_COLUMNS = ["user_id", "product_id", "amount", "discount", "price", "final_price",
                 "date", "received_at"]
FACT_MEASURES = ["amount", "price", "discount", "final_price"]
TRIPLE = ["date_key", "product_key", "user_key"]


class InvalidFactsError(ValueError):
    """Candidates that cannot become facts (missing product key or discount)."""


@dataclass
class FactLoad:
    facts: DataFrame          # the whole fact table after the load
    added: DataFrame          # facts added by this load
    pending: DataFrame        # orders of users not yet in the user dimension
    quarantined: DataFrame    # candidates with a reason, never loaded
    counts: dict[str, int] = field(default_factory=dict)
    dims: tuple[DataFrame, ...] = ()  # (dim_date, dim_user, dim_product) loaded against


def calendar_stats(dim_date: DataFrame):
    """First and last day of a calendar, from one aggregation."""
    return dim_date.agg(F.min("date_actual").alias("lo"), F.max("date_actual").alias("hi")).first()


def within_calendar(orders: DataFrame, stats, column: str = "date") -> DataFrame:
    """Orders whose time lies between the calendar's first and last day.

    Only the bounds reach the driver; the range predicate is pushed into the
    order scan so Parquet skips row groups outside the calendar.  The semi
    join on the day key that follows still drops days missing inside it.
    """
    if stats["lo"] is None:
        return orders.limit(0)
    return orders.where((F.col(column) >= fd.ts_literal(stats["lo"]))
                        & (F.col(column) < fd.ts_literal(stats["hi"] + _dt.timedelta(days=1))))


def classify_orders(orders: DataFrame, dim_date: DataFrame, dim_user: DataFrame,
                    product_keys: DataFrame) -> DataFrame:
    """Resolve day, user and product keys and tag each order row with an outcome.

    ``product_keys`` has (product_id, product_key): one row per current
    version, or one per product; or the rows of ``version_lists``, from which each
    order takes the version of its time.  Rows whose day is outside the calendar are
    dropped.  Orders of unknown users are ``pending`` and are not joined to
    products, so they stay one row each.
    """
    stats = calendar_stats(dim_date)
    o = within_calendar(orders.select(*ORDER_COLUMNS), stats)
    o = o.withColumn("date_key", fd.date_key("date"))
    o = o.join(dim_date.select("date_key"), "date_key", "left_semi")
    users = dim_user.select("user_id", "user_key")
    o = o.join(users, "user_id", "left")
    pk = product_keys.withColumnRenamed("product_id", "_pid")
    o = o.join(pk, (o["product_id"] == pk["_pid"]) & o["user_key"].isNotNull(), "left")
    if "versions" in pk.columns:
        o = o.withColumn("product_key", version_at("versions", "date"))
    no_product = F.col("product_key").isNull()
    no_discount = F.col("discount").isNull()
    reason = F.concat_ws(",", F.when(no_product, F.lit("no_product")),
                         F.when(no_discount, F.lit("null_discount")))
    outcome = (F.when(F.col("user_key").isNull(), F.lit("pending"))
               .when(no_product | no_discount, F.lit("quarantine"))
               .otherwise(F.lit("candidate")))
    return o.select(*ORDER_COLUMNS, "date_key", "user_key", "product_key",
                    outcome.alias("outcome"),
                    F.when(outcome == "quarantine", reason).alias("reason"))


def current_versions(dim_product: DataFrame) -> DataFrame:
    """(product_id, product_key) of every current version."""
    return dim_product.where(F.col("is_current")).select("product_id", "product_key")


def latest_current_version(dim_product: DataFrame) -> DataFrame:
    """(product_id, product_key) with the largest key among current versions."""
    return (dim_product.where(F.col("is_current")).groupBy("product_id")
            .agg(F.max("product_key").alias("product_key")))


def version_lists(dim_product: DataFrame) -> DataFrame:
    """(product_id, versions): all versions of each product, as many as its exports at most."""
    return dim_product.groupBy("product_id").agg(
        F.collect_list(F.struct("valid_from", "valid_to", "product_key")).alias("versions"))


def version_at(versions: str, at: str) -> Column:
    """Key of the version valid at a time, or else of the next one to come.

    Of several valid versions the latest start wins, of several next ones the
    earliest; then the largest key.
    """
    time = F.col(at)
    valid = F.filter(versions, lambda v: (v["valid_from"] <= time) & (
        v["valid_to"].isNull() | (v["valid_to"] > time)))
    later = F.filter(versions, lambda v: v["valid_from"] > time)
    return F.coalesce(
        F.array_max(F.transform(valid, lambda v: F.struct(v["valid_from"], v["product_key"].alias("k"))))["k"],
        -F.array_min(F.transform(later, lambda v: F.struct(v["valid_from"], (-v["product_key"]).alias("k"))))["k"])


def classify_new_orders(orders: DataFrame, dim_date: DataFrame, dim_user: DataFrame, product_keys: DataFrame,
                        loaded: DataFrame, keys: dict[str, str]) -> DataFrame:
    """``classify_orders`` without the candidates that have a fact; pending and quarantined rows stay.

    ``keys`` maps columns of ``loaded`` to those of classified orders.  Only orders of days that have
    facts are compared with these, as most orders of a load lie on later days.  Just the days of
    ``loaded`` reach the driver, as many as the calendar holds at most.
    """
    days = [r[0] for r in loaded.where("date_key IS NOT NULL").select("date_key").distinct().collect()]
    filled = F.col("date_key").isin(days)
    fresh, again = (classify_orders(orders, dim_date.where(part), dim_user, product_keys) for part in (~filled, filled))
    known = loaded.select(*(F.col(c).alias(f"_f_{c}") for c in keys))
    same = F.col("outcome") == "candidate"
    for fact, order in keys.items():
        same &= F.col(order) == F.col(f"_f_{fact}")
    return fresh.unionByName(again.join(known, same, "left_anti"))


def number_candidates(classified: DataFrame, copies: Column, after: int
                      ) -> tuple[DataFrame, DataFrame, DataFrame, dict[str, int]]:
    """Write classified rows once; return facts with new keys, pending rows, quarantined rows and their counts.

    Within each partition the candidates have to come first.  ``copies`` is the number of candidates
    that a candidate's row stands for.
    """
    def rows(outcome: str) -> Column:
        return (F.col("outcome") == outcome).cast("long")

    keyed, totals = number_and_total(
        classified, "sale_key", {"candidates": rows("candidate") * copies, "pending": rows("pending"),
                                 "quarantined": rows("quarantine")},
        after=after, numbered=F.col("outcome") == "candidate")
    pending = keyed.where(F.col("outcome") == "pending").select(*ORDER_COLUMNS)
    quarantined = keyed.where(F.col("outcome") == "quarantine").select(
        "user_id", "product_id", "amount", "discount", "price", "final_price",
        F.col("date").alias("order_ts"), "received_at", "date_key", "user_key", "reason")
    counts = totals | {"added": totals["rows"], "max_key": after + totals["rows"]}
    del counts["rows"]
    return keyed.where(F.col("outcome") == "candidate"), pending, quarantined, counts


def _check_invalid(quarantined: DataFrame, counts: dict[str, int], on_invalid: str) -> None:
    if on_invalid not in ("error", "quarantine"):
        raise ValueError("on_invalid must be 'error' or 'quarantine'")
    if on_invalid == "error" and counts["quarantined"]:
        first = quarantined.first()
        raise InvalidFactsError(
            f"order of user {first['user_id']}, product {first['product_id']} at "
            f"{first['order_ts']} cannot be loaded: {first['reason']}")


def load_fact_sales(orders: DataFrame, dim_date: DataFrame, dim_user: DataFrame,
                    dim_product: DataFrame, fact_sales: DataFrame,
                    on_invalid: str = "error", key_after: int | None = None) -> FactLoad:
    """Append the orders whose surrogate triple has no fact yet (``match="surrogate"``).

    Every order row is a candidate, copies included; a product with two
    current versions yields two candidates.  In ``error`` mode any candidate
    with a NULL product key or discount raises before anything is returned for
    writing; in ``quarantine`` mode such rows come back separately.  New keys
    follow ``key_after`` (default: the largest key of ``fact_sales``).
    """
    classified = classify_new_orders(orders, dim_date, dim_user, current_versions(dim_product),
                                     fact_sales, {c: c for c in TRIPLE})
    after = max_key(fact_sales, "sale_key") if key_after is None else key_after
    added, pending, quarantined, counts = number_candidates(
        classified.sortWithinPartitions("outcome"), F.lit(1), after)
    _check_invalid(quarantined, counts, on_invalid)
    added = added.select(*schemas.FACT_SALES.fieldNames())
    return FactLoad(facts=fact_sales.unionByName(added), added=added, pending=pending,
                    quarantined=quarantined, counts=counts)


def earliest_per_source_key(candidates: DataFrame, before: Sequence[str] = ()) -> DataFrame:
    """One row per (user_id, product_id, date): the earliest landed row, with the number of its ``copies``.

    Ties on ``received_at`` go to the smallest amount, then discount, price and
    final_price.  The keys of day, user and product follow from the source key, so the rows are shuffled
    once, into the order in which facts are numbered: by day, product, user and time.  There, rows that
    differ only in ``received_at`` collapse first.  Rows with different values in the columns
    ``before``, which lead the order, are kept apart.
    """
    order = [*before, *TRIPLE, "date"]
    values = [c for c in candidates.columns if c != "received_at"]
    landed = candidates.repartitionByRange(*order).groupBy(*values).agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies"))
    same = Window.partitionBy(*order).orderBy("received_at", "amount", "discount", "price", "final_price")
    every = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (landed.withColumn("copies", F.sum("copies").over(every)).withColumn("_turn", F.row_number().over(same))
            .where("_turn = 1").drop("_turn").sortWithinPartitions(*order))


def load_fact_sales_source_key(orders: DataFrame, dim_date: DataFrame, dim_user: DataFrame,
                               dim_product: DataFrame, fact_sales: DataFrame,
                               on_invalid: str = "quarantine",
                               key_after: int | None = None,
                               by_order_time: bool = False) -> FactLoad:
    """Append one fact per source order key not yet loaded (``match="source_key"``).

    product_key is the largest key among the product's current versions or, with
    ``by_order_time``, the version valid when the order was placed (see
    ``version_at``); product changes then never touch earlier orders.
    Keys are numbered in (date_key, product_key, user_key, order_ts) order
    above ``key_after`` (default: the largest key of ``fact_sales``), so
    reruns and split runs give the same facts.  ``fact_sales`` may be just the
    part of the fact table that can hold the orders' keys.
    """
    versions = version_lists(dim_product) if by_order_time else latest_current_version(dim_product)
    users = dim_user.groupBy("user_id").agg(F.min("user_key").alias("user_key"))
    classified = classify_new_orders(orders, dim_date, users, stage(versions, "product-versions"), fact_sales,
                                     {"user_id": "user_id", "product_id": "product_id", "order_ts": "date"})
    after = max_key(fact_sales, "sale_key") if key_after is None else key_after
    # Rows that become no fact stay one by one.
    single = F.when(F.col("outcome") != "candidate", F.monotonically_increasing_id())
    first = earliest_per_source_key(classified.withColumn("single", single), before=["outcome", "single"])
    added, pending, quarantined, counts = number_candidates(first, F.col("copies"), after)
    _check_invalid(quarantined, counts, on_invalid)
    added = added.withColumnRenamed("date", "order_ts").select(*schemas.FACT_SALES_SOURCE_KEY.fieldNames())
    return FactLoad(facts=fact_sales.unionByName(added), added=added, pending=pending,
                    quarantined=quarantined, counts=counts)
