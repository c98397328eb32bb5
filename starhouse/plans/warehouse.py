"""Warehouse jobs: dimension builds, the scheduled refresh and its replay.

Each job reads the source tables of a folder and writes the warehouse tables
to a ``WarehouseStore``.  Runs that depend on each other (one per export or
per scheduled instant) are a short loop on the driver over the distinct
instants -- a handful of values -- and every run is a set of distributed
DataFrame jobs that start from the tables the previous run wrote.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import sources
from starhouse.functions import dates as fd
from starhouse.operators import dimensions as dims
from starhouse.operators import facts
from starhouse.operators.calendar import DEFAULT_END, DEFAULT_START, build_dim_date
from starhouse.session import stage
from starhouse.sources.store import WarehouseStore
from starhouse.streaming.facts import FactStreamTables, load_batch

FIRST_PRODUCT_EXPORT = _dt.datetime(2024, 1, 1)
LATEST_EXPORT = _dt.datetime(2025, 1, 1)
CATCH_UP = _dt.datetime(2025, 7, 1)


def instants(df: DataFrame, column: str = "snapshot_at") -> list[_dt.datetime]:
    """Distinct export instants, ascending (one value per export)."""
    return [r[0] for r in df.select(column).distinct().orderBy(column).collect()
            if r[0] is not None]


def export_at(df: DataFrame, instant: _dt.datetime) -> DataFrame:
    return df.where(F.col("snapshot_at") == fd.ts_literal(instant))


def latest_instant(candidates: list[_dt.datetime], as_of: _dt.datetime) -> _dt.datetime | None:
    before = [t for t in candidates if t <= as_of]
    return before[-1] if before else None


@dataclass
class RunLog:
    """What one run did, per stage; DataFrames refer to written or staged data."""
    as_of: _dt.datetime | None
    counts: dict[str, int] = field(default_factory=dict)
    rejected: dict[str, DataFrame] = field(default_factory=dict)
    pending: DataFrame | None = None
    quarantined: DataFrame | None = None


# ----------------------------------------------------------------------------
# User dimension
# ----------------------------------------------------------------------------

def run_user_load(store: WarehouseStore, export: DataFrame, log: RunLog,
                  key_after: int | None = None) -> DataFrame:
    """One daily user load: append unseen users; skip the write when none."""
    result = dims.load_dim_user(export, store.read("dim_user"), key_after)
    log.counts.update(result.counts)
    log.rejected["users"] = result.rejected
    store.append_if_nonempty("dim_user", result.added, result.counts["users_added"])
    return store.read("dim_user")


def build_dim_user(spark: SparkSession, user_snapshots: DataFrame,
                   store: WarehouseStore | None = None) -> tuple[DataFrame, list[RunLog]]:
    """Run the user load once per export, in export order, from an empty dimension."""
    store = store or WarehouseStore(spark)
    logs = []
    dim_user = store.read("dim_user")
    top = None
    for t in instants(user_snapshots):
        log = RunLog(t)
        dim_user = run_user_load(store, export_at(user_snapshots, t), log, top)
        top = log.counts["max_key"]
        logs.append(log)
    return dim_user, logs


# ----------------------------------------------------------------------------
# Product dimension
# ----------------------------------------------------------------------------

def run_product_load(store: WarehouseStore, dim_product: DataFrame, export: DataFrame,
                     as_of: _dt.datetime, log: RunLog,
                     key_after: int | None = None) -> DataFrame:
    """One hourly product load; writes a new dimension version when anything changed."""
    result = dims.apply_product_export(dim_product, export, as_of, key_after)
    log.counts.update(result.counts)
    log.rejected["products"] = result.rejected
    if result.counts["versions_opened"] or result.counts["versions_closed"]:
        return store.write_version("dim_product", result.table)
    return dim_product


def replay_product_history(spark: SparkSession, prior_dim: DataFrame,
                           product_snapshots: DataFrame,
                           store: WarehouseStore | None = None
                           ) -> tuple[DataFrame, list[RunLog]]:
    """Apply every product export in time order, each as of its own instant."""
    store = store or WarehouseStore(spark)
    dim = prior_dim
    logs = []
    top = None
    for t in instants(product_snapshots):
        log = RunLog(t)
        dim = run_product_load(store, dim, export_at(product_snapshots, t), t, log, top)
        top = log.counts["max_key"]
        logs.append(log)
    return dim, logs


# ----------------------------------------------------------------------------
# Scheduled refresh
# ----------------------------------------------------------------------------

@dataclass
class WarehouseState:
    """The warehouse between runs: written tables plus the run history."""
    store: WarehouseStore
    dim_date: DataFrame
    dim_user: DataFrame
    dim_product: DataFrame
    fact_sales: DataFrame
    logs: list[RunLog] = field(default_factory=list)
    match: str = "surrogate"
    # Largest keys handed out so far (None: read them from the tables).
    user_max_key: int | None = None
    product_max_key: int | None = None
    fact_max_key: int | None = None


FACT_TABLES = {"surrogate": "fact_sales", "source_key": "fact_sales_source_key"}
FACT_LOADS = {"surrogate": facts.load_fact_sales,
              "source_key": facts.load_fact_sales_source_key}


def open_warehouse(spark: SparkSession, prior_dim_product: DataFrame,
                    store: WarehouseStore | None = None,
                    dim_date: DataFrame | None = None,
                    match: str = "surrogate") -> WarehouseState:
    """The warehouse in ``store``; a new one has no users and no facts.

    Tables that earlier runs wrote there are taken up as they were left; the product
    dimension starts from ``prior_dim_product`` only where none is stored yet.
    ``match`` fixes the fact identity for the state's whole life:
    ``"surrogate"`` (the surrogate-triple match) or ``"source_key"``.
    """
    store = store or WarehouseStore(spark)
    dim_date = dim_date if dim_date is not None else build_dim_date(spark)
    return WarehouseState(store=store, dim_date=dim_date, dim_user=store.read("dim_user"),
                          dim_product=(store.read("dim_product") if store.holds("dim_product")
                                       else prior_dim_product),
                          fact_sales=store.read(FACT_TABLES[match]), match=match)


def open_orders(landed: DataFrame, last: RunLog, seen_until: _dt.datetime, versions_before: DataFrame,
                versions_now: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Orders whose outcome can differ from that of the last refresh, and the quarantined rows that stay.

    These are orders landed since ``seen_until``, those held back for their user, and all of products whose
    current versions changed.  Any other order has a fact or stays in quarantine.
    """
    before, now = facts.current_versions(versions_before), facts.current_versions(versions_now)
    changed = stage(before.exceptAll(now).unionByName(now.exceptAll(before)).select("product_id").distinct(),
                    "changed-products")
    seen = F.col("received_at") <= fd.ts_literal(seen_until)
    rows = landed.select(*facts.ORDER_COLUMNS)
    again = rows.where(seen).join(changed, "product_id", "left_semi")
    held_back = last.pending.join(changed, "product_id", "left_anti")
    return (rows.where(~seen).unionByName(again).unionByName(held_back),
            last.quarantined.join(changed, "product_id", "left_anti"))


def refresh(state: WarehouseState, user_snapshots: DataFrame, product_snapshots: DataFrame,
            orders: DataFrame, as_of: _dt.datetime, user_instants: list | None = None,
            product_instants: list | None = None,
            on_invalid: str = "quarantine", seen_until: _dt.datetime | None = None) -> RunLog:
    """One scheduled refresh as of ``as_of``: users, then products, then orders.

    * users: the latest user export at or before ``as_of`` (none: skip);
    * products: the latest product export at or before ``as_of``, applied as
      of ``as_of``;
    * orders: every row landed at or before ``as_of``, rescanned in full and
      matched against all existing facts on the state's fact identity (the
      surrogate triple, or the source order key).

    If the state's last refresh read the same ``orders`` as of ``seen_until``, only those orders are
    matched again whose outcome can differ now (see ``open_orders``).  The result is the same.
    """
    log = RunLog(as_of)
    user_instants = user_instants if user_instants is not None else instants(user_snapshots)
    product_instants = (product_instants if product_instants is not None
                        else instants(product_snapshots))
    t_user = latest_instant(user_instants, as_of)
    if t_user is not None:
        state.dim_user = run_user_load(state.store, export_at(user_snapshots, t_user), log,
                                       state.user_max_key)
        state.user_max_key = log.counts["max_key"]
    t_prod = latest_instant(product_instants, as_of)
    versions_before = state.dim_product
    if t_prod is not None:
        state.dim_product = run_product_load(state.store, state.dim_product,
                                             export_at(product_snapshots, t_prod), as_of, log,
                                             state.product_max_key)
        state.product_max_key = log.counts["max_key"]
    landed = orders.where(F.col("received_at") <= fd.ts_literal(as_of))
    settled = None
    if seen_until is not None:
        landed, settled = open_orders(landed, state.logs[-1], seen_until, versions_before, state.dim_product)
    load = FACT_LOADS[state.match](landed, state.dim_date, state.dim_user, state.dim_product,
                                   state.fact_sales, on_invalid=on_invalid,
                                   key_after=state.fact_max_key)
    state.fact_max_key = load.counts["max_key"]
    log.counts.update({f"orders_{k}": v for k, v in load.counts.items() if k != "max_key"})
    log.pending, log.quarantined = load.pending, load.quarantined
    if settled is not None:
        log.quarantined = stage(load.quarantined.unionByName(settled), "quarantined")
        log.counts["orders_quarantined"] = log.quarantined.count()
    if state.store.append_if_nonempty(FACT_TABLES[state.match], load.added,
                                      load.counts["added"]):
        state.fact_sales = state.store.read(FACT_TABLES[state.match])
    state.logs.append(log)
    return log


def schedule(user_snapshots: DataFrame, product_snapshots: DataFrame,
             catch_up: _dt.datetime = CATCH_UP) -> list[_dt.datetime]:
    """Every export instant of either table, ascending, then the catch-up run."""
    ts = sorted(set(instants(user_snapshots)) | set(instants(product_snapshots)))
    return ts + ([catch_up] if not ts or catch_up > ts[-1] else [])


def replay_refreshes(spark: SparkSession, source_dir: str,
                     catch_up: _dt.datetime = CATCH_UP,
                     store: WarehouseStore | None = None) -> WarehouseState:
    """Run the refresh at every export instant plus a final catch-up."""
    users = sources.read_user_snapshots(spark, source_dir)
    products = sources.read_product_snapshots(spark, source_dir)
    orders = sources.read_shop_orders(spark, source_dir)
    state = open_warehouse(spark, sources.read_prior_dim_product(spark, source_dir), store)
    u_inst, p_inst = instants(users), instants(products)
    seen_until = None
    for t in schedule(users, products, catch_up):
        refresh(state, users, products, orders, t, u_inst, p_inst, seen_until=seen_until)
        seen_until = t
    return state


# ----------------------------------------------------------------------------
# Jobs over a source folder
# ----------------------------------------------------------------------------

def dim_user_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The insert-only user dimension after one load per user export.

    Built in one pass (``rebuild_user_dimension``) and written once.
    """
    dim = dims.rebuild_user_dimension(sources.read_user_snapshots(spark, source_dir))
    return WarehouseStore(spark).write_version("dim_user", dim)


def dim_product_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension after all product exports were applied in order.

    Built in one pass (``rebuild_product_history``) and written once.
    """
    dim = dims.rebuild_product_history(sources.read_prior_dim_product(spark, source_dir),
                                       sources.read_product_snapshots(spark, source_dir))
    return WarehouseStore(spark).write_version("dim_product", dim)


def load_dim_date(store: WarehouseStore, start: _dt.date = DEFAULT_START,
                  end: _dt.date = DEFAULT_END) -> DataFrame:
    """Write the calendar for ``start`` to ``end`` (default 2020-2030) to the warehouse."""
    return store.write_version("dim_date", build_dim_date(store.spark, start, end))


def load_dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the user dimension by running the user load once per export."""
    dim_user, _ = build_dim_user(spark, sources.read_user_snapshots(spark, source_dir))
    return dim_user


def load_dim_product_scd2(spark: SparkSession, source_dir: str,
                          as_of: _dt.datetime = FIRST_PRODUCT_EXPORT) -> DataFrame:
    """Apply the product export taken at ``as_of`` to the prior product dimension."""
    products = sources.read_product_snapshots(spark, source_dir)
    result = dims.apply_product_export(sources.read_prior_dim_product(spark, source_dir),
                                       export_at(products, as_of), as_of)
    return WarehouseStore(spark).write_version("dim_product", result.table)


def replay_dim_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the product dimension by applying every export in order, writing each."""
    dim, _ = replay_product_history(spark, sources.read_prior_dim_product(spark, source_dir),
                                    sources.read_product_snapshots(spark, source_dir))
    return dim


def _fact_inputs(spark: SparkSession, source_dir: str):
    return (sources.read_shop_orders(spark, source_dir), build_dim_date(spark),
            dim_user_from_sources(spark, source_dir),
            dim_product_from_sources(spark, source_dir))


def fact_load(spark: SparkSession, source_dir: str, match: str = "surrogate",
              on_invalid: str = "quarantine", by_order_time: bool = False,
              store_facts: bool = True) -> facts.FactLoad:
    """Load every landed order into an empty fact table against the final dimensions.

    Without ``store_facts`` the caller writes the facts in a layout of its own.
    """
    orders, dim_date, dim_user, dim_product = _fact_inputs(spark, source_dir)
    store = WarehouseStore(spark)
    if match == "surrogate":
        load = facts.load_fact_sales(orders, dim_date, dim_user, dim_product,
                                     store.read("fact_sales"), on_invalid)
        name = "fact_sales"
    elif match == "source_key":
        load = facts.load_fact_sales_source_key(orders, dim_date, dim_user, dim_product,
                                                store.read("fact_sales_source_key"),
                                                on_invalid, by_order_time=by_order_time)
        name = "fact_sales_source_key"
    else:
        raise ValueError("match must be 'surrogate' or 'source_key'")
    if store_facts and load.counts["added"]:
        load.facts = store.append(name, load.added)
    if load.counts["quarantined"]:
        load.quarantined = store.append("fact_quarantine", load.quarantined)
    load.dims = (dim_date, dim_user, dim_product)
    return load


def load_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """All landed orders loaded into an empty fact table, matching surrogate triples."""
    return fact_load(spark, source_dir, "surrogate").facts


def load_fact_sales_source_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """All landed orders loaded into an empty fact table keyed by the source order key."""
    return fact_load(spark, source_dir, "source_key").facts


def fact_sales_by_order_time_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source-keyed facts that point to the product version valid when the order was placed."""
    return fact_load(spark, source_dir, "source_key", by_order_time=True).facts


def dim_user_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user dimension with every version of changed names, phones and birth dates."""
    history = dims.rebuild_user_history(sources.read_user_snapshots(spark, source_dir))
    return WarehouseStore(spark).write_version("dim_user_history", history.table)


def landing_windows(orders: DataFrame) -> list[tuple[_dt.datetime, _dt.datetime]]:
    """Consecutive [start, end) windows of received_at, one per calendar month landed.

    Only the distinct months reach the driver (one value per month).
    """
    months = [r[0] for r in orders.select(F.trunc(F.to_date("received_at"), "month").alias("m"))
              .where(F.col("m").isNotNull()).distinct().orderBy("m").collect()]
    out = []
    for m in months:
        start = _dt.datetime(m.year, m.month, 1)
        end = _dt.datetime(m.year + (m.month == 12), m.month % 12 + 1, 1)
        out.append((start, end))
    return out


def load_fact_sales_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source-keyed fact load run once per landing month, as a scheduler would.

    Each run loads only the rows landed in its window plus the rows still
    pending from earlier runs, and looks for existing facts only on the order
    days those rows fall on.  The
    result equals loading everything at once, apart from key values.
    """
    orders, dim_date, dim_user, dim_product = _fact_inputs(spark, source_dir)
    tables = FactStreamTables(spark, WarehouseStore(spark).path("incremental_facts"))
    for run, (start, end) in enumerate(landing_windows(orders)):
        batch = orders.where((F.col("received_at") >= fd.ts_literal(start))
                             & (F.col("received_at") < fd.ts_literal(end)))
        load_batch(batch, run, tables, dim_date, dim_user, dim_product)
    return tables.facts.read()


def quarantine_invalid_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows the fact load cannot insert, with the reason (written to their own table).

    This is the load's quarantine mode; in its default error mode the load
    raises on the first such row and writes nothing.
    """
    return fact_load(spark, source_dir, "surrogate").quarantined


def pending_orders_unknown_user(spark: SparkSession, source_dir: str,
                                store: WarehouseStore | None = None) -> DataFrame:
    """Landed orders held back because their user is not in the user dimension yet.

    They become the new version of ``pending_orders`` in ``store``, where the next
    run finds them.
    """
    orders = sources.read_shop_orders(spark, source_dir)
    dim_user = dim_user_from_sources(spark, source_dir)
    classified = facts.classify_orders(orders, build_dim_date(spark), dim_user,
                                       spark.createDataFrame([], "product_id bigint, "
                                                                 "product_key bigint"))
    pending = classified.where(F.col("outcome") == "pending").select(*facts.ORDER_COLUMNS)
    return (store or WarehouseStore(spark)).write_version("pending_orders", pending)


def refresh_warehouse(spark: SparkSession, source_dir: str,
                      as_of: _dt.datetime = _dt.datetime(2024, 7, 1)) -> DataFrame:
    """One scheduled refresh as of ``as_of`` on an empty warehouse; the facts it added."""
    state = open_warehouse(spark, sources.read_prior_dim_product(spark, source_dir))
    refresh(state, sources.read_user_snapshots(spark, source_dir),
            sources.read_product_snapshots(spark, source_dir),
            sources.read_shop_orders(spark, source_dir), as_of)
    return state.fact_sales


def replay_scheduled_refreshes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table after the refresh ran at every export instant and a catch-up."""
    return replay_refreshes(spark, source_dir).fact_sales


# ----------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect) over the source tables.
# They are written independently of the loops above: each user's first valid
# export decides its row, and a product's history follows from comparing each
# of its exports with the one before (see the tests).
# ----------------------------------------------------------------------------

DIM_USER_CTE = """
u_valid AS (
  SELECT DISTINCT snapshot_at, id, name, phone, date_of_birth FROM user_snapshots
  WHERE id IS NOT NULL AND name IS NOT NULL AND phone IS NOT NULL
    AND length(name) <= 255 AND length(phone) <= 50),
u_first AS (SELECT id, min(snapshot_at) AS first_at FROM u_valid GROUP BY id),
dim_user AS (
  SELECT row_number() OVER (ORDER BY f.first_at, f.id) AS user_key, v.id AS user_id, v.name,
         v.phone, CAST(v.date_of_birth AS DATE) AS date_of_birth
  FROM u_first f JOIN u_valid v ON v.id = f.id AND v.snapshot_at = f.first_at)
"""

LOAD_DIM_USER_SQL = "WITH " + DIM_USER_CTE + "SELECT * FROM dim_user"


def _product_history_cte(export_filter: str) -> str:
    return f"""
p_src AS (
  SELECT DISTINCT snapshot_at, id, name, price FROM product_snapshots
  WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL AND length(name) <= 255
    AND {export_filter}),
p_ev AS (
  SELECT *, lag(name) OVER w AS prev_name, lag(price) OVER w AS prev_price,
         row_number() OVER w AS i
  FROM p_src WINDOW w AS (PARTITION BY id ORDER BY snapshot_at)),
p_cur AS (SELECT product_id, product_name, current_price FROM prior_dim_product
          WHERE is_current),
p_first_changed AS (
  SELECT DISTINCT e.id FROM p_ev e JOIN p_cur c ON c.product_id = e.id
  WHERE e.i = 1 AND (c.product_name IS DISTINCT FROM e.name
                     OR c.current_price IS DISTINCT FROM e.price)),
p_open AS (
  SELECT e.* FROM p_ev e
  WHERE (e.i = 1 AND (e.id NOT IN (SELECT product_id FROM p_cur)
                      OR e.id IN (SELECT id FROM p_first_changed)))
     OR (e.i > 1 AND (e.name IS DISTINCT FROM e.prev_name
                      OR e.price IS DISTINCT FROM e.prev_price))),
p_new AS (
  SELECT (SELECT coalesce(max(product_key), 0) FROM prior_dim_product)
           + row_number() OVER (ORDER BY snapshot_at, id) AS product_key,
         id AS product_id, name AS product_name, price AS current_price,
         snapshot_at AS valid_from,
         lead(snapshot_at) OVER (PARTITION BY id ORDER BY snapshot_at) AS valid_to
  FROM p_open),
p_first_open AS (SELECT product_id, min(valid_from) AS t FROM p_new GROUP BY product_id),
dim_product AS (
  SELECT product_key, product_id, product_name, current_price, valid_from, valid_to,
         valid_to IS NULL AS is_current FROM p_new
  UNION ALL
  SELECT p.product_key, p.product_id, p.product_name, p.current_price, p.valid_from,
         CASE WHEN p.is_current AND f.t IS NOT NULL THEN f.t ELSE p.valid_to END,
         CASE WHEN p.is_current AND f.t IS NOT NULL THEN false ELSE p.is_current END
  FROM prior_dim_product p LEFT JOIN p_first_open f USING (product_id))
"""


DIM_PRODUCT_HISTORY_CTE = _product_history_cte("TRUE")

REPLAY_DIM_PRODUCT_HISTORY_SQL = "WITH " + DIM_PRODUCT_HISTORY_CTE + "SELECT * FROM dim_product"

LOAD_DIM_PRODUCT_SCD2_SQL = ("WITH " + _product_history_cte(
    "snapshot_at = TIMESTAMP '2024-01-01 00:00:00'") + "SELECT * FROM dim_product")

# Orders in the 2020-2030 calendar with their user and every current version.
FACT_CANDIDATES_CTE = DIM_USER_CTE + "," + DIM_PRODUCT_HISTORY_CTE + """,
o_cal AS (
  SELECT *, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key FROM shop_orders
  WHERE date >= TIMESTAMP '2020-01-01 00:00:00' AND date < TIMESTAMP '2031-01-01 00:00:00'),
o_user AS (SELECT o.*, u.user_key FROM o_cal o JOIN dim_user u USING (user_id)),
o_all_versions AS (
  SELECT o.*, d.product_key FROM o_user o
  LEFT JOIN (SELECT product_id, product_key FROM dim_product WHERE is_current) d
    USING (product_id)),
o_latest_version AS (
  SELECT o.*, d.product_key FROM o_user o
  LEFT JOIN (SELECT product_id, max(product_key) AS product_key FROM dim_product
             WHERE is_current GROUP BY product_id) d USING (product_id))
"""

PENDING_ORDERS_UNKNOWN_USER_SQL = "WITH " + DIM_USER_CTE + """
SELECT o.* FROM shop_orders o
WHERE o.date >= TIMESTAMP '2020-01-01 00:00:00' AND o.date < TIMESTAMP '2031-01-01 00:00:00'
  AND o.user_id NOT IN (SELECT user_id FROM dim_user)
"""

QUARANTINE_INVALID_FACTS_SQL = "WITH " + FACT_CANDIDATES_CTE + """
SELECT user_id, product_id, amount, discount, price, final_price, date AS order_ts, received_at,
       date_key, user_key,
       concat_ws(',', CASE WHEN product_key IS NULL THEN 'no_product' END,
                      CASE WHEN discount IS NULL THEN 'null_discount' END) AS reason
FROM o_all_versions WHERE product_key IS NULL OR discount IS NULL
"""

LOAD_FACT_SALES_SOURCE_KEY_SQL = "WITH " + FACT_CANDIDATES_CTE + """,
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, product_id, date
                                 ORDER BY received_at, amount, discount, price, final_price) AS rn
    FROM o_latest_version WHERE product_key IS NOT NULL AND discount IS NOT NULL) t
  WHERE rn = 1)
SELECT row_number() OVER (ORDER BY date_key, product_key, user_key, date) AS sale_key,
       date_key, product_key, user_key, user_id, product_id, date AS order_ts, amount, price,
       discount, final_price
FROM best
"""
