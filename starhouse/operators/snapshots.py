"""Change data derived from full snapshots (exports) of a source table.

The sources carry no change log, so changes are found by comparing exports.
Consecutive exports are paired through a small table of export instants (one
row per export); rows are then matched by key with ordinary shuffle joins, so
the work is spread by key and never gathers an export in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.operators.dimensions import differs
from starhouse.session import stage


def export_sequence(df: DataFrame, ts: str = "snapshot_at") -> DataFrame:
    """(ts, export_no, prev_ts): each export instant with its number and predecessor.

    One row per export, so the single-partition window is bounded by the
    number of exports.
    """
    w = Window.orderBy(ts)
    return (df.select(ts).where(F.col(ts).isNotNull()).distinct()
            .select(ts, F.row_number().over(w).alias("export_no"),
                    F.lag(ts).over(w).alias("prev_ts")))


def snapshot_diff(df: DataFrame, key: str, values: Sequence[str],
                  ts: str = "snapshot_at") -> DataFrame:
    """Inserts, deletes and updates between each export and the one before.

    Copies count once and NULL keys are left out.  Returns (ts of the later
    export, key, change, old_<v>, new_<v> for each value); unchanged keys are
    absent.  Values are compared exactly and NULL-safely.

    One shuffle by key: copies are dropped and each key's exports are
    compared with the previous and next ones by windows that share that
    partitioning (at most one row per export and key).  A key missing from
    the export before one of its rows is an insert, missing from the export
    after it a delete; the instants come from the small broadcast table of
    exports.
    """
    seq = F.broadcast(export_sequence(df, ts))
    # Hash partitioning by key satisfies both windows below: one shuffle.
    rows = (df.where(F.col(key).isNotNull()).select(ts, key, *values)
            .join(seq.select(ts, "export_no"), ts).repartition(key))
    one = Window.partitionBy(key, "export_no").orderBy(*values)
    rows = rows.withColumn("_copy", F.row_number().over(one)).where(F.col("_copy") == 1)
    w = Window.partitionBy(key).orderBy("export_no")
    prev_no, next_no = F.lag("export_no").over(w), F.lead("export_no").over(w)
    rows = rows.select("*", prev_no.alias("_prev_no"), next_no.alias("_next_no"),
                       *[F.lag(v).over(w).alias(f"_prev_{v}") for v in values])
    follows = F.col("_prev_no") == F.col("export_no") - 1
    changed = F.lit(False)
    for v in values:
        changed = changed | differs(F.col(f"_prev_{v}"), F.col(v))
    change = (F.when(F.col("export_no") == 1, F.lit(None))
              .when(F.col("_prev_no").isNull() | ~follows, F.lit("insert"))
              .when(changed, F.lit("update")))
    # The instant of the export after each row's (NULL after the last export).
    nxt = seq.select(F.col(ts).alias("_next_ts"), (F.col("export_no") - 1).alias("export_no"))
    rows = rows.join(nxt, "export_no", "left")
    gone_next = F.col("_next_ts").isNotNull() & (
        F.col("_next_no").isNull() | (F.col("_next_no") != F.col("export_no") + 1))

    def record(at, kind, olds, news):
        return F.struct(at.alias("at"), kind.alias("change"),
                        *[c for v, o, n in zip(values, olds, news)
                          for c in (o.alias(f"old_{v}"), n.alias(f"new_{v}"))])

    arrival = F.when(change.isNotNull(), record(
        F.col(ts), change, [F.when(change == "update", F.col(f"_prev_{v}")) for v in values],
        [F.col(v) for v in values]))
    departure = F.when(gone_next, record(
        F.col("_next_ts"), F.lit("delete"), [F.col(v) for v in values],
        [F.lit(None).cast(df.schema[v].dataType) for v in values]))
    # Each row yields its arrival and its departure, if any: no union, one shuffle.
    events = rows.select(key, F.explode(F.filter(F.array(arrival, departure),
                                                 lambda e: e.isNotNull())).alias("_e"))
    return events.select(F.col("_e.at").alias(ts), key, "_e.change",
                         *[F.col(f"_e.{side}_{v}") for v in values for side in ("old", "new")])


def price_periods(df: DataFrame, key: str = "id", value: str = "price",
                  ts: str = "snapshot_at") -> DataFrame:
    """Maximal runs of consecutive exports in which a key kept the same value.

    A missing export ends a run; a return starts a new one even at the same
    value.  Gaps-and-islands over each key's exports (at most one row per
    export), so the per-key window is bounded by the number of exports.
    """
    # Partitioning by key serves the copy removal, the window and the grouping.
    rows = (df.where(F.col(key).isNotNull()).select(ts, key, value).repartition(key)
            .dropDuplicates())
    seq = F.broadcast(export_sequence(df, ts).select(ts, "export_no"))
    r = rows.join(seq, ts)
    w = Window.partitionBy(key).orderBy("export_no")
    starts = (F.lag("export_no").over(w).isNull()
              | (F.lag("export_no").over(w) != F.col("export_no") - 1)
              | differs(F.lag(value).over(w), F.col(value)))
    r = r.withColumn("_start", starts.cast("int"))
    r = r.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (r.groupBy(key, "_run").agg(
        F.first(value).alias(value), F.min(ts).alias("first_seen"), F.max(ts).alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("exports"))
        .drop("_run"))


def validity_intervals(df: DataFrame, key: str, ts: str = "snapshot_at") -> DataFrame:
    """Each export row with ``_to``: the key's next export instant (NULL for its last).

    A row is the latest export containing the key for times in [ts, _to).
    """
    w = Window.partitionBy(key).orderBy(ts)
    return df.withColumn("_to", F.lead(ts).over(w))


def as_of_lookup(events: DataFrame, event_key: str, event_ts: str, versions: DataFrame,
                 version_key: str, version_cols: Sequence[str],
                 ts: str = "snapshot_at") -> DataFrame:
    """Attach to each event the values of the latest version at or before its time.

    An equi-join on the key with a range condition on the validity interval
    (at most one match per event); events with no version get NULLs.  Versions that
    repeat the one before are folded and the rest written first, so that the
    join can split the events of a hot key.
    """
    values = F.struct(*version_cols)
    w = Window.partitionBy(version_key).orderBy(ts)
    versions = (versions.withColumn("_no", F.row_number().over(w)).withColumn("_was", F.lag(values).over(w))
                .where((F.col("_no") == 1) | differs(values, F.col("_was"))))
    iv = validity_intervals(versions.select(version_key, ts, *version_cols), version_key, ts)
    iv = iv.select(F.col(version_key).alias("_vk"), F.col(ts).alias("_from"), "_to",
                   *version_cols)
    iv = stage(iv, "versions")
    cond: Column = ((events[event_key] == iv["_vk"]) & (iv["_from"] <= events[event_ts])
                    & (iv["_to"].isNull() | (events[event_ts] < iv["_to"])))
    return events.join(iv, cond, "left").drop("_vk", "_from", "_to")
