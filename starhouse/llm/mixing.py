"""Mixing of sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from starhouse.session import stage

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096  # of the sampling keys of a source; only one bucket is sorted


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: str = "text") -> Column:
    """1 for plain prose, falling towards 0 with the number of symbols per word."""
    return n_words(text) / (n_words(text) + F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)) + 1e-9)


def source_targets(sizes: DataFrame, share: float, weights: tuple[float, ...], most: float) -> DataFrame:
    """``target`` of each source in a table of ``source`` and ``source_size``.

    Sources in code-point order, NULL last, take ``weights`` in turn and divide
    ``share`` times the total size.  No target exceeds ``most`` times its source;
    what is cut there goes to the others by weight.  A level common to all sources
    with room left gives that: the highest that any cut-off point allows.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "turn")
    whole = Window.partitionBy()
    return (sizes.withColumn("turn", turn).withColumn("weight", weight)
            .withColumn("room", F.col("source_size") * most)
            .withColumn("level", (F.sum("source_size").over(whole) * share
                                  - F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, 0)) + F.col("room"))
                        / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
            .select("source", "source_size", F.least("room", F.col("weight") * F.max("level").over(whole))
                    .alias("target")))


def _limits(rows: DataFrame, budgets: DataFrame, nearest: bool) -> DataFrame:
    """Where the running size of each source's rows, by sampling key, reaches its budget.

    Rows of lower buckets than ``bucket`` are taken, and in it those with a key below
    ``last``; of the rows with that key, a ``part``, which is less than 1 only if several
    equal rows share it.  ``left`` is what they leave of the budget.  With ``nearest`` the
    row that crosses the budget is taken if at least half of it fits.
    """
    by_bucket = Window.partitionBy("source").orderBy("bucket")
    reached = (rows.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
               .withColumn("before", F.sum("size").over(by_bucket) - F.col("size")).alias("b")
               .join(budgets.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source")))
               .where("before <= budget and before + size > budget")
               .select("b.source", "b.bucket", "before", "budget"))
    by_key = Window.partitionBy("source").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, 0)
    equal = F.col("size") * F.col("n")
    fitting = F.floor((F.col("budget") - F.col("running")) / F.nullif("size", F.lit(0)) + (0.5 if nearest else 0))
    return (reached.alias("c").join(rows.alias("r"), F.col("r.source").eqNullSafe(F.col("c.source"))
                                    & (F.col("r.bucket") == F.col("c.bucket")))
            .groupBy("c.source", "c.bucket", "before", "budget", "r.key", "r.size").agg(F.count("*").alias("n"))
            .withColumn("running", F.col("before") + F.sum(equal).over(by_key) - equal)
            .withColumn("fit", F.least(fitting, "n"))
            .groupBy("source", "bucket", "before", "budget")
            .agg(F.max(F.when(F.col("fit") > 0, F.struct("key", (F.col("fit") / F.col("n")).alias("part"), (
                F.col("running") + F.col("fit") * F.col("size")).alias("running")))).alias("end"))
            .select("source", "bucket", F.col("end.key").alias("last"), F.col("end.part").alias("part"),
                    (F.col("budget") - F.coalesce("end.running", "before")).alias("left")))


def _planned(documents: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1),
             most: float = 2.0, quality: Column | None = None, seed: int = 0) -> DataFrame:
    """Every row of ``documents`` as ``row``, with the number of times that the mix takes it as ``copies``.

    Size is the number of words (NULL text: 0).  A source is taken whole as often
    as its target allows.  For the rest, every row draws an exponential key,
    divided by its ``quality`` (a positive weight; by default fewer symbols weigh
    more), and the rows with the smallest keys are taken until the budget is met.
    A second turn fills what is left with rows that fit it.  Keys depend on the
    row and ``seed`` only, so that reruns agree.  Equal rows share a key; where the budget
    ends among them, an even share of them is taken.  Also gives ``size``, ``source_size``
    and ``target``.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / 2.0**53
    key = -F.log(draw) / F.greatest(quality if quality is not None else text_quality(), F.lit(1e-3))
    keyed = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), "source",
                             n_words().alias("size"), key.alias("_key"))
    # Multiples of the golden ratio spread evenly between 0 and 1, wherever equal rows stand in a partition.
    turn = F.pmod(F.pmod(F.monotonically_increasing_id(), F.lit(2**33)) * ((5**0.5 - 1) / 2), F.lit(1.0))
    keyed = keyed.withColumn("_bucket", F.floor(BUCKETS * (1 - F.exp(-F.col("_key"))))).withColumn("_turn", turn)
    rows = stage(keyed.select("source", "size", F.col("_key").alias("key"), F.col("_bucket").alias("bucket")), "mix")
    targets = stage(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                                   share, weights, most)
                    .withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))),
                                                     F.lit(0)))
                    .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")
    first = stage(_limits(rows, targets.select("source", "budget"), nearest=False), "mix-limits")
    same = F.col("r.source").eqNullSafe(F.col("f.source"))
    rest = rows.alias("r").join(first.alias("f"), same).where(
        "r.size <= f.left and (r.bucket > f.bucket or r.bucket = f.bucket and (f.last is null or r.key > f.last))")
    second = _limits(rest.select("r.*"), first.select("source", F.col("left").alias("budget")), nearest=True)
    plan = stage(targets.alias("t").join(first.alias("f"), F.col("t.source").eqNullSafe(F.col("f.source")), "left")
                 .join(second.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")), "left")
                 .select("t.source", "t.source_size", "t.target", "t.epochs",
                         *(F.col(f"{t}.{c}").alias(f"{c}{t}") for t in "fs" for c in ("bucket", "last", "part", "left"))),
                 "mix-plan")
    taken = ("size > 0 and (_bucket < bucketf or _bucket = bucketf and (_key < lastf or _key = lastf and _turn < partf) or "
             "size <= leftf and (buckets is null or _bucket < buckets or "
             "_bucket = buckets and (_key < lasts or _key = lasts and _turn < parts)))")
    return keyed.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        "d.row", "d.size", "p.source_size", "p.target",
        (F.col("epochs") + F.coalesce(F.expr(taken.replace("size", "d.size")), F.lit(False)).cast("int")).cast("int")
        .alias("copies"))


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with ``size``, ``source_size``, ``target`` and ``copies``, as ``_planned`` with these options.

    Columns of these names are replaced; all others come through, whatever their names.
    """
    new = ("size", "source_size", "target", "copies")
    return _planned(documents, **options).select(
        *(F.col(f"row.`{c}`") for c in documents.columns if c not in new), *new)


def mixed_rows(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``documents``, each repeated as often as it is taken."""
    taken = _planned(documents, **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
