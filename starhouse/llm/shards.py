"""A uniform shuffle of a table into shards of equal size."""

from __future__ import annotations

from math import gcd

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

PART_ROWS = 100_000  # rows that are permuted together, on average
LEAST_PARTS = 64


def draw_without_replacement(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` places drawn from ``good`` and ``bad`` ones are good (hypergeometric).

    Chances are summed around the likeliest number as far as a double can tell them from 0,
    which works for any number of places.
    """
    likeliest = (n + 1) * (good + 1) // (good + bad + 2)
    reach = 40 + int(40 * np.sqrt(n * (good / (good + bad)) * (bad / (good + bad)))) if good and bad else 0
    numbers = np.arange(max(0, n - bad, likeliest - reach), min(n, good, likeliest + reach) + 1, dtype=float)
    k = numbers[1:]
    logs = np.append(0.0, np.cumsum(np.log((good - k + 1) / k) + np.log((n - k + 1) / (bad - n + k))))
    upto = np.cumsum(np.exp(logs - logs.max()))
    return int(numbers[np.searchsorted(upto, rng.random() * upto[-1], "right")])


def exchange_counts(rows: np.ndarray, n_shards: int, seed: int) -> np.ndarray:
    """How many rows each partition sends to each shard, as in a uniform shuffle.

    Row sums are the partitions' sizes, column sums the shards', which differ by one
    at most.  Each row is a multivariate hypergeometric draw from the places still free.
    """
    rng, total = np.random.default_rng(seed), int(rows.sum())
    free = [total // n_shards + (i < total % n_shards) for i in range(n_shards)]
    out = np.zeros((len(rows), n_shards), dtype=np.int64)
    for i, missing in enumerate(rows.tolist()):
        others = sum(free)
        for shard, places in enumerate(free):
            others -= places
            out[i, shard] = draw_without_replacement(rng, places, others, missing) if missing else 0
            missing -= int(out[i, shard])
            free[shard] -= int(out[i, shard])
    return out


def stride(n: int) -> int:
    """A step that visits all of ``n`` places in turn, neighbours far apart."""
    return next(s for s in range(int(n * (5**0.5 - 1) / 2) or 1, n + 2) if gcd(s, n) == 1)


def shuffle_into_shards(rows: DataFrame, n_shards: int = 8, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``n_shards`` - 1) and ``slot``, its place there from 0.

    Shards differ by one row at most.  Rows fall into partitions by a hash, are
    permuted there and dealt out by ``exchange_counts``, then permuted again in the
    shard.  The draws depend on a row's ``doc_id`` and ``text`` and on ``seed`` only, so
    reruns agree.  Equal rows start side by side; long strides through the partition part
    them, so that every shard gets its share.  Columns named ``shard`` or ``slot``
    are replaced.  An empty table stays empty.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    parts = max(LEAST_PARTS, -(-rows.count() // PART_ROWS))
    drawn = rows.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.xxhash64(
        F.lit(seed), "doc_id", "text").alias("_draw")).withColumn("_part", F.pmod("_draw", F.lit(parts)))
    counted = drawn.groupBy("_part").count().orderBy("_part").toPandas()
    sent = exchange_counts(counted["count"].to_numpy(np.int64), n_shards, seed)
    matrix = rows.sparkSession.createDataFrame(
        [(part, n, stride(n), upto) for part, n, upto in zip(
            counted["_part"].tolist(), counted["count"].tolist(), np.cumsum(sent, axis=1).tolist())],
        "_part long, _size long, _stride long, _upto array<long>")
    place = F.row_number().over(Window.partitionBy("_part").orderBy(F.xxhash64("_draw"), "_draw"))
    dealt = (drawn.withColumn("_place", place).join(matrix, "_part")
             .withColumn("_place", F.col("_place") * F.col("_stride") % F.col("_size") + 1)
             .withColumn("_next", F.xxhash64(F.lit(seed), "_part", "_place"))
             .withColumn("shard", F.size(F.filter("_upto", lambda x: x < F.col("_place"))))
             .withColumn("_block", F.pmod("_next", F.lit(-(-parts // n_shards) * 4))))
    blocks = dealt.groupBy("shard", "_block").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("shard").orderBy("_block")) - F.col("_rows")
    slot = F.row_number().over(Window.partitionBy("shard", "_block").orderBy(F.xxhash64("_next"), "_next", "_draw"))
    return (dealt.withColumn("slot", slot - 1)
            .join(blocks.select("shard", "_block", before.alias("_before")), ["shard", "_block"])
            .select("row.*", "shard", (F.col("slot") + F.col("_before")).alias("slot")))
