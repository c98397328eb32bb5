"""A blocked Bloom filter of bounded size, as a table that can be broadcast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

BITS = 4


def _place(key: Column, n_blocks: int) -> dict[str, Column]:
    """Block of a 64-bit hash and the bits that it sets there."""
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key, 40 + 6 * i)
                            .bitwiseAND(63).cast("int")) for i in range(BITS)]
    return {"block": F.pmod(key, F.lit(n_blocks)), "bits": reduce(Column.bitwiseOR, bits)}


def _blocks(listed: DataFrame, listed_key: Column, n_blocks: int) -> DataFrame:
    return F.broadcast(listed.select(*(c.alias(n) for n, c in _place(listed_key, n_blocks).items())).groupBy("block").agg(
        F.bit_or("bits").alias("filter")))


def possible_hits(rows: DataFrame, key: Column, listed: DataFrame, listed_key: Column, n_blocks: int) -> DataFrame:
    """``rows`` whose ``key`` may be among the ``listed_key`` of ``listed``; none that is gets lost.

    Keys are 64-bit hashes.  The filter holds ``n_blocks`` blocks of 64 bits at most,
    however many keys are listed; a full one lets all rows through.  The columns
    ``block``, ``bits`` and ``filter`` are added.
    """
    return (rows.withColumns(_place(key, n_blocks)).join(_blocks(listed, listed_key, n_blocks), "block")
            .where(F.col("filter").bitwiseAND(F.col("bits")) == F.col("bits")))


def split_by_hits(rows: DataFrame, key: Column, listed: DataFrame, listed_key: Column,
                  n_blocks: int) -> tuple[DataFrame, DataFrame]:
    """The ``possible_hits`` among ``rows``, and all other rows, whose keys are certainly not listed."""
    placed = rows.withColumns(_place(key, n_blocks)).join(_blocks(listed, listed_key, n_blocks), "block", "left")
    hit = F.coalesce(F.col("filter").bitwiseAND(F.col("bits")) == F.col("bits"), F.lit(False))
    return placed.where(hit), placed.where(~hit)
