"""Documents whose sets of word n-grams overlap: an exact Jaccard self-join.

Equal sets are folded into one first.  Keys made of several n-grams each bring
together the sets that can be similar; these are compared in tiles of bounded
size.  Inside a tile, sets meet only partners within their size band, hashed
bitmaps bound the overlap from above, and only what passes is intersected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from starhouse.llm.bloom import possible_hits
from starhouse.operators.components import connected_components
from starhouse.llm.hashing import mix, shingles
from starhouse.session import stage

KEYS = 64  # keys per set and size band; a borderline pair shares none with a chance below 1e-8
TILE = 2_000_000  # n-grams held by one tile
BITMAP_BITS = 1024
FILTER_BLOCKS = 1 << 20  # of the filter for texts to compare: at most 64 MB in memory


@cache
def _bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower size bounds of the bands, and the parts into which a set of each band is cut.

    Two sets of one band differ in fewer n-grams than there are parts, so some
    part is the same in both.
    """
    low = [1]
    while low[-1] < 2**40:
        low.append(max(low[-1] + 1, int(low[-1] * 1.6)))
    largest = np.array(low[1:]) - 1
    differ = (largest + largest * 100 // percent) * (100 - percent) // (100 + percent)
    return np.array(low[:-1]), differ + 1


def block_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set; sets with a Jaccard similarity of ``percent`` or more share one."""
    low, parts = _bands(percent)
    own, keys = int(np.searchsorted(low, len(grams), "right")) - 1, []
    below = own > 0 and -(-len(grams) * percent // 100) < low[own]
    for band in ([own, own - 1] if below else [own]):
        n = int(parts[band])
        if n == 1:
            continue  # only equal sets are similar enough
        least = 2 if low[band] < 16 else 3
        for turn in range(-(-KEYS // n)):
            order = np.sort(mix(grams + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))) if turn else grams
            part = ((order >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
            at = np.searchsorted(part, np.arange(min(n, KEYS) + 1, dtype=np.uint64))
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(order), dtype=np.uint64)])
            which = np.flatnonzero(np.diff(at) >= least)
            keys.append(mix((sums[at[which + 1]] - sums[at[which]]) ^ mix(
                which.astype(np.uint64) + np.uint64(band * 2**40 + turn * 2**20))))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _profiles(width: int, percent: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingles(t, width) for t in frame["text"]]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "text_key": frame["text_key"],
                "n_shingles": [len(s) for s in sets],
                "set_id": [int(mix(np.array([s.sum(dtype=np.uint64) + np.uint64(len(s))]))
                               .view(np.int64)[0]) if len(s) else None for s in sets],
                "keys": [block_keys(s, percent).view(np.int64) if len(s) else [] for s in sets],
            }).astype({"set_id": "Int64", "doc_id": "Int64"})
    return run


def _key_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link the sets of each key within a partition sorted by key.

    Each set is linked to the first one of its key.  As a key can span partitions,
    the first sets of a partition's lowest and highest key come out with the key.
    """
    last = None
    for frame in frames:
        if not len(frame):
            continue
        key, sets = frame["key"].to_numpy(), frame["set_id"].to_numpy()
        if last is None:
            last = key[0], sets[0]
            yield pd.DataFrame({"key": [last[0]], "u": [last[1]], "v": [last[1]]}).astype({"key": "Int64"})
        new = np.append(key[0] != last[0], key[1:] != key[:-1])
        head = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
        first = np.where(head < 0, last[1], sets[head])
        apart = sets != first
        yield pd.DataFrame({"key": pd.array([None] * int(apart.sum()), "Int64"), "u": sets[apart], "v": first[apart]})
        last = key[-1], first[-1]
    if last is not None:
        yield pd.DataFrame({"key": [last[0]], "u": [last[1]], "v": [last[1]]}).astype({"key": "Int64"})


def _candidate_links(docs: DataFrame) -> DataFrame:
    """Links ``u``-``v`` that connect all sets sharing a key.

    Sorting by key and document needs one shuffle and splits a key of many documents.
    """
    keyed = docs.select(F.explode("keys").alias("key"), "set_id", F.pmod(F.hash("doc_id"), F.lit(1024)).alias("salt"))
    found = stage(keyed.repartitionByRange("key", "salt").sortWithinPartitions("key")
                  .mapInPandas(_key_links, "key long, u long, v long"), "ngram-key-links")
    ends = found.where("key is not null")
    across = ends.join(ends.groupBy("key").agg(F.min("u").alias("first")), "key").select("u", F.col("first").alias("v"))
    return found.where("key is null").select("u", "v").union(across)


def _similar(sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None) -> list[tuple]:
    """Links that connect all sets of one group that similar pairs connect.

    Pairs already connected are skipped.  ``sides`` limits the comparison to
    pairs of different sides.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    size = np.array([len(sets[i]) for i in order])
    maps = np.array([np.packbits(np.bincount((sets[i] % np.uint64(BITMAP_BITS)).astype(np.int64),
                                             minlength=BITMAP_BITS).astype(np.uint8) & 1)
                     for i in order]).view(np.uint64)
    label, links = np.arange(len(sets)), []
    upto = np.searchsorted(size, size * 100 // percent, "right")
    for a in range(len(sets) - 1):
        rest = np.arange(a + 1, upto[a])
        rest = rest[label[rest] != label[a]]
        if sides is not None:
            rest = rest[sides[order[rest]] != sides[order[a]]]
        if not len(rest):
            continue
        apart = np.bitwise_count(maps[rest] ^ maps[a]).sum(axis=1, dtype=np.int64)
        both = size[rest] + size[a]
        most = (both - apart) // 2
        for b in rest[100 * most >= percent * (both - most)]:
            if label[a] == label[b]:
                continue
            one, other = sets[order[a]], sets[order[b]]
            at = np.minimum(np.searchsorted(other, one), len(other) - 1)
            common = int((other[at] == one).sum())
            if 100 * common >= percent * (len(one) + len(other) - common):
                links.append((order[a], order[b]))
                label[label == label[b]] = label[a]
    return links


def _compare(width: int, percent: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in frame.drop_duplicates(["set_id", "side"]).groupby("component"):
            ids = group["set_id"].to_numpy()
            two_sides = group["side"].nunique() > 1
            found += [(ids[a], ids[b]) for a, b in _similar(
                [shingles(t, width) for t in group["text"]], percent,
                group["side"].to_numpy() if two_sides else None)]
        return pd.DataFrame(found, columns=["u", "v"], dtype="int64")
    return run


def _tiles(members: DataFrame) -> DataFrame:
    """Deal candidate groups into tiles: small groups share one, large ones are cut into
    parts, and each pair of parts meets in a tile of its own."""
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    tiles = int((sizes.agg(F.sum("weight")).first()[0] or 0) // (TILE // 8)) + 1
    part = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return (members.join(sizes.select("component", F.ceil(F.col("weight") / (TILE // 2)).alias("parts")),
                         "component")
            .withColumn("side", part).withColumn("other", other)
            .withColumn("tile", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(tiles)))
                        .otherwise(F.xxhash64("component", F.least("side", "other"),
                                              F.greatest("side", "other")))))


def _linked_sets(documents: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The profile of every row, and the ``root`` that linked sets have in common.

    Sets that are linked with no other have no root.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    docs = stage(texts.mapInPandas(
        _profiles(width, percent),
        "doc_id long, text_key long, n_shingles long, set_id long, keys array<long>"), "ngram-sets")
    near = connected_components(_candidate_links(docs))
    members = stage(docs.join(near.withColumnRenamed("node", "set_id"), "set_id")
                    .groupBy("set_id", "component")
                    .agg(F.max("n_shingles").alias("n_shingles"),
                         F.min(F.struct("doc_id", "text_key")).alias("row")), "ngram-candidates")
    wanted = possible_hits(texts, F.xxhash64("doc_id", "text_key"), members,
                           F.xxhash64("row.doc_id", "row.text_key"), FILTER_BLOCKS)
    candidates = wanted.alias("t").join(
        _tiles(members).select("row.*", "set_id", "component", "side", "tile").alias("m"),
        F.col("t.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("t.text_key") == F.col("m.text_key")))
    links = (candidates.select("m.tile", "m.component", "m.side", "m.set_id", "t.text")
             .groupBy("tile").applyInPandas(_compare(width, percent), "u long, v long"))
    return docs, connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("root"))


def ngram_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` / 100 or more.

    A document's set holds its distinct runs of ``width`` words, A-Z
    lower-cased; with fewer words, all of them as one run.  A document without
    words (NULL or blank text) links with nothing.  Returns one row per row of
    ``documents``: ``doc_id``, ``text_key`` (hash of the text), ``n_shingles``
    and ``component_id``, the smallest doc_id reachable by links, the document
    included.  Further columns are ignored; repeated rows come out repeated.
    """
    docs, roots = _linked_sets(documents, width, percent)
    sets = (docs.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
            .join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")))
    lowest = sets.groupBy("root").agg(F.min("doc_id").alias("lowest"))
    owner = stage(sets.join(lowest, "root").select("set_id", "lowest"), "ngram-groups")
    return docs.drop("keys").join(owner, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))


def keep_one_per_group(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of linked texts; blank documents all stay.

    The row with the smallest doc_id stays, one without doc_id only where no other has any.
    Equal ids don't link texts, and of rows repeated with id and text one stays.
    """
    docs, roots = _linked_sets(documents, width, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "n")).alias("row")
    sets = (docs.where("set_id is not null").groupBy("set_id", "doc_id", "text_key").agg(F.count("*").alias("n"))
            .groupBy("set_id").agg(first).join(roots, "set_id", "left"))
    kept = stage(sets.groupBy(F.coalesce("root", "set_id")).agg(F.min("row").alias("row"))
                 .select("row.doc_id", "row.text_key", "row.n")
                 .union(docs.where("set_id is null").select("doc_id", "text_key", F.lit(1).cast("long")).distinct()),
                 "ngram-kept")
    repeated = stage(kept.where("n > 1"), "ngram-repeated")
    rows = documents.withColumn("_key", F.xxhash64("text"))

    def chosen(keys: DataFrame) -> DataFrame:
        return rows.alias("d").join(keys.alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k.doc_id"))
                                    & (F.col("d._key") == F.col("k.text_key")), "left_semi")

    return chosen(kept.where("n = 1")).union(chosen(repeated).dropDuplicates(["doc_id", "_key"])).drop("_key")
