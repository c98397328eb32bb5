"""Removal of long byte strings, or long runs of words, that occur more than once in a corpus.

Every window of ``length`` bytes is named by the smallest hash among the short
byte runs in it.  Equal windows have equal names, so only text whose name recurs
can repeat, and neighbouring windows with one name form one segment.  Of equal segments,
two go into a run-length compressed Burrows-Wheeler index with all different ones of that
name.  It tells for each position whether the closest other suffix shares ``length`` bytes with it.  Runs of words are
found the same way in texts whose words are replaced by hashes of equal width.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from starhouse.llm.hashing import BYTE_VALUES, prefix_hash, range_hash, sliding_hash, text_bytes, word_bounds
from starhouse.session import stage

SLICE = 2_000_000  # bytes of a text that are hashed at once
TILE = 1_000_000  # bytes in one index
SEPARATOR = 256
WORD_BYTES = 4  # that stand for a word where words are compared
SEGMENT = {"name": np.int64, "segment": np.int64, "start": np.int64, "windows": np.int64, "again": bool}
VALUES = np.append(BYTE_VALUES, np.uint64(0x5851F42D4C957F2D))


def _lowest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive hashes."""
    n = len(hashes) - width + 1
    blocks = np.full(-(-len(hashes) // width) * width, np.uint64(2**64 - 1))
    blocks[:len(hashes)] = hashes
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def segments(data: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with one name.

    ``start`` is the first window, ``windows`` their number, ``segment`` hashes
    the bytes that they cover, and ``again`` tells that the named byte run occurs
    in them twice, so that the segment can repeat within itself.
    """
    short = max(1, length // 3)
    width = length - short + 1
    found = {c: [np.zeros(0, t)] for c, t in SEGMENT.items()}
    for offset in range(0, max(len(data) - length + 1, 0), SLICE):
        part = data[offset:offset + SLICE + length - 1]
        prefix = prefix_hash(part)
        hashes = sliding_hash(prefix, short)
        names = _lowest(hashes, width)
        first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        windows = np.diff(np.append(first, len(names)))
        # A byte run names some window if it equals the highest name of the windows around it.
        around = np.concatenate([np.zeros(width - 1, np.uint64), names, np.zeros(width - 1, np.uint64)])
        naming = np.flatnonzero(~_lowest(~around, width) == hashes)
        low = np.searchsorted(naming, first)
        sizes = np.searchsorted(naming, first + windows + width - 1) - low
        begins = np.cumsum(sizes) - sizes
        inside = naming[np.arange(sizes.sum()) + np.repeat(low - begins, sizes)]
        same = hashes[inside] == np.repeat(names[first], sizes)
        again = np.add.reduceat(same.astype(np.int32), begins) > 1
        whole = range_hash(prefix, first, first + windows + length - 1)
        for column, values in zip(SEGMENT, (names[first].view(np.int64), whole.view(np.int64), first + offset,
                                            windows, again)):
            found[column].append(values)
    return {c: np.concatenate(v) for c, v in found.items()}


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in lexicographic order, by doubling the sorted prefix."""
    n, step = len(text), 7
    padded = np.concatenate([text.astype(np.int64) + 1, np.zeros(step, np.int64)])
    key = np.zeros(n, np.int64)
    for k in range(step):
        key = key * 258 + padded[k:k + n]
    order, places = np.argsort(key), np.arange(n)
    key, rank = key[order], np.zeros(n + 1, np.int64)  # the rank past the end is the lowest
    while True:
        # Equal keys share the rank of their first place; only these are sorted further.
        new = np.append(True, key[1:] != key[:-1])
        rank[order[places]] = np.repeat(places[new], np.diff(np.append(np.flatnonzero(new), len(new)))) + 1
        places = places[~(new & np.append(new[1:], True))]
        if not len(places):
            return order
        some = order[places]
        key = rank[some] * (n + 2) + rank[np.minimum(some + step, n)]
        by_key = np.argsort(key)
        order[places], key = some[by_key], key[by_key]
        step *= 2


class RunLengthIndex:
    """Burrows-Wheeler runs of a text, with the suffixes at their ends as samples."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        letters = np.where(order > 0, text[order - 1].astype(np.int64), -1)
        heads = np.flatnonzero(np.append(True, letters[1:] != letters[:-1]))
        tails = np.append(heads[1:], len(order)) - 1
        self.previous = self._samples(order[heads], np.append(-1, order[heads[1:] - 1]))
        self.following = self._samples(order[tails], np.append(order[tails[:-1] + 1], -1))

    @staticmethod
    def _samples(at: np.ndarray, neighbour: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        by_place = np.argsort(at)
        return at[by_place], neighbour[by_place]

    def neighbours(self, places: np.ndarray) -> Iterator[np.ndarray]:
        """The suffixes just before and after each suffix in the order; -1 where there is none.

        Inside a run, the neighbour of a suffix moves on with the suffix.
        """
        for at, neighbour in (self.previous, self.following):
            sample = np.searchsorted(at, places, "right") - 1
            yield np.where(neighbour[sample] < 0, -1, neighbour[sample] + places - at[sample])


def repeated_windows(pieces: list[np.ndarray], length: int) -> list[np.ndarray]:
    """For each piece, which of its windows of ``length`` bytes start elsewhere too."""
    text = np.concatenate([x for p in pieces for x in (p.astype(np.int16), [SEPARATOR])]).astype(np.int16)
    sizes = np.array([len(p) for p in pieces])
    counts = np.maximum(sizes - length + 1, 0)
    begins = np.cumsum(sizes + 1) - sizes - 1
    places = np.arange(counts.sum()) + np.repeat(begins - np.cumsum(counts) + counts, counts)
    prefix = prefix_hash(text, VALUES)
    own, repeated = range_hash(prefix, places, places + length), np.zeros(len(places), dtype=bool)
    for other in RunLengthIndex(text).neighbours(places):
        fits = np.flatnonzero((other >= 0) & (other + length <= len(text)))
        repeated[fits] |= range_hash(prefix, other[fits], other[fits] + length) == own[fits]
    return np.split(repeated, np.cumsum(counts)[:-1])


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    change = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return change[::2], change[1::2]


def word_codes(text: str | None) -> np.ndarray:
    """The words of a text as hashes of ``WORD_BYTES`` bytes each, without white space."""
    data = text_bytes(text)
    words = range_hash(prefix_hash(data), *word_bounds(data))
    return words.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES].ravel()


def _find_segments(length: int, code: Callable[[str | None], np.ndarray]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for low in range(0, len(frame), 500):
                some = frame.iloc[low:low + 500]
                found = [segments(code(t), length) for t in some["text"]]
                of = some[["doc_id", "text_key"]].astype({"doc_id": "Int64"}).iloc[
                    np.repeat(np.arange(len(some)), [len(f["name"]) for f in found])]
                yield pd.DataFrame({c: np.concatenate([f[c] for f in found]) for c in SEGMENT}
                                   | {c: of[c].array for c in of})
    return run


def _cut(length: int, code: Callable[[str | None], np.ndarray]):
    columns = ["tile", "name", "segment", "n"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for low in range(0, len(frame), 500):
                some = frame.iloc[low:low + 500]
                pieces = []
                for text, start, windows in zip(some["text"], some["start"], some["windows"]):
                    data = code(text).tobytes()
                    pieces += [data[s:s + w + length - 1] for s, w in zip(start.tolist(), windows.tolist())]
                yield pd.DataFrame({c: np.concatenate(some[c].to_list()) for c in columns} | {"piece": pieces})
    return run


def _index(length: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates(["name", "segment"])
        pieces = [np.frombuffer(p, np.uint8) for p in frame["piece"]]
        flags = repeated_windows(pieces + [p for p, n in zip(pieces, frame["n"]) if n > 1], length)
        found = []
        for name, segment, repeated in zip(frame["name"], frame["segment"], flags):
            for low, high in zip(*_runs(repeated)):
                found.append((name, segment, low, high))
        return pd.DataFrame(found, columns=["name", "segment", "low", "high"], dtype="int64")
    return run


def _remove(code: Callable[[str | None], np.ndarray]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, begin, end in zip(frame["text"], frame["begin"], frame["end"]):
                data = text_bytes(text)
                if begin is None:
                    rows.append((len(data), 0, 0, data.tobytes()))
                    continue
                if code is word_codes:  # whole words go, with the white space after them
                    edges = np.append(word_bounds(data)[0], len(data))
                    begin, end = edges[-(-begin // WORD_BYTES)], edges[end // WORD_BYTES]
                step = np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
                covered = np.cumsum(step[:-1]) > 0
                rows.append((len(data), int(covered.sum()), len(_runs(covered)[0]), data[~covered].tobytes()))
            yield pd.concat([frame[["row"]].reset_index(drop=True), pd.DataFrame(
                rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])], axis=1)
    return run


def _same_row(left: str, right: str):
    return F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id")) & (
        F.col(f"{left}.text_key") == F.col(f"{right}.text_key"))


def _repeated_spans(texts: DataFrame, length: int, code: Callable[[str | None], np.ndarray]) -> DataFrame:
    """``begin`` and ``end`` of repeated bytes for each text whose ``code`` holds any, as arrays."""
    found = stage(texts.mapInPandas(
        _find_segments(length, code), "name long, segment long, start long, windows long, again boolean, "
                                "doc_id long, text_key long"), "segments")
    names = (found.groupBy("name").agg(F.count("*").alias("n"), F.max("again").alias("again"))
             .where("n > 1 or again").select("name"))
    found = stage(found.drop("again").join(names, "name"), "repeated-names")
    pieces = stage(found.groupBy("name", "segment").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "text_key", "start", "windows")).alias("at"))
        .select("name", "segment", "n", "at.*"), "distinct-segments")
    size = (F.col("windows") + length) * F.when(F.col("n") > 1, 2).otherwise(1)
    sizes = pieces.groupBy("name").agg(F.ceil(F.sum(size) / (TILE // 2)).alias("parts"))
    tiles = int((pieces.agg(F.sum(size)).first()[0] or 0) // (TILE // 2)) + 1
    dealt = (pieces.join(sizes, "name").withColumn("side", F.pmod(F.xxhash64("segment"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .withColumn("tile", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("name"), F.lit(tiles)))
                         .otherwise(F.xxhash64("name", F.least("side", "other"), F.greatest("side", "other"))))
             .groupBy("doc_id", "text_key")
             .agg(F.collect_list(F.struct("name", "segment", "start", "windows", "n", "tile")).alias("cuts")))
    repeats = (texts.alias("t").join(dealt.alias("c"), _same_row("t", "c"))
               .select("t.text", *(F.col(f"c.cuts.{c}").alias(c)
                                   for c in ("name", "segment", "start", "windows", "n", "tile")))
               .mapInPandas(_cut(length, code), "tile long, name long, segment long, n long, piece binary")
               .groupBy("tile").applyInPandas(_index(length), "name long, segment long, low long, high long"))
    spans = found.join(repeats, ["name", "segment"]).select(
        "doc_id", "text_key", F.expr("start + low").alias("begin"),
        (F.col("start") + F.col("high") + length - 1).alias("end"))
    return stage(spans.groupBy("doc_id", "text_key")
                 .agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
                 .select("doc_id", "text_key", "spans.begin", "spans.end"), "repeated-spans")


def remove_repeated_text(documents: DataFrame, length: int = 400) -> DataFrame:
    """Drop every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Texts are taken as UTF-8 (NULL: empty); strings do not cross documents, and
    they repeat also within one text, where they may overlap.  All are judged on
    the given texts.  Returns one row per row of ``documents``: ``row`` with its
    columns as given, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the remaining bytes; a cut can fall inside a character.
    """
    return _without_repeats(documents, length, text_bytes)


def remove_repeated_words(documents: DataFrame, n_words: int = 51) -> DataFrame:
    """Drop every word covered by a run of ``n_words`` words that also starts elsewhere.

    However short the words are, a run counts by their number; white space between them may
    differ.  Otherwise as ``remove_repeated_text``, but only whole words are cut.
    """
    return _without_repeats(documents, n_words * WORD_BYTES, word_codes)


def _without_repeats(documents: DataFrame, length: int, code: Callable[[str | None], np.ndarray]) -> DataFrame:
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    spans = _repeated_spans(texts, length, code)
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "text")).alias("row"),
                            "doc_id", "text", F.xxhash64("text").alias("text_key"))
    joined = rows.alias("t").join(spans.alias("s"), _same_row("t", "s"), "left")
    schema = rows.select("row").schema.add("n_bytes", "long").add("n_removed", "long").add(
        "n_spans", "long").add("kept", "binary")
    return joined.select("t.row", "t.text", "s.begin", "s.end").mapInPandas(_remove(code), schema)
