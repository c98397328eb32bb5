"""Quality rules for documents, with boilerplate found by how many texts of a host share a line."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from starhouse.llm.bloom import split_by_hits
from starhouse.llm.hashing import (IS_SPACE, LOWER_VALUES, prefix_hash, range_hash, text_bytes, window_hash,
                                    word_bounds)
from starhouse.session import stage

MIN_WORDS = 20
REPEAT_PERCENT = 30
REPEAT_WIDTH = 8
COMMON_TEXTS = 10  # a line is boilerplate in more texts of its host than this, however many the host has
FILTER_BLOCKS = 1 << 20  # of the filter for texts with common lines: at most 64 MB in memory
LEAST_LEFT = 0.5  # share of its words that a document must keep without boilerplate

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


def line_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Which lines of a text have words, the first and last word of these, and their hashes.

    A line hash ignores the case of A-Z and the amount of white space.
    """
    breaks = np.flatnonzero(data == 10)
    first = np.searchsorted(starts, np.append(0, breaks + 1))
    last = np.searchsorted(starts, np.append(breaks, len(data)))
    full = np.flatnonzero(last > first)
    plain = range_hash(prefix_hash(data, LOWER_VALUES), starts, ends)
    return full, first[full], last[full], range_hash(
        prefix_hash(np.arange(len(plain)), plain), first[full], last[full]).view(np.int64)


def clean_profile(text: str | None, common: np.ndarray | None) -> dict:
    """Counts of words, symbols and repeats in a text, and the text without its ``common`` lines."""
    data = text_bytes(text)
    starts, ends = word_bounds(data)
    prefix = prefix_hash(data)
    words = range_hash(prefix, starts, ends)
    breaks = np.flatnonzero(data == 10)
    begin, end = np.append(0, breaks + 1), np.append(breaks, len(data))
    full, first, last, lines = line_hashes(data, starts, ends)
    raw = range_hash(prefix, begin[full], end[full])

    windows = window_hash(words, REPEAT_WIDTH)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[which] > 1)
    step = np.zeros(len(words) + 1, np.int64)
    np.add.at(step, again, 1)
    np.add.at(step, again + REPEAT_WIDTH, -1)

    removed = np.isin(lines, common) if common is not None else np.zeros(len(lines), dtype=bool)
    if removed.any():
        gone = set(full[removed].tolist())
        text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
    return {
        "n_words": len(words), "word_chars": int((((data & 0xC0) != 0x80) & ~IS_SPACE[data]).sum()),
        "n_symbols": int(_IS_SYMBOL[data].sum()), "n_dup_lines": len(raw) - len(np.unique(raw)),
        "n_repeat_words": int((np.cumsum(step[:-1]) > 0).sum()), "removed": int((last - first)[removed].sum()),
        "text": text}


def _lines(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        data = [text_bytes(t) for t in frame["text"]]
        yield frame[["host", "text_key"]].assign(lines=[np.unique(line_hashes(d, *word_bounds(d))[3]) for d in data])


def _profiles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.concat([frame[["doc_id"]].astype({"doc_id": "Int64"}), pd.DataFrame(
            [clean_profile(t, c) for t, c in zip(frame["text"], frame["common"])], index=frame.index,
            columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "removed", "text"])], axis=1)


def judge_documents(documents: DataFrame) -> DataFrame:
    """Counts for every whole text, ``base_failed``, ``kept`` and the cleaned ``text``.

    A document fails the base rules with fewer than ``MIN_WORDS`` words or too many
    in repeated word runs.  Lines that more than ``COMMON_TEXTS`` different texts of a host
    (``source``) share are boilerplate and leave the text; a document that passes is kept
    if enough of its words stand in other lines.  Copies of a text count once.  NULL texts
    have no words and stay NULL; documents without a host are judged as one host's.
    Returns one row per row of ``documents`` with ``doc_id``, the counts and the text.
    """
    docs = documents.select("doc_id", "text", F.xxhash64("source").alias("host"), F.xxhash64("text").alias("text_key"))
    lines = stage(docs.select("host", "text_key", "text").mapInPandas(
        _lines, "host long, text_key long, lines array<long>"), "text-lines").select(
        "host", "text_key", F.explode("lines").alias("line")).distinct()
    common = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > COMMON_TEXTS)
    found = stage(lines.join(stage(common.select("host", "line"), "common-lines"), ["host", "line"])
                  .groupBy("host", "text_key").agg(F.collect_list("line").alias("common")), "removed-lines")
    left = F.col("n_words") - F.col("removed")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    # Only texts that may hold a common line are sent to where the lines are; both grow with the corpus.
    at = F.xxhash64("host", "text_key")
    some, others = split_by_hits(docs, at, found, at, FILTER_BLOCKS)
    judged = (some.join(found.hint("merge"), ["host", "text_key"], "left").select("doc_id", "text", "common")
              .union(others.select("doc_id", "text", F.lit(None).cast("array<long>"))))
    return judged.mapInPandas(
        _profiles, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                   "n_repeat_words long, removed long, text string").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (left >= MIN_WORDS) & (left >= LEAST_LEFT * F.col("n_words"))).alias("kept"), "text")
