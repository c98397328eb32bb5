"""Phrases whose words occur together far more often than apart.

Counts of phrases are kept as streams of rows, one per length.  Sorted by their first
words and merged with the stream of shorter phrases, they meet the counts of their
beginnings; sorted by their last words, those of their endings.  The same merges tell
each phrase how often its most frequent extension occurs.  Spark sorts and spills the
streams, so no table of phrases has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from starhouse.plans.reports import top_k_per_group
from starhouse.session import stage

SLICE = 1 << 22  # bytes of a text that are split at once
BLOCK = 1 << 18  # words that are counted together
FILTER_BITS = 1 << 26  # of the filter that holds back phrases with a rare part
FILTER_PART = 1 << 20  # bits that are packed together
FACTOR = 1_000_003  # of the checksums of words in that of a phrase
UNKNOWN = "und"

# Pieces end at these characters; all become a full stop, and a tab becomes a space.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_ENDS + b"\t", b"." * len(_ENDS) + b" ")


def _blocks(texts: Iterable[str], width: int) -> Iterator[list[bytes]]:
    """The words of all texts with a full stop after each piece, in lists of bounded length.

    Each list repeats the last ``width - 1`` words of the one before, so that every run of
    ``width`` words stands in exactly one.
    """
    words: list[bytes] = []
    for text in texts:
        data = text.encode("utf-8", "replace").lower().translate(_PLAIN)
        low = 0
        while low < len(data):
            high = data.find(b" ", low + SLICE)
            high = len(data) if high < 0 else high
            words += data[low:high].replace(b".", b" . ").split()
            low = high
            if len(words) >= BLOCK:
                yield words
                words = words[len(words) - width + 1:]
        words.append(b".")
    yield words


def _count(words: list[bytes], width: int, lang: str = "", frequent: np.ndarray | None = None) -> tuple[list[str], np.ndarray]:
    """Distinct runs of ``width`` words within pieces, and how often each occurs.

    With the filter ``frequent`` (see ``_frequent_bits``), runs with a rare part are left out.
    """
    codes, spelled = pd.factorize(np.array(words, dtype=object))
    inside = np.array([w != b"." for w in spelled], dtype=bool)[codes]
    places = np.arange(max(len(codes) - width + 1, 0))
    whole = np.logical_and.reduce([inside[places + k] for k in range(width)])
    if frequent is not None:
        sums = np.array([crc32(w) for w in spelled], dtype=np.int64)[codes]
        part = np.full(len(places) + 1, crc32(lang.encode()), dtype=np.int64)
        for k in range(width - 1):
            part = (part * FACTOR + sums[k:k + len(part)]) % 2**32
        part %= FILTER_BITS
        known = (frequent[part >> 3] >> (part & 7)) & 1 == 1
        whole &= known[:-1] & known[1:]
    starts = places[whole]
    runs = np.zeros(len(starts), dtype=np.int64)
    for k in range(width):
        runs = pd.factorize(runs * len(spelled) + codes[starts + k])[0]
    counts = np.bincount(runs)
    last = np.zeros(len(counts), dtype=np.int64)
    last[runs] = starts
    parts = [spelled[codes[last + k]] for k in range(width)]
    return b"\n".join(map(b" ".join, zip(*parts))).decode("utf-8").split("\n") if len(counts) else [], counts


def _frequent_bits(phrases: DataFrame) -> Broadcast:
    """A filter of ``FILTER_BITS`` bits, however many the phrases, that finds each of them.

    A phrase has the bit of a checksum folded over its language and words.  A fuller filter lets
    more rare phrases through, which are counted and then dropped.
    """
    place = F.aggregate(F.split("phrase", " "), F.crc32(F.encode("lang", "UTF-8")),
                        lambda total, word: (total * FACTOR + F.crc32(F.encode(word, "UTF-8"))) % 2**32) % FILTER_BITS

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(FILTER_PART, dtype=bool)
        bits[frame["place"] % FILTER_PART] = True
        return pd.DataFrame({"part": frame["part"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    parts = (phrases.select(place.alias("place")).distinct().withColumn("part", F.expr(f"place div {FILTER_PART}"))
             .groupBy("part").applyInPandas(pack, "part long, bits binary").collect())
    bits = np.zeros((FILTER_BITS // FILTER_PART, FILTER_PART // 8), dtype=np.uint8)
    for part, packed in parts:
        bits[part] = np.frombuffer(packed, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(bits.ravel())


def _phrases(texts: DataFrame, width: int, frequent: Broadcast | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``n``; a phrase has a row for every block that holds it."""
    def counted(lang: str, words: list[bytes]) -> pd.DataFrame:
        phrases, counts = _count(words, width, lang, frequent.value if frequent else None)
        return pd.DataFrame({"lang": lang, "phrase": phrases, "n": counts})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, group in frame.groupby("lang"):
                yield from (rows for words in _blocks(group["text"], width) if len(rows := counted(lang, words)))

    return texts.mapInPandas(run, "lang string, phrase string, n long")


def _totals(phrases: DataFrame) -> DataFrame:
    return phrases.groupBy("lang", "phrase").agg(F.sum("n").alias("a"))


def _merge(stream: DataFrame, shorter: DataFrame, part: str) -> DataFrame:
    """Merge phrases, sorted by their beginning or ending, with the counts of shorter ones."""
    known = shorter.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_phrase"), F.col("a").alias(f"{part}_a"),
                           F.col(f"{part}s").alias(f"{part}_more"))
    return stream.join(known.hint("merge"), (F.col("lang") == F.col("_lang")) & (F.col(part) == F.col("_phrase"))).drop(
        "_lang", "_phrase")


def mine_collocations(documents: DataFrame, longest: int = 3, least: int = 10, covered: int = 50,
                      best: int = 2000) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words in each language (``lang``; NULL: ``und``).

    Words are separated by spaces and tabs, with A-Z lower-cased; phrases don't cross the punctuation
    ``.,;:!?`` or line breaks.  A candidate occurs ``least`` times or more (``a``).  Cut in two,
    its parts occur ``l`` and ``r`` times and give the score floor(10^6 a^2 / (l r)); the cut
    with the lowest score counts, the first of equal ones.  Candidates go if one longer candidate
    accounts for ``covered`` percent of their occurrences.  ``n`` counts the words of the language.
    Ranks follow the score, then ``a``, then the phrase.  NULL and empty texts have no words.
    """
    texts = documents.where("text is not null").select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    words = stage(_totals(_phrases(texts, 1)), "words")
    none = F.array().cast("array<bigint>")
    shorter = words.where(F.col("a") >= least).withColumns({"heads": none, "tails": none})
    found = []
    for width in range(2, longest + 1):
        stream = stage(_totals(_phrases(texts, width, _frequent_bits(shorter)))
                       .where(F.col("a") >= least), "phrases").withColumns({
                           "head": F.substring_index("phrase", " ", width - 1),
                           "tail": F.substring_index("phrase", " ", 1 - width)})
        longer = (stream.select("lang", F.col("head").alias("phrase"), "a")
                  .union(stream.select("lang", F.col("tail").alias("phrase"), "a"))
                  .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
        if width > 2:
            found[-1] = shorter.join(longer.hint("merge"), ["lang", "phrase"], "left")
        # heads: counts of the first 1, 2, ... words; tails: of all but the first 1, 2, ... words.
        shorter = stage(_merge(_merge(stream, shorter, "head"), shorter, "tail").select(
            "lang", "phrase", "a", F.concat("head_more", F.array("head_a")).alias("heads"),
            F.concat(F.array("tail_a"), "tail_more").alias("tails")), "merged-phrases")
        found.append(shorter.withColumn("longer", F.lit(None).cast("long")))
    candidates = found[0]
    for more in found[1:]:
        candidates = candidates.unionByName(more)
    # Products of counts can pass 64 bits; 38 decimal digits hold them.
    cuts = F.expr("""zip_with(heads, tails, (l, r) -> struct(
        (1000000BD * cast(a as decimal(16, 0)) * cast(a as decimal(16, 0))) div
        (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0))) as score, l as l, r as r))""")
    scored = (candidates.where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
              .withColumn("cuts", cuts)
              .withColumn("at", F.array_position(F.expr("cuts.score"), F.array_min(F.expr("cuts.score"))).cast("int"))
              .withColumn("cut", F.element_at("cuts", F.col("at")))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    ranked = top_k_per_group(scored, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], best,
                             salt_column="phrase")
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                             "n", "score")
