"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF weights, fitted by the
follow-the-regularised-leader rule; a temperature turns its scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from starhouse.llm.hashing import mix

FEATURES = 1 << 16
LONGEST = 3  # characters in an n-gram
SLICE = 1 << 20  # characters of a text that are hashed at once
SAMPLE = 6_000  # distinct texts that train the classifier, divided evenly among the languages
EPOCHS = 3
RATE, SMOOTH = 0.5, 1.0  # learning rate of the leader rule, and what steadies its first steps
L1, L2 = 0.05, 0.5
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of the whole text and how often each occurs; none without a letter.

    Letters are lower-cased; whatever stands between them counts as one space,
    and so does the cut after every ``SLICE`` characters.
    """
    counts = np.zeros(FEATURES, np.int64)
    for low in range(0, len(text or ""), SLICE):
        codes = np.frombuffer(text[low:low + SLICE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.concatenate([[0], np.where(_letters()[codes], codes, 0), [0]]).astype(np.uint64)
        codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))]
        if len(codes) < 3:
            continue
        grams = np.zeros(len(codes), np.uint64)
        for width in range(1, LONGEST + 1):
            grams = grams[:len(codes) - width + 1] * np.uint64(0x110000) + codes[width - 1:]
            counts += np.bincount((mix(grams + np.uint64(width)) % np.uint64(FEATURES)).astype(np.int64),
                                  minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found.astype(np.int32), counts[found]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray      # by n-gram
    weights: np.ndarray  # by n-gram and language; the last row is the bias


def _scaled(found: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF of unit length, and 1 for the bias."""
    values = (1 + np.log(counts)) * idf[found]
    return np.append(values / max(np.sqrt((values**2).sum()), 1e-12), 1)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_languages(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_labels: int) -> np.ndarray:
    """Weights of each feature for each label, calibrated on a fifth of the texts that isn't trained on.

    ``texts`` are features and their values.  Each step moves only the weights of one
    text's features; the absolute penalty leaves those at zero that matter little.
    """
    total, spread = np.zeros((FEATURES + 1, n_labels)), np.zeros((FEATURES + 1, n_labels))

    def weights_of(rows: np.ndarray | slice) -> np.ndarray:
        z = total[rows]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((SMOOTH + np.sqrt(spread[rows])) / RATE + L2)

    for _ in range(EPOCHS):
        for i, (found, values) in enumerate(texts):
            if i % 5 == 4:
                continue
            weights = weights_of(found)
            error = _softmax(values @ weights)
            error[labels[i]] -= 1
            slope = values[:, None] * error
            grown = spread[found] + slope**2
            total[found] += slope - (np.sqrt(grown) - np.sqrt(spread[found])) / RATE * weights
            spread[found] = grown
    weights = weights_of(slice(None))
    held = range(4, len(texts), 5)
    if not held:
        return weights
    scores = np.stack([texts[i][1] @ weights[texts[i][0]] for i in held])
    truth = np.eye(n_labels)[labels[4::5]]
    by_loss = {-np.log((_softmax(scores / t) * truth).sum(axis=1) + 1e-12).sum(): t for t in np.geomspace(0.05, 20, 121)}
    return weights / by_loss[min(by_loss)]


def train_languages(documents: DataFrame) -> LanguageModel:
    """Fit a classifier to the ``text`` and ``lang`` of ``documents``.

    How many texts hold each n-gram is counted over all documents with a language and a
    letter.  ``SAMPLE`` distinct texts, chosen by a hash, then train the weights, which takes place
    on the driver.  Copies of a text count once there.  Without a labelled text there are no languages.
    """
    known = documents.where("lang is not null and text is not null").select(
        "lang", "text", F.xxhash64("text").alias("at"))

    def frequencies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(FEATURES + 1, np.int64)
        for frame in frames:
            for text in frame["text"]:
                found = ngram_counts(text)[0]
                seen[found] += 1
                seen[-1] += len(found) > 0
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"feature": found, "n": seen[found]})

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [ngram_counts(t) for t in frame["text"]]
            yield pd.DataFrame({"lang": frame["lang"].to_numpy(), "at": frame["at"].to_numpy(),
                                "found": [r[0] for r in rows], "counts": [r[1] for r in rows]})

    languages = sorted(r[0] for r in known.select("lang").distinct().collect())
    each = max(SAMPLE // max(len(languages), 1), 1)
    first = Window.partitionBy("lang").orderBy("at")
    last = (known.select("lang", "at").distinct().withColumn("place", F.row_number().over(first))
            .where(F.col("place") <= each).groupBy("lang").agg(F.max("at").alias("last")))
    chosen = known.join(F.broadcast(last), "lang").where("at <= last").dropDuplicates(["lang", "at"])
    sample = chosen.mapInPandas(features, "lang string, at long, found array<int>, counts array<long>").where(
        "size(found) > 0").collect()
    seen = np.zeros(FEATURES + 1)
    for feature, n in (known.select("text").mapInPandas(frequencies, "feature long, n long")
                       .groupBy("feature").agg(F.sum("n")).collect()):
        seen[feature] = n
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1
    sample.sort(key=lambda r: (r["at"], r["lang"]))
    texts = [(np.append(r["found"], FEATURES).astype(np.int64),
              _scaled(np.array(r["found"]), np.array(r["counts"]), idf)) for r in sample]
    place = {lang: i for i, lang in enumerate(languages)}
    labels = np.array([place[r["lang"]] for r in sample], dtype=np.int64)
    return LanguageModel(languages, idf, fit_languages(texts, labels, len(languages)))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and its probability ``score``, from the whole text only.

    A text that is NULL or has no letter is ``und`` with a score of 0, as is every text if no
    language was learnt.  Columns of the new names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, idf, weights = shared.value.languages, shared.value.idf, shared.value.weights
        for batch in batches:
            rows = []
            for text in batch:
                found, counts = ngram_counts(text)
                if not len(found) or not languages:
                    rows.append((UNKNOWN, 0.0))
                    continue
                chance = _softmax(_scaled(found, counts, idf) @ weights[np.append(found, FEATURES)])
                rows.append((languages[int(chance.argmax())], float(chance.max())))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    names = [c for c in documents.columns if c not in ("lang_pred", "score")]
    new = F.pandas_udf(identify, "lang_pred string, score double")
    return documents.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), new("text").alias("new")).select(
        "row.*", "new.*")
