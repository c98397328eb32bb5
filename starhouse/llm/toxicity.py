"""A toxicity classifier learnt from confirmed toxic texts and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from starhouse.llm.hashing import LOWER_VALUES, prefix_hash, range_hash, text_bytes

FEATURES = 1 << 18
TOXIC_SAMPLE = 4_000  # at most so many texts of each kind train the classifier
UNLABELLED_SAMPLE = 16_000
STEPS = 120
L2 = 1e-4
SIGNIFICANT = 3  # standard deviations

_IN_WORD = np.zeros(258, dtype=bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def word_features(text: str | None) -> np.ndarray:
    """Distinct hashed words of the whole text, lower-cased and without punctuation."""
    data = text_bytes(text)
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    change = np.flatnonzero(inside[1:] != inside[:-1])
    words = range_hash(prefix_hash(data, LOWER_VALUES), change[::2], change[1::2])
    return np.unique(words % np.uint64(FEATURES)).astype(np.int32)


def _sums(weights: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """Sum of the weights of each text's words."""
    total = np.append(0.0, np.cumsum(weights[np.concatenate([*texts, np.zeros(0, np.int32)]).astype(np.int64)]))
    ends = np.cumsum([len(t) for t in texts])
    return total[ends] - total[ends - [len(t) for t in texts]]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_positive_unlabelled(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> np.ndarray:
    """Weights of a logistic classifier; the last one is the bias.

    The risk of calling unlabelled text toxic, less the share that the toxic part
    of it accounts for (``prior``), estimates the risk on clean text.  It cannot be
    negative; once an estimate is, a step goes against it instead.  Words
    are scaled by the log ratio of their frequencies in the two samples; those
    whose frequencies could differ by chance are left out.
    """
    texts = toxic + unlabelled
    flat = np.concatenate([*texts, np.zeros(0, np.int32)]).astype(np.int64)
    lengths = np.array([len(t) for t in texts])
    row = np.repeat(np.arange(len(texts)), lengths)
    is_toxic = np.arange(len(texts)) < len(toxic)
    seen = np.bincount(flat[is_toxic[row]], minlength=FEATURES)
    usual = (np.bincount(flat[~is_toxic[row]], minlength=FEATURES) + 0.5) / (len(unlabelled) + 1)
    ratio = np.log((seen + 0.5) / (len(toxic) + 1) / usual)
    expected = len(toxic) * usual
    ratio[np.abs(seen - expected) < SIGNIFICANT * np.sqrt(expected + 1)] = 0
    keep = ratio[flat] != 0
    flat, row = flat[keep], row[keep]
    weights, bias = np.zeros(FEATURES), np.log(prior / (1 - prior))
    moment, spread = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, STEPS + 1):
        score = np.bincount(row, (ratio * weights)[flat], minlength=len(texts)) + bias
        p = _sigmoid(score)
        on_toxic, on_clean = -(1 - p), p  # slopes of the losses for either label
        loss_clean = np.logaddexp(0, score)
        clean_risk = loss_clean[~is_toxic].mean() - prior * loss_clean[is_toxic].mean()
        clean = np.where(is_toxic, -prior * on_clean / len(toxic), on_clean / max(len(unlabelled), 1))
        slope = (-clean if clean_risk < 0 else
                 clean + np.where(is_toxic, prior * on_toxic / len(toxic), 0))
        gradient = np.append(np.bincount(flat, slope[row], minlength=FEATURES) * ratio + L2 * weights, slope.sum())
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-7)
        weights, bias = weights - move[:-1], bias - move[-1]
    return np.append(ratio * weights, bias)


def train_toxicity(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit the classifier to ``labels`` (``doc_id``, ``toxic``) and texts of ``documents``.

    At most ``TOXIC_SAMPLE`` confirmed toxic texts and ``UNLABELLED_SAMPLE``
    others, chosen by a hash of their id, reach the driver as word hashes.  The
    class prior is the share of toxic among all labels.  Without a confirmed toxic
    text, every score is the prior's.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = known.agg(F.count("*"), F.sum("toxic")).first()
    prior = min(max((counts[1] or 0) / max(counts[0], 1), 1e-3), 0.5)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"words": [word_features(t) for t in frame["text"]]})

    at = F.xxhash64("doc_id")

    def sample(rows: DataFrame, ids: DataFrame, n: int) -> list[np.ndarray]:
        last = ids.select(at.alias("at")).orderBy("at").limit(n).agg(F.max("at")).first()[0]
        words = rows.where(at <= F.lit(last)).select("text").mapInPandas(run, "words array<int>").limit(n)
        return [np.array(r[0], np.int32) for r in words.collect()]

    marked = known.where("toxic = 1").join(documents.select("doc_id"), "doc_id", "left_semi")
    chosen = marked.orderBy(at).limit(TOXIC_SAMPLE)
    toxic = sample(documents.join(F.broadcast(chosen), "doc_id", "left_semi"), chosen, TOXIC_SAMPLE)
    if not toxic:
        return np.append(np.zeros(FEATURES), np.log(prior / (1 - prior)))
    return fit_positive_unlabelled(toxic, sample(documents, documents, UNLABELLED_SAMPLE), prior)


def score_toxicity(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``documents`` with ``toxicity`` between 0 and 1, from the whole text only.

    NULL and empty texts score by the bias alone.  A column named ``toxicity`` is replaced.
    """
    model = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(_sigmoid(_sums(model.value[:-1], [word_features(t) for t in texts])
                                     + float(model.value[-1])))

    return documents.withColumn("toxicity", F.pandas_udf(score, "double")("text"))
