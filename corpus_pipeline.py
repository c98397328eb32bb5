"""From raw documents to token ids: clean, remove copies, mix the sources and encode.

Each stage takes the documents that the one before kept and returns documents
again, the last one token ids.  ``run`` applies all of them, writing every
result as Parquet to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starhouse.llm import bpe, mixing, ngram_join, repeated_text, toxicity
from starhouse.session import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted to the folder's labels, doesn't call toxic."""
    weights = toxicity.train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, weights).where("toxicity < 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return ngram_join.keep_one_per_group(docs, width=5, percent=80)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words that occur elsewhere; emptied ones go."""
    cut = repeated_text.remove_repeated_words(docs, 51).withColumn("text", F.col("kept").cast("string"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.where("n_removed = 0 or trim(text) != ''").select(
        *(changed.get(c, F.col(f"row.`{c}`" if c != "text" else c)).alias(c) for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the target proportions of their sources; some occur more than once."""
    return mixing.mixed_rows(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeated_text),
    ("mixing sources to target weights", mix),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), "corpus")
    return docs
