"""Corpus jobs over a folder of tables, each a DataFrame of one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starhouse.llm import (bpe, collocations, language, line_quality, mixing, ngram_join, page_text, repeated_text,
                           shards, toxicity, url_rules, vector_links, whitening)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every page as plain text."""
    return page_text.extract_main_text(_table(spark, sf_dir, "pages"))


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into eight shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    return shards.shuffle_into_shards(_table(spark, sf_dir, "documents"), 8).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return line_quality.judge_documents(_table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the URL rules and the block list, drawn from all pages, let through."""
    pages = _table(spark, sf_dir, "pages")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules, url_rules.listed_sites(pages))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings of one label that nearly point the same way."""
    return vector_links.vector_groups(_table(spark, sf_dir, "embeddings"), 0.93).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the text."""
    decoded = bpe.decode_tokens(bpe.encode_texts(_table(spark, sf_dir, "documents")))
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    weights = toxicity.train_toxicity(documents.where(~held_out), labels.where(~held_out))
    return toxicity.score_toxicity(documents, weights).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return mixing.mix_sources(_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return ngram_join.ngram_groups(_table(spark, sf_dir, "documents"), width=3, percent=90).drop("text_key")


def repeated_text_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document without the 400-byte strings found elsewhere.

    Where a cut falls inside a character, ``text`` has a replacement character; the digest is of the bytes.
    """
    return repeated_text.remove_repeated_text(_table(spark, sf_dir, "documents"), 400).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter of the ids is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    documents = _table(spark, sf_dir, "documents")
    model = language.train_languages(documents.where(~held_out))
    return language.identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def collocations_by_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 most strongly bound phrases of two and three words in each language."""
    return collocations.mine_collocations(_table(spark, sf_dir, "documents"))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four strongest whitened components of every embedding, a row for each.

    ``deviation`` is NULL where it exceeds 64 bits.
    """
    vectors = _table(spark, sf_dir, "embeddings")
    model = whitening.fit_whitening(vectors, 4)
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return whitening.apply_whitening(vectors, model).select(
        "vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")
    ).select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
             "whitened", F.get(explained, "place").alias("explained"), F.lit(model.identity_error).alias("identity_error"))
