"""Jobs over a folder of stored tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (decontaminate, divergence, html_text, language_model, lz_fingerprint, mixture, near_dedup,
                          repeats, sharding, token_counts, token_store, toxicity)
from eventide.session import work_dir
from eventide.sources.tables import load

TOXIC_FROM = 0.3


def id_remainder(key: str, divisor: int) -> Column:
    """Remainder of the key's CRC-32 as text, which fixes held-out rows."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % divisor


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of the documents that have a label; of
    several labels the highest counts."""
    marks = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(marks, "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from labelled rows that are not held out."""
    docs = load(spark, folder, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = toxicity.fit_toxicity(labelled_documents(docs, load(spark, folder, "labels")).where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_dedup.duplicate_groups(load(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark passages, with the items found."""
    return decontaminate.find_leaks(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def label_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``doc_quality``: 4 where a label calls the text good, 1 where
    it calls it bad, 3 without a label."""
    marks = labels.where("quality is not null").groupBy(F.col("doc_id").alias("__id")).agg(
        F.max("quality").alias("__quality"))
    return (docs.join(marks, docs["doc_id"] == marks["__id"], "left")
            .withColumn("doc_quality", F.when(F.col("__quality") > 0, 4).when(F.col("__quality") == 0, 1).otherwise(3))
            .drop("__id", "__quality"))


def mix_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How often a mix with the size of all ``docs`` takes each of them."""
    # Texts are counted and hashed before the join with the labels, which may shuffle.
    docs = docs.select("doc_id", "source", mixture.word_count("text").alias("words"), F.xxhash64("text").alias("text_hash"))
    return mixture.mix(label_quality(docs, labels), text="text_hash", size=F.col("words"), quality=F.col("doc_quality"),
                       keep=["doc_id", "source", "text_hash"])


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with the size of all documents takes."""
    mixed = mix_documents(load(spark, folder, "documents"), load(spark, folder, "labels"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, at 64 MiB of text per shard."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs, keep=["doc_id"])


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents and describe them from the files."""
    path = work_dir(spark, "tokens")
    token_store.write_tokens(load(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", token_store.checksum("tokens").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a public piece vocabulary."""
    docs = load(spark, folder, "documents")
    return docs.select("doc_id", token_counts.token_count(tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase fingerprints of every document, its edited text and their likeness."""
    return lz_fingerprint.compare_with_next(load(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from those that are not held out."""
    docs = load(spark, folder, "documents")
    scored = language_model.score_documents(docs, id_remainder("doc_id", 10) != 0)
    return scored.withColumn("held_out", id_remainder("doc_id", 10) == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = load(spark, folder, "pages")
    text = html_text.main_text(html_text.MainTextModel().fit())
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of each source lies from the other sources of its language."""
    return divergence.source_divergence(load(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document goes when passages of 35 words may occur only once,
    with a digest of the text that is left."""
    left = repeats.remove_repeats(load(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
