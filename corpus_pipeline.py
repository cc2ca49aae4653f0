"""From raw documents to a sharded training mix.

``run(spark, folder)`` reads ``documents`` and applies the stages in order. Each
stage's result is stored below the shared checkpoint folder and read back, so a
stage never recomputes its predecessors and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import decontaminate, mixture, near_dedup, queries, sharding, toxicity
from eventide.session import work_dir
from eventide.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that the toxicity model rejects."""
    model = toxicity.fit_toxicity(queries.labelled_documents(docs, load(spark, folder, "labels")))
    return docs.where(toxicity.toxicity_score(model) < queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that contain benchmark passages."""
    return decontaminate.drop_leaks(docs, load(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and select documents so that sources reach their target weights."""
    return mixture.take(docs, queries.mix_documents(docs, load(spark, folder, "labels")))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document a shard of limited size."""
    return sharding.assign_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixture", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
