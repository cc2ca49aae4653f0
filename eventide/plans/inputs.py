"""Typed inputs of the jobs, read from a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources import ingest
from eventide.sources.tables import load


def rides(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "ride_events")


def fares(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "ride_fares")


def distinct_rides(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.distinct_by_seq(rides(spark, folder))


def distinct_fares(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.distinct_by_seq(fares(spark, folder))


def clicks(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.parse_clicks(load(spark, folder, "click_feed")).valid


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.parse_transactions(load(spark, folder, "spend_feed")).valid


def cart_commands(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.parse_cart_commands(load(spark, folder, "cart_feed")).valid


def names(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.parse_names(load(spark, folder, "name_feed")).valid


def card_payments(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.distinct_by_seq(load(spark, folder, "card_payments"))


def spend_sink(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "spend_sink")


def relay_messages(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "relay_feed")


def landmarks(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "landmarks")


def starts_only(df: DataFrame) -> DataFrame:
    return df.filter(F.col("is_start"))
