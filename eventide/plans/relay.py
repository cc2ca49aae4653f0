"""Message relay: re-emit input messages under the output schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans import inputs
from eventide.sources import publish

HANDLED_TYPE = "input"


def relay(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(relayed, rejects): rows of the handled type become (seq, user_id,
    content); rows of any other type are rejects."""
    handled = F.coalesce(F.col("msg_type") == HANDLED_TYPE, F.lit(False))
    relayed = messages.filter(handled).select("seq", "user_id", F.col("message").alias("content"))
    return relayed, messages.filter(~handled)


def message_relay_job(spark: SparkSession, folder: str) -> DataFrame:
    return relay(inputs.relay_messages(spark, folder))[0]


def message_relay_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return relay(inputs.relay_messages(spark, folder))[1]


def relay_text_export(spark: SparkSession, folder: str) -> DataFrame:
    return publish.relay_lines(message_relay_job(spark, folder))


# ---------------------------------------------------------------- expected-result SQL

RELAYED_SQL = "SELECT seq, user_id, message AS content FROM relay_feed WHERE msg_type = 'input'"

RELAY_LINES_SQL = """
SELECT seq, 'MyOutputMessage(' || coalesce(user_id, 'null') || ', ' || coalesce(message, 'null') || ')' AS line
FROM relay_feed WHERE msg_type = 'input'
"""
