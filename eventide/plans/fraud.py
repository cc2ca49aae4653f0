"""Card fraud alerts: a tiny charge directly followed by a large one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import sequences
from eventide.plans import inputs
from eventide.sources.ingest import distinct_by_seq
from eventide.sources.tables import load


def fraud_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts with the 60 s limit measured on the transaction time."""
    return sequences.fraud_alerts(inputs.card_payments(spark, folder))


def fraud_alert_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.alert_lines(fraud_detection_job(spark, folder))


def fraud_alerts_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts with payments in the order in which they arrived and the 60 s limit
    measured on the arrival clock."""
    arrivals = distinct_by_seq(load(spark, folder, "card_arrivals"))
    return sequences.fraud_alerts(arrivals, clock="arrived_at")


# ---------------------------------------------------------------- expected-result SQL

FRAUD_ALERTS_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) * FROM card_payments),
l AS (SELECT *, lag(seq) OVER w AS a_seq, lag(ts) OVER w AS a_ts, lag(amount) OVER w AS a_amount
      FROM p WINDOW w AS (PARTITION BY account_id ORDER BY seq))
SELECT account_id, a_seq AS small_seq, a_ts AS small_ts, a_amount AS small_amount,
       seq AS large_seq, ts AS large_ts, amount AS large_amount
FROM l WHERE a_amount < 1.0 AND amount > 500.0 AND epoch_us(ts) - epoch_us(a_ts) < 60000000
"""

FRAUD_ALERTS_BY_ARRIVAL_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) * FROM card_arrivals),
l AS (SELECT *, lag(seq) OVER w AS a_seq, lag(arrived_at) OVER w AS a_at, lag(amount) OVER w AS a_amount
      FROM p WINDOW w AS (PARTITION BY account_id ORDER BY arrived_at, seq))
SELECT account_id, a_seq AS small_seq, a_at AS small_arrived_at, a_amount AS small_amount,
       seq AS large_seq, arrived_at AS large_arrived_at, amount AS large_amount
FROM l WHERE a_amount < 1.0 AND amount > 500.0 AND NOT isnan(amount) AND epoch_us(arrived_at) - epoch_us(a_at) < 60000000
"""
