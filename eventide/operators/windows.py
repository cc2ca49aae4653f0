"""Tumbling-window reports and leaders.

Windows are epoch-aligned and half-open, [start, start + width). The same
operators run on batch and streaming DataFrames; on a stream the caller adds
``withWatermark`` on the time column first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import number_block, prefix_aggregate


def spend_report(transactions: DataFrame, time_col: str = "transaction_time",
                 width: str = "1 hour", counted: bool = False) -> DataFrame:
    """Sum of amounts per account and window, labelled with the window start;
    with ``counted`` also the number of ``transactions``."""
    w = F.window(F.col(time_col), width)
    count = [F.count(F.lit(1)).alias("transactions")] if counted else []
    return (transactions.groupBy(F.col("account_id"), w.alias("w"))
            .agg(F.sum("amount").cast("long").alias("amount"), *count)
            .select("account_id", F.col("w.start").alias("log_ts"), "amount", *["transactions"] * counted))


def register_transactions(transactions: DataFrame, name: str = "transactions",
                          delay: str | None = "5 seconds") -> str:
    """Declare typed transactions as a named table (a temp view), with an
    event-time watermark on ``transaction_time`` when ``delay`` is given."""
    typed = transactions.withWatermark("transaction_time", delay) if delay else transactions
    typed.createOrReplaceTempView(name)
    return name


SPEND_REPORT_SQL = """
SELECT account_id, window.start AS log_ts, CAST(SUM(amount) AS BIGINT) AS amount
FROM {table}
GROUP BY account_id, window(transaction_time, '1 hour')
"""


def spend_report_sql(spark, table: str = "transactions") -> DataFrame:
    """The hourly spend report written as SQL over the named table."""
    return spark.sql(SPEND_REPORT_SQL.format(table=table))


def hour_floor(ts: Column) -> Column:
    """Default floor for :func:`spend_by_bucket`: start of the UTC hour."""
    return F.date_trunc("hour", ts)


HOUR_FLOOR_SQL = ("CREATE OR REPLACE TEMPORARY FUNCTION hour_floor(ts TIMESTAMP) "
                  "RETURNS TIMESTAMP RETURN date_trunc('HOUR', ts)")


def register_hour_floor(spark) -> str:
    """Register ``hour_floor(ts)`` as a SQL function usable from any query."""
    spark.sql(HOUR_FLOOR_SQL)
    return "hour_floor"


def spend_by_bucket(transactions: DataFrame, floor: Callable[[Column], Column] = hour_floor,
                    time_col: str = "transaction_time") -> DataFrame:
    """Spend per account keyed on ``floor(time)``: a continuously updated table
    on a stream (``update`` output mode), its final state in batch."""
    return (transactions.groupBy("account_id", floor(F.col(time_col)).alias("log_ts"))
            .agg(F.sum("amount").cast("long").alias("amount")))


def account_totals(report: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Dashboard figures: total amount per account over the whole report,
    account as plain decimal text, stamped with ``as_of`` (default now)."""
    stamp = as_of if as_of is not None else F.current_timestamp()
    return (report.groupBy("account_id").agg(F.sum("amount").cast("long").alias("value"))
            .select(stamp.cast("timestamp").alias("time"),
                    F.col("account_id").cast("string").alias("metric"), "value"))


def window_counts(events: DataFrame, time_col: str, key: str, width: str) -> DataFrame:
    """Rows per key and tumbling window: (window_start, window_end, key, count)."""
    w = F.window(F.col(time_col), width)
    return (events.groupBy(w.alias("w"), F.col(key)).count()
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    key, F.col("count").cast("long").alias("count")))


def top_per_window(counts: DataFrame, key: str = "page") -> DataFrame:
    """The key with the largest count in each window, ties to the smallest key."""
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col(key).alias("k")))
    return (counts.groupBy("window_start", "window_end").agg(best.alias("b"))
            .select("window_start", "window_end", F.col("b.k").alias(key),
                    (-F.col("b.neg")).alias("count")))


def hourly_driver_tips(fares: DataFrame, time_col: str = "start_time", width: str = "1 hour") -> DataFrame:
    """Tip sum per driver and window (double precision), labelled with the window end."""
    w = F.window(F.col(time_col), width)
    return (fares.groupBy(w.alias("w"), F.col("driver_id"))
            .agg(F.sum(F.col("tip").cast("double")).alias("tip_sum"))
            .select(F.col("w.end").alias("window_end"), "driver_id", "tip_sum"))


def top_driver(tips: DataFrame) -> DataFrame:
    """Per window_end, the driver with the largest tip sum, ties to the lowest id."""
    best = F.max(F.struct(F.col("tip_sum").alias("s"), (-F.col("driver_id")).alias("nd")))
    return (tips.groupBy("window_end").agg(best.alias("b"))
            .select("window_end", (-F.col("b.nd")).alias("driver_id"), F.col("b.s").alias("tip_sum")))


def running_top_driver(tips: DataFrame, driver_block: int = 1 << 20) -> DataFrame:
    """For each (window_end, driver) row, the leader among that row and all
    rows of the same window with a lower driver id."""
    leader = F.struct(F.col("tip_sum").alias("s"), (-F.col("driver_id")).alias("nd"))
    scanned = prefix_aggregate(tips, ["window_end"], ["driver_id"],
                               number_block(F.col("driver_id"), driver_block),
                               leader, "max", "lead", inclusive=True)
    return scanned.select("window_end", "driver_id", (-F.col("lead.nd")).alias("leader_driver_id"),
                          F.col("lead.s").alias("leader_tip_sum"))


def unusual_amounts(report: DataFrame, times: float = 10.0) -> DataFrame:
    """Rows of an hourly report over ``times`` the account's ``usual`` amount, the exact
    median of its hours. Accounts whose usual amount is not above 0 have none."""
    usual = report.groupBy("account_id").agg(F.median("amount").alias("usual")).filter("usual > 0")
    return report.join(usual, "account_id").filter(F.col("amount") > times * F.col("usual")).select(
        "account_id", "log_ts", "amount", "usual")
