"""Order-dependent operators per key: alerts on adjacent rows, visit numbers,
a global event timeline and watermark audits. All use the blocked scans of
:mod:`eventide.operators.scan`, so no key is pinned to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import (
    global_rank, micros_block, number_block, prefix_aggregate, previous_row, row_number_in_key,
)

SEQ_BLOCK = 1 << 22
OFFSET_BLOCK = 1 << 20
ARRIVAL_BLOCK_SECONDS = 6 * 3600


def fraud_alerts(payments: DataFrame, small: float = 1.00, large: float = 500.00,
                 limit_seconds: float = 60.0, clock: str = "ts") -> DataFrame:
    """A charge below ``small`` directly followed on the same account by one
    above ``large`` within ``limit_seconds`` (both bounds strict). Payments are in the
    order of ``seq`` with the limit on ``ts``, or, with another ``clock`` column, in
    the order of that clock with the limit on it. NaN is neither small nor large."""
    order, block = ["seq"], number_block(F.col("seq"), SEQ_BLOCK)
    if clock != "ts":
        order, block = [clock, "seq"], micros_block(F.col(clock), ARRIVAL_BLOCK_SECONDS)
    prev = previous_row(payments, ["account_id"], order, block, ["seq", clock, "amount"], prefix="a_")
    gap = F.unix_micros(F.col(clock)) - F.unix_micros(F.col(f"a_{clock}"))
    hit = ((F.col("a_amount") < small) & (F.col("amount") > large) & ~F.isnan("amount")
           & (gap < F.lit(int(limit_seconds * 1_000_000))))
    return prev.filter(hit).select(
        "account_id", F.col("a_seq").alias("small_seq"), F.col(f"a_{clock}").alias(f"small_{clock}"),
        F.col("a_amount").alias("small_amount"), F.col("seq").alias("large_seq"),
        F.col(clock).alias(f"large_{clock}"), F.col("amount").alias("large_amount"))


def alert_lines(alerts: DataFrame) -> DataFrame:
    """One text line per alert naming the account."""
    return alerts.select(F.format_string("Alert{id=%d}", F.col("account_id")).alias("line"))


# Greeting texts for visits 1 to 4; later visits print the count.
GREETINGS = [
    "Hello %s ! \U0001F60E",
    "Hello again %s ! \U0001F917",
    "Third time is a charm! %s! \U0001F973",
    "Happy to see you once again %s ! \U0001F632",
]
LATER_GREETING = "Hello at the %d-th time %s \U0001F64C"


def greeting_text(who: Column, visit: Column) -> Column:
    expr = F.format_string(LATER_GREETING, visit, who)
    for n in range(len(GREETINGS), 0, -1):
        expr = F.when(visit == n, F.format_string(GREETINGS[n - 1], who)).otherwise(expr)
    return expr


def visit_greetings(names: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """Number each message's visit per name in (timestamp, partition, offset)
    order and pick its greeting."""
    numbered = row_number_in_key(names, ["who"], ["timestamp", "partition", "offset"],
                                 micros_block(F.col("timestamp"), block_seconds), "visit")
    return numbered.select("partition", "offset", "who", "visit",
                           greeting_text(F.col("who"), F.col("visit")).alias("greeting"))


def name_visit_counts(names: DataFrame) -> DataFrame:
    return names.groupBy("who").agg(F.count(F.lit(1)).alias("visits"),
                                    F.min("timestamp").alias("first_seen"),
                                    F.max("timestamp").alias("last_seen"))


def ride_timeline(rides: DataFrame) -> DataFrame:
    """Every event with its 1-based rank in (event time, START first, seq)
    order over the whole table; null event times last."""
    event_time = F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))
    base = rides.select("seq", "ride_id", "is_start", event_time.alias("event_time"))
    order = [F.col("event_time").asc_nulls_last(), F.col("is_start").desc(), F.col("seq").asc()]
    return global_rank(base, order, "rank")


def with_watermark_before(rows: DataFrame, time_col: str, delay_micros: int,
                          keys=("partition",), order_col: str = "offset",
                          block: Column | None = None) -> DataFrame:
    """Add ``watermark``: the largest ``time_col`` among rows of the same keys
    earlier in ``order_col``, minus the delay; null before the first row."""
    blk = block if block is not None else number_block(F.col(order_col), OFFSET_BLOCK)
    scanned = prefix_aggregate(rows, list(keys), [order_col], blk, F.col(time_col), "max", "__maxt")
    wm = F.timestamp_micros(F.unix_micros(F.col("__maxt")) - F.lit(delay_micros))
    return scanned.withColumn("watermark", wm).drop("__maxt")


def late_rows(rows: DataFrame, time_col: str, width_micros: int, delay_micros: int) -> DataFrame:
    """Rows whose epoch-aligned window of ``width_micros`` ended at or before
    the watermark before them; adds ``window_start`` and ``watermark``."""
    marked = with_watermark_before(rows, time_col, delay_micros)
    t = F.unix_micros(F.col(time_col))
    start = t - F.pmod(t, F.lit(width_micros))
    marked = marked.withColumn("window_start", F.timestamp_micros(start))
    late = F.coalesce((start + F.lit(width_micros)) <= F.unix_micros(F.col("watermark")), F.lit(False))
    return marked.withColumn("__late", late)
