"""Streaming jobs and their resumable runs.

Each ``*_stream`` function builds the streaming plan from a streaming
DataFrame; each ``run_*`` function drives it over a staged replay of a stored
table: a first run that stops after part of the input, and a second run that
resumes from the first run's checkpoint, as a restart after a failure would.
Live deployments call the same plan builders on a Kafka source and use
``trigger(processingTime=...)`` with the checkpoint interval of the job.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import windows
from eventide.operators.joins import long_ride_alerts
from eventide.operators.sequences import with_watermark_before
from eventide.plans import inputs
from eventide.session import compact_state, prepare_streaming, work_dir
from eventide.sources import ingest, publish
from eventide.sources.tables import load
from eventide.sources.upsert import create_report_table, read_report_table, upsert_report_table
from eventide.streaming import processors
from eventide.streaming.replay import StagedReplay


# Batch number of the end-of-input upsert, after any micro-batch.
END_OF_INPUT_BATCH = 1 << 40
LONG_RIDE_DELAY_MICROS = 60_000_000


@dataclass
class RunStats:
    """``dropped_late`` counts the events that a run left out because they came
    too late, not the partial sums that Spark's own counter sees after a window."""

    batches: int = 0
    dropped_late: int = 0
    watermark: str | None = None


def use_up(queries: Sequence, stats: RunStats | None = None) -> RunStats:
    """Wait until the running ``queries`` have used all messages, and stop them."""
    stats = stats or RunStats()
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    for p in (p for query in queries for p in query.recentProgress):
        stats.batches += 1
        for op in p.get("stateOperators", []) or []:
            stats.dropped_late += int(op.get("numRowsDroppedByWatermark", 0) or 0)
        stats.watermark = (p.get("eventTime") or {}).get("watermark") or stats.watermark
    return stats


def run_live(replays: Sequence[StagedReplay], query, upto: int, stats: RunStats | None = None) -> None:
    """Publish the chunks up to ``upto`` (exclusive) while ``query`` runs, one
    micro-batch for each, and stop it when it has used them up."""
    for _ in range(replays[0].written, upto):
        for replay in replays:
            replay.stage()
        query.processAllAvailable()
    use_up([query], stats)


def _two_runs(replay: StagedReplay | Sequence[StagedReplay], start_query, stop_after: int) -> RunStats:
    """Run the query over the first ``stop_after`` chunks, stop it, and resume from
    its checkpoint for the rest."""
    replays, stats = [replay] if isinstance(replay, StagedReplay) else replay, RunStats()
    for upto in (stop_after, replays[0].chunks):
        with compact_state(replays[0].frame.sparkSession):
            query = start_query()
        run_live(replays, query, upto, stats)
    return stats


def _final_watermark(stats: RunStats):
    """The watermark the stream reached, as a timestamp column (epoch if none)."""
    return F.lit(stats.watermark or "1970-01-01T00:00:00Z").cast("timestamp")


def topic_partitions(feed: DataFrame) -> list[int]:
    """Numbers of the partitions that hold messages; a topic has few."""
    return sorted(r[0] for r in feed.select("partition").distinct().collect() if r[0] is not None)


def _watermarked(feeds: DataFrame | Sequence[DataFrame], parse, time: str, delay: str) -> DataFrame:
    """The valid messages of one or more feeds, each with a watermark of its own. With a
    feed per topic partition, one that runs ahead makes no other one's messages
    late; the slowest one decides when windows close."""
    feeds = [feeds] if isinstance(feeds, DataFrame) else feeds
    return reduce(DataFrame.unionByName, [parse(feed).valid.withWatermark(time, delay) for feed in feeds])


def partition_feeds(replay: StagedReplay) -> list[DataFrame]:
    """One stream for each partition of a replayed topic."""
    return [replay.read(p) for p in topic_partitions(replay.frame)] or [replay.read()]


# ---------------------------------------------------------------- clicks

def click_count_stream(feeds: DataFrame | Sequence[DataFrame], delay: str = "200 milliseconds",
                       width: str = "15 seconds") -> DataFrame:
    """Per page and 15 s event-time window, emitted once the watermark passes
    the window's end, with the published JSON message. Each of several ``feeds``, such
    as the topic's partitions, has its own watermark."""
    clicks = _watermarked(feeds, ingest.parse_clicks, "timestamp", delay)
    counts = windows.window_counts(clicks, "timestamp", "page", width)
    value = publish.click_stats_value(F.col("window_start"), F.col("window_end"), F.col("page"), F.col("count"))
    return counts.withColumn("value", value)


def open_click_windows(clicks: DataFrame, stats: RunStats) -> DataFrame:
    """Counts of the windows that a run had not closed when its input ended."""
    counts = windows.window_counts(clicks, "timestamp", "page", "15 seconds").filter(
        F.col("window_end") > _final_watermark(stats))
    return counts.withColumn("value", publish.click_stats_value(
        F.col("window_start"), F.col("window_end"), F.col("page"), F.col("count")))


def run_click_counts(spark: SparkSession, folder: str, chunks: int = 4) -> tuple[DataFrame, RunStats]:
    """Click counts across a stop and a restart, then the end of input: the
    windows still open when the replay ends (ending after the watermark the
    stream reached) are finished in batch over the same input. No row of
    those windows can have been dropped as late, so their counts are whole."""
    prepare_streaming(spark)
    base = work_dir(spark, "click-counts")
    replay = StagedReplay(load(spark, folder, "click_feed"), F.col("offset"), os.path.join(base, "input"), chunks, True)
    feeds = partition_feeds(replay)
    out, ckpt = os.path.join(base, "output"), os.path.join(base, "checkpoint")

    def start():
        return (click_count_stream(feeds).writeStream.format("parquet")
                .option("path", out).option("checkpointLocation", ckpt).outputMode("append").start())

    stats = _two_runs(replay, start, max(1, chunks // 2))
    clicks = ingest.parse_clicks(replay.staged()).valid
    open_windows = open_click_windows(clicks, stats)
    final = os.path.join(base, "output-final")
    open_windows.write.mode("errorifexists").parquet(final)
    counts = spark.read.parquet(out).unionByName(spark.read.parquet(final))
    stats.dropped_late = clicks.count() - (counts.agg(F.sum("count")).first()[0] or 0)
    return counts, stats


def resumable_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    return run_click_counts(spark, folder)[0]


# ---------------------------------------------------------------- spend

def spend_report_stream(feeds: DataFrame | Sequence[DataFrame], delay: str = "5 seconds") -> DataFrame:
    """Spend per account and hour, emitted once the hour closes, with the number
    of ``transactions`` in it."""
    txns = _watermarked(feeds, ingest.parse_transactions, "transaction_time", delay)
    return windows.spend_report(txns, counted=True)


def run_spend_report(spark: SparkSession, folder: str, chunks: int = 4) -> tuple[DataFrame, RunStats]:
    """The report table after the streaming job upserts each closed hour.

    The table starts as a copy of the stored report; each micro-batch is
    upserted on (account_id, log_ts), so a batch written again after a
    restart changes nothing. At the end of input the hours still open (ending
    after the watermark the stream reached) are summed in batch and upserted
    as the last batch."""
    prepare_streaming(spark)
    base = work_dir(spark, "spend-report")
    feed = load(spark, folder, "spend_feed")
    table = os.path.join(base, "report")
    stored = inputs.spend_sink(spark, folder).withColumn("transactions", F.lit(0).cast("long"))
    create_report_table(stored, table)
    replay = StagedReplay(feed, F.col("offset"), os.path.join(base, "input"), chunks, True)
    feeds = partition_feeds(replay)
    ckpt = os.path.join(base, "checkpoint")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_report_table(batch, table, batch_id + 1)

    def start():
        return (spend_report_stream(feeds).writeStream.foreachBatch(upsert_batch)
                .option("checkpointLocation", ckpt).outputMode("append").start())

    stats = _two_runs(replay, start, max(1, chunks // 2))
    txns = ingest.parse_transactions(replay.staged()).valid
    open_hours = windows.spend_report(txns, counted=True).filter(
        F.timestamp_micros(F.unix_micros("log_ts") + F.lit(3_600_000_000)) > _final_watermark(stats))
    upsert_report_table(open_hours, table, END_OF_INPUT_BATCH)
    report = read_report_table(spark, table)
    stats.dropped_late = txns.count() - (report.agg(F.sum("transactions")).first()[0] or 0)
    return report.drop("transactions"), stats


def resumable_spend_report(spark: SparkSession, folder: str) -> DataFrame:
    return run_spend_report(spark, folder)[0]


# ---------------------------------------------------------------- rides and fares

def _tagged_ride_fare(rides: DataFrame, fares: DataFrame) -> DataFrame:
    r = rides.filter(F.col("is_start")).select(
        "ride_id", "seq", F.lit("ride").alias("side"), "driver_id", "start_time",
        F.lit(None).cast("float").alias("tip"), F.lit(None).cast("float").alias("total_fare"))
    f = fares.select("ride_id", "seq", F.lit("fare").alias("side"), "driver_id",
                     F.lit(None).cast("timestamp").alias("start_time"), "tip", "total_fare")
    return r.unionByName(f)


def pair_stream(tagged: DataFrame) -> DataFrame:
    """Pair the rows of both sides by ride id across micro-batches with keyed state."""
    return processors.in_groups(tagged, "ride_id").transformWithStateInPandas(
        statefulProcessor=processors.PairOnceProcessor(), outputStructType=processors.PAIR_OUTPUT,
        outputMode="Append", timeMode="None")


def rides_and_fares_stream(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Pair STARTs and fares by ride id, each row at most once."""
    return pair_stream(_tagged_ride_fare(rides, fares))


def run_rides_and_fares(spark: SparkSession, folder: str, chunks: int = 4) -> DataFrame:
    prepare_streaming(spark)
    base = work_dir(spark, "rides-and-fares")
    # One replay of both sides keeps their common order.
    both = _tagged_ride_fare(inputs.rides(spark, folder), inputs.fares(spark, folder))
    replay = StagedReplay(both, F.col("seq"), os.path.join(base, "input"), chunks)
    out, ckpt = os.path.join(base, "output"), os.path.join(base, "checkpoint")

    def start():
        return (pair_stream(replay.read()).writeStream.format("parquet").option("path", out)
                .option("checkpointLocation", ckpt).outputMode("append").start())

    _two_runs(replay, start, max(1, chunks // 2))
    return spark.read.parquet(out)


def resumable_rides_and_fares(spark: SparkSession, folder: str) -> DataFrame:
    return run_rides_and_fares(spark, folder)


def rides_with_fares_stream(rides: DataFrame, fares: DataFrame, delay: str = "1 hour",
                            gap: str = "10 minutes") -> DataFrame:
    """Every START with every fare of its ride whose start times differ by at most
    ``gap``. A waiting row is freed once both streams are ``delay`` past the last
    moment at which a partner can have started; copies by ``seq`` count once."""
    none, money = F.lit(None).cast("string"), [F.col(c).cast("string").alias(c) for c in ("tip", "total_fare")]
    starts = rides.filter("is_start").select("ride_id", "seq", F.lit(True).alias("is_start"), "start_time", "driver_id",
                                             none.alias("tip"), none.alias("total_fare")).withWatermark("start_time", delay)
    paid = fares.select("ride_id", "seq", F.lit(False).alias("is_start"), "start_time",
                        F.lit(0).cast("long").alias("driver_id"), *money).withWatermark("start_time", delay)
    pairs = processors.in_groups(starts.unionByName(paid), "ride_id").transformWithStateInPandas(
        statefulProcessor=processors.NearPairProcessor(gap), outputStructType=processors.NEAR_PAIR_OUTPUT,
        outputMode="Append", timeMode="EventTime")
    return pairs.withColumns({c: F.col(c).cast("float") for c in ("tip", "total_fare")})


def run_rides_with_fares(spark: SparkSession, folder: str, chunks: int = 4) -> tuple[DataFrame, list[int]]:
    """The joined streams across a stop and a restart, with the state values of groups
    with waiting rows after each micro-batch of the second run."""
    prepare_streaming(spark)
    base = work_dir(spark, "rides-with-fares")
    rides, fares = load(spark, folder, "ride_events"), load(spark, folder, "ride_fares")
    replays = [StagedReplay(frame, F.col("seq"), os.path.join(base, name), chunks)
               for frame, name in ((rides, "rides"), (fares, "fares"))]
    replays[1].bounds = replays[0].bounds  # both tables number their rows in one order
    out, ckpt, queries = os.path.join(base, "output"), os.path.join(base, "checkpoint"), []

    def start():
        queries.append(rides_with_fares_stream(*[replay.read() for replay in replays]).writeStream.format("parquet")
                       .option("path", out).option("checkpointLocation", ckpt).outputMode("append").start())
        return queries[-1]

    _two_runs(replays, start, max(1, chunks // 2))
    waiting = [sum(int(op["numRowsTotal"]) for op in p["stateOperators"]) for p in queries[-1].recentProgress]
    return spark.read.parquet(out), waiting


def rides_with_fares_live(spark: SparkSession, folder: str) -> DataFrame:
    return run_rides_with_fares(spark, folder)[0]


# ---------------------------------------------------------------- cart

def shopping_cart_stream(feed: DataFrame) -> DataFrame:
    """Two keyed stages in one query: stock per item, then baskets per user.
    Checkouts pass the item stage on a key of their own user."""
    commands = ingest.parse_cart_commands(feed).valid.filter(F.col("kind") != "clear")
    route = F.coalesce(F.col("item_id"), F.concat(F.lit("\u0000user:"), F.col("user_id")))
    decided = processors.in_groups(commands.withColumn("route", route), "route").transformWithStateInPandas(
        statefulProcessor=processors.StockProcessor(), outputStructType=processors.DECISION_OUTPUT,
        outputMode="Append", timeMode="None")
    return processors.in_groups(decided, "user_id").transformWithStateInPandas(
        statefulProcessor=processors.BasketProcessor(), outputStructType=processors.RECEIPT_OUTPUT,
        outputMode="Append", timeMode="None")


def run_shopping_cart(spark: SparkSession, folder: str, chunks: int = 4) -> DataFrame:
    prepare_streaming(spark)
    base = work_dir(spark, "shopping-cart")
    feed = load(spark, folder, "cart_feed")
    order = F.unix_micros(F.col("timestamp"))
    replay = StagedReplay(feed, order, os.path.join(base, "input"), chunks)
    out, ckpt = os.path.join(base, "output"), os.path.join(base, "checkpoint")

    def start():
        return (shopping_cart_stream(replay.read()).writeStream.format("parquet")
                .option("path", out).option("checkpointLocation", ckpt).outputMode("append").start())

    _two_runs(replay, start, max(1, chunks // 2))
    return spark.read.parquet(out)


def resumable_shopping_cart(spark: SparkSession, folder: str) -> DataFrame:
    return run_shopping_cart(spark, folder)


# ---------------------------------------------------------------- long rides

def long_rides_stream(rides: DataFrame, delay: str = "60 seconds") -> DataFrame:
    event_time = F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))
    timed = rides.withColumn("event_time", event_time).withWatermark("event_time", delay)
    return processors.in_groups(timed, "ride_id").transformWithStateInPandas(
        statefulProcessor=processors.LongRideProcessor(), outputStructType=processors.ALERT_OUTPUT,
        outputMode="Append", timeMode="EventTime")


def run_long_rides(spark: SparkSession, folder: str, chunks: int = 8) -> tuple[DataFrame, RunStats]:
    """Long-ride alerts across a stop and a restart, then the end of input,
    which passes every deadline: rides whose timer had not fired yet are
    alerted in batch when they have no on-time END and their START was not
    late for the stream's watermark."""
    prepare_streaming(spark)
    base = work_dir(spark, "long-rides")
    rides = inputs.distinct_rides(spark, folder).select(
        "ride_id", "is_start", "start_time", "end_time", "driver_id", "taxi_id", "seq")
    replay = StagedReplay(rides, F.col("seq"), os.path.join(base, "input"), chunks)
    out, ckpt = os.path.join(base, "output"), os.path.join(base, "checkpoint")

    def start():
        return (long_rides_stream(replay.read()).writeStream.format("parquet")
                .option("path", out).option("checkpointLocation", ckpt).outputMode("append").start())

    stats = _two_runs(replay, start, max(1, chunks // 2))
    staged = replay.staged()
    event_time = F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))
    timed = with_watermark_before(staged.withColumn("event_time", event_time), "event_time",
                                  LONG_RIDE_DELAY_MICROS, keys=(), order_col="seq")
    late = F.coalesce(F.col("event_time") <= F.col("watermark"), F.lit(False))
    late_starts = (timed.filter("is_start").groupBy("ride_id").agg(F.min(F.struct("seq", late.alias("late"))).alias("first"))
                   .filter("first.late").select("ride_id", F.col("first.seq").alias("late_seq")))
    alerted = spark.read.parquet(out)
    emitted = alerted.join(late_starts, "ride_id", "left_anti")
    stats.dropped_late += alerted.join(late_starts, "ride_id").filter("seq = late_seq").count()
    pending = (long_ride_alerts(staged).filter(F.col("deadline") > _final_watermark(stats))
               .join(late_starts, "ride_id", "left_anti")
               .join(emitted.select("ride_id"), "ride_id", "left_anti").drop("deadline"))
    final = os.path.join(base, "output-final")
    pending.write.mode("errorifexists").parquet(final)
    return emitted.unionByName(spark.read.parquet(final)), stats


def long_rides_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    return run_long_rides(spark, folder)[0]


# ---------------------------------------------------------------- hourly tips

def hourly_tips_stream(fares: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Chained hourly windows: each fare once, tip sum per driver, then the top
    driver with the number of ``fares`` in the hour. Copies are removed within the
    hour, so a fare counts until its hour has ended, however far behind the newest
    fare it is."""
    timed = fares.withWatermark("start_time", delay)
    once = (timed.groupBy(F.window("start_time", "1 hour").alias("c"), "driver_id", "seq")
            .agg(F.first(F.col("tip").cast("double")).alias("tip")))
    per_driver = (once.groupBy(F.window(F.window_time("c"), "1 hour").alias("w"), "driver_id")
                  .agg(F.sum("tip").alias("tip_sum"), F.count(F.lit(1)).alias("fares")))
    best = F.max(F.struct(F.col("tip_sum").alias("s"), (-F.col("driver_id")).alias("nd")))
    top = per_driver.groupBy(F.window(F.window_time("w"), "1 hour").alias("h")).agg(
        best.alias("b"), F.sum("fares").alias("fares"))
    return top.select(F.col("h.end").alias("window_end"), (-F.col("b.nd")).alias("driver_id"),
                      F.col("b.s").alias("tip_sum"), "fares")


def run_hourly_tips(spark: SparkSession, folder: str, chunks: int = 8) -> tuple[DataFrame, RunStats]:
    """Hourly top drivers across a stop and a restart, then the end of input:
    hours the chained windows had not emitted yet are finished in batch over
    the same input."""
    prepare_streaming(spark)
    base = work_dir(spark, "hourly-tips")
    fares = inputs.fares(spark, folder).select("seq", "driver_id", "start_time", "tip")
    replay = StagedReplay(fares, F.col("seq"), os.path.join(base, "input"), chunks)
    out, ckpt = os.path.join(base, "output"), os.path.join(base, "checkpoint")

    def start():
        return (hourly_tips_stream(replay.read()).writeStream.format("parquet")
                .option("path", out).option("checkpointLocation", ckpt).outputMode("append").start())

    stats = _two_runs(replay, start, max(1, chunks // 2))
    staged = replay.staged().dropDuplicates(["seq"])
    emitted = spark.read.parquet(out)
    hour_end = F.window("start_time", "1 hour")["end"].alias("window_end")
    closed = staged.select(hour_end).join(emitted.select("window_end"), "window_end", "left_semi")
    stats.dropped_late = closed.count() - (emitted.agg(F.sum("fares")).first()[0] or 0)
    emitted = emitted.drop("fares")
    pending = windows.top_driver(windows.hourly_driver_tips(staged)).join(
        emitted.select("window_end"), "window_end", "left_anti")
    final = os.path.join(base, "output-final")
    pending.write.mode("errorifexists").parquet(final)
    return emitted.unionByName(spark.read.parquet(final)), stats


def hourly_tips_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    return run_hourly_tips(spark, folder)[0]


# ---------------------------------------------------------------- fraud

def fraud_alerts_stream(payments: DataFrame, clock: str = "event", delay: str = "30 minutes") -> DataFrame:
    """Fraud alerts with per-account state freed by a timer once the 60 s
    limit passes; ``clock="processing"`` measures the limit on arrival."""
    if clock == "event":
        keyed = payments.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["seq"])
        mode = "EventTime"
    else:
        keyed = payments
        mode = "ProcessingTime"
    return keyed.groupBy("account_id").transformWithStateInPandas(
        statefulProcessor=processors.FraudProcessor(clock=clock), outputStructType=processors.FRAUD_OUTPUT,
        outputMode="Append", timeMode=mode)


def run_fraud_alerts(spark: SparkSession, folder: str, clock: str = "event",
                     chunks: int = 4) -> DataFrame:
    """Replay card payments as a stream with a restart. The processing-time
    clock suits live triggers only: a replay would wait for
    wall-clock timers."""
    prepare_streaming(spark)
    base = work_dir(spark, "fraud-alerts")
    payments = load(spark, folder, "card_payments")
    replay = StagedReplay(payments, F.col("seq"), os.path.join(base, "input"), chunks)
    out, ckpt = os.path.join(base, "output"), os.path.join(base, "checkpoint")

    def start():
        return (fraud_alerts_stream(replay.read(), clock).writeStream.format("parquet")
                .option("path", out).option("checkpointLocation", ckpt).outputMode("append").start())

    _two_runs(replay, start, max(1, chunks // 2))
    return spark.read.parquet(out)


def resumable_fraud_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return run_fraud_alerts(spark, folder, clock="event")


# ---------------------------------------------------------------- greeter

def greeter_stream(feed: DataFrame) -> DataFrame:
    """Greetings with each name's visit count kept in keyed state."""
    from eventide.operators.sequences import greeting_text

    names = ingest.parse_names(feed).valid
    counted = processors.in_groups(names, "who").transformWithStateInPandas(
        statefulProcessor=processors.VisitCounter(), outputStructType=processors.VISIT_OUTPUT,
        outputMode="Append", timeMode="None")
    return counted.withColumn("greeting", greeting_text(F.col("who"), F.col("visit")))


def run_greeter(spark: SparkSession, folder: str, chunks: int = 4) -> DataFrame:
    prepare_streaming(spark)
    base = work_dir(spark, "greeter")
    feed = load(spark, folder, "name_feed")
    replay = StagedReplay(feed, F.unix_micros(F.col("timestamp")), os.path.join(base, "input"), chunks)
    out, ckpt = os.path.join(base, "output"), os.path.join(base, "checkpoint")

    def start():
        return (greeter_stream(replay.read()).writeStream.format("parquet")
                .option("path", out).option("checkpointLocation", ckpt).outputMode("append").start())

    _two_runs(replay, start, max(1, chunks // 2))
    return spark.read.parquet(out)


# ---------------------------------------------------------------- bucketed spend

def spend_by_bucket_stream(feed: DataFrame, floor=windows.hour_floor) -> DataFrame:
    """The bucketed spend table as a stream of updated rows (``update`` mode)."""
    return windows.spend_by_bucket(ingest.parse_transactions(feed).valid, floor)


def run_spend_by_bucket(spark: SparkSession, folder: str, chunks: int = 4) -> DataFrame:
    """Maintain the bucketed table from updated rows; its final state."""
    prepare_streaming(spark)
    base = work_dir(spark, "spend-by-bucket")
    feed = load(spark, folder, "spend_feed")
    table = os.path.join(base, "table")
    empty = spark.createDataFrame([], windows.spend_by_bucket(ingest.parse_transactions(feed).valid).schema)
    create_report_table(empty, table)
    replay = StagedReplay(feed, F.col("offset"), os.path.join(base, "input"), chunks)
    ckpt = os.path.join(base, "checkpoint")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_report_table(batch, table, batch_id + 1)

    def start():
        return (spend_by_bucket_stream(replay.read()).writeStream.foreachBatch(upsert_batch)
                .option("checkpointLocation", ckpt).outputMode("update").start())

    _two_runs(replay, start, max(1, chunks // 2))
    return read_report_table(spark, table)
