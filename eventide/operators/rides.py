"""Ride tables kept by key: status snapshot, latest fare, daily driver summary,
fare checks and per-driver long-ride shares. Each is a commutative merge per
key, so batches can be applied in any order and re-applied without change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.geo import in_city_box
from eventide.operators.joins import first_starts, latest_fares, long_ride_alerts
from eventide.operators.scan import micros_block, number_block, prefix_aggregate
from eventide.operators.windows import top_driver

SHIFT_BLOCK_SECONDS = 6 * 3600
# Periods of that length whose latest ends are scanned together.
SHIFT_PERIODS = 1 << 10


def ride_status_state(rides: DataFrame) -> DataFrame:
    """Mergeable per-ride state: first event, first END, highest seq."""
    first = F.struct(F.col("seq"), F.col("start_time"), F.col("driver_id"), F.col("taxi_id"))
    first_end = F.struct(F.col("seq"), F.col("end_time"))
    return rides.groupBy("ride_id").agg(
        F.min(first).alias("first"),
        F.min(F.when(~F.col("is_start"), first_end)).alias("first_end"),
        F.max("seq").alias("last_seq"))


def merge_ride_status_state(*states: DataFrame) -> DataFrame:
    """Merge states from any number of batches; idempotent and order-free."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy("ride_id").agg(F.min("first").alias("first"), F.min("first_end").alias("first_end"),
                                        F.max("last_seq").alias("last_seq"))


def ride_status_table(state: DataFrame) -> DataFrame:
    return state.select(
        "ride_id",
        F.when(F.col("first_end").isNotNull(), F.lit("ended")).otherwise(F.lit("started")).alias("status"),
        F.col("first.start_time").alias("start_time"), F.col("first_end.end_time").alias("end_time"),
        F.col("first.driver_id").alias("driver_id"), F.col("first.taxi_id").alias("taxi_id"), "last_seq")


def merge_latest_fares(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert fares keyed on ride_id, the highest seq winning; re-applying a
    batch leaves the table unchanged."""
    return latest_fares(table.unionByName(batch.select(*table.columns)))


def driver_daily_summary(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Per driver and UTC day of the START: rides, paid rides, tips and fares."""
    starts = first_starts(rides, ("start_time", "driver_id"))
    paid = latest_fares(fares).select("ride_id", F.col("tip").alias("f_tip"),
                                      F.col("total_fare").alias("f_total"), F.lit(1).alias("paid"))
    joined = starts.join(paid, "ride_id", "left")
    return (joined.groupBy("driver_id", F.to_date("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.count("paid").alias("paid_rides"),
                 F.coalesce(F.sum(F.col("f_tip").cast("double")), F.lit(0.0)).alias("tips"),
                 F.coalesce(F.sum(F.col("f_total").cast("double")), F.lit(0.0)).alias("fares")))


def fare_ride_mismatches(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Fares whose driver, start time or taxi differ from the ride's first START."""
    starts = first_starts(rides, ("start_time", "driver_id", "taxi_id")).select(
        "ride_id", F.col("driver_id").alias("r_driver"), F.col("start_time").alias("r_start"),
        F.col("taxi_id").alias("r_taxi"))
    j = fares.select("ride_id", "seq", "driver_id", "start_time", "taxi_id").join(starts, "ride_id")
    diff = lambda a, b: ~F.col(a).eqNullSafe(F.col(b))
    fields = F.array(F.when(diff("driver_id", "r_driver"), F.lit("driver_id")),
                     F.when(diff("start_time", "r_start"), F.lit("start_time")),
                     F.when(diff("taxi_id", "r_taxi"), F.lit("taxi_id")))
    return (j.select("ride_id", "seq", F.filter(fields, lambda x: x.isNotNull()).alias("fields"))
            .filter(F.size("fields") > 0))


def driver_long_ride_share(rides: DataFrame) -> DataFrame:
    starts = first_starts(rides, ("driver_id",)).select("ride_id", "driver_id")
    alerts = long_ride_alerts(rides).select("ride_id", F.lit(1).alias("long"))
    return (starts.join(alerts, "ride_id", "left").groupBy("driver_id")
            .agg(F.count(F.lit(1)).alias("rides"), F.count("long").alias("long_rides"))
            .withColumn("share", F.col("long_rides") / F.col("rides")))


def city_hourly_top_driver(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Hourly top driver over rides whose first START starts and ends in the
    city box, each counted with its latest fare."""
    starts = first_starts(rides, ("start_time", "driver_id", "start_lon", "start_lat", "end_lon", "end_lat"))
    city = starts.filter(in_city_box(F.col("start_lon"), F.col("start_lat"))
                         & in_city_box(F.col("end_lon"), F.col("end_lat"))).select("ride_id", "driver_id", "start_time")
    tips = latest_fares(fares).select("ride_id", "tip")
    hourly = (city.join(tips, "ride_id")
              .groupBy(F.window("start_time", "1 hour").alias("w"), "driver_id")
              .agg(F.sum(F.col("tip").cast("double")).alias("tip_sum"))
              .select(F.col("w.end").alias("window_end"), "driver_id", "tip_sum"))
    return top_driver(hourly)


def rides_in_progress(durations: DataFrame) -> DataFrame:
    """Per hour in which rides start: how many do, and the most rides under way
    at one moment with the first such moment.

    A ride is under way from its start up to, but not at, its end. Changes are
    summed per instant and then over hours, so no task handles the whole time
    line."""
    rides = durations.filter(F.col("end_time") > F.col("start_time"))
    starts = rides.groupBy(F.date_trunc("hour", "start_time").alias("hour")).agg(F.count(F.lit(1)).alias("starts"))
    changes = (rides.select(F.explode(F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change")))).alias("c")).select("c.*")
        # The hour itself is a moment, at which earlier rides may still be under way.
        .union(starts.select("hour", F.lit(0))))
    moments = changes.groupBy("at").agg(F.sum("change").alias("change"))
    loads = prefix_aggregate(moments, [], ["at"], micros_block(F.col("at"), 3600), F.col("change"), "sum", "load",
                             inclusive=True)
    peak = F.max(F.struct("load", (-F.unix_micros("at")).alias("minus_at")))
    peaks = loads.groupBy(F.date_trunc("hour", "at").alias("hour")).agg(peak.alias("peak"))
    return starts.join(peaks, "hour").select("hour", "starts", F.col("peak.load").alias("peak_rides"),
                                             F.timestamp_micros(-F.col("peak.minus_at")).alias("peak_at"))


def driver_shifts(rides: DataFrame, fares: DataFrame, pause_hours: int = 4) -> DataFrame:
    """Shifts of each driver: rides with less than ``pause_hours`` between a start and the
    latest end before it. ``fares`` has one row per ride.

    Overlapping rides count once in ``busy_ms``: each adds the time after the latest end
    before it.

    Rides are dealt once, by driver and period. Each period begins with a row that has the
    latest end of all periods before it. Its rides are summed up as pieces of shifts, a few
    however many rides there are, and only these meet per driver."""
    paid = fares.select("ride_id", F.when(F.abs("total_fare") < float("inf"), F.col("total_fare").cast("double")).alias("fare"))
    driven = (rides.filter(F.col("end_time") > F.col("start_time")).select("ride_id", "driver_id", "start_time", "end_time")
              .withColumn("period", micros_block(F.col("start_time"), SHIFT_BLOCK_SECONDS)))
    ends = driven.groupBy("driver_id", "period").agg(F.max("end_time").alias("last_end"))
    before = (prefix_aggregate(ends, ["driver_id"], ["period"], number_block(F.col("period"), SHIFT_PERIODS), F.col("last_end"), "max", "end_time")
              .filter(F.col("end_time").isNotNull()).select("driver_id", "period", "end_time"))

    order = Window.partitionBy("driver_id", "period").orderBy("start_time", "ride_id")  # rows of earlier ends have no start and come first
    driven = (driven.join(paid, "ride_id", "left").unionByName(before, allowMissingColumns=True)
              .withColumn("free_at", F.max("end_time").over(order.rowsBetween(Window.unboundedPreceding, -1)))
              .filter(F.col("start_time").isNotNull()))
    opens = F.col("free_at").isNull() | (
        F.unix_micros("start_time") - F.unix_micros("free_at") >= F.lit(pause_hours * 3_600_000_000))
    busy_from = F.greatest(F.col("start_time"), F.col("free_at"))
    busy = F.greatest(F.unix_millis("end_time") - F.unix_millis(busy_from), F.lit(0))
    pieces = (driven.withColumn("piece", F.sum(opens.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("driver_id", "period", "piece")
              .agg(F.min("start_time").alias("start"), F.max("end_time").alias("end"), F.count(F.lit(1)).alias("n"),
                   F.sum(busy).alias("busy"), F.sum("fare").alias("fare")))
    # Piece 0 of a period continues the shift before it.
    shift = F.count(F.when(F.col("piece") > 0, 1)).over(
        Window.partitionBy("driver_id").orderBy("period", "piece").rowsBetween(Window.unboundedPreceding, 0))
    return (pieces.withColumn("shift", shift).groupBy("driver_id", "shift")
            .agg(F.min("start").alias("shift_start"), F.max("end").alias("shift_end"), F.sum("n").alias("rides"),
                 F.sum("busy").alias("busy_ms"), F.coalesce(F.sum("fare"), F.lit(0.0)).alias("takings")).drop("shift"))
