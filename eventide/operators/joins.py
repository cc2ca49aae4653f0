"""Ride and fare joins: the set-based equi-join, the pair-once matching of two
arrival-ordered streams, and the timed anti-join behind long-ride alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import number_block, prefix_aggregate, previous_row, row_number_in_key

SEQ_BLOCK = 1 << 22
TWO_HOURS_MICROS = 2 * 3600 * 1_000_000


def first_starts(rides: DataFrame, cols=("start_time", "driver_id", "taxi_id", "passenger_cnt",
                                         "start_lon", "start_lat", "end_lon", "end_lat")) -> DataFrame:
    """Per ride_id, the fields of its lowest-seq START, plus that ``seq``.

    A partial (map-side) aggregate, so repeated or hot ride ids never gather
    their rows in one place before reduction."""
    payload = F.struct(F.col("seq").alias("seq"), *[F.col(c).alias(c) for c in cols])
    return (rides.filter(F.col("is_start"))
            .groupBy("ride_id").agg(F.min(payload).alias("s"))
            .select("ride_id", *[F.col(f"s.{c}").alias(c) for c in ("seq",) + tuple(cols)]))


def latest_fares(fares: DataFrame) -> DataFrame:
    """Per ride_id, all columns of its fare with the highest seq."""
    cols = [c for c in fares.columns if c != "seq"]
    payload = F.struct(F.col("seq").alias("seq"), *[F.col(c).alias(c) for c in cols])
    return (fares.groupBy("ride_id").agg(F.max(payload).alias("f"))
            .select(*[F.col(f"f.{c}").alias(c) for c in fares.columns]))


def rides_with_fares(starts: DataFrame, fares: DataFrame) -> DataFrame:
    """Every (START, fare) pair with equal ride_id."""
    s = starts.select("ride_id", F.col("seq").alias("ride_seq"), "driver_id", "start_time")
    f = fares.select("ride_id", F.col("seq").alias("fare_seq"), "tip", "total_fare")
    return s.join(f, "ride_id").select("ride_id", "ride_seq", "fare_seq", "driver_id", "start_time",
                                       "tip", "total_fare")


def _tag_sides(starts: DataFrame, fares: DataFrame) -> DataFrame:
    r = starts.select("ride_id", "seq", F.lit("ride").alias("side"), "driver_id", "start_time",
                      F.lit(None).cast("float").alias("tip"), F.lit(None).cast("float").alias("total_fare"))
    f = fares.select("ride_id", "seq", F.lit("fare").alias("side"), "driver_id",
                     F.lit(None).cast("timestamp").alias("start_time"), "tip", "total_fare")
    return r.unionByName(f)


PAIR_COLS = ["seq", "side", "driver_id", "start_time", "tip", "total_fare"]
# Ride ids with more rows than this take the blocked scans; all others are
# ordered in one plain window per ride id.
HOT_KEY_ROWS = 10_000


def _pair_sequence_window(tagged: DataFrame) -> DataFrame:
    w = Window.partitionBy("ride_id").orderBy("seq")
    prev = tagged
    for c in PAIR_COLS:
        prev = prev.withColumn(f"p_{c}", F.lag(c).over(w))
    differs = F.coalesce(F.col("p_side") != F.col("side"), F.lit(False))
    numbered = prev.withColumn("__d", differs).withColumn("__rn", F.row_number().over(w))
    run_start = F.max(F.when(~F.col("__d"), F.col("__rn"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (numbered.withColumn("pos", F.col("__rn") - run_start)
            .select(*tagged.columns, *[f"p_{c}" for c in PAIR_COLS], "pos"))


def _pair_sequence_blocked(tagged: DataFrame) -> DataFrame:
    block = number_block(F.col("seq"), SEQ_BLOCK)
    prev = previous_row(tagged, ["ride_id"], ["seq"], block, PAIR_COLS, prefix="p_")
    differs = F.coalesce(F.col("p_side") != F.col("side"), F.lit(False))
    numbered = row_number_in_key(prev.withColumn("__d", differs), ["ride_id"], ["seq"], block, "__rn")
    run_start = F.when(~F.col("__d"), F.col("__rn"))
    started = prefix_aggregate(numbered, ["ride_id"], ["seq"], block, run_start, "max", "__rs",
                               inclusive=True)
    return (started.withColumn("pos", F.col("__rn") - F.col("__rs"))
            .select(*tagged.columns, *[f"p_{c}" for c in PAIR_COLS], "pos"))


def pair_sequence(starts: DataFrame, fares: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Run the one-slot-per-side matching over both inputs merged in seq order.

    A row pairs with the row directly before it (same ride_id) exactly when
    that row is of the other side and did not itself pair with its
    predecessor. Within a run of rows that each differ in side from the one
    before, the 1st, 3rd, ... of them pair. Adds ``pos`` (the row's place in
    its run, 0 for the run's first row) and ``p_*`` (the preceding row).

    Rows are sized per ride id first (a partial aggregate). Ride ids within
    ``hot_rows`` are ordered by one window, reusing the partitioning of the
    size join; larger ones go through the blocked scans, which spread one
    key over many tasks."""
    tagged = _tag_sides(starts, fares)
    sizes = tagged.groupBy("ride_id").agg(F.count(F.lit(1)).alias("__n"))
    sized = tagged.join(sizes, "ride_id")
    small = _pair_sequence_window(sized.filter(F.col("__n") <= hot_rows).drop("__n"))
    if sizes.filter(F.col("__n") > hot_rows).isEmpty():
        return small
    hot = _pair_sequence_blocked(sized.filter(F.col("__n") > hot_rows).drop("__n"))
    return small.unionByName(hot)


def pair_once(starts: DataFrame, fares: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Rides and fares paired once each, newest waiting row winning."""
    seqd = pair_sequence(starts, fares, hot_rows).filter(F.col("pos") % 2 == 1)
    ride = lambda c: F.when(F.col("side") == "ride", F.col(c)).otherwise(F.col(f"p_{c}"))
    fare = lambda c: F.when(F.col("side") == "fare", F.col(c)).otherwise(F.col(f"p_{c}"))
    return seqd.select("ride_id", ride("seq").alias("ride_seq"), fare("seq").alias("fare_seq"),
                       ride("driver_id").alias("ride_driver_id"), fare("driver_id").alias("fare_driver_id"),
                       ride("start_time").alias("start_time"), fare("tip").alias("tip"),
                       fare("total_fare").alias("total_fare"))


def unmatched(starts: DataFrame, fares: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Rows still waiting after the whole input: the last row of a ride_id
    when it did not pair with its predecessor."""
    seqd = pair_sequence(starts, fares, hot_rows)
    last = seqd.groupBy("ride_id").agg(F.max(F.struct("seq", "side", "pos")).alias("last"))
    return last.filter(F.col("last.pos") % 2 == 0).select("last.side", "ride_id", "last.seq")


def long_ride_alerts(rides: DataFrame, timeout_micros: int = TWO_HOURS_MICROS,
                     as_of=None) -> DataFrame:
    """STARTs with no END whose end_time is at or before start_time + timeout.

    Per ride the lowest-seq START decides; an END at exactly the deadline is
    on time. ``as_of`` (a Column) limits alerts to deadlines at or before it;
    without it the end of input passes every deadline."""
    starts = first_starts(rides, ("start_time", "driver_id", "taxi_id"))
    ends = (rides.filter(~F.col("is_start") & F.col("end_time").isNotNull())
            .groupBy("ride_id").agg(F.min("end_time").alias("first_end")))
    deadline = F.timestamp_micros(F.unix_micros(F.col("start_time")) + F.lit(timeout_micros))
    out = (starts.withColumn("deadline", deadline).join(ends, "ride_id", "left")
           .filter(F.col("first_end").isNull() | (F.col("first_end") > F.col("deadline"))))
    if as_of is not None:
        out = out.filter(F.col("deadline") <= as_of)
    return out.select("ride_id", "start_time", "driver_id", "taxi_id", "seq", "deadline")


def orphan_ends(rides: DataFrame) -> DataFrame:
    """ENDs whose ride has no START anywhere in the input."""
    starts = rides.filter(F.col("is_start")).select("ride_id")
    return (rides.filter(~F.col("is_start")).join(starts, "ride_id", "left_anti")
            .select("ride_id", "seq", "start_time", "end_time", "driver_id"))


def ride_durations(rides: DataFrame) -> DataFrame:
    """Per ride with a START and an END: lowest-seq START and lowest-seq END."""
    start = F.struct(F.col("seq"), F.col("driver_id"), F.col("start_time"), F.col("passenger_cnt"))
    end = F.struct(F.col("seq"), F.col("end_time"))
    agg = rides.groupBy("ride_id").agg(
        F.min(F.when(F.col("is_start"), start)).alias("s"),
        F.min(F.when(~F.col("is_start"), end)).alias("e"))
    return (agg.filter(F.col("s").isNotNull() & F.col("e").isNotNull())
            .select("ride_id", F.col("s.driver_id").alias("driver_id"), F.col("s.start_time").alias("start_time"),
                    F.col("e.end_time").alias("end_time"),
                    ((F.unix_micros(F.col("e.end_time")) - F.unix_micros(F.col("s.start_time"))) / 1000)
                    .cast("long").alias("duration_ms"),
                    F.col("s.passenger_cnt").alias("passenger_cnt")))
