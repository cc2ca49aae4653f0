"""What a taxi ride of a given length usually costs, learned from past rides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Points of the learned curve; a few hundred follow any tariff.
CURVE_POINTS = 64


def metered_rides(durations: DataFrame, fares: DataFrame) -> DataFrame:
    """Finished rides with their fare without tip and tolls. ``fares`` has one row
    per ride; fares that are not finite numbers are left out."""
    money = [F.col(c).cast("double") for c in ("total_fare", "tip", "tolls")]
    finite = ~F.isnan(money[0] - money[1] - money[2]) & (F.abs(money[0] - money[1] - money[2]) != float("inf"))
    priced = fares.where(finite).select("ride_id", "seq", (money[0] - money[1] - money[2]).alias("metered"))
    return (durations.where("end_time IS NOT NULL").select("ride_id", "start_time", "duration_ms")
            .join(priced, "ride_id"))


def usual_fare(past: DataFrame, points: int = CURVE_POINTS) -> Column:
    """The usual ``metered`` fare as an expression of ``duration_ms``.

    Past rides are cut by duration into about equally large classes; the curve
    runs straight between the medians of neighbouring classes and on beyond the
    outer ones. Medians keep refunds and typing errors out. Null when there are
    no past rides."""
    shares = [i / points for i in range(1, points)]
    cuts = sorted(set(past.agg(F.percentile_approx("duration_ms", shares)).first()[0] or []))
    place = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda cut: cut < F.col("duration_ms")))
    medians = past.groupBy(place.alias("place")).agg(F.percentile_approx("duration_ms", 0.5).alias("x"),
                                                     F.percentile_approx("metered", 0.5).alias("y"))
    curve = [(r.x, r.y) for r in medians.orderBy("x").collect()]  # at most one row per point
    if not curve:
        return F.lit(None).cast("double")
    duration = F.col("duration_ms").cast("double")
    expected = F.lit(float(curve[0][1]))
    for (x0, y0), (x1, y1) in zip(curve, curve[1:]):
        line = F.lit(y0) + (duration - x0) * ((y1 - y0) / (x1 - x0))
        expected = line if (x0, y0) == curve[0] else F.when(duration >= x0, line).otherwise(expected)
    return expected


def fare_gaps(rides: DataFrame, cut: Column) -> DataFrame:
    """Rides from ``cut`` on with the fare expected from the rides before it."""
    expected = usual_fare(rides.where(F.col("start_time") < cut))
    return (rides.where(F.col("start_time") >= cut).select("ride_id", "seq", "metered", expected.alias("expected"))
            .withColumn("gap", F.col("metered") - F.col("expected")))
