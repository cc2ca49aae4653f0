"""The fare learned from past rides, on small rows and on stored tables."""

import pytest
from pyspark.sql import functions as F

from eventide.operators.fares import fare_gaps, metered_rides
from eventide.plans import taxi
from tests.conftest import data

RIDES = "ride_id long, seq long, start_time string, duration_ms long, metered double"


def test_expected_fare_follows_duration_and_ignores_outliers(spark):
    past = [(i, i, "2024-01-01 10:00:00", i * 30_000, 2.0 + i) for i in range(1, 400)]
    refunds = [(1000 + i, i, "2024-01-01 10:00:00", i * 300_000, -50.0) for i in range(1, 30)]
    later = [(2001, 1, "2024-01-02 00:00:00", 3_000_000, 102.0), (2002, 2, "2024-01-02 00:00:00", 3_000_000, 500.0),
             (2003, 3, "2024-01-03 00:00:00", 30_000_000, 1002.0)]
    rides = spark.createDataFrame(past + refunds + later, RIDES).withColumn("start_time", F.col("start_time").cast("timestamp"))
    got = {r.ride_id: r for r in fare_gaps(rides, F.lit("2024-01-02").cast("timestamp")).collect()}
    assert set(got) == {2001, 2002, 2003}
    assert got[2001].expected == got[2002].expected == pytest.approx(102, abs=3)
    assert got[2003].expected == pytest.approx(1002, rel=0.1)
    assert got[2002].gap == 500.0 - got[2002].expected


def test_no_past_rides_give_no_expectation(spark):
    rides = spark.createDataFrame([(1, 1, "2024-01-02 00:00:00", 60_000, 4.0)], RIDES)
    row = fare_gaps(rides, F.lit("2024-01-02")).first()
    assert row.expected is None and row.gap is None


def test_rides_without_a_usable_fare_are_left_out(spark):
    rides = spark.createDataFrame([(i, "a", "b", 60_000) for i in range(4)] + [(4, "a", None, None)],
                                  "ride_id long, start_time string, end_time string, duration_ms long")
    fares = spark.createDataFrame([(0, 7, 9.0, 1.0, 2.0), (1, 8, float("nan"), 0.0, 0.0), (2, 9, 1.0, float("inf"), 0.0),
                                   (4, 10, 1.0, 0.0, 0.0)], "ride_id long, seq long, total_fare float, tip float, tolls float")
    assert [(r.ride_id, r.seq, r.metered) for r in metered_rides(rides, fares).collect()] == [(0, 7, 6.0)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_later_fares_lie_close_to_the_curve(spark, sf):
    got = taxi.fare_check(spark, data(sf)).toPandas()
    assert len(got) and got.ride_id.is_unique and got.expected.notna().all()
    assert got.gap.abs().median() <= 0.1 * (got.metered - got.metered.median()).abs().median()
