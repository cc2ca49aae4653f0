"""Shared rides against taking all possible pairs one by one."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators import pooling
from eventide.operators.joins import first_starts
from eventide.operators.spatial import cleanse_rides
from eventide.plans import inputs, taxi
from tests.conftest import data

MINUTE = 60_000_000


def one_by_one(pairs):
    taken, out = set(), []
    for gap, a, b in sorted(pairs):
        if not {a, b} & taken:
            taken |= {a, b}
            out.append((a, b, gap // 1000))
    return sorted(out)


def possible(rides):
    cell = lambda lon, lat: (min(int((lon + 74.05) / 0.0014), 249), min(int((41.0 - lat) / 0.00125), 399))
    starts = cleanse_rides(first_starts(rides)).withColumn("at", F.unix_micros("start_time")).collect()
    placed = sorted((r.at, r.ride_id, r.passenger_cnt, cell(r.start_lon, r.start_lat) + cell(r.end_lon, r.end_lat)) for r in starts)
    for i, (at, ride, people, cells) in enumerate(placed):
        for later, other, more, others in placed[i + 1:]:
            if later - at > 10 * MINUTE:
                break
            if people + more <= 4 and all(abs(p - q) <= 10 for p, q in zip(cells, others)):
                yield later - at, min(ride, other), max(ride, other)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_shared_rides_of_stored_tables(spark, sf):
    got = sorted(tuple(r) for r in taxi.shared_rides(spark, data(sf)).collect())
    assert got == one_by_one(possible(inputs.rides(spark, data(sf))))


def test_crowded_streets(spark):
    """Made-up rides: many within reach of each other, over several blocks, a third at one moment."""
    rng = random.Random(8)
    rows = []
    for i in range(1500):
        at = 1_709_550_000 + (0 if i % 3 == 0 else rng.randrange(4 * 3600))
        lon, lat = -74.0 + 0.0014 * rng.randrange(70), 40.75 + 0.00125 * rng.randrange(70)
        rows.append((i, 2 * i, True, at, rng.randint(1, 3), lon, lat, -73.9 + 0.0014 * rng.randrange(12), 40.7))
    rides = spark.createDataFrame(rows, "ride_id long, seq long, is_start boolean, s long, passenger_cnt short, start_lon float, "
                                        "start_lat float, end_lon float, end_lat float")
    rides = rides.withColumn("start_time", F.timestamp_seconds("s")).withColumn("driver_id", F.lit(1)).withColumn("taxi_id", F.lit(1))
    pairs = list(possible(rides))
    assert len(pairs) > 5000
    assert sorted(tuple(r) for r in pooling.shared_rides(rides).collect()) == one_by_one(pairs)
