"""Fleet load and pickup hotspots against plain Python over the same rides."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from eventide.operators import graph
from eventide.operators.joins import first_starts
from eventide.operators.rides import driver_shifts, rides_in_progress
from eventide.plans import inputs, taxi
from tests.conftest import data


def hour_of(t):
    return t.replace(minute=0, second=0, microsecond=0)


def expected_load(rides):
    starts = Counter(hour_of(s) for s, _ in rides)
    out = {}
    for hour, n in starts.items():
        near = [(s, e) for s, e in rides if s < hour + timedelta(hours=1) and e > hour]
        moments = sorted({hour, *(s for s, _ in near if s >= hour)})
        load = {m: sum(s <= m < e for s, e in near) for m in moments}
        top = max(load.values())
        out[hour] = (n, top, min(m for m in moments if load[m] == top))
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_rides_in_progress(spark, sf):
    rides = [(r.start_time, r.end_time) for r in taxi.ride_durations(spark, data(sf)).collect()
             if r.end_time is not None and r.end_time > r.start_time]
    got = {r.hour: tuple(r)[1:] for r in taxi.rides_in_progress(spark, data(sf)).collect()}
    assert got == expected_load(rides)


def test_a_ride_ending_as_another_starts_does_not_overlap(spark):
    minutes = [(0, 70), (50, 55), (55, 58), (61, 70), (70, 90)]  # made-up rides
    rides = spark.createDataFrame(minutes, "s long, e long").select(
        F.timestamp_seconds(F.col("s") * 60).alias("start_time"), F.timestamp_seconds(F.col("e") * 60).alias("end_time"))
    got = rides_in_progress(rides).select(F.unix_seconds("hour") / 60, "starts", "peak_rides", F.unix_seconds("peak_at") / 60)
    assert sorted(tuple(r) for r in got.collect()) == [(0, 3, 2, 50), (60, 2, 2, 61)]


def expected_shifts(rides, fares, pause=240):
    out = []
    for driver in {d for _, d, _, _ in rides}:
        free = None
        for start, ride, end in sorted((s, r, e) for r, d, s, e in rides if d == driver and s is not None and e is not None and e > s):
            if free is None or start - free >= pause:
                out.append([driver, start, end, 0, 0, 0.0])
            shift = out[-1]
            busy = max(0, end - (start if free is None else max(start, free)))
            free = end if free is None else max(free, end)
            fare = fares.get(ride)
            out[-1] = [*shift[:2], max(shift[2], end), shift[3] + 1, shift[4] + 60_000 * busy,
                       shift[5] + (fare if fare is not None and abs(fare) < float("inf") else 0)]
    return sorted(map(tuple, out), key=str)


def test_driver_shifts_across_periods(spark):
    """Made-up rides in minutes: some last for days, one driver has most of them, some have no driver or no end."""
    rng = random.Random(6)
    rides = [(i, rng.choice([1, 1, 1, 2, 3, None]), s := rng.randrange(60_000), s + rng.choice([-5, 0, 7, 30, 90, 360, 4_000 * (i % 40 == 0)]))
             for i in range(600)]
    rides += [(600, 4, 0, 1_000), (601, 4, 10, 20), (602, 4, 1_239, 1_240), (603, 4, 1_480, 1_481), (604, 4, 1_720, 1_721),
              (605, 5, 5, None), (606, 5, None, 9)]
    fares = {i: rng.choice([1.5, -2.0, None, float("nan"), float("inf"), 8.25]) for i in range(0, 607, 2)}
    at = lambda c: F.timestamp_seconds(F.col(c) * 60).alias(c)
    got = driver_shifts(
        spark.createDataFrame(rides, "ride_id long, driver_id long, start_time long, end_time long")
        .select("ride_id", "driver_id", at("start_time"), at("end_time")),
        spark.createDataFrame(list(fares.items()), "ride_id long, total_fare float"))
    got = got.select("driver_id", (F.unix_seconds("shift_start") / 60).cast("long"), (F.unix_seconds("shift_end") / 60).cast("long"),
                     "rides", "busy_ms", "takings")
    assert sorted(map(tuple, got.collect()), key=str) == expected_shifts(rides, fares)


def test_driver_shifts_join_fares_once(spark):
    plan = taxi.driver_shifts(spark, data("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join [ride_id") == 1
    assert plan.count("Exchange hashpartitioning") <= 12


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_pickup_hotspots(spark, sf):
    pickups = Counter()
    for r in first_starts(inputs.rides(spark, data(sf)), ("start_lon", "start_lat")).collect():
        if r.start_lon is not None and r.start_lat is not None and -74.05 <= r.start_lon <= -73.7 and 40.5 <= r.start_lat <= 41.0:
            pickups[min(int((r.start_lon + 74.05) / 0.0014), 249), min(int((41.0 - r.start_lat) / 0.00125), 399)] += 1
    mean = sum(pickups.values()) / len(pickups)
    busy, expected = {c for c, n in pickups.items() if n > mean}, defaultdict(list)
    while busy:
        area, todo = [], [busy.pop()]
        while todo:
            x, y = todo.pop()
            area.append((x, y))
            near = {(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & busy
            busy -= near
            todo += near
        ids = {x + 250 * y: pickups[x, y] for x, y in area}
        expected[min(ids)] = (len(ids), sum(ids.values()), min(ids, key=lambda c: (-ids[c], c)))
    got = {r.hotspot_id: tuple(r)[1:] for r in taxi.pickup_hotspots(spark, data(sf)).collect()}
    assert got == dict(expected)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 50), (61, 60)]
    got = graph.components(spark.createDataFrame(links, "a int, b int"), "a", "b").collect()
    assert {r.node: r.root for r in got} == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 60, 61: 60}


def test_size_estimates_do_not_grow_with_the_passes(spark):
    links = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    found = graph.components(links, "a", "b")
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2 ** 40
    assert found.where("root = 0").count() == 201
