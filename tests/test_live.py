"""Jobs that run side by side on topics, and joined streams with bounded state."""

import datetime as dt

import pandas as pd

from eventide.plans import taxi
from eventide.streaming import jobs, live
from tests.conftest import data
from tests.helpers import duck

FOLDER = data("sf0.001")


def test_joined_streams_follow_the_bound(spark):
    streamed, waiting = jobs.run_rides_with_fares(spark, FOLDER, chunks=6)
    got = streamed.toPandas()
    assert not got.duplicated(["ride_seq", "fare_seq"]).any()
    con, hour, gap = duck(FOLDER), pd.Timedelta(hours=1), pd.Timedelta(minutes=10)
    sides = []
    for table in ("(SELECT * FROM ride_events WHERE is_start)", "ride_fares"):
        side = con.execute(f"SELECT DISTINCT ON (seq) ride_id, seq, start_time FROM {table} ORDER BY seq").df()
        side["late"] = side.start_time <= side.start_time.cummax().shift(1) - hour
        sides.append(side)
    pairs = sides[0].merge(sides[1], on="ride_id", suffixes=("_r", "_f"))
    pairs = pairs[(pairs.start_time_r - pairs.start_time_f).abs() <= gap]
    every = set(zip(pairs.seq_r, pairs.seq_f))
    timely = pairs[~pairs.late_r & ~pairs.late_f]
    found = set(zip(got.ride_seq, got.fare_seq))
    assert set(zip(timely.seq_r, timely.seq_f)) <= found <= every
    assert found <= {(r.ride_seq, r.fare_seq) for r in taxi.rides_with_fares(spark, FOLDER).collect()}
    # A week of rides passes; only those of the last hours may wait.
    assert waiting[-1] < 0.2 * (len(sides[0]) + len(sides[1]))


def test_near_rides_and_fares_pair_with_one_state(spark, tmp_path):
    """Made-up rides and fares, one with a tip that is no number and one copied."""
    at = lambda h, m: dt.datetime(2024, 3, 4, h, m)
    rides = [(1, True, at(8, 0), 5, 1), (1, False, at(8, 0), 5, 2), (1, True, at(8, 20), 5, 6), (2, True, at(15, 0), 6, 20), (3, True, at(15, 0), 6, 21)]
    fares = [(1, at(8, 10), 1.5, 9.0, 3), (1, at(8, 10), 1.5, 9.0, 3), (1, at(8, 31), 1.0, 9.0, 4), (2, at(15, 5), float("nan"), 7.0, 22), (3, at(15, 11), 1.0, 7.0, 23)]
    spark.createDataFrame(rides, "ride_id long, is_start boolean, start_time timestamp, driver_id long, seq long").write.parquet(str(tmp_path / "ride_events.parquet"))
    spark.createDataFrame(fares, "ride_id long, start_time timestamp, tip float, total_fare float, seq long").write.parquet(str(tmp_path / "ride_fares.parquet"))
    pairs = jobs.run_rides_with_fares(spark, str(tmp_path), chunks=2)[0].collect()
    assert sorted((r.ride_id, r.ride_seq, r.fare_seq, r.driver_id, r.start_time, str(r.tip), r.total_fare) for r in pairs) == [
        (1, 1, 3, 5, at(8, 0), "1.5", 9.0), (1, 6, 3, 5, at(8, 20), "1.5", 9.0), (2, 20, 22, 6, at(15, 0), "nan", 7.0)]
    live = [spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)
            for path in (str(tmp_path / "ride_events.parquet"), str(tmp_path / "ride_fares.parquet"))]
    query = jobs.rides_with_fares_stream(*live).writeStream.format("memory").queryName("near_pairs").start()
    jobs.use_up([query])
    assert len(query.lastProgress["stateOperators"]) == 1


def test_state_has_no_more_partitions_than_tasks_run_at_once(spark, monkeypatch):
    seen, use_up = [], jobs.use_up

    def watch(queries, stats=None):
        used = use_up(queries, stats)
        seen.extend(op["numShufflePartitions"] for q in queries for p in q.recentProgress for op in p["stateOperators"])
        return used

    monkeypatch.setattr(jobs, "use_up", watch)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        jobs.run_click_counts(spark, FOLDER, chunks=2)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert set(seen) == {8}
