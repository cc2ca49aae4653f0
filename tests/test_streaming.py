"""Streaming runs with a stop and a restart from the checkpoint, checked
against the batch jobs and the bounds a watermark allows."""

import os
import datetime as dt
import pandas as pd
from eventide.plans import cart, taxi
from eventide.streaming import jobs
from tests.conftest import data
from tests.helpers import duck, spark_rows

FOLDER = data("sf0.001")


def test_rides_and_fares_resume_exactly(spark):
    streamed = jobs.run_rides_and_fares(spark, FOLDER, chunks=3)
    assert spark_rows(streamed) == spark_rows(taxi.rides_and_fares_job(spark, FOLDER))


def test_shopping_cart_resumes_exactly(spark):
    streamed = jobs.run_shopping_cart(spark, FOLDER, chunks=3)
    assert spark_rows(streamed) == spark_rows(cart.shopping_cart_job(spark, FOLDER))


def _late_ride_events(folder):
    rides = duck(folder).execute(
        "SELECT DISTINCT ON (seq) * FROM ride_events ORDER BY seq").df()
    t = rides["start_time"].where(rides["is_start"], rides["end_time"])
    wm = t.cummax().shift(1) - pd.Timedelta(seconds=60)
    rides["late"] = (t <= wm).fillna(False)
    return rides


def test_long_rides_stream_bounds(spark):
    streamed, stats = jobs.run_long_rides(spark, FOLDER, chunks=4)
    got = set(r.ride_id for r in streamed.collect())
    batch = set(r.ride_id for r in taxi.long_rides_job(spark, FOLDER).collect())
    ev = _late_ride_events(FOLDER)
    starts = ev[ev.is_start].sort_values("seq").groupby("ride_id").first()
    must = {r for r in batch if not starts.loc[r, "late"]}
    assert must <= got
    for r in got - batch:
        s = starts.loc[r]
        assert not s["late"]
        ends = ev[(ev.ride_id == r) & ~ev.is_start]
        timely = ends[ends.end_time <= s.start_time + pd.Timedelta(hours=2)]
        assert timely["late"].all()


def test_hourly_tips_stream_bounds(spark):
    streamed, stats = jobs.run_hourly_tips(spark, FOLDER, chunks=4)
    fares = duck(FOLDER).execute("SELECT DISTINCT ON (seq) * FROM ride_fares ORDER BY seq").df()
    hour = fares["start_time"].dt.floor("h")
    wm = fares["start_time"].cummax().shift(1)
    fares["late"] = ((hour + pd.Timedelta(hours=1)) <= wm).fillna(False)
    fares["hour_end"] = (hour + pd.Timedelta(hours=1)).dt.tz_localize(None)
    fares["tip_d"] = fares["tip"].astype("float64")
    high = fares.groupby(["hour_end", "driver_id"])["tip_d"].sum()
    low = fares[~fares["late"]].groupby(["hour_end", "driver_id"])["tip_d"].sum()
    got = streamed.toPandas()
    assert not got.duplicated(["window_end"]).any()
    for r in got.itertuples():
        key = (r.window_end, r.driver_id)
        assert low.get(key, 0.0) - 1e-6 <= r.tip_sum <= high[key] + 1e-6
        others = low[low.index.get_level_values(0) == r.window_end]
        assert (others <= r.tip_sum + 1e-6).all()
    all_late = fares.groupby("hour_end")["late"].all()
    assert set(all_late[~all_late].index) <= set(got["window_end"])


def test_fraud_stream_equals_batch(spark):
    from eventide.plans import fraud
    streamed = jobs.run_fraud_alerts(spark, FOLDER, chunks=3)
    assert spark_rows(streamed) == spark_rows(fraud.fraud_detection_job(spark, FOLDER))


def _topic(path, spark, rows, name):
    """Made-up messages of two topic partitions, stored as a table."""
    (spark.createDataFrame(rows, "key binary, value string, topic string, partition int, offset long, timestamp timestamp")
     .write.parquet(os.path.join(path, f"{name}.parquet")))


def test_partitions_out_of_step_lose_no_clicks(spark, tmp_path):
    base = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = []
    for p in (0, 1):  # partition 1 runs five hours ahead
        for i in range(40):
            at = base + dt.timedelta(hours=5 * p + 1, seconds=20 * i)
            rows.append((None, f'{{"timestamp":"{at:%d-%m-%Y %I:%M:%S}:000","page":"/p"}}', "input", p, i, at))
    _topic(str(tmp_path), spark, rows, "click_feed")
    assert sum(r["count"] for r in jobs.resumable_click_counts(spark, str(tmp_path)).collect()) == 80


def test_fares_of_an_open_hour_count(spark, tmp_path):
    at = lambda h, m: dt.datetime(2024, 3, 4, h, m)
    fares = [(i, 5, at(8, 50 - i), 1.0) for i in range(40)] + [(39, 5, at(8, 11), 1.0), (90, 6, at(12, 0), 3.0)]
    source = str(tmp_path / "fares")
    for part, some in enumerate((fares[:20], fares[20:41], fares[41:])):
        spark.createDataFrame(some, "seq long, driver_id long, start_time timestamp, tip float").coalesce(1).write.parquet(f"{source}/{part}")
    stream = spark.readStream.schema("seq long, driver_id long, start_time timestamp, tip float").option("maxFilesPerTrigger", 1).parquet(f"{source}/*")
    query = (jobs.hourly_tips_stream(stream).writeStream.format("memory").queryName("open_hour").outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert [(r.driver_id, r.tip_sum) for r in spark.table("open_hour").collect()][:1] == [(5, 40.0)]


def test_an_early_end_resolves_a_much_later_start(spark, tmp_path):
    """Made-up rides: 1 ends four hours before it starts, 2 never ends, the others pass the time."""
    at = lambda h: dt.datetime(2024, 3, 4, h)
    passing = [(10 + h, start, at(h), None if start else at(h), 5, 6, 2 * h + (not start)) for h in (9, 10, 11, 20) for start in (True, False)]
    rows = [(1, False, at(12), at(8), 5, 6, 0), (1, True, at(12), None, 5, 6, 30), (2, True, at(12), None, 5, 6, 31), *passing]
    schema = "ride_id long, is_start boolean, start_time timestamp, end_time timestamp, driver_id long, taxi_id long, seq long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "ride_events.parquet"))
    assert [r.ride_id for r in jobs.run_long_rides(spark, str(tmp_path), chunks=8)[0].collect()] == [2]
