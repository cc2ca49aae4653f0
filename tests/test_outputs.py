"""What the jobs write and set aside, worked out by hand for small made-up tables."""

import datetime as dt

import pytest

from eventide.plans import fraud, relay, taxi
from eventide.schemas import RIDE_EVENT, RIDE_FARE

UTC = dt.timezone.utc
NAN, INF = float("nan"), float("inf")


def at(hour, minute=0, second=0, micro=0):
    return dt.datetime(2024, 3, 4, hour, minute, second, micro, tzinfo=UTC)


@pytest.fixture
def stored(spark, tmp_path):
    """Stores rows as a table and returns the folder."""
    def store(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return store


def lines(df):
    return [r.line for r in df.orderBy("seq").collect()]


def test_rides_as_text_and_quarantine(spark, stored):
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    rows = [(5, True, at(7, 1, 9), epoch, -73.5, 40.25, -73.0, 40.0, 2, 8, 9, 1),
            (5, False, at(7, 1, 9), at(8, 0, 0, 356000), -73.91608, 40.25, NAN, 40.0, 0, 8, 9, 2),
            (6, True, at(9), None, 0.0, 0.0, 1.5, 2.0, 1, 8, 9, 3), (6, True, at(9), None, 0.0, 0.0, 1.5, 2.0, 1, 8, 9, 3),
            (6, False, at(9), epoch, 0.0, 0.0, 1.5, 2.0, 1, 8, 9, 4), (7, True, at(9), None, INF, 0.0, 1.5, 2.0, 1, 8, 9, 5)]
    folder = stored("ride_events", rows, RIDE_EVENT)
    assert lines(taxi.ride_text_export(spark, folder))[:4] == [
        "5,START,2024-03-04T07:01:09Z,1970-01-01T00:00:00Z,-73.5,40.25,-73.0,40.0,2,8,9",
        "5,END,2024-03-04T07:01:09Z,2024-03-04T08:00:00.356Z,-73.91608,40.25,NaN,40.0,0,8,9",
        *["6,START,2024-03-04T09:00:00Z,null,0.0,0.0,1.5,2.0,1,8,9"] * 2]
    assert sorted((r.seq, r.end_time) for r in taxi.ride_event_ingest(spark, folder).collect()) == [(1, None), (3, None)]
    assert sorted(r.seq for r in taxi.ride_event_quarantine(spark, folder).collect()) == [2, 4, 5]


def test_fares_as_text_and_quarantine(spark, stored):
    rows = [(5, 8, 9, at(7), " CASH", 4.22, 0.0, 10.5, 1), (5, 8, 9, at(7), "card", 0.0, 0.0, 0.0, 2), (5, 8, 9, at(7), "", 1.0, 0.0, 1.0, 3),
            (6, 8, 9, at(7), None, -0.5, 0.0, 1.0, 4), (6, 8, 9, at(7), "CARD", 1.0, NAN, 1.0, 5), (6, 8, 9, at(7), "CARD", 1.0, 0.0, INF, 6),
            (5, 8, 9, at(7), "card", 0.0, 0.0, 0.0, 2)]
    folder = stored("ride_fares", rows, RIDE_FARE)
    written = lines(taxi.fare_text_export(spark, folder))
    assert written[0] == "5,8,9,2024-03-04T07:00:00Z, CASH,4.22,0.0,10.5" and len(written) == 7
    assert written[3] == "5,8,9,2024-03-04T07:00:00Z,,1.0,0.0,1.0" and written[4] == "6,8,9,2024-03-04T07:00:00Z,null,-0.5,0.0,1.0"
    assert sorted((r.seq, r.payment_type) for r in taxi.fare_ingest(spark, folder).collect()) == [(1, "CASH"), (2, "CARD"), (3, None)]
    assert sorted(r.seq for r in taxi.fare_quarantine(spark, folder).collect()) == [4, 5, 6]


def test_alerts_follow_the_order_of_arrival(spark, stored):
    rows = [(1, 0.5, at(1), at(2, 0, 0), 1), (1, 600.0, at(1), at(2, 0, 59), 9), (1, 3.0, at(1), at(2, 1, 30), 5),  # 9 arrives before 5
            (2, 0.5, at(1), at(2), 2), (2, 600.0, at(1), at(2, 1, 0), 3), (3, 0.5, at(1), at(2), 6), (3, NAN, at(1), at(2, 0, 1), 7)]
    folder = stored("card_arrivals", rows + rows[:1], "account_id long, amount double, ts timestamp, arrived_at timestamp, seq long")
    assert [(r.small_seq, r.large_seq) for r in fraud.fraud_alerts_by_arrival(spark, folder).collect()] == [(1, 9)]


def test_alert_lines_name_the_account(spark, stored):
    rows = [(77, 0.99, at(1), 1), (77, 500.01, at(1, 0, 59), 2), (78, 0.99, at(1), 3), (78, 500.01, at(1, 1), 4)]
    folder = stored("card_payments", rows, "account_id long, amount double, ts timestamp, seq long")
    assert [r.line for r in fraud.fraud_alert_lines(spark, folder).collect()] == ["Alert{id=77}"]


def test_relay_sets_other_types_aside(spark, stored):
    rows = [(1, "input", "u", "hello"), (2, "ping", "u", "x"), (3, None, None, None), (4, "input", None, None)]
    folder = stored("relay_feed", rows, "seq long, msg_type string, user_id string, message string")
    assert sorted(r.seq for r in relay.message_relay_rejects(spark, folder).collect()) == [2, 3]
    assert sorted(r.seq for r in relay.message_relay_job(spark, folder).collect()) == [1, 4]
