"""Hand-worked cases of the taxi, spend, click, fraud, greeter and cart jobs,
on small inputs built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.functions.timefmt import parse_click_time
from eventide.operators import joins, sequences, spatial, windows
from eventide.schemas import CARD_PAYMENT, RIDE_EVENT, RIDE_FARE
from eventide.sources import ingest

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)
P = (-73.8743, 40.8119)  # in the city box
N = (12.5, 51.25)  # far away


def t(h, m=0, day=dt.date(2020, 1, 1)):
    return dt.datetime(day.year, day.month, day.day, h, m, tzinfo=UTC)


def ride(spark_rows, spark):
    return spark.createDataFrame(spark_rows, RIDE_EVENT)


def start_row(ride_id, seq, start=P, end=P, st=None, driver=0):
    return (ride_id, True, st or EPOCH, EPOCH, start[0], start[1], end[0], end[1], 1, 0, driver, seq)


def end_row(ride_id, seq, st, et, driver=0):
    return (ride_id, False, st, et, P[0], P[1], P[0], P[1], 1, 0, driver, seq)


def test_ride_cleansing_cases(spark):
    rows = [start_row(1, 1, P, P), start_row(1, 2, P, N), start_row(1, 3, N, P), start_row(1, 4, N, N)]
    kept = spatial.cleanse_rides(spark.createDataFrame(rows, RIDE_EVENT)).select("seq").collect()
    assert [r.seq for r in kept] == [1]


def test_box_bounds_widen_floats(spark):
    rows = [start_row(1, 1, (-74.05, 40.7), P), start_row(1, 2, (-73.7, 40.7), P),
            start_row(1, 3, (float("nan"), 40.7), P), start_row(1, 4, (-73.8, 41.0), P)]
    kept = spatial.cleanse_rides(spark.createDataFrame(rows, RIDE_EVENT)).select("seq").collect()
    assert sorted(r.seq for r in kept) == [4]


def _fare(ride_id, seq, driver=0, tip=0.0, st=EPOCH):
    return (ride_id, 0, driver, st, "", tip, 0.0, 0.0, seq)


def test_rides_and_fares_pairs(spark):
    rides = spark.createDataFrame([start_row(1, 1, driver=1), start_row(2, 2, driver=2)], RIDE_EVENT)
    fares = spark.createDataFrame([_fare(1, 3, 1), _fare(2, 4, 2)], RIDE_FARE)
    pairs = joins.rides_with_fares(rides, fares).select("ride_id", "ride_seq", "fare_seq").collect()
    assert sorted(tuple(r) for r in pairs) == [(1, 1, 3), (2, 2, 4)]
    once = joins.pair_once(rides, fares).select("ride_id", "ride_seq", "fare_seq").collect()
    assert sorted(tuple(r) for r in once) == [(1, 1, 3), (2, 2, 4)]


@pytest.mark.parametrize("order,expected", [
    ("R1 F1 R2 F2", [("R1", "F1"), ("R2", "F2")]),
    ("R1 R2 F1 F2 R3", [("R2", "F1"), ("R3", "F2")]),
    ("R1 F1 F2", [("R1", "F1")]),
    ("R1 F1 R2 R3 F2", [("R1", "F1"), ("R3", "F2")]),
])
def test_pair_once_with_repeated_keys(spark, order, expected):
    names = order.split()
    seq = {name: i + 1 for i, name in enumerate(names)}
    rides = spark.createDataFrame([start_row(7, seq[n]) for n in names if n[0] == "R"], RIDE_EVENT)
    fares = spark.createDataFrame([_fare(7, seq[n]) for n in names if n[0] == "F"], RIDE_FARE)
    by_seq = {v: k for k, v in seq.items()}
    got = sorted((by_seq[r.ride_seq], by_seq[r.fare_seq]) for r in joins.pair_once(rides, fares).collect())
    assert got == sorted(expected)
    waiting = joins.unmatched(rides, fares).collect()
    paired = {n for p in expected for n in p}
    assert len(waiting) <= 1
    for r in waiting:
        assert by_seq[r.seq] not in paired




def test_long_rides_alert_after_their_deadline(spark):
    began = t(7, 15)  # so the deadline is 09:15
    ends = {10: [], 11: [t(9, 15)], 12: [t(9, 16)], 13: [t(3)], 14: [t(11), t(8)], 15: [t(23)]}
    rows = [end_row(ride_id, 2 * i, began, end) for i, (ride_id, end) in enumerate((k, e) for k in ends for e in ends[k])]
    rows += [start_row(ride_id, 101 - 2 * ride_id, st=began) for ride_id in ends if ride_id != 15]
    rows.append(start_row(10, 300, st=t(6)))  # a START sent again with another time
    alerts = joins.long_ride_alerts(spark.createDataFrame(rows, RIDE_EVENT)).collect()
    assert {(r.ride_id, r.seq, r.deadline) for r in alerts} == {(10, 81, dt.datetime(2020, 1, 1, 9, 15)), (12, 77, dt.datetime(2020, 1, 1, 9, 15))}


@pytest.mark.parametrize("fares,expected", [
    ([(4, t(8, 59), 2.5)], [(t(9), 4, 2.5)]),
    ([(4, t(8), 3.0), (6, t(8, 30), 2.0), (6, t(8, 31), 2.0)], [(t(9), 6, 4.0)]),
    ([(5, t(8), 7.0), (3, t(8, 10), 7.0), (5, t(10), 0.0)], [(t(9), 3, 7.0), (t(11), 5, 0.0)]),
])
def test_hourly_tips_cases(spark, fares, expected):
    df = spark.createDataFrame([_fare(0, i, d, tip, st) for i, (d, st, tip) in enumerate(fares)], RIDE_FARE)
    got = windows.top_driver(windows.hourly_driver_tips(df)).collect()
    want = [(w.replace(tzinfo=None), d, s) for w, d, s in expected]
    assert sorted((r.window_end, r.driver_id, r.tip_sum) for r in got) == want


def test_spend_report_totals(spark):
    # Made-up payments; account 8 pays in two hours.
    rows = [(7, 40, t(0, 5)), (7, 2, t(0, 59)), (8, 10, t(0, 0)), (8, 300, t(1, 0)), (9, -5, t(0, 30))]
    df = spark.createDataFrame(rows, "account_id long, amount long, transaction_time timestamp")
    got = sorted((r.account_id, r.log_ts.hour, r.amount) for r in windows.spend_report(df).collect())
    assert got == [(7, 0, 42), (8, 0, 10), (8, 1, 300), (9, 0, -5)]
    totals = windows.account_totals(windows.spend_report(df), F.lit("2020-01-02 00:00:00").cast("timestamp"))
    assert sorted((r.metric, r.value) for r in totals.collect())[0] == ("7", 42)


@pytest.mark.parametrize("payments,alerts", [
    ([(0.50, 0), (600, 1)], 1),
    ([(0.50, 0), (20, 1), (600, 2)], 0),
    ([(0.50, 0), (600, 1), (700, 2)], 1),
    ([(1.00, 0), (600, 1)], 0),
    ([(0.50, 0), (500.00, 1)], 0),
    ([(0.50, 0), (600, 61)], 0),
    ([(0.50, 0), (0.20, 50), (600, 100)], 1),
])
def test_fraud_cases(spark, payments, alerts):
    # Made-up card payments on one account.
    rows = [(1, float(a), dt.datetime(2024, 3, 4, tzinfo=UTC) + dt.timedelta(seconds=s), i)
            for i, (a, s) in enumerate(payments)]
    got = sequences.fraud_alerts(spark.createDataFrame(rows, CARD_PAYMENT)).collect()
    assert len(got) == alerts


def test_fraud_needs_same_account(spark):
    base = dt.datetime(2024, 3, 4, tzinfo=UTC)
    rows = [(1, 0.5, base, 1), (2, 600.0, base + dt.timedelta(seconds=1), 2)]
    assert sequences.fraud_alerts(spark.createDataFrame(rows, CARD_PAYMENT)).count() == 0


def test_greetings_by_visit(spark):
    base = dt.datetime(2024, 3, 4, tzinfo=UTC)
    rows = [(0, i, base + dt.timedelta(seconds=i), "kim" if i != 2 else "lee") for i in range(7)]
    names = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, who string")
    got = {r.offset: r.greeting for r in sequences.visit_greetings(names).collect()}
    assert got[0] == "Hello kim ! \U0001F60E"
    assert got[1] == "Hello again kim ! \U0001F917"
    assert got[2] == "Hello lee ! \U0001F60E"
    assert got[3] == "Third time is a charm! kim! \U0001F973"
    assert got[4] == "Happy to see you once again kim ! \U0001F632"
    assert got[5] == "Hello at the 5-th time kim \U0001F64C"


def test_grid_cell_and_distance(spark):
    row = spark.range(1).select(
        *geo.grid_cell(F.lit(P[0]), F.lit(P[1])),
        geo.distance_km(F.lit(-73.9), F.lit(40.5), F.lit(-73.9), F.lit(40.75)).alias("d")).first()
    assert (row[0], row[1], row[2]) == (125, 150, 37625)
    lon, lat = spark.range(1).select(*geo.cell_centre(F.lit(125), F.lit(150))).first()
    assert lon == pytest.approx(-73.8743) and lat == pytest.approx(40.811875)
    assert row.d == pytest.approx(27.5625)


def test_click_time_parse_rules(spark):
    df = spark.createDataFrame([("01-01-1970 12:00:00:000",), ("01-01-1970 00:00:00:000",),
                                ("01-01-1970 11:59:59:999",), ("01-01-1970 11:60:00:000",),
                                ("1-01-1970 11:00:00:000",), ("01-01-1970 11:00:00:00",)], "s string")
    got = [r.t for r in df.select(parse_click_time(F.col("s")).alias("t")).collect()]
    assert got[0] == dt.datetime(1970, 1, 1, 0, 0)
    assert got[2] == dt.datetime(1970, 1, 1, 11, 59, 59, 999000)
    assert got[1] is None and got[3] is None and got[4] is None and got[5] is None


def test_spend_report_as_sql_over_named_table(spark):
    rows = [(1, 10, t(0, 5)), (1, 5, t(0, 50)), (2, 7, t(1, 1))]
    df = spark.createDataFrame(rows, "account_id long, amount long, transaction_time timestamp")
    windows.register_transactions(df, "txn_fixture", delay=None)
    got = sorted(tuple(r) for r in windows.spend_report_sql(spark, "txn_fixture").collect())
    assert got == [(1, dt.datetime(2020, 1, 1, 0), 15), (2, dt.datetime(2020, 1, 1, 1), 7)]


def test_pairing_paths_agree_when_keys_repeat(spark):
    # Made-up rides and fares on three ride ids with many repeats each.
    import random
    rng = random.Random(7)
    rows_r, rows_f = [], []
    for seq in range(1, 400):
        rid = rng.choice([1, 2, 3])
        if rng.random() < 0.5:
            rows_r.append(start_row(rid, seq, driver=seq))
        else:
            rows_f.append(_fare(rid, seq, driver=seq, tip=float(seq)))
    rides = spark.createDataFrame(rows_r, RIDE_EVENT)
    fares = spark.createDataFrame(rows_f, RIDE_FARE)
    window_path = sorted(tuple(r) for r in joins.pair_once(rides, fares).collect())
    blocked_path = sorted(tuple(r) for r in joins.pair_once(rides, fares, hot_rows=0).collect())
    assert window_path == blocked_path
    ride_slot, fare_slot, pairs = {}, {}, []
    for seq in range(1, 400):
        r = next((x for x in rows_r if x[-1] == seq), None)
        f = next((x for x in rows_f if x[-1] == seq), None)
        if r is not None:
            if r[0] in fare_slot:
                pairs.append((r[0], seq, fare_slot.pop(r[0])))
            else:
                ride_slot[r[0]] = seq
        else:
            if f[0] in ride_slot:
                pairs.append((f[0], ride_slot.pop(f[0]), seq))
            else:
                fare_slot[f[0]] = seq
    assert sorted((p[0], p[1], p[2]) for p in window_path) == sorted(pairs)
    left = sorted((r.side, r.ride_id, r.seq) for r in joins.unmatched(rides, fares, hot_rows=0).collect())
    assert left == sorted([("ride", k, v) for k, v in ride_slot.items()] + [("fare", k, v) for k, v in fare_slot.items()])


def test_float_text_is_plain_shortest_decimal(spark):
    from eventide.functions.text import float_text
    vals = [0.0, 4.22, -73.91608, 1e7, 1e-4, 123456789.0, 3.4e38, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "v float")
    got = [r.s for r in df.select(float_text(F.col("v")).alias("s")).collect()]
    assert got == ["0.0", "4.22", "-73.91608", "10000000.0", "0.0001", "123456792.0",
                   "340000000000000000000000000000000000000.0", "NaN"]


def test_cart_ingest_rules(spark):
    # Made-up cart messages covering each acceptance rule.
    msgs = [
        ("add-to-cart", "u1,i1,5"), ("add-to-cart", "u1,i1,+5"), ("add-to-cart", "u1,i1, 5"),
        ("add-to-cart", "u1,i1,5.0"), ("add-to-cart", "u1,i1,2147483647"), ("add-to-cart", "u1,i1,2147483648"),
        ("add-to-cart", "u1,i1"), ("add-to-cart", "u1,i1,3,extra"), ("add-to-cart", ",i1,3"),
        ("add-to-cart", "u1,,3"), ("add-to-cart", "u1,i1,"), ("restock-item", "i1,7"),
        ("restock-item", "i1"), ("restock-item", "i1,-7"), ("restock-item", "i1,7,x"),
        ("checkout-item", "u1,with,commas"), ("checkout-item", ""), ("clear-cart", "u2"),
        ("add-to-cart", None), ("unknown-topic", "u1"), ("add-to-cart", "u1,i1,0"),
    ]
    feed = spark.createDataFrame(
        [(None, v, t, 0, i, dt.datetime(2024, 3, 4, 0, 0, i, tzinfo=UTC)) for i, (t, v) in enumerate(msgs)],
        "key binary, value string, topic string, partition int, offset long, timestamp timestamp")
    parsed = ingest.parse_cart_commands(feed)
    got = {r.offset: (r.kind, r.user_id, r.item_id, r.quantity) for r in parsed.valid.collect()}
    assert got == {
        0: ("add", "u1", "i1", 5), 4: ("add", "u1", "i1", 2147483647), 7: ("add", "u1", "i1", 3),
        11: ("restock", None, "i1", 7), 14: ("restock", None, "i1", 7),
        15: ("checkout", "u1,with,commas", None, None), 17: ("clear", "u2", None, None),
        20: ("add", "u1", "i1", 0),
    }
    rejected = sorted(r.offset for r in parsed.rejects.collect())
    assert rejected == sorted(set(range(len(msgs))) - set(got))


def test_name_and_relay_rules(spark):
    # Made-up visitor names: case, spaces and an empty name are kept as given.
    feed = spark.createDataFrame(
        [(None, v, "names", 0, i, dt.datetime(2024, 3, 4, 0, 0, i, tzinfo=UTC))
         for i, v in enumerate(["Ada", "ada ", "", None, "Ada"])],
        "key binary, value string, topic string, partition int, offset long, timestamp timestamp")
    parsed = ingest.parse_names(feed)
    assert sorted(r.who for r in parsed.valid.collect()) == ["", "Ada", "Ada", "ada "]
    assert [r.offset for r in parsed.rejects.collect()] == [3]
    visits = {r.offset: r.visit for r in sequences.visit_greetings(parsed.valid).collect()}
    assert visits == {0: 1, 1: 1, 2: 1, 4: 2}
