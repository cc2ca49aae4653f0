"""Cart jobs against a one-command-at-a-time simulation in plain Python."""

import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from eventide.operators import commerce
from eventide.plans import cart
from tests.conftest import data

TOPICS = {"add-to-cart": "add", "restock-item": "restock", "checkout-item": "checkout", "clear-cart": "clear"}


def _quantity(text):
    if text is None or not re.fullmatch(r"[0-9]+", text):
        return None
    q = int(text)
    return q if q <= 2147483647 else None


def parse(rows):
    """Accepted commands in command order, by the ingest rules."""
    out = []
    for topic, part, off, ts, value in rows:
        kind = TOPICS.get(topic)
        if kind is None or value is None:
            continue
        f = value.split(",")
        if kind == "add":
            if len(f) < 3 or not f[0] or not f[1] or _quantity(f[2]) is None:
                continue
            out.append((ts, part, topic, off, kind, f[0], f[1], _quantity(f[2])))
        elif kind == "restock":
            if len(f) < 2 or not f[0] or _quantity(f[1]) is None:
                continue
            out.append((ts, part, topic, off, kind, None, f[0], _quantity(f[1])))
        else:
            if not value:
                continue
            out.append((ts, part, topic, off, kind, value, None, None))
    out.sort(key=lambda r: (r[0], r[1], r[2], r[3]))
    return out


def simulate(commands, clears_active):
    stock = defaultdict(int)
    baskets = defaultdict(dict)
    ledger, receipts, returns = [], [], []
    for ts, part, topic, off, kind, user, item, q in commands:
        if kind == "restock":
            stock[item] += q
        elif kind == "add":
            if stock[item] >= q:
                stock[item] -= q
                baskets[user][item] = q
                status = "INSTOCK"
            else:
                status = "OUTOFSTOCK"
            ledger.append((part, off, user, item, q, status, stock[item]))
        elif kind == "checkout":
            b = baskets.pop(user, {})
            receipts.append((part, off, user, "\n".join(f"{i}: {n}" for i, n in sorted(b.items()))))
        elif kind == "clear" and clears_active:
            b = baskets.pop(user, {})
            for i, n in b.items():
                stock[i] += n
                returns.append((part, off, user, i, n))
    open_lines = sorted((u, i, n) for u, b in baskets.items() for i, n in b.items())
    return ledger, receipts, returns, open_lines


def load_feed(folder):
    con = duckdb.connect()
    return con.execute(f"""SELECT topic, "partition", "offset", "timestamp", value
                           FROM read_parquet('{folder}/cart_feed.parquet')""").fetchall()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_cart_jobs_match_simulation(spark, sf):
    folder = data(sf)
    commands = parse(load_feed(folder))
    ledger, receipts, _, open_lines = simulate(commands, clears_active=False)
    assert rows(cart.inventory_ledger(spark, folder)) == sorted(ledger)
    assert rows(cart.shopping_cart_job(spark, folder)) == sorted(receipts)
    assert rows(cart.cart_baskets(spark, folder)) == open_lines
    stock = rows(cart.inventory_stock(spark, folder))
    assert all(r[-1] >= 0 for r in stock)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_clears_reach_the_sequential_outcome(spark, sf):
    folder = data(sf)
    commands = parse(load_feed(folder))
    ledger, receipts, returns, _ = simulate(commands, clears_active=True)
    assert rows(cart.cart_clear_returns(spark, folder)) == sorted(returns)
    assert rows(cart.inventory_ledger_with_clears(spark, folder)) == sorted(ledger)
    assert rows(cart.cart_receipts_with_clears(spark, folder)) == sorted(receipts)


def test_walkthrough_steps(spark):
    # Made-up commands: restocks, adds, checkouts and a clear on one item.
    cmds = [
        ("restock-item", 1, "socks,100"), ("add-to-cart", 2, "kim,socks,10"), ("checkout-item", 3, "kim"),
        ("add-to-cart", 4, "kim,socks,95"), ("checkout-item", 5, "kim"), ("add-to-cart", 6, "kim,socks,10"),
        ("add-to-cart", 7, "kim,socks,5"), ("clear-cart", 8, "kim"), ("add-to-cart", 9, "lee,socks,80"),
    ]
    feed = spark.createDataFrame(
        [(None, v, t, 0, s, f"2024-03-04 00:00:{s:02d}") for t, s, v in cmds],
        "key binary, value string, topic string, partition int, offset long, timestamp string",
    ).withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    from eventide.sources.ingest import parse_cart_commands
    commands = parse_cart_commands(feed).valid
    ledger = {r.offset: (r.status, r.stock_after) for r in commerce.inventory_ledger(commands).collect()}
    assert ledger[2] == ("INSTOCK", 90)
    assert ledger[4] == ("OUTOFSTOCK", 90)
    assert ledger[7] == ("INSTOCK", 75)
    assert ledger[9] == ("OUTOFSTOCK", 75)
    got = {r.offset: r.details for r in commerce.receipts(commands, commerce.inventory_ledger(commands)).collect()}
    assert got == {3: "socks: 10", 5: ""}
    settled, returns = commerce.settle_clears(commands)
    assert [(r.offset, r.item_id, r.quantity) for r in returns.collect()] == [(8, "socks", 5)]
    settled = {r.offset: (r.status, r.stock_after) for r in settled.collect()}
    assert settled[9] == ("INSTOCK", 0)


def test_stock_passed_on_by_many_clears(spark):
    # Made-up commands: one unit goes from shopper to shopper, each of whom clears the basket.
    feed = [("restock-item", "lamp,1")]
    for i in range(60):
        feed += [("add-to-cart", f"u{i},lamp,1"), ("add-to-cart", f"u{i + 1},lamp,1"), ("clear-cart", f"u{i}")]
    rows_in = [(None, v, t, 0, i, i) for i, (t, v) in enumerate(feed)]
    frame = spark.createDataFrame(rows_in, "key binary, value string, topic string, partition int, offset long, s long")
    frame = frame.select("key", "value", "topic", "partition", "offset", F.timestamp_seconds("s").alias("timestamp"))
    from eventide.sources.ingest import parse_cart_commands
    ledger, returns = commerce.settle_clears(parse_cart_commands(frame).valid)
    expected, _, given_back, _ = simulate(parse([(t, 0, i, i, v) for i, (t, v) in enumerate(feed)]), clears_active=True)
    assert rows(ledger.select(*cart.LEDGER_COLS)) == sorted(expected)
    assert rows(returns.select("partition", "offset", "user_id", "item_id", "quantity")) == sorted(given_back)
    assert len(given_back) == 60


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_items_bought_together(spark, sf):
    folder = data(sf)
    _, receipts, _, _ = simulate(parse(load_feed(folder)), clears_active=False)
    baskets = [[line.rsplit(": ", 1)[0] for line in r[3].split("\n") if line and not line.endswith(": 0")] for r in receipts]
    baskets = [b for b in baskets if b]
    alone, pairs = defaultdict(int), defaultdict(int)
    for b in baskets:
        for one in b:
            alone[one] += 1
            for other in b:
                if one < other:
                    pairs[one, other] += 1
    got = {(r.item_a, r.item_b): r for r in cart.items_bought_together(spark, folder).collect()}
    assert {k: r.together for k, r in got.items()} == dict(pairs)
    for (a, b), r in got.items():
        assert (r.with_a, r.with_b) == (alone[a], alone[b])
        assert r.lift == pytest.approx(r.together * len(baskets) / (alone[a] * alone[b]))
