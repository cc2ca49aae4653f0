"""Stock decisions that spread a hot item over tasks, and the opening stock needed."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from eventide.operators import commerce
from eventide.plans import cart
from tests.conftest import data
from tests.helpers import spark_rows

COMMAND = "topic string, partition int, offset long, timestamp timestamp, kind string, user_id string, item_id string, quantity int"


def made_up_commands(spark, n, restocked):
    """Two items over two days, one with most commands."""
    rng, start, rows = random.Random(restocked), dt.datetime(2024, 3, 4), []
    for i in range(n):
        add = rng.random() < 0.7
        at = start + dt.timedelta(seconds=rng.randrange(2 * 86400) // 900 * 900)
        rows.append(("add-to-cart" if add else "restock-item", i % 3, i, at, "add" if add else "restock",
                     "u" if add else None, "hot" if rng.random() < 0.9 else "cold", rng.randint(0, 9 if add else restocked)))
    return spark.createDataFrame(rows, COMMAND)


@pytest.mark.parametrize("restocked", [5, 25, 60])
def test_blocks_give_the_same_ledger(spark, monkeypatch, restocked):
    commands = made_up_commands(spark, 3000, restocked)
    whole = spark_rows(commerce.inventory_ledger(commands))
    monkeypatch.setattr(commerce, "HOT_ROWS", 1000)
    assert spark_rows(commerce.inventory_ledger(commands)) == whole


def test_most_of_a_hot_item_is_not_folded(spark, monkeypatch):
    folded = []
    by_item = commerce._by_item
    monkeypatch.setattr(commerce, "_by_item", lambda rows, n=None: folded.append(rows.count()) or by_item(rows, n))
    commands = made_up_commands(spark, 3000, 60)
    commerce.ledger_in_blocks(commerce._stock_rows(commands)).count()
    assert folded[0] < 600


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_opening_stock_is_just_enough(spark, name):
    history = defaultdict(list)
    for r in sorted(cart.cart_command_ingest(spark, data(name)).filter("kind IN ('add', 'restock')").collect(),
                    key=lambda r: (r.timestamp, r.partition, r.topic, r.offset)):
        history[r.item_id].append(r)

    def refused(rows, stock):
        for r in rows:
            if r.kind == "restock":
                stock += r.quantity
            elif r.quantity > stock:
                return r.timestamp
            else:
                stock -= r.quantity
        return None

    needed = {r.item_id: r for r in cart.stock_needed(spark, data(name)).collect()}
    assert set(needed) == {item for item, rows in history.items() if any(r.kind == "add" for r in rows)}
    for item, r in needed.items():
        assert refused(history[item], r.opening_stock) is None
        assert r.lowest_at == (refused(history[item], r.opening_stock - 1) if r.opening_stock else None)
