"""The cart stream with clears, by the laws that hold whenever returns arrive."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from eventide.plans import cart
from eventide.streaming import carts
from tests.conftest import data


def check_laws(commands, changes):
    order = lambda r: (r.timestamp, r.partition, r.topic, r.offset)
    place = lambda r: (r.topic, r.partition, r.offset)
    commands = sorted(commands, key=order)
    at = {place(c): i for i, c in enumerate(commands)}
    by_item = defaultdict(list)
    for r in changes:
        by_item[r.item_id].append(r)
    for item, rows in by_item.items():
        rows.sort(key=lambda r: r.step)
        assert [r.step for r in rows] == list(range(1, len(rows) + 1))
        assert [r.run for r in rows] == sorted(r.run for r in rows)
        asked = [place(c) for c in commands if c.item_id == item]
        assert [place(r) for r in rows if r.status != "RETURN"] == asked
        stock, seen = 0, -1
        for r in rows:
            if r.status in ("INSTOCK", "OUTOFSTOCK"):
                assert (r.status == "INSTOCK") == (stock >= r.quantity)
            stock += {"INSTOCK": -r.quantity, "OUTOFSTOCK": 0}.get(r.status, r.quantity)
            assert r.stock_after == stock
            if r.status == "RETURN":  # after all commands on the item before the clear
                assert not any(seen < at[p] < at[place(r)] for p in asked)
            else:
                seen = at[place(r)]
    granted = {(*place(r), r.item_id) for r in changes if r.status == "INSTOCK"}
    baskets, due = defaultdict(dict), Counter()
    for c in commands:
        if c.kind == "add" and (*place(c), c.item_id) in granted:
            baskets[c.user_id][c.item_id] = c.quantity
        elif c.kind in ("checkout", "clear"):
            basket = baskets.pop(c.user_id, {})
            if c.kind == "clear":
                due.update((*place(c), item, q) for item, q in basket.items())
    assert due == Counter((*place(r), r.item_id, r.quantity) for r in changes if r.status == "RETURN")
    return due


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_laws_hold_across_a_restart(spark, name):
    changes = carts.cart_stream_with_clears(spark, data(name), chunks=3).collect()
    assert check_laws(cart.cart_command_ingest(spark, data(name)).collect(), changes)
    assert {r.run for r in changes} == {1, 2}
