"""Keyed tables: upserts are idempotent and merges do not depend on batching."""

import datetime as dt
import os
import tempfile

import pytest

from eventide.operators import joins, rides as ride_ops
from eventide.plans import inputs
from tests.conftest import data
from tests.helpers import spark_rows

FOLDER = data("sf0.001")


def test_ride_status_merge_is_order_free(spark):
    rides = inputs.rides(spark, FOLDER)
    whole = ride_ops.ride_status_table(ride_ops.ride_status_state(rides))
    a, b, c = rides.randomSplit([0.3, 0.3, 0.4], seed=11)
    states = [ride_ops.ride_status_state(x) for x in (c, a, b, a)]
    merged = ride_ops.ride_status_table(ride_ops.merge_ride_status_state(*states))
    assert spark_rows(merged) == spark_rows(whole)


def test_latest_fare_upsert_is_idempotent(spark):
    fares = inputs.fares(spark, FOLDER)
    a, b = fares.randomSplit([0.5, 0.5], seed=5)
    table = ride_ops.merge_latest_fares(joins.latest_fares(a), b)
    again = ride_ops.merge_latest_fares(table, b)
    assert spark_rows(table) == spark_rows(again) == spark_rows(joins.latest_fares(fares))
