"""Matching rides that could have shared one taxi."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.geo import grid_cell
from eventide.operators.joins import first_starts
from eventide.operators.spatial import cleanse_rides
from eventide.session import checkpoint_root

SEATS = 4
# Two rides may differ by this much in start time (microseconds) and in each cell coordinate.
REACH = {"at": 600_000_000, "x": 10, "y": 10, "end_x": 10, "end_y": 10}
# Pairs are settled within blocks of an hour and 64 x 64 start cells.
BLOCK = {"at": 3_600_000_000, "x": 64, "y": 64}
CHOSEN, WAITING, GONE = 2, 1, 0


def sharing_pairs(rides: DataFrame) -> DataFrame:
    """Every two rides that could share, once: ``ride_a`` below ``ride_b``, ``gap``
    in microseconds and both rides' start time and cell.

    Rides meet in tiles of time, start and end. One side of the join is copied to
    all tiles within its reach, which are at most two in each direction."""
    starts = cleanse_rides(first_starts(rides))
    (x, y, _), (end_x, end_y, _) = (grid_cell(F.col(f"{p}_lon"), F.col(f"{p}_lat")) for p in ("start", "end"))
    placed = starts.select("ride_id", F.unix_micros("start_time").alias("at"), x.alias("x"), y.alias("y"), end_x.alias("end_x"),
                           end_y.alias("end_y"), F.col("passenger_cnt").cast("int").alias("people"))
    tile = lambda c, name: F.floor(c / (4 * REACH[name]))
    a = placed.select([F.col(c).alias(f"{c}_a") for c in placed.columns])
    b = placed.select([F.col(c).alias(f"{c}_b") for c in placed.columns])
    for name, reach in REACH.items():
        at = F.col(f"{name}_a")
        a = a.withColumn(f"{name}_tile", F.explode(F.sequence(tile(at - reach, name), tile(at + reach, name))))
        b = b.withColumn(f"{name}_tile", tile(F.col(f"{name}_b"), name))
    close = reduce(lambda c, name: c & (F.abs(F.col(f"{name}_a") - F.col(f"{name}_b")) <= REACH[name]), REACH, F.lit(True))
    return (a.join(b, [f"{name}_tile" for name in REACH])
            .filter(close & (F.col("ride_id_a") < F.col("ride_id_b")) & (F.col("people_a") + F.col("people_b") <= SEATS))
            .select(F.abs(F.col("at_a") - F.col("at_b")).alias("gap"), F.col("ride_id_a").alias("ride_a"),
                    F.col("ride_id_b").alias("ride_b"), *[f"{name}_{side}" for side in "ab" for name in BLOCK]))


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide the pairs of each block, best first. A pair that reaches into another
    block waits, and so does every later pair of a ride that waits."""
    block, taken, waiting = None, set(), set()
    for batch in batches:
        states = []
        for here, a, b, inside in zip(batch["block"], batch["ride_a"], batch["ride_b"], batch["inside"]):
            if here != block:
                block, taken, waiting = here, set(), set()
            if a in taken or b in taken:
                states.append(GONE)
            elif inside and a not in waiting and b not in waiting:
                taken.update((a, b))
                states.append(CHOSEN)
            else:
                waiting.update((a, b))
                states.append(WAITING)
        yield batch.drop(columns=["block", "inside"]).assign(state=states)


def best_pairs(pairs: DataFrame) -> DataFrame:
    """The pairs left when pairs are taken by rising ``gap``, ``ride_a`` and ``ride_b``,
    each unless one of its rides is taken already.

    Every block is settled in one task as far as it does not depend on others. What
    waits is settled in later passes, whose blocks lie half a block further in
    some directions, so that each pair soon lies inside one. A task remembers only
    the rides of one block."""
    checkpoint_root(pairs.sparkSession)
    left, chosen, turn = pairs.checkpoint(), [], 0
    columns = left.columns
    while not chosen or not left.isEmpty():
        def block(side):
            number = F.lit(0).cast("long")
            for bit, (name, size) in enumerate(BLOCK.items()):
                shift = size // 2 if turn >> bit & 1 else 0
                number = number * 100 + F.floor((F.col(f"{name}_{side}") + shift) / size)
            return number

        dealt = left.withColumn("inside", block("a") == block("b")).withColumn(
            "block", F.explode(F.array_distinct(F.array(block("a"), block("b")))))
        settled = (dealt.repartition(F.xxhash64("block")).sortWithinPartitions("block", "gap", "ride_a", "ride_b")
                   .mapInPandas(_settle, ", ".join(f"{c} long" for c in columns) + ", state int")
                   .groupBy(columns).agg(F.min("state").alias("state")).filter(F.col("state") != GONE).checkpoint())
        chosen.append(settled.filter(F.col("state") == CHOSEN))
        left, turn = settled.filter(F.col("state") == WAITING).select(columns), turn + 1
    return reduce(DataFrame.union, chosen).select(columns)


def shared_rides(rides: DataFrame) -> DataFrame:
    """Pairs of rides that start and end close to each other at about the same time
    and fit into one taxi, each ride in at most one pair, the closest in time first."""
    return best_pairs(sharing_pairs(rides)).select("ride_a", "ride_b", F.floor(F.col("gap") / 1000).alias("gap_ms"))
