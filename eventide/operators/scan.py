"""Ordered scans per key that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key into
one task. Here the order is cut into blocks (a monotone function of the order,
such as ``offset div 100000``); each (key, block) is scanned on its own, and
per-block totals are combined with a small scan over the block summaries, which
has one row per non-empty block. The results are exact; a key holding a third
of all rows is spread over as many tasks as it has blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "__blk"
_VAL = "__val"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join per-block summaries back onto the rows, null-safe on the keys."""
    renamed = summary
    cond = F.col(f"s.{_BLOCK}") == F.col(f"r.{_BLOCK}")
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"__k{i}")
        cond = cond & F.col(f"r.{k}").eqNullSafe(F.col(f"s.__k{i}"))
    out = df.alias("r").join(renamed.alias("s"), cond, "left")
    keep = [F.col(f"r.{c}") for c in df.columns] + [
        F.col(f"s.{c}") for c in renamed.columns if c not in ([_BLOCK] + [f"__k{i}" for i in range(len(keys))])]
    return out.select(*keep)


def prefix_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     block: Column, value: Column, how: str, out: str,
                     inclusive: bool = False) -> DataFrame:
    """Add ``out``: the ``how`` ('max', 'min' or 'sum') of ``value`` over the rows
    of the same key that come before this row in ``order`` (and the row itself
    when ``inclusive``). ``block`` must not decrease along ``order``.

    ``max`` and ``min`` accept structs, which compare field by field, so a
    running arg-max is ``max(struct(score, tiebreak, payload))``. A row with no
    earlier rows gets null for max/min and 0 for sum.
    """
    agg = {"max": F.max, "min": F.min, "sum": F.sum}[how]
    keys = list(keys)
    base = df.withColumn(_BLOCK, block).withColumn(_VAL, value)
    upto = Window.unboundedPreceding
    frame_end = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(*keys, _BLOCK).orderBy(*_cols(order)).rowsBetween(upto, frame_end)
    within = base.withColumn("__within", agg(F.col(_VAL)).over(w_in))

    totals = base.groupBy(*keys, _BLOCK).agg(agg(F.col(_VAL)).alias("__total"))
    w_blk = Window.partitionBy(*keys).orderBy(_BLOCK) if keys else Window.orderBy(_BLOCK)
    prior = totals.select(*keys, _BLOCK, agg("__total").over(w_blk.rowsBetween(upto, -1)).alias("__prior"))

    joined = _join_summary(within, prior, keys)
    if how == "sum":
        combined = F.coalesce(F.col("__within"), F.lit(0)) + F.coalesce(F.col("__prior"), F.lit(0))
    elif how == "max":
        combined = F.greatest(F.col("__within"), F.col("__prior"))
    else:
        combined = F.least(F.col("__within"), F.col("__prior"))
    return joined.withColumn(out, combined).drop("__within", "__prior", _BLOCK, _VAL)


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 block: Column, cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the values of the row directly
    before this one within its key, in ``order`` (null for the first row).

    The first row of each block takes the last row of the key's previous
    non-empty block, found from one summary row per (key, block).
    """
    keys = list(keys)
    order_cols = _cols(order)
    payload = F.struct(*[F.col(c).alias(c) for c in cols])
    order_key = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order_cols)])
    base = df.withColumn(_BLOCK, block)
    w_in = Window.partitionBy(*keys, _BLOCK).orderBy(*order_cols)
    within = base.withColumn("__prev_in", F.lag(payload).over(w_in))

    last = base.groupBy(*keys, _BLOCK).agg(F.max_by(payload, order_key).alias("__last"))
    w_blk = Window.partitionBy(*keys).orderBy(_BLOCK) if keys else Window.orderBy(_BLOCK)
    prior = last.select(*keys, _BLOCK, F.lag("__last").over(w_blk).alias("__prev_blk"))

    joined = _join_summary(within, prior, keys)
    prev = F.coalesce(F.col("__prev_in"), F.col("__prev_blk"))
    out = joined
    for c in cols:
        out = out.withColumn(prefix + c, prev.getField(c))
    return out.drop("__prev_in", "__prev_blk", _BLOCK)


def row_number_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                      block: Column, out: str) -> DataFrame:
    """1-based position of each row within its key in ``order``."""
    return prefix_aggregate(df, keys, order, block, F.lit(1).cast("long"), "sum", out, inclusive=True)


def micros_block(ts: Column, width_seconds: int) -> Column:
    """Block number of a timestamp: whole ``width_seconds`` intervals since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(width_seconds * 1_000_000)).cast("long")


def number_block(x: Column, width: int) -> Column:
    return F.floor(x / F.lit(width)).cast("long")


def global_rank(df: DataFrame, order: Sequence[Column], out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """1-based position of every row in ``order`` over the whole table.

    Rows are range-partitioned on the full order (Spark samples the bounds,
    so equal leading values still split on the later columns), and the
    partitioning is pinned with a checkpoint. Each range's offset is the
    row count of the ranges before it, from one summary row per range (a
    bounded, broadcast table); within a range rows are numbered by a window
    that keeps the range in one task."""
    from eventide.session import checkpoint_root

    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(n, *order).withColumn("__range", F.spark_partition_id())
              .checkpoint(eager=True))
    sizes = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__range", F.coalesce(F.sum("__n").over(
        Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"))
    within = ranged.withColumn("__rn", F.row_number().over(Window.partitionBy("__range").orderBy(*order)))
    return (within.join(F.broadcast(offsets), "__range")
            .withColumn(out, F.col("__off") + F.col("__rn")).drop("__range", "__off", "__rn"))
