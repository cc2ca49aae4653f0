"""Shards of limited size by extendible hashing.

A document's hash is read bit by bit. A shard is a hash prefix; while the
documents below a prefix exceed the byte limit, that prefix alone is split on
the next bit. The directory of shards is computed from byte totals per prefix,
so small shards are never split and documents move only once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpoint_root

# Directory rows broadcast to the documents; a larger directory is joined by shuffle.
BROADCAST_CELLS = 2_000_000
# Low hash bits that tell fully equal rows apart, so that they can be split too.
ROW_BITS = 23
LAST_BIT = 63


def _prefix(bits, depth):
    return F.call_function("shiftrightunsigned", bits, F.lit(LAST_BIT) - depth)


def _directory(cells: DataFrame, start: int, depth: int, limit: int) -> DataFrame:
    """Map each ``cell`` (prefix of ``depth`` bits) to the shortest prefix of at
    least ``start`` bits that fits the limit; null ``shard_depth`` where the cell
    itself is too large."""
    spread = (cells.select("cell", "bytes", "docs", F.explode(F.sequence(F.lit(start), F.lit(depth))).alias("d"))
              .withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {depth} - d)")))
    fits = (spread.groupBy("d", "prefix").agg(F.sum("bytes").alias("total"), F.sum("docs").alias("n"))
            .where((F.col("total") <= limit) | (F.col("n") <= 1)))
    return (spread.join(fits, ["d", "prefix"], "left").groupBy("cell")
            .agg(F.min(F.when(F.col("total").isNotNull(), F.col("d"))).alias("shard_depth")))


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  limit_bytes: int = 64 << 20, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``shard``, the hash prefix as a string of 0 and 1 (empty for
    a single shard), and ``doc_bytes``, the text's bytes in UTF-8 (0 for null).

    The texts of a shard never exceed ``limit_bytes`` together, unless one
    document alone does; it then has a shard of its own. Equal rows share the
    leading bits and are told apart by their place in the input, so the table
    must be stored, not recomputed differently between passes. Columns named
    like the added ones are replaced; an empty table gives no rows. ``keep`` names
    the columns to return, all by default.
    """
    checkpoint_root(docs.sparkSession)
    own = [c for c in (keep or docs.columns) if c.lower() not in ("shard", "doc_bytes")]
    alike = F.call_function("shiftrightunsigned", F.xxhash64(F.col(key), F.col(text)), F.lit(ROW_BITS + 1))
    apart = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << ROW_BITS))
    bits = F.shiftleft(alike, ROW_BITS).bitwiseOR(apart)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("doc"), bits.alias("bits"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("doc_bytes"))

    total = rows.agg(F.sum("doc_bytes")).first()[0] or 0
    start, depth = 0, min(40, max(0, math.ceil(math.log2(max(1.0, total / limit_bytes)))) + 3)
    slim, levels = rows.select("bits", "doc_bytes"), []
    while True:
        cells = (slim.groupBy(_prefix(F.col("bits"), F.lit(depth)).alias("cell"))
                 .agg(F.sum("doc_bytes").alias("bytes"), F.count(F.lit(1)).alias("docs")))
        found = _directory(cells, start, depth, limit_bytes).checkpoint()
        levels.append((depth, found))
        over = found.where("shard_depth is null").select("cell")
        if depth == LAST_BIT or over.isEmpty():
            break
        slim = slim.join(over, _prefix(F.col("bits"), F.lit(depth)) == over["cell"], "left_semi")
        start, depth = depth + 1, min(LAST_BIT, depth + 8)

    out = rows.withColumn("shard_depth", F.lit(None).cast("int"))
    for depth, found in levels:
        side = found.select("cell", F.col("shard_depth").alias("found"))
        side = F.broadcast(side) if side.count() <= BROADCAST_CELLS else side
        out = (out.join(side, _prefix(F.col("bits"), F.lit(depth)) == F.col("cell"), "left")
               .withColumn("shard_depth", F.coalesce("shard_depth", "found")).drop("cell", "found"))
    depth = F.coalesce("shard_depth", F.lit(LAST_BIT))
    shard = F.substring(F.lpad(F.bin("bits"), LAST_BIT, "0"), F.lit(1), depth)
    return out.select("doc.*", shard.alias("shard"), "doc_bytes")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard below ``path``; rows of a shard meet in one task."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
