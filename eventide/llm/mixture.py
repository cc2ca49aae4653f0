"""Mixing sources to target weights with weighted sampling.

Each source gets a share of the whole by weight, limited to a few repeats of
its own words. Whole passes over a source come first; the remainder is a
weighted sample without replacement: every document draws an exponential key
divided by its quality, and the smallest keys are taken until the words left in
the target are used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.words import SPACE
from eventide.session import checkpoint_root

# Sources, and documents taken, that are broadcast to the documents; with more of them the join shuffles.
BROADCAST_SOURCES = 1_000_000
BROADCAST_TAKEN = 1_000_000


def word_count(text: str | Column) -> Column:
    """Number of words in a text; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in ascending order, null last, take the weights in turn. A source is
    full at ``max_repeats`` times its size. Filling sources in the order in which
    they become full as the common level rises gives the same targets as
    resharing the excess until none is above its limit."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.select("*", F.get(table, rank % len(weights)).alias("w"),
                        (F.col("source_size") * float(max_repeats)).alias("most"))
    order = Window.orderBy(F.col("most") / F.col("w"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(whole)
    rows = rows.select("*", (F.col("most") <= (total - before) / waiting * F.col("w")).alias("full"), total.alias("total"))
    rest = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(whole), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("w"))).over(whole)
    return rows.select(*sizes.columns, F.when(F.col("full"), F.col("most"))
                       .otherwise(rest / open_weight * F.col("w")).alias("target"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        quality: Column | None = None, size: Column | None = None, weights: Sequence[float] = (5, 2, 1),
        max_repeats: int = 3, seed: int = 0, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies``,
    how often the mix takes the document.

    ``quality`` is a positive weight per document: twice the quality, twice the
    rate at which it is drawn. Null or non-positive quality counts as 1. ``size``
    gives the words of each document where they are counted already; ``text`` may
    then name a hash of the text. A
    source's keys are cut into about as many ranges as each range has documents,
    and words are summed first over ranges and then within one, so no task
    handles a whole source. Documents without words have ``copies`` of the whole
    passes only. The draw depends on ``key``, text and ``seed`` alone. Equal rows
    are drawn apart in no particular order. ``keep`` names the columns to return
    (all by default); columns named like the added ones are replaced.
    """
    checkpoint_root(docs.sparkSession)
    added = ("size", "source_size", "target", "copies")
    own = [c for c in (keep or docs.columns) if c.lower() not in added]
    quality = F.lit(1.0) if quality is None else quality
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("doc"), F.col(source).alias("source"),
                       (word_count(text) if size is None else size).alias("size"),
                       F.when(quality > 0, quality.cast("double")).otherwise(1.0).alias("quality"), draw.alias("draw"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"),
                                       F.min("quality").alias("least"))
    sources = source_targets(sizes, weights, max_repeats).checkpoint()
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    sources = sources.select(F.col("source").alias("of"), "source_size", "n", "least", "target",
                             passes.alias("passes"), (F.col("target") - passes * F.col("source_size")).alias("left"))
    few = sources.count() <= BROADCAST_SOURCES
    rows = rows.join(F.broadcast(sources) if few else sources, F.col("source").eqNullSafe(F.col("of")))
    arrival = -F.log("draw") / F.col("quality")
    # Maps the keys to 0..1 in their order, never denser than the best quality over the least.
    place = 1 - F.exp(-arrival * F.col("least"))
    rows = rows.select("*", arrival.alias("arrival"), F.floor(place * F.ceil(F.sqrt("n"))).alias("range"))

    ranges = rows.groupBy("of", "range").agg(F.sum("size").alias("words"))
    earlier = F.coalesce(F.sum("words").over(Window.partitionBy("of").orderBy("range")
                                             .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select(F.col("of").alias("r_of"), F.col("range").alias("r_range"), earlier.alias("earlier"))
    within = Window.partitionBy("of", "range").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    rows = (rows.select("*", F.coalesce(F.sum("size").over(within), F.lit(0)).alias("before"))
            .join(ranges, F.col("of").eqNullSafe(F.col("r_of")) & (F.col("range") == F.col("r_range"))))
    # The document on the edge is taken when more than half of it fits.
    taken = F.col("earlier") + F.col("before") + F.col("size") / 2 <= F.col("left")
    copies = F.col("passes") + F.when(taken & (F.col("size") > 0), 1).otherwise(0)
    return rows.select("doc.*", "size", "source_size", "target", copies.cast("long").alias("copies"))


def take(docs: DataFrame, mixed: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as ``mixed`` takes it.

    ``mixed`` has ``key``, ``source``, ``text_hash`` (xxhash64 of the text) and
    ``copies``. Rows equal in these three are all taken as often as the first of
    them. Columns of ``docs`` come back as they were, whatever their names."""
    taken = (mixed.where("copies > 0").groupBy(F.col(key).alias("m_key"), F.col(source).alias("m_source"),
                                               F.col("text_hash").alias("m_hash"))
             .agg(F.max("copies").cast("int").alias("m_copies")).checkpoint())
    taken = F.broadcast(taken) if taken.count() <= BROADCAST_TAKEN else taken
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(key).alias("d_key"),
                        F.col(source).alias("d_source"), F.xxhash64(text).alias("d_hash"))
    found = whole.join(taken, F.col("d_key").eqNullSafe(F.col("m_key")) & F.col("d_source").eqNullSafe(F.col("m_source"))
                       & (F.col("d_hash") == F.col("m_hash")))
    return found.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("m_copies")))).select("doc.*")
