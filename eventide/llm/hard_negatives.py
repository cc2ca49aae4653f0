"""Mining hard negatives: vectors of another label almost as close to an anchor as
its positives.

Every vector is cut into segments of neighbouring components. A segment's mean and
deviation bound its part of an inner product: the product of the means, give or
take the product of the deviations, times the segment's length. Few long segments
rule out most vectors; those left are looked at in shorter segments, and only what
remains is scored exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import checkpoint_root

# Segments per vector, from the first look to the last one before exact scores.
LEVELS = (8, 32)
# Most rows and anchors that one task holds, some kB each.
ROWS_AT_ONCE, ANCHORS_AT_ONCE = 1 << 16, 1 << 14
# Fewer rows than these are not worth a task of their own.
ROWS_PER_TASK = 1 << 12


def summarize(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of every segment of every vector, times the root of its length."""
    cuts = np.unique(np.linspace(0, vectors.shape[1], segments, endpoint=False).astype(int))
    length = np.diff(np.append(cuts, vectors.shape[1]))
    mean = np.add.reduceat(vectors, cuts, axis=1) / length
    rest = vectors - np.repeat(mean, length, axis=1)
    return mean * np.sqrt(length), np.sqrt(np.add.reduceat(rest * rest, cuts, axis=1))


class Vectors:
    """A block of vectors with the summaries of their segments."""

    def __init__(self, table: pa.Table, scale: float, width: int):
        self.ids = table.column("id").to_numpy()
        self.labels = table.column("label").to_numpy()
        lists = table.column("vector").combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        self.full = np.zeros((len(sizes), width))
        self.full[np.arange(width) < sizes[:, None]] = np.floor(lists.flatten().to_numpy().astype(float) * scale)
        self.levels = [summarize(self.full, n) for n in LEVELS]


def _products(vectors: np.ndarray, among: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products of the vectors at the places ``among`` with another vector. If these
    are many, all are multiplied, which takes less time and memory than copying them."""
    return (vectors @ other)[among] if 4 * len(among) > len(vectors) else vectors[among] @ other


def closest(rows: Vectors, anchors: Vectors, anchor: int, among: np.ndarray, count: int,
            ranges: Sequence[tuple[float, float]] = ((-np.inf, np.inf),)) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each range, from its least to its greatest score: places and scores of the
    ``count`` rows with the highest scores in it, the smallest id first on ties.

    ``among`` are the places to search. Bounds and scores are worked out once for all ranges."""
    for (mean, deviation), (a_mean, a_deviation) in zip(rows.levels, anchors.levels):
        middle, spread = _products(mean, among, a_mean[anchor]), _products(deviation, among, a_deviation[anchor])
        spread += 1e-9 * (np.abs(middle) + spread) + 1e-6  # rounding
        low, high = middle - spread, middle + spread
        needed = np.zeros(len(among), bool)
        for least, most in ranges:
            sure = low[(low >= least) & (high <= most)]
            enough = max(least, np.partition(sure, -count)[-count]) if len(sure) >= count else least
            needed |= (high >= enough) & (low <= most)
        among = among[needed]
    scores, found = _products(rows.full, among, anchors.full[anchor]), []
    for least, most in ranges:
        fits = np.flatnonzero((scores >= least) & (scores <= most))
        if len(fits) > count:
            fits = fits[scores[fits] >= np.partition(scores[fits], -count)[-count]]
        first = fits[np.lexsort((rows.ids[among[fits]], -scores[fits]))[:count]]
        found.append((among[first], scores[first]))
    return found


def _width(*tables: pa.Table) -> int:
    return max([1, *(int(t.column("vector").combine_chunks().value_lengths().to_numpy().max(initial=0)) for t in tables)])


def _table(columns: dict[str, list]) -> pa.Table:
    return pa.table({name: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64))
                     for name, parts in columns.items()})


def _positives(scale: float, count: int):
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        width, out = _width(left, right), {"anchor": [], "id": [], "score": []}
        rows, anchors = Vectors(left, scale, width), Vectors(right, scale, width)
        for i, anchor in enumerate(anchors.ids):
            among = np.flatnonzero((rows.labels == anchors.labels[i]) & (rows.ids != anchor))
            [(found, scores)] = closest(rows, anchors, i, among, count)
            out["anchor"].append(np.full(len(found), anchor))
            out["id"].append(rows.ids[found])
            out["score"].append(scores)
        return _table(out)
    return search


def _negatives(scale: float, count: int, share: tuple[int, int]):
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        width, out = _width(left, right), {"anchor": [], "positive": [], "positive_score": [], "id": [], "score": []}
        rows, anchors = Vectors(left, scale, width), Vectors(right, scale, width)
        for i, positives in enumerate(right.column("positives").to_pylist()):
            among = np.flatnonzero(rows.labels != anchors.labels[i])
            ranges = [(-(-p["score"] * share[0] // share[1]), p["score"]) for p in positives]
            for positive, (found, scores) in zip(positives, closest(rows, anchors, i, among, count, ranges)):
                out["anchor"].append(np.full(len(found), anchors.ids[i]))
                out["positive"].append(np.full(len(found), positive["id"]))
                out["positive_score"].append(np.full(len(found), positive["score"]))
                out["id"].append(rows.ids[found])
                out["score"].append(scores)
        return _table(out)
    return search


def _blocks(rows: int, most: int, wanted: int = 1) -> int:
    return max(-(-rows // most), wanted, 1)


def mine_hard_negatives(rows: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label", scale: float = 256, positives: int = 5, negatives: int = 5,
                        share: tuple[int, int] = (80, 100)) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score`` for the anchors among ``rows``.

    Vectors are rounded down to whole multiples of 1 / ``scale``, so scores, their
    inner products, are whole numbers, exact up to 2 ** 53. An anchor's positives
    are the ``positives`` rows of its label with the highest scores. For each of
    them, the ``negatives`` rows of other labels with the highest scores are
    returned that score from ``share`` of the positive's score up to that score.
    The smaller key comes first on ties.

    ``key`` and ``label`` are integers. Rows with a null key, label or vector, or a
    null or infinite component or NaN, take no part. A shorter vector counts as
    ending in zeros. Rows with the anchor's key are not its positives; of anchors
    with one key, the one with the greatest vector counts. Anchors without
    positives or negatives return no rows. Other columns are ignored.

    Anchors and rows meet in blocks of limited size, each pair of blocks in a task.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~unusable)
    columns = [F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")]
    asked = usable.where(anchors).select(*columns).groupBy("id").agg(F.max(F.struct("vector", "label")).alias("a"))
    asked = asked.select("id", "a.label", "a.vector").checkpoint()
    n = usable.count()
    parts = _blocks(n, ROWS_AT_ONCE, min(spark.sparkContext.defaultParallelism, n // ROWS_PER_TASK))
    blocks = _blocks(asked.count(), ANCHORS_AT_ONCE)

    def placed(side: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        return side.select("*", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)).groupBy("part", "block")

    dealt = placed(usable.select(*columns), "part", parts, "block", blocks)

    def first(found: DataFrame, count: int, *group: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.col("score").desc(), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= count)

    near = dealt.cogroup(placed(asked, "block", blocks, "part", parts)).applyInArrow(
        _positives(scale, positives), "anchor bigint, id bigint, score bigint")
    near = (first(near, positives, "anchor").groupBy(F.col("anchor").alias("id"))
            .agg(F.sort_array(F.collect_list(F.struct("score", "id"))).alias("positives")))
    asked = asked.join(near, "id").checkpoint()
    hard = dealt.cogroup(placed(asked, "block", blocks, "part", parts)).applyInArrow(
        _negatives(scale, negatives, share), "anchor bigint, positive bigint, positive_score bigint, id bigint, score bigint")
    return first(hard, negatives, "anchor", "positive").select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
