"""Hard negatives against a plain search over all rows."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string, id int"


def plain_search(rows):
    """Anchors are the keys that 10 divides."""
    rows = [(k, [math.floor(256 * x) for x in v], label) for k, v, label, *_ in rows
            if None not in (k, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, a, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), k, other == label) for k, v, other in rows if k != anchor)
        for positive_score, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [s for s in scored if not s[2] and -80 * positive_score <= -100 * s[0] <= -100 * positive_score]
            out += [(anchor, positive, rank, k, -positive_score, -s) for rank, (s, k, _) in enumerate(fits[:5], 1)]
    return sorted(out)


def made_up_vectors(n, width=24):
    """Vectors around a few centres, some of them equal."""
    rng = random.Random(n)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in centres[i % 4]], (i % 4 + (i % 7 == 0)) % 4, "x", i) for i in range(n)]
    return rows + [(n + i, *rows[i][1:]) for i in range(12)]


@pytest.mark.parametrize("blocks", [False, True])
def test_equals_plain_search(spark, monkeypatch, blocks):
    if blocks:  # many blocks of rows and anchors
        monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 50)
        monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 7)
    inf, nan = float("inf"), float("nan")
    odd = [(1000, None, 1, "x", 1), (1010, [1.0, None], 1, "x", 1), (1020, [inf], 1, "x", 1), (1030, [nan, 1.0], 2, "x", 1),
           (1040, [1.0] * 24, None, "x", 1), (None, [1.0] * 24, 1, "x", 1), (1050, [], 1, None, None), (1060, [2.0], 2, "x", 1)]
    rows = made_up_vectors(300) + odd
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_search(rows)


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0


def test_summaries_bound_the_score():
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(2, 50, 30)) * 100
    for segments in (1, 7, 30, 64):
        (m, s), (m2, s2) = hard_negatives.summarize(a, segments), hard_negatives.summarize(b, segments)
        middle, spread, score = (m * m2).sum(1), (s * s2).sum(1), (a * b).sum(1)
        assert np.all(np.abs(score - middle) <= spread + 1e-6)


def test_one_search_for_several_ranges_of_scores():
    rng = np.random.default_rng(4)
    values = rng.normal(size=(200, 20))
    values[150:] = values[:50]  # equal scores
    table = pa.table({"id": rng.permutation(200), "label": np.zeros(200, np.int64), "vector": pa.array(list(values))})
    rows, among = hard_negatives.Vectors(table, 256, 20), np.arange(3, 200)
    scores = rows.full @ rows.full[0]
    ranges = [(-np.inf, np.inf), (0, np.median(scores)), (scores[9], scores[9]), (scores.max() + 1, np.inf)]
    found = hard_negatives.closest(rows, rows, 0, among, 5, ranges)
    for (least, most), (places, got) in zip(ranges, found, strict=True):
        wanted = sorted((i for i in among if least <= scores[i] <= most), key=lambda i: (-scores[i], rows.ids[i]))[:5]
        assert places.tolist() == wanted and got.tolist() == scores[wanted].tolist()
