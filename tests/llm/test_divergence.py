"""Source divergence against SQL over the stored documents, and on odd rows."""

import numpy as np
import pytest

from eventide.llm import divergence, queries
from tests.conftest import data
from tests.helpers import duck, duck_rows, plain_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distances_equal_those_of_every_term(spark, folder):
    got = spark_rows(queries.source_divergence(spark, data(folder)))
    assert got == duck_rows(duck(data(folder)), divergence.SOURCE_DIVERGENCE_SQL)


def test_overlapping_runs_restore_the_columns():
    rng = np.random.default_rng(1)
    for size in (1, 2, 7, 200):
        columns = rng.integers(0, 3, (2, size))
        found = [divergence.runs(np.flatnonzero(c), c[c > 0]) for c in columns]
        a, b, length = divergence.overlaps(*found, size)
        assert np.array_equal(np.repeat(a, length), columns[0])
        assert np.array_equal(np.repeat(b, length), columns[1])


def test_odd_rows_and_extra_columns(spark):
    schema = "lang string, source string, text string, value long, part string"
    texts = [(None, None, None, 1, "x"), (None, "b", "Ärger ärger ABC abc", 2, None), (None, "b", "abc d'abc 1abc2", 3, "y"),
             ("en", "only", "one", 4, "z"), ("xx", "p", "", 5, "z"), ("xx", "q", "\n", 5, "z")]
    got = plain_rows(divergence.source_divergence(spark.createDataFrame(texts, schema), min_docs=2).collect())
    # "abc" (5 times) is the only kept term, so it has the share 1 in both sources.
    assert got == plain_rows([("", "", "pair", "b", 0, 1), ("", "b", "pair", "", 0, 1),
                              ("xx", "p", "pair", "q", 0, 1), ("xx", "q", "pair", "p", 0, 1)])
    assert divergence.source_divergence(spark.createDataFrame([], schema)).count() == 0


def test_blocks_do_not_change_the_result(spark, monkeypatch):
    words = [f"w{i}" for i in range(40)]
    rng = np.random.default_rng(2)
    rows = [("en", f"s{i % 5}", " ".join(rng.choice(words, 30))) for i in range(60)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    whole = spark_rows(divergence.source_divergence(docs, min_docs=3))
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 3)
    monkeypatch.setattr(divergence, "HELD_TERMS", 5)
    assert spark_rows(divergence.source_divergence(docs.repartition(7), min_docs=3)) == whole
