"""Blocked per-key scans equal a plain sequential scan, whatever the block size."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.scan import number_block, prefix_aggregate, previous_row, row_number_in_key

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot", None]), st.integers(-50, 50)),
    min_size=1, max_size=60)


def _frame(spark, rows):
    data = [(k, i * 3 + 1, v) for i, (k, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, o long, v long"), data


def _expected(data):
    seen = {}
    out = {}
    for k, o, v in data:
        prev = seen.get(k, [])
        out[o] = (max(prev) if prev else None, sum(prev), len(prev) + 1, prev[-1] if prev else None)
        seen[k] = prev + [v]
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, width=st.sampled_from([1, 4, 1000]))
def test_scans_match_sequential(spark, rows, width):
    df, data = _frame(spark, rows)
    block = number_block(F.col("o"), width)
    got_max = prefix_aggregate(df, ["k"], ["o"], block, F.col("v"), "max", "m")
    got_sum = prefix_aggregate(got_max, ["k"], ["o"], block, F.col("v"), "sum", "s")
    got_rn = row_number_in_key(got_sum, ["k"], ["o"], block, "rn")
    got = previous_row(got_rn, ["k"], ["o"], block, ["v"], prefix="p_")
    want = _expected(data)
    for r in got.collect():
        assert (r.m, r.s, r.rn, r.p_v) == want[r.o]


def test_global_rank_with_a_hot_tie_and_nulls(spark):
    from eventide.operators.scan import global_rank

    # Made-up rows: a third share one time, some have no time at all.
    rows = [(i, (None if i % 17 == 0 else (5 if i % 3 == 0 else i)), i % 2 == 0) for i in range(600)]
    df = spark.createDataFrame(rows, "seq long, t long, flag boolean")
    order = [F.col("t").asc_nulls_last(), F.col("flag").desc(), F.col("seq").asc()]
    got = {r.seq: r.rank for r in global_rank(df, order, "rank", partitions=7).collect()}
    want = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, not r[2], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(want)}
