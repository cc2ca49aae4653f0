"""Removal of repeated passages against a count of all windows."""

import random
import re
from collections import Counter

import pytest

from eventide.llm import repeats

SCHEMA = "doc_id long, text string, n_words string, place int"


def plain_removal(rows, window):
    words = [[w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w] for _, text in rows]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (key, _), w in zip(rows, words):
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((key, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out, key=str)


def check(spark, texts, window, **settings):
    rows = list(enumerate(texts)) + [(None, texts[0]), (0, texts[0]), (0, texts[-1])]  # a repeated row and key
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    got = repeats.remove_repeats(table, window=window, **settings)
    assert sorted(map(tuple, got.collect()), key=str) == plain_removal(rows, window)


@pytest.mark.parametrize("letters,window,seed", [("ab", 6, 8), ("abcdefgh", 3, 2), ("abcdefghijklmnop", 5, 3), ("a", 9, 4)])
def test_equals_a_count_of_all_windows(spark, letters, window, seed):
    rng = random.Random(window)
    texts = [" ".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(80)]
    check(spark, texts + [None, "", " \n\t ", "a b　c\u001f d"], window, seed=seed)


def test_shared_passages_in_unlike_texts(spark):
    rng = random.Random(5)

    def prose(n):
        return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]

    passages = [prose(n) for n in (34, 35, 36, 60, 300)]
    texts = [" \x0b ".join(prose(rng.randint(0, 50)) + rng.choice(passages) + prose(rng.randint(0, 9)) + rng.choice(passages)[5:])
             for _ in range(60)]
    check(spark, texts + [" ".join(prose(30_000) + passages[3])], 35)


def test_batches_and_joins_do_not_change_the_result(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BROADCAST_PLACES", 0)
    monkeypatch.setattr(repeats, "TEXTS_AT_ONCE", 3)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rng = random.Random(6)
        check(spark, [" ".join(rng.choice("abcd") for _ in range(40)) for _ in range(50)], 5, seed=3)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_no_rows(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
