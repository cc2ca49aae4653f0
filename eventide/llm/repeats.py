"""Removing passages that occur more than once in a corpus, by seed and extend.

Every window of words names one of its short runs as its seed: the run with the
least hash. Equal windows name equal seeds, so a repeated passage shares seeds
with its other occurrences. Documents are joined on their seeds. A shared seed is
extended to both sides over all windows that named it. If the whole stretch
occurs elsewhere, it repeats as it is; otherwise it is extended window by window
to find how far it repeats. Stretches that touch make up the longest repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpoint_root, work_dir

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2 ** 64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
# Texts whose words are held at once by a task.
TEXTS_AT_ONCE = 256
# Places broadcast to the texts, at most some 30 bytes each; more are joined by shuffle.
BROADCAST_PLACES = 4_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers; equal inputs give equal outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, and where each text's words start and end."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, offsets = lists.flatten(), lists.offsets.to_numpy()
    full = pc.not_equal(words, "")
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return words.filter(full), before[offsets - offsets[0]]


class RollingHash:
    """Hashes of any stretch of words in constant time."""

    def __init__(self, hashes: np.ndarray):
        powers = np.full(len(hashes) + 1, BASE)
        powers[0] = 1
        self.back = np.full(len(hashes) + 1, INVERSE)
        self.back[0] = 1
        self.back = np.cumprod(self.back)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(powers)[:-1])])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return _mix((self.sums[start + length] - self.sums[start]) * self.back[start] + np.asarray(length).astype(np.uint64))


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    coded = words.dictionary_encode()
    distinct = np.array(coded.dictionary.to_pylist(), dtype=object)
    return pd.util.hash_array(distinct, categorize=False)[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)


def first_least(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the first smallest value in every window of ``width`` values."""
    at, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = at[:-step], at[step:]
        at = np.where(values[left] <= values[right], left, right)
        size += step
    return at


def _seeds(window: int, seed: int):
    """One row per seed of a document and stretch of windows that name it. ``place``
    holds the first word of the stretch and its number of windows."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, TEXTS_AT_ONCE) for i in range(0, len(batch), TEXTS_AT_ONCE)):
                words, edges = split_words(some.column("text"))
                if len(words) < window:
                    continue
                rolling = RollingHash(hash_words(words))
                runs = rolling.of(np.arange(len(words) - seed + 1), seed)
                named = first_least(runs, window - seed + 1)
                start = np.arange(len(named))
                doc = np.searchsorted(edges, start, "right") - 1
                inside = start + window <= edges[doc + 1]
                named, start, doc = named[inside], start[inside], doc[inside]
                if not len(start):
                    continue
                new = np.flatnonzero(np.append(True, (named[1:] != named[:-1]) | (doc[1:] != doc[:-1])))
                n = np.diff(np.append(new, len(start)))
                first, doc = start[new], doc[new]
                stretch = rolling.of(first, n + window - 1) ^ _mix((named[new] - first).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc").take(pa.array(doc)), some.column("text_hash").take(pa.array(doc)),
                     pa.array(runs[named[new]].view(np.int64)), pa.array(stretch.view(np.int64)),
                     pa.array((first - edges[doc]) * window + n - 1)],
                    names=["doc", "text_hash", "seed", "stretch", "place"])
    return find


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches that share their seed with another, in the order of the seeds.

    ``open`` is false for all stretches that occur more than once as they are. One
    of each kind is returned as ``open`` if other stretches share its seed, since
    those may repeat a part of it. What the batch cuts off counts as shared."""
    for batch in batches:
        if not len(batch):
            continue
        seed, stretch = batch.column("seed").to_numpy(), batch.column("stretch").to_numpy()
        new_seed = np.append(True, seed[1:] != seed[:-1])
        new = new_seed | np.append(True, stretch[1:] != stretch[:-1])
        kind = np.cumsum(new) - 1
        whole = np.bincount(kind)[kind] > 1
        group = np.cumsum(new_seed) - 1
        shared = np.bincount(group[new])[group] > 1
        shared |= (group == 0) | (group == group[-1])
        rows = np.concatenate([np.flatnonzero(whole), np.flatnonzero(new & shared)])
        is_open = np.arange(len(rows)) >= whole.sum()
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(pa.array(rows)) for c in ("doc", "text_hash", "place")), pa.array(is_open)],
            names=["doc", "text_hash", "place", "open"])


def _windows(window: int):
    """Two hashes of every window of the stretches in ``places``."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, TEXTS_AT_ONCE) for i in range(0, len(batch), TEXTS_AT_ONCE)):
                words, edges = split_words(some.column("text"))
                hashes, places = hash_words(words), some.column("places")
                doc = np.repeat(np.arange(len(some)), places.value_lengths().to_numpy())
                place = places.flatten().to_numpy()
                n = place % window + 1
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                doc, start = np.repeat(doc, n), np.repeat(place // window, n) + step
                at = start + edges[doc]
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc").take(pa.array(doc)), some.column("text_hash").take(pa.array(doc)),
                     pa.array(RollingHash(hashes).of(at, window).view(np.int64)),
                     pa.array(RollingHash(_mix(hashes)).of(at, window).view(np.int64)), pa.array(start * window)],
                    names=["doc", "text_hash", "one", "two", "place"])
    return windows


def _join_stretches(window: int):
    """The stretches in ``places`` as spans that neither touch nor overlap: the first
    word and the one after the last, in the upper and lower half of a number."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("places")
            doc = np.repeat(np.arange(len(batch)), places.value_lengths().to_numpy())
            place = places.flatten().to_numpy()
            order = np.lexsort((place, doc))
            doc, place = doc[order], place[order]
            first = (doc << 32) + place // window  # each document far from the last
            end = np.maximum.accumulate(first + place % window + window)
            new = np.append(True, first[1:] > end[:-1])[:len(first)]
            last = np.append(new[1:], True)[:len(first)]
            spans = ((first[new] & 0xFFFFFFFF) << 32) + (end[last] & 0xFFFFFFFF)
            ends = np.concatenate([[0], np.cumsum(np.bincount(doc[new], minlength=len(batch)))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("of"), batch.column("of_hash"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(spans))],
                names=["of", "of_hash", "spans"])
    return join


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts and the text that is left outside the spans."""
    for batch in batches:
        for some in (batch.slice(i, TEXTS_AT_ONCE) for i in range(0, len(batch), TEXTS_AT_ONCE)):
            words, edges = split_words(some.column("text"))
            spans = pc.fill_null(some.column("spans"), pa.scalar([], some.column("spans").type))
            start = edges[np.repeat(np.arange(len(some)), spans.value_lengths().to_numpy())]
            span = spans.flatten().to_numpy()
            cover = np.zeros(len(words) + 1, np.int64)
            np.add.at(cover, start + (span >> 32), 1)
            np.add.at(cover, start + (span & 0xFFFFFFFF), -1)
            keep = np.cumsum(cover)[:-1] == 0
            left = np.concatenate([[0], np.cumsum(keep)])[edges]
            texts = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(keep)))
            yield pa.RecordBatch.from_arrays(
                [some.column("doc"), pa.array(np.diff(edges)), pa.array(np.diff(edges) - np.diff(left)),
                 pc.binary_join(texts, " ")], names=["doc", "n_words", "n_removed", "text"])


def _by_document(stretches: DataFrame) -> DataFrame:
    return (stretches.groupBy(F.col("doc").alias("of"), F.col("text_hash").alias("of_hash"))
            .agg(F.collect_list("place").alias("places")))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 35,
                   seed: int = 8) -> DataFrame:
    """One row per row of ``docs``: its ``key``, ``n_words``, ``n_removed`` and the
    ``text`` that is left, its words joined by single spaces.

    A word goes if it lies in ``window`` successive words of a document that also
    start anywhere else, in the same document or another; no occurrence stays.
    Windows are judged on the texts as given. ``seed`` is the number of words in a
    seed. Null texts have no words; texts shorter than a window lose none. Rows
    with a null or repeated key are documents like any other. Other columns are
    ignored.

    Two windows count as equal when two hashes of 64 bits are. A seed or window
    that many documents share is spread over tasks, since seeds are put in order
    by document as well and windows are counted before they are joined.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    seed = min(seed, window)
    rows = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()

    def stored(table: DataFrame, name: str) -> DataFrame:
        # Parquet takes half the space of a checkpoint here.
        path = work_dir(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    def with_texts(found: DataFrame, how: str) -> DataFrame:
        found = found.checkpoint()
        places = found.agg(F.sum(F.size(found.columns[-1]) + 2)).first()[0] or 0
        found = F.broadcast(found) if places <= BROADCAST_PLACES else found
        return rows.join(found, F.col("doc").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash")), how)

    seeds = stored(rows.mapInArrow(_seeds(window, seed), f"doc {kind}, text_hash bigint, seed bigint, stretch bigint, "
                                                         "place bigint"), "seeds")
    order = ["seed", "stretch", "doc", "place"]
    shared = stored(seeds.repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(_extend, f"doc {kind}, text_hash bigint, place bigint, open boolean"), "stretches")
    partial = _by_document(shared.where("open").drop("open").distinct())
    windows = stored(with_texts(partial, "inner").select("doc", "text_hash", "text", "places").mapInArrow(
        _windows(window), f"doc {kind}, text_hash bigint, one bigint, two bigint, place bigint"), "windows")
    again = windows.groupBy("one", "two").count().where("count > 1").select("one", "two").checkpoint()
    found = shared.where("NOT open").drop("open").union(
        windows.join(again, ["one", "two"], "left_semi").select("doc", "text_hash", "place"))
    spans = _by_document(found).mapInArrow(_join_stretches(window), f"of {kind}, of_hash bigint, spans array<bigint>")
    return (with_texts(spans, "left").select("doc", "text", "spans")
            .mapInArrow(_without, f"doc {kind}, n_words bigint, n_removed bigint, text string")
            .withColumnRenamed("doc", key))
