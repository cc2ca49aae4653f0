"""Fingerprints from Lempel-Ziv phrases.

A text is cut into the phrases that an LZ78 compressor would add to its
dictionary, with words as symbols. Texts that compress well together share
phrases; the minimum hashes of the phrase set estimate how many.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import word_hashes

REGISTERS = 128


def phrases(text: str) -> list[str]:
    """Distinct phrases in order: each is the longest known phrase plus a word.
    A last phrase that is known already adds nothing."""
    known: dict[str, None] = {}
    phrase = ""
    for word in text.split():
        phrase = f"{phrase} {word}" if phrase else word
        if phrase not in known:
            known[phrase] = None
            phrase = ""
    return list(known)


def fingerprint(text: str) -> np.ndarray:
    """Minimum hash of the phrases in each of ``REGISTERS`` classes, 16 bits
    each. An empty class borrows from the next one that isn't. All zeros for a text without words."""
    found = phrases(text)
    if not found:
        return np.zeros(REGISTERS, "<u2")
    hashes = np.sort(word_hashes(found))[::-1]
    values = np.zeros(REGISTERS, np.uint64)
    filled = np.zeros(REGISTERS, bool)
    at = (hashes % np.uint64(REGISTERS)).astype(np.int64)
    values[at], filled[at] = hashes, True  # the smallest is written last
    full = np.flatnonzero(filled)
    lender = full[np.searchsorted(full, np.arange(REGISTERS)) % len(full)]
    values = values[lender]
    return ((values >> np.uint64(20)) & np.uint64(0xFFFF)).astype("<u2")


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Share of equal registers, an estimate of the shared part of all phrases."""
    return float(np.mean(left == right))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in ascending order, each range after the row that precedes it.
    Only that one row is remembered: it follows in descending order."""
    names = ["doc", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    current = after = None
    for batch in batches:
        out = []
        for doc, text, border in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "border"))):
            text = text or ""
            if border:
                current, after = (object(), text, fingerprint(text)), None
                continue
            own = fingerprint(text)
            if current is None or doc != current[0]:
                current, after = (doc, text, own), current
            half = len(text) // 2
            edited = text[:len(text) - half] + after[1][:half]
            changed = fingerprint(edited)
            out.append((doc, len(text), sha256(edited.encode("utf-8", "replace")).hexdigest(), own.tobytes().hex(),
                        changed.tobytes().hex(), likeness(own, changed), likeness(own, after[2])))
        columns = list(zip(*out)) or [[] for _ in names]
        types = [batch.schema.field("doc").type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every whole text, and a version of it whose second half is the
    beginning of the next document in descending order of the integer ``key``
    (after the last document: of the first).

    Returns the key, ``n_chars``, ``edited_sha256``, both fingerprints, and the
    likeness of the text's own fingerprint to the edited text's
    (``near_edited``) and to the next document's (``near_next``). A null text is
    empty. Null keys come last. Rows that share a key have the same next
    document; for the document before them it is the one with the smallest text.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    cuts = rows.agg(F.percentile_approx("doc", [i / n for i in range(1, n)] or [0.5])).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        known = ids.notna().to_numpy()
        part = np.zeros(len(ids), np.int32)
        part[known] = np.searchsorted(cuts, ids[known].to_numpy().astype(np.int64))
        return pd.Series(part)

    rows = rows.withColumn("part", part_of("doc"))
    # One row per range reaches the driver: its largest key precedes the next range.
    last = sorted(rows.groupBy("part").agg(F.max("doc")).collect())
    if not last:
        borders = spark.createDataFrame([], "before long, next_part int")
    else:
        borders = spark.createDataFrame([(last[i - 1][1], last[i][0]) for i in range(len(last))],
                                        "before long, next_part int")
    borders = (rows.join(F.broadcast(borders), F.col("doc").eqNullSafe(F.col("before")))
               .groupBy("next_part", "doc").agg(F.min(F.coalesce("text", F.lit(""))).alias("text"))
               .select("doc", "text", F.col("next_part").alias("part"), F.lit(True).alias("border")))
    ordered = (rows.withColumn("border", F.lit(False)).unionByName(borders)
               .repartitionById(len(cuts) + 1, F.col("part"))
               .sortWithinPartitions(F.desc("border"), F.asc_nulls_first("doc"), "text"))
    kind = ("doc bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")
    return ordered.mapInArrow(_compare, kind).withColumnRenamed("doc", key)
