"""Token ids of a corpus in Parquet files.

Every row holds one document's ids as a list column, in ascending key order
across and within files. Files have bounded row groups and pages with page
indexes, so a reader can take a few documents, or lengths and positions alone,
without decoding the rest. Ids are dictionary-encoded by default or
delta-encoded.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Unicode white space, which always starts a new piece in a byte-level tokenizer.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A chunk is white space with the word after it. A word of Latin letters also
# ends before ASCII punctuation, except an apostrophe, which may join it.
CHUNKS = re.compile(f"[{BLANK}]*+[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^{BLANK}!-&(-/:-@])|[{BLANK}]*+[^{BLANK}]++|[{BLANK}]++")
WORD_AFTER_BLANK = re.compile(f"[{BLANK}]+[^{BLANK}]")
# Chunks remembered by a worker, some 200 bytes each.
REMEMBERED = 500_000


class Encoder:
    """Encodes texts with a byte-level BPE file of the ``tokenizers`` library.

    Such a tokenizer never joins two chunks, so each chunk is encoded once and
    remembered. New chunks of a batch are encoded as one text, whose ids are
    told apart by the bytes that they stand for."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Texts with an added token are encoded whole, since it may reach over chunks.
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        # A byte-level token has one character for each of its bytes.
        self.id_bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, new: set[str]) -> None:
        # Only chunks with a word after white space can stand side by side.
        apart = list(filter(WORD_AFTER_BLANK.match, new))
        ids = self._ids("".join(apart))
        ends = np.searchsorted(np.cumsum(self.id_bytes[ids]), np.cumsum([len(c.encode()) for c in apart])) + 1
        stored, ends = ids.tobytes(), (4 * ends).astype(int).tolist()
        self.known.update(zip(apart, (stored[a:b] for a, b in zip([0, *ends], ends))))
        self.known.update((c, self._ids(c).tobytes()) for c in new.difference(apart))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        whole = {i: self._ids(text).tobytes() for i, text in enumerate(texts) if self.added.search(text)}
        chunks = [CHUNKS.findall(text) if i not in whole else [] for i, text in enumerate(texts)]
        self._learn(set(chain.from_iterable(chunks)).difference(self.known))
        return [whole.get(i) or b"".join(map(self.known.__getitem__, some)) for i, some in enumerate(chunks)]


@lru_cache(maxsize=1)
def encoder_of(tokenizer_file: str) -> Encoder:
    """The worker's encoder, which its later tasks use again."""
    return Encoder(tokenizer_file)


def _encode(tokenizer_file: str, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, position, part = encoder_of(tokenizer_file), 0, TaskContext.get().partitionId()
        for batch in batches:
            for first in range(0, len(batch), 256):
                some = batch.slice(first, 256)
                ids = [x + end for x in encoder.encode([t or "" for t in some.column("text").to_pylist()])]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                ends = np.cumsum(sizes)
                tokens = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                                  pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc"), pa.array(np.full(len(some), part), pa.int32()),
                     pa.array(position + ends - sizes), pa.array(sizes), tokens],
                    names=["doc", "part", "part_start", "n_tokens", "tokens"])
                position += int(ends[-1])
    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id",
                 text: str = "text", encoding: str = "dictionary", row_group_bytes: int = 32 << 20,
                 page_bytes: int = 256 << 10) -> None:
    """Encode every whole text, append ``end_id`` and write the files to ``path``.

    A null text is empty and gives ``end_id`` alone. Rows with a null key come
    last; rows with equal keys follow each other in the order of their texts.
    ``tokenizer_file`` must exist on every executor. ``encoding`` is
    ``dictionary`` or ``delta``."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    order = [F.col("doc").asc_nulls_last(), F.col("text").asc_nulls_first()]
    tokens = (rows.repartitionByRange(n, order[0]).sortWithinPartitions(*order)
              .mapInArrow(_encode(tokenizer_file, end_id),
                          f"doc {kind}, part int, part_start bigint, n_tokens bigint, tokens array<int>"))
    (tokens.withColumnRenamed("doc", key).write
     .option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
     .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: key, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``tokens``. Only the columns used are read."""
    stored = spark.read.parquet(path)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # a row per file
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    key = stored.columns[0]
    return stored.join(F.broadcast(offsets), "part").select(
        key, (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "tokens")


def checksum(tokens: str) -> Column:
    """Unsigned CRC-32 of a list of ids as little-endian 32-bit integers."""
    @F.arrow_udf("bigint")
    def crc32(lists: pa.Array) -> pa.Array:
        ids = memoryview(lists.flatten().to_numpy().astype("<u4", copy=False)).cast("B")
        ends = 4 * np.cumsum(np.concatenate([[0], lists.value_lengths().fill_null(0).to_numpy()]))
        return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())

    return crc32(tokens)
