"""Near-duplicate documents with ProbMinHash signatures.

Runs of five words are weighted by how often a document repeats them. Each
run's arrivals form a Poisson process whose rate is its weight; the earliest
arrival at each register of the signature names the register. Two documents
agree in a register with the probability Jaccard similarity of their weighted
runs. Documents that agree in a whole band of registers are candidates.

Candidates are first compared with a few leaders of their band, which joins most
groups. Where a band still holds several groups, documents that share one of
their rarest runs are compared as well: similar documents must share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.words import folded_words, shingle_hashes
from eventide.operators.graph import components
from eventide.session import checkpoint_root

WIDTH = 5
ROWS, BANDS = 5, 24
REGISTERS = ROWS * BANDS
# Most-shared documents of a band that the others in it are compared with.
LEADERS = 3
# Counters for how common runs are. More runs than that share counters, which costs time but no links.
COUNTERS = 1 << 20
# Matches texts with a word.
WORD = r"[^\x20\x09-\x0D]"
# Content keys broadcast to the documents, some 50 bytes each; more are joined by shuffle.
BROADCAST_CONTENTS = 1_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers; equal inputs give equal outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signature(elements: np.ndarray, weights: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """ProbMinHash signature: per register the element that arrives first.

    Every element draws its arrivals in order of time, a few at once. It stops
    when its next arrival is later than the latest register, which no further
    arrival of it could change."""
    time = np.full(registers, np.inf)
    owner = np.zeros(registers, np.uint64)
    left, rate, clock = elements, weights.astype(float), np.zeros(len(elements))
    step = 0
    while len(left):
        draws = max(1, min(64, 2 * registers // len(left)))
        k = np.arange(step, step + draws, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        noise = _mix(left[:, None] + k[None, :] + np.uint64(1))
        gap = -np.log(((noise >> np.uint64(12)).astype(float) + 0.5) / 2.0 ** 52) / rate[:, None]
        arrival = clock[:, None] + np.cumsum(gap, axis=1)
        at = (_mix(noise) % np.uint64(registers)).astype(np.int64).ravel()
        flat = arrival.ravel()
        order = np.argsort(-flat, kind="stable")  # the earliest is written last
        best, who = np.full(registers, np.inf), np.zeros(registers, np.uint64)
        best[at[order]] = flat[order]
        who[at[order]] = np.repeat(left, draws)[order]
        sooner = best < time
        time[sooner], owner[sooner] = best[sooner], who[sooner]
        go = arrival[:, -1] < time.max()
        left, rate, clock, step = left[go], rate[go], arrival[go, -1], step + draws
    return owner


def bands(words: list) -> np.ndarray:
    """One hash per band of the signature of a text with at least one word."""
    elements, counts = np.unique(shingle_hashes(words, WIDTH), return_counts=True)
    rows = signature(elements, 1 + np.log(counts)).reshape(BANDS, ROWS)
    out = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        out = _mix(out ^ rows[:, i])
    return out.view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bands per text, null for a text without words. Copies that follow within
    a batch get none either: one row per content with bands is enough."""
    for batch in batches:
        found, seen = [], set()
        for content, text in zip(batch.column("content").to_pylist(), batch.column("text").to_pylist()):
            words = folded_words(text) if content not in seen else []
            found.append(bands(words) if words else None)
            seen.add(content)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), batch.column("content"), pa.array(found, pa.list_(pa.int64()))],
            names=["doc", "content", "bands"])


def jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Similarity of two sorted arrays of distinct hashes."""
    if not len(left) or not len(right):
        return 0.0
    both = len(np.intersect1d(left, right, assume_unique=True))
    return both / (len(left) + len(right) - both)


def _verify(threshold: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_text, known = None, None
        for batch in batches:
            links = []
            for one, leader in zip(batch.column("text").to_pylist(), batch.column("leader_text").to_pylist()):
                if leader != known_text:  # rows of a leader mostly follow each other
                    known_text, known = leader, np.unique(shingle_hashes(folded_words(leader), WIDTH))
                links.append(jaccard(np.unique(shingle_hashes(folded_words(one), WIDTH)), known) >= threshold)
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("leader")],
                                             names=["node", "leader"]).filter(pa.array(links, pa.bool_()))
    return verify


def candidates(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``node`` and ``leader`` pairs to compare first, each once, and the ``node``,
    ``band``, ``value`` and ``members`` of every band value that several share.

    ``nodes`` has ``node`` and ``bands``. In every band value the documents that
    share most bands with others lead: edited copies resemble their common
    original more than each other, and the original shares most. Each document
    of the band is paired with the leaders, so pairs grow with the documents and
    not with the square of a group. A link between two documents that lead in none
    of their bands is left to ``rare_pairs``, unless a leader joins both."""
    placed = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    shared = placed.groupBy("band", "value").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    placed = placed.join(shared, ["band", "value"]).checkpoint()
    fame = placed.groupBy("node").agg(F.sum("members").alias("fame"))
    first = Window.partitionBy("band", "value").orderBy(F.col("fame").desc(), "node")
    leaders = (placed.join(fame, "node").select("band", "value", "node", "fame", F.row_number().over(first).alias("n"))
               .where(F.col("n") <= LEADERS).select("band", "value", F.col("node").alias("leader")))
    pairs = placed.join(leaders, ["band", "value"]).where("node != leader")
    return _once(pairs), placed


def _once(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("node", "leader").alias("node"), F.least("node", "leader").alias("leader")).distinct()


def _runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of a text and the counter of each."""
    runs = np.unique(shingle_hashes(folded_words(text), WIDTH))
    return runs, (_mix(runs) % np.uint64(COUNTERS)).astype(np.int64)


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for text in batch.column("text").to_pylist():
            np.add.at(counts, _runs(text)[1], 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "c"])


def _rarest(counts: np.ndarray, threshold: float):
    """The rarest runs of each text, as many as a similar text could lack and one
    more. ``rest`` counts the runs from there on, in the order of rarity."""
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, rest, size = [], [], []
            for text in batch.column("text").to_pylist():
                found, counter = _runs(text)
                common = counts[counter]
                order = np.lexsort((found, common))[:int(len(found) * (1 - threshold) + 1e-6) + 1]
                shared = common[order] > 1  # no other text has the rest
                runs.append(found[order][shared].view(np.int64))
                rest.append((len(found) - np.arange(len(order)))[shared])
                size.append(len(found))
            rows = np.repeat(np.arange(len(size)), [len(r) for r in runs])
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(pa.array(rows)), batch.column("root").take(pa.array(rows)),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *runs])), pa.array(np.concatenate([np.zeros(0, np.int64), *rest])),
                 pa.array(np.array(size, np.int64)[rows])], names=["node", "root", "run", "rest", "size"])
    return rarest


def rare_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``leader`` of different groups that may reach ``threshold``, each
    once. ``texts`` has ``node``, ``root`` (its group) and ``text``.

    Runs are put in one order, the rarest first. The first run that two similar
    texts share must leave enough runs behind it in both for the overlap they
    need. So the smaller text has it among its very first, where texts made from
    one template hold what is their own, and such texts don't meet here."""
    counts = np.zeros(COUNTERS, np.int64)
    found = texts.mapInArrow(_count_runs, "counter bigint, c bigint").groupBy("counter").agg(F.sum("c").alias("c")).toPandas()
    counts[found["counter"]] = found["c"]
    rare = texts.select("node", "root", "text").mapInArrow(
        _rarest(counts, threshold), "node string, root string, run bigint, rest bigint, size bigint").checkpoint()

    need = threshold / (1 + threshold)  # share of both sizes that the overlap must reach
    small = rare.where(F.col("rest") + 1e-6 >= 2 * need * F.col("size"))
    # Groups of a run come first, so that members of one group are not paired with each other.
    groups = rare.groupBy("run", F.col("root").alias("other")).agg(F.max("rest").alias("most"), F.max("size").alias("largest"))
    small = small.join(groups, "run").where((F.col("root") != F.col("other")) & (F.col("largest") >= F.col("size"))
                                            & (F.col("most") + 1e-6 >= 2 * need * F.col("size")))
    large = rare.select("run", F.col("root").alias("other"), F.col("node").alias("leader"), F.col("rest").alias("rest2"),
                        F.col("size").alias("size2"))
    pairs = small.join(large, ["run", "other"]).where(
        (F.col("size2") >= F.col("size")) & (F.least("rest", "rest2") + 1e-6 >= need * (F.col("size") + F.col("size2"))))
    return _once(pairs)


def _with_content(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``doc``, ``text`` and ``content``, which equal texts share. Texts without
    a word have no content."""
    return docs.select(F.col(key).alias("doc"), F.col(text).alias("text"),
                       F.when(F.col(text).rlike(WORD), F.md5(text)).alias("content"))


def content_groups(docs: DataFrame, key: str, text: str, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Every row's ``doc`` and ``content``, and every content's ``root``, which
    near-duplicate contents share."""
    checkpoint_root(docs.sparkSession)
    rows = _with_content(docs, key, text)
    doc_type = rows.schema["doc"].dataType.simpleString()
    described = (rows.where("content is not null")
                 .mapInArrow(_describe, f"doc {doc_type}, content string, bands array<bigint>").checkpoint())
    contents = described.groupBy("content").agg(F.first("bands", ignorenulls=True).alias("bands"))
    contents = contents.where("bands is not null").checkpoint()
    pairs, placed = candidates(contents.select(F.col("content").alias("node"), "bands"))
    pairs = pairs.checkpoint()

    involved = pairs.select(F.explode(F.array("node", "leader")).alias("content")).distinct().checkpoint()
    involved = F.broadcast(involved) if involved.count() <= BROADCAST_CONTENTS else involved
    texts = (rows.select("content", "text").join(involved, "content", "left_semi")
             .groupBy("content").agg(F.first("text").alias("text")).checkpoint())

    def similar(pairs: DataFrame) -> DataFrame:
        compared = (pairs.join(texts.select(F.col("content").alias("node"), "text"), "node")
                    .join(texts.select(F.col("content").alias("leader"), F.col("text").alias("leader_text")), "leader"))
        return compared.mapInArrow(_verify(threshold), "node string, leader string").checkpoint()

    links = similar(pairs)
    roots = components(links, "node", "leader")
    # With one more member than leaders, all pairs of a band have been compared.
    crowded = placed.where(F.col("members") > LEADERS + 1).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = crowded.groupBy("band", "value").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a != b")
    left = crowded.join(mixed, ["band", "value"], "left_semi").select("node", "root").distinct().checkpoint()
    if not left.isEmpty():
        more = similar(rare_pairs(left.join(texts.withColumnRenamed("content", "node"), "node"), threshold))
        if not more.isEmpty():
            roots = components(links.union(more), "node", "leader")
    return described.select("doc", "content"), contents.join(
        roots, contents["content"] == roots["node"], "left").select("content", F.coalesce("root", "content").alias("root"))


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: its ``key``, ``group_id`` (the smallest key of
    the group it belongs to) and ``group_size`` (rows in the group).

    Documents whose sets of five-word runs have a Jaccard similarity of at least
    ``threshold`` are linked; linked documents form a group. Letter case and the
    kind of white space don't count. A text of fewer than five words is one run.
    Texts without words resemble nothing and stay alone. Rows with a null key
    take part; a group of such rows only has a null id. Other columns are
    ignored.
    """
    members, roots = content_groups(docs, key, text, threshold)
    first = members.groupBy("content").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("copies"))
    placed = first.join(roots, "content").checkpoint()
    groups = placed.groupBy("root").agg(F.min("first").alias("group_id"), F.sum("copies").alias("group_size"))
    placed = placed.join(groups, "root").select("content", "group_id", "group_size")
    alone = _with_content(docs, key, text).where("content is null").select(
        F.col("doc").alias(key), F.col("doc").alias("group_id"), F.lit(1).cast("long").alias("group_size"))
    return members.join(placed, "content").select(F.col("doc").alias(key), "group_id", "group_size").union(alone)


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the
    smallest key, and of several such rows any. Rows without words all stay."""
    members, roots = content_groups(docs, key, text, threshold)
    first = members.groupBy("content").agg(F.min(F.struct(F.coalesce(F.col("doc").isNull(), F.lit(True)).alias("last"),
                                                          "doc", "content")).alias("first"))
    kept = (first.join(roots, "content").groupBy("root").agg(F.min("first").alias("first"))
            .select(F.col("first.doc").alias("k_doc"), F.col("first.content").alias("k_content")))
    pairs = members.groupBy(F.col("doc").alias("__doc"), F.col("content").alias("__content")).agg(F.count(F.lit(1)).alias("rows"))
    pairs = pairs.join(kept, F.col("__doc").eqNullSafe(F.col("k_doc")) & (F.col("__content") == F.col("k_content")), "left")
    # Texts meet only the rows that go, which are few, and those that are kept once of several.
    gone = pairs.where("k_content IS NULL OR rows > 1").select("__doc", "__content", F.col("k_content").isNotNull().alias("__once"))
    gone = gone.checkpoint()
    again = gone.where("__once")

    def met(found: DataFrame, how: str) -> DataFrame:
        found = F.broadcast(found) if found.count() <= BROADCAST_CONTENTS else found
        return docs.join(found, docs[key].eqNullSafe(found["__doc"]) & (F.md5(docs[text]) == found["__content"]), how)

    left = met(gone, "left_anti")
    if again.isEmpty():
        return left
    return left.union(met(again, "inner").dropDuplicates(["__doc", "__content"]).select(docs.columns))
