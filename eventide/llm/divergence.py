"""How far the word use of sources lies apart, on run-length columns.

Every source of a language is a column with one count per word of the common
vocabulary. The vocabulary is reordered so that words with equal counts follow
each other, and each column is stored as runs of equal counts. Two sources are
compared run by run: where their runs overlap, all words have the same two
counts, so their distance is worked out once and multiplied by the length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import checkpoint_root

# Letters of a term: ASCII letters in lower case and every byte of other characters.
LETTERS = bytes(b if b > 0x7F or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256))
# Terms that a task counts before it hands them on, some 100 bytes each.
HELD_TERMS = 500_000
# Terms and non-zero counts of one block of columns.
BLOCK_TERMS, BLOCK_COUNTS = 1 << 16, 1 << 22
UNIT = 1_000_000_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, per language and source."""
    counts: dict[tuple, Counter] = {}
    docs: dict[tuple, Counter] = {}

    def handed_on():
        for group, found in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([group[0]] * len(found), pa.string()), pa.array([group[1]] * len(found), pa.string()),
                 pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(list(found.values()), pa.int64()),
                 pa.array([docs[group][term] for term in found], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])
        counts.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            terms = text.translate(LETTERS).split()
            counts.setdefault((lang, source), Counter()).update(terms)
            docs.setdefault((lang, source), Counter()).update(set(terms))
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield from handed_on()
    yield from handed_on()


def runs(at: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of a column start, and their counts. ``counts`` lie at the
    ascending places ``at``; all other places hold 0."""
    starts = np.concatenate([[0], at + 1, at])  # a count beats the 0 after its neighbour
    values = np.concatenate([[0], np.zeros_like(counts), counts])
    order = np.argsort(starts, kind="stable")
    starts, values = starts[order], values[order]
    last = np.append(starts[1:] != starts[:-1], True)
    starts, values = starts[last], values[last]
    new = np.append(True, values[1:] != values[:-1])
    return starts[new], values[new]


def overlaps(one: tuple, other: tuple, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The counts of two columns of ``size`` places and on how many places they
    meet, in the order of the places."""
    bounds = np.union1d(one[0], other[0])
    bounds = bounds[bounds < size]
    length = np.diff(np.append(bounds, size))
    return (one[1][np.searchsorted(one[0], bounds, "right") - 1],
            other[1][np.searchsorted(other[0], bounds, "right") - 1], length)


def _compare_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of counts of every two sources with the number of terms that have them."""
    def compare(lang: str, sources: int, column: np.ndarray, at: np.ndarray, n: np.ndarray, size: int):
        order = np.argsort(column, kind="stable")
        edges = np.searchsorted(column[order], np.arange(sources + 1))
        columns = [runs(at[some], n[some]) for some in (order[a:b] for a, b in zip(edges, edges[1:]))]
        for i in range(sources - 1):
            met = [overlaps(columns[i], columns[j], size) for j in range(i + 1, sources)]
            a_n, b_n, terms = map(np.concatenate, zip(*met))
            b = np.repeat(np.arange(i + 1, sources), [len(m[0]) for m in met])
            table = pa.table({"b": b, "a_n": a_n, "b_n": b_n, "terms": terms})
            table = table.group_by(["b", "a_n", "b_n"]).aggregate([("terms", "sum")])
            table = table.add_column(0, "a", pa.array(np.full(len(table), i)))
            table = table.add_column(0, "lang", pa.array([lang] * len(table), pa.string()))
            yield from table.rename_columns(["lang", "a", "b", "a_n", "b_n", "terms"]).to_batches()

    held, lang, sources, size, total = [], None, 0, 0, 0

    def block():
        if held:
            yield from compare(lang, sources, *(np.concatenate(x) for x in zip(*held)), size)

    for batch in batches:
        langs = batch.column("lang").to_pylist()
        cuts = [0, *[i for i in range(1, len(langs)) if langs[i] != langs[i - 1]], len(langs)]
        for first, end in zip(cuts, cuts[1:]):
            some = batch.slice(first, end - first)
            if not len(some):
                continue
            if held and (langs[first] != lang or size >= BLOCK_TERMS or total >= BLOCK_COUNTS):
                yield from block()
                held, size, total = [], 0, 0
            lang, sources = langs[first], some.column("sources")[0].as_py()
            entries = some.column("counts")
            flat = entries.flatten()
            at = np.repeat(np.arange(size, size + len(some)), entries.value_lengths().to_numpy())
            held.append((flat.field(0).to_numpy(), at, flat.field(1).to_numpy()))
            size, total = size + len(some), total + len(at)
    yield from block()


def _share(n: str, total: str, terms: str) -> Column:
    """A term's smoothed share of all terms in billionths, rounded down, from 1."""
    return F.expr(f"1 + (CAST({UNIT} AS DECIMAL(10, 0)) * CAST({n} + 2 AS DECIMAL(20, 0))) "
                  f"DIV CAST({total} + 2 * {terms} AS DECIMAL(20, 0))")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) DIV ({p} + {q})")


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      min_docs: int = 10, top: int = 10) -> DataFrame:
    """How far each source of a language lies from the others, and by which terms.

    Terms are runs of letters; only A to Z lose their case. A language keeps the
    terms in at least ``min_docs`` of its documents. Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``:

    * ``pair``: every other source of the language with its distance, a
      chi-square sum over all kept terms, the farthest first;
    * ``term``: the ``top`` terms that the source uses more than its language
      does, by their distance.

    Null texts, languages and sources count as empty strings. A source without
    terms is compared like any other; without kept terms all distances are 0.
    Ties are ordered by item. Other columns are ignored. Arithmetic is exact.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = (docs.withColumn("text", F.col("text").cast("binary"))
              .mapInArrow(_count_terms, "lang string, source string, term string, n bigint, docs bigint")
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).checkpoint())
    kept = (counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_docs).drop("docs").checkpoint())
    used = counts.drop("docs").join(kept, ["lang", "term"]).checkpoint()

    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"])
    # The largest source sorts the vocabulary first, the next one breaks its ties, and so on.
    groups = groups.select("*", (F.row_number().over(Window.partitionBy("lang").orderBy(
        F.col("total").desc(), "source")) - 1).cast("long").alias("place")).checkpoint()

    sources = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    vocabulary = (used.join(groups.select("lang", "source", "place"), ["lang", "source"]).groupBy("lang", "term")
                  .agg(F.sort_array(F.collect_list(F.struct("place", "n"))).alias("counts")).join(sources, "lang"))
    order = ["lang", "counts", "term"]
    met = (vocabulary.repartitionByRange(*order).sortWithinPartitions(*order).select("lang", "sources", "counts")
           .mapInArrow(_compare_columns, "lang string, a bigint, b bigint, a_n bigint, b_n bigint, terms bigint")
           .groupBy("lang", "a", "b", "a_n", "b_n").agg(F.sum("terms").alias("met")))
    sides = [groups.select("lang", F.col("place").alias(s), F.col("total").alias(f"{s}_total"), "terms") for s in "ab"]
    distance = (met.join(sides[0], ["lang", "a"]).join(sides[1].drop("terms"), ["lang", "b"])
                .select("lang", "a", "b", "met", _share("a_n", "a_total", "terms").alias("p"),
                        _share("b_n", "b_total", "terms").alias("q"))
                .groupBy("lang", "a", "b").agg(F.sum(F.col("met") * _distance("p", "q")).alias("value")))
    distance = distance.union(distance.select("lang", "b", "a", "value"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = (groups.select("lang", "source", F.col("place").alias("a")).join(others, "lang").where("a != b")
             .join(distance, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    terms = (used.where("n > 0").join(groups, ["lang", "source"])
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     _share("n", "total", "terms").alias("p"), _share("lang_n", "lang_total", "terms").alias("q"))
             .where("p > q").withColumn("value", _distance("p", "q")).drop("p", "q"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    return (pairs.withColumn("rank", rank)
            .union(terms.withColumn("rank", rank).where(F.col("rank") <= top)))


# The same distances, term by term, for ten documents and ten terms.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (
  SELECT d, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (
  SELECT lang, term, count(*)::HUGEINT AS n FROM words GROUP BY ALL HAVING count(DISTINCT d) >= 10),
langs AS (SELECT lang, count(*)::HUGEINT AS v, sum(n)::HUGEINT AS total FROM kept GROUP BY ALL),
counts AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM words GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
grid AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n, k.n AS lang_n,
         sum(coalesce(c.n, 0)) OVER (PARTITION BY g.lang, g.source) AS total
  FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)),
shares AS (
  SELECT lang, source, term, n, 1 + (1000000000 * (n + 2)) // (grid.total::HUGEINT + 2 * v) AS p,
         1 + (1000000000 * (lang_n + 2)) // (langs.total + 2 * v) AS q
  FROM grid JOIN langs USING (lang)),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum(((a.p - b.p) * (a.p - b.p)) // (a.p + b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
rows AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0)::BIGINT AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (((p - q) * (p - q)) // (p + q))::BIGINT FROM shares WHERE n > 0 AND p > q)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM rows QUALIFY part = 'pair' OR rank <= 10
"""
