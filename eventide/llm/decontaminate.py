"""Finding benchmark passages in training text with spaced seeds.

A seed hashes the words at a few fixed offsets and ignores those between, so a
passage with replaced words still shares seeds with its original. Seeds of the
texts are joined with seeds of the benchmark; where they meet, the two word
sequences are laid over each other and compared position by position.
"""

from __future__ import annotations

from functools import cache, reduce
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import SPACE
from eventide.session import checkpoint_root

# Letters of scripts written without spaces; each counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
# Word offsets that each mask reads.
MASKS = ((0, 1, 2, 4, 7, 8), (0, 1, 4, 5, 6, 8), (0, 2, 3, 6, 7, 8), (0, 1, 2, 3, 4, 5))
SPAN = 9
# Items of fewer words get masks of their own; in longer ones MASKS miss no two replaced words.
SHORT = 13
# Benchmark seeds broadcast at once, some 40 bytes each; more are searched for in further passes.
SEEDS_PER_PASS = 2_000_000
# Text and item pairs, some 60 bytes each, and words of items that are broadcast to the
# texts for comparison; more are joined by shuffle.
BROADCAST_PLACES = 1_000_000
BROADCAST_WORDS = 4_000_000


def words_of(text: str | Column) -> Column:
    """Lower-case words of a text; none for a null or empty text."""
    text = F.col(text) if isinstance(text, str) else text
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)  # has no such letters
    spaced = F.when(ascii_only, text).otherwise(F.regexp_replace(text, UNSPACED, " $1 "))
    return F.array_remove(F.split(F.lower(spaced), SPACE), "")


@cache
def masks_for(size: int, replaced: int) -> tuple[tuple[int, ...], ...]:
    """Masks for items of ``size`` words, one of which misses any ``replaced`` of
    them. They read up to six words, or all if none may be replaced."""
    if not replaced:
        return (tuple(range(size)),)
    masks, left = [], set(combinations(range(size), replaced))
    choices = list(combinations(range(size), min(6, size - replaced)))
    while left:
        masks.append(max(choices, key=lambda mask: sum(not set(mask) & set(gone) for gone in left)))
        left = {gone for gone in left if set(masks[-1]) & set(gone)}
    return tuple(masks)


def seeds(rows: DataFrame, words: Column, masks: tuple = MASKS) -> DataFrame:
    """``rows`` with ``at`` and ``seed``: one row per word position and mask that
    ends within the words.

    Shifted copies of the hashed words lie side by side, so that a position's
    row holds the next words and never the whole text."""
    kept, ends = rows.columns, [mask[-1] for mask in masks]
    hashed = rows.select("*", F.transform(words, lambda w: F.xxhash64(w)).alias("h"))
    shifted = [F.slice("h", i + 1, F.greatest(F.size("h"), F.lit(1))).alias(f"h{i}") for i in range(max(ends) + 1)]
    placed = hashed.select(*kept, F.posexplode(F.arrays_zip(*shifted)).alias("at", "w"))
    placed = placed.where(F.col("w")[f"h{min(ends)}"].isNotNull())
    read = [F.when(F.col("w")[f"h{end}"].isNotNull(), F.xxhash64(F.lit(str(mask)), *[F.col("w")[f"h{o}"] for o in mask]))
            for mask, end in zip(masks, ends)]
    return placed.select(*kept, "at", F.explode(F.array(*read)).alias("seed")).where("seed is not null")


def _best_window(words: Column, item: Column, shift: Column, size: int) -> Column:
    """Most equal words in any ``size`` neighbouring positions of the item when
    laid ``shift`` words into the text (all positions of a shorter item)."""
    equal = F.transform(item, lambda w, i: F.when(
        (i + shift >= 0) & (F.get(words, F.greatest(i + shift, F.lit(0))) == w), 1).otherwise(0))
    width = F.least(F.lit(size), F.size(item))
    return F.array_max(F.transform(
        F.sequence(F.lit(1), F.size(item) - width + 1),
        lambda start: F.aggregate(F.slice(equal, start, width), F.lit(0), lambda a, b: a + b)))


def leaks(rows: DataFrame, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text",
          window: int = 13, similarity: float = 0.8) -> DataFrame:
    """``doc``, ``text_hash``, ``item`` and ``overlap`` for every text and item in
    it. ``rows`` has the columns ``doc`` and ``text``."""
    items = (benchmark.select(F.col(item_id).alias("item"), words_of(item_text).alias("item_words"))
             .where(F.size("item_words") > 0).distinct())
    hashed = items.select("item", F.xxhash64("item_words").alias("item_hash"), "item_words")
    # Short items have masks of their own, which texts are read with only if such items exist.
    sizes = [r["n"] for r in items.select(F.size("item_words").alias("n")).where(F.col("n") < SHORT).distinct().collect()]
    short = {n: masks_for(n, n - ceil(n * similarity) if n >= SPAN else 0) for n in sorted(sizes)}
    known = reduce(DataFrame.union, [
        seeds(hashed.where(F.size("item_words") >= SHORT), F.col("item_words")),
        *[seeds(hashed.where(F.size("item_words") == n), F.col("item_words"), masks) for n, masks in short.items()]])
    masks = tuple(dict.fromkeys([*MASKS, *[mask for some in short.values() for mask in some if mask not in MASKS]]))
    known = known.select("item", "item_hash", F.col("at").alias("item_at"), F.col("seed").alias("item_seed"))
    texts = rows.select("doc", F.xxhash64("text").alias("text_hash"), "text")
    placed = seeds(texts.select("doc", "text_hash", words_of("text").alias("words")), F.col("words"), masks)
    placed = placed.select("doc", "text_hash", "at", "seed")
    passes = -(-known.count() // SEEDS_PER_PASS) or 1
    hits = reduce(DataFrame.union, [
        placed.join(F.broadcast(known.where(F.pmod("item_seed", F.lit(passes)) == n)), F.col("seed") == F.col("item_seed"))
        for n in range(passes)])
    places = (hits.select("doc", "text_hash", "item", "item_hash", (F.col("at") - F.col("item_at")).alias("shift"))
              .distinct().select(F.col("doc").alias("of"), F.col("text_hash").alias("of_hash"), "item", "item_hash", "shift")
              .checkpoint())
    places = F.broadcast(places) if places.count() <= BROADCAST_PLACES else places
    known_words = items.select(F.col("item").alias("i"), F.xxhash64("item_words").alias("i_hash"), "item_words")
    words = known_words.agg(F.sum(F.size("item_words"))).first()[0] or 0
    known_words = F.broadcast(known_words) if words <= BROADCAST_WORDS else known_words
    met = (texts.join(places, F.col("doc").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash")))
           .join(known_words, F.col("item").eqNullSafe(F.col("i")) & (F.col("item_hash") == F.col("i_hash"))))
    # The generator keeps the optimizer from splitting the text anew for every word compared.
    met = met.select("doc", "text_hash", "item", "item_words", "shift",
                     F.explode(F.array(words_of("text"))).alias("words"))
    overlap = _best_window(F.col("words"), F.col("item_words"), F.col("shift"), window)
    size = F.size("item_words")
    needed = F.when(size < SPAN, F.least(F.lit(window), size)).otherwise(F.ceil(F.least(F.lit(window), size) * similarity))
    return met.select("doc", "text_hash", "item", overlap.alias("overlap"), needed.alias("needed")).where(
        "overlap >= needed").drop("needed")


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """One row per document that contains benchmark passages: its ``key``,
    ``items`` (ids of the items found, sorted) and ``overlap`` (the most equal
    words within one window).

    A text contains an item when ``similarity`` of the words in some ``window``
    neighbouring positions of the item equal the text's words in the same
    arrangement. Items of fewer than 9 words must occur word for word. Letters of
    scripts without spaces count as words. Null or empty texts contain nothing.
    Rows that share a key are reported together; other columns are ignored.
    ``settings`` are those of :func:`leaks`.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    return (leaks(rows, benchmark, **settings).groupBy(F.col("doc").alias(key))
            .agg(F.sort_array(F.collect_set("item")).alias("items"), F.max("overlap").alias("overlap")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``docs`` without the rows that contain benchmark passages, as defined in
    :func:`find_leaks`. Rows are told apart by ``key`` and text; a null key is a
    value like any other."""
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    found = (leaks(rows, benchmark, **settings)
             .select(F.col("doc").alias("__key"), F.col("text_hash").alias("__hash")).distinct())
    return docs.join(found, docs[key].eqNullSafe(found["__key"])
                     & (F.xxhash64(docs[text]) == found["__hash"]), "left_anti")
