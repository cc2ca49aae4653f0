"""Toxicity scores from subword embeddings.

A word is the average of the vectors of its character n-grams, a text the
average of its words, and a linear softmax over two classes turns that average
into a probability. Vectors and softmax are trained together, so a misspelt or
inflected insult that was never labelled still scores through the n-grams it
shares with labelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import WordMemo

BUCKETS = 1 << 18
SIZES = range(3, 6)


def subwords(word: str) -> np.ndarray:
    """Bucket numbers of the character n-grams of ``<word>``; very long words
    count like any other, with all their n-grams."""
    marked = f"<{word}>"
    return np.array([crc32(marked[i:i + n].encode("utf-8", "replace")) % BUCKETS
                     for n in SIZES for i in range(len(marked) - n + 1)] or [0], np.int32)


@dataclass
class ToxicityModel:
    """``weights`` holds, per n-gram bucket, its vector's part of the log-odds."""

    weights: np.ndarray
    bias: float

    def word_score(self, word: str) -> float:
        return float(self.weights[subwords(word)].mean())

    def scorer(self):
        memo = WordMemo(self.word_score)

        def score(text: str | None) -> float:
            words = (text or "").lower().split()
            logit = self.bias + (sum(map(memo.__getitem__, words)) / len(words) if words else 0.0)
            return float(1.0 / (1.0 + np.exp(-np.clip(logit, -30, 30))))

        return score


def train(texts: list[str | None], labels: list[int], dim: int = 8, steps: int = 60,
          rate: float = 0.05, shrink: float = 0.04, seed: int = 7) -> ToxicityModel:
    """Fit n-gram vectors and the softmax by Adam on the whole sample at once.

    The texts are held as two sparse tables, text x word and word x n-gram, so a
    step costs one pass over each and never builds a text's n-gram list. Each
    step shortens every vector by ``shrink``, which leaves only n-grams that
    carry evidence. With no examples of one of the classes, every text scores
    the share of label 1."""
    y = np.asarray(labels, np.float64)
    share = float(np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3))
    bias = float(np.log(share / (1 - share)))
    weights = np.zeros(BUCKETS, np.float32)
    ids: dict[str, int] = {}
    rows, cols, vals = [], [], []
    for r, text in enumerate(texts):
        words = (text or "").lower().split()
        if words:
            found, n = np.unique([ids.setdefault(w, len(ids)) for w in words], return_counts=True)
            rows.append(np.full(len(found), r))
            cols.append(found)
            vals.append(n / len(words))
    if len(set(labels)) < 2 or not ids:
        return ToxicityModel(weights, bias)
    rows, cols, vals = map(np.concatenate, (rows, cols, vals))
    grams = [subwords(w) for w in ids]
    lengths = np.array([len(g) for g in grams])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    grams = np.concatenate(grams)
    used = np.flatnonzero(np.bincount(grams, minlength=BUCKETS))
    place = np.zeros(BUCKETS, np.int64)
    place[used] = np.arange(len(used))
    grams = place[grams]

    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (len(used), dim)).astype(np.float32)
    softmax = np.zeros((dim, 2), np.float32)
    # An average over hundreds of words moves little; the scale keeps steps useful.
    scale = 100.0
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, softmax)]
    balance = np.sqrt(np.where(y > 0, 0.5 / share, 0.5 / (1 - share)))
    for step in range(1, steps + 1):
        per_gram = (vectors @ (softmax[:, 1] - softmax[:, 0])) * scale
        per_word = np.add.reduceat(per_gram[grams], starts) / lengths
        logit = np.bincount(rows, vals * per_word[cols], len(y)) + bias
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) * balance / len(y)
        bias -= rate * float(error.sum())
        to_word = (np.bincount(cols, vals * error[rows], len(ids)) / lengths).astype(np.float32)
        to_gram = np.bincount(grams, np.repeat(to_word, lengths), len(used)).astype(np.float32) * scale
        pull = np.stack([-to_gram, to_gram], 1)
        for p, g, m in zip((vectors, softmax), (pull @ softmax.T, vectors.T @ pull), moments):
            m[0] = 0.9 * m[0] + 0.1 * g
            m[1] = 0.99 * m[1] + 0.01 * g * g
            p -= rate * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-7)
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        vectors *= np.maximum(0, 1 - shrink / np.maximum(norms, 1e-9))
    weights[used] = (vectors @ (softmax[:, 1] - softmax[:, 0])) * scale
    return ToxicityModel(weights, bias)


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic",
                 sample_rows: int = 4_000) -> ToxicityModel:
    """Train on about ``sample_rows`` labelled rows, chosen by a hash of the text.

    Rows without a label are ignored; a null text counts as empty."""
    rows = labelled.where(F.col(label).isNotNull())
    n = rows.count()
    if n > sample_rows:
        rows = rows.where(F.pmod(F.xxhash64(F.lit(17), F.col(text)), F.lit(1_000_000)) < int(1e6 * sample_rows / n))
    sample = rows.select(F.col(text).alias("t"), F.col(label).cast("int").alias("l")).toPandas()
    sample = sample.sort_values(["t", "l"], ignore_index=True)
    return train(sample["t"].tolist(), sample["l"].tolist())


def toxicity_score(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Column with the probability that a text is toxic, over its whole length.
    A null or empty text gets the model's score for a text without words."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = model.scorer()
        for texts in batches:
            yield pd.Series([one(t) for t in texts], dtype="float64")

    return score(text)
