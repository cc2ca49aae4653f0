"""Log-likelihoods of whole documents under a gated recurrent language model.

Words are counted over all training documents. The most frequent ones are
symbols of the network; every other word belongs to a class by its ending, and
within the class its share of the counts decides. The network therefore predicts
a class first and then a word of it, and even rare words get a proper
probability. Its state is carried across windows, so a document is scored as one
sequence whatever its length.

All training documents shape the weights. They are dealt over shards; in every
round each shard's task learns from its next documents, and the weights of all
shards are averaged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import SPACE
from eventide.session import checkpoint_root

END = ""  # the token that ends every document
SYMBOLS, GROUP, ENDINGS = 4096, 64, 64
HIDDEN = 32
# Most frequent words whose counts travel to every task; the others are joined.
KNOWN_WORDS = 200_000
SMOOTHING = 0.1
# Rounds of training, and the tokens a shard learns from in each; beyond MOST_SHARDS shards grow instead.
ROUNDS, SHARD_TOKENS, MOST_SHARDS = 8, 250_000, 10_000
# Most shards that one task trains in turn, to send one sum of weights for them all.
SHARDS_PER_TASK = 16
# Tokens a task lays end to end at a time.
CHUNK_TOKENS = 4_000_000


def tokens(text: str | None) -> list[bytes]:
    """Words in UTF-8 with A-Z lower-cased, then the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), b""]


def ending(word: bytes) -> int:
    return crc32(word.decode("utf-8", "replace")[-3:].encode()) % ENDINGS


@dataclass
class Vocabulary:
    """The most frequent words with their counts, and totals over all words."""

    words: list[bytes]       # by falling count; the first SYMBOLS are the network's
    counts: np.ndarray
    total: int               # all training tokens
    distinct: int
    class_total: np.ndarray  # tokens and distinct words per ending, without symbols
    class_distinct: np.ndarray


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


class Moments:
    """Running means of the gradients and of their squares."""

    def __init__(self, size: int):
        self.first, self.second, self.steps = np.zeros(size, np.float32), np.zeros(size, np.float32), 0


class Network:
    """Gated recurrent units with a softmax over groups and one within a group.

    Groups are runs of ``GROUP`` symbols of similar frequency, then one group per
    word ending, whose words the network does not tell apart."""

    def __init__(self, symbols: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.symbols, self.groups = symbols, -(-symbols // GROUP)
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.p = {"embed": draw(symbols + ENDINGS, HIDDEN), "x": draw(HIDDEN, 3 * HIDDEN), "h": draw(HIDDEN, 3 * HIDDEN),
                  "b": np.zeros(3 * HIDDEN, np.float32), "group": draw(HIDDEN, self.groups + ENDINGS),
                  "group_b": np.zeros(self.groups + ENDINGS, np.float32),
                  "word": draw(self.groups, HIDDEN, GROUP), "word_b": np.zeros((self.groups, GROUP), np.float32)}
        self.p["word_b"].ravel()[symbols:] = -30  # places beyond the last symbol

    def pack(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([v.ravel() for v in self.p.values()])

    def unpack(self, row: np.ndarray) -> None:
        at = 0
        for k, v in self.p.items():
            self.p[k] = row[at:at + v.size].reshape(v.shape).astype(np.float32)
            at += v.size

    def run(self, ids: np.ndarray, fresh: np.ndarray, state: np.ndarray, keep: bool = False):
        """States before each token. ``ids`` and ``fresh`` (a document begins) are
        time x stream; the state that follows the last token is returned too."""
        p, steps = self.p, []
        inputs = (p["embed"] @ p["x"] + p["b"])[ids]
        before = np.empty((*ids.shape, HIDDEN), np.float32)
        for t in range(len(ids)):
            state = state * ~fresh[t][:, None]
            before[t] = state
            mixed = state @ p["h"]
            gates = _sigmoid(inputs[t][:, :2 * HIDDEN] + mixed[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(inputs[t][:, 2 * HIDDEN:] + reset * mixed[:, 2 * HIDDEN:])
            if keep:
                steps.append((state, update, reset, new, mixed[:, 2 * HIDDEN:]))
            state = state + update * (new - state)
        return before, state, steps

    def log_probability(self, before: np.ndarray, ids: np.ndarray, grad: dict | None = None):
        """Natural log-probability of each symbol or ending after each state. With
        ``grad``, adds the loss's gradients to it and returns that of the states."""
        p = self.p
        group = np.where(ids < self.symbols, ids // GROUP, self.groups + ids - self.symbols)
        logits = before @ p["group"] + p["group_b"]
        logits -= logits.max(1, keepdims=True)
        odds = np.exp(logits)
        norm = odds.sum(1)
        at = np.arange(len(ids))
        out = logits[at, group] - np.log(norm)
        back = None
        if grad is not None:
            odds /= norm[:, None]
            odds[at, group] -= 1
            grad["group"] += before.T @ odds
            grad["group_b"] += odds.sum(0)
            back = odds @ p["group"].T
        order = np.argsort(group, kind="stable")
        bounds = np.searchsorted(group[order], np.arange(self.groups + 1))
        for g in range(self.groups):
            rows = order[bounds[g]:bounds[g + 1]]
            if not len(rows):
                continue
            state, word = before[rows], ids[rows] % GROUP
            logits = state @ p["word"][g] + p["word_b"][g]
            logits -= logits.max(1, keepdims=True)
            odds = np.exp(logits)
            norm = odds.sum(1)
            out[rows] += logits[np.arange(len(rows)), word] - np.log(norm)
            if grad is not None:
                odds /= norm[:, None]
                odds[np.arange(len(rows)), word] -= 1
                grad["word"][g] += state.T @ odds
                grad["word_b"][g] += odds.sum(0)
                back[rows] += odds @ p["word"][g].T
        return out, back

    def gradients(self, ids, fresh, state):
        """Backpropagation through one window; the state before it is a constant."""
        p = self.p
        grad = {k: np.zeros_like(v) for k, v in p.items()}
        before, after, steps = self.run(ids, fresh, state, keep=True)
        _, back = self.log_probability(before.reshape(-1, HIDDEN), ids.ravel(), grad)
        back, later = back.reshape(before.shape), np.zeros_like(state)
        to_input = np.empty((*ids.shape, 3 * HIDDEN), np.float32)
        for t in reversed(range(len(ids))):
            old, update, reset, new, mixed = steps[t]
            to_new = later * update * (1 - new * new)
            gates = np.concatenate([later * (new - old) * update * (1 - update),
                                    to_new * mixed * reset * (1 - reset)], 1)
            to_input[t] = np.concatenate([gates, to_new], 1)
            to_mixed = np.concatenate([gates, to_new * reset], 1)
            grad["h"] += old.T @ to_mixed
            later = (later * (1 - update) + to_mixed @ p["h"].T + back[t]) * ~fresh[t][:, None]
        flat, used = to_input.reshape(-1, 3 * HIDDEN), ids.ravel()
        grad["b"] += flat.sum(0)
        grad["x"] += p["embed"][used].T @ flat
        np.add.at(grad["embed"], used, flat @ p["x"].T)
        return grad, after

    def train(self, documents: list[np.ndarray], epochs: int = 2, streams: int = 64, window: int = 32,
              rates: tuple[float, float] = (0.01, 0.001), least_steps: int = 150, moments: Moments | None = None) -> None:
        """Adam over truncated windows of the documents, laid end to end in
        parallel streams; the last stream is filled up from the first. The rate
        falls from the first to the second of ``rates``. Small sets are read more
        often, to take at least ``least_steps`` steps. ``moments`` of earlier
        steps are continued."""
        ids = np.concatenate(documents)
        fresh = np.zeros(len(ids), bool)
        fresh[np.cumsum([0] + [len(d) for d in documents[:-1]])] = True
        streams = max(1, min(streams, len(ids) // window))
        length = -(-len(ids) // streams)
        ids, fresh = (np.resize(x, length * streams).reshape(streams, length).T for x in (ids, fresh))
        epochs = max(epochs, -(-least_steps * window // length))
        m = moments or Moments(len(self.pack()))
        weights, last, done = self.pack(), epochs * -(-length // window), 0
        for _ in range(epochs):
            state = np.zeros((streams, HIDDEN), np.float32)
            for at in range(0, length, window):
                some = ids[at:at + window]
                grad, state = self.gradients(some, fresh[at:at + window], state)
                g = np.concatenate([v.ravel() for v in grad.values()]) / np.float32(some.size)
                m.steps, done = m.steps + 1, done + 1
                pace = rates[0] + (rates[1] - rates[0]) * done / last
                pace *= np.sqrt(1 - 0.99 ** m.steps) / (1 - 0.9 ** m.steps)
                m.first += np.float32(0.1) * (g - m.first)
                m.second += np.float32(0.01) * (g * g - m.second)
                weights -= np.float32(pace) * m.first / (np.sqrt(m.second) + np.float32(1e-6))
                self.unpack(weights)

    def score(self, documents: list[np.ndarray], streams: int = 256, window: int = 64) -> np.ndarray:
        """Natural log-probability of each document.

        Documents are dealt over parallel streams, the longest first. A stream
        runs through its documents window by window and keeps its state."""
        heap = [(0, s) for s in range(min(streams, len(documents)))]
        dealt: list[list[int]] = [[] for _ in heap]
        for d in sorted(range(len(documents)), key=lambda d: -len(documents[d])):
            size, s = heapq.heappop(heap)
            dealt[s].append(d)
            heapq.heappush(heap, (size + len(documents[d]), s))
        dealt.sort(key=lambda ds: -sum(len(documents[d]) for d in ds))
        lengths = np.array([sum(len(documents[d]) for d in ds) for ds in dealt])
        flat = [np.concatenate([documents[d] for d in ds]) for ds in dealt]
        owner = [np.repeat(ds, [len(documents[d]) for d in ds]) for ds in dealt]
        total = np.zeros(len(documents))
        state = np.zeros((len(dealt), HIDDEN), np.float32)
        for at in range(0, int(lengths.max(initial=0)), window):
            live = int((lengths > at).sum())
            ids, whose = np.zeros((window, live), np.int64), np.full((window, live), -1)
            for s in range(live):
                part = flat[s][at:at + window]
                ids[:len(part), s], whose[:len(part), s] = part, owner[s][at:at + window]
            previous = np.array([owner[s][at - 1] if at else -1 for s in range(live)])
            fresh = whose != np.concatenate([previous[None], whose[:-1]])
            before, state, _ = self.run(ids, fresh, state[:live])
            real = whose.ravel() >= 0
            gained, _ = self.log_probability(before.reshape(-1, HIDDEN)[real], ids.ravel()[real])
            total += np.bincount(whose.ravel()[real], gained, len(documents))
        return total


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """``word`` and ``c`` over all rows, with one end per row."""
    words = docs.select(F.explode(F.split(F.coalesce(F.col(text), F.lit("")), SPACE)).alias("raw")).where("raw != ''")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    counts = (words.groupBy("raw").agg(F.count(F.lit(1)).alias("c"))
              .groupBy(F.translate("raw", upper, lower).alias("word")).agg(F.sum("c").alias("c")))
    return counts.union(docs.agg(F.count(F.lit(1)).alias("c")).select(F.lit(END).alias("word"), "c").where("c > 0"))


def _vocabulary(counts: DataFrame) -> Vocabulary:
    top = counts.orderBy(F.col("c").desc(), "word").limit(KNOWN_WORDS).toPandas()
    words, n = [w.encode() for w in top["word"]], top["c"].to_numpy(np.int64)
    if b"" in words and (at := words.index(b"")) >= SYMBOLS:  # the end is always a symbol
        words.insert(0, words.pop(at))
        n = np.concatenate([n[at:at + 1], np.delete(n, at)])
    group = F.crc32(F.substring("word", -3, 3).cast("binary")) % ENDINGS
    classes = counts.groupBy(group.alias("g")).agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("v")).collect()
    total, distinct = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for r in classes:
        total[r["g"]], distinct[r["g"]] = r["c"], r["v"]
    ends = np.array([ending(w) for w in words[:SYMBOLS]], np.int64)
    return Vocabulary(words, n, int(total.sum()), int(distinct.sum()),
                      total - np.bincount(ends, n[:SYMBOLS], ENDINGS), distinct - np.bincount(ends, minlength=ENDINGS))


def _encode(words: list[bytes], symbols: int):
    """Symbols and endings of each text, two bytes each."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {w: i for i, w in enumerate(words)}
        for batch in batches:
            ids = [np.array([index[w] if w in index else symbols + ending(w) for w in tokens(text)], "<u2").tobytes()
                   for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("shard"), batch.column("turn"),
                                              pa.array(ids, pa.binary())], names=["place", "shard", "turn", "ids"])
    return encode


def _chunks(rows: Iterator) -> Iterator[list[np.ndarray]]:
    """Documents in lists of at most about ``CHUNK_TOKENS`` tokens."""
    some, size = [], 0
    for row in rows:
        some.append(np.frombuffer(row["ids"], "<u2").astype(np.int64))
        size += len(some[-1])
        if size >= CHUNK_TOKENS:
            yield some
            some, size = [], 0
    if some:
        yield some


def _shards(rows: Iterator) -> Iterator[Iterator]:
    """The rows of one shard after the other."""
    return (shard for _, shard in groupby(rows, key=lambda row: row["shard"]))


def train_network(learn: DataFrame, vocabulary: Vocabulary) -> Network:
    """A network that has learned from every row of ``learn`` (``doc``, ``text``).

    Each shard starts every round from the average of all shards, weighted by their
    tokens. Texts stay in the tasks; only weights are returned. A task trains its
    shards one after the other and adds up their weights, so the weights that are
    sent grow with the tasks, not with the shards. Shards depend on the documents
    alone, not on how the table is partitioned or on the number of tasks.
    A set too small for two shards is learned in one task and one round."""
    v = vocabulary
    network = Network(max(1, min(SYMBOLS, len(v.words))))
    shards = max(1, min(MOST_SHARDS, v.total // (ROUNDS * SHARD_TOKENS)))
    rounds = ROUNDS if shards > 1 else 1
    again = {"epochs": 2 if v.total < ROUNDS * SHARD_TOKENS else 1, "least_steps": 150 if shards == 1 else 1}
    place = F.xxhash64(F.lit(3), "doc", "text")
    turn = F.pmod(place, F.lit(rounds)).cast("int")
    shard = F.pmod(F.shiftright(place, 8), F.lit(shards)).cast("int")
    dealt = (learn.select(place.alias("place"), shard.alias("shard"), turn.alias("turn"), "text")
             .mapInArrow(_encode(v.words[:SYMBOLS], network.symbols), "place bigint, shard int, turn int, ids binary")
             .repartitionById(shards, F.col("shard")).sortWithinPartitions("turn", "place", "ids").checkpoint())

    tasks = max(-(-shards // SHARDS_PER_TASK), min(shards, learn.sparkSession.sparkContext.defaultParallelism))
    add = lambda one, other: tuple(a + b for a, b in zip(one, other))
    moments = Moments(len(network.pack()))
    for n in range(rounds):
        rates = tuple(0.01 * (1 - 0.9 * at / rounds) for at in (n, n + 1))

        def learned(shard, network=network, moments=moments, rates=rates):
            network, moments, size = deepcopy(network), deepcopy(moments), 0
            for documents in _chunks(shard):
                network.train(documents, rates=rates, moments=moments, **again)
                size += sum(map(len, documents))
            return size, size * moments.steps, np.float32(size) * np.stack([network.pack(), moments.first, moments.second])

        size, steps, total = (dealt.where(F.col("turn") == n).select("shard", "ids").coalesce(tasks).rdd
                              .mapPartitions(lambda rows, learned=learned: map(learned, _shards(rows)))
                              .treeAggregate((0, 0, np.float32(0)), add, add))
        if size:
            weights, moments.first, moments.second = total / np.float32(size)
            moments.steps = steps // size
            network.unpack(weights)
    return network


def _scorer(vocabulary: Vocabulary, network: Network):
    """Scores documents as far as the known words go and lists the other words."""
    v = vocabulary

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {w: i for i, w in enumerate(v.words)}
        symbols = network.symbols
        to_class = np.array([i if i < symbols else symbols + ending(w) for i, w in enumerate(v.words)] or [0], np.int64)
        share = np.log10(np.append(v.counts, 0) + SMOOTHING)
        norm = np.log10(v.class_total + SMOOTHING * (v.class_distinct + 1))
        for batch in batches:
            rows, ids, base, within = [], [], [], []
            for text in batch.column("text").to_pylist():
                words = tokens(text)
                at = np.array([index.get(w, -1) for w in words], np.int64)
                classes, rare = to_class[at], {}
                for i in np.flatnonzero(at < 0):
                    classes[i] = symbols + ending(words[i])
                    rare[words[i]] = rare.get(words[i], 0) + 1
                other = classes >= symbols
                known = at >= 0
                ids.append(classes)
                base.append(share[at[known]].sum())
                within.append(share[at[other & known]].sum() - norm[classes[other] - symbols].sum())
                rows.append((len(words), int(known.sum()), [w.decode("utf-8", "replace") for w in rare], list(rare.values())))
            score = network.score(ids) / np.log(10) + within
            n, known, rare, times = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc"), pa.array(n, pa.int64()), pa.array(known, pa.int64()),
                 pa.array(base, pa.float64()), pa.array(score, pa.float64()), pa.array(rare, pa.list_(pa.string())),
                 pa.array(times, pa.list_(pa.int64()))],
                names=["row", "doc", "n_tokens", "n_known", "base", "score", "rare", "times"])
    return score


def score_documents(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_tokens``, ``n_known`` (tokens that occur
    in training documents), ``train_tokens``, ``base_score`` and ``score``.

    ``train`` marks the documents to learn from, for the word counts and for the
    network's weights alike. Scores are log10 probabilities of the whole text and its end: ``base_score`` from
    smoothed word counts alone, ``score`` from the network. A null text is
    empty. Without training documents every word is unknown. ``docs`` must be a
    stored table, so that its rows keep their numbers.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"), train.alias("train"))
    learn = rows.where("train")
    counts = count_words(learn, "text").checkpoint()
    v = _vocabulary(counts)
    network = train_network(learn, v) if v.words else Network(1)

    kind = rows.schema["doc"].dataType.simpleString()
    scored = rows.select(F.monotonically_increasing_id().alias("row"), "doc", "text").mapInArrow(
        _scorer(v, network), f"row bigint, doc {kind}, n_tokens bigint, n_known bigint, base double, score double, "
                             "rare array<string>, times array<bigint>")
    # The first row of a document carries its sums, under a word that no text has.
    own = F.array(F.struct(F.concat(F.lit(" "), F.col("row").cast("string")).alias("word"), F.lit(0).cast("long").alias("times")))
    rare = F.arrays_zip(F.col("rare").alias("word"), F.col("times"))
    spread = scored.select("row", *["doc", "n_tokens", "n_known", "base", "score"], F.posexplode(F.concat(own, rare)).alias("at", "w"))
    spread = spread.select("row", *[F.when(F.col("at") == 0, F.col(c)).alias(c) for c in ("doc", "n_tokens", "n_known", "base", "score")],
                           "w.word", "w.times")
    least = int(v.counts.min()) if len(v.words) >= KNOWN_WORDS else 0
    joined = spread.join(counts.where(F.col("c") <= least), "word", "left")
    gain = F.col("times") * F.log10(F.coalesce("c", F.lit(0)) + SMOOTHING)
    out = joined.groupBy("row").agg(
        F.max("doc").alias(key), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.sum(F.when(F.col("c").isNotNull(), F.col("times")).otherwise(0))).alias("n_known"),
        (F.sum("base") + F.sum(gain)).alias("base"), (F.sum("score") + F.sum(gain)).alias("score"))
    norm = float(np.log10(v.total + SMOOTHING * (v.distinct + 1)))
    return out.select(key, "n_tokens", "n_known", F.lit(v.total).cast("long").alias("train_tokens"),
                      (F.col("base") - F.col("n_tokens") * norm).alias("base_score"), "score")
